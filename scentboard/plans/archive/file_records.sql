-- The records of the readable result files, under the names of the archive.
SELECT file_name, written_at, record_no,
    object ->> 'url' AS url, object ->> 'datum' AS datum, object ->> 'plats' AS plats,
    object ->> 'typ' AS typ, object ->> 'klass' AS klass, object ->> 'arrangör' AS arrangor,
    object ->> 'anordnare' AS anordnare,
    list_transform(
        from_json(object -> 'resultat', '[{
            "sök": "VARCHAR", "domare": ["VARCHAR"],
            "tabell": [{
                "placement": "BIGINT", "dog_call_name": "VARCHAR", "points": "BIGINT",
                "faults": "BIGINT", "time": "VARCHAR", "start_number": "BIGINT",
                "handler": "VARCHAR", "dog_full_name": "VARCHAR", "dog_breed": "VARCHAR"
            }]
        }]'),
        lambda item: struct_pack(
            sok := item."sök",
            domare := item.domare,
            tabell := list_transform(item.tabell, lambda e: struct_insert(e, time_text := e."time"))
        )
    ) AS resultat
FROM (
    SELECT file_name, written_at,
        unnest(objects) AS object, generate_subscripts(objects, 1) AS record_no
    FROM (${readable_files})
)
