SELECT strftime(
        make_timestamp(epoch_us(max(collected_at) OVER ())), 'competition_results_%Y%m%d_%H%M%S'
    ) AS run_name,
    url, datum, plats, typ, klass, arrangor, anordnare,
    coalesce(len(resultat), 0) AS result_sets,
    coalesce(len(flatten(list_transform(resultat, lambda s: s.domare))), 0) AS judges,
    len(all_entries) AS entries,
    len(list_filter(all_entries, lambda e: e.time_text IS NOT NULL)) AS timed,
    coalesce(list_sum(list_transform(all_entries, lambda e: e.points)), 0)::BIGINT AS total_points
FROM (SELECT *, ${all_entries} AS all_entries FROM competitions)
