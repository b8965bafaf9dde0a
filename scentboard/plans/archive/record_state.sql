-- A record's details and results as two texts, which are equal exactly if those are.
to_json([datum, plats, typ, klass, arrangor, anordnare])::VARCHAR AS details,
to_json([list_transform(resultat, lambda item: {
    'sok': item.sok,
    'domare': item.domare,
    'tabell': list_transform(item.tabell, lambda e: {
        'numbers': [e.placement, e.points, e.faults, e.start_number],
        'texts': [e.dog_call_name, e.time_text, e.handler, e.dog_full_name, e.dog_breed]
    })
})])::VARCHAR AS results
