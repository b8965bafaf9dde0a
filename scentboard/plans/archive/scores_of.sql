-- The dog, search type and points of all entries of a record.
flatten(list_transform(resultat, lambda result_set: list_transform(
    result_set.tabell, lambda e: {'dog': e.dog_full_name, 'sok': result_set.sok, 'points': e.points}
)))
