-- The list of all entries of a record.
coalesce(flatten(list_transform(resultat, lambda result_set: result_set.tabell)), [])
