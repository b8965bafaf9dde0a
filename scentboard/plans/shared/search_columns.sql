-- The 17 columns of the analysis form, from a row of entries_of.
coalesce(klass, '') AS klass, coalesce(datum, '') AS datum, coalesce(plats, '') AS plats,
coalesce(typ, '') AS typ, coalesce(arrangor, '') AS arrangor, coalesce(anordnare, '') AS anordnare,
coalesce(result_set.sok, '') AS typ_av_sok,
coalesce(array_to_string(result_set.domare, ', '), '') AS domare,
coalesce(entry.handler, '') AS forare, coalesce(entry.dog_call_name, '') AS hund_namn,
coalesce(entry.dog_full_name, '') AS stamtavlenamn, coalesce(entry.dog_breed, '') AS hundras,
entry.start_number AS start_position, entry.placement AS placering, entry.points AS poang,
entry.faults AS fel, ${seconds_of entry.time_text} AS tid
