-- The searches that have a real date.
SELECT *, ${date_of left(datum, 10)} AS held_on FROM participants WHERE held_on IS NOT NULL
