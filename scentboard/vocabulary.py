"""Domain constants used by the results site and the dashboard."""

# Competition types: all searches of one type, or one search of each type.
SINGLE_ELEMENT = "TEM"
ALL_ELEMENTS = "TSM"
COMPETITION_TYPES = (SINGLE_ELEMENT, ALL_ELEMENTS)

# Competition classes, from lowest to highest.
CLASSES = ("NW1", "NW2", "NW3", "ELIT")

# Search types (containers, indoors, outdoors, vehicles) and the label for the overall results.
SEARCH_TYPES = ("Behållare", "Inomhus", "Utomhus", "Fordon")
TOTAL = "total"

# Maximum scores for a single search and for a whole competition.
MAX_SEARCH_SCORE = 25
MAX_TOTAL_SCORE = 100

# Placeholders for an unnamed judge and for any dog without a pedigree.
UNKNOWN_JUDGE = "okänd"
UNREGISTERED_DOG = "Oregistrerad"

# Pedigree names that do not uniquely identify a dog.
ANONYMOUS_DOGS = ("", UNREGISTERED_DOG)

# The sidebar option that disables a filter.
ALL = "All"
