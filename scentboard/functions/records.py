"""Per-record metrics for nested competition records, computed without exploding them."""

from collections.abc import Callable

from pyspark.sql import Column

from scentboard.functions.arrays import size_of, sum_by


def count_entries() -> Column:
    """Count the entries across all the record's result sets."""
    return sum_by("resultat", lambda result_set: size_of(result_set["tabell"]))


def sum_over_entries(value_fn: Callable[[Column], Column]) -> Column:
    """Sum the integer ``value_fn`` of every entry in the record, ignoring nulls."""
    return sum_by("resultat", lambda result_set: sum_by(result_set["tabell"], value_fn))
