"""Filter searches by sidebar selection, or aggregate over all possible selections at once."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from scentboard.functions.dates import held_on
from scentboard.vocabulary import ALL, ANONYMOUS_DOGS

OPTIONAL_FILTERS = ("typ", "klass", "domare", "hundras")


@dataclass(frozen=True)
class Selection:
    """A filter on search type and, optionally, competition type, class, judge panel and breed.

    The search type cannot be ``All``: totals are stored alongside the searches they sum, so
    aggregating across search types would double count. ``domare`` is a panel's full joined text.
    """

    typ_av_sok: str
    typ: str = ALL
    klass: str = ALL
    domare: str = ALL
    hundras: str = ALL

    def __post_init__(self) -> None:
        if self.typ_av_sok in (None, ALL):
            raise ValueError("a selection needs one search type")

    def matches(self) -> Column:
        """Return a predicate that is true for searches matching all five filters."""
        return (col("typ_av_sok") == self.typ_av_sok) & self._meets(OPTIONAL_FILTERS)

    def in_dog_report(self) -> Column:
        """Return the dog report's predicate, which filters only on competition type and class."""
        return self._meets(("typ", "klass"))

    def _meets(self, filters: Sequence[str]) -> Column:
        selected = {name: getattr(self, name) for name in filters}
        predicates = [
            col(name) == value
            for name, value in selected.items()
            if value not in (None, ALL)
        ]
        return reduce(and_, predicates, lit(True))


def filter_by_selections(
    searches: DataFrame, selections: Sequence[Selection]
) -> DataFrame:
    """Apply several selections in one scan, tagging each match with a 1-based ``selection_no``."""
    predicates = [selection.matches() for selection in selections]
    numbers = array(
        *[
            when(predicate, number)
            for number, predicate in enumerate(predicates, start=1)
        ]
    )
    matching = searches.filter(reduce(or_, predicates))
    numbered = matching.select(explode(numbers).alias("selection_no"), "*")
    return numbered.filter(col("selection_no").isNotNull())


def aggregate_by_selection(
    df: DataFrame,
    group_columns: Sequence[str],
    cube_columns: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Aggregate by ``group_columns`` and a cube of ``cube_columns``, labelling subtotals ``All``.

    A stored value of ``All`` counts towards the subtotal and gets no row of its own. Every row is
    exploded into all its selections, so pre-aggregate the input as far as possible. If it is
    partitioned by ``group_columns``, the exploded rows are not shuffled.
    """
    for name in cube_columns:
        values = when(col(name) == ALL, array(name)).otherwise(array(name, lit(ALL)))
        df = df.withColumn(name, explode(values))
    return df.groupBy(*group_columns, *cube_columns).agg(*aggregates)


def drop_null_measures(searches: DataFrame, *measures: str) -> DataFrame:
    """Drop searches in which any of the given measures is null."""
    return searches.filter(reduce(and_, [col(name).isNotNull() for name in measures]))


def filter_named_dogs(searches: DataFrame) -> DataFrame:
    """Keep searches whose pedigree name identifies a single dog."""
    return searches.filter(~col("stamtavlenamn").isin(*ANONYMOUS_DOGS))


def filter_valid_dates(searches: DataFrame) -> DataFrame:
    """Keep searches whose ``datum`` starts with a valid date, and add that date as ``held_on``."""
    # Exploding a single-element array stops Spark from parsing each date again for the filter.
    return drop_null_measures(
        searches.withColumn("held_on", explode(array(held_on()))), "held_on"
    )
