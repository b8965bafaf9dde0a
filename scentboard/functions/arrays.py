"""Helpers that extend Spark's array functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    nvl,
    sequence,
    split,
    transform,
    try_element_at,
)


def array_literal(values: Sequence[float], element_type: str = "double") -> Column:
    """Build an array literal from one or more numbers.

    The values are sent to the JVM as one string and parsed once, which is far faster than sending
    them individually.
    """
    return split(lit(" ".join(map(repr, values))), " ").cast(f"array<{element_type}>")


def size_of(items: Column | str) -> Column:
    """Return the array size as a bigint, or 0 for a null array."""
    return coalesce(array_size(items), lit(0)).cast("bigint")


def find_first(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies ``predicate``, or null."""
    return get(F.filter(items, predicate), 0)


def last_element(items: Column | str) -> Column:
    """Return the last element, or null."""
    return try_element_at(items, lit(-1))


def sum_by(items: Column | str, value_fn: Callable[[Column], Column]) -> Column:
    """Sum the integer ``value_fn`` of each element, ignoring nulls; 0 if there are no values."""
    zero = lit(0).cast("bigint")
    total = aggregate(
        items, zero, lambda acc, item: acc + coalesce(value_fn(item), zero)
    )
    return coalesce(total, zero)


def let_bind(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return ``expression(value)``, evaluating an expensive ``value`` only once."""
    return get(transform(array(value), expression), 0)


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums by recursive doubling; appending would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(sums, lambda x, i: x + nvl(get(sums, i - offset), lit(0)))

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(array_size(items) + 1).cast("int"))
        return aggregate(levels, items, scan_step)

    return let_bind(values, scan)
