"""Parse duration strings such as ``03:07,25``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    lit,
    nvl,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    rint,
    rpad,
    split,
    transform,
    try_element_at,
    when,
    zip_with,
)

from scentboard.functions.arrays import let_bind

_TIME_COMPONENT_PATTERN = r"(?:[0-9]++(?:,[0-9]*+)?+|,[0-9]++)"
_DURATION_PATTERN = (
    rf"\A{_TIME_COMPONENT_PATTERN}(?::{_TIME_COMPONENT_PATTERN}){{0,2}}\z"
)
_CENTISECOND_PATTERN = r"\A[0-9:]{1,9}(?:,[0-9]{0,2})?\z"

# The widest integral decimal that Spark can convert from hours to centiseconds without overflow.
_EXACT_DECIMAL_TYPE = "decimal(26, 0)"


def _pieces(text: Column) -> Column:
    return split(
        when(text.rlike(_DURATION_PATTERN), replace(text, lit(","), lit("."))), ":"
    )


def _to_seconds(parts: Column, data_type: str) -> Column:
    hours, minutes, seconds = (
        try_element_at(parts, lit(index)) for index in (-3, -2, -1)
    )
    hours, minutes = (
        coalesce(part, lit("0")).try_cast(data_type) for part in (hours, minutes)
    )
    return hours * 3600 + minutes * 60 + seconds.try_cast(data_type)


def clock_seconds(text: Column) -> Column:
    """Parse ``S``, ``M:S`` or ``H:M:S`` into seconds; any other text yields null, never NaN.

    Each part must have at least one digit and at most one decimal comma.
    """
    return _to_seconds(_pieces(text), "double")


def _fractional_millis(parts: Column) -> Column:
    """Return the milliseconds contributed by the fractional digits of all parts, rounded down.

    Uses long multiplication on three-digit (base-1000) limbs, so even the last digit can carry.
    """
    zero = lit(0).cast("bigint")

    def accumulate_part(limbs: Column, part: Column) -> Column:
        def multiply_add(limb: Column, digits: Column) -> Column:
            return 60 * nvl(limb, zero) + nvl(rpad(digits, 3, "0").cast("bigint"), zero)

        fraction = regexp_replace(part, r"\A[0-9]*", "")
        return zip_with(
            limbs, regexp_extract_all(fraction, lit("[0-9]{1,3}"), 0), multiply_add
        )

    limbs = aggregate(parts, array(zero), accumulate_part)
    return aggregate(reverse(limbs), zero, lambda acc, limb: limb + floor(acc / 1000))


def clock_hundredths(text: Column) -> Column:
    """Parse a duration into whole centiseconds, rounding half up.

    All digits are used, so ties are detected exactly. Falls back to floating-point arithmetic only
    for durations so large that a double could not resolve centiseconds anyway.
    """

    def to_centiseconds(parts: Column) -> Column:
        integer_parts = transform(
            parts, lambda part: regexp_replace(part, r"\..*", ".0")
        )
        exact = _to_seconds(integer_parts, _EXACT_DECIMAL_TYPE) * 100 + floor(
            (_fractional_millis(parts) + 5) / 10
        )
        return coalesce(exact.cast("double"), _to_seconds(parts, "double") * 100)

    fast_path = when(text.rlike(_CENTISECOND_PATTERN), rint(clock_seconds(text) * 100))
    return fast_path.otherwise(let_bind(_pieces(text), to_centiseconds))
