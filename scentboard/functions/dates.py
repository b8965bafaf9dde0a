"""Parse free-text competition dates and truncate timestamps in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    timestamp_seconds,
    translate,
    trunc,
    unix_seconds,
    when,
)


def real_date(text: Column) -> Column:
    """Parse a string that is exactly a valid ``YYYY-MM-DD`` date; return null otherwise."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def held_on(datum: Column | str = "datum") -> Column:
    """Parse the leading date in ``datum``, ignoring trailing characters such as a comma."""
    return real_date(substring(datum, 1, len("YYYY-MM-DD")))


def parse_short_date(text: Column) -> Column:
    """Parse a string that is exactly a valid ``YY/M/D`` date in 20YY; return null otherwise."""
    full_date = concat(lit("20"), translate(text, "/", "-"))
    return when(
        text.rlike(r"\A[0-9]{2}/[0-9]{1,2}/[0-9]{1,2}\z"), full_date.try_cast("date")
    )


def trunc_to_utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(timestamp) / 86_400).cast("int")
    return trunc(date_from_unix_date(epoch_days), "month")


def trunc_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the UTC hour, regardless of the session time zone."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, 3600))
