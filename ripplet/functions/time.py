"""Event-time parsing and calendar helpers that do not depend on the session
time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of event times held as text: whole seconds, no zone.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_MILLIS_PER_DAY = 86_400_000
# Largest epoch-milliseconds value a timestamp can hold (microseconds in a long).
_MAX_MILLIS = 9_223_372_036_854_775


def parse_event_time(col: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Parse zone-less text as a UTC timestamp; anything else gives null.

    The text is pinned to UTC by appending an explicit offset, so the result
    is the same instant whatever the session time zone.  Text with a fraction
    of a second, a ``T`` separator or trailing characters does not match the
    layout and gives null rather than an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(fmt + " Z"))


def utc_date_from_millis(col: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds value; null, or a value no
    date can hold, gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / F.lit(_MILLIS_PER_DAY)).try_cast("int"))


def timestamp_from_millis(col: Column | str) -> Column:
    """Timestamp of an epoch-milliseconds value; null, or a value no
    timestamp can hold, gives null instead of an error."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(c))


def epoch_zero() -> Column:
    """The timestamp 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(F.lit(0))
