"""Time helpers. All of them assume a UTC session (see ``session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
MONTH_FORMAT = "yyyy-MM"
_TIME_TEXT_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC; values
# outside cannot be shown as a four-digit-year time and read as null.
_EPOCH_MIN = -62135596800.0
_EPOCH_MAX = 253402300799.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_time(epoch_seconds) -> Column:
    """Epoch seconds (whole or fractional) to a timestamp, to the microsecond."""
    e = _col(epoch_seconds).cast("double")
    return F.when(e.between(_EPOCH_MIN, _EPOCH_MAX), F.timestamp_seconds(e))


def format_time(epoch_seconds) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` text, fraction dropped."""
    return F.date_format(epoch_to_time(F.floor(_col(epoch_seconds))), TIME_TEXT_FORMAT)


def month_key(epoch_seconds) -> Column:
    """Calendar month ``yyyy-MM`` of epoch seconds."""
    return F.date_format(epoch_to_time(epoch_seconds), MONTH_FORMAT)


def month_of(ts) -> Column:
    """Calendar month ``yyyy-MM`` of a timestamp."""
    return F.date_format(_col(ts), MONTH_FORMAT)


def parse_time(text) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a time; anything else is null.

    Two digits per field are required, and the text must name a real
    calendar time (``2024-02-30 00:00:00`` is null). Never raises.
    """
    t = _col(text)
    return F.when(t.rlike(_TIME_TEXT_SHAPE), F.try_to_timestamp(t, F.lit(TIME_TEXT_FORMAT)))


def to_day(ts) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))
