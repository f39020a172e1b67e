"""UTC time expressions.

Spark's built-in calendar functions depend on the session time zone. These use epoch offsets instead, so
jobs give the same result in any session without changing its configuration.

An *hour bucket* (or *slot*) is a whole UTC hour, numbered from the epoch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range of a SQL timestamp.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; out-of-range values become null."""
    seconds = _to_column(seconds)
    return F.when(seconds.between(*_EPOCH_RANGE), F.timestamp_seconds(seconds))


def to_time_bucket(time: ColumnOrName, hours: int = 1) -> Column:
    """Return the index of the ``hours``-hour bucket containing ``time``, counted from the epoch."""
    return F.floor(F.unix_seconds(time) / (hours * SECONDS_PER_HOUR))


def hour_bucket_to_timestamp(hour_bucket: ColumnOrName) -> Column:
    return F.timestamp_seconds(_to_column(hour_bucket).cast("long") * SECONDS_PER_HOUR)


def floor_to_hour(time: ColumnOrName) -> Column:
    return hour_bucket_to_timestamp(to_time_bucket(time))


def is_on_hour(time: ColumnOrName = "timestamp") -> Column:
    return F.unix_micros(time) % MICROS_PER_HOUR == 0


def add_hours(time: ColumnOrName, hours: Column | int) -> Column:
    """Add elapsed hours to ``time``, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(time) + hours * MICROS_PER_HOUR)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(to_time_bucket(time, 24).cast("int"))


def utc_hour(time: ColumnOrName) -> Column:
    return F.pmod(to_time_bucket(time), 24)


def utc_month_start(time: ColumnOrName) -> Column:
    """Return the first day of the UTC month containing ``time``."""
    return F.trunc(utc_date(time), "month")


def date_to_epoch(date: ColumnOrName) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return F.unix_date(date).cast("long") * SECONDS_PER_DAY


def calendar_parts(time: ColumnOrName = "timestamp") -> dict[str, Column]:
    """Return expressions for the feature table's ``hour``, ``day`` and ``month`` columns."""
    date = utc_date(time)
    return {
        "hour": utc_hour(time),
        "day": F.dayofmonth(date).cast("long"),
        "month": F.month(date).cast("long"),
    }
