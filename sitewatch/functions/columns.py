"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Times are interpreted in the session time zone, which
``sitewatch.session.prepare`` pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of a reading's produceDate: local date-time text, read as UTC.
READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
READING_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Exact decimal type used to add readings, so sums do not depend on the order
# in which partitions are combined.
EXACT = "decimal(30,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_sensor_key(key) -> Column:
    """Sensor name from a JSON-encoded message key: every double quote removed."""
    return F.translate(_col(key).cast("string"), '"', "")


def parse_reading_time(text) -> Column:
    """Timestamp of ``yyyy-MM-dd HH:mm:ss`` text; null unless it has exactly
    that shape and names a real date and time."""
    t = _col(text)
    return F.when(
        t.rlike(READING_TIME_SHAPE), F.try_to_timestamp(t, F.lit(READING_TIME_FORMAT))
    )


def day_start(ts) -> Column:
    """Midnight (UTC) of the timestamp's day."""
    return F.date_trunc("day", _col(ts))


def day_of(ts) -> Column:
    """UTC calendar day of a timestamp, as a date."""
    return F.to_date(_col(ts))


def day_key(ts) -> Column:
    """Text key of the day, ``yyyy-MM-dd 00:00:00``."""
    return F.date_format(day_start(ts), READING_TIME_FORMAT)


def round2(x) -> Column:
    """Round a double to two decimals, ties to even on its exact binary value.

    ``format_number`` with pattern ``0.00`` formats the exact binary value with
    half-even rounding (2.675 -> 2.67, 2.665 -> 2.67, 0.125 -> 0.12). Adding
    0.0 turns a negative zero into 0.0.
    """
    return F.call_function("format_number", _col(x), F.lit("0.00")).try_cast("double") + F.lit(0.0)


def round2_decimal(d) -> Column:
    """Round an exact decimal to two places, ties to even, as a double."""
    return F.bround(_col(d), 2).cast("double") + F.lit(0.0)


def exact(x) -> Column:
    """A reading's value as an exact decimal for summing."""
    return _col(x).cast(EXACT)


def epoch_millis(ts) -> Column:
    """Whole milliseconds since the epoch, rounded toward negative infinity."""
    return F.unix_millis(_col(ts))


def from_epoch_millis(ms) -> Column:
    """Timestamp of epoch milliseconds."""
    return F.timestamp_millis(_col(ms))


# Series names the storage relay gives each result feed: a prefix per feed,
# the sensor name, or the leak type with a suffix.
SERIES_PREFIX = {
    "aggDay15min": "aggDay15min_",
    "aggDayDaily": "aggDayDaily_",
    "aggDayDiff": "aggDayDiff_",
}
LEAK_SUFFIX = "_leak"
MOVES_SERIES = "Total_moves"


def series_label(topic, sensor_name, leak_type) -> Column:
    """Stored series name of a published record."""
    t = _col(topic)
    name = _col(sensor_name)
    expr = F.when(t.isin("raw", "lateRejected"), name)
    for feed, prefix in SERIES_PREFIX.items():
        expr = expr.when(t == feed, F.concat(F.lit(prefix), name))
    expr = expr.when(t == "leaks", F.concat(_col(leak_type), F.lit(LEAK_SUFFIX)))
    return expr.when(t == "totalMovements", F.lit(MOVES_SERIES))
