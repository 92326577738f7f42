"""Loading the telemetry tables from a folder of Parquet files.

Every table is read lazily, so Catalyst prunes columns and pushes filters into
the Parquet scan of whatever query uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "readings"
CATALOG = "sensor_catalog"
MESSAGES = "messages"
FEED_MESSAGES = "feed_messages"
POINTS = "series_points"
LATE_MARKS = "late_marks"
MOVE_TOTALS = "move_totals"
OPEN_DAYS = "open_days"
BUILDING_MESSAGES = "building_messages"
BUILDING_SENSORS = "building_sensors"

# Input feeds of the sensors and the topics the results are published to.
INPUT_FEEDS = ("min15", "day", "movementSensor")
RESULT_FEEDS = (
    "raw",
    "lateRejected",
    "aggDay15min",
    "aggDayDaily",
    "aggDayDiff",
    "leaks",
    "totalMovements",
)

# Columns whose equality marks two rows of a table as copies of one record.
COPY_KEYS = {
    READINGS: ["site", "seq"],
    MESSAGES: ["site", "topic", "partition", "offset"],
    FEED_MESSAGES: ["site", "topic", "partition", "offset"],
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, as stored."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column counted once.

    The aggregate runs a partial (map-side) step first, so a record repeated
    many times collapses before it is shuffled.
    """
    return df.distinct()


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings (site, feed, sensor, ts, value, seq), copies removed."""
    return distinct_rows(table(spark, folder, READINGS))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor catalog (site, sensor, aggregate, resource, role)."""
    return table(spark, folder, CATALOG)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw input messages with Kafka's columns, copies removed."""
    return distinct_rows(table(spark, folder, MESSAGES))


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Published result-feed messages, copies removed."""
    return distinct_rows(table(spark, folder, FEED_MESSAGES))


def series_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points already held by the time-series store."""
    return table(spark, folder, POINTS)


def late_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Late-filter marks saved when a stream stopped."""
    return table(spark, folder, LATE_MARKS)


def move_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Motion counters saved when a stream stopped."""
    return table(spark, folder, MOVE_TOTALS)
