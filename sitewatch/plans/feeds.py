"""The raw feed and the jobs that publish result feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.operators import lateness


def raw_rows(flagged: DataFrame, readings: DataFrame) -> DataFrame:
    """Accepted 15-minute readings plus every meter and motion reading with a
    time; duplicates stay. Columns site, seq, feed, sensor, sensor_name, ts, value."""
    interval = lateness.accepted(flagged).select(
        "site", "seq", F.lit("min15").alias("feed"), "sensor", "ts", "value"
    )
    others = readings.where(F.col("feed").isin("day", "movementSensor") & F.col("ts").isNotNull()).select(
        "site", "seq", "feed", "sensor", "ts", "value"
    )
    return interval.unionByName(others).withColumn("sensor_name", F.col("sensor"))
