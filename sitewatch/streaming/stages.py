"""Streaming stages of the telemetry application.

Every stage turns one or more streaming DataFrames into one; keyed state lives
in ``applyInPandasWithState`` (``streaming.state``), grouped by the key whose
history it needs, so the state of a site or sensor sits on one executor and
moves with its checkpoint. No stage relies on a global watermark to decide
lateness: each key's own high-water mark decides, as in the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from sitewatch.operators import catalog as cat
from sitewatch.sources import feeds, messages as msg
from sitewatch.streaming import state as st

READINGS_SCHEMA = "site bigint, feed string, sensor string, ts timestamp, value double, seq bigint"
READINGS_COLUMNS = ["site", "feed", "sensor", "ts", "value", "seq"]
MESSAGES_SCHEMA = (
    "site bigint, topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
)
# Arrival order of readings (their seq) and of decoded broker messages.
SEQ_ORDER = ["seq"]
MESSAGE_ORDER = ["timestamp", "partition", "offset"]

_TYPES = {"seq": "bigint", "timestamp": "timestamp", "partition": "int", "offset": "bigint"}

AGGREGATE_SCHEMA = (
    "site bigint, sensor string, day date, kind string, added_values double, count bigint,"
    " avg_measurement double, sum double"
)
METER_SCHEMA = (
    "site bigint, sensor string, record string, day date, max_value double, reading double,"
    " delta double, last_ts timestamp"
)
LEAK_SCHEMA = "site bigint, leak_type string, day date, leak double, meters int"
DECODED_SCHEMA = (
    "site bigint, feed string, sensor string, ts timestamp, value double, partition int, offset bigint,"
    " timestamp timestamp, reason string"
)


def _order_schema(order: list[str]) -> str:
    return ", ".join(f"{c} {_TYPES[c]}" for c in order)


def flagged_schema(order: list[str] = SEQ_ORDER) -> str:
    """Columns of flagged readings."""
    return f"site bigint, sensor string, {_order_schema(order)}, ts timestamp, value double, high_water timestamp, is_rejected boolean"


def moves_schema(order: list[str] = SEQ_ORDER) -> str:
    """Columns of motion events with their running count."""
    return f"site bigint, {_order_schema(order)}, ts timestamp, total_moves bigint"


def decode_stage(messages: DataFrame) -> DataFrame:
    """Decode messages; bad ones keep their reason (readings have none).

    Copies of one message (same site, topic, partition and offset) are
    dropped by the offsets already seen of its partition, kept as ranges. No
    clock is involved, so a site that lags behind the others loses nothing.
    """
    d = msg.with_decoded(messages)
    rows = d.select(
        "site",
        F.col("topic").alias("feed"),
        "sensor",
        F.when(F.col("reason").isNull(), F.col("ts")).alias("ts"),
        F.when(F.col("reason").isNull(), F.col("reading")).alias("value"),
        "partition",
        "offset",
        "timestamp",
        "reason",
    )
    return rows.groupBy("site", "feed", "partition").applyInPandasWithState(
        st.unseen_fn(), DECODED_SCHEMA, "ranges string", "append", GroupStateTimeout.NoTimeout
    )


def leak_stage(aggregates: DataFrame, meter_days: DataFrame, catalog: DataFrame) -> DataFrame:
    """Leaks from closed daily sums of the devices and closed meter
    differences, joined per (site, resource) in keyed state. A day is given
    again, with a greater number of ``meters``, when another meter adds to it."""
    c = cat.clean_catalog(catalog).where(F.col("resource").isin(*cat.RESOURCES))
    devices = c.where(F.col("role") == cat.DEVICE).select("site", "sensor", "resource")
    meters = c.where(F.col("role") == cat.METER).select("site", "sensor", "resource")
    expected = c.groupBy("site", "resource").agg(
        F.count(F.when(F.col("role") == cat.DEVICE, 1)).alias("expected_devices"),
        F.count(F.when(F.col("role") == cat.METER, 1)).alias("expected_meters"),
    )
    sums = (
        aggregates.where(F.col("kind") == "sum")
        .join(devices, ["site", "sensor"], "inner")
        .select("site", "resource", F.lit("sum").alias("kind"), "day", "sensor", F.col("sum").alias("amount"))
    )
    deltas = (
        meter_days.where(F.col("record") == "diff")
        .join(meters, ["site", "sensor"], "inner")
        .select("site", "resource", F.lit("delta").alias("kind"), "day", "sensor", F.col("delta").alias("amount"))
    )
    rows = sums.unionByName(deltas).join(expected, ["site", "resource"], "inner")
    return rows.groupBy("site", "resource").applyInPandasWithState(
        st.leak_join_fn(), LEAK_SCHEMA, "pending string", "append", GroupStateTimeout.NoTimeout
    )


def latest_leaks(leaks: DataFrame) -> DataFrame:
    """The last leak given for each site, resource and day: that of the most meters."""
    last = leaks.groupBy("site", "leak_type", "day").agg(F.max_by("leak", "meters").alias("leak"))
    return last.select("site", "leak_type", "day", "leak")


def publish_stage(flagged, aggregates, meter_days, leaks, moves, readings) -> DataFrame:
    """Every result as a keyed JSON message of its feed (the seven topics)."""
    raw_acc = flagged.where(~F.col("is_rejected")).select("site", "sensor", "ts", "value")
    raw_other = readings.where(
        F.col("feed").isin("day", "movementSensor") & F.col("ts").isNotNull() & F.col("value").isNotNull()
    ).select("site", "sensor", "ts", "value")
    raw = raw_acc.unionByName(raw_other).withColumn("sensor_name", F.col("sensor")).withColumn("seq", F.lit(None))
    rej = (
        flagged.where(F.col("is_rejected"))
        .select("site", "sensor", "ts", "value")
        .withColumn("sensor_name", F.concat(F.lit("LateRejected_"), F.col("sensor")))
        .withColumn("seq", F.lit(None))
    )
    out = [
        feeds.raw_messages(raw),
        feeds.raw_messages(rej, topic="lateRejected"),
        feeds.daily_aggregate_messages(aggregates),
        feeds.daily_max_messages(meter_days.where(F.col("record") == "max")),
        feeds.daily_diff_messages(meter_days.where(F.col("record") == "diff")),
        feeds.leak_messages(leaks.withColumnRenamed("leak_type", "resource")),
        feeds.moves_messages(moves.where(F.col("ts").isNotNull()).withColumn("seq", F.lit(None))),
    ]
    res = out[0].select(*feeds.MESSAGE_COLUMNS)
    for o in out[1:]:
        res = res.unionByName(o.select(*feeds.MESSAGE_COLUMNS))
    return res
