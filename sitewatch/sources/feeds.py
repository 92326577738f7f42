"""The seven result feeds: publishing them as keyed JSON messages and reading
them back.

On the wire every date is epoch milliseconds and every key is the sensor name
as JSON text (quotes included), except the leaks feed, keyed by the bare leak
type. ``to_json`` leaves null fields out, which gives the two record shapes of
the daily-aggregate feed from one union table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.functions import epoch_millis, from_epoch_millis, series_label

MESSAGE_COLUMNS = ["site", "topic", "key", "value"]

# Per feed: the field holding the point's time and the field used as its tag.
TIME_FIELD = {
    "raw": "produceDate",
    "lateRejected": "produceDate",
    "aggDay15min": "aggregationDate",
    "aggDayDaily": "maxDate",
    "aggDayDiff": "diffDate",
    "leaks": "leakDate",
    "totalMovements": "totalMovesDate",
}
TAG_FIELD = {
    "raw": "sensorName",
    "lateRejected": "sensorName",
    "aggDay15min": "sensorName",
    "aggDayDaily": "sensorName",
    "aggDayDiff": "sensorName",
    "leaks": "leakType",
}


def quoted(name) -> Column:
    """A message key: the name as JSON text."""
    return F.concat(F.lit('"'), F.col(name) if isinstance(name, str) else name, F.lit('"'))


def _message(df: DataFrame, topic: str, key: Column, fields: list[Column], extra=()) -> DataFrame:
    return df.select(
        "site",
        *extra,
        F.lit(topic).alias("topic"),
        key.alias("key"),
        F.to_json(F.struct(*fields)).alias("value"),
    )


def raw_messages(raw: DataFrame, topic: str = "raw", name: str = "sensor_name") -> DataFrame:
    """Raw or late-rejected readings (site, seq, sensor, ts, value, name) as
    messages with value, produceDate and sensorName."""
    return _message(
        raw,
        topic,
        quoted("sensor"),
        [
            F.col("value").alias("value"),
            epoch_millis("ts").alias("produceDate"),
            F.col(name).alias("sensorName"),
        ],
        extra=["seq"],
    )


def daily_aggregate_messages(aggregates: DataFrame) -> DataFrame:
    """Daily-aggregate records: average shape or sum shape, by which fields are set."""
    return _message(
        aggregates,
        "aggDay15min",
        quoted("sensor"),
        [
            F.col("added_values").alias("addedValues"),
            F.col("count").alias("count"),
            F.col("avg_measurement").alias("avgMeasurement"),
            F.col("sum").alias("sum"),
            epoch_millis(F.col("day").cast("timestamp")).alias("aggregationDate"),
            F.col("sensor").alias("sensorName"),
        ],
    )


def daily_max_messages(maxima: DataFrame) -> DataFrame:
    """Daily maxima with the time of the last reading."""
    return _message(
        maxima,
        "aggDayDaily",
        quoted("sensor"),
        [F.col("max_value").alias("maxValue"), epoch_millis("last_ts").alias("maxDate"), F.col("sensor").alias("sensorName")],
    )


def daily_diff_messages(diffs: DataFrame) -> DataFrame:
    """Day-over-day differences; on the wire previousValue is the day's
    reading and currentValue the difference."""
    return _message(
        diffs,
        "aggDayDiff",
        quoted("sensor"),
        [
            F.col("reading").alias("previousValue"),
            F.col("delta").alias("currentValue"),
            epoch_millis("last_ts").alias("diffDate"),
            F.col("sensor").alias("sensorName"),
        ],
    )


def leak_messages(leaks: DataFrame) -> DataFrame:
    """Leaks keyed by the bare resource name."""
    return _message(
        leaks,
        "leaks",
        F.col("resource"),
        [
            F.col("leak").alias("leak"),
            epoch_millis(F.col("day").cast("timestamp")).alias("leakDate"),
            F.col("resource").alias("leakType"),
        ],
    )


def moves_messages(moves: DataFrame, sensor: str = "moveDetection") -> DataFrame:
    """Running motion totals."""
    return _message(
        moves,
        "totalMovements",
        quoted(F.lit(sensor)),
        [epoch_millis("ts").alias("totalMovesDate"), F.col("total_moves").alias("totalMoves")],
        extra=["seq"],
    )


def write_feed(messages: DataFrame, path: str) -> None:
    """Add messages to a feed folder, one subfolder per topic (Parquet,
    Kafka's columns). Existing messages are never removed."""
    messages.write.mode("append").partitionBy("topic").parquet(path)


def write_feed_to_kafka(messages: DataFrame, servers: str) -> None:
    """Publish messages to the brokers (needs the Spark Kafka connector)."""
    (
        messages.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .save()
    )


def parse_records(feed_messages: DataFrame) -> DataFrame:
    """Feed messages with the members of their JSON value in ``rec`` instead of the value;
    those whose value does not parse are left out. Each value is parsed once."""
    rec = F.from_json(F.col("value").cast("string"), "map<string, variant>")
    rest = [c for c in feed_messages.columns if c not in ("key", "value")]
    # A one-element inline keeps the parse a single step, so later filters
    # and columns read its result instead of repeating the parse.
    return feed_messages.select(*rest, F.inline(F.array(F.struct(rec.alias("rec"))))).where(F.col("rec").isNotNull())


def _is_number(member: Column) -> Column:
    """Whether a member is a number; a quoted one is text."""
    return F.schema_of_variant(member).rlike("^(BIGINT|DOUBLE|DECIMAL)")


def number(name) -> Column:
    """A numeric member of a parsed record, exponent form included."""
    member = F.col("rec")[name]
    return F.when(_is_number(member), F.variant_get(member, "$", "double"))


def text(name) -> Column:
    """A member of a parsed record as text."""
    return F.try_variant_get(F.col("rec")[name], "$", "string")


def _lookup(mapping: dict[str, str]) -> Column:
    """A literal map column, for looking up a per-feed name by topic."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def _series_of_topic(tag: Column) -> Column:
    """Series name of a record from its tag, the sensor's name or the kind of leak."""
    return series_label("topic", tag, tag)


def to_points(feed_messages: DataFrame, keep=("timestamp", "partition")) -> DataFrame:
    """One point row per numeric field of each parsed result record.

    measurement comes from the feed and the sensor name (``series_label``),
    time from the feed's date field, the tag from sensorName or leakType.
    Every numeric field but the time field becomes a (field, value) row.
    """
    keep = [c for c in keep if c in feed_messages.columns]
    time_field, tag_key = _lookup(TIME_FIELD)[F.col("topic")], _lookup(TAG_FIELD)[F.col("topic")]
    fields = F.transform(
        F.filter(F.map_entries("rec"), lambda e: _is_number(e["value"]) & (e["key"] != time_field)),
        lambda e: F.struct(e["key"].alias("field"), F.variant_get(e["value"], "$", "double").alias("value")),
    )
    p = parse_records(feed_messages.where(F.col("topic").isin(*TIME_FIELD))).select(
        "site",
        "topic",
        "offset",
        *keep,
        tag_key.alias("tag_key"),
        text(tag_key).alias("tag_value"),
        from_epoch_millis(number(time_field).cast("bigint")).alias("time"),
        F.inline(fields),
    )
    return p.select(
        "site", "topic", "offset", *keep, _series_of_topic(F.col("tag_value")).alias("measurement"), "tag_key", "tag_value", "field", "time", "value"
    )


def _position(feed_messages: DataFrame) -> list[str]:
    return [c for c in ("partition", "offset") if c in feed_messages.columns]


def series_names(feed_messages: DataFrame) -> DataFrame:
    """Stored series name of every parsable result message."""
    tag = text(_lookup(TAG_FIELD)[F.col("topic")])
    return parse_records(feed_messages).select("site", "topic", *_position(feed_messages), _series_of_topic(tag).alias("name"))


def read_daily_aggregates(feed_messages: DataFrame) -> DataFrame:
    """The daily-aggregate feed back as one typed table of both record shapes."""
    p = parse_records(feed_messages.where(F.col("topic") == "aggDay15min")).select(
        "site",
        *_position(feed_messages),
        text("sensorName").alias("sensor"),
        from_epoch_millis(number("aggregationDate").cast("bigint")).alias("day"),
        F.when(number("sum").isNotNull(), F.lit("sum")).otherwise(F.lit("avg")).alias("kind"),
        number("addedValues").alias("added_values"),
        number("count").cast("bigint").alias("count"),
        number("avgMeasurement").alias("avg_measurement"),
        number("sum").alias("sum"),
    )
    return p.where(F.col("day").isNotNull() & F.col("sensor").isNotNull())
