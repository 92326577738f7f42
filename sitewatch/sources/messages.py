"""Decoding raw sensor messages into typed readings.

A message carries Kafka's columns: ``key`` is the sensor name as JSON text
(quotes included) and ``value`` a JSON object with ``produceDate``
(``yyyy-MM-dd HH:mm:ss``, UTC) and ``value`` (a number or a numeric string).
Messages that cannot be decoded are routed to a quarantine with the reason,
or make the job fail when that is asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.functions import clean_sensor_key, parse_reading_time

# Both fields are read as text: a double field would silently turn the
# numeric strings the sensors send into nulls. A number token read into a
# string field keeps its numeric text.
PAYLOAD_SCHEMA = "produceDate string, value string, _corrupt_record string"
PAYLOAD_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}

# A numeric reading: optional sign, digits with an optional fraction, optional
# exponent. Anything else (empty, "n/a", NaN, Infinity) is not a reading.
NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Greatest size of a reading: sums of so large values still fit the exact types.
LARGEST_READING = 1e12

QUARANTINE_COLUMNS = ["site", "topic", "partition", "offset", "reason"]
READING_COLUMNS = ["site", "feed", "sensor", "ts", "value", "partition", "offset"]


def parse_payload(value) -> Column:
    """Struct (produceDate, value, _corrupt_record) of a message value."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.from_json(text, PAYLOAD_SCHEMA, PAYLOAD_OPTIONS)


def with_decoded(messages: DataFrame) -> DataFrame:
    """Messages with their decoded fields and, for bad ones, the reason.

    The payload is parsed once per message: each step's result is produced
    by a one-element ``inline``, which the optimizer keeps as a row source
    instead of copying the parse into every later filter and column.
    """
    parsed = messages.select("*", F.inline(F.array(F.struct(parse_payload("value").alias("p")))))
    fields = parsed.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    clean_sensor_key("key").alias("sensor"),
                    F.col("p.produceDate").alias("produce_date"),
                    F.trim(F.col("p.value")).alias("value_text"),
                    (F.col("p").isNull() | F.col("p._corrupt_record").isNotNull()).alias("_bad_json"),
                )
            )
        ),
    ).drop("p")
    ts = parse_reading_time("produce_date")
    num = F.when(F.col("value_text").rlike(NUMBER_SHAPE), F.col("value_text").try_cast("double"))
    checked = fields.select(
        "*",
        F.inline(F.array(F.struct(ts.alias("ts"), num.alias("reading")))),
    )
    reason = (
        F.when(F.col("key").isNull(), F.lit("null key"))
        .when(F.col("value").isNull() | F.col("_bad_json"), F.lit("unparsable json"))
        .when(F.col("produce_date").isNull(), F.lit("missing produceDate"))
        .when(F.col("ts").isNull(), F.lit("invalid produceDate"))
        .when(F.col("value_text").isNull() | (F.col("value_text") == ""), F.lit("missing value"))
        .when(F.col("reading").isNull(), F.lit("non-numeric value"))
        .when(F.abs("reading") > LARGEST_READING, F.lit("value out of range"))
        .when(F.col("site").isNull(), F.lit("missing site"))
    )
    return checked.withColumn("reason", reason)


@dataclass
class Decoded:
    """Typed readings and the quarantined messages of one decode."""

    readings: DataFrame
    quarantine: DataFrame


def decode_messages(
    messages: DataFrame,
    topics=("min15", "day", "movementSensor"),
    on_error: str = "quarantine",
) -> Decoded:
    """Decode messages of the given topics.

    ``on_error="quarantine"`` routes every bad message to ``quarantine`` with
    topic, partition, offset and reason; ``on_error="fail"`` stops the job at
    the first bad message instead. Copies of one message should be removed by
    the caller; re-sends under a new offset stay.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    d = with_decoded(messages.where(F.col("topic").isin(*topics)))
    good = d.where(F.col("reason").isNull())
    if on_error == "fail":
        # The check sits in a filter, so it is evaluated for every message.
        failure = F.raise_error(
            F.concat_ws(
                " ",
                F.lit("undecodable message:"),
                F.col("reason"),
                F.lit("site"),
                F.col("site").cast("string"),
                F.lit("topic"),
                F.col("topic"),
                F.lit("partition"),
                F.col("partition").cast("string"),
                F.lit("offset"),
                F.col("offset").cast("string"),
            )
        )
        good = d.where(F.coalesce(F.when(F.col("reason").isNotNull(), failure), F.lit(True)))
    readings = good.select(
        "site",
        F.col("topic").alias("feed"),
        "sensor",
        "ts",
        F.col("reading").alias("value"),
        "partition",
        "offset",
        "timestamp",
    )
    quarantine = d.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS, "key", "value", "timestamp")
    return Decoded(readings, quarantine)


def decode_readings(messages: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed readings of all three input feeds (bad messages left out)."""
    return decode_messages(messages, on_error=on_error).readings.select(*READING_COLUMNS)


def ingest_interval(messages: DataFrame) -> Decoded:
    """The 15-minute feed, decoded."""
    return decode_messages(messages, topics=("min15",))


def ingest_meters(messages: DataFrame) -> Decoded:
    """The daily cumulative-meter feed, every decodable message, however late."""
    return decode_messages(messages, topics=("day",))


def ingest_motion(messages: DataFrame) -> Decoded:
    """The irregular motion-event feed; values may be bare numbers."""
    return decode_messages(messages, topics=("movementSensor",))


def message_time_text(messages: DataFrame) -> DataFrame:
    """produceDate text of each message (null when the value is not a
    parsable JSON object) and its parsed UTC time."""
    d = with_decoded(messages)
    return d.select(
        "site",
        "topic",
        "partition",
        "offset",
        F.when(~F.col("_bad_json"), F.col("produce_date")).alias("produce_date"),
        F.when(~F.col("_bad_json"), F.col("ts")).alias("ts"),
    )


def kafka_messages(
    spark: SparkSession, servers: str, topics, stream: bool = False, site: int | None = None
) -> DataFrame:
    """Messages straight from the brokers, from the earliest offset.

    Needs the Spark Kafka connector on the classpath. ``site`` is taken from
    a ``site`` header when present, else it is ``site``: give it for the broker
    of a single building. Messages without either end in the quarantine.
    """
    reader = spark.readStream if stream else spark.read
    df = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("includeHeaders", "true")
        .load()
    )
    header = F.filter("headers", lambda h: h["key"] == "site")
    return df.select(
        F.coalesce(F.get(header, 0)["value"].cast("string").cast("bigint"), F.lit(site).cast("bigint")).alias("site"),
        "topic",
        "partition",
        "offset",
        "key",
        "value",
        "timestamp",
    )


def store_decoded(messages: DataFrame, path: str, topics=("min15", "day", "movementSensor")) -> Decoded:
    """Decode messages once into a new folder and read readings and quarantine back from it.

    Readings and bad messages lie in folders of their own, so each is read without the
    other. Copies of a message are removed on reading, when no payload is left to shuffle.
    """
    bad = F.col("reason").isNotNull()
    rows = with_decoded(messages.where(F.col("topic").isin(*topics))).select(
        *QUARANTINE_COLUMNS,
        "timestamp",
        F.when(~bad, F.col("sensor")).alias("sensor"),
        F.when(~bad, F.col("ts")).alias("ts"),
        F.when(~bad, F.col("reading")).alias("reading"),
        F.when(bad, F.col("key")).alias("key"),
        F.when(bad, F.col("value")).alias("value"),
        bad.alias("quarantined"),
    )
    rows.write.partitionBy("quarantined").parquet(path)
    stored = messages.sparkSession.read.schema(rows.schema).parquet(path)
    readings = stored.where(~F.col("quarantined")).select(
        "site", F.col("topic").alias("feed"), "sensor", "ts", F.col("reading").alias("value"), "partition", "offset", "timestamp"
    )
    quarantine = stored.where("quarantined").select(*QUARANTINE_COLUMNS, "key", "value", "timestamp")
    return Decoded(readings.distinct(), quarantine.dropDuplicates(["site", "topic", "partition", "offset"]))
