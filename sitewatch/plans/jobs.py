"""The three paths of the telemetry application as batch jobs that write
their feeds, and the storage relay.

Each ``run_*`` function writes every feed of its path below ``out`` (one
folder per topic) and returns the main result. ``out`` must be a new folder:
a job never replaces data it did not write itself. Re-running a job over the
same input into a new folder gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.operators import balance, daily, lateness, series
from sitewatch.operators.catalog import SUM
from sitewatch.operators.scan import count_through, time_block
from sitewatch.plans.feeds import raw_rows
from sitewatch.plans.telemetry import DailyResults, interval_readings
from sitewatch.plans.upkeep import create_store
from sitewatch.session import prepare
from sitewatch.sources import feeds, messages as msg, tables
from sitewatch.sources.store import PointStore

INTERVAL_COLUMNS = ["site", "sensor", "day", "aggregate", "total", "n", "mean"]
# Arrival order of broker messages within a site.
MESSAGE_ORDER = ("timestamp", "partition", "offset")


@dataclass
class IntervalResults:
    """Everything the 15-minute path derives from its messages."""

    quarantine: DataFrame
    flagged: DataFrame
    aggregates: DataFrame


def interval_path(messages: DataFrame, catalog: DataFrame, marks: DataFrame | None = None) -> IntervalResults:
    """Decode 15-minute messages, flag late readings in broker order and roll
    up the accepted ones into daily averages and sums.

    ``marks`` (as written by ``saved_marks``) resumes a stopped run: per
    sensor only messages beyond the last offsets processed count, whatever
    their broker time, and the mark starts at the saved high-water mark.
    """
    return _interval_results(msg.ingest_interval(messages), catalog, marks)


def _interval_results(dec: msg.Decoded, catalog: DataFrame, marks: DataFrame | None) -> IntervalResults:
    # Copies go after decoding, so that no payload is shuffled.
    r = dec.readings.select("site", "sensor", "ts", "value", "partition", "offset", "timestamp").distinct()
    quarantine = dec.quarantine.dropDuplicates(tables.COPY_KEYS[tables.MESSAGES])
    start = None
    if marks is not None:
        saved = marks.select("site", "sensor", F.col("high_water").alias("_start"), F.col("offsets").alias("_done"))
        done = F.coalesce(F.try_element_at("_done", "partition"), F.lit(-1))
        r = r.join(saved, ["site", "sensor"], "left").where(F.col("offset") > done).drop("_done")
        start = "_start"
    flagged = lateness.flag_late(r, order=MESSAGE_ORDER, block=time_block("timestamp"), start=start)
    return IntervalResults(quarantine, flagged, interval_aggregates(flagged, catalog))


def interval_aggregates(flagged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily averages and sums of flagged readings in one pass: total for
    both, count and mean for averages only."""
    return interval_rows(daily.daily_aggregates_of(daily.daily_rollup(flagged, catalog)))


def interval_rows(aggregates: DataFrame) -> DataFrame:
    """Average and sum records with one column for the total of either."""
    return aggregates.select(
        "site",
        "sensor",
        "day",
        F.col("kind").alias("aggregate"),
        F.coalesce("added_values", "sum").alias("total"),
        F.col("count").alias("n"),
        F.col("avg_measurement").alias("mean"),
    )


def interval_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute path over the stored messages: the daily aggregate rows."""
    prepare(spark)
    return interval_path(tables.table(spark, folder, tables.MESSAGES), tables.catalog(spark, folder)).aggregates


def saved_marks(flagged: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Late-filter state to resume from: per sensor the greatest accepted
    time and the last offset processed of each partition. Sensors silent since
    the marks ``before`` keep those."""
    rows = flagged.select("site", "sensor", "high_water", "partition", "offset")
    if before is not None:
        rows = rows.unionByName(before.select("site", "sensor", "high_water", F.explode_outer("offsets").alias("partition", "offset")))
    last = rows.groupBy("site", "sensor", "partition").agg(F.max("high_water").alias("high_water"), F.max("offset").alias("offset"))
    # One entry for each partition of the topic.
    offsets = F.map_from_entries(F.collect_list(F.when(F.col("partition").isNotNull(), F.struct("partition", "offset"))))
    return last.groupBy("site", "sensor").agg(F.max("high_water").alias("high_water"), offsets.alias("offsets"))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and read it back: what follows starts
    from the files, also after the loss of an executor."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _publish_interval(
    flagged: DataFrame, catalog: DataFrame, out: str, marks: DataFrame, open_days: DataFrame | None
) -> DataFrame:
    """Feeds, daily totals and restart state of the flagged readings; returns the totals."""
    acc = lateness.accepted(flagged).where(F.col("value").isNotNull()).withColumn("sensor_name", F.col("sensor"))
    feeds.write_feed(feeds.raw_messages(acc), f"{out}/feeds")
    rej = lateness.rejected(flagged).where(F.col("value").isNotNull())
    feeds.write_feed(feeds.raw_messages(rej, topic="lateRejected"), f"{out}/feeds")
    rollup = daily.daily_rollup(flagged, catalog)
    if open_days is not None:
        rollup = daily.with_saved_days(rollup, catalog, open_days)
    rollup = stored(rollup, f"{out}/daily_totals")
    aggregates = daily.daily_aggregates_of(rollup)
    feeds.write_feed(feeds.daily_aggregate_messages(aggregates), f"{out}/feeds")
    marks = stored(marks, f"{out}/late_marks")
    daily.open_days(rollup, marks).write.parquet(f"{out}/open_days")
    return interval_rows(aggregates)


def run_interval_job(
    spark: SparkSession,
    messages: DataFrame,
    catalog: DataFrame,
    out: str,
    marks: DataFrame | None = None,
    open_days: DataFrame | None = None,
) -> DataFrame:
    """Write quarantine, raw, lateRejected and aggDay15min feeds and the
    restart state below ``out``; return the daily aggregate rows.

    ``marks`` and ``open_days`` are the tables late_marks and open_days of an
    earlier run: the job then takes only later messages and adds them to the
    days that were open. The flagged readings are written once and every feed
    is derived from that table.
    """
    prepare(spark)
    res = _interval_results(msg.store_decoded(messages, f"{out}/decoded", ["min15"]), catalog, marks)
    res.quarantine.write.parquet(f"{out}/quarantine")
    flagged = stored(res.flagged, f"{out}/flagged").withColumn("seq", F.col("offset"))
    return _publish_interval(flagged, catalog, out, saved_marks(flagged, marks), open_days)


def run_resumed_interval_job(
    spark: SparkSession, readings: DataFrame, catalog: DataFrame, out: str, marks: DataFrame, open_days: DataFrame
) -> DataFrame:
    """The 15-minute path over decoded readings, continued where it stopped.

    ``marks`` (site, sensor, high_water, seq) and ``open_days`` (site, sensor,
    day, total, n) hold the state at the stop. Below ``out`` come the raw,
    lateRejected and aggDay15min feeds of the new readings, and late_marks and
    open_days for the next restart. Returns the total of each day that was
    open or got a new reading; days closed before the stop are final already.
    """
    prepare(spark)
    flagged = lateness.flag_late(interval_readings(readings), marks=marks).select(*lateness.FLAG_COLUMNS)
    flagged = stored(flagged, f"{out}/flagged")
    return _publish_interval(flagged, catalog, out, lateness.marks_after(flagged, before=marks), open_days)


def _record_fields(records: DataFrame, feed: str, name: str, fields: dict[str, str]) -> DataFrame:
    """One row per field that each daily result record has."""
    pairs = [F.struct(F.lit(f).alias("field"), F.col(c).cast("double").alias("value")) for f, c in fields.items()]
    keys = ["site", F.lit(feed).alias("feed"), F.col(name).alias("name"), "day"]
    return records.select(*keys, F.inline(F.array(*pairs))).where(F.col("value").isNotNull())


def daily_records(interval: DataFrame, maxima: DataFrame, diffs: DataFrame, leaks: DataFrame) -> DataFrame:
    """All daily results as published, one row per field: site, feed, name, day, field, value."""
    is_sum = F.col("aggregate") == SUM
    parts = [
        _record_fields(interval.where(~is_sum), "aggDay15min", "sensor", {"addedValues": "total", "count": "n", "avgMeasurement": "mean"}),
        _record_fields(interval.where(is_sum), "aggDay15min", "sensor", {"sum": "total"}),
        _record_fields(maxima, "aggDayDaily", "sensor", {"maxValue": "max_value"}),
        _record_fields(diffs, "aggDayDiff", "sensor", {"previousValue": "reading", "currentValue": "delta"}),
        _record_fields(leaks, "leaks", "resource", {"leak": "leak"}),
    ]
    return reduce(DataFrame.unionByName, parts)


def run_building_job(spark: SparkSession, messages: DataFrame, sensors: DataFrame, out: str, site: int = 0) -> DataFrame:
    """All three paths on the messages of one building's own broker, which do
    not name the building; ``site`` is the id that it gets.

    Writes the quarantine and all seven result feeds below ``out``, and
    returns the daily results, one row per field: feed, name, day, field, value.
    """
    prepare(spark)
    named = F.lit(site).cast("bigint").alias("site")
    catalog = sensors.select(named, "sensor", "aggregate", "resource", "role")
    decoded = msg.store_decoded(messages.select(named, "*"), f"{out}/decoded")
    decoded.quarantine.write.parquet(f"{out}/quarantine")
    # Arrival positions, counted hour by hour; the feed only tells apart equal positions of two topics.
    arrived = count_through(decoded.readings, ["site"], [*MESSAGE_ORDER, "feed"], time_block("timestamp"), "seq")
    readings = stored(arrived.select("site", "feed", "sensor", "ts", "value", "seq"), f"{out}/readings")

    flagged = stored(lateness.flag_late(interval_readings(readings)).select(*lateness.FLAG_COLUMNS), f"{out}/flagged")
    interval = _publish_interval(flagged, catalog, out, lateness.marks_after(flagged), None)
    sums = interval.where(F.col("aggregate") == SUM).select(*daily.SUM_COLUMNS)
    meters = readings.where((F.col("feed") == "day") & F.col("ts").isNotNull() & F.col("value").isNotNull())
    feeds.write_feed(feeds.raw_messages(meters.withColumn("sensor_name", F.col("sensor"))), f"{out}/feeds")
    leaks = run_meter_leak_job(spark, readings, catalog, out, sums)
    run_motion_count_job(spark, readings, out)

    maxima = spark.read.parquet(f"{out}/daily_max")
    return daily_records(interval, maxima, daily.daily_diff(maxima), leaks).drop("site")


def run_meter_leak_job(
    spark: SparkSession, readings: DataFrame, catalog: DataFrame, out: str, sums: DataFrame | None = None
) -> DataFrame:
    """Write the aggDayDaily, aggDayDiff and leaks feeds; return the leaks.

    Daily maxima and daily sums are written once and read back, so every
    later step starts from those small tables. ``sums`` are the devices' daily
    sums where a caller has them already.
    """
    prepare(spark)
    res = DailyResults(readings, catalog)
    res.maxima.write.parquet(f"{out}/daily_max")
    (res.sums if sums is None else sums).write.parquet(f"{out}/daily_sum")
    maxima = spark.read.parquet(f"{out}/daily_max")
    sums = spark.read.parquet(f"{out}/daily_sum")
    diffs = daily.daily_diff(maxima)
    feeds.write_feed(feeds.daily_max_messages(maxima), f"{out}/feeds")
    feeds.write_feed(feeds.daily_diff_messages(diffs), f"{out}/feeds")
    totals = balance.device_totals(sums, catalog)
    leaks = balance.leaks(balance.meter_deltas(diffs, catalog), balance.complete_days(totals))
    leaks.write.parquet(f"{out}/leaks")
    leaks = spark.read.parquet(f"{out}/leaks")
    feeds.write_feed(feeds.leak_messages(leaks), f"{out}/feeds")
    return leaks


def run_motion_count_job(spark: SparkSession, readings: DataFrame, out: str) -> DataFrame:
    """Write motion events to the raw feed and running totals to the
    totalMovements feed; return the running totals."""
    prepare(spark)
    events = daily.motion_events(readings)
    moves = daily.running_moves(events)
    raw = events.where(F.col("ts").isNotNull() & F.col("value").isNotNull()).withColumn(
        "sensor_name", F.col("sensor")
    )
    # First the table that refuses a second run into the same folder.
    moves.write.parquet(f"{out}/moves")
    feeds.write_feed(feeds.raw_messages(raw), f"{out}/feeds")
    moves = spark.read.parquet(f"{out}/moves")
    feeds.write_feed(feeds.moves_messages(moves.where(F.col("ts").isNotNull())), f"{out}/feeds")
    return moves


def result_messages(results: DailyResults) -> DataFrame:
    """Messages of all seven result feeds; ``offset`` is the arrival of the reading behind
    those that several readings can write."""
    rejected = lateness.rejected(results.flagged)
    parts = [
        feeds.raw_messages(raw_rows(results.flagged, results.readings)),
        feeds.raw_messages(rejected, topic="lateRejected"),
        feeds.moves_messages(results.moves),
        *[
            rows.withColumn("seq", F.lit(0).cast("bigint"))
            for rows in (
                feeds.daily_aggregate_messages(results.aggregates),
                feeds.daily_max_messages(results.maxima),
                feeds.daily_diff_messages(results.diffs),
                feeds.leak_messages(results.leaks),
            )
        ],
    ]
    return reduce(DataFrame.unionByName, parts).select("site", "topic", "key", "value", F.col("seq").alias("offset"))


def run_rebuild(spark: SparkSession, messages: DataFrame, catalog: DataFrame, out: str) -> PointStore:
    """Replay raw input messages into the seven result feeds and store their points anew.

    Below ``out`` come the decoded readings with the quarantine, and the store. Of several
    readings that write one point the last to arrive counts.
    """
    prepare(spark)
    decoded = msg.store_decoded(messages, f"{out}/decoded")
    arrived = count_through(decoded.readings, ["site"], [*MESSAGE_ORDER, "feed"], time_block("timestamp"), "seq")
    readings = stored(arrived.select("site", "feed", "sensor", "ts", "value", "seq"), f"{out}/readings")
    results = DailyResults(readings, catalog)
    # Copies went with the messages; each reading has an arrival position of its own.
    results.readings = readings
    # Each feed starts from these tables instead of flagging and adding up anew.
    results.flagged = stored(results.flagged, f"{out}/flagged")
    results.rollup = stored(results.rollup, f"{out}/daily_totals")
    results.maxima = stored(results.maxima, f"{out}/daily_max")
    points = feeds.to_points(result_messages(results)).withColumn("batch_id", F.col("offset"))
    store = PointStore(spark, f"{out}/store")
    create_store(store, series.last_write(points), rewrites=False)
    return store


def run_store_result_feeds(spark: SparkSession, feed_messages: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Storage relay: points of the result feeds, latest message winning,
    written partitioned by date as write batch ``batch_id``. Replaying a
    batch changes nothing; new messages need a greater id."""
    prepare(spark)
    points = series.latest_by_arrival(feeds.to_points(feed_messages))
    series.write_points(points, out, batch_id)
    return series.read_points(spark, out)


def run_exports(spark: SparkSession, points: DataFrame, out: str) -> None:
    """Export stored points for dashboards (line protocol) and for the
    archive (JSON lines), as text files below ``out``."""
    prepare(spark)
    series.write_lines(series.line_protocol(points), f"{out}/line_protocol")
    series.write_lines(series.points_json(points), f"{out}/json", column="json")
