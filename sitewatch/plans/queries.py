"""Batch queries over a folder of telemetry tables.

Each function takes a Spark session and the folder holding the tables
(``readings``, ``sensor_catalog``, ``messages``, ``feed_messages``,
``series_points``, ``late_marks``, ``move_totals`` as Parquet) and returns a
DataFrame. Copies of a record are removed where a table is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewatch.functions import clean_sensor_key as clean_key_expr
from sitewatch.functions import day_key as day_key_expr
from sitewatch.functions import day_start as day_start_expr
from sitewatch.functions import epoch_millis as epoch_millis_expr
from sitewatch.functions import from_epoch_millis, round2 as round2_expr
from sitewatch.operators import balance, catalog as cat, daily, followups, lateness, reports, series
from sitewatch.operators.scan import max_before, seq_block
from sitewatch.plans.feeds import raw_rows
from sitewatch.plans.telemetry import DailyResults, interval_readings
from sitewatch.session import prepare
from sitewatch.sources import feeds, messages as msg, tables


def _results(spark: SparkSession, folder: str, **kw) -> DailyResults:
    prepare(spark)
    return DailyResults(tables.table(spark, folder, tables.READINGS), tables.catalog(spark, folder), **kw)


# Late filter and routing -------------------------------------------------------


def flag_late(spark: SparkSession, folder: str) -> DataFrame:
    """Every 15-minute reading with its high-water mark and late flag."""
    return _results(spark, folder).flagged.select(*lateness.FLAG_COLUMNS)


def resume_late_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The late filter restarted from the marks saved when it stopped."""
    prepare(spark)
    r = tables.readings(spark, folder)
    marks = tables.late_marks(spark, folder)
    return lateness.flag_late(interval_readings(r), marks=marks).select(*lateness.FLAG_COLUMNS)


def assign_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's event time: its own, else the greatest earlier one of
    its sensor."""
    prepare(spark)
    r = tables.readings(spark, folder)
    m = max_before(r, ["site", "sensor"], ["seq"], "ts", seq_block(), "_prior")
    return m.select(
        "site",
        "sensor",
        "seq",
        F.coalesce("ts", "_prior").alias("event_ts"),
        (F.col("ts").isNull() & F.col("_prior").isNotNull()).alias("filled"),
    )


def accepted_readings(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute readings that are on time or tolerably late."""
    f = _results(spark, folder).flagged
    return lateness.accepted(f).select("site", "sensor", "seq", "ts", "value", "high_water")


def late_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Too-late readings under their LateRejected_ series name."""
    f = _results(spark, folder).flagged
    return lateness.rejected(f).select("site", "sensor", "seq", "ts", "value", "sensor_name")


def enrich_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings bound for the raw feed with the sensor name copied in."""
    res = _results(spark, folder)
    return raw_rows(res.flagged, res.readings).select("site", "seq", "sensor_name", "ts", "value")


def raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed: accepted 15-minute readings, all meter and motion readings."""
    res = _results(spark, folder)
    return raw_rows(res.flagged, res.readings).select("site", "seq", "feed", "sensor_name", "ts", "value")


def publish_raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-feed messages: key is the quoted sensor name, value the JSON record."""
    res = _results(spark, folder)
    rows = raw_rows(res.flagged, res.readings).where(F.col("value").isNotNull())
    return feeds.raw_messages(rows).select("site", "seq", "topic", "key", "value")


def classify_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with its catalog aggregate, resource and role."""
    prepare(spark)
    r = tables.table(spark, folder, tables.READINGS).select("site", "sensor", "seq").distinct()
    return cat.classify_sensors(r, tables.catalog(spark, folder)).select(
        "site", "sensor", "seq", "aggregate", "resource", "role"
    )


def within_grace(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted reading with its day and whether its window admits it."""
    res = _results(spark, folder)
    return lateness.within_grace(lateness.accepted(res.flagged), res.catalog)


def final_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sums whose window has closed (mark past day + 1 day + grace)."""
    res = _results(spark, folder)
    # A rejected reading never raises the mark, so the last mark is the greatest time.
    marks = interval_readings(res.stored).groupBy("site", "sensor").agg(F.max("ts").alias("_mark"))
    closes = F.col("day").cast("timestamp") + F.make_dt_interval(F.lit(1 + lateness.SUM_GRACE_DAYS))
    return (
        res.sums.join(marks, ["site", "sensor"], "inner")
        .where(F.col("_mark") >= closes)
        .select(*daily.SUM_COLUMNS)
    )


def late_rate_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """On-time, tolerably late and rejected counts per site and arrival day."""
    prepare(spark)
    r = tables.readings(spark, folder)
    f = lateness.flag_late(interval_readings(r), keep_mark=True)
    return lateness.late_rate_by_site(f)


# Daily rollups ------------------------------------------------------------------


def daily_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sum, count and mean of each averaged sensor."""
    return _results(spark, folder).avg


def daily_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Daily total of each summed device."""
    return _results(spark, folder).sums


def daily_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Average and sum records of the daily-aggregate feed."""
    return _results(spark, folder).aggregates


def daily_max(spark: SparkSession, folder: str) -> DataFrame:
    """Daily maximum of each cumulative meter."""
    return _results(spark, folder).maxima


def daily_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day difference of each meter's daily maximum."""
    return _results(spark, folder).diffs


def hopping_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Literal two-day hopping-window meter differences."""
    return daily.hopping_diff(_results(spark, folder).maxima)


def running_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Running motion count per site in arrival order."""
    return _results(spark, folder).moves.select("site", "seq", "ts", "total_moves")


def resume_running_moves(spark: SparkSession, folder: str) -> DataFrame:
    """The motion counter continued from the totals saved when it stopped."""
    prepare(spark)
    r = tables.readings(spark, folder)
    return daily.running_moves(daily.motion_events(r), saved=tables.move_totals(spark, folder))


def motion_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Motion path: every motion event with the site's running total."""
    return _results(spark, folder).moves


# Balance and leaks ----------------------------------------------------------------


def energy_device_total(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy-device total per site."""
    return _results(spark, folder).energy


def water_device_total(spark: SparkSession, folder: str) -> DataFrame:
    """Daily water-device total per site."""
    return _results(spark, folder).water


def complete_days(spark: SparkSession, folder: str) -> DataFrame:
    """Device totals of the days on which every device reported."""
    return _results(spark, folder).complete


def meter_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Meter differences keyed by site, resource and day."""
    return _results(spark, folder).deltas


def energy_leak(spark: SparkSession, folder: str) -> DataFrame:
    """Daily unaccounted energy per site."""
    res = _results(spark, folder)
    return balance.leak(res.deltas, res.complete, cat.ENERGY)


def water_leak(spark: SparkSession, folder: str) -> DataFrame:
    """Daily unaccounted water per site."""
    res = _results(spark, folder)
    return balance.leak(res.deltas, res.complete, cat.WATER)


def leak_next_day_meter(spark: SparkSession, folder: str) -> DataFrame:
    """Leaks pairing devices of day D with the meter delta dated D + 1."""
    return _results(spark, folder, day_offset=1).leaks


def leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Energy and water leaks keyed by leak type."""
    return _results(spark, folder).leaks.withColumnRenamed("resource", "leak_type").select(
        "site", "leak_type", "day", "leak"
    )


def meter_leak_job(spark: SparkSession, folder: str) -> DataFrame:
    """Meter path: energy and water leaks per site and day."""
    return _results(spark, folder).leaks.select(*balance.LEAK_COLUMNS)


# Reports --------------------------------------------------------------------------


def meter_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing meter days with the readings on either side."""
    return reports.meter_gap_report(_results(spark, folder).maxima)


def device_silence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Devices silent on a day other devices of their resource reported."""
    res = _results(spark, folder)
    return reports.device_silence_report(res.totals, res.sums, res.catalog)


def top_leaking_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sites with the largest leak per leak type and day."""
    return reports.top_leaking_sites(leaks(spark, folder))


def approx_leak_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate leak quartiles and 95th percentile per leak type and day."""
    return reports.approx_leak_quantiles(leaks(spark, folder))


def approx_active_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of reporting (site, sensor) pairs per day."""
    res = _results(spark, folder)
    return reports.approx_active_sensors(raw_rows(res.flagged, res.readings))


def site_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One dashboard row per site and day."""
    res = _results(spark, folder)
    return reports.site_daily_summary(res.rollup, res.deltas, daily.motion_events(res.readings), res.catalog)


def restate_late_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures that left readings out as too late, beside the figures
    with those readings counted."""
    res = _results(spark, folder)
    return daily.restated_days(res.flagged, res.catalog)


def audit_published_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Published leaks beside what the published differences and sums give."""
    prepare(spark)
    return reports.audit_leaks(tables.table(spark, folder, tables.FEED_MESSAGES), tables.catalog(spark, folder))


# Messages and scalar functions -----------------------------------------------------


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages as stored. Their copies are removed after decoding, from a few
    narrow columns, so that no payload is shuffled."""
    return tables.table(spark, folder, tables.MESSAGES)


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of the three input feeds; bad messages left out."""
    prepare(spark)
    return msg.decode_readings(_messages(spark, folder)).distinct()


def ingest_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable message of the daily meter feed."""
    prepare(spark)
    d = msg.ingest_meters(_messages(spark, folder)).readings
    return d.select("site", "sensor", "ts", "value", "partition", "offset").distinct()


def ingest_motion(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable message of the motion feed."""
    prepare(spark)
    d = msg.ingest_motion(_messages(spark, folder)).readings
    return d.select("site", "sensor", "ts", "value", "partition", "offset").distinct()


def clean_sensor_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor name of every message key."""
    prepare(spark)
    m = _messages(spark, folder)
    return m.select("site", "topic", "partition", "offset", clean_key_expr("key").alias("sensor")).distinct()


def parse_reading_time(spark: SparkSession, folder: str) -> DataFrame:
    """produceDate text of every message and its UTC time."""
    prepare(spark)
    return msg.message_time_text(_messages(spark, folder)).distinct()


def _of_readings(spark: SparkSession, folder: str, *columns: Column) -> DataFrame:
    """Columns of each reading, computed before copies are removed, so that
    only what they need is read."""
    prepare(spark)
    return tables.table(spark, folder, tables.READINGS).select("site", "sensor", "seq", *columns).distinct()


def day_start(spark: SparkSession, folder: str) -> DataFrame:
    """Midnight UTC of each reading's time."""
    return _of_readings(spark, folder, day_start_expr("ts").alias("day_ts"))


def day_key(spark: SparkSession, folder: str) -> DataFrame:
    """Text day key of each reading."""
    return _of_readings(spark, folder, day_key_expr("ts").alias("day_key"))


def round2(spark: SparkSession, folder: str) -> DataFrame:
    """Reading values rounded like the published figures."""
    return _of_readings(spark, folder, round2_expr("value").alias("rounded")).where(F.col("rounded").isNotNull())


def epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Reading times as epoch milliseconds and back."""
    ms = epoch_millis_expr("ts")
    return _of_readings(spark, folder, ms.alias("millis"), from_epoch_millis(ms).alias("back"))


def series_label(spark: SparkSession, folder: str) -> DataFrame:
    """Stored series name of every parsable result message."""
    prepare(spark)
    return feeds.series_names(_feed_messages(spark, folder)).distinct().drop("partition")


def _feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Result messages as stored. Copies go after parsing, so that no payload is
    shuffled; where the latest write wins, they change nothing."""
    return tables.table(spark, folder, tables.FEED_MESSAGES)


# Result feeds and stored points -----------------------------------------------------


def read_daily_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """The daily-aggregate feed read back into one typed table."""
    prepare(spark)
    return feeds.read_daily_aggregates(_feed_messages(spark, folder)).distinct().drop("partition")


def to_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every result-feed message as named, tagged point rows."""
    prepare(spark)
    p = feeds.to_points(_feed_messages(spark, folder), keep=["partition"]).distinct()
    return p.select("site", "topic", "offset", "measurement", "tag_key", "tag_value", "field", "time", "value")


def upsert_points(spark: SparkSession, folder: str) -> DataFrame:
    """Stored points with the result feeds written on top, latest write winning."""
    prepare(spark)
    new = series.new_batch(feeds.to_points(_feed_messages(spark, folder)))
    return series.upsert_points(tables.series_points(spark, folder), new)


def store_result_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Result feeds as points, the latest message winning each point."""
    prepare(spark)
    p = feeds.to_points(_feed_messages(spark, folder))
    return series.latest_by_arrival(p)


def scan_series(spark: SparkSession, folder: str, measurement: str = "Water_leak") -> DataFrame:
    """Every stored point of one series (default the water leaks)."""
    prepare(spark)
    s = series.scan_series(tables.series_points(spark, folder), measurement)
    return s.select("site", "tag_key", "tag_value", "field", "time", "value")


def list_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Stored series names with their point and site counts."""
    prepare(spark)
    return series.list_measurements(tables.series_points(spark, folder))


def apply_retention(
    spark: SparkSession, folder: str, as_of: str = "2024-03-20 00:00:00", keep: str = "1 day"
) -> DataFrame:
    """Stored points newer than the retention cut."""
    prepare(spark)
    p = tables.series_points(spark, folder).select(
        "site", "measurement", "tag_key", "tag_value", "field", "value", "time", "batch_id"
    )
    return series.apply_retention(p, as_of, keep)


def export_line_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Stored points as line-protocol text lines."""
    prepare(spark)
    return series.line_protocol(tables.series_points(spark, folder))


def export_points_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows as JSON lines."""
    prepare(spark)
    return series.points_json(tables.series_points(spark, folder))


# State snapshots and the quarantine --------------------------------------------------


def late_mark_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The late filter's state after all readings: per sensor the greatest
    accepted time and the last seq processed, the shape a restart resumes
    from."""
    prepare(spark)
    r = interval_readings(tables.table(spark, folder, tables.READINGS))
    # A rejected reading never raises the mark, so the last mark is the greatest time.
    marks = r.groupBy("site", "sensor").agg(F.max("ts").alias("high_water"), F.max("seq").alias("seq"))
    return marks.where(F.col("high_water").isNotNull())


def move_total_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The motion counter's state after all readings: per site the events
    counted and the last seq processed."""
    prepare(spark)
    ev = daily.motion_events(tables.readings(spark, folder))
    return ev.groupBy("site").agg(F.count(F.lit(1)).alias("total_moves"), F.max("seq").alias("seq"))


def decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Input messages that cannot be decoded, with the reason."""
    prepare(spark)
    q = msg.decode_messages(_messages(spark, folder)).quarantine
    return q.select("site", "topic", "partition", "offset", "reason").distinct()


def quarantine_rate_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, input feed and broker day: messages received, how many could
    not be decoded, and their share, to find sites with broken devices."""
    prepare(spark)
    d = msg.with_decoded(_messages(spark, folder).where(F.col("topic").isin(*tables.INPUT_FEEDS)))
    d = d.select("site", "topic", "partition", "offset", "timestamp", "reason").distinct()
    g = d.groupBy("site", "topic", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined"),
    )
    return g.withColumn("share", F.col("quarantined") / F.col("messages"))


# Number of 15-minute slots in a day.
SLOTS_PER_DAY = 96


def missing_slot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per averaged or summed sensor and day, the 15-minute slots that
    delivered at least one accepted reading and how many of the day's 96
    stayed empty; whole silent days do not appear (see the meter-gap and
    device-silence reports)."""
    res = _results(spark, folder)
    sensors = cat.clean_catalog(res.catalog).where(F.col("aggregate").isin(cat.AVG, cat.SUM)).select("site", "sensor")
    acc = lateness.accepted(res.flagged).join(sensors, ["site", "sensor"], "inner")
    slot = F.floor(F.unix_seconds("ts") / 900)
    g = acc.groupBy("site", "sensor", F.to_date("ts").alias("day")).agg(F.count_distinct(slot).alias("slots"))
    return g.withColumn("missing", (F.lit(SLOTS_PER_DAY) - F.col("slots")).cast("bigint"))


def meter_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Meter days whose daily maximum fell below the previous day's: a
    cumulative meter going backwards was reset, replaced or misread, and the
    day's leak cannot be trusted."""
    d = _results(spark, folder).diffs
    return d.where(F.col("delta") < 0).select("site", "sensor", "day", "reading", "delta")


def leak_rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, resource and day with a leak: the mean leak and the number
    of leak days over the seven calendar days ending that day, to show a
    trend rather than one day's noise. One row per site, resource and day,
    so each window partition holds one meter's days."""
    lk = _results(spark, folder).leaks
    w = Window.partitionBy("site", "resource").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return lk.select(
        "site",
        "resource",
        "day",
        "leak",
        round2_expr(F.avg("leak").over(w)).alias("week_mean"),
        F.count(F.lit(1)).over(w).alias("week_days"),
    )


# Follow-ups ------------------------------------------------------------------------


def energy_without_presence(spark: SparkSession, folder: str, quiet_seconds: int = 3600) -> DataFrame:
    """Daily device energy per site, and the part used with no motion near in time."""
    res = _results(spark, folder)
    motion = res.stored.where(F.col("feed") == "movementSensor")
    return followups.energy_without_presence(res.flagged, motion, res.catalog, quiet_seconds)


def recover_lost_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Leaks balanced over missing meter days and replaced meters."""
    res = _results(spark, folder)
    return followups.recovered_leaks(res.maxima, res.complete, res.catalog)


def reconcile_sensor_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors that send without being listed, and listed ones that never do."""
    return followups.unmatched_sensors(decode_readings(spark, folder), tables.catalog(spark, folder))
