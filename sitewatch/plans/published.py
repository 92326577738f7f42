"""Jobs over a folder of tables that publish or store what they return.

Each function runs its job into a new folder below the session's shared folder
and returns the rows read back from there, so what a caller sees is what was
written. The folders are left for their readers; let them expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.operators import balance, followups, series
from sitewatch.plans import jobs, queries, upkeep
from sitewatch.session import new_run_dir, prepare
from sitewatch.sources import feeds, messages as msg, tables
from sitewatch.sources.store import PointStore, Version, list_series


def interval_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute path over the stored messages: its feeds, quarantine and
    restart state, and the daily aggregate rows."""
    messages = tables.table(spark, folder, tables.MESSAGES)
    return jobs.run_interval_job(spark, messages, tables.catalog(spark, folder), new_run_dir(spark, "interval"))


def resume_interval_job(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute path continued from saved late-filter marks and open days."""
    return jobs.run_resumed_interval_job(
        spark,
        tables.readings(spark, folder),
        tables.catalog(spark, folder),
        new_run_dir(spark, "interval-resumed"),
        marks=tables.late_marks(spark, folder),
        open_days=tables.table(spark, folder, tables.OPEN_DAYS),
    )


def single_building_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole application on the messages of one building's own broker."""
    return jobs.run_building_job(
        spark,
        tables.table(spark, folder, tables.BUILDING_MESSAGES),
        tables.table(spark, folder, tables.BUILDING_SENSORS),
        new_run_dir(spark, "building"),
    )


def meter_leak_job(spark: SparkSession, folder: str) -> DataFrame:
    """Meter path: the feeds of daily maxima, differences and leaks, and the leaks."""
    readings, catalog = tables.readings(spark, folder), tables.catalog(spark, folder)
    leaks = jobs.run_meter_leak_job(spark, readings, catalog, new_run_dir(spark, "meter-leaks"))
    return leaks.select(*balance.LEAK_COLUMNS)


def motion_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Motion path: the raw and total feeds, and every event with its running total."""
    return jobs.run_motion_count_job(spark, tables.readings(spark, folder), new_run_dir(spark, "motion"))


def publish_raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed as written: key is the quoted sensor name, value the JSON record."""
    messages = queries.publish_raw_feed(spark, folder)
    out = new_run_dir(spark, "raw-feed")
    feeds.write_feed(messages, f"{out}/feeds")
    return spark.read.schema(messages.schema).parquet(f"{out}/feeds").select(*messages.columns)


def late_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Too-late readings, published on the lateRejected feed."""
    out = new_run_dir(spark, "late-rejected")
    rows = jobs.stored(queries.late_rejected(spark, folder), f"{out}/rows")
    feeds.write_feed(feeds.raw_messages(rows.where(F.col("value").isNotNull()), topic="lateRejected"), f"{out}/feeds")
    return rows


def leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Energy and water leaks, published on the leaks feed."""
    out = new_run_dir(spark, "leaks")
    rows = jobs.stored(queries.leaks(spark, folder), f"{out}/rows")
    feeds.write_feed(feeds.leak_messages(rows.withColumnRenamed("leak_type", "resource")), f"{out}/feeds")
    return rows


def export_line_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Stored points as line-protocol text files, and their lines."""
    prepare(spark)
    out = new_run_dir(spark, "line-protocol")
    rows = jobs.stored(queries.export_line_protocol(spark, folder), f"{out}/rows")
    series.write_lines(rows, f"{out}/text")
    return rows


def export_points_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows as files of JSON lines, and those lines."""
    prepare(spark)
    out = new_run_dir(spark, "points-json")
    rows = jobs.stored(queries.export_points_json(spark, folder), f"{out}/rows")
    series.write_lines(rows, f"{out}/text", column="json")
    return rows


def _stored_points(spark: SparkSession, folder: str, name: str) -> PointStore:
    """A new store that holds the stored points of the folder."""
    prepare(spark)
    store = PointStore(spark, new_run_dir(spark, name))
    upkeep.create_store(store, tables.series_points(spark, folder))
    return store


def _arriving_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the result feeds with a series name and a time, as new writes."""
    points = series.new_batch(feeds.to_points(tables.table(spark, folder, tables.FEED_MESSAGES)))
    return points.where(F.col("measurement").isNotNull() & F.col("time").isNotNull())


def compact_point_store(
    spark: SparkSession, folder: str, as_of: str = "2024-03-20 00:00:00", keep: str = "1 day"
) -> DataFrame:
    """Point store reduced to latest writes after the cut: per day what was stored, removed and left."""
    store = _stored_points(spark, folder, "compacted")
    report = upkeep.compact_store(store, as_of, keep)
    store.remove_unlisted()
    return report


def apply_retention(spark: SparkSession, folder: str, as_of: str = "2024-03-20 00:00:00", keep: str = "1 day") -> DataFrame:
    """Rows of the point store that are left once expired days have gone."""
    store = _stored_points(spark, folder, "retained")
    upkeep.expire_points(store, as_of, keep)
    store.remove_unlisted()
    columns = tables.series_points(spark, folder).columns
    return store.read().where(F.col("time").isNotNull()).select(*columns).distinct()


def upsert_points(spark: SparkSession, folder: str) -> DataFrame:
    """Stored points with the result feeds written on top, as the store holds them by date."""
    prepare(spark)
    store = PointStore(spark, new_run_dir(spark, "upserted"))
    return store.read(Version(days=store.write(queries.upsert_points(spark, folder))))


def store_result_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Result feeds as stored points, the latest message winning each point."""
    prepare(spark)
    out = new_run_dir(spark, "result-points")
    return jobs.run_store_result_feeds(spark, tables.table(spark, folder, tables.FEED_MESSAGES), out, batch_id=0)


def maintain_series_list(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """List of stored series after the result feeds came in, kept current batch by batch."""
    store = _stored_points(spark, folder, "series-list")
    points = jobs.stored(_arriving_points(spark, folder), f"{store.root}/arriving")
    first, last = points.agg(F.min("timestamp"), F.max("timestamp")).first()
    share = F.lit(0.0) if first is None else F.unix_micros("timestamp") - F.unix_micros(F.lit(first))
    width = 1.0 if first is None else (last - first).total_seconds() * 1e6 + 1
    for batch in range(batches):
        upkeep.store_batch(store, points.where(F.floor(share * batches / width) == batch), "relay", batch)
    return list_series(store.series())


def mirror_point_store(spark: SparkSession, folder: str) -> DataFrame:
    """Points that new results added or changed, as delivered to a second store."""
    store, mirror = (_stored_points(spark, folder, name) for name in ("mirrored", "mirror"))
    changes = upkeep.store_batch(store, _arriving_points(spark, folder), "relay", 0)
    upkeep.mirror_changes(changes, mirror, f"{store.root}/deliveries/0", "mirror", 0)
    return changes.select(*series.POINT_KEY, "old_value", "new_value")


def _decoded(spark: SparkSession, folder: str, name: str, topics=tables.INPUT_FEEDS) -> DataFrame:
    """Readings of the stored messages, written beside the quarantine of those without one."""
    prepare(spark)
    messages = tables.table(spark, folder, tables.MESSAGES)
    return msg.store_decoded(messages, f"{new_run_dir(spark, name)}/decoded", topics).readings


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of the three input feeds; undecodable messages go to the quarantine."""
    return _decoded(spark, folder, "decoded").select(*msg.READING_COLUMNS)


INGEST_COLUMNS = ["site", "sensor", "ts", "value", "partition", "offset"]


def ingest_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable message of the daily meter feed; the others go to the quarantine."""
    return _decoded(spark, folder, "meters", ["day"]).select(*INGEST_COLUMNS)


def ingest_motion(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable message of the motion feed; the others go to the quarantine."""
    return _decoded(spark, folder, "motion-readings", ["movementSensor"]).select(*INGEST_COLUMNS)


def leak_alert_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Notices of stored leaks above their limit and back below it, and the messages that tell of them."""
    prepare(spark)
    out = new_run_dir(spark, "leak-alerts")
    notices = jobs.stored(followups.leak_notices(tables.series_points(spark, folder)), f"{out}/notices")
    followups.notice_texts(notices).write.parquet(f"{out}/messages")
    return notices


def archive_expiring_points(
    spark: SparkSession, folder: str, as_of: str = "2024-03-20 00:00:00", keep: str = "1 day"
) -> DataFrame:
    """Hourly figures of the points that expired from the store."""
    store = _stored_points(spark, folder, "archived")
    upkeep.archive_points(store, as_of, keep)
    store.remove_unlisted()
    return upkeep.read_archive(store)


def rebuild_point_store(spark: SparkSession, folder: str) -> DataFrame:
    """Points of a store that was lost, won back from the raw input messages of all sites."""
    messages, catalog = tables.table(spark, folder, tables.MESSAGES), tables.catalog(spark, folder)
    store = jobs.run_rebuild(spark, messages, catalog, new_run_dir(spark, "rebuilt"))
    return store.read().select(*series.POINT_KEY, "value")
