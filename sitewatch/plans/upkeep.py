"""Jobs that change a point store: taking in results, compaction, retention and the archive.

Each job works out its result in new files and then switches the store to them in one
step. Run again with the same input, none of them changes anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.operators import series
from sitewatch.operators.series import POINT_KEY
from sitewatch.sources import commits
from sitewatch.sources.store import NO_DAY, PointStore, Version, count_series


def _write_of(where=None):
    """Batch and value of a point's latest write, the greater value on a tie."""
    write = F.struct(F.col("batch_id").alias("b"), F.col("value").alias("v"))
    return F.max(write if where is None else F.when(where, write))


def create_store(store: PointStore, points: DataFrame, rewrites: bool = True) -> None:
    """Fill a new store with points (which carry their batch_id) and count its series.

    Without ``rewrites`` every point comes once, so counting them needs no shuffle of the points.
    """
    base = store.current()
    if base.number:
        raise ValueError("the store already has contents")
    days = store.write(points)
    store.commit(base, days=days, series=store.series_after(base, days, rewrites))


def store_batch(store: PointStore, points: DataFrame, writer: str, batch: int) -> DataFrame | None:
    """Take one batch of new points into the store; returns what it changed.

    The changes have one row per point that is new or has another value than before:
    old_value, new_value, batch_id and is_new. Only they are stored, and only the days
    that the batch touches are compared. ``batch`` numbers the writer's batches upward; one
    that the store has already gives None and changes nothing.
    """
    base = store.current()
    if batch <= base.batches.get(writer, -1):
        return None
    staged = store.write(points)
    incoming = store.read(Version(days=staged)).withColumn("_new", F.lit(True))
    held = store.read(base, set(staged)).withColumn("_new", F.lit(False))
    both = incoming.unionByName(held).groupBy(*POINT_KEY).agg(_write_of(F.col("_new")).alias("n"), _write_of(~F.col("_new")).alias("o"))
    # A stored write of a later batch stays the latest.
    wins = F.col("n").isNotNull() & (F.col("o").isNull() | ((F.col("n") > F.col("o")) & (F.col("n.v") != F.col("o.v"))))
    changed = both.where(wins).select(
        *POINT_KEY, F.col("o.v").alias("old_value"), F.col("n.v").alias("new_value"), F.col("n.b").alias("batch_id"), F.col("o").isNull().alias("is_new")
    )
    path = f"{store.root}/changes/{uuid.uuid4().hex}"
    changed.write.parquet(path)
    changed = store.spark.read.schema(changed.schema).parquet(path)
    days = {d: list(f) for d, f in base.days.items()}
    for day, folders in store.write(changed.withColumn("value", F.col("new_value"))).items():
        days.setdefault(day, []).extend(folders)
    added = count_series(changed.where("is_new"))
    counted = store.series(base).unionByName(added).groupBy("measurement", "site", "date").agg(F.sum("points").alias("points"), F.max("newest").alias("newest"))
    store.commit(base, days=days, series=store.write_series(counted), batches=base.batches | {writer: batch})
    return changed


def retention_cut(as_of: str, keep: str = "1 day"):
    """Instant before which points expire."""
    return F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {keep}")


def _day_of_cut(store: PointStore, as_of: str, keep: str) -> tuple[str, bool]:
    """Day of the cut, and whether the cut is its midnight."""
    cut = store.spark.range(1).select(retention_cut(as_of, keep).alias("c"))
    row = cut.select(F.date_format("c", "yyyy-MM-dd").alias("day"), (F.date_trunc("day", "c") == F.col("c")).alias("whole")).first()
    return row["day"], row["whole"]


def expire_points(store: PointStore, as_of: str, keep: str = "1 day") -> list[str]:
    """Take the points before the cut out of the store; returns the days that left it whole.

    Days before the cut are dropped without reading them; only the day that the cut falls
    into is written anew, if it holds earlier points.
    """
    base = store.current()
    cut_day, whole = _day_of_cut(store, as_of, keep)
    gone = sorted(d for d in base.days if d != NO_DAY and d < cut_day)
    days = {d: f for d, f in base.days.items() if d not in gone}
    if not whole and cut_day in days:
        of_day = store.read(base, {cut_day})
        if not of_day.where(F.col("time") < retention_cut(as_of, keep)).isEmpty():
            days.pop(cut_day)
            days |= store.write(of_day.where(F.col("time") >= retention_cut(as_of, keep)))
    if days != base.days:
        store.commit(base, days=days, series=store.series_after(base, days))
    return gone


def compact_store(store: PointStore, as_of: str, keep: str = "1 day", archive: str | None = None) -> DataFrame:
    """Leave each point's latest write in the store, and none before the cut.

    Returns one row per day that the store held: stored, superseded, expired and remaining
    rows. A first pass counts them without reading values; then only days that keep some
    of their rows and lose others are written anew. ``archive`` names a folder that joins
    the store's archive in the same step.
    """
    base = store.current()
    rows = store.read(base)
    per_point = rows.groupBy(*POINT_KEY).agg(F.count(F.lit(1)).alias("n"))
    old = F.coalesce(F.col("time") < retention_cut(as_of, keep), F.lit(False))
    report = (
        per_point.groupBy(F.to_date("time").alias("day"))
        .agg(F.sum("n").alias("stored"), (F.sum("n") - F.count(F.lit(1))).alias("superseded"), F.count_if(old).alias("expired"), F.count_if(~old).alias("remaining"))
        .collect()
    )
    name = lambda r: NO_DAY if r["day"] is None else str(r["day"])
    gone = {name(r) for r in report if not r["remaining"]}
    mixed = {name(r) for r in report if r["remaining"] and r["remaining"] != r["stored"]}
    if gone or mixed:
        days = {d: f for d, f in base.days.items() if d not in gone | mixed}
        if mixed:
            latest = store.read(base, mixed).groupBy(*POINT_KEY).agg(_write_of().alias("w"))
            days |= store.write(latest.select(*POINT_KEY, F.col("w.v").alias("value"), F.col("w.b").alias("batch_id")).where(~old))
        archived = base.archive + ([archive] if archive else [])
        store.commit(base, days=days, series=store.series_after(base, days), archive=archived)
    return store.spark.createDataFrame([tuple(r) for r in report], "day date, stored bigint, superseded bigint, expired bigint, remaining bigint")


HOUR_KEY = ["site", "measurement", "tag_key", "tag_value", "field", "hour"]


def archive_points(store: PointStore, as_of: str, keep: str = "1 day") -> None:
    """Condense the points before the cut into hourly figures, then take them out of the store.

    The store is compacted on the way. The figures are complete before any point leaves,
    and both happen in one step; an hour that two runs share adds up to one row.
    """
    base = store.current()
    # The day of the cut is needed too.
    days = {d for d in base.days if d != NO_DAY and d <= _day_of_cut(store, as_of, keep)[0]}
    latest = store.read(base, days).where(F.col("time") < retention_cut(as_of, keep)).groupBy(*POINT_KEY).agg(_write_of()["v"].alias("value"))
    hours = latest.groupBy(*POINT_KEY[:-1], F.date_trunc("hour", "time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"), F.sum("value").alias("total"),
        F.max(F.struct("time", "value")).alias("last"),
    )
    folder = f"archive/{uuid.uuid4().hex}"
    hours.write.parquet(f"{store.root}/{folder}")
    compact_store(store, as_of, keep, archive=folder)


ARCHIVE_SCHEMA = (
    "site bigint, measurement string, tag_key string, tag_value string, field string, hour timestamp, n bigint,"
    " low double, high double, total double, last struct<time: timestamp, value: double>"
)


def read_archive(store: PointStore) -> DataFrame:
    """Hourly figures of all expired points: n, low, high, mean and last."""
    folders = [f"{store.root}/{f}" for f in store.current().archive]
    rows = store.spark.read.schema(ARCHIVE_SCHEMA).parquet(*folders) if folders else store.spark.createDataFrame([], ARCHIVE_SCHEMA)
    return rows.groupBy(*HOUR_KEY).agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), (F.sum("total") / F.sum("n")).alias("mean"), F.max("last")["value"].alias("last")
    )


def deliver_lines(changes: DataFrame, folder: str) -> bool:
    """Write the new values of changed points as line-protocol text into a new folder, all or none.

    The text is written aside and then takes its name in one step: a delivery that fails
    shows its reader nothing, and one that is repeated is not written again (False).
    """
    spark = changes.sparkSession
    if commits.exists(spark, folder):
        return False
    staged = f"{folder}-staged-{uuid.uuid4().hex}"
    points = changes.withColumn("value", F.col("new_value"))
    series.line_protocol(points).select("line").write.text(staged)
    return commits.publish(spark, staged, folder)


def mirror_changes(changes: DataFrame, mirror: PointStore, folder: str, writer: str, batch: int) -> None:
    """Bring a second store in step: deliver the changes as lines and take them in there."""
    deliver_lines(changes, folder)
    store_batch(mirror, changes.withColumn("value", F.col("new_value")), writer, batch)
