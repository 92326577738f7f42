"""The time-series point table: last write wins per point, scans, retention
and exports for dashboards and archives.

A point is (site, measurement, tag_key, tag_value, field, time) with a value;
``batch_id`` orders writes, a greater one being later. Tags may be null (the
motion series has none); nulls match each other in every grouping here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT_KEY = ["site", "measurement", "tag_key", "tag_value", "field", "time"]
POINT_COLUMNS = [*POINT_KEY, "value", "batch_id"]
# Columns of a store's files by batch and date.
STORED_SCHEMA = (
    "site bigint, measurement string, tag_key string, tag_value string, field string, time timestamp,"
    " value double, batch bigint, date date"
)
# Offset of new writes' batch ids, above every id the store has handed out.
NEW_BATCH_BASE = 10**12


def last_write(points: DataFrame, order: list[Column] | None = None, keep_order: bool = True) -> DataFrame:
    """One row per point: the value of the latest write.

    ``order`` ranks writes (default: batch_id, then the greater value on a
    tie). The winner is found with a max over a struct, which combines
    map-side, so a point rewritten many times never gathers in one task.
    """
    order = order or [F.col("batch_id")]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col("value").alias("_v"))
    best = points.groupBy(*POINT_KEY).agg(F.max(rank).alias("_best"))
    cols = [*POINT_KEY, F.col("_best._v").alias("value")]
    if keep_order and len(order) == 1:
        cols.append(F.col("_best._o0").alias("batch_id"))
    return best.select(*cols)


def upsert_points(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored points plus new ones (which carry their own batch_id), resolved
    so the latest write of every point wins."""
    return last_write(stored.select(*POINT_COLUMNS).unionByName(new.select(*POINT_COLUMNS)))


def new_batch(points: DataFrame, base: int = NEW_BATCH_BASE) -> DataFrame:
    """Points parsed from feed messages, given batch ids above the stored ones
    (``base`` plus the message offset)."""
    return points.withColumn("batch_id", F.lit(int(base)) + F.col("offset"))


def latest_by_arrival(points: DataFrame) -> DataFrame:
    """Points from feed messages: the message with the greatest broker
    timestamp, then offset, wins each point."""
    return last_write(
        points,
        order=[F.col("timestamp"), F.col("offset"), F.col("partition")],
        keep_order=False,
    )


def scan_series(points: DataFrame, measurement: str) -> DataFrame:
    """Every point of one series after last-write-wins.

    The filter on the series name is a grouping key of the resolution, so
    Catalyst applies it before the shuffle and into the Parquet scan.
    """
    return last_write(points).where(F.col("measurement") == F.lit(measurement))


def list_measurements(points: DataFrame) -> DataFrame:
    """Every stored series name with its number of distinct points and sites."""
    distinct = points.select(*POINT_KEY).distinct()
    return distinct.groupBy("measurement").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("site").alias("sites"),
    )


def apply_retention(points: DataFrame, as_of: str, keep: str = "1 day") -> DataFrame:
    """Points at or after ``as_of`` minus ``keep`` (later ones stay too)."""
    cut = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {keep}")
    return points.where(F.col("time") >= cut).distinct()


def _escape(c) -> Column:
    return F.regexp_replace(c, r"([, =])", r"\\$1")


def line_protocol(points: DataFrame) -> DataFrame:
    """One line-protocol text line per (site, measurement, tags, time):
    ``name,site=S,tag=v field=v,... nanos`` with fields in name order."""
    resolved = last_write(points)
    grouped = resolved.groupBy("site", "measurement", "tag_key", "tag_value", "time").agg(
        F.array_sort(F.collect_list(F.struct("field", "value"))).alias("_fields")
    )
    field_text = F.array_join(
        F.transform("_fields", lambda e: F.concat(_escape(e["field"]), F.lit("="), e["value"].cast("string"))),
        ",",
    )
    tags = F.concat(
        F.lit(",site="),
        F.col("site").cast("string"),
        F.when(
            F.col("tag_key").isNotNull(),
            F.concat(F.lit(","), _escape(F.col("tag_key")), F.lit("="), _escape(F.coalesce(F.col("tag_value"), F.lit("")))),
        ).otherwise(F.lit("")),
    )
    nanos = (F.unix_micros("time") * F.lit(1000)).cast("string")
    line = F.concat(_escape(F.col("measurement")), tags, F.lit(" "), field_text, F.lit(" "), nanos)
    return grouped.select("site", "measurement", "time", line.alias("line"))


def points_json(points: DataFrame) -> DataFrame:
    """Every stored row (copies once, rewrites kept) as one JSON line."""
    rows = points.distinct()
    tags = F.when(
        F.col("tag_key").isNotNull(),
        F.map_from_arrays(
            F.array(F.lit("site"), F.col("tag_key")),
            F.array(F.col("site").cast("string"), F.col("tag_value")),
        ),
    ).otherwise(F.create_map(F.lit("site"), F.col("site").cast("string")))
    doc = F.struct(
        F.col("measurement").alias("measurement"),
        tags.alias("tags"),
        F.create_map(F.col("field"), F.col("value")).alias("fields"),
        F.unix_seconds("time").alias("timestamp"),
        F.col("batch_id").alias("batch_id"),
    )
    return rows.select("site", "batch_id", "measurement", "field", "time", F.to_json(doc).alias("json"))


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (line protocol or JSON lines), split into
    one folder per day of the point time so an export can be resent by day."""
    (
        lines.select(F.col(column).alias("value"), F.to_date("time").alias("date"))
        .write.partitionBy("date")
        .text(path)
    )


def write_points(points: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of points below ``path``, partitioned by date, in the
    batch's own folder (``batch=<id>``). A batch whose write was completed is
    not written again, so replaying it changes nothing; one that failed midway
    is. Nothing stored is ever removed; ``read_points`` resolves the latest
    write, and rows that a failed attempt left are copies of the same points."""
    target = f"{path.rstrip('/')}/batch={int(batch_id)}"
    if not _completed(points.sparkSession, target):
        points.withColumn("date", F.to_date("time")).write.mode("append").partitionBy("date").parquet(target)


def _completed(spark, folder: str) -> bool:
    """Whether a write to the folder ended well, by the marker that Spark leaves."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def read_points(spark, path: str, date_from: str | None = None) -> DataFrame:
    """The point table of a store written by ``write_points``: for every
    point the value of the latest batch. ``date_from`` prunes older date
    folders at planning time."""
    df = spark.read.schema(STORED_SCHEMA).parquet(path)
    if date_from is not None:
        df = df.where(F.col("date") >= F.to_date(F.lit(date_from)))
    rank = F.struct(F.col("batch").alias("_b"), F.col("value").alias("_v"))
    best = df.groupBy(*POINT_KEY).agg(F.max(rank).alias("_best"))
    return best.select(*POINT_KEY, F.col("_best._v").alias("value"))


def retain_store(spark, source: str, target: str, as_of: str, keep: str = "1 day") -> None:
    """Copy a point store written by ``write_points`` into the new folder
    ``target`` without the date folders older than the cut: partition
    pruning on ``date`` keeps them from being read at all."""
    cut = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {keep}")
    kept = spark.read.parquet(source).where(F.col("date") >= F.to_date(cut)).where(F.col("time") >= cut)
    kept.write.partitionBy("batch", "date").parquet(target)
