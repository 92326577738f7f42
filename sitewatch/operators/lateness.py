"""Late data: the per-sensor high-water mark and the daily window's grace.

A 15-minute reading is rejected when it is more than 48 hours behind the
greatest event time already accepted for its sensor; exactly 48 hours is
still accepted. Because a rejected reading is always below the mark, it could
never raise it, so the mark before a reading is simply the running maximum of
the earlier readings' times. That turns the stateful filter into a running
aggregate Spark can spread over many tasks (``operators.scan``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.functions import day_of, day_start
from sitewatch.operators.catalog import SUM, clean_catalog
from sitewatch.operators.scan import DEFAULT_BLOCK, max_before, seq_block

# Lateness tolerance of the 15-minute feed: 48 hours, in seconds.
TOLERANCE_SECONDS = 172_800
# Days a daily sum stays open after its day ends; averages and maxima get none.
SUM_GRACE_DAYS = 2

FLAG_COLUMNS = ["site", "sensor", "seq", "ts", "value", "high_water", "is_rejected"]


def _seconds(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n))


def window_closes(ts, grace_days) -> Column:
    """Instant the daily window of ``ts`` closes: its midnight + 1 day + grace."""
    g = grace_days if isinstance(grace_days, Column) else F.lit(int(grace_days))
    return day_start(ts) + F.make_dt_interval(F.lit(1) + g)


def after_marks(readings: DataFrame, marks: DataFrame) -> DataFrame:
    """Readings beyond the saved position of their sensor (``_saved_seq``), with its saved mark (``_start``)."""
    saved = marks.dropDuplicates(["site", "sensor"]).select(
        "site", "sensor", F.col("high_water").alias("_start"), F.col("seq").alias("_saved_seq")
    )
    return readings.join(saved, ["site", "sensor"], "left").where(
        F.col("_saved_seq").isNull() | (F.col("seq") > F.col("_saved_seq"))
    )


def flag_late(
    readings: DataFrame,
    marks: DataFrame | None = None,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    scope: Sequence[str] = ("site", "sensor"),
    order: Sequence[str] = ("seq",),
    block: Column | None = None,
    keep_mark: bool = False,
    start: str | None = None,
) -> DataFrame:
    """Flag each reading against the high-water mark of its scope.

    ``readings`` holds one feed's rows with at least scope, order, ts and
    value. ``marks`` (site, sensor, high_water, seq), when given, resumes a
    stopped filter: only readings after the saved ``seq`` are processed and
    the mark starts at the saved ``high_water``.

    A null ``ts`` takes the mark before it; with no mark the reading is left
    out. ``high_water`` is the mark after the reading. ``keep_mark`` also
    returns the mark before it, as ``mark_before``. ``start`` names a column
    already holding each row's saved starting mark (for inputs resumed by
    the caller), which is dropped from the result.
    """
    scope, order = list(scope), list(order)
    block = seq_block("seq", DEFAULT_BLOCK) if block is None else block
    r = readings
    if marks is not None:
        r = after_marks(r, marks)
        start = "_start"
    r = max_before(r, scope, order, "ts", block, "mark_before")
    if start is not None:
        r = r.withColumn("mark_before", F.greatest("mark_before", start)).drop(start, "_saved_seq")
    ts = F.coalesce(F.col("ts"), F.col("mark_before"))
    rejected = F.coalesce(ts < F.col("mark_before") - _seconds(tolerance_seconds), F.lit(False))
    out = (
        r.withColumn("ts", ts)
        .where(F.col("ts").isNotNull())
        .withColumn("is_rejected", rejected)
        .withColumn(
            "high_water",
            F.when(F.col("is_rejected"), F.col("mark_before")).otherwise(F.greatest("mark_before", "ts")),
        )
    )
    cols = [c for c in out.columns if c not in ("high_water", "is_rejected", "mark_before")]
    cols += ["high_water", "is_rejected"] + (["mark_before"] if keep_mark else [])
    return out.select(*cols)


def marks_after(flagged: DataFrame, last: str = "seq", before: DataFrame | None = None) -> DataFrame:
    """State of the late filter after the flagged readings: per sensor the
    greatest accepted time and the last position processed (column ``last``).
    Sensors silent since the marks ``before`` keep those."""
    columns = ["site", "sensor", "high_water", last]
    rows = flagged.select(*columns)
    if before is not None:
        rows = rows.unionByName(before.select(*columns))
    return rows.groupBy("site", "sensor").agg(F.max("high_water").alias("high_water"), F.max(last).alias(last))


def accepted(flagged: DataFrame) -> DataFrame:
    """On-time and tolerably late readings, without the flag."""
    return flagged.where(~F.col("is_rejected")).drop("is_rejected")


def rejected(flagged: DataFrame, prefix: str = "LateRejected_") -> DataFrame:
    """Too-late readings, with their series name ``prefix + sensor``."""
    return (
        flagged.where(F.col("is_rejected"))
        .drop("is_rejected")
        .withColumn("sensor_name", F.concat(F.lit(prefix), F.col("sensor")))
    )


def grace_days_for(aggregate) -> Column:
    """Grace of a sensor's daily window: 2 days for sums, none otherwise."""
    a = F.col(aggregate) if isinstance(aggregate, str) else aggregate
    return F.when(a == F.lit(SUM), F.lit(SUM_GRACE_DAYS)).otherwise(F.lit(0))


def admitted(grace_days) -> Column:
    """A flagged reading reaches its daily window only while the window is
    open: the mark after it is before midnight + 1 day + grace."""
    return F.col("high_water") < window_closes("ts", grace_days)


def within_grace(accepted_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each accepted reading with its day and whether its window admits it."""
    c = clean_catalog(catalog).select("site", "sensor", "aggregate")
    return (
        accepted_rows.join(c, ["site", "sensor"], "left")
        .withColumn("day", day_of("ts"))
        .withColumn("admitted", admitted(grace_days_for("aggregate")))
        .select("site", "sensor", "seq", "day", "admitted")
    )


def late_rate_by_site(flagged_with_mark: DataFrame) -> DataFrame:
    """Per site and day of arrival: on-time, tolerably late and rejected counts.

    The arrival day is the day of the mark before a reading (its position in
    event time), or of its own time when nothing came before it.
    """
    f = flagged_with_mark
    mark = F.col("mark_before")
    late = ~F.col("is_rejected") & mark.isNotNull() & (F.col("ts") < mark)
    on_time = ~F.col("is_rejected") & ~late
    counts = (
        f.withColumn("day", day_of(F.coalesce(mark, F.col("ts"))))
        .groupBy("site", "day")
        .agg(
            F.count(F.when(on_time, 1)).alias("on_time"),
            F.count(F.when(late, 1)).alias("late_accepted"),
            F.count(F.when(F.col("is_rejected"), 1)).alias("rejected"),
        )
    )
    total = F.col("on_time") + F.col("late_accepted") + F.col("rejected")
    return counts.withColumn("reject_share", F.col("rejected") / total)
