"""Daily rollups of the readings: averages, sums, meter maxima and differences,
and the running motion count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.functions import day_of, exact, round2_decimal
from sitewatch.operators.catalog import AVG, MAX, SUM, clean_catalog, sensors_with
from sitewatch.operators.lateness import accepted, admitted, grace_days_for, window_closes
from sitewatch.operators.scan import DEFAULT_BLOCK, count_through, max_before, seq_block

AVG_COLUMNS = ["site", "sensor", "day", "total", "n", "mean"]
SUM_COLUMNS = ["site", "sensor", "day", "total"]
MAX_COLUMNS = ["site", "sensor", "day", "max_value", "last_ts"]
DIFF_COLUMNS = ["site", "sensor", "day", "reading", "delta", "last_ts"]
AGGREGATE_COLUMNS = ["site", "sensor", "day", "kind", "added_values", "count", "avg_measurement", "sum"]


def admitted_readings(flagged: DataFrame, catalog: DataFrame, aggregates=(AVG, SUM)) -> DataFrame:
    """Accepted readings with a value, of sensors whose catalog aggregate is
    one of ``aggregates``, that their daily window still admits (grace 2
    days for sums, none for averages)."""
    sensors = (
        clean_catalog(catalog)
        .where(F.col("aggregate").isin(*aggregates))
        .select("site", "sensor", "aggregate", "resource", "role")
    )
    return (
        accepted(flagged)
        .join(sensors, ["site", "sensor"], "inner")
        .where(admitted(grace_days_for("aggregate")) & F.col("value").isNotNull())
        .withColumn("day", day_of("ts"))
    )


def daily_rollup(flagged: DataFrame, catalog: DataFrame, aggregates=(AVG, SUM)) -> DataFrame:
    """Exact decimal sum and count per averaged or summed sensor and day, in
    one pass over the flagged readings.

    The sums combine map-side, so a hot sensor never meets in one task
    before the final merge of a few partial sums.
    """
    rows = admitted_readings(flagged, catalog, aggregates)
    return rows.groupBy("site", "sensor", "aggregate", "resource", "role", "day").agg(
        F.sum(exact("value")).cast("decimal(30,6)").alias("_sum"),
        F.count(F.lit(1)).alias("n"),
    )


def with_saved_days(rollup: DataFrame, catalog: DataFrame, saved: DataFrame) -> DataFrame:
    """The rollup of new readings added to what each open day had summed up
    when the job stopped (``saved``: site, sensor, day, total, n). Saved days
    without new readings stay; those of sensors that the catalog neither
    averages nor sums go."""
    sensors = clean_catalog(catalog).where(F.col("aggregate").isin(AVG, SUM))
    old = saved.join(sensors, ["site", "sensor"], "inner").select(
        "site", "sensor", "aggregate", "resource", "role", "day", exact("total").alias("_sum"), "n"
    )
    return (
        rollup.unionByName(old)
        .groupBy("site", "sensor", "aggregate", "resource", "role", "day")
        .agg(F.coalesce(F.sum("_sum"), F.lit(0)).cast("decimal(30,6)").alias("_sum"), F.sum("n").alias("n"))
    )


def _with_end(rollup: DataFrame, marks: DataFrame) -> DataFrame:
    """The rollup with each sensor's high-water mark and the end of each day's window (``_closes``)."""
    closes = window_closes(F.col("day").cast("timestamp"), grace_days_for("aggregate"))
    return rollup.join(marks.select("site", "sensor", "high_water"), ["site", "sensor"], "left").withColumn("_closes", closes)


def open_days(rollup: DataFrame, marks: DataFrame) -> DataFrame:
    """Unrounded sums of the days that later readings may still join, the
    state a restart adds to. ``marks`` holds each sensor's high-water mark."""
    return (
        _with_end(rollup, marks)
        .where(F.col("high_water").isNull() | (F.col("high_water") < F.col("_closes")))
        .select("site", "sensor", "day", F.col("_sum").alias("total"), "n")
    )


def closed_days(rollup: DataFrame, marks: DataFrame) -> DataFrame:
    """The rollup's days that no later reading can join, the others than ``open_days``."""
    return _with_end(rollup, marks).where(F.col("high_water") >= F.col("_closes")).select(*rollup.columns)


def restated_days(flagged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Days that left readings out as too late: how many, the figure as
    published (mean or sum, null if the day had none) and the figure over all
    of the day's readings."""
    sensors = clean_catalog(catalog).where(F.col("aggregate").isin(AVG, SUM)).select("site", "sensor", "aggregate")
    rows = flagged.where(F.col("value").isNotNull()).join(sensors, ["site", "sensor"], "inner")
    used = ~F.col("is_rejected") & admitted(grace_days_for("aggregate"))
    days = rows.groupBy("site", "sensor", day_of("ts").alias("day"), "aggregate").agg(
        F.count_if(~used).alias("missed"),
        F.count_if(used).alias("_n"),
        F.sum(F.when(used, exact("value"))).cast("decimal(30,6)").alias("_sum"),
        F.count(F.lit(1)).alias("_all_n"),
        F.sum(exact("value")).cast("decimal(30,6)").alias("_all_sum"),
    )

    def figure(total: str, n: str):
        return F.when(F.col("aggregate") == AVG, _mean(F.col(total), F.col(n))).otherwise(round2_decimal(total))

    return days.where(F.col("missed") > 0).select(
        "site", "sensor", "day", "aggregate", "missed",
        figure("_sum", "_n").alias("published"), figure("_all_sum", "_all_n").alias("restated"),
    )


def _mean(total, n):
    return round2_decimal(total / F.nullif(n, F.lit(0)).cast("decimal(10,0)"))


def daily_avg(flagged: DataFrame, catalog: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Sum, count and mean per averaged sensor and day, rounded to 2 places
    (ties to even; the mean from the unrounded sum)."""
    t = daily_rollup(flagged, catalog, (AVG,)) if rollup is None else rollup.where(F.col("aggregate") == AVG)
    return t.select(
        "site",
        "sensor",
        "day",
        round2_decimal("_sum").alias("total"),
        "n",
        _mean(F.col("_sum"), F.col("n")).alias("mean"),
    )


def daily_sum(flagged: DataFrame, catalog: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Rounded total per summed device and day; tolerably late readings count,
    and a re-sent reading counts again."""
    t = daily_rollup(flagged, catalog, (SUM,)) if rollup is None else rollup.where(F.col("aggregate") == SUM)
    return t.select("site", "sensor", "day", round2_decimal("_sum").alias("total"))


def daily_aggregates_of(rollup: DataFrame) -> DataFrame:
    """Average and sum records on one feed, straight from the rollup, with
    the fields of the other shape left null."""
    is_avg = F.col("aggregate") == AVG
    total = round2_decimal("_sum")
    return rollup.select(
        "site",
        "sensor",
        "day",
        F.col("aggregate").alias("kind"),
        F.when(is_avg, total).alias("added_values"),
        F.when(is_avg, F.col("n")).alias("count"),
        F.when(is_avg, _mean(F.col("_sum"), F.col("n"))).alias("avg_measurement"),
        F.when(~is_avg, total).alias("sum"),
    )


def meter_readings(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings of the daily meter feed from sensors aggregated by maximum."""
    sensors = sensors_with(catalog, aggregate=MAX).select("site", "sensor")
    return (
        readings.where((F.col("feed") == "day") & F.col("ts").isNotNull() & F.col("value").isNotNull())
        .join(sensors, ["site", "sensor"], "inner")
    )


def daily_max(
    meters: DataFrame, block_width: int = DEFAULT_BLOCK, start: str | None = None, order=("seq",), block: Column | None = None
) -> DataFrame:
    """Greatest reading per meter and day, floored at zero, with the time of
    the last reading that arrived.

    A reading of day D is admitted unless an earlier reading of the same meter
    already had a time at or after D + 1 day (its window had closed). ``start``
    names a column with the latest time seen before these readings. Readings
    that arrive in another ``order`` than that of seq need its ``block`` too.
    """
    block = seq_block("seq", block_width) if block is None else block
    m = max_before(meters, ["site", "sensor"], order, "ts", block, "_seen")
    if start is not None:
        m = m.withColumn("_seen", F.greatest("_seen", start))
    closes = F.date_trunc("day", "ts") + F.make_dt_interval(F.lit(1))
    return (
        m.where(F.col("_seen").isNull() | (F.col("_seen") < closes))
        .withColumn("day", day_of("ts"))
        .groupBy("site", "sensor", "day")
        .agg(
            F.greatest(F.max("value"), F.lit(0.0)).alias("max_value"),
            F.max_by("ts", F.struct(*order)).alias("last_ts"),
        )
    )


def daily_diff(maxima: DataFrame, baseline: float | None = 0.0) -> DataFrame:
    """Day-over-day difference of each meter's daily maximum, not rounded.

    The first day is measured from ``baseline`` (``None`` leaves it out). A
    day after a gap gives no row, since its previous day is unknown. A meter
    has one row per day, so its window partition stays small.
    """
    w = Window.partitionBy("site", "sensor").orderBy("day")
    d = maxima.withColumn("_prev_day", F.lag("day").over(w)).withColumn(
        "_prev", F.lag("max_value").over(w)
    )
    first = F.col("_prev_day").isNull()
    follows = F.col("_prev_day") == F.date_sub(F.col("day"), 1)
    if baseline is None:
        d = d.where(follows)
        delta = F.col("max_value") - F.col("_prev")
    else:
        d = d.where(first | follows)
        delta = F.when(first, F.col("max_value") - F.lit(float(baseline))).otherwise(
            F.col("max_value") - F.col("_prev")
        )
    return d.select("site", "sensor", "day", F.col("max_value").alias("reading"), delta.alias("delta"), "last_ts")


def hopping_diff(maxima: DataFrame) -> DataFrame:
    """Two-day windows starting every day: the later day's maximum minus the
    earlier one, or the lone day's maximum when the window holds one day.

    This is the literal windowed form, which reports a full cumulative value
    on both sides of a missing day.
    """
    w = F.window(F.col("day").cast("timestamp"), "2 days", "1 day")
    g = maxima.groupBy("site", "sensor", w.alias("w")).agg(
        F.count(F.lit(1)).alias("_days"),
        F.max_by("max_value", "day").alias("_last"),
        F.min_by("max_value", "day").alias("_first"),
        F.max_by("last_ts", "day").alias("diff_ts"),
    )
    return g.select(
        "site",
        "sensor",
        F.to_date(F.col("w.start")).alias("window_start"),
        F.col("_last").alias("reading"),
        F.when(F.col("_days") > 1, F.col("_last") - F.col("_first")).otherwise(F.col("_last")).alias("delta"),
        "diff_ts",
    )


def motion_events(readings: DataFrame) -> DataFrame:
    """Every reading of the motion feed, whatever its sensor name or value."""
    return readings.where(F.col("feed") == "movementSensor")


def running_moves(events: DataFrame, saved: DataFrame | None = None, block_width: int = DEFAULT_BLOCK) -> DataFrame:
    """Running count of motion events per site in arrival order.

    ``saved`` (site, total_moves, seq) resumes a stopped counter: only events
    after the saved ``seq`` count, starting from the saved total.
    """
    e = events
    if saved is not None:
        s = saved.dropDuplicates(["site"]).select(
            "site", F.col("total_moves").alias("_base"), F.col("seq").alias("_saved_seq")
        )
        e = e.join(s, "site", "left").where(F.col("_saved_seq").isNull() | (F.col("seq") > F.col("_saved_seq")))
    out = count_through(e, ["site"], ["seq"], seq_block("seq", block_width), "total_moves")
    if saved is not None:
        out = out.withColumn("total_moves", F.col("total_moves") + F.coalesce(F.col("_base"), F.lit(0)))
    return out.select("site", "ts", "seq", F.col("total_moves").cast("bigint").alias("total_moves"))


def daily_aggregates(avg: DataFrame, sums: DataFrame) -> DataFrame:
    """Average and sum records on one feed, with the fields of the other
    shape left null."""
    a = avg.select(
        "site",
        "sensor",
        "day",
        F.lit("avg").alias("kind"),
        F.col("total").alias("added_values"),
        F.col("n").alias("count"),
        F.col("mean").alias("avg_measurement"),
        F.lit(None).cast("double").alias("sum"),
    )
    s = sums.select(
        "site",
        "sensor",
        "day",
        F.lit("sum").alias("kind"),
        F.lit(None).cast("double").alias("added_values"),
        F.lit(None).cast("bigint").alias("count"),
        F.lit(None).cast("double").alias("avg_measurement"),
        F.col("total").alias("sum"),
    )
    return a.unionByName(s)
