"""Stream stages that handle each micro-batch as a table.

Such a stage uses the batch operators, so that a site or sensor with a large part of a
micro-batch is spread over many tasks. Its results and its state lie in one folder per
micro-batch, which gets its name in one step when both are complete: a batch that is run
again changes nothing, and a batch job can go on from the state as from any table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.operators import daily, lateness
from sitewatch.operators.scan import count_through, time_block
from sitewatch.sources import commits
from sitewatch.streaming.stages import SEQ_ORDER

Before = Callable[[str, str], DataFrame]
Save = Callable[[str, DataFrame], DataFrame]
#: Works on (micro-batch, its number, tables of the batch before by name and schema, a way to store tables).
Step = Callable[[DataFrame, int, Before, Save], None]

MARKS_SCHEMA = "site bigint, sensor string, high_water timestamp, seq bigint"
TOTALS_SCHEMA = "site bigint, total_moves bigint, seq bigint"
COUNTS_SCHEMA = "site bigint, day date, on_time bigint, late_accepted bigint, rejected bigint"
NEWEST_SCHEMA = "site bigint, newest timestamp"
OPEN_SCHEMA = "site bigint, sensor string, day date, total decimal(30,6), n bigint"
METERS_SCHEMA = "site bigint, sensor string, seen timestamp, seq bigint, closed struct<day: date, max_value: double>"
MAXIMA_SCHEMA = "site bigint, sensor string, day date, max_value double, last_ts timestamp"


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def run_batch(folder: str, step: Step, batch: DataFrame, number: int) -> None:
    """Run a stage on one micro-batch, unless that batch is finished already."""
    spark, done = batch.sparkSession, f"{folder}/batches"
    name = f"{number:012d}"
    finished = commits.names(spark, done)
    if name in finished:
        return
    earlier = [n for n in finished if n < name]
    staged = f"{folder}/staged/{uuid.uuid4().hex}"

    def before(part: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{done}/{earlier[-1]}/{part}") if earlier else _empty(spark, schema)

    def save(part: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{staged}/{part}")
        return spark.read.schema(df.schema).parquet(f"{staged}/{part}")

    step(batch, number, before, save)
    commits.publish(spark, staged, f"{done}/{name}")


def results(spark: SparkSession, folder: str, part: str, schema) -> DataFrame:
    """A stage's rows of all finished micro-batches."""
    found = [f"{folder}/batches/{n}/{part}" for n in commits.names(spark, f"{folder}/batches")]
    return spark.read.schema(schema).parquet(*found) if found else _empty(spark, schema)


def state(spark: SparkSession, folder: str, part: str, schema) -> DataFrame:
    """A stage's state after its last finished micro-batch, for a batch job to start from."""
    found = commits.names(spark, f"{folder}/batches")
    return spark.read.schema(schema).parquet(f"{folder}/batches/{found[-1]}/{part}") if found else _empty(spark, schema)


def _flagged(batch: DataFrame, order: list[str], before: Before, save: Save, part: str) -> DataFrame:
    """Late flags of the 15-minute readings, stored as ``part``; the new marks are stored too."""
    rows = batch.where(F.col("feed") == "min15").select("site", "sensor", *order, "ts", "value")
    marks = before("marks", MARKS_SCHEMA)
    if order == SEQ_ORDER:
        flagged = lateness.flag_late(rows.distinct(), marks=marks, keep_mark=True)
    else:
        start = marks.select("site", "sensor", F.col("high_water").alias("_start"))
        rows = rows.join(start, ["site", "sensor"], "left")
        flagged = lateness.flag_late(rows, order=order, block=time_block("timestamp"), start="_start", keep_mark=True)
    flagged = save(part, flagged)
    last = flagged if order == SEQ_ORDER else flagged.withColumn("seq", F.lit(None).cast("bigint"))
    save("marks", lateness.marks_after(last, before=marks))
    return flagged


def flag_step(order: list[str] = SEQ_ORDER) -> Step:
    """Late flags of 15-minute readings ('rows'), and the mark of each sensor ('marks').

    Readings numbered by seq come in that order, so those up to the last one seen are
    copies. Decoded messages come without copies, in any order between batches.
    """
    return lambda batch, number, before, save: _flagged(batch, order, before, save, "rows")


def moves_step(order: list[str] = SEQ_ORDER) -> Step:
    """Running motion count of each event ('rows'), and the total of each site ('totals')."""

    def step(batch: DataFrame, number: int, before: Before, save: Save) -> None:
        events = daily.motion_events(batch).select("site", *order, "ts")
        totals = before("totals", TOTALS_SCHEMA)
        if order == SEQ_ORDER:
            moves = save("rows", daily.running_moves(events.distinct(), saved=totals))
        else:
            counted = count_through(events, ["site"], order, time_block("timestamp"), "total_moves")
            base = totals.select("site", F.col("total_moves").alias("_base"))
            total = F.col("total_moves") + F.coalesce(F.col("_base"), F.lit(0))
            moves = save("rows", counted.join(base, "site", "left").select("site", *order, "ts", total.alias("total_moves")))
        last = F.col("seq") if order == SEQ_ORDER else F.lit(None).cast("bigint")
        now = moves.select("site", "total_moves", last.alias("seq")).unionByName(totals)
        save("totals", now.groupBy("site").agg(F.max("total_moves").alias("total_moves"), F.max("seq").alias("seq")))

    return step


def windows_step(catalog: DataFrame) -> Step:
    """Daily averages and sums of flagged readings, each given out once after its window
    closes ('rows'). The state is the exact sum and count of each open day ('open') and the
    mark of each sensor ('marks')."""

    def step(batch: DataFrame, number: int, before: Before, save: Save) -> None:
        rows = batch.withColumn("seq", F.lit(None).cast("bigint"))
        marks = save("marks", lateness.marks_after(rows, before=before("marks", MARKS_SCHEMA)))
        rollup = daily.with_saved_days(daily.daily_rollup(batch, catalog), catalog, before("open", OPEN_SCHEMA))
        rollup = save("days", rollup)
        save("open", daily.open_days(rollup, marks))
        save("rows", daily.daily_aggregates_of(daily.closed_days(rollup, marks)))

    return step


def new_maxima(readings: DataFrame, meters: DataFrame, held: DataFrame, order: list[str] = SEQ_ORDER) -> DataFrame:
    """Daily maxima of meter readings, added to what the open days had reached before (``held``)."""
    rows = readings.join(meters.select("site", "sensor", F.col("seen").alias("_start"), F.col("seq").alias("_done")), ["site", "sensor"], "left")
    block = None
    if order == SEQ_ORDER:
        rows = rows.where(F.col("_done").isNull() | (F.col("seq") > F.col("_done")))
    else:
        block = time_block("timestamp")
    new = daily.daily_max(rows, start="_start", order=order, block=block).withColumn("_new", F.lit(True))
    both = new.unionByName(held.withColumn("_new", F.lit(False))).groupBy("site", "sensor", "day")
    return both.agg(F.max("max_value").alias("max_value"), F.max_by("last_ts", "_new").alias("last_ts"))


def meter_step(catalog: DataFrame, order: list[str] = SEQ_ORDER) -> Step:
    """Daily maxima of the meters ('max') and their day-over-day differences ('diff'), each given
    out once a reading of a later day has come ('rows').

    The state is what each open day has reached ('open'), and for each meter the latest time
    seen, the last position and the last closed day ('meters').
    """

    def step(batch: DataFrame, number: int, before: Before, save: Save) -> None:
        readings = save("readings", daily.meter_readings(batch, catalog).select("site", "sensor", *order, "ts", "value"))
        meters = before("meters", METERS_SCHEMA)
        days = save("days", new_maxima(readings, meters, before("open", MAXIMA_SCHEMA), order))
        last = F.col("seq") if order == SEQ_ORDER else F.lit(None).cast("bigint")
        now = readings.select("site", "sensor", F.col("ts").alias("seen"), last.alias("seq")).unionByName(meters.drop("closed"))
        now = now.groupBy("site", "sensor").agg(F.max("seen").alias("seen"), F.max("seq").alias("seq"))
        is_closed = F.col("day").cast("timestamp") + F.expr("INTERVAL 1 DAY") <= F.col("seen")
        days = days.join(now, ["site", "sensor"])
        save("open", days.where(~is_closed).select(*daily.MAX_COLUMNS))
        closed = save("closed", days.where(is_closed).select(*daily.MAX_COLUMNS))

        # The day closed last, known by its null time, is what the first new one is measured from.
        known = meters.where("closed is not null").select("site", "sensor", "closed.*", F.lit(None).cast("timestamp").alias("last_ts"))
        known = known.unionByName(closed)
        diffs = daily.daily_diff(known).where(F.col("last_ts").isNotNull())
        maxima = closed.withColumn("reading", F.col("max_value")).withColumn("delta", F.lit(None).cast("double"))
        records = maxima.withColumn("record", F.lit("max")).unionByName(diffs.withColumns({"record": F.lit("diff"), "max_value": F.col("reading")}))
        save("rows", records.select("site", "sensor", "record", "day", "max_value", "reading", "delta", "last_ts"))
        newest = known.groupBy("site", "sensor").agg(F.max(F.struct("day", "max_value")).alias("closed"))
        save("meters", now.join(newest, ["site", "sensor"], "left"))

    return step


def late_rate_step(batch: DataFrame, number: int, before: Before, save: Save) -> None:
    """Counts of on-time, tolerably late and rejected readings per site and day ('rows').

    A day's row is given out once an accepted reading of the site lies beyond it, and again
    with a greater batch number whenever a sensor that lags behind adds to it. The state is
    the late filter's, and one row per site ('newest') and per site and day ('counts').
    """
    flagged = _flagged(batch, SEQ_ORDER, before, save, "flagged")
    seen = before("newest", NEWEST_SCHEMA)
    accepted = lateness.accepted(flagged).select("site", F.col("ts").alias("newest"))
    newest = save("newest", accepted.unionByName(seen).groupBy("site").agg(F.max("newest").alias("newest")))
    figures = ["on_time", "late_accepted", "rejected"]
    added = lateness.late_rate_by_site(flagged).select("site", "day", *figures, F.lit(True).alias("touched"))
    held = before("counts", COUNTS_SCHEMA).withColumn("touched", F.lit(False))
    counts = added.unionByName(held).groupBy("site", "day").agg(*[F.sum(c).alias(c) for c in figures], F.max("touched").alias("touched"))
    counts = save("counts", counts)
    ends = F.col("day").cast("timestamp") + F.expr("INTERVAL 1 DAY")
    rows = counts.join(newest, "site").join(seen.withColumnRenamed("newest", "_before"), "site", "left")
    due = (ends <= F.col("newest")) & (F.col("touched") | F.col("_before").isNull() | (ends > F.col("_before")))
    share = F.col("rejected") / (F.col("on_time") + F.col("late_accepted") + F.col("rejected"))
    save("rows", rows.where(due).select("site", "day", *figures, share.alias("reject_share"), F.lit(number).cast("bigint").alias("batch")))


RATE_SCHEMA = f"{COUNTS_SCHEMA}, reject_share double, batch bigint"


def latest_rates(rows: DataFrame) -> DataFrame:
    """The last row given out for each site and day."""
    columns = ["on_time", "late_accepted", "rejected", "reject_share"]
    last = rows.groupBy("site", "day").agg(F.max_by(F.struct(*columns), "batch").alias("_last"))
    return last.select("site", "day", *[f"_last.{c}" for c in columns])
