"""A batch job that goes on where the continuous application stopped.

The streams leave closed days, and what they know of open ones, in their folders. The batch
job reads both, takes only readings beyond the last position that each sensor's state has
seen, and finishes every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.operators import balance, daily, lateness
from sitewatch.operators.catalog import SUM
from sitewatch.plans import jobs
from sitewatch.session import new_run_dir
from sitewatch.sources import tables
from sitewatch.streaming import batches, runs, stages


def finish_maxima(run: runs.StreamRun, readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily meter maxima of the days that were open at the stop and of those after it."""
    meters = batches.state(run.spark, run.path("meter_days"), "meters", batches.METERS_SCHEMA)
    held = batches.state(run.spark, run.path("meter_days"), "open", batches.MAXIMA_SCHEMA)
    return batches.new_maxima(daily.meter_readings(readings, catalog), meters, held).select(*daily.MAX_COLUMNS)


def take_over(run: runs.StreamRun, readings: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Finish all daily results from what the stopped streams of ``run`` saved and emitted.

    ``readings`` may hold everything, copies too; what the streams have read is left out. Below ``out``
    come the feeds and restart state of the 15-minute path, and the daily maxima. Returns one
    row per field of each daily result, days still open included.
    """
    marks = batches.state(run.spark, run.path("flagged"), "marks", batches.MARKS_SCHEMA)
    open_days = batches.state(run.spark, run.path("aggregates"), "open", batches.OPEN_SCHEMA)
    # What the streams have read goes first, so that copies are sought among the rest only.
    rest = lateness.after_marks(readings.where(F.col("feed") == "min15"), marks).select(*readings.columns).distinct()
    finished = jobs.run_resumed_interval_job(run.spark, rest, catalog, f"{out}/interval", marks, open_days)
    interval = jobs.interval_rows(run.table("aggregates", stages.AGGREGATE_SCHEMA)).unionByName(finished)

    closed = run.table("meter_days", stages.METER_SCHEMA).where(F.col("record") == "max").select(*daily.MAX_COLUMNS)
    maxima = jobs.stored(closed.unionByName(finish_maxima(run, readings, catalog)), f"{out}/daily_max")
    diffs = daily.daily_diff(maxima)

    sums = interval.where(F.col("aggregate") == SUM).select(*daily.SUM_COLUMNS)
    complete = balance.complete_days(balance.device_totals(sums, catalog))
    leaks = balance.leaks(balance.meter_deltas(diffs, catalog), complete)
    return jobs.daily_records(interval, maxima, diffs, leaks)


def batch_takeover_job(spark: SparkSession, folder: str, slices: int = 3, stop_after: int = 2) -> DataFrame:
    """Daily results of the readings, the first ``stop_after`` of ``slices`` parts of each
    site's readings taken by the streams and the rest by a batch job."""
    run, sliced = runs.readings_run(spark, folder, "takeover", slices)
    catalog = tables.catalog(spark, folder)
    runs.replay(run, "landing", sliced, stop_after, lambda: runs.daily_stages(run, catalog))
    return take_over(run, tables.table(spark, folder, tables.READINGS), catalog, new_run_dir(spark, "taken-over"))
