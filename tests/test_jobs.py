"""Whole jobs: the 15-minute path from messages and the jobs that write feeds."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from sitewatch.plans import jobs
from sitewatch.plans.telemetry import DailyResults
from sitewatch.sources import messages as msg
from sitewatch.sources import tables
from tests.frames import assert_same_rows


def test_interval_job_equals_daily_results_in_broker_order(spark, odd):
    m = tables.messages(spark, odd)
    got = jobs.interval_feed_job(spark, odd)
    # The same readings numbered in broker order, run through the readings path.
    dec = msg.decode_messages(m, topics=("min15",)).readings
    w = Window.partitionBy("site").orderBy("timestamp", "partition", "offset")
    readings = dec.select("site", "feed", "sensor", "ts", "value", F.row_number().over(w).cast("bigint").alias("seq"))
    res = DailyResults(readings, tables.catalog(spark, odd))
    expected = res.avg.select(
        "site", "sensor", "day", F.lit("avg").alias("aggregate"), "total", "n", "mean"
    ).unionByName(
        res.sums.select(
            "site",
            "sensor",
            "day",
            F.lit("sum").alias("aggregate"),
            "total",
            F.lit(None).cast("bigint").alias("n"),
            F.lit(None).cast("double").alias("mean"),
        )
    )
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_jobs_write_their_feeds(spark, odd, scratch):
    readings = tables.readings(spark, odd)
    catalog = tables.catalog(spark, odd)
    leaks = jobs.run_meter_leak_job(spark, readings, catalog, f"{scratch}/meter")
    assert leaks.count() > 0
    topics = {r.topic for r in spark.read.parquet(f"{scratch}/meter/feeds").select("topic").distinct().collect()}
    assert topics == {"aggDayDaily", "aggDayDiff", "leaks"}

    moves = jobs.run_motion_count_job(spark, readings, f"{scratch}/motion")
    assert moves.count() == readings.where(F.col("feed") == "movementSensor").count()
    topics = {r.topic for r in spark.read.parquet(f"{scratch}/motion/feeds").select("topic").distinct().collect()}
    assert topics == {"raw", "totalMovements"}

    aggs = jobs.run_interval_job(spark, tables.messages(spark, odd), catalog, f"{scratch}/interval")
    assert_same_rows(aggs.toPandas(), jobs.interval_feed_job(spark, odd).toPandas())
    feeds = spark.read.parquet(f"{scratch}/interval/feeds")
    assert {r.topic for r in feeds.select("topic").distinct().collect()} == {"raw", "lateRejected", "aggDay15min"}
    assert spark.read.parquet(f"{scratch}/interval/quarantine").count() > 0
    assert spark.read.parquet(f"{scratch}/interval/late_marks").count() > 0

    fm = tables.feed_messages(spark, odd)
    first = jobs.run_store_result_feeds(spark, fm, f"{scratch}/points", 0).count()
    again = jobs.run_store_result_feeds(spark, fm, f"{scratch}/points", 0).count()
    assert first == again


def test_command_line_writes_a_query(sf001, scratch):
    from sitewatch.__main__ import available, main

    assert "meter_leak_job" in available() and "stream_flag_late" in available()
    assert main(["leaks", sf001, f"{scratch}/leaks"]) == 0



def test_interval_job_resumes_from_saved_marks(spark, sf001):
    """Flagging the messages up to a stop, saving the marks and resuming over
    all messages gives the rows of one pass."""
    m = tables.messages(spark, sf001).where(F.col("topic") == "min15")
    catalog = tables.catalog(spark, sf001)
    whole = jobs.interval_path(m, catalog).flagged
    stop = m.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(timestamp))")).first()[0]
    first = jobs.interval_path(m.where(F.unix_micros("timestamp") <= F.lit(stop)), catalog).flagged
    resumed = jobs.interval_path(m, catalog, marks=jobs.saved_marks(first)).flagged
    assert_same_rows(first.unionByName(resumed).toPandas(), whole.toPandas())


def test_a_later_offset_with_an_earlier_broker_time_is_not_lost(spark, scratch):
    """Messages made up for the test: the second run brings offset 2, stamped before offset 1."""
    import datetime as dt
    import json

    from sitewatch.streaming.stages import MESSAGES_SCHEMA
    from tests.builders import catalog, site_catalog

    def message(offset, minute, value):
        body = json.dumps({"produceDate": f"2024-03-01 10:{minute:02d}:00", "value": str(value)}).encode()
        return (1, "min15", 0, offset, b'"th1"', body, dt.datetime(2024, 3, 1, 11, minute))

    rows = [message(0, 10, 1), message(1, 30, 2), message(2, 20, 4)]
    totals, marks, days = [], None, None
    for part in (rows[:2], rows):
        out = f"{scratch}/{len(part)}"
        run = jobs.run_interval_job(spark, spark.createDataFrame(part, MESSAGES_SCHEMA), catalog(spark, site_catalog()), out, marks, days)
        totals.append([(r["total"], r["n"]) for r in run.collect()])
        marks, days = spark.read.parquet(f"{out}/late_marks"), spark.read.parquet(f"{out}/open_days")
    assert totals == [[(3.0, 2)], [(7.0, 3)]]
