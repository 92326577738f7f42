"""The streaming stages replayed in slices (each slice a restart from the
checkpoints) give the batch results, restricted to what a stream emits:
windows and days that have closed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitewatch import streaming
from sitewatch.operators import balance, daily
from sitewatch.plans import queries
from sitewatch.plans.telemetry import DailyResults
from sitewatch.sources import tables
from tests.frames import assert_same_rows


def _same(actual, expected):
    assert sorted(actual.columns) == sorted(expected.columns)
    cols = list(expected.columns)
    assert_same_rows(actual.select(*cols).toPandas(), expected.toPandas())


@pytest.mark.parametrize("slices", [2, 4])
def test_stream_flag_late_equals_batch(spark, sf001, slices):
    _same(streaming.stream_flag_late(spark, sf001, slices=slices), queries.flag_late(spark, sf001))


def test_stream_running_moves_equals_batch(spark, odd):
    _same(streaming.stream_running_moves(spark, odd), queries.running_moves(spark, odd))


def _closed_maxima(res: DailyResults):
    seen = daily.meter_readings(res.readings, res.catalog).groupBy("site", "sensor").agg(F.max("ts").alias("_seen"))
    return (
        res.maxima.join(seen, ["site", "sensor"])
        .where(F.col("_seen") >= F.col("day").cast("timestamp") + F.expr("INTERVAL 1 DAY"))
        .drop("_seen")
    )


def test_stream_daily_max_and_diff(spark, sf001):
    res = DailyResults(tables.readings(spark, sf001), tables.catalog(spark, sf001))
    closed = _closed_maxima(res)
    _same(streaming.stream_daily_max(spark, sf001), closed)
    _same(streaming.stream_daily_diff(spark, sf001), daily.daily_diff(closed))


def _closed_aggregates(res: DailyResults):
    marks = (
        res.flagged.where(~F.col("is_rejected")).groupBy("site", "sensor").agg(F.max("high_water").alias("_mark"))
    )
    grace = F.when(F.col("kind") == "sum", 2).otherwise(0)
    closes = F.col("day").cast("timestamp") + F.make_dt_interval(F.lit(1) + grace)
    return res.aggregates.join(marks, ["site", "sensor"]).where(F.col("_mark") >= closes).drop("_mark")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stream_daily_windows(spark, name):
    from tests.conftest import data_dir

    folder = data_dir(name)
    res = DailyResults(tables.readings(spark, folder), tables.catalog(spark, folder))
    _same(streaming.stream_daily_windows(spark, folder), _closed_aggregates(res))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stream_leak_join_and_staged_restart(spark, name):
    from tests.conftest import data_dir

    sf001 = data_dir(name)
    res = DailyResults(tables.readings(spark, sf001), tables.catalog(spark, sf001))
    aggs = _closed_aggregates(res)
    sums = aggs.where(F.col("kind") == "sum").select("site", "sensor", "day", F.col("sum").alias("total"))
    diffs = daily.daily_diff(_closed_maxima(res))
    totals = balance.device_totals(sums, res.catalog)
    lk = balance.leaks(balance.meter_deltas(diffs, res.catalog), balance.complete_days(totals))
    expected = lk.select("site", F.col("resource").alias("leak_type"), "day", "leak")
    _same(streaming.stream_leak_join(spark, sf001), expected)


def _closed_leaks(res: DailyResults):
    aggs = _closed_aggregates(res)
    sums = aggs.where(F.col("kind") == "sum").select("site", "sensor", "day", F.col("sum").alias("total"))
    diffs = daily.daily_diff(_closed_maxima(res))
    totals = balance.device_totals(sums, res.catalog)
    lk = balance.leaks(balance.meter_deltas(diffs, res.catalog), balance.complete_days(totals))
    return lk.select("site", F.col("resource").alias("leak_type"), "day", "leak")


def test_staged_restart_over_messages(spark, sf001):
    """The staged run over the stored messages equals the batch leaks of the
    decoded readings numbered in broker order, for closed days."""
    from pyspark.sql import Window

    from sitewatch.sources import messages as msg

    dec = msg.decode_messages(tables.messages(spark, sf001)).readings
    w = Window.partitionBy("site").orderBy("timestamp", "partition", "offset")
    readings = dec.select("site", "feed", "sensor", "ts", "value", F.row_number().over(w).cast("bigint").alias("seq"))
    res = DailyResults(readings, tables.catalog(spark, sf001))
    _same(streaming.staged_stream_restart(spark, sf001), _closed_leaks(res))


def test_stream_decode_equals_batch(spark, odd):
    _same(streaming.stream_decode_messages(spark, odd), queries.decode_readings(spark, odd))


def test_stream_store_points_equals_upsert(spark, sf001):
    expected = queries.upsert_points(spark, sf001).drop("batch_id")
    _same(streaming.stream_store_points(spark, sf001), expected)


def test_topology_publishes_every_feed(spark, sf001):
    out = streaming.telemetry_topology(spark, sf001)
    topics = {r.topic for r in out.select("topic").distinct().collect()}
    assert topics == {"raw", "lateRejected", "aggDay15min", "aggDayDaily", "aggDayDiff", "leaks", "totalMovements"}


def test_continuous_topology_equals_replay(spark, sf001, scratch):
    """The application started as long-running queries over a landing
    folder publishes the same feeds as the sliced replay."""
    from sitewatch.streaming import runs, stages

    landing = f"{scratch}/landing"
    tables.table(spark, sf001, tables.MESSAGES).write.parquet(landing)
    source = spark.readStream.schema(stages.MESSAGES_SCHEMA).parquet(landing)
    queries_ = runs.start_topology(spark, source, tables.catalog(spark, sf001), f"{scratch}/app", trigger="1 second")
    try:
        for q in queries_:
            q.processAllAvailable()
    finally:
        for q in queries_:
            q.stop()
    live = spark.read.parquet(f"{scratch}/app/feeds")
    replayed = streaming.telemetry_topology(spark, sf001)
    cols = ["site", "topic", "key", "value"]
    assert_same_rows(live.select(*cols).toPandas(), replayed.select(*cols).toPandas())
