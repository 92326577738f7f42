"""Scalar column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sitewatch import functions as fn


def test_round2_examples(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (0.125,), (1.005,), (-0.001,), (7457008.015,)], "x double")
    got = [r.r for r in df.select(fn.round2("x").alias("r")).collect()]
    assert got == [2.67, 2.67, 0.12, 1.0, 0.0, 7457008.01]
    assert str(got[4]) == "0.0"


def test_round2_decimal_ties_to_even(spark):
    df = spark.createDataFrame([("20.125",), ("20.135",), ("-0.004",)], "s string")
    got = [r.r for r in df.select(fn.round2_decimal(F.col("s").cast("decimal(30,6)")).alias("r")).collect()]
    assert got == [20.12, 20.14, 0.0]


def test_reading_time_shape(spark):
    texts = ["2024-03-01 00:15:00", "2024-03-32 00:00:00", "2024-03-01T00:00:00Z", "2024-3-1 00:00:00", " 2024-03-01 00:00:00", None]
    df = spark.createDataFrame([(x,) for x in texts], "s string")
    got = [r.ts for r in df.select(fn.parse_reading_time("s").alias("ts")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 0, 15), None, None, None, None, None]


def test_keys_days_and_millis(spark):
    df = spark.createDataFrame([(b'"th1"', dt.datetime(2024, 3, 1, 13, 5, 7, 999_600))], "k binary, ts timestamp")
    r = df.select(
        fn.clean_sensor_key("k").alias("sensor"),
        fn.day_start("ts").alias("d"),
        fn.day_key("ts").alias("key"),
        fn.epoch_millis("ts").alias("ms"),
    ).collect()[0]
    assert r.sensor == "th1"
    assert r.d == dt.datetime(2024, 3, 1)
    assert r.key == "2024-03-01 00:00:00"
    assert r.ms == 1709298307999


def test_series_label(spark):
    rows = [("raw", "th1", None), ("aggDayDiff", "etot", None), ("leaks", None, "Water"), ("totalMovements", None, None)]
    df = spark.createDataFrame(rows, "topic string, s string, l string")
    got = [r.n for r in df.select(fn.series_label("topic", F.col("s"), F.col("l")).alias("n")).collect()]
    assert got == ["th1", "aggDayDiff_etot", "Water_leak", "Total_moves"]
