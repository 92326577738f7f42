"""The point table: last write wins, scans, retention and exports."""

from __future__ import annotations

import datetime as dt
import json

from sitewatch.operators import series

POINTS = "site bigint, measurement string, tag_key string, tag_value string, field string, time timestamp, value double, batch_id bigint"
T0 = dt.datetime(2024, 3, 1)


def test_last_write_wins_with_null_tags_and_ties(spark):
    stored = spark.createDataFrame(
        [
            (1, "Total_moves", None, None, "totalMoves", T0, 5.0, 10),
            (1, "Total_moves", None, None, "totalMoves", T0, 6.0, 11),
            (1, "th1", "sensorName", "th1", "value", T0, 1.0, 7),
        ],
        POINTS,
    )
    new = spark.createDataFrame([(1, "th1", "sensorName", "th1", "value", T0, 2.0, 7), (1, "th1", "sensorName", "th1", "value", T0, 0.5, 7)], POINTS)
    got = sorted((r.measurement, r.value, r.batch_id) for r in series.upsert_points(stored, new).collect())
    assert got == [("Total_moves", 6.0, 11), ("th1", 2.0, 7)]


def test_line_protocol_and_json(spark):
    pts = spark.createDataFrame(
        [
            (1, "aggDay15min_th 1", "sensorName", "th,1", "count", T0, 2.0, 1),
            (1, "aggDay15min_th 1", "sensorName", "th,1", "addedValues", T0, 40.25, 1),
            (2, "Total_moves", None, None, "totalMoves", T0, 7.0, 1),
        ],
        POINTS,
    )
    lines = sorted(r.line for r in series.line_protocol(pts).collect())
    assert lines == [
        "Total_moves,site=2 totalMoves=7.0 1709251200000000000",
        "aggDay15min_th\\ 1,site=1,sensorName=th\\,1 addedValues=40.25,count=2.0 1709251200000000000",
    ]
    docs = sorted((json.loads(r.json) for r in series.points_json(pts).collect()), key=lambda d: (d["measurement"], sorted(d["fields"])))
    assert docs[0] == {"measurement": "Total_moves", "tags": {"site": "2"}, "fields": {"totalMoves": 7.0}, "timestamp": 1709251200, "batch_id": 1}
    assert docs[1]["tags"] == {"site": "1", "sensorName": "th,1"}


def test_retention_and_listing(spark):
    pts = spark.createDataFrame(
        [
            (1, "w1", "sensorName", "w1", "value", dt.datetime(2024, 3, 18, 23, 59), 1.0, 1),
            (1, "w1", "sensorName", "w1", "value", dt.datetime(2024, 3, 19), 1.0, 1),
            (1, "w1", "sensorName", "w1", "value", dt.datetime(2024, 3, 19), 1.0, 1),
            (2, "w1", "sensorName", "w1", "value", dt.datetime(2024, 3, 25), 3.0, 2),
            (2, "Total_moves", None, None, "totalMoves", dt.datetime(2024, 3, 25), 3.0, 2),
        ],
        POINTS,
    )
    kept = series.apply_retention(pts, "2024-03-20 00:00:00", "1 day").collect()
    assert sorted((r.site, r.time.day) for r in kept) == [(1, 19), (2, 25), (2, 25)]
    listed = {r.measurement: (r.points, r.sites) for r in series.list_measurements(pts).collect()}
    assert listed == {"w1": (3, 2), "Total_moves": (1, 1)}


def test_point_store_replay_changes_nothing(spark, scratch):
    pts = spark.createDataFrame([(1, "w1", "sensorName", "w1", "value", T0, 1.0, 1)], POINTS)
    path = f"{scratch}/points"
    series.write_points(pts, path, 0)
    series.write_points(pts, path, 0)
    assert spark.read.parquet(path).count() == 1
    newer = spark.createDataFrame([(1, "w1", "sensorName", "w1", "value", T0, 2.0, 2)], POINTS)
    series.write_points(newer, path, batch_id=1)
    assert [r.value for r in series.read_points(spark, path).collect()] == [2.0]
    series.retain_store(spark, path, f"{scratch}/kept", "2024-03-01 12:00:00", "1 day")
    assert spark.read.parquet(f"{scratch}/kept").count() == 2


def test_exports_write_text(spark, scratch):
    from sitewatch.plans.jobs import run_exports

    pts = spark.createDataFrame([(1, "w1", "sensorName", "w1", "value", T0, 1.5, 1)], POINTS)
    run_exports(spark, pts, scratch)
    lines = [r.value for r in spark.read.text(f"{scratch}/line_protocol").collect()]
    assert lines == ["w1,site=1,sensorName=w1 value=1.5 1709251200000000000"]
    docs = [json.loads(r.value) for r in spark.read.text(f"{scratch}/json").collect()]
    assert docs[0]["fields"] == {"value": 1.5}
