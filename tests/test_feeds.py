"""Publishing result feeds and reading them back."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sitewatch.functions import series_label
from sitewatch.operators import daily
from sitewatch.sources import feeds, tables
from tests.builders import readings

EPOCH = dt.datetime(1970, 1, 1)


def test_raw_feed_round_trip(spark):
    r = readings(
        spark,
        [
            (1, "min15", "th1", "2024-03-01 00:15", 21.4, 1),
            (1, "day", "etot", "2024-03-01 00:00", 1.23e7, 2),
        ],
    ).withColumn("sensor_name", F.col("sensor"))
    msgs = feeds.raw_messages(r)
    rows = {m.key: json.loads(m.value) for m in msgs.collect()}
    assert rows['"th1"'] == {"value": 21.4, "produceDate": 1709252100000, "sensorName": "th1"}
    back = feeds.to_points(msgs.withColumn("offset", F.col("seq")).drop("seq"), keep=())
    got = sorted((p.measurement, p.tag_key, p.tag_value, p.field, p.time, p.value) for p in back.collect())
    assert got == [
        ("etot", "sensorName", "etot", "value", dt.datetime(2024, 3, 1), 1.23e7),
        ("th1", "sensorName", "th1", "value", dt.datetime(2024, 3, 1, 0, 15), 21.4),
    ]


def test_daily_aggregates_round_trip(spark):
    avg = spark.createDataFrame(
        [(1, "th1", dt.date(2024, 3, 1), 40.25, 2, 20.12)], "site bigint, sensor string, day date, total double, n bigint, mean double"
    )
    sums = spark.createDataFrame([(1, "w1", dt.date(2024, 3, 1), 52.82)], "site bigint, sensor string, day date, total double")
    msgs = feeds.daily_aggregate_messages(daily.daily_aggregates(avg, sums)).withColumn(
        "offset", F.monotonically_increasing_id()
    )
    values = sorted(json.loads(m.value).keys().__len__() for m in msgs.collect())
    assert values == [3, 5]
    back = feeds.read_daily_aggregates(msgs.withColumn("topic", F.lit("aggDay15min")))
    got = sorted((r.sensor, r.kind, r.added_values, r["count"], r.avg_measurement, r["sum"], r.day) for r in back.collect())
    assert got == [
        ("th1", "avg", 40.25, 2, 20.12, None, dt.datetime(2024, 3, 1)),
        ("w1", "sum", None, None, None, 52.82, dt.datetime(2024, 3, 1)),
    ]


TIME = {
    "raw": "produceDate",
    "lateRejected": "produceDate",
    "aggDay15min": "aggregationDate",
    "aggDayDaily": "maxDate",
    "aggDayDiff": "diffDate",
    "leaks": "leakDate",
    "totalMovements": "totalMovesDate",
}
TAG = {t: "sensorName" for t in TIME} | {"leaks": "leakType", "totalMovements": None}
PREFIX = {"aggDay15min": "aggDay15min_", "aggDayDaily": "aggDayDaily_", "aggDayDiff": "aggDayDiff_"}


def literal_points(topic, value):
    """Point rows of one message, as the storage relay would make them."""
    if value is None:
        return []
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except ValueError:
        return []
    if not isinstance(obj, dict) or topic not in TIME:
        return []
    tag = TAG[topic]
    tag_value = obj.get(tag) if tag else None
    tag_value = tag_value if isinstance(tag_value, str) else None
    if topic in ("raw", "lateRejected"):
        name = tag_value
    elif topic == "leaks":
        name = None if tag_value is None else tag_value + "_leak"
    elif topic == "totalMovements":
        name = "Total_moves"
    else:
        name = None if tag_value is None else PREFIX[topic] + tag_value
    when = obj.get(TIME[topic])
    time = None
    if isinstance(when, (int, float)) and not isinstance(when, bool):
        time = EPOCH + dt.timedelta(milliseconds=int(when))
    out = []
    for k, v in obj.items():
        if k != TIME[topic] and isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((name, tag, tag_value, k, time, float(v)))
    return out


import pytest


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_to_points_matches_literal_relay(spark, name):
    from tests.conftest import data_dir

    fm = tables.feed_messages(spark, data_dir(name))
    got = sorted(
        (p.site, p.topic, p.offset, p.measurement, p.tag_key, p.tag_value, p.field, p.time, p.value)
        for p in feeds.to_points(fm).collect()
    )
    expected = sorted(
        (m.site, m.topic, m.offset, *pt) for m in fm.collect() for pt in literal_points(m.topic, m.value)
    )
    assert got == expected


def test_series_label_names(spark, odd):
    fm = tables.feed_messages(spark, odd)
    names = feeds.series_names(fm).where(F.col("topic") == "leaks").select("name").distinct().collect()
    assert {r.name for r in names} <= {"Energy_leak", "Water_leak", None}
    assert series_label is not None
