"""Restarts of the 15-minute path, one building's own broker, restated days
and the audit of published leaks. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sitewatch.operators import daily, reports
from sitewatch.operators.lateness import flag_late
from sitewatch.plans import jobs, published
from sitewatch.plans.telemetry import interval_readings
from sitewatch.sources import tables
from tests.builders import catalog, readings, site_catalog, t

MARKS = "site long, sensor string, high_water timestamp, seq long"
OPEN = "site long, sensor string, day date, total double, n long"
ROWS = [
    (1, "min15", "th1", "2024-03-01 10:00", 10.0, 1),
    (1, "min15", "w1", "2024-03-01 10:00", 5.0, 2),
    (1, "min15", "th2", "2024-03-01 11:00", 7.0, 3),
    (1, "min15", "th1", "2024-03-01 12:00", 20.0, 4),
    (1, "min15", "w1", "2024-03-02 12:00", 6.0, 5),
    (1, "min15", "th1", "2024-03-02 00:00", 30.0, 6),
    (1, "min15", "th1", "2024-03-01 13:00", 99.0, 7),  # its day has closed
    (1, "min15", "w1", "2024-03-01 23:00", 1.5, 8),  # within the grace
    (1, "min15", "w1", "2024-03-05 00:00", 2.0, 9),
    (1, "min15", "w1", "2024-03-02 00:00", 4.0, 10),  # rejected
]


def _totals(df):
    return {(r.sensor, str(r.day)): (r.total, r.n, r["mean"]) for r in df.collect()}


def test_stopping_anywhere_gives_the_totals_of_one_run(spark, scratch):
    cat, rows = catalog(spark, site_catalog()), readings(spark, ROWS)
    whole = {("th1", "2024-03-01"): (30.0, 2, 15.0), ("th1", "2024-03-02"): (30.0, 1, 30.0), ("th2", "2024-03-01"): (7.0, 1, 7.0),
             ("w1", "2024-03-01"): (6.5, None, None), ("w1", "2024-03-02"): (6.0, None, None), ("w1", "2024-03-05"): (2.0, None, None)}
    marks, days = spark.createDataFrame([], MARKS), spark.createDataFrame([], OPEN)
    got = {}
    for stop in (3, 7, 10):
        out = f"{scratch}/{stop}"
        got |= _totals(jobs.run_resumed_interval_job(spark, rows.where(F.col("seq") <= stop), cat, out, marks, days))
        marks, days = spark.read.parquet(f"{out}/late_marks"), spark.read.parquet(f"{out}/open_days")
    assert got == whole
    # The sensor silent since the first stop keeps its mark and its open day.
    assert marks.where("sensor = 'th2'").first().high_water == t("2024-03-01 11:00")
    assert days.where("sensor = 'th2'").first().total == 7
    assert spark.read.parquet(f"{out}/feeds").where("topic = 'lateRejected'").count() == 1


def _message(topic, offset, name, when, value):
    body = json.dumps({"produceDate": f"2024-03-{when}:00", "value": str(value)}).encode()
    return (topic, 0, offset, f'"{name}"'.encode(), body, dt.datetime(2024, 3, 9, 0, 0, offset))


def test_one_building_from_messages_to_leaks(spark, scratch):
    rows = [_message("min15", 1, "w1", "01 10:00", 4), _message("min15", 2, "w1", "02 10:00", 6.25), _message("min15", 3, "th1", "02 10:00", 21),
            _message("day", 1, "wtot", "01 23:50", 10), _message("day", 2, "wtot", "02 23:50", 3), _message("movementSensor", 1, "m", "02 10:00", 1),
            ("min15", 0, 4, b'"w1"', b"{", dt.datetime(2024, 3, 9))]
    messages = spark.createDataFrame(rows + rows[:2], "topic string, partition long, offset long, key binary, value binary, timestamp timestamp")
    sensors = spark.createDataFrame([("w1", "sum", "Water", "device"), ("wtot", "max", "Water", "meter"), ("th1", "avg", None, None)], "sensor string, aggregate string, resource string, role string")
    got = {(r.feed, r["name"], r.day.day, r.field): r.value for r in jobs.run_building_job(spark, messages, sensors, f"{scratch}/b").collect()}
    assert got == {
        ("aggDay15min", "w1", 1, "sum"): 4.0, ("aggDay15min", "w1", 2, "sum"): 6.25,
        ("aggDay15min", "th1", 2, "addedValues"): 21.0, ("aggDay15min", "th1", 2, "count"): 1.0, ("aggDay15min", "th1", 2, "avgMeasurement"): 21.0,
        ("aggDayDaily", "wtot", 1, "maxValue"): 10.0, ("aggDayDaily", "wtot", 2, "maxValue"): 3.0,
        ("aggDayDiff", "wtot", 1, "previousValue"): 10.0, ("aggDayDiff", "wtot", 1, "currentValue"): 10.0,
        ("aggDayDiff", "wtot", 2, "previousValue"): 3.0, ("aggDayDiff", "wtot", 2, "currentValue"): -7.0,
        ("leaks", "Water", 1, "leak"): 6.0, ("leaks", "Water", 2, "leak"): -13.25,
    }
    sent = {r.topic: r["count"] for r in spark.read.parquet(f"{scratch}/b/feeds").groupBy("topic").count().collect()}
    assert sent == {"raw": 6, "aggDay15min": 3, "aggDayDaily": 2, "aggDayDiff": 2, "leaks": 2, "totalMovements": 1}
    assert spark.read.parquet(f"{scratch}/b/quarantine").count() == 1


def test_late_days_are_restated(spark):
    flagged = flag_late(interval_readings(readings(spark, ROWS)))
    got = {(r.sensor, str(r.day)): (r.missed, r.published, r.restated) for r in daily.restated_days(flagged, catalog(spark, site_catalog())).collect()}
    assert got == {("th1", "2024-03-01"): (1, 15.0, 43.0), ("w1", "2024-03-02"): (1, 6.0, 10.0)}


def test_published_leaks_are_audited(spark):
    def record(topic, offset, day, **fields):
        date = {"leaks": "leakDate", "aggDayDiff": "diffDate", "aggDay15min": "aggregationDate"}[topic]
        return (1, topic, 0, offset, b"", json.dumps(fields | {date: day * 86_400_000}).encode(), dt.datetime(2024, 3, 9))

    rows = [record("aggDayDiff", i, day, sensorName="wtot", currentValue=10.1, previousValue=1) for i, day in enumerate((1, 2, 3))]
    rows += [record("aggDay15min", i, day, sensorName="w1", sum=4) for i, day in enumerate((1, 2))]
    rows += [record("leaks", 1, 1, leakType="Water", leak=9), record("leaks", 2, 1, leakType="Water", leak=6.1), record("leaks", 3, 3, leakType="Water", leak=1)]
    sent = spark.createDataFrame(rows, "site long, topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    got = {r.day.day: (r.published, r.expected, r.agrees) for r in reports.audit_leaks(sent, catalog(spark, site_catalog())).collect()}
    assert got == {2: (6.1, 6.1, True), 3: (None, 6.1, False), 4: (1.0, None, False)}


def test_jobs_return_what_they_published(spark, odd):
    assert published.publish_raw_feed(spark, odd).count() == spark.read.parquet(f"{odd}/{tables.READINGS}.parquet").distinct().where(
        "feed != 'min15' and ts is not null and value is not null").count() + flag_late(interval_readings(tables.readings(spark, odd))).where("not is_rejected and value is not null").count()
    for job in (published.late_rejected, published.leaks, published.export_line_protocol, published.export_points_json,
                published.resume_interval_job, published.single_building_job):
        assert job(spark, odd).count() > 0
