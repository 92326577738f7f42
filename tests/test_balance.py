"""Daily sums, meter differences and leaks on hand-worked figures."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitewatch.operators import balance, daily, reports
from sitewatch.plans.telemetry import DailyResults
from tests.builders import catalog, readings, site_catalog

# Water: on-time and late w1 readings at noon, each late one arriving right
# after the noon reading two days later; wtot meter read at midnight.
WATER_ROWS = [
    (1, "min15", "w1", "2020-05-17 12:00", 49.82, 10),
    (1, "min15", "w1", "2020-05-15 12:00", 2.14, 11),
    (1, "min15", "w1", "2020-05-18 12:00", 46.99, 20),
    (1, "min15", "w1", "2020-05-16 12:00", 2.72, 21),
    (1, "min15", "w1", "2020-05-19 12:00", 43.95, 30),
    (1, "min15", "w1", "2020-05-17 12:00", 3.00, 31),
    (1, "min15", "w1", "2020-05-18 12:00", 2.92, 32),
    (1, "min15", "w1", "2020-05-19 12:00", 1.34, 33),
    (1, "day", "wtot", "2020-05-17 00:00", 117.15, 5),
    (1, "day", "wtot", "2020-05-18 00:00", 221.34, 15),
    (1, "day", "wtot", "2020-05-19 00:00", 341.01, 25),
]

ENERGY_TOTALS = {"2020-05-17": 30764.85, "2020-05-18": 30424.49, "2020-05-19": 30057.12}
ETOT = {"2020-05-17": 62762.70, "2020-05-18": 125466.74, "2020-05-19": 187817.60}


def energy_rows(skip=()):
    rows, seq = [], 100
    for day, total in ENERGY_TOTALS.items():
        rows.append((1, "day", "etot", f"{day} 00:00", ETOT[day], seq))
        parts = {"hvac1": 1000.0, "hvac2": 2000.0, "miac1": 3000.0}
        parts["miac2"] = round(total - 6000.0, 2)
        for sensor, value in parts.items():
            seq += 1
            if (sensor, day) not in skip:
                rows.append((1, "min15", sensor, f"{day} 12:00", value, seq))
        seq += 10
    return rows


def _leaks(res):
    return {(r.resource, r.day.isoformat()): r.leak for r in res.leaks.collect()}


def test_water_case(spark):
    res = DailyResults(readings(spark, WATER_ROWS), catalog(spark, site_catalog()))
    sums = {r.day.isoformat(): r.total for r in res.sums.collect()}
    assert sums == {
        "2020-05-15": 2.14,
        "2020-05-16": 2.72,
        "2020-05-17": 52.82,
        "2020-05-18": 49.91,
        "2020-05-19": 45.29,
    }
    deltas = {r.day.isoformat(): r.delta for r in res.diffs.collect()}
    assert abs(deltas["2020-05-17"] - 117.15) < 1e-9
    assert abs(deltas["2020-05-18"] - 104.19) < 1e-9
    assert abs(deltas["2020-05-19"] - 119.67) < 1e-9
    assert _leaks(res) == {("Water", "2020-05-17"): 64.33, ("Water", "2020-05-18"): 54.28, ("Water", "2020-05-19"): 74.38}


def test_next_day_meter(spark):
    res = DailyResults(readings(spark, WATER_ROWS), catalog(spark, site_catalog()), day_offset=1)
    # Devices of 05-17 (52.82) against the meter delta dated 05-18 (104.19).
    assert _leaks(res)[("Water", "2020-05-17")] == 51.37


def test_energy_case_and_silent_device(spark):
    cat = catalog(spark, site_catalog())
    res = DailyResults(readings(spark, energy_rows()), cat)
    assert _leaks(res) == {
        ("Energy", "2020-05-17"): 31997.85,
        ("Energy", "2020-05-18"): 32279.55,
        ("Energy", "2020-05-19"): 32293.74,
    }
    silent = DailyResults(readings(spark, energy_rows(skip={("miac2", "2020-05-18")})), cat)
    assert ("Energy", "2020-05-18") not in _leaks(silent)
    report = reports.device_silence_report(silent.totals, silent.sums, cat).collect()
    assert [(r.resource, r.day.isoformat(), r.sensor) for r in report] == [("Energy", "2020-05-18", "miac2")]


def test_meters_not_read_at_midnight(spark):
    rows = [(s, f, n, ts.replace("00:00", "06:00") if f == "day" else ts, v, q) for s, f, n, ts, v, q in WATER_ROWS]
    res = DailyResults(readings(spark, rows), catalog(spark, site_catalog()))
    assert _leaks(res)[("Water", "2020-05-18")] == 54.28


def test_meter_maximum_date_floor_and_gap(spark):
    cat = catalog(spark, site_catalog())
    r = readings(
        spark,
        [
            (1, "day", "etot", "2020-05-17 09:00", 9.0, 1),
            (1, "day", "etot", "2020-05-17 03:00", 5.0, 2),
            (1, "day", "wtot", "2020-05-17 00:00", -3.0, 3),
        ],
    )
    got = {(x.sensor, x.max_value, x.last_ts.hour) for x in daily.daily_max(daily.meter_readings(r, cat)).collect()}
    assert got == {("etot", 9.0, 3), ("wtot", 0.0, 0)}

    gap = readings(
        spark,
        [
            (1, "day", "etot", "2020-05-17 00:00", 10.0, 1),
            (1, "day", "etot", "2020-05-18 00:00", 25.0, 2),
            (1, "day", "etot", "2020-05-20 00:00", 70.0, 3),
            (1, "day", "etot", "2020-05-21 00:00", 100.0, 4),
        ],
    )
    maxima = daily.daily_max(daily.meter_readings(gap, cat))
    diff = {x.day.day: x.delta for x in daily.daily_diff(maxima).collect()}
    assert diff == {17: 10.0, 18: 15.0, 21: 30.0}
    hop = {x.window_start.day: (x.reading, x.delta) for x in daily.hopping_diff(maxima).collect()}
    assert hop == {16: (10.0, 10.0), 17: (25.0, 15.0), 18: (25.0, 25.0), 19: (70.0, 70.0), 20: (100.0, 30.0), 21: (100.0, 100.0)}
    g = reports.meter_gap_report(maxima).collect()
    assert [(x.gap_start.day, x.gap_end.day, x.missing_days, x.before_value, x.after_value) for x in g] == [
        (19, 19, 1, 25.0, 70.0)
    ]


def test_two_meters_of_one_resource_add(spark):
    cat = catalog(spark, site_catalog() + [(1, "etot2", "max", "Energy", "meter")])
    r = readings(
        spark,
        [(1, "day", "etot", "2020-05-17 00:00", 10.0, 1), (1, "day", "etot2", "2020-05-17 00:00", 5.0, 2)],
    )
    res = DailyResults(r, cat)
    assert [(x.resource, x.delta) for x in res.deltas.collect()] == [("Energy", 15.0)]


def test_unlisted_sensor_reaches_raw_only(spark):
    from sitewatch.operators.catalog import classify_sensors
    from sitewatch.plans.feeds import raw_rows

    cat = catalog(spark, site_catalog())
    r = readings(spark, [(1, "min15", "th9", "2020-05-17 00:00", 20.0, 1)])
    res = DailyResults(r, cat)
    assert res.aggregates.count() == 0
    assert raw_rows(res.flagged, r).count() == 1
    c = classify_sensors(r.select("site", "sensor", "seq"), cat).collect()[0]
    assert (c.aggregate, c.resource, c.role) == (None, None, None)


def test_motion_counts_every_event(spark):
    r = readings(
        spark,
        [
            (1, "movementSensor", "moveDetection", "2020-05-17 10:00", 1.0, 1),
            (1, "movementSensor", "moveDetection", "2020-05-17 09:00", 0.0, 2),
            (1, "movementSensor", "moveDetection", "2020-05-17 10:00", 5.0, 3),
            (1, "movementSensor", "moveDetection", "2020-05-17 10:00", 5.0, 3),
        ],
    ).distinct()
    got = [(x.seq, x.total_moves) for x in daily.running_moves(daily.motion_events(r)).orderBy("seq").collect()]
    assert got == [(1, 1), (2, 2), (3, 3)]
    saved = spark.createDataFrame([(1, 40, 1)], "site bigint, total_moves bigint, seq bigint")
    resumed = daily.running_moves(daily.motion_events(r), saved=saved).orderBy("seq").collect()
    assert [(x.seq, x.total_moves) for x in resumed] == [(2, 41), (3, 42)]


def test_leak_rounding_and_sign(spark):
    deltas = spark.createDataFrame(
        [(1, "Water", "2020-05-17", 2.675), (1, "Water", "2020-05-18", 1.0)], "site bigint, resource string, day string, delta double"
    ).withColumn("day", F.to_date("day"))
    complete = spark.createDataFrame(
        [(1, "Water", "2020-05-17", 0.0, 1), (1, "Water", "2020-05-18", 1.001, 1)],
        "site bigint, resource string, day string, total double, n_devices bigint",
    ).withColumn("day", F.to_date("day"))
    got = {x.day.day: x.leak for x in balance.leaks(deltas, complete).collect()}
    assert got == {17: 2.67, 18: 0.0}
    assert str(got[18]) == "0.0"
