"""Stream stages that keep their state in tables, and streams on unusual input.
All readings are made up for the tests unless they come from the test tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitewatch import streaming
from sitewatch.operators import lateness
from sitewatch.plans import published, queries
from sitewatch.plans.telemetry import interval_readings
from sitewatch.sources import tables
from sitewatch.streaming import batches, runs, stages, state
from tests.builders import CATALOG, READINGS, catalog, readings, site_catalog
from tests.conftest import data_dir
from tests.frames import assert_same_rows


def _passed_rates(spark, folder):
    """Late rates of the days beyond which their site has an accepted reading."""
    newest = queries.accepted_readings(spark, folder).groupBy("site").agg(F.max("ts").alias("_newest"))
    rates = queries.late_rate_by_site(spark, folder).join(newest, "site")
    return rates.where(F.col("_newest") >= F.col("day").cast("timestamp") + F.expr("INTERVAL 1 DAY")).drop("_newest")


@pytest.mark.parametrize("name,slices", [("sf0.01", 1), ("sf0.01", 4), ("odd", 3)])
def test_late_rate_equals_batch_for_passed_days(spark, name, slices):
    folder = data_dir(name)
    found, want = streaming.stream_late_rate(spark, folder, slices=slices), _passed_rates(spark, folder)
    assert found.columns == want.columns
    assert_same_rows(found.toPandas(), want.toPandas())


def _land(run, rows):
    rows.write.mode("append").parquet(run.path("landing"))


def test_a_lagging_sensor_corrects_a_passed_day(spark, scratch):
    run = runs.StreamRun(spark, scratch)
    source = lambda: run.source("landing", stages.READINGS_SCHEMA)
    _land(run, readings(spark, [(1, "min15", "th1", "2024-03-01 10:00", 1.0, 1), (1, "min15", "th1", "2024-03-02 10:00", 1.0, 2)]))
    run.run_step("rates", source(), batches.late_rate_step)
    rates = lambda: {str(r["day"]): r["on_time"] for r in batches.latest_rates(run.rows("rates", batches.RATE_SCHEMA)).collect()}
    assert rates() == {"2024-03-01": 2}  # The second reading arrives while the mark is on the first day.
    _land(run, readings(spark, [(1, "min15", "th2", "2024-03-01 09:00", 1.0, 3)]))
    run.run_step("rates", source(), batches.late_rate_step)
    assert rates() == {"2024-03-01": 3}
    given = run.rows("rates", batches.RATE_SCHEMA).count()
    # A restart without input and a repeated batch change nothing.
    run.run_step("rates", source(), batches.late_rate_step)
    batches.run_batch(run.path("rates"), batches.late_rate_step, spark.read.parquet(run.path("landing")), 1)
    assert rates() == {"2024-03-01": 3} and run.rows("rates", batches.RATE_SCHEMA).count() == given == 2


def test_daily_windows_are_given_out_once_and_leave_the_state(spark, scratch):
    run, listed = runs.StreamRun(spark, scratch), catalog(spark, site_catalog())

    def given(*rows):
        _land(run, readings(spark, list(rows)))
        run.run_step("flagged", run.source("landing", stages.READINGS_SCHEMA), batches.flag_step())
        run.run_step("aggregates", run.rows_source("flagged", stages.flagged_schema()), batches.windows_step(listed))
        found = run.rows("aggregates", stages.AGGREGATE_SCHEMA).collect()
        held = batches.state(spark, run.path("aggregates"), "open", batches.OPEN_SCHEMA).collect()
        return sorted((r["sensor"], r["day"].day, r["added_values"], r["sum"]) for r in found), sorted((r["sensor"], r["day"].day, float(r["total"])) for r in held)

    assert given((1, "min15", "th1", "2024-03-01 10:00", 1.5, 1), (1, "min15", "w1", "2024-03-01 10:00", 5.0, 2)) == ([], [("th1", 1, 1.5), ("w1", 1, 5.0)])
    assert given((1, "min15", "th1", "2024-03-01 11:00", 2.0, 3), (1, "min15", "th1", "2024-03-02 00:00", 4.0, 4), (1, "min15", "w1", "2024-03-03 23:00", 7.0, 5)) == (
        [("th1", 1, 3.5, None)], [("th1", 2, 4.0), ("w1", 1, 5.0), ("w1", 3, 7.0)]
    )
    # The day of th1 has closed; a late reading of w1 still counts until its sum closes two days later.
    assert given((1, "min15", "th1", "2024-03-01 12:00", 9.0, 6), (1, "min15", "w1", "2024-03-01 23:30", 1.0, 7), (1, "min15", "w1", "2024-03-04 00:00", 2.0, 8)) == (
        [("th1", 1, 3.5, None), ("w1", 1, None, 6.0)], [("th1", 2, 4.0), ("w1", 3, 7.0), ("w1", 4, 2.0)]
    )


def test_a_failed_batch_leaves_nothing(spark, scratch):
    rows = readings(spark, [(1, "min15", "th1", "2024-03-01 10:00", 1.0, 1)])

    def fails(batch, number, before, save):
        batches.flag_step()(batch, number, before, save)
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError, match="lost"):
        batches.run_batch(scratch, fails, rows, 0)
    assert batches.results(spark, scratch, "rows", stages.flagged_schema()).count() == 0
    batches.run_batch(scratch, batches.flag_step(), rows, 0)
    assert batches.results(spark, scratch, "rows", stages.flagged_schema()).count() == 1


def test_a_batch_job_goes_on_from_a_stopped_stream(spark, odd, scratch):
    """The marks and totals of a stream that stopped half-way resume the batch queries."""
    run, rows = runs.StreamRun(spark, scratch), tables.readings(spark, odd)
    half = rows.agg(F.percentile_approx("seq", 0.5)).first()[0]
    _land(run, rows.where(F.col("seq") <= half).select(*stages.READINGS_COLUMNS))
    run.run_step("flagged", run.source("landing", stages.READINGS_SCHEMA), batches.flag_step())
    run.run_step("moves", run.source("landing", stages.READINGS_SCHEMA), batches.moves_step())
    marks = batches.state(spark, run.path("flagged"), "marks", batches.MARKS_SCHEMA)
    totals = batches.state(spark, run.path("moves"), "totals", batches.TOTALS_SCHEMA)
    rest = lateness.flag_late(interval_readings(rows), marks=marks).select(*lateness.FLAG_COLUMNS)
    before = run.rows("flagged", stages.flagged_schema()).select(*lateness.FLAG_COLUMNS)
    assert_same_rows(before.unionByName(rest).toPandas(), queries.flag_late(spark, odd).toPandas())
    moved = queries.daily.running_moves(queries.daily.motion_events(rows), saved=totals).select("site", "seq", "ts", "total_moves")
    before = run.rows("moves", stages.moves_schema()).select("site", "seq", "ts", "total_moves")
    assert_same_rows(before.unionByName(moved).toPandas(), queries.running_moves(spark, odd).toPandas())


@pytest.fixture()
def empty_tables(spark, odd, scratch):
    for name in (tables.READINGS, tables.CATALOG, tables.MESSAGES, tables.FEED_MESSAGES, tables.POINTS):
        tables.table(spark, odd, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("name", streaming.__all__)
def test_streams_of_empty_tables_are_empty(spark, odd, empty_tables, name):
    assert getattr(streaming, name)(spark, empty_tables).collect() == []


def test_stores_of_empty_tables_are_empty(spark, empty_tables):
    for name in ("compact_point_store", "apply_retention", "upsert_points", "store_result_feeds", "maintain_series_list", "mirror_point_store", "decode_readings"):
        assert getattr(published, name)(spark, empty_tables).collect() == [], name


def test_leaks_of_a_site_with_a_silent_second_meter(spark, scratch):
    """Days on which one of two meters is silent, or both report, give the batch leaks."""
    rows, seq = [], 0
    for day in range(1, 9):
        for sensor, feed, value in [("w1", "min15", 3.0), ("wtot", "day", 10.0 * day), ("wtot2", "day", 7.0 * day)]:
            if sensor == "wtot2" and day in (3, 4, 7, 8):
                continue
            seq += 1
            rows.append((1, feed, sensor, f"2024-03-{day:02d} 10:00", value, seq))
    listed = [r for r in site_catalog() if r[3] == "Water"] + [(1, "wtot2", "max", "Water", "meter"), (1, "wtot3", "max", "Water", "meter")]
    readings(spark, rows).write.parquet(f"{scratch}/readings.parquet")
    catalog(spark, listed).write.parquet(f"{scratch}/sensor_catalog.parquet")
    found = {str(r["day"]): r["leak"] for r in streaming.stream_leak_join(spark, scratch).collect()}
    whole = {str(r["day"]): r["leak"] for r in queries.leaks(spark, scratch).collect()}
    assert found == {d: v for d, v in whole.items() if d <= "2024-03-05"}  # Sums close two days after their day.


def test_large_sums_are_exact():
    found = state._sum_of_units(np.array([1] * 12 + [2, 2]), np.array([1e12] * 12 + [0.1, -1e12]))
    assert found == {1: (12 * 10**18, 12), 2: (100_000 - 10**18, 2)}


def test_meter_days_need_no_python_per_meter(spark, scratch):
    """Made-up readings: what a meter's open day has reached is a table that the next batch adds to."""
    cat, run = catalog(spark, site_catalog()), runs.StreamRun(spark, scratch)
    first = [(1, "day", "wtot", "2024-03-01 10:00", 100.0, 1), (1, "day", "wtot", "2024-03-02 08:00", 130.0, 2)]
    then = [(1, "day", "wtot", "2024-03-01 23:00", 999.0, 3), (1, "day", "wtot", "2024-03-02 09:00", 120.0, 4), (1, "day", "wtot", "2024-03-03 09:00", 150.0, 5)]
    for number, rows in enumerate([first, first + then]):
        batches.run_batch(run.path("meter_days"), batches.meter_step(cat), readings(spark, rows), number)
    found = run.rows("meter_days", stages.METER_SCHEMA).collect()
    assert sorted((r["day"].day, r["record"], r["reading"], r["delta"], r["last_ts"].hour) for r in found) == [
        (1, "diff", 100.0, 100.0, 10), (1, "max", 100.0, None, 10), (2, "diff", 130.0, 30.0, 9), (2, "max", 130.0, None, 9),
    ]
    still_open = batches.state(spark, run.path("meter_days"), "open", batches.MAXIMA_SCHEMA).collect()
    assert [(r["day"].day, r["max_value"]) for r in still_open] == [(3, 150.0)]
