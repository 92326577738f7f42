"""A batch job that finishes the daily results of streams that stopped part-way."""

from __future__ import annotations

import pytest

from sitewatch.plans import jobs
from sitewatch.plans.telemetry import DailyResults
from sitewatch.sources import tables
from sitewatch.streaming import runs, stages, takeover
from tests.builders import catalog, readings, site_catalog
from tests.conftest import data_dir
from tests.frames import assert_same_rows


def _one_run(spark, folder):
    res = DailyResults(tables.readings(spark, folder), tables.catalog(spark, folder))
    return jobs.daily_records(jobs.interval_rows(res.aggregates), res.maxima, res.diffs, res.leaks)


@pytest.mark.parametrize("name,slices,stop_after", [("odd", 3, 0), ("odd", 3, 1), ("odd", 3, 3), ("sf0.01", 5, 2)])
def test_stopping_anywhere_gives_the_results_of_one_run(spark, name, slices, stop_after):
    found = takeover.batch_takeover_job(spark, data_dir(name), slices, stop_after)
    want = _one_run(spark, data_dir(name))
    assert found.columns == want.columns
    assert_same_rows(found.toPandas(), want.toPandas())


def test_open_days_are_handed_over(spark, scratch):
    """Made-up readings: every kind of day is open at the stop and goes on after it."""
    read = [
        (1, "min15", "th1", "2024-03-01 10:00", 10.0, 1),
        (1, "min15", "w1", "2024-03-01 10:00", 5.0, 2),
        (1, "day", "wtot", "2024-03-01 10:00", 100.0, 3),
        (1, "day", "wtot", "2024-03-02 08:00", 130.0, 4),
    ]
    rest = [
        (1, "day", "wtot", "2024-03-01 23:00", 999.0, 5),  # its day has closed in the stream
        (1, "day", "wtot", "2024-03-02 09:00", 120.0, 6),
        (1, "min15", "th1", "2024-03-01 11:00", 20.0, 7),
        (1, "min15", "w1", "2024-03-02 10:00", 7.0, 8),
        (1, "min15", "w1", "2024-03-01 11:00", 1.5, 9),
    ]
    cat, run = catalog(spark, site_catalog()), runs.StreamRun(spark, f"{scratch}/streams")
    readings(spark, read).write.parquet(run.path("landing"))
    runs.daily_stages(run, cat)
    # Another process takes over: it knows only the folder.
    run = runs.StreamRun(spark, run.root)
    assert run.table("aggregates", stages.AGGREGATE_SCHEMA).count() == 0
    rows = takeover.take_over(run, readings(spark, read + rest), cat, f"{scratch}/out").collect()
    assert {(r["name"], r["day"].day, r["field"]): r["value"] for r in rows} == {
        ("th1", 1, "addedValues"): 30.0, ("th1", 1, "count"): 2.0, ("th1", 1, "avgMeasurement"): 15.0,
        ("w1", 1, "sum"): 6.5, ("w1", 2, "sum"): 7.0,
        ("wtot", 1, "maxValue"): 100.0, ("wtot", 2, "maxValue"): 130.0,
        ("wtot", 1, "previousValue"): 100.0, ("wtot", 1, "currentValue"): 100.0,
        ("wtot", 2, "previousValue"): 130.0, ("wtot", 2, "currentValue"): 30.0,
        ("Water", 1, "leak"): 93.5, ("Water", 2, "leak"): 23.0,
    }
