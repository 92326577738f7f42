"""The late filter and the daily windows' grace, on hand-built rows and
against a literal, reading-by-reading computation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from sitewatch.operators import daily, lateness
from sitewatch.operators.scan import seq_block
from sitewatch.plans.telemetry import interval_readings
from sitewatch.sources import tables
from tests.builders import catalog, readings, site_catalog, t
from tests.frames import assert_same_rows


def _collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_lateness_boundaries(spark):
    # One w1 sensor whose mark starts at 05-17 00:00 (a saved mark).
    rows = [
        (1, "min15", "w1", "2020-05-15 00:00:00", 1.0, 1),
        (1, "min15", "w1", "2020-05-14 23:59:59", 2.0, 2),
        (1, "min15", "w1", "2020-05-17 10:00:00", 4.0, 3),
        (1, "min15", "w1", "2020-05-19 10:00:00", 8.0, 4),
        (1, "min15", "w1", "2020-05-17 10:00:00", 16.0, 5),
        (1, "min15", "w1", "2020-05-17 09:45:00", 32.0, 6),
        (1, "min15", "w1", "2020-05-20 00:00:00", 64.0, 7),
    ]
    marks = spark.createDataFrame([(1, "w1", t("2020-05-17 00:00"), 0)], "site bigint, sensor string, high_water timestamp, seq bigint")
    r = readings(spark, rows)
    f = lateness.flag_late(interval_readings(r), marks=marks)
    got = _collect(f, "seq", "is_rejected")
    assert got == [(1, False), (2, True), (3, False), (4, False), (5, False), (6, True), (7, False)]
    cat = catalog(spark, [(1, "w1", "sum", "Water", "device")])
    sums = {(r.day.isoformat(), r.total) for r in daily.daily_sum(f, cat).collect()}
    assert sums == {("2020-05-15", 1.0), ("2020-05-17", 20.0), ("2020-05-19", 8.0), ("2020-05-20", 64.0)}


def test_averages_have_no_grace(spark):
    rows = [
        (1, "min15", "th1", "2020-05-17 00:00", 20.0, 1),
        (1, "min15", "th1", "2020-05-17 23:45", 20.25, 2),
        (1, "min15", "th1", "2020-05-18 00:00", 30.0, 3),
        (1, "min15", "th1", "2020-05-17 12:00", 99.0, 4),
    ]
    f = lateness.flag_late(interval_readings(readings(spark, rows)))
    avg = daily.daily_avg(f, catalog(spark, site_catalog()))
    got = {r.day.isoformat(): (r.total, r.n, r.mean) for r in avg.collect()}
    assert got["2020-05-17"] == (40.25, 2, 20.12)
    assert got["2020-05-18"] == (30.0, 1, 30.0)
    # All four readings are accepted and reach the raw feed.
    assert f.where(~F.col("is_rejected")).count() == 4


def test_missing_time_takes_mark(spark):
    rows = [
        (1, "min15", "th1", "2020-05-17 10:00", 1.0, 1),
        (1, "min15", "th1", "2020-05-17 09:00", 2.0, 2),
        (1, "min15", "th1", None, 3.0, 3),
        (1, "min15", "th2", None, 3.0, 4),
    ]
    f = lateness.flag_late(interval_readings(readings(spark, rows)))
    got = _collect(f, "seq", "ts")
    assert got == [(1, t("2020-05-17 10:00")), (2, t("2020-05-17 09:00")), (3, t("2020-05-17 10:00"))]


def literal_flags(pdf: pd.DataFrame) -> pd.DataFrame:
    """The late filter reading by reading, as specified: the mark is the
    greatest time of earlier accepted readings; rejected ones never raise it."""
    out = []
    tol = pd.Timedelta(hours=48)
    for (site, sensor), g in pdf.sort_values("seq").groupby(["site", "sensor"], sort=False):
        mark = None
        for row in g.itertuples(index=False):
            ts = row.ts if not pd.isna(row.ts) else mark
            if ts is None or pd.isna(ts):
                continue
            rejected = mark is not None and (mark - ts) > tol
            if not rejected:
                mark = ts if mark is None else max(mark, ts)
            out.append((site, sensor, row.seq, ts, row.value, mark, rejected))
    return pd.DataFrame(out, columns=["site", "sensor", "seq", "ts", "value", "high_water", "is_rejected"])


def test_flag_late_equals_literal_filter_on_odd_rows(spark, odd):
    r = tables.readings(spark, odd)
    # Narrow blocks, so every sensor's history spans many blocks.
    f = lateness.flag_late(interval_readings(r), block=seq_block("seq", 97))
    pdf = interval_readings(r).toPandas()
    expected = literal_flags(pdf)
    assert_same_rows(f.toPandas(), expected)


def test_running_moves_blocks_match_plain_count(spark, odd):
    r = tables.readings(spark, odd)
    events = daily.motion_events(r)
    narrow = daily.running_moves(events, block_width=13).toPandas()
    pdf = events.toPandas().sort_values("seq")
    pdf["total_moves"] = pdf.groupby("site").cumcount() + 1
    assert_same_rows(narrow, pdf[["site", "ts", "seq", "total_moves"]])


def test_daily_max_blocks_match(spark, odd):
    r = tables.readings(spark, odd)
    c = tables.catalog(spark, odd)
    m = daily.meter_readings(r, c)
    assert_same_rows(daily.daily_max(m, block_width=3).toPandas(), daily.daily_max(m).toPandas())


def test_resume_from_snapshot_equals_one_pass(spark, sf001):
    """Flagging the first part, saving the marks, and resuming on the rest
    gives the same rows as one pass over everything."""
    r = interval_readings(tables.readings(spark, sf001))
    whole = lateness.flag_late(r)
    cut = r.groupBy("site").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)").alias("_cut"))
    first = r.join(cut, "site").where(F.col("seq") <= F.col("_cut")).drop("_cut")
    flagged_first = lateness.flag_late(first)
    snapshot = flagged_first.groupBy("site", "sensor").agg(
        F.max("high_water").alias("high_water"), F.max("seq").alias("seq")
    )
    # Readings that arrive after the stop: everything, filtered by the saved seq.
    rest = lateness.flag_late(r, marks=snapshot)
    assert_same_rows(flagged_first.unionByName(rest).toPandas(), whole.toPandas())
