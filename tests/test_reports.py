"""Rankings and fleet-wide sketches against exact computations."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from sitewatch.operators import reports
from sitewatch.operators.scan import top_k
from sitewatch.plans import queries

LEAKS = "site bigint, leak_type string, day date, leak double"


def _leaks(spark, n_sites=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    for site in range(n_sites):
        for day in (1, 2):
            for kind in ("Energy", "Water"):
                # Few distinct values, so many ties.
                rows.append((site, kind, dt.date(2024, 3, day), float(rnd.randint(-5, 20))))
    return spark.createDataFrame(rows, LEAKS)


def test_top_leaking_sites_equals_full_sort(spark):
    df = _leaks(spark)
    got = sorted(
        (r.leak_type, r.day, r.rank, r.site, r.leak)
        for r in top_k(df, ["leak_type", "day"], [F.col("leak").desc(), F.col("site").asc()], 10, "site", buckets=4).collect()
    )
    rows = sorted(df.collect(), key=lambda r: (r.leak_type, r.day, -r.leak, r.site))
    expected, rank, prev = [], 0, None
    for r in rows:
        group = (r.leak_type, r.day)
        rank = rank + 1 if group == prev else 1
        prev = group
        if rank <= 10:
            expected.append((r.leak_type, r.day, rank, r.site, r.leak))
    assert got == sorted(expected)
    assert reports.top_leaking_sites(df).count() == len(expected)


def test_leak_quantiles_within_rank_tolerance(spark):
    df = _leaks(spark)
    q = {(r.leak_type, r.day): r for r in reports.approx_leak_quantiles(df).collect()}
    for (kind, day), r in q.items():
        vals = sorted(x.leak for x in df.collect() if x.leak_type == kind and x.day == day)
        n = len(vals)
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        for p, v in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            target = math.ceil(v * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == getattr(r, p)]
            assert any(abs(k - target) <= tol for k in ranks), (p, getattr(r, p))


def test_active_sensors_within_five_percent(spark, sf001):
    approx = {r.day: r.active for r in queries.approx_active_sensors(spark, sf001).collect()}
    from sitewatch.plans.feeds import raw_rows
    from sitewatch.plans.telemetry import DailyResults
    from sitewatch.sources import tables

    res = DailyResults(tables.readings(spark, sf001), tables.catalog(spark, sf001))
    exact = {
        r.day: r.n
        for r in raw_rows(res.flagged, res.readings)
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.count_distinct("site", "sensor").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n
