"""The versioned point store against plain dictionaries. Points are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitewatch.plans import published, queries, upkeep
from sitewatch.sources import messages, tables
from sitewatch.sources.store import POINTS_SCHEMA, PointStore, count_series, list_series
from tests.builders import t
from tests.conftest import data_dir
from tests.frames import assert_same_rows


def _points(seed: int, n: int, batch: int) -> list[tuple]:
    """Random points of few series, so that many write the same point again."""
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        name = rnd.choice(["th1", "TH1", "Water_leak", "Total_moves"])
        tag = (None, None) if name == "Total_moves" else ("sensorName", name)
        when = None if rnd.random() < 0.03 else t(f"2024-03-{rnd.randint(17, 21)} {rnd.randint(0, 3):02d}:00")
        out.append((rnd.randint(1, 2), name, *tag, "value", when, float(rnd.randint(0, 9)), batch + rnd.randint(0, 2)))
    return out + out[:5]


def _latest(rows: list[tuple]) -> dict:
    """Batch and value of the latest write of each point."""
    out = {}
    for *key, value, batch in rows:
        out[tuple(key)] = max(out.get(tuple(key), (batch, value)), (batch, value))
    return out


def _held(store: PointStore) -> dict:
    return _latest([tuple(r) for r in store.read().collect()])


def _counted(points: dict) -> dict:
    out = {}
    for site, name, *_, when in points:
        n, sites, newest = out.get(name, (0, set(), None))
        out[name] = n + 1, sites | {site}, max(filter(None, (newest, when)), default=None)
    return {k: (n, len(s), newest) for k, (n, s, newest) in out.items()}


def _listed(store: PointStore) -> dict:
    return {r["measurement"]: (r["points"], r["sites"], r["newest"]) for r in list_series(store.series()).collect()}


def test_batches_change_the_store_and_its_list(spark, scratch):
    stored, store = _points(1, 150, 0), PointStore(spark, f"{scratch}/store")
    upkeep.create_store(store, spark.createDataFrame(stored, POINTS_SCHEMA))
    assert _held(store) == _latest(stored) and _listed(store) == _counted(_latest(stored))
    # The last batch holds earlier writes than the store, which lose.
    for number, new in enumerate([_points(2, 60, 5), [], _points(3, 60, 7), _points(4, 60, -5)]):
        before = _latest(stored)
        stored += new
        changes = upkeep.store_batch(store, spark.createDataFrame(new, POINTS_SCHEMA), "relay", number)
        after = _latest(stored)
        want = {k: (before[k][1] if k in before else None, v) for k, (_, v) in after.items() if k not in before or before[k][1] != v}
        assert {tuple(r[:6]): (r["old_value"], r["new_value"]) for r in changes.collect()} == want
        assert {k: v for k, (_, v) in _held(store).items()} == {k: v for k, (_, v) in after.items()}
        assert _listed(store) == _counted(after)
        version = store.current()
        assert upkeep.store_batch(store, spark.createDataFrame(new, POINTS_SCHEMA), "relay", number) is None
        assert store.current() == version


def test_points_that_come_once_are_counted_without_a_shuffle_of_their_own(spark, scratch):
    stored, store = _latest(_points(1, 150, 0)), PointStore(spark, f"{scratch}/store")
    points = spark.createDataFrame([(*key, value, batch) for key, (batch, value) in stored.items()], POINTS_SCHEMA)
    upkeep.create_store(store, points, rewrites=False)
    assert _held(store) == stored and _listed(store) == _counted(stored)
    # Only the counts of each series are shuffled.
    plan = count_series(store.read(), rewrites=False)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") == 2


@pytest.mark.parametrize("as_of", ["2024-03-20 00:00:00", "2024-03-20 02:00:00", "2025-01-01 00:00:00"])
def test_compaction(spark, scratch, as_of):
    rows, store = _points(5, 300, 0), PointStore(spark, f"{scratch}/store")
    upkeep.create_store(store, spark.createDataFrame(rows, POINTS_SCHEMA))
    cut = t(as_of.replace("-20 ", "-19 ").replace("2025-01-01", "2024-12-31"))
    left = {k: v for k, v in _latest(rows).items() if k[-1] is None or k[-1] >= cut}
    first_files = set(sum(store.current().days.values(), []))
    report = {r["day"]: r for r in upkeep.compact_store(store, as_of).collect()}
    assert all(r["stored"] == r["superseded"] + r["expired"] + r["remaining"] for r in report.values())
    assert sum(r["stored"] for r in report.values()) == len(rows)
    assert store.read().count() == len(left) and _held(store) == left and _listed(store) == _counted(left)
    live = set(sum(store.current().days.values(), []))
    assert set(store.remove_unlisted()) == first_files - live
    # A second run finds nothing to remove and writes no version.
    version = store.current()
    again = upkeep.compact_store(store, as_of).collect()
    assert store.current() == version and all(r["remaining"] == r["stored"] for r in again)
    assert _held(store) == left


def test_retention_drops_days_and_splits_the_one_of_the_cut(spark, scratch):
    rows, store = _points(6, 200, 0), PointStore(spark, f"{scratch}/store")
    upkeep.create_store(store, spark.createDataFrame(rows, POINTS_SCHEMA))
    assert upkeep.expire_points(store, "2024-03-20 02:00:00") == ["2024-03-17", "2024-03-18"]
    kept = [r for r in rows if r[5] is None or r[5] >= t("2024-03-19 02:00")]
    assert sorted(map(repr, store.read().collect())) == sorted(map(repr, spark.createDataFrame(kept, POINTS_SCHEMA).collect()))
    assert _listed(store) == _counted(_latest(kept))


def test_a_failed_or_outrun_job_changes_nothing(spark, scratch):
    rows, store = _points(7, 50, 0), PointStore(spark, f"{scratch}/store")
    upkeep.create_store(store, spark.createDataFrame(rows, POINTS_SCHEMA))
    before, held = store.current(), _held(store)
    broken = spark.createDataFrame(_points(8, 50, 9), POINTS_SCHEMA).withColumn("value", F.expr("if(value > 3, raise_error('stop'), value)").cast("double"))
    with pytest.raises(Exception, match="stop"):
        upkeep.store_batch(store, broken, "relay", 0)
    assert store.current() == before and _held(store) == held
    store.commit(before, days={})
    with pytest.raises(RuntimeError, match="another run"):
        store.commit(before, days={})
    # Another object made none of the files, so it removes none.
    assert PointStore(spark, f"{scratch}/store").remove_unlisted() == []


def test_deliveries_are_all_or_none(spark, scratch):
    first, second = (PointStore(spark, f"{scratch}/{n}") for n in ("first", "second"))
    rows, new = _points(9, 80, 0), [r for r in _points(10, 80, 5) if r[5] is not None]
    for store in (first, second):
        upkeep.create_store(store, spark.createDataFrame(rows, POINTS_SCHEMA))
    changes = upkeep.store_batch(first, spark.createDataFrame(new, POINTS_SCHEMA), "relay", 0)
    broken = changes.withColumn("new_value", F.expr("if(new_value > 3, raise_error('stop'), new_value)").cast("double"))
    with pytest.raises(Exception, match="stop"):
        upkeep.deliver_lines(broken, f"{scratch}/lines/0")
    assert not upkeep.commits.exists(spark, f"{scratch}/lines/0")
    for _ in range(2):
        upkeep.mirror_changes(changes, second, f"{scratch}/lines/0", "mirror", 0)
    lines = spark.read.text(f"{scratch}/lines/0").collect()
    assert len(lines) == len(set(lines)) == changes.select("site", "measurement", "tag_value", "time").distinct().count()
    assert _held(first) == _held(second)


def test_a_series_scan_skips_parts_of_files(spark, scratch):
    """The filter on a rare series reaches the files, which lie sorted by series."""
    rows = spark.range(20_000).select(F.lit(1).alias("site"), F.format_string("s%05d", F.col("id") % 400).alias("measurement"), F.lit("k").alias("tag_key"), F.lit("v").alias("tag_value"), F.lit("value").alias("field"), (F.lit(1_710_000_000) + F.col("id") % 7).cast("timestamp").alias("time"), F.rand(1).alias("value"), F.lit(1).cast("long").alias("batch_id"))
    store = PointStore(spark, f"{scratch}/store")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("parquet.block.size", "16384")
    try:
        days = store.write(rows.coalesce(1))
    finally:
        conf.unset("parquet.block.size")
    store.commit(store.current(), days=days)
    found = store.read().where("measurement = 's00007'")
    found.collect()
    assert found.count() == 50
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    read = scan.metrics().apply("numOutputRows").value()
    assert 50 <= read < 10_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_stores_equal_fresh_counts(spark, folder):
    path = data_dir(folder)
    whole = queries.upsert_points(spark, path).where("measurement is not null and time is not null")
    fresh = whole.groupBy("measurement").agg(F.count("*").alias("points"), F.countDistinct("site").alias("sites"), F.max("time").alias("newest"))
    assert_same_rows(published.maintain_series_list(spark, path).toPandas(), fresh.toPandas())
    assert_same_rows(published.upsert_points(spark, path).toPandas(), queries.upsert_points(spark, path).toPandas())
    assert_same_rows(published.store_result_feeds(spark, path).toPandas(), queries.store_result_feeds(spark, path).toPandas())
    assert_same_rows(published.apply_retention(spark, path).toPandas(), queries.apply_retention(spark, path).toPandas())
    changes = published.mirror_point_store(spark, path)
    stored = {tuple(r[:6]): r["value"] for r in queries.series.last_write(queries.tables.series_points(spark, path)).collect()}
    want = {}
    for r in whole.collect():
        key = tuple(r[:6])
        if key not in stored or stored[key] != r["value"]:
            want[key] = (stored.get(key), r["value"])
    assert {tuple(r[:6]): (r["old_value"], r["new_value"]) for r in changes.collect()} == want


def test_decoding_writes_its_quarantine(spark, odd):
    for name in ("decode_readings", "ingest_meters", "ingest_motion"):
        assert_same_rows(getattr(published, name)(spark, odd).toPandas(), getattr(queries, name)(spark, odd).toPandas())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuilt_store_holds_every_result(spark, scratch, folder):
    """The points are put together here from the daily results of the same readings."""
    path = data_dir(folder)
    order = Window.partitionBy("site").orderBy("timestamp", "partition", "offset", "feed")
    decoded = messages.decode_messages(tables.messages(spark, path)).readings
    decoded.withColumn("seq", F.row_number().over(order).cast("long")).select("site", "feed", "sensor", "ts", "value", "seq").write.parquet(f"{scratch}/readings.parquet")
    tables.catalog(spark, path).write.parquet(f"{scratch}/sensor_catalog.parquet")
    rows = lambda name: getattr(queries, name)(spark, scratch).collect()
    start = lambda day: dt.datetime(day.year, day.month, day.day)
    want = {}
    for r in sorted(rows("raw_feed"), key=lambda r: r["seq"]):
        want[r["site"], r["sensor_name"], "sensorName", r["sensor_name"], "value", r["ts"]] = r["value"]
    for r in sorted(rows("late_rejected"), key=lambda r: r["seq"]):
        want[r["site"], r["sensor_name"], "sensorName", r["sensor_name"], "value", r["ts"]] = r["value"]
    for r in sorted(rows("running_moves"), key=lambda r: r["seq"]):
        want[r["site"], "Total_moves", None, None, "totalMoves", r["ts"]] = float(r["total_moves"])
    fields = {
        "daily_avg": ("aggDay15min_", {"addedValues": "total", "count": "n", "avgMeasurement": "mean"}, None),
        "daily_sum": ("aggDay15min_", {"sum": "total"}, None),
        "daily_max": ("aggDayDaily_", {"maxValue": "max_value"}, "last_ts"),
        "daily_diff": ("aggDayDiff_", {"previousValue": "reading", "currentValue": "delta"}, "last_ts"),
    }
    for name, (prefix, columns, when) in fields.items():
        for r in rows(name):
            for field, column in columns.items():
                want[r["site"], prefix + r["sensor"], "sensorName", r["sensor"], field, r[when] if when else start(r["day"])] = float(r[column])
    for r in rows("leaks"):
        want[r["site"], f"{r['leak_type']}_leak", "leakType", r["leak_type"], "leak", start(r["day"])] = r["leak"]
    found = published.rebuild_point_store(spark, path).collect()
    assert len(found) == len(want) and {tuple(r[:6]): r["value"] for r in found} == want
