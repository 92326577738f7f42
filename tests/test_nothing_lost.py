"""Cases in which messages, days or points must not get lost. All input is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd

from sitewatch.operators import series
from sitewatch.sources import feeds, messages
from sitewatch.streaming import stages, state


class State:
    """What a keyed stage keeps between micro-batches."""

    def __init__(self):
        self.get, self.exists = None, False

    def update(self, value):
        self.get, self.exists = value, True


def test_offsets_are_let_through_once_in_any_order():
    kept, memory, fn = [], State(), state.unseen_fn()
    for batch in ([5, 6, 6], [1, 2, 5], [3, 4, 7, 1], [7, 0]):
        kept += [o for out in fn(None, iter([pd.DataFrame({"offset": batch})]), memory) for o in out["offset"]]
    assert sorted(kept) == list(range(8)) and json.loads(memory.get[0]) == [[0, 7]]


def test_a_site_days_behind_loses_nothing(spark, scratch):
    def land(site, day):
        value = json.dumps({"produceDate": f"2024-03-{day:02d} 10:00:00", "value": "1"}).encode()
        rows = [(site, "min15", 0, day, b'"th1"', value, dt.datetime(2024, 3, day, 10))]
        spark.createDataFrame(rows, stages.MESSAGES_SCHEMA).write.mode("append").parquet(f"{scratch}/in")

    def run():
        source = spark.readStream.schema(stages.MESSAGES_SCHEMA).parquet(f"{scratch}/in")
        query = stages.decode_stage(source).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/state")
        query.trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()

    for site, days in ((1, (10, 11)), (2, (5, 6))):
        for day in days:
            land(site, day)
        run()
    assert {(r.site, r.offset) for r in spark.read.parquet(f"{scratch}/out").collect()} == {(1, 10), (1, 11), (2, 5), (2, 6)}


def test_leaks_of_devices_that_report_late():
    days = pd.date_range("2024-03-01", periods=12)
    side = lambda kind, when: pd.DataFrame({"kind": kind, "day": when, "sensor": kind, "amount": 1.0, "expected_devices": 1, "expected_meters": 1})
    memory, fn = State(), state.leak_join_fn()
    out = [x for part in (side("delta", days), side("sum", days)) for x in fn((1, "Water"), iter([part]), memory)]
    assert sum(map(len, out)) == 12


def test_failed_batch_is_written_again_and_new_batches_add(spark, scratch):
    points = lambda v: spark.createDataFrame([(1, "th1", "sensorName", "th1", "value", dt.datetime(2024, 3, v), float(v), 0)], "site long, measurement string, tag_key string, tag_value string, field string, time timestamp, value double, batch_id long")
    os.makedirs(f"{scratch}/points/batch=3")
    for batch, value in ((3, 1), (3, 1), (4, 2)):
        series.write_points(points(value), f"{scratch}/points", batch)
    assert sorted(r.value for r in series.read_points(spark, f"{scratch}/points").collect()) == [1.0, 2.0]


def test_unknown_numbers_become_points(spark):
    value = b'{"value":1.5,"battery":3.1,"quoted":"7","ok":true,"big":1.2E7,"produceDate":1709251200000,"sensorName":"th1"}'
    rows = spark.createDataFrame([(1, "raw", 0, 1, b'"th1"', value, dt.datetime(2024, 3, 1))], stages.MESSAGES_SCHEMA)
    assert {(r.field, r.value) for r in feeds.to_points(rows).collect()} == {("value", 1.5), ("battery", 3.1), ("big", 1.2e7)}


def test_values_and_sites_that_do_not_fit_are_quarantined(spark):
    def row(offset, site, value):
        return (site, "min15", 0, offset, b'"th1"', f'{{"produceDate": "2024-03-01 10:00:00", "value": "{value}"}}'.encode(), dt.datetime(2024, 3, 1))

    rows = spark.createDataFrame([row(1, 1, "1e999"), row(2, 1, "1e25"), row(3, None, "2"), row(4, 1, "2")], stages.MESSAGES_SCHEMA)
    found = messages.decode_messages(rows)
    assert {r.offset: r.reason for r in found.quarantine.collect()} == {1: "value out of range", 2: "value out of range", 3: "missing site"}
    assert [r.offset for r in found.readings.collect()] == [4]
