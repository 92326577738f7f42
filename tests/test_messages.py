"""Decoding raw sensor messages: hand-made bad messages and a literal
Python decoder over the odd messages table."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from sitewatch.sources import messages as msg
from sitewatch.sources import tables

SCHEMA = "site bigint, topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"


def _messages(spark, rows):
    stamp = dt.datetime(2020, 5, 17)
    data = [
        (1, topic, 0, i, None if k is None else k.encode(), None if v is None else v.encode(), stamp)
        for i, (topic, k, v) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


# Messages made up for the test: good ones in several shapes, then one of
# each kind of bad message.
GOOD = [
    ("min15", '"th1"', '{"produceDate": "2020-05-17 00:15:00", "value": "21.4"}'),
    ("min15", '"TH2"', '{"value":"1.23E2","produceDate":"2020-05-17 00:30:00","note":"x"}'),
    ("movementSensor", '"moveDetection"', '{"produceDate": "2020-05-17 08:30:00", "value": 1}'),
    ("day", '"etot"', '{"produceDate": "2020-05-17 00:00:00", "value": " 62762.7 "}'),
]
BAD = [
    ("min15", '"th1"', "{bad"),
    ("min15", '"th1"', '{"produceDate": "2020-05-32 00:00:00", "value": "1"}'),
    ("min15", '"th1"', '{"produceDate": "2020-05-17 00:00:00", "value": "x"}'),
    ("min15", '"th1"', '{"produceDate": "2020-05-17 00:00:00"}'),
    ("min15", '"th1"', '{"produceDate": "2020-05-17 00:00:00", "value": ""}'),
    ("min15", '"th1"', '{"produceDate": "2020-05-17 00:00:00", "value": "n/a"}'),
    ("min15", '"th1"', '{"produceDate": "2020-05-17T00:00:00Z", "value": "1"}'),
    ("min15", '"th1"', '{"produceDate": null, "value": "1"}'),
    ("min15", None, '{"produceDate": "2020-05-17 00:00:00", "value": "1"}'),
    ("min15", '"th1"', '{"produceDate": "2020-05-17 00:00:00", "value": "NaN"}'),
]


def test_good_and_bad_messages(spark):
    d = msg.decode_messages(_messages(spark, GOOD + BAD))
    good = sorted((r.sensor, r.value) for r in d.readings.collect())
    assert good == [("TH2", 123.0), ("etot", 62762.7), ("moveDetection", 1.0), ("th1", 21.4)]
    reasons = [r.reason for r in d.quarantine.orderBy("offset").collect()]
    assert reasons == [
        "unparsable json",
        "invalid produceDate",
        "non-numeric value",
        "missing value",
        "missing value",
        "non-numeric value",
        "invalid produceDate",
        "missing produceDate",
        "null key",
        "non-numeric value",
    ]


def test_fail_on_bad_input(spark):
    d = msg.decode_messages(_messages(spark, GOOD + BAD[:1]), on_error="fail")
    with pytest.raises(Exception, match="undecodable message"):
        d.readings.collect()
    ok = msg.decode_messages(_messages(spark, GOOD), on_error="fail")
    assert ok.readings.count() == len(GOOD)


NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
DATE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def literal_decode(key, value):
    """Decoded (sensor, ts, value) of one message, or None when it is bad."""
    if key is None or value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    when = obj.get("produceDate")
    if not isinstance(when, str) or not DATE.fullmatch(when):
        return None
    try:
        ts = dt.datetime.strptime(when, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    v = obj.get("value")
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        num = float(v)
    elif isinstance(v, str) and NUMBER.fullmatch(v.strip()):
        num = float(v.strip())
    else:
        return None
    if not math.isfinite(num):
        return None
    return bytes(key).decode("utf-8").replace('"', ""), ts, num


def test_decode_matches_literal_decoder_on_odd_messages(spark, odd):
    m = tables.messages(spark, odd)
    got = {
        (r.site, r.feed, r.partition, r.offset): (r.sensor, r.ts, r.value)
        for r in msg.decode_readings(m).collect()
    }
    expected = {}
    for r in m.collect():
        dec = literal_decode(r.key, r.value)
        if dec is not None:
            expected[(r.site, r.topic, r.partition, r.offset)] = dec
    assert got.keys() == expected.keys()
    for k, (sensor, ts, value) in expected.items():
        assert got[k][0] == sensor and got[k][1] == ts and abs(got[k][2] - value) <= 1e-12 * max(1, abs(value))
    q = msg.decode_messages(m).quarantine
    assert q.count() + len(got) == m.where(F.col("topic").isin("min15", "day", "movementSensor")).count()


def test_time_text_of_bad_json_is_null(spark):
    rows = [("min15", '"th1"', '{"produceDate": "2020-05-17 00:00:00", "value": "2'), GOOD[0]]
    got = sorted((r.offset, r.produce_date, r.ts) for r in msg.message_time_text(_messages(spark, rows)).collect())
    assert got == [(0, None, None), (1, "2020-05-17 00:15:00", dt.datetime(2020, 5, 17, 0, 15))]
