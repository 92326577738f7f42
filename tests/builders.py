"""Small hand-built tables for the unit tests. Every row is made up for the
tests (sites, sensors and figures are invented or hand-worked)."""

from __future__ import annotations

import datetime as dt

READINGS = "site bigint, feed string, sensor string, ts timestamp, value double, seq bigint"
CATALOG = "site bigint, sensor string, aggregate string, resource string, role string"


def t(text: str | None) -> dt.datetime | None:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM[:SS]'."""
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt)


def readings(spark, rows):
    """rows: (site, feed, sensor, ts text, value, seq)."""
    return spark.createDataFrame([(s, f, n, t(ts), v, q) for s, f, n, ts, v, q in rows], READINGS)


def catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG)


def site_catalog(site: int = 1):
    """The ten sensors of a standard site."""
    return [
        (site, "th1", "avg", None, None),
        (site, "th2", "avg", None, None),
        (site, "hvac1", "sum", "Energy", "device"),
        (site, "hvac2", "sum", "Energy", "device"),
        (site, "miac1", "sum", "Energy", "device"),
        (site, "miac2", "sum", "Energy", "device"),
        (site, "w1", "sum", "Water", "device"),
        (site, "etot", "max", "Energy", "meter"),
        (site, "wtot", "max", "Water", "meter"),
        (site, "moveDetection", "count", None, None),
    ]
