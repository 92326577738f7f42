"""Queries against a walk through the tables one row at a time, with nothing but dictionaries."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from sitewatch.plans import published, queries
from sitewatch.plans.upkeep import archive_points, create_store, read_archive
from sitewatch.sources import tables
from sitewatch.sources.store import PointStore
from tests.conftest import data_dir

DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)
FOLDERS = ["sf0.01", "odd"]


def midnight(ts):
    return dt.datetime(ts.year, ts.month, ts.day)


def cents(x):
    return float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)) + 0.0


def exact(v):
    return Decimal(repr(v))


class Walk:
    """Everything the 15-minute feed and the meters give, reading by reading in order of arrival."""

    def __init__(self, spark, folder):
        self.rows = sorted({tuple(r) for r in tables.readings(spark, folder).select("site", "seq", "feed", "sensor", "ts", "value").collect()}, key=lambda r: r[:2])
        self.catalog = {(r["site"], r["sensor"]): r for r in tables.catalog(spark, folder).collect()}
        self.marks, self.event_times, self.rates, self.within = {}, {}, defaultdict(lambda: [0, 0, 0]), {}
        self.sums, self.energy, self.maxima, seen, latest = defaultdict(Decimal), [], {}, {}, {}
        for site, seq, feed, sensor, ts, value in self.rows:
            key = (site, sensor)
            own = ts or latest.get(key)
            self.event_times[site, seq] = (own, ts is None and own is not None)
            if ts:
                latest[key] = max(ts, latest.get(key, ts))
            listed = self.catalog.get(key)
            if feed == "day" and ts and value is not None and listed and listed["aggregate"] == "max":
                if seen.get(key) is None or seen[key] < midnight(ts) + DAY:
                    self.maxima[site, sensor, ts.date()] = max(value, self.maxima.get((site, sensor, ts.date()), 0.0))
                seen[key] = max(ts, seen.get(key) or ts)
            if feed == "min15":
                self.interval(site, seq, sensor, ts, value, listed)

    def interval(self, site, seq, sensor, ts, value, listed):
        before = self.marks.get((site, sensor))
        ts = ts or before
        if ts is None:
            return
        late = before is not None and ts < before - 2 * DAY
        counts = self.rates[site, (before or ts).date()]
        counts[2 if late else 1 if before is not None and ts < before else 0] += 1
        if late:
            return
        mark = self.marks[site, sensor] = max(ts, before or ts)
        summed = listed is not None and listed["aggregate"] == "sum"
        admitted = mark < midnight(ts) + DAY * (3 if summed else 1)
        self.within[site, seq] = (ts.date(), admitted)
        if summed and admitted and value is not None:
            self.sums[site, sensor, ts.date()] += exact(value)
            if (listed["resource"], listed["role"]) == ("Energy", "device"):
                self.energy.append((site, ts, exact(value)))

    def closed_sums(self):
        return {k: cents(v) for k, v in self.sums.items() if self.marks[k[:2]] >= dt.datetime(k[2].year, k[2].month, k[2].day) + 3 * DAY}


@pytest.fixture(scope="module", params=FOLDERS)
def walked(request, spark):
    folder = data_dir(request.param)
    return folder, Walk(spark, folder)


def test_event_times_windows_and_rates(spark, walked):
    folder, walk = walked
    assert {(r["site"], r["seq"]): (r["event_ts"], r["filled"]) for r in queries.assign_event_time(spark, folder).collect()} == walk.event_times
    assert {(r["site"], r["seq"]): (r["day"], r["admitted"]) for r in queries.within_grace(spark, folder).collect()} == walk.within
    assert {tuple(r[:3]): r["total"] for r in queries.final_windows(spark, folder).collect()} == walk.closed_sums()
    assert {tuple(r[:2]): list(r[2:5]) for r in queries.late_rate_by_site(spark, folder).collect()} == dict(walk.rates)


def test_energy_without_presence(spark, walked):
    folder, walk = walked
    motion = defaultdict(set)
    for site, _, feed, _, ts, _ in walk.rows:
        if feed == "movementSensor" and ts:
            motion[site].add(ts)
    days = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for site, ts, value in walk.energy:
        near = any(abs(ts - m) <= HOUR for m in motion[site])
        days[site, ts.date()][0] += value
        days[site, ts.date()][1] += 0 if near else value
    found = {tuple(r[:2]): tuple(r[2:]) for r in queries.energy_without_presence(spark, folder).collect()}
    assert found.keys() == days.keys()
    for key, (used, idle) in days.items():
        assert found[key][:2] == (cents(used), cents(idle))
        assert found[key][2] == (pytest.approx(float(idle / used)) if used else None)


def test_recovered_leaks(spark, walked):
    folder, walk = walked
    complete = {(r["site"], r["resource"], r["day"]): r["total"] for r in queries.complete_days(spark, folder).collect()}
    meters = defaultdict(list)
    for (site, sensor), r in walk.catalog.items():
        if r["role"] == "meter" and r["resource"]:
            meters[site, r["resource"]].append(sensor)
    want = {}
    for (site, resource), names in meters.items():
        of = {n: {d: v for (s, m, d), v in walk.maxima.items() if (s, m) == (site, n)} for n in names}
        whole = sorted(set.intersection(*(set(v) for v in of.values())))
        for start, end in zip(whole, whole[1:]):
            use, replaced = Decimal(0), False
            for values in of.values():
                days = sorted(values)
                for a, b in zip(days, days[1:]):
                    if start < b <= end:
                        step = exact(values[b]) - exact(values[a])
                        replaced |= step < 0
                        use += step if step >= 0 else exact(values[b])
            days = [start + DAY * i for i in range(1, (end - start).days + 1)]
            if len(days) > 1 or replaced:
                totals = [complete.get((site, resource, d)) for d in days]
                device = None if None in totals else float(sum(map(exact, totals)))
                leak = None if device is None else cents(float(use) - device)
                want[site, resource, days[0], end] = (float(use), device, leak, replaced)
    found = {tuple(r[:4]): tuple(r[4:]) for r in queries.recover_lost_leaks(spark, folder).collect()}
    assert found == want and want


def test_unmatched_sensors(spark, walked):
    folder, walk = walked
    sent = defaultdict(list)
    for r in queries.decode_readings(spark, folder).collect():
        sent[r["site"], r["sensor"]].append(r["ts"])
    catalog, sites = set(walk.catalog), {s for s, _ in sent}
    want = {(s, n): ("silent", None, 0, None, None) for s, n in catalog - set(sent) if s in sites}
    for (site, name), times in sent.items():
        if (site, name) not in catalog:
            meant = sorted(n for s, n in catalog if s == site and n.strip().lower() == name.strip().lower())
            want[site, name] = ("misspelled" if meant else "unlisted", meant[0] if meant else None, len(times), min(times), max(times))
    assert {tuple(r[:2]): tuple(r[2:]) for r in queries.reconcile_sensor_catalog(spark, folder).collect()} == want


def _latest(spark, folder):
    out = {}
    for r in tables.series_points(spark, folder).collect():
        key = tuple(r[c] for c in ("site", "measurement", "tag_key", "tag_value", "field", "time"))
        out[key] = max(out.get(key, (r["batch_id"], r["value"])), (r["batch_id"], r["value"]))
    return {k: v for k, (_, v) in out.items()}


def test_leak_notices(spark, walked):
    folder, _ = walked
    writes = {}
    for r in tables.series_points(spark, folder).where("field = 'leak'").collect():
        key = (r["site"], r["measurement"], r["time"])
        writes[key] = max(writes.get(key, (r["batch_id"], r["value"])), (r["batch_id"], r["value"]))
    want, firing = {}, {}
    for (site, name, time), (_, leak) in sorted(writes.items()):
        limit = {"Energy_leak": 32_000, "Water_leak": 70}.get(name)
        if limit is None:
            continue
        now = firing.get((site, name))
        if now:
            firing[site, name] = now = (now[0], max(now[1], leak))
        if leak > limit and not now:
            firing[site, name] = (time, leak)
            want[site, name, time] = ("firing", leak, time, leak)
        elif leak <= limit and now:
            want[site, name, time] = ("resolved", leak, *firing.pop((site, name)))
    assert {tuple(r[:3]): tuple(r[3:]) for r in published.leak_alert_notices(spark, folder).collect()} == want and want


@pytest.mark.parametrize("cuts", [["2024-03-20 00:00:00"], ["2024-03-19 10:30:00", "2024-03-19 10:30:00", "2024-03-20 00:00:00"]])
def test_archive(spark, odd, scratch, cuts):
    """One run, and several of which the first cuts through an hour, leave the same archive."""
    store = PointStore(spark, f"{scratch}/store")
    create_store(store, tables.series_points(spark, odd))
    for as_of in cuts:
        archive_points(store, as_of)
    points, cut, hours = _latest(spark, odd), dt.datetime(2024, 3, 19), defaultdict(list)
    for key, value in points.items():
        if key[-1] < cut:
            hours[*key[:-1], key[-1].replace(minute=0, second=0, microsecond=0)].append((key[-1], value))
    found = {tuple(r[:6]): tuple(r[6:]) for r in read_archive(store).collect()}
    assert found.keys() == hours.keys()
    for key, held in hours.items():
        values = [v for _, v in held]
        assert found[key] == (len(held), min(values), max(values), pytest.approx(sum(values) / len(values)), max(held)[1])
    left = [tuple(r[c] for c in ("site", "measurement", "tag_key", "tag_value", "field", "time")) for r in store.read().collect()]
    assert sorted(map(repr, left)) == sorted(repr(k) for k in points if k[-1] >= cut)
