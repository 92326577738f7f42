"""Keyed state of the continuous jobs, as ``applyInPandasWithState`` functions.

Each function receives one key's rows of a micro-batch and keeps only what the
next batch needs: the offsets seen, or the days that wait for more results.
"""

from __future__ import annotations

import json
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd

CENT = Decimal("0.01")
MICRO = Decimal("0.000001")


def unseen_fn():
    """Rows of one partition whose offset was not seen before.

    The state holds the offsets seen as sorted ranges [first, last]; a
    partition read without gaps needs one. Each chunk of the micro-batch is
    handled alone.
    """

    def fn(key, pdfs, state):
        ranges = json.loads(state.get[0]) if state.exists else []
        for pdf in pdfs:
            pdf = pdf.drop_duplicates(subset=["offset"])
            offsets = pdf["offset"].to_numpy(dtype="int64")
            if ranges:
                lows, highs = np.array(ranges, dtype="int64").T
                at = np.searchsorted(lows, offsets, "right") - 1
                pdf = pdf[(at < 0) | (offsets > highs[at])]
            new = np.sort(pdf["offset"].to_numpy(dtype="int64"))
            if not len(new):
                continue
            cuts = np.flatnonzero(np.diff(new) > 1)
            ranges += zip(new[[0, *(cuts + 1)]].tolist(), new[[*cuts, -1]].tolist())
            merged = []
            for low, high in sorted(map(list, ranges)):
                if merged and low <= merged[-1][1] + 1:
                    merged[-1][1] = max(merged[-1][1], high)
                else:
                    merged.append([low, high])
            ranges = merged
            yield pdf
        state.update((json.dumps(ranges),))

    return fn


def _dec(v: float) -> Decimal:
    return Decimal(repr(float(v))).quantize(MICRO, rounding=ROUND_HALF_UP)


#: Beyond it a double does not hold every millionth.
EXACT_MILLIONTHS = 4e9


def _sum_of_units(days: np.ndarray, values: np.ndarray) -> dict[int, tuple[int, int]]:
    """Per day the exact sum of the values in whole millionths, and their number."""
    small = np.abs(values) < EXACT_MILLIONTHS
    units = np.rint(np.where(small, values, 0.0) * 1_000_000).astype("int64")
    # The halves of each number are added apart, so that no sum leaves 64 bits.
    parts = pd.DataFrame({"day": days, "high": units >> 24, "low": units & 0xFFFFFF})
    out = {int(d): (int(h) * (1 << 24) + int(lo), int(n)) for d, h, lo, n in parts.groupby("day").agg(h=("high", "sum"), lo=("low", "sum"), n=("low", "size")).itertuples()}
    for d, v in zip(days[~small], values[~small]):
        total, n = out[int(d)]
        out[int(d)] = total + int(_dec(v) * 1_000_000), n
    return out


#: Days before its newest one that a resource of a site waits for missing devices and meters.
WAIT_DAYS = 366


def leak_join_fn():
    """Join closed meter deltas with complete device totals per (site, resource).

    Input rows are either ('sum', day, sensor, total) from the closed daily
    sums of the resource's devices, or ('delta', day, sensor, delta) from the
    closed meter differences, with the expected device and meter counts. A
    day is emitted as soon as every device and a meter reported, and again
    when a further meter adds to it; ``meters`` tells the rows apart. A day
    leaves the state once all of them reported, or after WAIT_DAYS.
    """

    def fn(key, pdfs, state):
        pending = json.loads(state.get[0]) if state.exists else {}
        pdf = pd.concat(list(pdfs), ignore_index=True)
        if len(pdf) == 0:
            return
        exp_dev = int(pdf["expected_devices"].iloc[0])
        exp_met = int(pdf["expected_meters"].iloc[0])
        touched = set()
        for kind, day, sensor, amount in zip(pdf["kind"], pdf["day"], pdf["sensor"], pdf["amount"]):
            d = str(pd.Timestamp(day).date())
            pending.setdefault(d, {"sum": {}, "delta": {}})[kind][sensor] = float(amount)
            touched.add(d)
        rows = []
        for d in sorted(touched):
            p = pending[d]
            if len(p["sum"]) == exp_dev and p["delta"] and exp_dev > 0:
                total = sum((_dec(v) for v in p["sum"].values()), Decimal(0))
                total = float(total.quantize(CENT, rounding=ROUND_HALF_EVEN))
                delta = sum(v for _, v in sorted(p["delta"].items()))
                rows.append((d, float(Decimal(delta - total).quantize(CENT, rounding=ROUND_HALF_EVEN)) + 0.0, len(p["delta"])))
                if len(p["delta"]) >= exp_met:
                    del pending[d]
        if pending:
            oldest = str((pd.Timestamp(max(pending)) - pd.Timedelta(days=WAIT_DAYS)).date())
            pending = {d: p for d, p in pending.items() if d >= oldest}
        state.update((json.dumps(pending),))
        if not rows:
            return
        site, resource = key
        yield pd.DataFrame(
            {
                "site": [site] * len(rows),
                "leak_type": [resource] * len(rows),
                "day": [pd.Timestamp(d).date() for d, _, _ in rows],
                "leak": [v for _, v, _ in rows],
                "meters": [n for _, _, n in rows],
            }
        )

    return fn
