"""Running aggregates by blocks equal a plain pass over each key's history,
for any block width, including keys spread over many blocks."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from sitewatch.operators.scan import count_through, max_before, seq_block

ROWS = st.lists(
    st.tuples(st.integers(0, 2), st.integers(-20, 200), st.one_of(st.none(), st.integers(0, 10_000))),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)


def _plain(rows):
    out_max, out_count = {}, {}
    for key in {r[0] for r in rows}:
        best, n = None, 0
        for _, seq, v in sorted(r for r in rows if r[0] == key):
            out_max[(key, seq)] = best
            n += 1
            out_count[(key, seq)] = n
            if v is not None:
                best = v if best is None else max(best, v)
    return out_max, out_count


@settings(max_examples=8, deadline=None)
@given(rows=ROWS, width=st.integers(1, 50))
def test_blocked_running_aggregates(spark, rows, width):
    base = dt.datetime(2024, 3, 1)
    df = spark.createDataFrame(
        [(k, s, None if v is None else base + dt.timedelta(seconds=v)) for k, s, v in rows],
        "site bigint, seq bigint, ts timestamp",
    )
    expected_max, expected_count = _plain(rows)
    got = max_before(df, ["site"], ["seq"], "ts", seq_block("seq", width), "m").collect()
    assert {
        (r.site, r.seq): None if r.m is None else int((r.m - base).total_seconds()) for r in got
    } == expected_max
    got = count_through(df, ["site"], ["seq"], seq_block("seq", width), "n").collect()
    assert {(r.site, r.seq): r.n for r in got} == expected_count
