"""Running aggregates in arrival order that stay parallel on hot keys.

A running maximum or count over a key's whole history would sort that history
in one task. Here each key's history is cut into blocks of its order column
(``block``): the running value inside a block is a window over that block
only, and the value carried in from earlier blocks comes from a small table
with one row per block. A key holding a third of all rows is then spread over
as many tasks as it has blocks, while the result stays exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of a block of arrival positions (seq). A site's positions are
# unique, so a block holds at most this many readings of one key.
DEFAULT_BLOCK = 1 << 20


def seq_block(seq: str = "seq", width: int = DEFAULT_BLOCK) -> Column:
    """Block number of an arrival position: floor(seq / width)."""
    return F.expr(f"({seq} - pmod({seq}, {int(width)})) div {int(width)}")


def time_block(ts: str, width_ms: int = 3_600_000) -> Column:
    """Block number of a broker timestamp: hours since the epoch by default."""
    return F.floor(F.unix_millis(F.col(ts)) / F.lit(int(width_ms)))


def _keyed(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Rows with every scope column set (a row without a scope has no
    running value)."""
    cond = F.lit(True)
    for c in scope:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def max_before(
    df: DataFrame,
    scope: Sequence[str],
    order: Sequence[str],
    value: str,
    block: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` of earlier rows of the scope.

    Rows are ordered by ``order`` within ``scope``; ``block`` must not decrease
    along that order. Null when no earlier row has a value. Rows without a
    scope are left out.
    """
    keys = [*scope, "_blk"]
    inner = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    carry = Window.partitionBy(*scope).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    # A maximum ignores copies, so the optimizer computes the block maxima
    # straight from the scan with a map-side partial aggregate: only one
    # small row per block is shuffled for them.
    d = _keyed(df, scope).withColumn("_blk", block).withColumn("_within", F.max(value).over(inner))
    blocks = (
        d.groupBy(*keys)
        .agg(F.max(value).alias("_bmax"))
        .select(*keys, F.max("_bmax").over(carry).alias("_carried"))
    )
    return (
        d.join(blocks, keys, "left")
        .withColumn(out, F.greatest("_carried", "_within"))
        .drop("_blk", "_within", "_carried")
    )


def count_through(
    df: DataFrame,
    scope: Sequence[str],
    order: Sequence[str],
    block: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the number of rows of the scope at or before this one.

    ``order`` must be unique within the scope (an arrival position).
    """
    keys = [*scope, "_blk"]
    inner = Window.partitionBy(*keys).orderBy(*order)
    carry = Window.partitionBy(*scope).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    base = _keyed(df, scope).withColumn("_blk", block)
    d = base.withColumn("_rank", F.row_number().over(inner))
    # A block's size is its number of distinct positions. Counting distinct
    # positions ignores copies, so the optimizer takes the sizes straight from
    # the scan (map-side, positions only) instead of removing copies again.
    blocks = (
        base.groupBy(*keys)
        .agg(F.count_distinct(*order).alias("_n"))
        .select(*keys, F.coalesce(F.sum("_n").over(carry), F.lit(0)).alias("_before"))
    )
    return (
        d.join(blocks, keys, "left")
        .withColumn(out, (F.col("_rank") + F.col("_before")).cast("bigint"))
        .drop("_blk", "_rank", "_before")
    )


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread: str,
    buckets: int = 64,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    Each group is first cut by a hash of ``spread`` into ``buckets`` parts and
    trimmed to ``k`` rows per part, so no task ever sorts more than
    ``buckets * k`` rows of one group, however large the group is.
    """
    part = F.pmod(F.xxhash64(spread), F.lit(buckets))
    w1 = Window.partitionBy(*group, "_part").orderBy(*order)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn("_part", part)
        .withColumn("_r", F.row_number().over(w1))
        .where(F.col("_r") <= k)
        .withColumn(rank, F.row_number().over(w2))
        .where(F.col(rank) <= k)
        .drop("_part", "_r")
    )
