"""Near-duplicate documents: an exact Jaccard join of their shingle sets.

Sets are filtered by several global token orders. First, two sets must share their first
token under each of three random orders at once, in one of many such triples; all sets
without a partner there leave. The rest are ordered by rarity, and two sets must share a
token in the short prefixes that the threshold allows, under two orders that break ties
differently. What passes both filters is compared token by token.

Large groups of near copies never become all their pairs: every set is compared with the
most typical set of its prefix lists first, and afterwards only sets of different
components are paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.bytetext import GRAPHIC, U64, lists, shingles, text_chunks, words
from sitewatch.llm.components import connected_components
from sitewatch.llm.frames import row_key, saved

SHINGLE = 5
PERCENT = 80
#: Orders that must agree at once, and how many such triples there are. A pair with a
#: similarity of 0.8 agrees in none of them with a chance of (1 - 0.8**3)**28 < 2e-9, one
#: of 0.85 with less than 3e-12.
AT_ONCE, TRIPLES = 3, 28
#: Counters of the sketch that ranks tokens by rarity; any ranking gives the same result.
COUNTERS = 1 << 18


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct shingles of each document; fewer words than ``size`` make one shingle."""
    found = words(data, offsets, GRAPHIC)
    runs = shingles(found.hashes, size)
    out = []
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        out.append(np.unique(runs[a : b - size + 1]) if b - a >= size else shingles(found.hashes[a:b], b - a) if b > a else runs[:0])
    return out


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.zeros(0, U64), *sets]), np.array([len(s) for s in sets], np.int64)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of values, modulo 2**64."""
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values, out=total[1:])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def set_sketches(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Of each document (doc_id, key_a, key_b, text): n_shingles, the hash of its set, and its triples."""
    factors = np.random.default_rng(85).integers(1, 1 << 63, (AT_ONCE * TRIPLES, 2), dtype=np.uint64) | U64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                flat, counts = _flat(shingle_sets(data, offsets, size))
                full = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[full]
                bands = np.zeros((len(full), TRIPLES), U64)
                if len(full):
                    for i, (a, b) in enumerate(factors):
                        bands[:, i // AT_ONCE] = bands[:, i // AT_ONCE] * b + np.minimum.reduceat((flat ^ b) * a, starts)
                each = np.where(counts > 0, TRIPLES, 0)
                own = [batch.column(c).slice(first, last - first) for c in ("doc_id", "key_a", "key_b")]
                sums = [pa.array(_sums(x, counts).view(np.int64)) for x in (flat, (flat ^ U64(0x5BD1E995)) * (flat >> U64(7) | U64(1)))]
                yield pa.RecordBatch.from_arrays([*own, pa.array(counts), *sums, lists(bands.ravel().view(np.int64), each, pa.int64())], ["doc_id", "key_a", "key_b", "n_shingles", "set_a", "set_b", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "key_a", "key_b", "text").mapInArrow(run, f"doc_id {kind}, key_a long, key_b long, n_shingles long, set_a long, set_b long, bands array<long>")


def _token_arrays(rows: DataFrame, size: int) -> DataFrame:
    """Replace text by tokens, its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                flat, counts = _flat(shingle_sets(data, offsets, size))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, last - first), lists(flat.view(np.int64), counts, pa.int64())], ["id", "tokens"])

    return rows.select("id", "text").mapInArrow(run, "id long, tokens array<long>")


def _rarity(sets: DataFrame) -> np.ndarray:
    """How many sets have a token that falls on each counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("tokens").flatten().to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["counter", "n"])

    found = sets.select("tokens").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(COUNTERS, np.int64)
    out[found["counter"]] = found["n"]
    return out


def _prefixes(sets: DataFrame, rarity: np.ndarray, percent: int) -> DataFrame:
    """Prefix tokens of each set under two orders: token, place (tokens before it), order, id, n, typical.

    ``typical`` is greater for sets whose tokens are common among the candidates.
    """
    shared = sets.sparkSession.sparkContext.broadcast(np.log2(rarity + 1).astype(np.int64).astype(np.uint8))
    names = ["id", "n", "typical", "order", "place", "token"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = [[] for _ in names]
            for key, tokens in zip(batch.column("id").to_numpy(), batch.column("tokens")):
                x = tokens.values.to_numpy().view(U64)
                n = len(x)
                rank = shared.value[(x & U64(COUNTERS - 1)).astype(np.int64)]
                prefix = n - -(-percent * n // 100) + 1
                for order, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
                    first = np.lexsort((x * U64(factor), rank))[:prefix]
                    for column, value in zip(out, (key, n, int(rank.mean() * 1000), order, np.arange(prefix), x[first].view(np.int64))):
                        column.append(np.broadcast_to(np.asarray(value, np.int64), prefix))
            if out[0]:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in out], names)

    return sets.mapInArrow(run, ", ".join(f"{c} long" for c in names))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough, compared token by token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                both = np.concatenate([x.values.to_numpy(), y.values.to_numpy()])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_x = pairs.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("x")), "a")
    return with_x.join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("y")), "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def similar_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(node, component) of the sets (id, tokens) that have a similar one."""
    lists_of = saved(_prefixes(sets, _rarity(sets), percent), "prefixes")
    shared = lists_of.groupBy("order", "token").agg(F.count("*").alias("m"), F.max(F.struct("typical", "id", "n")).alias("head")).where("m > 1").drop("m")
    lists_of = saved(lists_of.join(shared, ["order", "token"]), "prefix-lists")
    fits = lambda x, y: F.least(x, y) * 100 >= F.greatest(x, y) * percent
    # Each set with the most typical head of its lists.
    stars = lists_of.where((F.col("id") != F.col("head.id")) & fits(F.col("n"), F.col("head.n"))).groupBy("id").agg(F.max("head").alias("head")).select(F.col("id").alias("a"), F.col("head.id").alias("b"))
    links = saved(_verified(stars, sets, percent), "star-links")
    member = saved(connected_components(links), "star-components")
    # All pairs that the filters leave between different components.
    sides = saved(lists_of.drop("head").join(member, F.col("id") == F.col("node"), "left").select("order", "token", "place", "id", "n", F.coalesce("component", "id").alias("part")), "prefix-parts")
    mixed = sides.groupBy("order", "token").agg((F.min("part") != F.max("part")).alias("mixed")).where("mixed").drop("mixed")
    sides = sides.join(mixed, ["order", "token"])
    x, y = (sides.select("order", "token", *[F.col(c).alias(f"{c}_{s}") for c in ("place", "id", "n", "part")]) for s in "xy")
    needed = F.ceil((F.col("n_x") + F.col("n_y")) * percent / (100 + percent) - 1e-9)
    pairs = (
        x.join(y, ["order", "token"])
        .where((F.col("id_x") < F.col("id_y")) & (F.col("part_x") != F.col("part_y")) & fits(F.col("n_x"), F.col("n_y")))
        .where(F.least(F.col("n_x") - F.col("place_x"), F.col("n_y") - F.col("place_y")) >= needed)
        .groupBy(F.col("id_x").alias("a"), F.col("id_y").alias("b"))
        .agg(F.countDistinct("order").alias("orders"))
        .where("orders = 2")
    )
    more = _verified(saved(pairs.select("a", "b"), "pairs"), sets, percent)
    return connected_components(links.unionByName(more))


def group_near_duplicates(docs: DataFrame, *, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by 100 * intersection >= percent * union of their shingle sets.

    Returns one row for each row of ``docs``: doc_id, n_shingles and component_id, the
    smallest doc_id reachable by links, the document's own included. Null and empty texts,
    and those without words, have no shingles and link with nothing. Rows without a doc_id
    take the id of their group, if it has one.
    """
    keyed = docs.select("doc_id", *row_key("doc_id", "text"), "text")
    sketches = saved(set_sketches(keyed, size), "set-sketches")
    full = sketches.where("n_shingles > 0")
    # Documents with one set are one class; its id is a hash of the set.
    identity = F.xxhash64("set_a", "set_b", "n_shingles")
    classes = full.groupBy(identity.alias("id")).agg(F.min("doc_id").alias("least"), F.min(F.struct("key_a", "key_b")).alias("key"))
    bands = full.select(identity.alias("id"), F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("band", "value")
    paired = bands.join(shared, ["band", "value"]).select("id").distinct()
    classes = saved(classes.join(paired.withColumn("paired", F.lit(True)), "id", "left"), "set-classes")
    wanted = classes.where("paired").select("id", "key.key_a", "key.key_b")
    texts = keyed.select("key_a", "key_b", "text").join(wanted, ["key_a", "key_b"]).dropDuplicates(["id"])
    sets = saved(_token_arrays(texts, size), "token-sets")
    groups = classes.select("id", "least").join(similar_sets(sets, percent), F.col("id") == F.col("node"), "left").select("id", "least", F.coalesce("component", "id").alias("part"))
    lowest = groups.groupBy("part").agg(F.min("least").alias("component"))
    named = groups.join(lowest, "part").select("id", "component")
    return sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, identity).alias("id")).join(named, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
