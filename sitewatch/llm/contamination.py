"""Benchmark passages in documents, by a prefix-filtered set join.

A benchmark item becomes windows of consecutive words, and a window the set of its
shingles. A document contains a window only if it has the window's rarest shingle, so
that one alone is joined; length and place bounds drop most of the candidates, and the
rest must have every shingle of the window in its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.bytetext import lists, shingles, text_chunks, within, words
from sitewatch.llm.frames import row_key, saved

WINDOW = 10
SHINGLE = 3


def _shingled(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """Replace text by size, n_words and the shingles of that size in order, a row for each size."""
    rest = [f.name for f in rows.schema.fields if f.name != "text"]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "text"] + ["size int, n_words long, shingles array<long>"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                found = words(data, offsets)
                n = np.diff(found.bounds)
                own = [batch.column(c).slice(first, last - first) for c in rest]
                for size in sizes:
                    values = shingles(found.hashes, size)
                    values = values[within(found.bounds, size, len(values))].view(np.int64)
                    yield pa.RecordBatch.from_arrays([*own, pa.array(np.full(last - first, size, np.int32)), pa.array(n), lists(values, np.maximum(0, n - size + 1), pa.int64())], [*rest, "size", "n_words", "shingles"])

    return rows.mapInArrow(run, schema)


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows of the items: item_id, size of the shingles, span in words, and the shingles in order."""
    sized = _shingled(items.select("item_id", "text"), list(range(1, min(SHINGLE, window) + 1)))
    span = F.least(F.col("n_words"), F.lit(window)).cast("int")
    per_window = span - F.col("size") + 1
    return (
        sized.where((F.col("n_words") > 0) & (F.col("size") == F.least(span, F.lit(SHINGLE))))
        .select("item_id", "size", span.alias("span"), "shingles", per_window.alias("each"), F.explode(F.sequence(F.lit(1), F.size("shingles") - per_window + 1)).alias("start"))
        .select("item_id", "size", "span", F.slice("shingles", F.col("start"), F.col("each")).alias("parts"))
    )


def find_contamination(docs: DataFrame, items: DataFrame, *, window: int = WINDOW) -> DataFrame:
    """Words of each document that lie inside a benchmark window.

    A window is ``window`` consecutive words of an item; a shorter item is one window, an
    item without words none. Returns one row for each row of ``docs``: doc_id, n_words,
    n_hit, n_items, items_sha256 (of the item ids as sorted text, parted by commas) and
    contaminated. Null texts have no words; items without an id mark words but are in no list.
    """
    windows = saved(benchmark_windows(items, window).withColumn("window", F.xxhash64("span", "parts")), "benchmark-windows")
    distinct = windows.dropDuplicates(["window"]).select("window", "size", "span", "parts")
    wanted = windows.select("size", F.explode("parts").alias("shingle")).distinct()
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect()) or [SHINGLE]
    keyed = docs.select(*row_key("doc_id", "text"), "text")
    runs = _shingled(keyed, sizes).select("key_a", "key_b", "n_words", "size", F.posexplode("shingles").alias("at", "shingle"))
    hits = saved(runs.join(wanted, ["size", "shingle"]).distinct(), "benchmark-hits")

    seen = hits.groupBy("size", "shingle").agg(F.count("*").alias("n"))
    parts = distinct.select("window", "size", "span", F.posexplode("parts").alias("offset", "shingle"))
    # The rarest shingle decides; a window with one that no document has cannot occur.
    rarest = parts.join(seen, ["size", "shingle"], "left").groupBy("window", "size", "span").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rare"))
    prefix = rarest.where("rare.n > 0").select("window", "size", "span", "rare.shingle", "rare.offset")
    candidates = hits.join(prefix, ["size", "shingle"]).select("key_a", "key_b", "size", "window", "span", (F.col("at") - F.col("offset")).alias("start"), "n_words").where("start >= 0 and start + span <= n_words")
    whole = (
        candidates.join(parts.select("window", "offset", "shingle"), "window")
        .withColumn("at", F.col("start") + F.col("offset"))
        .join(hits.select("key_a", "key_b", "size", "at", "shingle"), ["key_a", "key_b", "size", "at", "shingle"])
        .groupBy("key_a", "key_b", "window", "start", "span", "size")
        .agg(F.count("*").alias("n"))
        .where("n = span - size + 1")
    )
    whole = saved(whole.select("key_a", "key_b", "window", "start", "span"), "benchmark-found")
    places = whole.select("key_a", "key_b", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("span") - 1)).alias("at")).distinct()
    hit = places.groupBy("key_a", "key_b").agg(F.count("*").alias("n_hit"))
    named = whole.select("key_a", "key_b", "window").distinct().join(windows.select("window", F.col("item_id").cast("string").alias("item")).distinct(), "window")
    listed = named.groupBy("key_a", "key_b").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = hit.join(listed, ["key_a", "key_b"], "left")
    counted = _counted(docs.select("doc_id", *row_key("doc_id", "text"), "text"))
    none = F.array().cast("array<string>")
    return counted.join(found, ["key_a", "key_b"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def _counted(rows: DataFrame) -> DataFrame:
    """Replace text by its number of words."""
    rest = [f for f in rows.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(words(data, offsets).bounds) for _, _, data, offsets in text_chunks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in rest], pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], [*[f.name for f in rest], "n_words"])

    return rows.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest) + ", n_words long")
