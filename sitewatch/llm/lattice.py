"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors at random to eight dimensions and rounds them to
the nearest point of the E8 lattice. Two close vectors mostly get one lattice point, or
neighbouring ones: every vector is stored under its own point and looked up under those
that small steps around it round to. Pairs found in any table are verified by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.components import connected_components
from sitewatch.llm.frames import row_key, saved

COSINE = 0.93


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Twice the nearest E8 lattice point of each row, as integers."""

    def nearest_d8(y: np.ndarray) -> np.ndarray:
        """Nearest point with integer coordinates of even sum."""
        r = np.rint(y)
        odd = np.flatnonzero(r.sum(1) % 2)
        off = (y - r)[odd]
        at = np.abs(off).argmax(1)
        r[odd, at] += np.where(off[np.arange(len(odd)), at] >= 0, 1, -1)
        return r

    whole, half = nearest_d8(x), nearest_d8(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.rint(2 * np.where(nearer[:, None], whole, half)).astype(np.int64)


def lattice_cells(unit: np.ndarray, *, tables: int, probes: int, scale: float, seed: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each table, the cell of each vector (first column) and those of its probes."""
    rng = np.random.default_rng([seed, unit.shape[1]])
    factors = rng.integers(1, 1 << 62, 8) | 1
    for t in range(tables):
        flat = unit @ rng.normal(0, scale, (unit.shape[1], 8))
        steps = rng.normal(0, 1, (probes, 8))
        steps *= 0.75 / np.linalg.norm(steps, axis=1, keepdims=True)
        yield t, np.stack([(nearest_e8(flat + s) * factors).sum(1) for s in (np.zeros(8), *steps)], 1)


def link_embeddings(vectors: DataFrame, *, cosine: float = COSINE, tables: int = 16, probes: int = 16, scale: float = 1.4, seed: int = 5) -> DataFrame:
    """Links between vectors (vec_id, embedding, label) of one label and cosine ``cosine`` or more.

    Equal vectors of a label form a class, and pairs are sought between classes. Returns
    one row for each row of ``vectors``: vec_id, n_links (other vec_ids linked directly),
    component_id (smallest vec_id reachable, itself included) and kept (vec_id is that
    one). Null labels and ids, and vectors that are null, zero or hold null, NaN or
    infinite components, link with nothing. Vectors of different lengths never link.
    """
    keyed = vectors.select("vec_id", "embedding", "label", *row_key("label", "embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = keyed.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(~bad & F.exists("embedding", lambda x: x != 0))
    sizes = valid.groupBy("key_a", "key_b").agg(F.countDistinct("vec_id").alias("n"), F.min("vec_id").alias("rep"))
    # One row of each class, with its vector: that of the smallest id.
    classes = saved(valid.join(sizes, ["key_a", "key_b"]).where("vec_id = rep").dropDuplicates(["key_a", "key_b"]).select("key_a", "key_b", "rep", "n", "label", "embedding"), "vector-classes")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["embedding"].map(len)):
                x = np.stack(part["embedding"]).astype(np.float64)
                # Scaled first, so that squares neither overflow nor vanish.
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for t, cells in lattice_cells(x, tables=tables, probes=probes, scale=scale, seed=seed):
                    yield pd.DataFrame({"key_a": part["key_a"], "key_b": part["key_b"], "label": part["label"], "bin": t * 100_000 + width, "cells": list(cells)})

    label = classes.schema["label"].dataType.simpleString()
    cells = saved(classes.select("key_a", "key_b", "label", "embedding").mapInPandas(hashed, f"key_a long, key_b long, label {label}, bin long, cells array<long>"), "vector-cells")
    stored = cells.select("label", "bin", F.col("cells")[0].alias("cell"), F.struct("key_a", "key_b").alias("x"))
    probed = cells.select("label", "bin", F.explode(F.array_distinct("cells")).alias("cell"), F.struct("key_a", "key_b").alias("y"))
    pairs = stored.join(probed, ["label", "bin", "cell"]).where("x != y").select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()

    side = lambda name: classes.select(F.struct("key_a", "key_b").alias(name), F.col("embedding").alias(f"v{name}"), F.col("rep").alias(f"rep{name}"), F.col("n").alias(f"n{name}"))

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ok = np.zeros(len(batch), bool)
            for at in range(0, len(batch), 4096):
                part = batch.iloc[at : at + 4096]
                if len(part):
                    a, b = (np.stack(part[c]).astype(np.float64) for c in ("vx", "vy"))
                    a, b = a / np.abs(a).max(1, keepdims=True), b / np.abs(b).max(1, keepdims=True)
                    ok[at : at + 4096] = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1)) >= cosine
            yield batch.loc[ok, ["repx", "repy", "nx", "ny"]]

    joined = pairs.join(side("x"), "x").join(side("y"), "y").select("vx", "vy", "repx", "repy", "nx", "ny")
    links = saved(joined.mapInPandas(verified, "repx long, repy long, nx long, ny long"), "vector-links")
    # A class is named by its smallest id and label; an id that stands in several classes joins them.
    more = links.select(F.col("repx").alias("rep"), F.col("ny").alias("n")).unionByName(links.select(F.col("repy").alias("rep"), F.col("nx").alias("n"))).groupBy("rep").agg(F.sum("n").alias("more"))
    within = connected_components(links.select(F.col("repx").alias("a"), F.col("repy").alias("b")))
    of_class = sizes.join(more, "rep", "left").join(within, F.col("rep") == F.col("node"), "left").select("key_a", "key_b", (F.col("n") - 1 + F.coalesce("more", F.lit(0))).alias("links"), F.coalesce("component", "rep").alias("least"))
    own = F.when(F.col("vec_id").isNotNull(), F.coalesce("least", "vec_id"))
    return keyed.select("vec_id", "key_a", "key_b").join(of_class, ["key_a", "key_b"], "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"), own.alias("component_id"), F.coalesce(F.col("vec_id") == own, F.lit(True)).alias("kept"),
    )
