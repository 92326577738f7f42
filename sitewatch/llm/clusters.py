"""Centroid clustering of embeddings, with Lloyd's steps spread over blocks of dimensions.

Every vector is cut into column blocks. A task takes column blocks and the slices of the
centroids that belong to them, and gives each vector's partial distances to all centroids.
These add up per vector, the nearest centroid wins, and each slice of a centroid is then
renewed from the column blocks of its vectors alone. All numbers are integers, so that
results do not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.frames import saved

CLUSTERS, ROUNDS, DIMENSIONS, SCALE, SEED = 8, 10, 64, 1024, 3
#: Dimensions in a column block.
BLOCK = 16
#: Components times the scale stay below it, or squared distances would leave 64 bits.
REACH = 1 << 27


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(row, vec_id, x): the vectors with ``dimensions`` finite components, each as floor(scale * component)."""
    scaled = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    fits = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < REACH))
    kept = vectors.where(F.size("embedding") == dimensions).where(fits)
    return kept.select(F.monotonically_increasing_id().alias("row"), "vec_id", scaled.cast("array<int>").alias("x"))


def partial_distances(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(row, d): squared distances of each column block (row, block, part) to the slice of each centroid."""
    shared = blocks.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column("block").to_numpy()
            out = np.zeros((len(block), len(shared.value)), np.int64)
            for b in np.unique(block):
                at = np.flatnonzero(block == b)
                part = np.stack(batch.column("part").take(pa.array(at)).to_numpy(zero_copy_only=False)).astype(np.int64)
                for k, slice_of in enumerate(shared.value[:, b * BLOCK : (b + 1) * BLOCK]):
                    out[at, k] = ((part - slice_of) ** 2).sum(1)
            ends = pa.array(np.arange(0, out.size + 1, out.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.ListArray.from_arrays(ends, pa.array(out.ravel()))], ["row", "d"])

    return blocks.mapInArrow(run, "row long, d array<long>")


def nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(row, cluster, distance): the nearest centroid of each vector, the smaller number on a tie."""
    sums = partial_distances(blocks, centroids).groupBy("row").agg(*[F.sum(F.col("d")[k]).alias(f"d{k}") for k in range(len(centroids))])
    every = F.array(*[f"d{k}" for k in range(len(centroids))])
    return sums.select("row", (F.array_position(every, F.array_min(every)) - 1).cast("int").alias("cluster"), F.array_min(every).alias("distance"))


def renewed(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: each slice is the floored mean of its vectors' column blocks."""
    total = [F.sum(F.get("part", F.lit(i)).cast("decimal(20,0)")).alias(f"s{i}") for i in range(BLOCK)]
    slices = blocks.join(assigned.select("row", "cluster"), "row").groupBy("cluster", "block").agg(F.count("*").alias("n"), *total)
    out = centroids.copy()
    # At most one row for each centroid and block.
    for r in slices.collect():
        for i, d in enumerate(range(r["block"] * BLOCK, min((r["block"] + 1) * BLOCK, out.shape[1]))):
            out[r["cluster"], d] = int(r[f"s{i}"]) // r["n"]
    return out


def cluster_vectors(vectors: DataFrame, *, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Clusters of the vectors (vec_id, embedding) after a fixed number of rounds.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``; equal
    ids are told apart by their vectors. Returns a row for each vector that takes part:
    vec_id, cluster, distance (squared, in units of 1 / scale), cluster_inertia, inertia
    (distances added up over the cluster and over all) and centroid_sha256.

    Left out are vectors that are null, have another length, or hold null, NaN, infinite
    or so large components (131,072 at the usual scale) that distances pass 64 bits.
    Repeated rows count each; vectors without an id start no cluster unless there are too
    few others. With fewer vectors than clusters each starts one; without any the result is empty.
    """
    spark = vectors.sparkSession
    rows = saved(whole_vectors(vectors, dimensions, scale), "whole-vectors")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(name.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    if not first:
        return spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["x"] for r in first], np.int64)
    starts = F.explode(F.sequence(F.lit(0), F.lit((dimensions - 1) // BLOCK))).alias("block")
    blocks = rows.select("row", "x", starts).select("row", "block", F.slice("x", F.col("block") * BLOCK + 1, BLOCK).alias("part"))
    # Kept by row on the executors' disks, so that no round moves the vectors; what is lost is read again.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(parts, "row").persist(StorageLevel.DISK_ONLY)
    for _ in range(rounds):
        moved = renewed(blocks, nearest(blocks, centroids), centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    last = saved(nearest(blocks, centroids), "clusters")
    blocks.unpersist()

    inertia = last.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("s")).collect()
    total = sum(int(r["s"]) for r in inertia)
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    about = spark.createDataFrame([(r["cluster"], int(r["s"]), total, digest(r["cluster"])) for r in inertia], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.select("row", "vec_id").join(last, "row").join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
