"""Shared table handling of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, as stored."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Whether the files of a query's shuffles go when it ends, instead of when the session collects its garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage: later stages, retries and lost executors read the
    files instead of computing the table again. So the shuffles behind the
    table, often larger than itself, are removed as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/table"
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> list[Column]:
    """Two longs that identify the contents of a row, nulls included.

    Rows equal in these columns share the key; 128 bits keep different rows apart
    at any realistic table size.
    """
    parts = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*parts).alias("key_a"), F.xxhash64(F.lit("b"), *reversed(parts)).alias("key_b")]


def fold_of(column: str) -> Column:
    """crc32 of the id as text, modulo 3; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3


def bounded_sample(df: DataFrame, rows: int, column: str) -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash of ``column``, so that a rerun takes the same ones."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), column), F.lit(1 << 20)) < int((1 << 20) * rows / total))
