"""Session settings and the shared folder jobs write below."""

from __future__ import annotations

import os

from sitewatch.session import new_run_dir, prepare, shared_dir


def test_prepare_pins_utc(spark):
    prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_run_dirs_are_new_and_below_the_shared_folder(spark):
    base = shared_dir(spark)
    a = new_run_dir(spark, "job")
    b = new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(base) and b.startswith(base)
    assert os.path.isdir(a.removeprefix("file:"))


def test_tasks_get_small_parts(spark):
    """Neither a long file nor a session with few shuffle partitions makes tasks that grow with a table."""
    size, parts = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    merged = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    kept = spark.conf.get(size)
    try:
        spark.conf.set(size, "128m")
        prepare(spark)
        assert int(spark.conf.get(size)) == 4 << 20 and int(spark.conf.get(parts)) == 400
        assert int(spark.conf.get(merged)) == 8 << 20
        spark.conf.set(size, "1m")
        prepare(spark)
        assert int(spark.conf.get(size)) == 1 << 20
    finally:
        spark.conf.set(size, kept)
