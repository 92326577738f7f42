"""The stages of the corpus pipeline, one after another, on a small table made up for the test."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

import corpus_pipeline
from sitewatch.llm.frames import saved
from tests.llm.texts import odd_documents, prose


def test_stages(spark, tmp_path):
    folder = str(tmp_path)
    docs = spark.createDataFrame([(i, t, None if i == 7 else "xx", "src", len(t or "")) for i, t, _ in odd_documents()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(prose(2, 80)[5:20]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "pieces", "lossless"} <= set(out.columns)
    kept = [r.doc_id for r in out.where("lossless").collect()]
    # 1 and 2 copy document 0, 4 to 6 have no letters, 10 holds a benchmark passage.
    assert {0, 11, 13, None} <= set(kept) and not {1, 2, 4, 5, 6, 10} & set(kept) and kept.count(11) == 1


def test_one_word_documents_keep_their_language(spark):
    rows = [(i, " ".join(prose(i, 60)), "xx") for i in range(20)] + [(90, "A.", "xx"), (91, "Re.", "xx"), (92, "12.", "xx")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id for r in kept.collect()} == {*range(20), 90, 91}


def test_stages_keep_columns_and_drop_nameless_copies(spark):
    """Columns named like those of the operators stay as they are; copies without an id go."""
    texts = [" ".join(prose(i, 80)) for i in range(12)]
    rows = [(i, t, "xx", i, "own") for i, t in enumerate(texts)] + [(None, texts[3] + " end", "xx", 50, "own"), (None, " ".join(prose(99, 80)), "xx", 51, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long, lang_pred string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, kept, "")
    assert left.columns == docs.columns and sorted(r.score for r in left.collect()) == [*range(12), 51]


def test_a_saved_table_leaves_no_shuffle_files(spark):
    def shuffles():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {n for n in (files.apply(i).getName() for i in range(files.size())) if n.startswith("shuffle_")}

    before = shuffles()
    rows = saved(spark.range(100_000).repartition(8, "id").groupBy((F.col("id") % 1000).alias("k")).count(), "counts")
    deadline = time.time() + 10
    while shuffles() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffles() - before
    assert rows.count() == 1000
