"""From raw documents to training pieces: five stages, each written before the next reads it.

Run it with ``run(spark, folder)``, where the folder holds the tables documents and
benchmark, or take single stages from ``STAGES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.llm import contamination, jaccard, language, passages, pieces
from sitewatch.llm.frames import saved, table
from sitewatch.llm.queries import tokenizer_model

#: A text of which a smaller share of n-grams belongs to any one language is no prose in it.
LEAST_LANGUAGE_SHARE = 0.2
#: Shorter texts, in bytes, have too few n-grams for their share to say anything.
LEAST_JUDGED = 20


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without letters go."""
    filters = language.learn_languages(docs)
    # The document travels whole, so that the prediction replaces none of its columns.
    judged = language.predict_language(docs.select(F.struct("*").alias("document"), "text"), filters)
    fits = (F.col("score") >= LEAST_LANGUAGE_SHARE) | (F.octet_length("text") < LEAST_JUDGED)
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & fits).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id.

    Documents without an id come after all others, told apart by their contents.
    """
    whole = docs.dropDuplicates()
    nameless = F.lit(1 << 62) + F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 61))
    named = whole.select(F.coalesce(F.col("doc_id").cast("long"), nameless).alias("doc_id"), "text", F.struct("*").alias("document"))
    groups = jaccard.group_near_duplicates(named.select("doc_id", "text"))
    extra = groups.where("doc_id != component_id").select("doc_id").distinct()
    return named.join(extra, "doc_id", "left_anti").select("document.*")


def cut_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; n_chars follows the text."""
    left = passages.cut_passages(docs, saved(passages.find_passages(docs), "passages"))
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = contamination.find_contamination(docs, table(spark, folder, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of each document under merge-dropout."""
    return pieces.encode_pieces(docs, tokenizer_model())


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("shared_passages", cut_shared_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
