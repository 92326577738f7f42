"""Each operator over the whole of its table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.llm import archives, clusters, contamination, jaccard, language, lattice, licences, passages, pieces, suffixes, toxicity, whitening, wordpieces
from sitewatch.llm.frames import fold_of, table
from sitewatch.session import new_run_dir

#: Fold of the documents that no model learns from.
HELD_OUT = 1


def _held_out() -> Column:
    return F.coalesce(fold_of("doc_id") == HELD_OUT, F.lit(False)).alias("held_out")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return licences.scan_licences(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    return contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return lattice.link_embeddings(table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a lexicon learned outside the held-out fold."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    lexicon = toxicity.learn_lexicon(docs.where(fold_of("doc_id") != HELD_OUT).join(labels, "doc_id").select("text", "toxic"))
    return toxicity.score_toxicity(docs.select("doc_id", _held_out(), "text"), lexicon)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC packages and read back from them."""
    target = new_run_dir(spark, "page-archives")
    packages = archives.write_packages(table(spark, folder, "pages"), target)
    return archives.read_packages(packages, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of each document under merge-dropout, and whether they decode to its text."""
    return pieces.encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_model())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by filters learned outside the held-out fold."""
    docs = table(spark, folder, "documents")
    filters = language.learn_languages(docs.where(fold_of("doc_id") != HELD_OUT))
    return language.predict_language(docs.select("doc_id", _held_out(), "text"), filters).drop("text")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Long strings removed from each document because they stand elsewhere too."""
    return suffixes.remove_repeats(table(spark, folder, "documents")).drop("kept")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are 85 % alike."""
    return jaccard.group_near_duplicates(table(spark, folder, "documents"), size=4, percent=85)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that a document has in common with an earlier one."""
    return passages.find_passages(table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, with their centroids' digests."""
    return clusters.cluster_vectors(table(spark, folder, "embeddings"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings on their sixteen leading components, each with unit variance."""
    return whitening.whiten_vectors(table(spark, folder, "embeddings"))


def word_tokenizer(folder: str | None = None) -> str:
    """The tokenizer with word ends of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def word_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's BPE ids and of the text that they decode to."""
    tokenizer = word_tokenizer()
    encoded = wordpieces.encode_words(table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    decoded = wordpieces.decode_ids(encoded, tokenizer)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
