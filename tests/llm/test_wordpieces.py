"""Encoding through distinct words gives what the tokenizer gives for whole texts."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitewatch.llm import wordpieces
from sitewatch.llm.wordpieces import WordSplitter, decode_ids, encode_words

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(tokenizer):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer)


ODD = [
    None,
    "",
    " \n\t ",
    "It's 2024, they'LL say; I'd've!",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "ΟΔΥΣΣΕΥΣ Σ ΑΣ. İstanbul ǰ J̌ K",
    "café café Å ﬁne \U0001f600‍\U0001f680 漢字かな ٣٤ ½²",
    "\x00\x1c\x1d\x1e\x1f\x85\xa0 x​y",
    "long " * 20_000 + "x" * 3_000,
]


def test_equals_the_tokenizer(spark, tokenizer, library, monkeypatch):
    # Every single character that takes the short way, between letters and alone.
    texts = [*ODD, *(f"a{chr(c)}b {chr(c)} {chr(c)}s" for c in range(0x260)), ODD[3]]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(3, ODD[3], "own"), (None, "no id", None)]
    monkeypatch.setattr(wordpieces, "BLOCK_CHARACTERS", 1)
    encoded = encode_words(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer)
    assert encoded.columns == ["doc_id", "ids", "n_tokens", "ids_sha256"]
    found = decode_ids(encoded.withColumn("kept", F.col("ids")), tokenizer).collect()
    assert len(found) == len(rows)
    want = {}
    for key, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[key] = (ids, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), library.decode(ids, skip_special_tokens=False))
    for r in found:
        assert (r["kept"], r["n_tokens"], r["ids_sha256"], r["text"]) == want[r["doc_id"]], r["doc_id"]


def test_empty_tables_and_ids_without_pieces(spark, tokenizer, library):
    empty = encode_words(spark.createDataFrame([], "doc_id long, text string"), tokenizer)
    assert decode_ids(empty, tokenizer).collect() == []
    wordless = encode_words(spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string"), tokenizer)
    assert [r["text"] for r in decode_ids(wordless, tokenizer).collect()] == ["", ""]
    rows = spark.createDataFrame([(1, [320, 999_999, 321]), (2, None), (3, [])], "doc_id long, ids array<int>")
    assert {r["doc_id"]: r["text"] for r in decode_ids(rows, tokenizer).collect()} == {1: library.decode([320, 321]), 2: "", 3: ""}


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f, pytest.raises((ValueError, KeyError)):
        WordSplitter(f.read())
