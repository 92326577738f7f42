"""Language, toxicity, pieces, archives and embeddings on small tables made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import zipfile
from collections import Counter

import numpy as np
import pytest

from sitewatch.llm import archives, language, lattice, pieces, toxicity
from sitewatch.llm.queries import tokenizer_model
from sitewatch.session import new_run_dir
from tests.llm.texts import SCHEMA, odd_documents, prose

TONGUES = {"xa": ["bra", "dor", "fel", "gim"], "xb": ["sho", "tuy", "wax", "qip"]}


def speech(tongue: str, seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(TONGUES[tongue], k=2)) for _ in range(words))


def test_language_held_out(spark):
    train = [(t, speech(t, i, 40)) for t in TONGUES for i in range(30)] + [(None, "x"), ("xa", None)]
    filters = language.learn_languages(spark.createDataFrame(train, "lang string, text string"))
    tests = [(i, speech(t, 1000 + i, 12), t) for i, t in enumerate(["xa", "xb"] * 20)] + [(90, None, "und"), (91, "", "und"), (92, "12 34 !?", "und"), (93, "sho", "xb")]
    got = language.predict_language(spark.createDataFrame(tests, SCHEMA), filters).collect()
    want = {i: t for i, _, t in tests}
    assert all(r.lang_pred == want[r.doc_id] and 0 <= r.score <= 1 for r in got) and len(got) == len(tests)
    untaught = language.learn_languages(spark.createDataFrame([], "lang string, text string"))
    assert {r.lang_pred for r in language.predict_language(spark.createDataFrame(tests, SCHEMA), untaught).collect()} == {"und"}


def test_toxicity_held_out(spark):
    def text(seed: int, bad: bool) -> str:
        words = prose(seed, 60)
        if bad:  # made-up insults, one of them disguised
            words[seed % 50] = ["grobnik", "Smulf", "gr0bn1k"][seed % 3]
        return " ".join(words)

    train = [(text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(300)] + [(None, 1), ("x", None)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(train, "text string, toxic int"))
    assert set(lexicon.weights) == {"grobnik", "smulf"}
    tests = [(i, text(i, i % 2 == 0), "") for i in range(1000, 1100)] + [(1, None, ""), (3, "", "")]
    got = toxicity.score_toxicity(spark.createDataFrame(tests, SCHEMA), lexicon).collect()
    assert len(got) == len(tests) and all(r.predicted == (r.doc_id % 2 == 0) and 0 <= r.score <= 1 for r in got)


def test_exception_phrases_take_the_weight_off():
    lexicon = toxicity.Lexicon({"trash": 2.0})
    assert lexicon.weight("The trash can!")[0] == 0 and lexicon.weight("you are tr4sh!")[0] == 2.0


@pytest.fixture(scope="module")
def model():
    return tokenizer_model()


def test_pieces_without_dropout_are_the_tokenizers_own(model):
    import sentencepiece

    own, codec = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceCodec(model, dropout=0)
    for text in ["Hello  world,\n\n it's 12.5 €", " leading and trailing ", "日本語 🎉", " ".join(prose(3, 200))]:
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == own.encode(text)


def test_words_merged_together_equal_words_merged_alone(model):
    words = {*" ".join(prose(4, 3000)).split(" "), *"ab ba aaaaaaaa 12.5 Straße ▁x 日本語 🎉🎉 \ud800".split(" "), "x" * 40}
    words = sorted(" " * (len(w) % 3) + w + end for w in words for end in ("", "s", "zz"))
    for dropout in (0, 0.1, 0.6):
        codec = pieces.PieceCodec(model, dropout=dropout, seed=5)
        codec.remember({(w, v) for w in words for v in range(len(codec.caches))})
        assert len(codec.caches[-1]) > len(words) / 2
        for cache in codec.caches:
            assert all(np.frombuffer(ids, np.int32).tolist() == codec.segment(w, cache.variant) for w, ids in cache.items())


def test_pieces_vary_with_the_seed_and_decode(spark, model):
    docs = spark.createDataFrame([*odd_documents(), (50, "▁ a ▁▁b", "")], SCHEMA)
    one, same, other = (pieces.encode_pieces(docs, model, dropout=0.3, seed=s).orderBy("doc_id", "n_pieces").collect() for s in (1, 1, 2))
    assert one == same != other and all(r.lossless for r in one)
    back = pieces.decode_pieces(spark.createDataFrame(one, "doc_id long, score string, pieces array<int>, n_pieces int, lossless boolean"), model)
    assert Counter((r.doc_id, r.text) for r in back.collect()) == Counter((r.doc_id, r.text) for r in docs.collect())


def test_archives_round_trip(spark):
    pages = [(5, "http://a/5", "<p>x</p>"), (3, "http://a/3", "<p>x</p>"), (4, None, None), (6, "u", ""), (7, "http://é/ 7", "é" * 5000), (7, "http://é/ 7", "é" * 5000), (None, "n", "lone")]
    target = new_run_dir(spark, "archive-test")
    packages = archives.write_packages(spark.createDataFrame(pages, "page_id long, url string, html string"), target)
    got = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archives.read_packages(packages, target).collect())
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    first = {"<p>x</p>": 3, "": 4, "é" * 5000: 7, "lone": None}
    want = Counter((p, len((h or "").encode()), digest(h or ""), *(("response", None) if first[h or ""] == p else ("revisit", first[h or ""]))) for p, _, h in pages)
    assert got == want


def test_stored_members_with_wide_fields():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in ("a", "b"):
            with z.open(name, "w", force_zip64=True) as f:
                f.write(name.encode() * 9)
    found = archives.members(out, len(out.getvalue()))
    assert {n: out.getvalue()[m.start : m.start + m.size] for n, m in found.items()} == {"a": b"a" * 9, "b": b"b" * 9}


def test_nearest_lattice_point():
    x = np.random.default_rng(1).normal(0, 2, (500, 8))
    twice = lattice.nearest_e8(x)
    assert ((twice % 2 == twice[:, :1] % 2).all(1) & (twice.sum(1) % 4 == 0)).all()
    assert (((x - twice / 2) ** 2).sum(1) <= 1 + 1e-9).all()  # the lattice covers space with radius 1


def test_embedding_links_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(0, 1, (60, 64))
    near = np.repeat(base, 4, 0) + rng.normal(0, 0.24, (240, 64))
    rows = [(i, [float(v) for v in x], i // 4 % 3) for i, x in enumerate(near)]
    rows += [(300, rows[0][1], 0), (300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 64, 0), (303, [float("nan")] * 64, 0), (304, [None] * 64, 0), (305, rows[0][1], None), (306, [1.0], 0)]
    got = lattice.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    alike = (unit @ unit.T >= 0.93) & (np.arange(240)[:, None] // 4 % 3 == np.arange(240) // 4 % 3)
    links = {i: int(alike[i].sum() - 1 + alike[i, 0]) for i in range(240)}
    found = {r.vec_id: r.n_links for r in got}
    assert len(got) == len(rows) and sum(found[i] for i in links) >= 0.9 * sum(links.values())
    assert all(found[i] <= n for i, n in links.items()) and all(found[i] == 0 for i in range(301, 307))
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
