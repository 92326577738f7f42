"""Operators over documents, each against a plain recomputation on small odd tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sitewatch.llm import contamination, jaccard, licences, passages, suffixes
from tests.llm.texts import SCHEMA, odd_documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text, pattern=WORD):
    return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def rows(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


def test_repeated_words_are_no_licence(spark):
    """Words of a template over and over, made up for the test, are not a quotation of it."""
    texts = ["licensed under the " * 16, "permission is hereby " * 14, "permission is hereby granted free of charge to any new person obtaining a copy of this software and associated documentation files"]
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == {0: "", 1: "", 2: "mit"}


def test_licences(spark):
    texts = {
        1: "Under the MIT License, under the mit license", 2: "apache-license; version 2", 3: None, 4: "cc by", 5: "",
        6: "Redistribution and use in source, binary forms with or without any modification are permitted provided that the following conditions are met",
    }
    got = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (8, 2, 0, 4, "mit")
    assert got[2].labels == "apache-2" and got[2].score == 1.0
    assert [(got[i].n_words, got[i].n_base, got[i].first_word, got[i].labels, got[i].score) for i in (3, 5)] == [(0, 0, None, "", 0.0)] * 2
    assert got[4].n_words == 2 and got[4].labels == ""
    assert got[6].base_labels == "" and got[6].labels == "bsd"


def test_contamination_matches_plain_search(spark, docs):
    shared = prose(5, 90)
    items = [(1, " ".join(shared[:14])), (2, "two WORDS"), (3, None), (4, ""), (5, "one"), (6, " ".join(shared[3:15])), (7, "never seen here")]
    window: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            window.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    want = Counter()
    for doc, text, _ in odd_documents():
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in window}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in window:
                    hit |= set(range(i, i + n))
                    found |= window[tuple(w[i : i + n])]
        want[doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)] += 1
    got = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert rows(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_near_duplicate_groups_match_all_pairs(docs):
    sets = {}
    for doc, text, _ in odd_documents():
        w = words(text, re.compile(r"[^\x20\x09-\x0D]+"))
        sets[doc] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    low = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if a is not None and b is not None and x and 100 * len(x & y) >= 85 * len(x | y):
                    low[a] = min(low[a], low[b])
    want = Counter((d, len(sets[d]), low[d]) for d, _, _ in odd_documents())
    assert rows(jaccard.group_near_duplicates(docs, size=4, percent=85), "doc_id", "n_shingles", "component_id") == want


def test_repeated_strings_match_plain_count(docs):
    texts = [(d, (t or "").encode()) for d, t, _ in odd_documents()]
    seen = Counter(t[i : i + 400] for _, t in texts for i in range(len(t) - 399))
    want = Counter()
    for doc, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if seen[t[i : i + 400]] > 1:
                gone[i : i + 400] = b"\x01" * 400
        left = bytes(b for b, g in zip(t, gone) if not g)
        runs = len(re.findall(b"\x01+", bytes(gone)))
        want[doc, len(t), sum(gone), runs, hashlib.sha256(left).hexdigest()] += 1
    assert rows(suffixes.remove_repeats(docs), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_crowded_anchors_are_counted_exactly(docs, monkeypatch):
    usual = rows(suffixes.remove_repeats(docs), "doc_id", "n_removed", "kept_sha256")
    monkeypatch.setattr(suffixes, "CROWD", 1)
    assert rows(suffixes.remove_repeats(docs), "doc_id", "n_removed", "kept_sha256") == usual


def test_passages_are_found_and_cut(docs):
    found = passages.find_passages(docs)
    got = {(r.doc_id, r.source_id): r for r in found.collect()}
    assert {(1, 0), (2, 0), (11, 10)} <= set(got)
    assert not {d for d, _ in got} & {0, 4, 5, 6, 7, 8, 9, 10, 13, None}
    assert (got[11, 10].first_word, got[11, 10].n_words, got[11, 10].similarity) == (60, 90, 1.0)
    left = {r.doc_id: r.text for r in passages.cut_passages(docs, found).collect()}
    assert left[11] == " ".join(prose(4, 60) + prose(6, 70))
    assert 1 not in left and left[0] == " ".join(prose(1, 300)) and left[4] is None and left[5] == ""


def test_passages_with_scattered_changes_are_found(spark):
    texts, n = [], 40
    for i in range(n):
        passage = prose(100 + i, 60)
        copy = list(passage)
        places = range(i % 5, 60, 5 + i % 6) if i % 2 else random.Random(i).sample(range(1, 59), 11)
        for k in places:
            copy[k] = f"changed{k}"
        texts += [(i, prose(200 + i, 70) + passage + prose(300 + i, 70)), (n + i, prose(400 + i, 90) + copy + prose(500 + i, 50))]
    found = passages.find_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in found} == {(n + i, i) for i in range(n)}
    assert all(r.similarity >= 0.8 and r.n_words >= 50 and r.first_word + r.n_words > 130 for r in found)


def test_passages_whose_halves_stand_in_earlier_documents_are_found(spark):
    both = prose(30, 60)
    copy = [*both[:30], "changed", *both[31:]]
    texts = [both[:30] + prose(31, 60), prose(32, 60) + both[30:], prose(33, 40) + both + prose(34, 40), prose(35, 50) + copy + prose(36, 40)]
    found = passages.find_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts, 1)], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.source_id, r.first_word, r.n_words) for r in found] == [(4, 3, 50, 60)]


def test_passages_behind_many_documents_with_halves_of_them_are_found(spark):
    both = prose(40, 60)
    copy = [*both[:20], "changed", *both[21:]]
    halves = [both[:30], both[30:], both, both[:30], both[30:], copy]
    texts = [(i, " ".join(prose(50 + i, 60) + part + prose(60 + i, 60))) for i, part in enumerate(halves, 1)]
    found = passages.find_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.source_id, r.first_word, r.n_words) for r in found] == [(6, 3, 60, 60)]


def test_text_that_repeats_itself_is_covered_by_few_passages(spark):
    line = prose(70, 7)
    texts = [(1, prose(71, 50) + line * 40), (2, prose(72, 90) + line * 60), (3, ["ab"] * 300), (4, ["ab"] * 500)]
    found = passages.find_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")).collect()
    for doc, source, words in ((2, 1, range(90, 510)), (4, 3, range(500))):
        spans = [range(r.first_word, r.first_word + r.n_words) for r in found if (r.doc_id, r.source_id) == (doc, source)]
        assert set().union(*spans) == set(words) and len(spans) <= 60


def test_chains_are_the_best_ones():
    """The Fenwick tree finds the gain that a look at all earlier runs finds."""
    rng = random.Random(3)
    for _ in range(200):
        a, c = ([rng.randrange(80) for _ in range(12)] for _ in "ac")
        size = [rng.randrange(6) for _ in a]
        b, d = ([v + n for v, n in zip(begin, size)] for begin in (a, c))
        gain = {}
        for i in sorted(range(12), key=a.__getitem__):
            before = [gain[j] - passages.GAP_COST * (a[i] - b[j] + c[i] - d[j]) for j in gain if b[j] < a[i] and d[j] < c[i]]
            gain[i] = max([0, *before]) + passages.SEED + size[i]
        runs = next(passages.best_chains(a, b, c, d))
        lost = sum(a[j] - b[i] + c[j] - d[i] for i, j in zip(runs, runs[1:]))
        assert sum(passages.SEED + size[i] for i in runs) - passages.GAP_COST * lost == pytest.approx(max(gain.values()))
        assert sorted(r for chain in passages.best_chains(a, b, c, d) for r in chain) == list(range(12))


def test_documents_are_handed_on_whole():
    docs = np.array([1, 1, 2, 3, 3, 3, 3, 3, 4, 6, 6, 7])
    for size in range(1, 13):
        rows = pa.record_batch({"doc": docs, "place": np.arange(12)})
        found = list(passages.whole_documents(rows.slice(i, size) for i in range(0, 12, size)))
        assert pa.Table.from_batches(found).column("place").to_pylist() == list(range(12))
        seen = [set(b.column("doc").to_pylist()) for b in found]
        assert sum(map(len, seen)) == len(set(docs)), size
    assert list(passages.whole_documents(iter([]))) == []


def test_pairs_of_documents_chained_together_give_the_chains_of_each():
    random = np.random.default_rng(5)
    doc, source = np.sort(random.integers(0, 12, 600)), random.integers(0, 3, 600)
    here = random.integers(0, 300, 600)
    there = np.maximum(here + random.integers(-3, 4, 600) * 7, 0)

    def chains(at):
        found = passages.chain_seeds(doc[at], source[at], here[at], there[at])
        return sorted((doc[at[r]], source[at[r]], h, t) for rows, hs, ts in found for r, h, t in zip(rows, hs.to_pylist(), ts.to_pylist()))

    alone = [c for d in range(12) for s in range(3) for c in chains(np.flatnonzero((doc == d) & (source == s)))]
    assert len(alone) > 36 and chains(np.arange(600)) == sorted(alone)


def test_later_passages_of_two_long_documents_are_found(spark):
    one, two = prose(20, 200), prose(21, 90)
    texts = [(1, one + prose(22, 100) + two), (2, one + prose(23, 130) + two[:45] + ["added"] + two[45:])]
    found = passages.find_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.source_id, r.first_word, r.n_words) for r in found) == [(2, 1, 0, 200), (2, 1, 330, 91)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (licences.scan_licences(none), contamination.find_contamination(none, items), jaccard.group_near_duplicates(none), suffixes.remove_repeats(none), passages.find_passages(none)):
        assert result.count() == 0
