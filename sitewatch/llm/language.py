"""Language identification with bit-sliced Bloom filters of byte n-grams.

Every language has the set of n-grams that make up a fair share of its text. The
Bloom filters of all languages lie side by side: slot i holds one bit for each
language, so a single lookup says which languages contain an n-gram. A text goes
to the language with the most n-grams found, after taking off the number that the
filter's fill would produce by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sitewatch.llm.bytetext import LOWER, text_chunks
from sitewatch.llm.frames import bounded_sample

UNKNOWN = "und"
GRAM = 4
_SPACE = 32
_BYTES = np.arange(256)
#: Lower case; every ASCII byte that is no letter becomes a space.
FOLD = np.where((_BYTES < 128) & ~((LOWER >= 97) & (LOWER <= 122)), _SPACE, LOWER).astype(np.uint8)
_BLANK = np.uint32(0x20202020)
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def grams(data: np.ndarray) -> np.ndarray:
    """The n-gram that starts at each byte, as a number."""
    low = FOLD[data].astype(np.uint32)
    if len(low) < GRAM:
        return np.zeros(0, np.uint32)
    return low[:-3] | low[1:-2] << np.uint32(8) | low[2:-1] << np.uint32(16) | low[3:] << np.uint32(24)


def spaced(column: pa.Array) -> pa.Array:
    """The texts with a space on both sides, so that the shortest word has an n-gram too."""
    import pyarrow.compute as pc

    return pc.binary_join_element_wise("", column, "", " ")


@dataclass
class LanguageFilters:
    """Bloom filters of several languages: ``slots`` has a column of 8 languages' bits per byte."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, known: dict[str, np.ndarray], bits: int = 18) -> LanguageFilters:
        """``known``: the n-grams of each language; ``bits``: log2 of the number of slots."""
        languages = sorted(known)
        slots = np.zeros((max(1, -(-len(languages) // 8)), 1 << bits), np.uint8)
        for i, language in enumerate(languages):
            for factor in _FACTORS:
                at = known[language].astype(np.uint32) * factor >> np.uint32(32 - bits)
                slots[i // 8, at] |= np.uint8(1 << i % 8)
        fill = np.array([(slots[i // 8] >> (i % 8) & 1).mean() for i in range(len(languages))])
        return cls(languages, slots, fill ** len(_FACTORS))

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Of each text's n-grams that hold a letter, the share that each language contains."""
        found = grams(data)
        n = len(found)
        begin, end = np.minimum(offsets[:-1], n), np.minimum(np.maximum(offsets[1:] - GRAM + 1, offsets[:-1]), n)
        lettered = found != _BLANK

        def per_text(x: np.ndarray) -> np.ndarray:
            total = np.zeros(n + 1, np.int64)
            np.cumsum(x, out=total[1:])
            return total[end] - total[begin]

        all_of = per_text(lettered)
        shift = np.uint32(32 - int(self.slots.shape[1]).bit_length() + 1)
        at = [found * factor >> shift for factor in _FACTORS]
        out = np.zeros((len(self.languages), len(all_of)))
        for block, slots in enumerate(self.slots):
            hits = slots[at[0]] & slots[at[1]] & slots[at[2]]
            hits[~lettered] = 0
            for i in range(8 * block, min(8 * block + 8, len(self.languages))):
                chance = self.chance[i]
                out[i] = np.maximum(0, per_text(hits >> np.uint8(i % 8) & np.uint8(1)) - chance * all_of) / (1 - chance + 1e-9)
        return out / np.maximum(all_of, 1)


def learn_languages(labelled: DataFrame, *, sample_rows: int = 20_000, least_share: float = 5e-5) -> LanguageFilters:
    """Filters from the columns text and lang.

    At most about ``sample_rows`` texts are read for it. A language keeps the n-grams
    that make up ``least_share`` of its own, so it has at most 1 / least_share of them
    however large the sample is. Rows without text or language teach nothing; without
    any rows, every text is unknown.
    """
    rows = bounded_sample(labelled.where("text is not null and lang is not null").select("lang", "text"), sample_rows, "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for first, last, data, offsets in text_chunks(spaced(batch.column("text"))):
                found = grams(data)
                owner = np.repeat(np.arange(last - first), np.diff(offsets))[: len(found)]
                inside = (np.arange(len(found)) + GRAM <= offsets[owner + 1]) & (found != _BLANK)
                for name in set(names[first:last]):
                    values, n = np.unique(found[inside & (names[first:last] == name)[owner]], return_counts=True)
                    yield pa.record_batch([pa.array([name] * len(values), pa.string()), pa.array(values.astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    try:
        totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
        known: dict[str, list[int]] = {x: [] for x in totals}
        if totals:
            least = F.create_map(*[F.lit(x) for k, v in totals.items() for x in (k, max(2.0, v * least_share))])
            for r in counts.where(F.col("n") >= least[F.col("lang")]).select("lang", "gram").toLocalIterator():
                known[r.lang].append(r.gram)
    finally:
        counts.unpersist()
    return LanguageFilters.build({k: np.array(v, np.int64) for k, v in known.items()})


def predict_language(docs: DataFrame, filters: LanguageFilters, *, text: str = "text") -> DataFrame:
    """Add lang_pred and score, the share of the text's n-grams that the language contains.

    Empty and null texts, and those without a letter, are ``und`` with score 0. A text
    with no n-gram that is known goes to the first language with score 0. Ties go to the language first in the alphabet. Other columns and
    repeated rows stay; columns named lang_pred or score are replaced.
    """
    keep = docs.drop("lang_pred", "score")
    schema = StructType([*keep.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(column), len(names) - 1), np.zeros(len(column))
            for first, last, data, offsets in text_chunks(spaced(column)):
                if model.languages:
                    shares = model.shares(data, offsets)
                    best[first:last], score[first:last] = shares.argmax(0), shares.max(0)
            best[~lettered], score[~lettered] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))], [*batch.schema.names, "lang_pred", "score"])

    return keep.mapInArrow(predict, schema)
