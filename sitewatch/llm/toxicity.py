"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts to Latin
ones, and digits or signs that stand for letters to those letters. An Aho-Corasick
automaton then finds all lexicon words and exception phrases in one pass. The
weights found, less those inside exception phrases, are divided by a power of the
text's length and mapped to 0 to 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from sitewatch.llm.frames import bounded_sample

#: Letters of other scripts that look like Latin ones, and signs used for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
}
_FOLD = str.maketrans(LOOK_ALIKES | {chr(0xFF21 + i): chr(97 + i) for i in range(26)} | {chr(0xFF41 + i): chr(97 + i) for i in range(26)})
#: A sign at a word's end is punctuation, not a letter.
_CLOSING = re.compile(r"[!$@]+(?=\s|$)")
_BREAK = re.compile(r"[\W_]+")
#: Phrases in which a word that insults people does not.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "pond scum", "sore loser", "circus clown")
PREDICTED_FROM = 0.7


def fold(text: str | None) -> str:
    """Folded words between single spaces, with a space at either end."""
    return f" {_BREAK.sub(' ', _CLOSING.sub(' ', (text or '').lower()).translate(_FOLD)).strip()} "


@dataclass
class Lexicon:
    """Word weights, exception phrases and how a weight becomes a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    length_power: float = 0.5
    cut: float = 1.0
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def weight(self, text: str | None) -> tuple[float, int]:
        """Sum of the weights found, exceptions taken off, and the number of words."""
        if self._automaton is None:
            import ahocorasick

            found = ahocorasick.Automaton()
            for word, value in self.weights.items():
                found.add_word(f" {word} ", value)
            for phrase in self.exceptions:
                inside = sum(self.weights.get(w, 0.0) for w in phrase.split())
                if inside:
                    found.add_word(f" {phrase} ", -inside)
            if len(found):
                found.make_automaton()
            self._automaton = found
        folded = fold(text)
        total = sum(v for _, v in self._automaton.iter(folded)) if len(self._automaton) else 0.0
        return max(0.0, total), max(1, folded.count(" ") - 1)


def learn_lexicon(labelled: DataFrame, *, sample_rows: int = 20_000, least_support: float = 0.01, least_weight: float = 1.5) -> Lexicon:
    """A lexicon from the columns text and toxic (0 or 1).

    At most about ``sample_rows`` texts are read. A word's support is the number of
    different words it follows in toxic texts, so copies of one text count once; it
    needs ``least_support`` of the number of toxic texts, which also bounds the size
    of the lexicon. Its weight is the log odds of occurring in toxic texts, and these less
    one and a half standard errors must reach ``least_weight``. The length
    power and the cut are those that part the sample best. Without toxic rows the
    lexicon is empty and every score 0.
    """
    rows = bounded_sample(labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic")), sample_rows, "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = fold(text).split()
                found.update((w, p, toxic) for w, p in set(zip(words, ["", *words])))
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["word", "before", "toxic", "n"])

    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad:
        return Lexicon({})
    pairs = rows.mapInPandas(count, "word string, before string, toxic int, n long").groupBy("word", "before", "toxic").agg(F.sum("n").alias("n"))
    words = pairs.groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("support"),
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    kept = words.where(F.col("support") >= max(2, least_support * bad)).withColumn("odds", odds).where(F.col("odds") - 1.5 * error >= least_weight)
    lexicon = Lexicon({r.word: r.odds for r in kept.select("word", "odds").collect() if r.word})
    seen = weigh(rows, lexicon).select("toxic", "weight", "words").toPandas()
    return calibrate(lexicon, seen["toxic"].to_numpy(), seen["weight"].to_numpy(), seen["words"].to_numpy())


def calibrate(lexicon: Lexicon, toxic: np.ndarray, weight: np.ndarray, words: np.ndarray) -> Lexicon:
    """Choose the length power and the cut with the fewest errors, both classes counting alike."""
    best = (math.inf, 0.0)
    for power in (0.0, 0.25, 0.5, 1.0):
        x = weight / words**power
        order = np.argsort(x, kind="stable")
        x, y = x[order], toxic[order]
        missed = np.concatenate([[0], np.cumsum(y)]) / max(1, y.sum())
        false = (len(y) - y.sum() - np.concatenate([[0], np.cumsum(1 - y)])) / max(1, len(y) - y.sum())
        splits = np.flatnonzero(np.concatenate([[False], x[1:] > x[:-1], [False]]))
        for at in splits[np.argsort((missed + false)[splits], kind="stable")][:1]:
            error = missed[at] + false[at]
            if error < best[0] - 1e-9:
                best = (error, power)
                lexicon.length_power, lexicon.cut = power, max((x[at - 1] + x[at]) / 2, 1e-9)
    return lexicon


def weigh(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace text by weight and words, the lexicon weight and the length of the text."""
    rest = [f for f in docs.schema.fields if f.name not in ("text", "weight", "words")]
    names = [f.name for f in rest]
    schema = StructType([*rest, StructField("weight", DoubleType()), StructField("words", IntegerType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [lexicon.weight(t) for t in batch["text"]]
            yield batch[names].assign(weight=[x for x, _ in found], words=[n for _, n in found])

    return docs.drop("weight", "words").mapInPandas(run, schema)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace text by score (0 to 1) and predicted (1 from a score of 0.7).

    Null and empty texts score 0. Repeated rows and other columns stay; columns named
    score or predicted are replaced.
    """
    weighed = weigh(docs.drop("score", "predicted"), lexicon)
    x = F.col("weight") / F.pow(F.col("words").cast("double"), F.lit(lexicon.length_power))
    score = x / (x + lexicon.cut * (1 - PREDICTED_FROM) / PREDICTED_FROM)
    return weighed.withColumn("score", score).withColumn("predicted", (F.col("score") >= PREDICTED_FROM).cast("int")).drop("weight", "words")
