"""SentencePiece BPE with seeded merge-dropout, lossless both ways.

Encoding merges the best-scored pair of neighbouring pieces first, as the tokenizer
itself does. Every candidate merge is skipped with a given chance, decided by a keyed
hash of the seed, the word and the place of the merge: the same seed always gives the
same pieces, other seeds give others, and all of them decode to the same text.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from sitewatch.llm.bytetext import lists

SPACE = "▁"
#: A word with the spaces before it; no piece of the vocabulary reaches across.
_UNITS = re.compile(r" *[^ \n]+|\n| +")
#: Words remembered for each variant; beyond it a cache starts anew.
REMEMBERED = 150_000
#: Words of up to so many characters are merged together with others of their length, if there are enough.
SHORT, TOGETHER = 24, 16
#: Characters of text of which the new words are merged together.
CHUNK = 1 << 20
#: Rank of a merge that is not to be.
_NEVER = np.iinfo(np.int32).max


class _Segments(dict):
    """Ids of each unit seen, as packed 32-bit integers, for one variant of the dropout."""

    def __init__(self, codec: PieceCodec, variant: int) -> None:
        self.codec, self.variant = codec, variant

    def __missing__(self, unit: str) -> bytes:
        self[unit] = out = np.array(self.codec.segment(unit, self.variant), np.int32).tobytes()
        return out


class _Merges:
    """Candidate merges of many words of one length at once, in numpy.

    Gives what ``PieceCodec.segment`` gives for each word. Symbols are numbers of
    pieces from 1; 0 joins with nothing.
    """

    def __init__(self, ids: dict[str, int], scores: dict[str, float], limit: int) -> None:
        self.limit = np.uint64(limit)
        number = {piece: i for i, piece in enumerate(scores, 1)}
        self.size = len(number) + 1
        self.ids = np.array([0, *(ids[piece] for piece in scores)], np.int32)
        self.symbol_of = np.zeros(0x110000, np.int32)
        for piece, i in number.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        self.symbol_of[ord(" ")], self.symbol_of[ord(SPACE)] = self.symbol_of[ord(SPACE)], 0
        ranks = np.unique(-np.array(list(scores.values())), return_inverse=True)[1]
        found = [
            (number[piece[:cut]] * self.size + number[piece[cut:]], i, len(piece))
            for piece, i in number.items()
            for cut in range(1, len(piece))
            if piece[:cut] in number and piece[cut:] in number
        ]
        # The last entry stands for every pair that sorts after all merges.
        self.pairs, self.merged, self.lengths = np.array([*sorted(found), (np.iinfo(np.int64).max, 1, 0)]).T.copy()
        self.ranks = ranks[self.merged - 1].astype(np.int32)

    def merge(self, symbols: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has; a row of symbols and a hash key for each."""
        n, width = symbols.shape
        wide = width + 1
        # A last column without a symbol stands for both ends of the word.
        parts = np.pad(symbols, ((0, 0), (0, 1))).astype(np.int64).ravel()
        after = np.tile(np.append(np.arange(1, wide), width), n)
        before = np.tile(np.append(width, np.arange(width)), n)
        rank, into = np.full(n * wide, _NEVER, np.int32), np.zeros(n * wide, np.int64)

        def offer(row: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            i = row * wide + left
            pair = parts[i] * self.size + parts[row * wide + right]
            at = np.searchsorted(self.pairs, pair)
            stands = self.pairs[at] == pair
            if self.limit:
                place = left.astype(np.uint64) * np.uint64(0x9E3779B1) + self.lengths[at].astype(np.uint64) * np.uint64(0x85EBCA77)
                stands &= (((keys[row] ^ place) * np.uint64(0xC2B2AE3D)) >> np.uint64(7) & np.uint64(0xFFFFFFFF)) >= self.limit
            rank[i], into[i] = np.where(stands, self.ranks[at], _NEVER), self.merged[at]

        offer(np.repeat(np.arange(n), width), np.tile(np.arange(width), n), np.tile(np.arange(1, wide), n))
        rows = np.arange(n)
        while len(rows):
            open_ranks = rank.reshape(n, wide)[rows]
            left = open_ranks.argmin(1)
            goes_on = open_ranks[np.arange(len(rows)), left] < _NEVER
            rows, left = rows[goes_on], left[goes_on]
            start = rows * wide
            i = start + left
            j = start + after[i]
            right = after[j]
            parts[i], parts[j], rank[j] = into[i], 0, _NEVER
            after[i], before[start + right] = right, left
            offer(rows, left, right)
            offer(rows, before[i], left)
        parts = parts.reshape(n, wide)
        return self.ids[parts[parts > 0]], (parts > 0).sum(1)


class PieceCodec:
    """Encoder and decoder over a SentencePiece BPE model with byte fallback.

    ``dropout``: chance that a merge is skipped; 0 gives the tokenizer's own pieces.
    ``variants``: ways in which one word can be cut; which one an occurrence takes
    follows from the seed, the text and its place there.
    """

    def __init__(self, model: bytes, *, dropout: float = 0.1, seed: int = 0, variants: int = 4) -> None:
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        self.ids, self.scores, self.bytes_of, self.byte_ids = {}, {}, [b""] * n, [0] * 256
        for i in range(n):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not (sp.is_control(i) or sp.is_unknown(i)):
                self.ids[piece], self.scores[piece] = i, sp.get_score(i)
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        self.dropout, self.seed = dropout, seed
        self.limit = int(dropout * (1 << 32))
        self.caches = [_Segments(self, v) for v in range(max(1, variants) if dropout else 1)]
        pick = np.random.default_rng(seed).integers(0, len(self.caches), 1 << 16)
        self.pattern = [self.caches[i] for i in pick]
        self.merges = _Merges(self.ids, self.scores, self.limit)

    def _key(self, unit: str, variant: int) -> int:
        return zlib.crc32(unit.encode("utf-8", "surrogatepass"), self.seed * 31 + variant & 0xFFFFFFFF)

    def segment(self, unit: str, variant: int = 0) -> list[int]:
        """Ids of one unit: an agenda of candidate merges, best score first, then leftmost."""
        # The sign that stands for a space in pieces is spelled in bytes where the text itself has it.
        parts = [SPACE if c == " " else "" if c == SPACE else c for c in unit]
        end, scores = len(parts), self.scores
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda: list[tuple[float, int, int, str]] = []
        key = self._key(unit, variant)

        def offer(i: int, j: int) -> None:
            both = parts[i] + parts[j]
            if parts[i] and parts[j] and both in scores:
                heapq.heappush(agenda, (-scores[both], i, j, both))

        for i in range(end - 1):
            offer(i, i + 1)
        alive = [True] * end
        while agenda:
            _, i, j, both = heapq.heappop(agenda)
            if not alive[i] or j >= end or not alive[j] or after[i] != j or parts[i] + parts[j] != both:
                continue
            if self.limit and ((key ^ (i * 0x9E3779B1 + len(both) * 0x85EBCA77)) * 0xC2B2AE3D >> 7 & 0xFFFFFFFF) < self.limit:
                continue
            parts[i], alive[j] = both, False
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                offer(i, k)
            if before[i] >= 0:
                offer(before[i], i)
        out = []
        for i, (live, part) in enumerate(zip(alive, parts)):
            if live:
                if part in self.ids:
                    out.append(self.ids[part])
                else:
                    out.extend(self.byte_ids[b] for b in (part or SPACE).encode("utf-8", "surrogatepass"))
        return out

    def remember(self, words: set[tuple[str, int]]) -> None:
        """Put short words (unit, variant) into the caches; those with characters outside the vocabulary are left."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word[0])].append(word)
        for length, group in by_length.items():
            if length > SHORT or len(group) < TOGETHER:
                continue
            points = np.frombuffer("".join([u for u, _ in group]).encode("utf-32-le", "surrogatepass"), np.uint32)
            symbols = self.merges.symbol_of[points].reshape(-1, length)
            known = symbols.all(1)
            group = list(compress(group, known))
            ids, counts = self.merges.merge(symbols[known], np.array([self._key(*w) for w in group], np.uint64))
            packed, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
            for (unit, variant), start, end in zip(group, [0, *ends], ends):
                self.caches[variant][unit] = packed[start:end]

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of whole texts as packed 32-bit integers; an empty text has none."""
        ends = np.cumsum([len(t) for t in texts]) // CHUNK
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
            cut = [self._units(texts[i]) for i in part]
            self.remember({(u, c.variant) for units, caches in cut for u, c in zip(units, caches) if u not in c})
            for units, caches in cut:
                yield b"".join([c[u] for c, u in zip(caches, units)])
            for cache in self.caches:
                if len(cache) > REMEMBERED:
                    cache.clear()

    def _units(self, text: str) -> tuple[list[str], list[_Segments]]:
        """Words of a text and the cache that each is looked up in."""
        if not text:
            return [], []
        at = zlib.crc32(text[:64].encode("utf-8", "surrogatepass"), len(text)) & 0xFFFF if len(self.caches) > 1 else 0
        units = _UNITS.findall(" " + text)
        caches = self.pattern[at : at + len(units)]
        while len(caches) < len(units):
            caches += self.pattern[: len(units) - len(caches)]
        return units, caches

    def encode(self, text: str) -> bytes:
        """Ids of one text, as ``encode_all`` gives them."""
        return next(self.encode_all([text]))

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


def encode_pieces(docs: DataFrame, model: bytes, *, dropout: float = 0.1, seed: int = 0, variants: int = 4) -> DataFrame:
    """Replace text by pieces (ids), n_pieces, and lossless: whether the pieces decode to the text.

    Null texts have null pieces and count as lossless, empty ones an empty list. Repeated
    rows and other columns stay; columns of the three names are replaced.
    """
    added = ["pieces", "n_pieces", "lossless"]
    rest = [f for f in docs.schema.fields if f.name not in ("text", *added)]
    schema = StructType([*rest, StructField("pieces", ArrayType(IntegerType())), StructField("n_pieces", IntegerType()), StructField("lossless", BooleanType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value, dropout=dropout, seed=seed, variants=variants)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                values = batch.column(batch.schema.get_field_index("text"))
                texts, null = [v or "" for v in values.to_pylist()], values.is_null().to_pylist()
                packed = list(codec.encode_all(texts))
                counts = [len(ids) // 4 for ids in packed]
                same = [codec.decode(np.frombuffer(ids, np.int32).tolist()) == text for ids, text in zip(packed, texts)]
                pieces = lists(np.frombuffer(b"".join(packed), np.int32), np.array(counts), pa.int32())
                if any(null):
                    pieces = pa.array([None if n else p.as_py() for n, p in zip(null, pieces)], pa.list_(pa.int32()))
                columns = [batch.column(batch.schema.get_field_index(f.name)) for f in rest]
                yield pa.RecordBatch.from_arrays([*columns, pieces, pa.array(counts, pa.int32()), pa.array(same)], schema.fieldNames())

    return docs.drop(*added).mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace pieces by the text that they stand for; null pieces give a null text."""
    rest = [f for f in encoded.schema.fields if f.name not in ("text", "pieces")]
    schema = StructType([*rest, StructField("text", StringType())])
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value, dropout=0.0)
        for batch in batches:
            texts = [None if x is None else codec.decode(x) for x in batch.column(batch.schema.get_field_index("pieces")).to_pylist()]
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in rest]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], schema.fieldNames())

    return encoded.drop("text").mapInArrow(run, schema)
