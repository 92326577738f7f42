"""Removal of long byte strings that occur more than once in the corpus.

Only places that can repeat reach a suffix array. Every string of the minimum length is
assigned to an anchor, the run of ``ANCHOR`` bytes inside it whose hash is smallest, so
equal strings have equal anchors at equal places. Consecutive strings with one anchor
form a span. Spans with an anchor of their own cannot repeat, equal spans repeat whole,
and the different spans of one anchor are compared through a Burrows-Wheeler transform:
intervals of suffixes are extended backwards breadth first, which yields the common
prefixes in increasing length, and the search stops at the minimum length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.bytetext import U64, mix, text_chunks
from sitewatch.llm.frames import row_key, saved

LENGTH = 400
ANCHOR = 128
#: Bytes of text whose anchors are sought at once; places must fit in 24 bits.
PIECE = 4 << 20
#: An anchor with more different spans than this is decided by counting string hashes.
CROWD = 1000
#: Strings of a crowded anchor that are counted together where they are alike.
BLOCK = 16
#: Symbols in one suffix array; a single anchor's spans may exceed it.
SYMBOLS = 1 << 19

_BYTE = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64)


def run_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Hashes of all runs of the given lengths, powers of two, at each start."""
    h, size, out = _BYTE[data], 1, {}
    while size <= max(lengths):
        out[size] = h
        h = h[:-size] * U64(0x9E3779B97F4A7C15) + h[size:] if len(h) > size else h[:0]
        h ^= h >> U64(32)
        h *= U64(0xD6E8FEB86659FD93)
        size *= 2
    return [out[n] for n in lengths]


def find_spans(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Spans of all strings of ``length`` bytes that lie inside a document.

    Returns arrays: document, place of the first string, number of strings, place of the
    anchor after the first string's start, hash of the anchor, hash of the span.
    """
    out: list[tuple[np.ndarray, ...]] = []
    reach = length - ANCHOR + 1
    for begin in range(0, max(0, len(data) - length + 1), PIECE):
        part = data[begin : begin + PIECE + length - 1]
        anchors, wide = run_hashes(part, ANCHOR, 256)
        n = len(part) - length + 1
        # Hash above, place below: the least one is the rightmost of equal hashes.
        least = anchors & ~U64(0xFFFFFF) | U64(0xFFFFFF) - np.arange(len(anchors), dtype=U64)
        size = 1
        while 2 * size <= reach:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:n], least[reach - size : reach - size + n])
        anchor = 0xFFFFFF - (least & U64(0xFFFFFF)).astype(np.int64)
        place = np.arange(begin, begin + n)
        doc = np.searchsorted(offsets, place, "right") - 1
        inside = place + length <= offsets[doc + 1]
        new = np.ones(n, bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        # A document's last strings reach beyond it; a run is cut there.
        inside_up_to = np.concatenate([[0], np.cumsum(inside)])
        many = inside_up_to[np.append(first[1:], n)] - inside_up_to[first]
        first, many = first[many > 0], many[many > 0]
        last = first + many - 1 + length - 256
        span = mix(wide[first] * U64(3) + wide[(first + last) // 2] * U64(5) + wide[last] * U64(7) + many.astype(U64))
        at = anchor[first]
        out.append((doc[first], first + begin - offsets[doc[first]], many, at - first, anchors[at], mix(span ^ (at - first).astype(U64))))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else tuple(np.zeros(0, t) for t in (np.int64,) * 4 + (U64,) * 2)


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes by their first ``depth`` symbols at least, by prefix doubling."""
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    size = 1
    while True:
        key = (rank.astype(np.int64) + 1) * (n + 2)
        key[: n - size] += rank[size:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        ordered = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        size *= 2
        if size >= depth or size >= n or rank[order[-1]] == n - 1:
            return order


def repeated_suffixes(symbols: np.ndarray, least: int) -> np.ndarray:
    """Which suffixes share their first ``least`` symbols with another one.

    ``new`` holds suffix intervals of all strings of the current length whose right border
    was not known before. Extending each by the symbol before it gives the intervals of
    the next length; a border first met at length n parts suffixes with n - 1 common
    symbols. Borders not met up to ``least`` lie between suffixes that agree so far.
    """
    # A last symbol of its own closes the text, whose first suffix then follows its last.
    symbols = np.append(symbols, symbols.min() - 1)
    n = len(symbols)
    order = suffix_order(symbols, least)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = place[order - 1]  # where the suffix that starts one symbol earlier stands
    head = symbols[order]
    border = np.zeros(n + 1, bool)
    border[0] = border[n] = True
    owner = np.full(n + 2, -1, np.int64)
    low, high = np.zeros(1, np.int64), np.full(1, n)
    given = 0
    for length in range(1, least + 1):
        sizes = high - low
        which = np.repeat(np.arange(len(low)), sizes)
        at = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which]
        longer, which = before[at], which + given
        given += len(low)
        owner[longer + 1] = which
        starts = longer[(owner[longer] != which) | (head[longer - 1] != head[longer])]
        ends = longer[(owner[longer + 2] != which) | (head[np.minimum(longer + 1, n - 1)] != head[longer])] + 1
        starts.sort()
        ends.sort()
        fresh = ~border[ends]
        border[ends] = True
        low, high = starts[fresh], ends[fresh]
        if not len(low):
            break
    joined = ~border
    out = np.zeros(n, bool)
    out[order] = joined[:-1] | joined[1:]
    return out[:-1]


def _repeats_of_anchor(batch: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of repeated strings in spans (anchor, span, at, piece) of whole anchor groups."""
    _, group = np.unique(batch["anchor"].to_numpy(), return_inverse=True)
    parts, starts, place = [], [], 0
    for own, at, piece in zip(group, batch["at"], batch["piece"]):
        data = np.frombuffer(piece, np.uint8).astype(np.int64) + 1
        # The anchor's bytes are the same in its whole group: one symbol stands for them.
        parts += [data[:at], [300 + own], data[at + ANCHOR :], [0]]
        starts.append(place)
        place += len(data) - ANCHOR + 2
    least = length - ANCHOR + 1
    repeated = repeated_suffixes(np.concatenate(parts), least)
    rows = []
    for anchor, span, start, piece in zip(batch["anchor"], batch["span"], starts, batch["piece"]):
        ok = np.zeros(len(piece) - length + 3, bool)
        ok[1:-1] = repeated[start : start + len(piece) - length + 1]
        edge = np.flatnonzero(ok[1:] != ok[:-1])
        rows += [(anchor, span, a, b) for a, b in zip(edge[0::2], edge[1::2])]
    return pd.DataFrame(rows, columns=["anchor", "span", "low", "high"]).astype(np.int64)


def repeated_spans(spans: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """(anchor, span, low, high): strings low to high - 1 of the span occur elsewhere too."""
    kinds = saved(spans.groupBy("anchor", "span").agg(F.count("*").alias("n"), F.max("many").cast("long").alias("many"), F.min(F.struct("key_a", "key_b", "first", "many", "at")).alias("where")), "span-kinds")
    crowd = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    whole = kinds.where("n > 1").select("anchor", "span", F.lit(0).cast("long").alias("low"), F.col("many").alias("high"))
    wanted = kinds.join(crowd, "anchor").select("anchor", "span", "kinds", "where.*")
    per_text = wanted.groupBy("key_a", "key_b").agg(F.collect_list(F.struct("anchor", "span", "kinds", "first", "many", "at")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "span", "kinds", "at"]
        for whole_batch in batches:
            for start in range(0, whole_batch.num_rows, 500):
                batch = whole_batch.slice(start, 500)
                rows: list[tuple] = []
                for data, found in zip(batch.column("data"), batch.column("spans")):
                    data = data.as_buffer()
                    found = found.values
                    columns = [found.field(c).to_pylist() for c in (*names, "first", "many")]
                    rows += [(*x[:4], data[x[4] : x[4] + x[5] + length - 1].to_pybytes()) for x in zip(*columns)]
                yield pa.RecordBatch.from_arrays([*[pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], pa.array([r[4] for r in rows], pa.binary())], [*names, "piece"])

    pieces = per_text.join(texts, ["key_a", "key_b"]).dropDuplicates(["key_a", "key_b"]).select("spans", "data").mapInArrow(cut, "anchor long, span long, kinds long, at long, piece binary")
    pieces = saved(pieces, "span-pieces")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True) if len(held) else batch
            while len(held):
                size = np.cumsum(held["piece"].map(len).to_numpy() - ANCHOR + 2)
                if size[-1] < SYMBOLS:
                    break
                anchors = held["anchor"].to_numpy()
                edges = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
                if not len(edges):
                    break
                upto = max(edges[0], edges[np.searchsorted(size[edges - 1], SYMBOLS, "right") - 1] if size[edges[0] - 1] <= SYMBOLS else edges[0])
                yield _repeats_of_anchor(held.iloc[:upto], length)
                held = held.iloc[upto:].reset_index(drop=True)
        if len(held):
            yield _repeats_of_anchor(held, length)

    shape = "anchor long, span long, low long, high long"
    few = pieces.where(F.col("kinds") <= CROWD).select("anchor", "span", "at", "piece").repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compared, shape)

    def blocked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for anchor, span, at, piece in zip(batch["anchor"], batch["span"], batch["at"], batch["piece"]):
                (h,) = run_hashes(np.frombuffer(piece, np.uint8), 256)
                n = len(piece) - length + 1
                strings = mix(h[:n] * U64(3) + h[length - 256 : length - 256 + n])
                block = (at - np.arange(n)) // BLOCK
                edges = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), n]
                for low, high in zip(edges[:-1], edges[1:]):
                    # The bytes that all strings of this block have, in every span of the anchor.
                    first = at - BLOCK * int(block[low])
                    core = hash((int(h[first]), int(h[first + length - BLOCK + 1 - 256]), int(block[low])))
                    own = strings[low:high].view(np.int64).tolist()
                    rows.append((anchor, span, low, core, hash(tuple(own)), own))
            yield pd.DataFrame(rows, columns=["anchor", "span", "low", "core", "all", "strings"])

    # Crowds: strings are taken in blocks. A block whose core is unique cannot repeat, equal
    # blocks repeat whole, and only different blocks with one core are taken apart.
    blocks = pieces.where(F.col("kinds") > CROWD).select("anchor", "span", "at", "piece").mapInPandas(blocked, "anchor long, span long, low long, core long, all long, strings array<long>")
    blocks = saved(blocks, "string-blocks")
    alike = blocks.groupBy("core", "all").agg(F.count("*").alias("n"), F.max("strings").alias("strings"))
    mixed = alike.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    apart = alike.join(mixed, "core").select("core", "all", "n", F.posexplode("strings").alias("at", "string"))
    twice = apart.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    singly = apart.where("n = 1").join(twice, "string").select("core", "all", "at", F.lit(1).alias("size"))
    places = singly.unionByName(alike.where("n > 1").select("core", "all", F.lit(0).alias("at"), F.size("strings").alias("size")))
    many = blocks.join(places, ["core", "all"]).select("anchor", "span", (F.col("low") + F.col("at")).alias("low"), (F.col("low") + F.col("at") + F.col("size")).alias("high"))
    return whole.unionByName(few).unionByName(many)


def remove_repeats(docs: DataFrame, *, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts anywhere else too.

    Strings are judged on the texts as given, overlaps and repeats within a document
    included, and never reach from one document into another. Returns one row for each
    row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and kept, the remaining bytes. A null text is empty. ``length`` must be
    from 385 to 640 for the anchors and hashes used here.
    """
    keyed = docs.select("doc_id", *row_key("doc_id", "text"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(c).to_numpy() for c in ("key_a", "key_b")]
            for first, _, data, offsets in text_chunks(batch.column("data")):
                doc, start, many, at, anchor, span = find_spans(data, offsets, length)
                columns = [*[pa.array(k[doc + first]) for k in keys], pa.array(start.astype(np.int32)), pa.array(many.astype(np.int16)), pa.array(at.astype(np.int16)), pa.array(anchor.view(np.int64)), pa.array(span.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["key_a", "key_b", "first", "many", "at", "anchor", "span"])

    spans = keyed.select("key_a", "key_b", "data").mapInArrow(scan, "key_a long, key_b long, first int, many short, at short, anchor long, span long")
    spans = saved(spans, "spans")
    repeated = saved(repeated_spans(spans, keyed.select("key_a", "key_b", "data"), length), "repeated-spans")
    found = spans.join(repeated, ["anchor", "span"]).select("key_a", "key_b", (F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high") + length - 1).alias("high"))
    per_text = found.groupBy("key_a", "key_b").agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("cuts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, 500):
                batch = whole_batch.slice(at, 500)
                rows = []
                for data, cuts in zip(batch.column("data"), batch.column("cuts")):
                    data, kept, end, spans_cut = data.as_py(), [], 0, 0
                    if cuts.is_valid:
                        for low, high in zip(cuts.values.field("low").to_pylist(), cuts.values.field("high").to_pylist()):
                            if low > end or not spans_cut:
                                spans_cut += 1
                                kept.append(data[end:low])
                            end = max(end, high)
                    left = b"".join([*kept, data[end:]])
                    rows.append((len(data), len(data) - len(left), spans_cut, hashlib.sha256(left).hexdigest(), left))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(per_text, ["key_a", "key_b"], "left").select("doc_id", "data", "cuts").mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
