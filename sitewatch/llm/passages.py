"""Passages that several documents share, small changes included, by collinear chaining.

Seeds are hashed runs of words, short enough for passages with scattered changes; their
own hash picks a third of them, the same ones in every document. A seed that several
documents have is matched with its first document, so a passage in many documents gives
as many matches as documents, never their pairs. Common lines would hide the document
that has the whole passage behind those that have parts of it. So pairs of shared seeds
some distance apart are matched with the first document that has both. The matches of
two documents are chained in order under gap costs through a Fenwick tree, and each chain
is aligned word by word to find where the passages begin and end.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sitewatch.llm.bytetext import lists, mix, shingles, text_chunks, within, words
from sitewatch.llm.frames import row_key, saved

#: Words of a seed: with a fifth of its words changed, a passage still has runs of four unchanged ones.
SEED = 4
#: One in so many seeds is used, chosen by its hash.
THIN = 3
#: Words from the first to the second seed of a pair, at least, and how many more there may be.
REACHES, SLACK = (24, 42), 16
#: Matches in order that make a chain worth an alignment.
LEAST_MATCHES = 2
WORDS = 50
ALIKE = 0.8
#: Score lost for each word between two seeds of a chain; farther apart than FAR they part.
GAP_COST, FAR = 0.05, 60
#: Seeds at most so many words apart, with as many words between them in both texts, make up a run.
RUN = 16
#: Words of which a document's repeated seed is taken once.
STEP = 24
#: Pieces in which the first document's words are handed out.
BLOCK = 64


def find_seeds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, word place and hash of the seeds: runs of SEED words in one document."""
    found = words(data, offsets)
    runs = shingles(found.hashes, SEED)
    chosen = runs % np.uint64(THIN) == 0
    # Text that repeats itself has few different runs: where none is chosen for a while, all are taken.
    total = np.append(0, np.cumsum(chosen))
    chosen |= total[np.minimum(np.arange(len(runs)) + STEP, len(runs))] == total[:-1]
    at = np.flatnonzero(within(found.bounds, SEED, len(runs)) & chosen)
    doc = np.searchsorted(found.bounds, at, "right") - 1
    return doc, at - found.bounds[doc], runs[at]


def whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches in which no document is cut in two; rows come ordered by ``doc``."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        doc = np.zeros(0) if batch is None else batch.column("doc").to_numpy()
        if batch is not None and not len(doc):
            continue
        start = int(np.searchsorted(doc, doc[-1])) if len(doc) else 0
        if start or (held and (batch is None or held[0].column("doc")[0].as_py() != doc[-1])):
            parts = [*held, *([batch.slice(0, start)] if start else [])]
            yield pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            held = []
        if batch is not None:
            held.append(batch.slice(start))


def pair_seeds(place: np.ndarray, seed: np.ndarray, first_doc: np.ndarray, first_place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, second place and hash of the pairs of a document's seeds; places ascend.

    Several documents can come at once, if their places lie farther apart than a pair reaches.

    Seeds whose first document is the same, and has them near each other too, make no
    pair: that document is matched by its seeds alone. This holds for a pair in every
    document alike.
    """
    out = []
    for reach in REACHES:
        other = np.searchsorted(place, place + reach)
        at = np.flatnonzero(other < len(place))
        at = at[place[other[at]] - place[at] <= reach + SLACK]
        gap = first_place[other[at]] - first_place[at]
        at = at[(first_doc[other[at]] != first_doc[at]) | (gap <= 0) | (gap > reach + SLACK)]
        out.append((place[at], place[other[at]], mix(mix(seed[at].view(np.uint64)) + seed[other[at]].view(np.uint64))))
    return tuple(np.concatenate(c) for c in zip(*out))


def link_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the seeds that several documents have and add the first row of each.

    Rows come ordered by seed, document and place. ``later`` tells the documents after
    the first one. Text that repeats itself has a seed at very many places: one of every
    STEP words is enough, as an alignment goes on for longer than that.
    """
    # The last document of a batch waits for the next one, after the first row of its seed if that is another's.
    held, led = [], False
    for batch in chain(batches, [None]):
        parts = [*held, *([] if batch is None else [batch])]
        if not sum(p.num_rows for p in parts):
            continue
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        seed, doc, place = (rows.column(c).to_numpy() for c in ("seed", "doc", "place"))
        fresh = np.append(True, (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1]))
        repeated = np.append(False, ~fresh[1:] & (place[1:] // STEP == place[:-1] // STEP))
        starts = np.flatnonzero(fresh)
        opens = np.append(True, seed[starts[1:]] != seed[starts[:-1]])
        index = np.arange(len(starts))
        origin = np.maximum.accumulate(np.where(opens, index, 0))
        keep = index > origin
        keep[:-1] |= ~opens[1:]
        if led:
            keep[0] = False
        if batch is not None:
            keep[-1] = False
        sizes = np.diff(np.append(starts, len(seed)))
        at = np.flatnonzero(np.repeat(keep, sizes) & ~repeated)
        own, first = rows.take(pa.array(at)), rows.take(pa.array(np.repeat(starts[origin], sizes)[at]))
        names = [c for c in rows.schema.names if c != "seed"]
        later = pa.array(np.repeat(index > origin, sizes)[at])
        yield pa.RecordBatch.from_arrays([*own.columns, later, *(first.column(c) for c in names)], [*rows.schema.names, "later", *(f"first_{c}" for c in names)])
        led = len(starts) > 1 and not opens[-1]
        held = [*([rows.slice(int(starts[origin[-1]]), 1)] if led else []), rows.slice(int(starts[-1]))]


def neighbourhoods(begins: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Part the runs where more than FAR words without a run lie between them in either text."""
    todo = [np.arange(begins.shape[1])]
    while todo:
        part = todo.pop()
        for begin, end in zip(begins, ends):
            part = part[np.argsort(begin[part], kind="stable")]
            cut = np.flatnonzero(begin[part[1:]] - np.maximum.accumulate(end[part])[:-1] > FAR) + 1
            if len(cut):
                todo += np.split(part, cut)
                break
        else:
            yield part


def best_chains(a: list[int], b: list[int], c: list[int], d: list[int]) -> Iterator[list[int]]:
    """Chains of runs from (a, c) to (b, d), best first; each run is in one chain.

    The gain of a chain falls with each word between its runs. So the best chain that a
    run can go on from is a largest value among those that end before it in both texts:
    runs enter a Fenwick tree over their ends in the second text as soon as they end in
    the first.
    """
    ranks = sorted(set(d))
    tree = [(0.0, -1)] * (len(ranks) + 1)
    score, back = [0.0] * len(a), [-1] * len(a)
    ended = iter(sorted(range(len(a)), key=b.__getitem__))
    waiting = next(ended)
    for i in sorted(range(len(a)), key=a.__getitem__):
        while b[waiting] < a[i]:
            entry, k = (score[waiting] + GAP_COST * (b[waiting] + d[waiting]), waiting), bisect_left(ranks, d[waiting]) + 1
            while k < len(tree):
                tree[k] = max(tree[k], entry)
                k += k & -k
            waiting = next(ended)
        best, k = (0.0, -1), bisect_left(ranks, c[i])
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gained = best[0] - GAP_COST * (a[i] + c[i])
        if best[1] >= 0 and gained > 0:
            score[i], back[i] = gained, best[1]
        score[i] += SEED + b[i] - a[i]
    used = [False] * len(a)
    for i in sorted(range(len(a)), key=lambda i: -score[i]):
        runs = []
        while i >= 0 and not used[i]:
            used[i] = True
            runs.append(i)
            i = back[i]
        if runs:
            yield runs[::-1]


def chain_seeds(doc: np.ndarray, source: np.ndarray, here: np.ndarray, there: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, pa.Array]]:
    """Chains of LEAST_MATCHES matches or more that are in order in both texts, for many pairs of documents.

    Yields a row of each chain's pair and its places in both texts: those of the first
    and last match of each run of the chain.
    """
    order = np.lexsort((here, here - there, source, doc))
    doc, source, x, y = (c[order] for c in (doc, source, here, there))
    opens = np.append(True, (doc[1:] != doc[:-1]) | (source[1:] != source[:-1]))
    fresh = opens | np.append(True, (np.diff(x) != 0) | (np.diff(y) != 0))
    order, opens, x, y = (c[fresh] for c in (order, opens, x, y))
    first = np.flatnonzero(opens | np.append(True, (np.diff(x - y) != 0) | (np.diff(x) > RUN)))
    last = np.append(first[1:], len(x)) - 1
    begins, ends, sizes = np.stack([x[first], y[first]]), np.stack([x[last], y[last]]), last - first + 1
    starts = np.flatnonzero(opens[first])
    stops = np.append(starts[1:], len(first))
    # Most pairs have one run, which is their chain.
    alone = starts[(stops - starts == 1) & (sizes[starts] >= LEAST_MATCHES)]
    yield order[first[alone]], *(lists(np.stack([b[alone], e[alone]], 1).ravel(), np.full(len(alone), 2), pa.int64()) for b, e in zip(begins, ends))
    rows, here_all, there_all = [], [], []
    for start, stop in zip(starts[stops - starts > 1], stops[stops - starts > 1]):
        for part in neighbourhoods(begins[:, start:stop], ends[:, start:stop]):
            part = part + start
            if sizes[part].sum() < LEAST_MATCHES:
                continue
            (a, c), (b, d), n = begins[:, part].tolist(), ends[:, part].tolist(), sizes[part].tolist()
            for runs in best_chains(a, b, c, d) if len(part) > 1 else [[0]]:
                if sum(n[r] for r in runs) >= LEAST_MATCHES:
                    rows.append(order[first[start]])
                    here_all.append([v for r in runs for v in (a[r], b[r])])
                    there_all.append([v for r in runs for v in (c[r], d[r])])
    yield np.array(rows, np.int64), pa.array(here_all, pa.list_(pa.int64())), pa.array(there_all, pa.list_(pa.int64()))


def align_chain(x: np.ndarray, y: np.ndarray, here: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the alignment along a chain and BLOCK words beyond: equal or not, and the place in ``x``."""
    n = min(here[0], there[0], BLOCK)
    same, at = [x[here[0] - n : here[0]] == y[there[0] - n : there[0]]], [np.arange(here[0] - n, here[0])]
    for a, b, c, d in zip(here[:-1], here[1:], there[:-1], there[1:]):
        one, two = x[a:b], y[c:d]
        if len(one) == len(two):
            same.append(one == two)
            at.append(np.arange(a, b))
            continue
        # Words were added or are missing: at the place that leaves the most words equal.
        n, more = min(len(one), len(two)), abs(len(one) - len(two))
        head, tail = one[:n] == two[:n], one[len(one) - n :] == two[len(two) - n :]
        k = int((np.append(0, np.cumsum(head)) + np.append(np.cumsum(tail[::-1])[::-1], 0)).argmax())
        same += [head[:k], np.zeros(more, bool), tail[k:]]
        at += [np.arange(a, a + k), np.arange(a + k, a + k + more) if len(one) > n else np.full(more, a + k), np.arange(b - n + k, b)]
    a, c = here[-1], there[-1]
    n = min(len(x) - a, len(y) - c, SEED + BLOCK)
    return np.concatenate([*same, x[a : a + n] == y[c : c + n]]), np.concatenate([*at, np.arange(a, a + n)])


def alike_parts(same: np.ndarray, least: int, alike: float) -> list[tuple[int, int]]:
    """Parts of ``least`` columns or more of which a share of ``alike`` is equal, longest first."""
    out, todo = [], [(0, len(same))]
    while todo:
        low, high = todo.pop()
        equal = np.count_nonzero(same[low:high])
        if high - low < least or equal < least * alike - 1e-6:
            continue
        if equal == high - low:
            out.append((low, high))
            continue
        # The longest part: for each end, the first begin from which the surplus did not fall.
        total = np.append(0, np.cumsum(same[low:high] - alike))
        begins = np.searchsorted(-np.minimum.accumulate(total), -(total + 1e-9))
        end = int((np.arange(len(total)) - begins).argmax())
        begin = int(begins[end])
        if end - begin < least:
            continue
        # Ends that are mostly different are left out, unless the part gets too short.
        gain = np.append(0, np.cumsum(np.where(same[low + begin : low + end], 1, -2)))
        right = int((gain - np.minimum.accumulate(gain)).argmax())
        left = int(gain[: right + 1].argmin())
        if right - left >= least:
            begin, end = begin + left, begin + right
        begin, end = low + begin, low + end
        while begin > low and same[begin - 1]:
            begin -= 1
        while end < high and same[end]:
            end += 1
        out.append((begin, end))
        todo += [(low, begin), (end, high)]
    return out


def find_passages(docs: DataFrame, *, least_words: int = WORDS, alike: float = ALIKE) -> DataFrame:
    """Passages of ``least_words`` words or more that an earlier document has too.

    Returns a row for each passage and earlier document: doc_id, source_id (the smaller
    id), first_word, n_words and similarity, the share of equal words. Documents without
    such a passage have no row. Rows equal in id and text are one document; null ids come
    first. Null, empty and short texts have no passages.
    """
    keyed = docs.select(row_key("doc_id", "text")[0].alias("doc"), "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def seeds_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                doc, place, seed = find_seeds(data, offsets)
                at = pa.array(doc + first)
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(at), batch.column("doc_id").take(at), pa.array(place.astype(np.int32)), pa.array(seed.view(np.int64))], ["doc", "doc_id", "place", "seed"])

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_documents(batches):
            doc, place, seed, first_doc, first_place = (rows.column(c).to_numpy() for c in ("doc", "place", "seed", "first_doc", "first_place"))
            starts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
            # The documents' places one after the other on one line, 2**32 words for each.
            line = (np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(doc)))) << 32) + place
            order = np.argsort(line, kind="stable")
            place, last, pair = pair_seeds(*(c[order] for c in (line, seed, first_doc, first_place)))
            at = pa.array(starts[place >> 32])
            yield pa.RecordBatch.from_arrays([rows.column("doc").take(at), rows.column("doc_id").take(at), pa.array(place.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(pair.view(np.int64))], ["doc", "doc_id", "place", "last", "seed"])

    def linked(seeds: DataFrame) -> DataFrame:
        shape = [f"{name} {dtype}" for name, dtype in seeds.dtypes]
        ordered = seeds.repartition("seed").sortWithinPartitions("seed", "doc_id", "doc", "place")
        return ordered.mapInArrow(link_holders, ", ".join([*shape, "later boolean", *(f"first_{c}" for c in shape if not c.startswith("seed "))]))

    shared = saved(linked(keyed.mapInArrow(seeds_of, f"doc long, doc_id {kind}, place int, seed long")), "seeds")
    by_doc = shared.select("doc", "doc_id", "place", "seed", "first_doc", "first_place").repartition("doc").sortWithinPartitions("doc")
    pairs = linked(by_doc.mapInArrow(pairs_of, f"doc long, doc_id {kind}, place int, last int, seed long"))
    ends = ["doc", "doc_id", F.col("first_doc").alias("source"), F.col("first_doc_id").alias("source_id")]
    both = F.inline(F.array(F.struct("place", F.col("first_place").alias("there")), F.struct(F.col("last").alias("place"), F.col("first_last").alias("there"))))
    matches = shared.where("later").select(*ends, "place", F.col("first_place").alias("there")).unionByName(pairs.where("later").select(*ends, both))
    texts = keyed.select("doc", "text")

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "doc_id", "source", "source_id"]
        for rows in whole_documents(batches):
            doc, source, here, there = (rows.column(c).to_numpy() for c in ("doc", "source", "place", "there"))
            for at, own_places, other_places in chain_seeds(doc, source, here.astype(np.int64), there.astype(np.int64)):
                own = [rows.column(c).take(pa.array(at)) for c in names]
                yield pa.RecordBatch.from_arrays([*own, own_places, other_places], [*names, "here", "there"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                found, rows = words(data, offsets), []
                for i in range(first, last):
                    own = found.hashes[found.bounds[i - first] : found.bounds[i - first + 1]].view(np.int64)
                    for r in batch.column("regions")[i].as_py():
                        rows.append((batch.column("source")[i].as_py(), r["low"], r["high"], own[r["low"] * BLOCK : r["high"] * BLOCK]))
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(list(columns[3]), pa.list_(pa.int64()))], ["source", "low", "high", "words"])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "doc_id", "source_id", "first_word", "n_words", "similarity"]
        for batch in batches:
            chains = batch.column("chains")
            bounds, fields = chains.offsets.to_numpy(), {f.name: chains.values.field(f.name) for f in chains.type.value_type}
            source, low = (fields[c].to_numpy() for c in ("source", "low"))
            places = [(fields[c].offsets.to_numpy(), fields[c].values.to_numpy()) for c in ("here", "there", "words")]
            for first, last, data, offsets in text_chunks(batch.column("text")):
                found, rows = words(data, offsets), {}
                for i in range(first, last):
                    own = found.hashes[found.bounds[i - first] : found.bounds[i - first + 1]].view(np.int64)
                    for k in range(bounds[i], bounds[i + 1]):
                        here, there, other = (values[ends[k] : ends[k + 1]] for ends, values in places)
                        same, at = align_chain(own, other, here, there - low[k] * BLOCK)
                        for begin, end in alike_parts(same, least_words, alike):
                            start, n = int(at[begin]), int(at[end - 1] - at[begin]) + 1
                            # Parts beside the chain are left to their own seeds; chains side by side can lead to one passage.
                            if n >= least_words and start <= here[-1] and start + n > here[0]:
                                rows[i, source[k], start, n] = (batch.column("doc")[i].as_py(), fields["doc_id"][k].as_py(), fields["source_id"][k].as_py(), start, n, float(same[begin:end].mean()))
                types = [pa.int64(), *[batch.schema.field("chains").type.value_type.field("doc_id").type] * 2, pa.int64(), pa.int64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows.values()], t) for k, t in enumerate(types)], names)

    chains = matches.repartition("doc").sortWithinPartitions("doc").mapInArrow(chained, f"doc long, doc_id {kind}, source long, source_id {kind}, here array<long>, there array<long>")
    low = F.greatest(F.lit(0), F.floor(F.element_at("there", 1) / BLOCK) - 1)
    chains = saved(chains.withColumn("low", low).withColumn("high", F.floor(F.element_at("there", -1) / BLOCK) + 2), "chains")
    regions = chains.groupBy("source").agg(F.collect_set(F.struct("low", "high")).alias("regions"))
    sources = regions.join(texts.withColumnRenamed("doc", "source"), "source").dropDuplicates(["source"]).mapInArrow(cut, "source long, low long, high long, words array<long>")
    with_words = chains.join(saved(sources, "source-words"), ["source", "low", "high"])
    per_doc = with_words.groupBy("doc").agg(F.collect_list(F.struct("doc_id", "source", "source_id", "low", "here", "there", "words")).alias("chains"))
    shape = f"doc long, doc_id {kind}, source_id {kind}, first_word long, n_words long, similarity double"
    return per_doc.join(texts, "doc").dropDuplicates(["doc"]).select("doc", "chains", "text").mapInArrow(aligned, shape).drop("doc").distinct()


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages (doc_id, first_word, n_words) from the texts of ``docs``.

    Every word of a passage goes, with what follows it up to the next word. Documents of
    which no word is left go as well; those without a passage stay as they are.
    """
    spans = passages.where("doc_id is not null").groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_set(F.struct("first_word", "n_words")).alias("cut_spans"))
    schema = StructType([f if f.name != "text" else StructField("text", StringType()) for f in docs.schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = [], []
            for text, spans_of in zip(batch.column("text"), batch.column("cut_spans")):
                value = text.as_py()
                if spans_of.is_valid:
                    data = np.frombuffer(value.encode(), np.uint8)
                    starts = np.append(words(data, np.array([0, len(data)])).starts, len(data))
                    left = np.ones(len(data), bool)
                    for s in spans_of.as_py():
                        left[starts[s["first_word"]] : starts[min(s["first_word"] + s["n_words"], len(starts) - 1)]] = False
                    data = data[left]
                    value = data.tobytes().decode()
                    if not len(words(data, np.array([0, len(data)])).starts):
                        value = None
                keep.append(value is not None or not spans_of.is_valid)
                texts.append(value)
            columns = [pa.array(texts, pa.string()) if f.name == "text" else batch.column(f.name) for f in schema.fields]
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames()).filter(pa.array(keep))

    return docs.join(spans, F.col("doc_id") == F.col("cut_id"), "left").drop("cut_id").mapInArrow(run, schema)
