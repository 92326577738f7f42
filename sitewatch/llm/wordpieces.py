"""BPE encoding and decoding through a table of distinct words.

Texts are split into words in parallel, each distinct word is encoded once, and its ids
return to every place where the word stands. For that, documents are taken in blocks: a
block lists its different words, and each document keeps the numbers of its words in that
list, so that words, not texts, go through the shuffle. Decoding joins ids with the pieces
of the vocabulary.

The tokenizer is a file of the tokenizers library whose pre-tokenizer first splits words
by a pattern, keeping nothing between them, and then works within each word.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sitewatch.llm.bytetext import lists
from sitewatch.session import new_run_dir

#: A block of documents ends with so many characters or different words, whichever comes first.
BLOCK_CHARACTERS, BLOCK_WORDS = 32 << 20, 500_000
#: Characters below this one are composed already, and so are their small letters, which lie below it too.
PLAIN = 0x180


class _Numbers(dict):
    """Numbers the words of a block in the order in which they are first seen."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class WordSplitter:
    """Splits texts into the words that the tokenizer encodes one by one."""

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        config = json.loads(tokenizer)
        steps = config["pre_tokenizer"]["pretokenizers"]
        special = config["added_tokens"]
        if steps[0]["type"] != "Split" or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in special):
            raise ValueError("the tokenizer must split words by a pattern and take its special tokens literally")
        first = Tokenizer.from_str(json.dumps(config | {"pre_tokenizer": steps[0]}))
        self.normalizer, self.splitter = first.normalizer, first.pre_tokenizer
        names = sorted((re.escape(t["content"]) for t in special), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(names)})") if names else None
        # The same pattern for plain texts, with the classes of characters written out.
        members = {k: "".join(re.escape(chr(c)) for c in range(PLAIN) if unicodedata.category(chr(c))[0] == k) for k in "LN"}
        pattern = steps[0]["pattern"]["Regex"].replace(r"\p{L}", members["L"]).replace(r"\p{N}", members["N"])
        self.find_plain = re.compile(pattern.replace(r"\s", "\t-\r \x85\xa0")).findall
        self.is_plain = re.compile(f"[\0-{chr(PLAIN - 1)}]*").fullmatch

    def words(self, text: str) -> list[str]:
        """Words in order; a special token is a word of its own."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._ordinary(part))]
        return self._ordinary(text)

    def _ordinary(self, text: str) -> list[str]:
        if text.isascii() or self.is_plain(text):
            return self.find_plain(text.lower())
        return [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]


def word_encoder(tokenizer: str):
    """The tokenizer for single words that are split and normalised already."""
    from tokenizers import Tokenizer

    config = json.loads(tokenizer)
    rest = {"type": "Sequence", "pretokenizers": config["pre_tokenizer"]["pretokenizers"][1:]}
    return Tokenizer.from_str(json.dumps(config | {"normalizer": None, "pre_tokenizer": rest, "truncation": None, "padding": None}))


def split_words(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Documents with ``block`` and ``places``, the numbers of their words in the block's list of ``words``.

    The list stands in a row of its own that has no places.
    """
    rest = [f for f in docs.schema.fields if f.name != "text"]
    added = [StructField("places", ArrayType(IntegerType())), StructField("words", ArrayType(StringType()))]
    schema = StructType([StructField(f"c{i}", f.dataType) for i, f in enumerate(rest)] + added).add("block", "long")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, block, numbers, size = WordSplitter(shared.value), TaskContext.get().partitionId() << 32, _Numbers(), 0

        def rows(columns: list, places: pa.Array, words: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*columns, places, words, pa.array([block] * len(places), pa.int64())], schema.fieldNames())

        def listed() -> pa.RecordBatch:
            return rows([pa.nulls(1, t) for t in types], pa.nulls(1, pa.list_(pa.int32())), pa.array([list(numbers)], pa.list_(pa.string())))

        types: list[pa.DataType] = []
        for whole in batches:
            types = [whole.schema.field(f.name).type for f in rest]
            for start in range(0, whole.num_rows, 256):
                batch, flat, counts = whole.slice(start, 256), [], []
                for value in batch.column("text"):
                    text = value.as_py() or ""
                    size += len(text)
                    places = [numbers[w] for w in splitter.words(text)]
                    flat.append(np.array(places, np.int32))
                    counts.append(len(places))
                yield rows([batch.column(f.name) for f in rest], lists(np.concatenate(flat), np.array(counts), pa.int32()), pa.nulls(len(counts), pa.list_(pa.string())))
                if size >= BLOCK_CHARACTERS or len(numbers) >= BLOCK_WORDS:
                    yield listed()
                    block, numbers, size = block + 1, _Numbers(), 0
        if numbers:
            yield listed()

    return docs.select(*[f.name for f in rest], "text").mapInArrow(run, schema)


def encode_distinct(words: DataFrame, tokenizer: str) -> DataFrame:
    """Ids of the words (word, block, place), each distinct word being encoded once.

    Returned are packed rows: block, places, sizes (ids of each place) and ids.
    """
    shared = words.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last, last_ids = word_encoder(shared.value), None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            coded = batch.column("word").dictionary_encode()
            distinct, at = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            # A word whose rows go on in the next batch is not encoded again.
            ids = [last_ids if w == last else encoder.encode(w, add_special_tokens=False).ids for w in distinct]
            last, last_ids = distinct[-1], ids[-1]
            sizes = np.array([len(x) for x in ids], np.int32)
            flat, begins = np.array([i for x in ids for i in x], np.int32), np.cumsum(sizes) - sizes
            block, place = (batch.column(c).to_numpy() for c in ("block", "place"))
            order = np.argsort(block, kind="stable")
            blocks, counts = np.unique(block[order], return_counts=True)
            n = sizes[at[order]]
            spread = np.repeat(begins[at[order]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            of_block = np.add.reduceat(n, np.cumsum(counts) - counts)
            yield pa.record_batch([pa.array(blocks), lists(place[order], counts, pa.int32()), lists(n, counts, pa.int32()), lists(flat[spread], of_block, pa.int32())], ["block", "places", "sizes", "ids"])

    return words.mapInArrow(run, "block long, places array<int>, sizes array<int>, ids array<int>")


def encode_words(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace text by ids, as the tokenizer gives them without adding special tokens; also n_tokens and ids_sha256.

    The digest is of the ids as little-endian 32-bit integers. Null and empty texts have no
    ids. Special tokens that stand in a text get their ids. Repeated rows and other columns
    stay; columns of the three names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("ids", "n_tokens", "ids_sha256")
    rest = [f for f in docs.schema.fields if f.name != "text"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written in buckets of blocks, so that the documents stay where they are when the ids come back to them.
    name = f"word_blocks_{uuid.uuid4().hex}"
    path = f"{new_run_dir(spark, 'word-blocks')}/table"
    split_words(docs, tokenizer).write.bucketBy(parts, "block").option("compression", "zstd").option("path", path).saveAsTable(name)
    blocks = spark.table(name)
    # Only the name goes; the files stay with the other intermediate tables.
    spark.sql(f"DROP TABLE {name}")
    listed = blocks.where("words is not null").select("block", F.posexplode("words").alias("place", "word"))
    encoded = encode_distinct(listed.repartition("word").sortWithinPartitions("word"), tokenizer)
    schema = StructType([*rest, StructField("ids", ArrayType(IntegerType()))]).add("n_tokens", "long").add("ids_sha256", "string")

    def placed(held: pa.Table, coded: pa.Table) -> pa.Table:
        """Ids of the documents of one block, from those of its words."""
        held = held.combine_chunks()
        place, sizes, ids = (coded.column(c).combine_chunks().flatten().to_numpy() for c in ("places", "sizes", "ids"))
        begins, lengths = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        begins[place], lengths[place] = np.cumsum(sizes) - sizes, sizes
        flat, counts, digests = [], [], []
        for places in held.column("places"):
            at = places.values.to_numpy()
            n = lengths[at]
            own = ids[np.repeat(begins[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            flat.append(own)
            counts.append(len(own))
            digests.append(hashlib.sha256(own.astype("<u4").tobytes()).hexdigest())
        columns = [held.column(f"c{i}") for i in range(len(rest))]
        every = lists(np.concatenate([np.zeros(0, np.int32), *flat]), np.array(counts, np.int64), pa.int32())
        return pa.table([*columns, every, pa.array(counts, pa.int64()), pa.array(digests, pa.string())], schema.fieldNames())

    held = blocks.where("places is not null").drop("words")
    return held.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(placed, schema)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ids by the text that the tokenizer decodes them to, special tokens included.

    Ids are joined with their pieces; ids without a piece are left out. Null ids count as
    none and give an empty text. Repeated rows and other columns stay.
    """
    from tokenizers import Tokenizer

    if json.loads(tokenizer)["decoder"] is not None:
        raise ValueError("the tokenizer must decode by joining pieces with spaces")
    spark = encoded.sparkSession
    pieces = spark.createDataFrame([(i, p) for p, i in Tokenizer.from_str(tokenizer).get_vocab().items()], "id int, piece string")
    rest = [f for f in encoded.schema.fields if f.name not in ("ids", "text")]
    # Each row's distinct ids are joined; its other columns and all ids travel with the first of them.
    whole = F.struct("ids", *[F.col(f.name).alias(f"c{i}") for i, f in enumerate(rest)]).alias("of")
    spread = encoded.select(whole, F.posexplode_outer(F.array_distinct("ids")).alias("place", "id"))
    first = F.when(F.coalesce("place", F.lit(0)) == 0, F.col("of")).alias("of")
    joined = spread.select(first, "id").join(F.broadcast(pieces), "id", "left").select("of", "id", "piece")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            parts = [*held, *([] if batch is None else [batch])]
            if not sum(p.num_rows for p in parts):
                continue
            table = pa.Table.from_batches(parts).combine_chunks()
            starts = np.flatnonzero(table.column("of").is_valid().to_numpy())
            # The last row may go on in the next batch.
            end = table.num_rows if batch is None else int(starts[-1])
            held = table.slice(end).to_batches()
            starts = np.append(starts[starts < end], end)
            own = table.column("of").take(pa.array(starts[:-1])).combine_chunks()
            # An id has the same piece in all rows, so that one of its places will do.
            ids, every = table.column("id").fill_null(0).to_numpy(), own.field("ids").fill_null([])
            flat = every.flatten().to_numpy()
            at = np.full(max(ids.max(initial=0), flat.max(initial=0)) + 1, -1)
            at[ids] = np.arange(len(ids))
            pieces_of = table.column("piece").combine_chunks().take(pa.array(at[flat]))
            full = np.append(0, np.cumsum(pieces_of.is_valid().to_numpy(zero_copy_only=False)))
            ends = full[np.append(0, np.cumsum(every.value_lengths().to_numpy()))]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces_of.drop_null()), " ")
            yield pa.RecordBatch.from_arrays([*[own.field(f"c{i}") for i in range(len(rest))], texts], schema.fieldNames())

    schema = StructType([*rest, StructField("text", StringType())])
    return joined.mapInArrow(run, schema)
