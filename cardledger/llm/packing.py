"""Pack tokenized documents into training sequences of a fixed length by best fit."""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.common import read_table, store
from cardledger.llm.textscan import chunks, utf8_column

#: The split pattern that belongs to the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 2
OPEN_BINS = 1 << 16
#: About as many pieces, at most, are packed by one task: fewer than ``OPEN_BINS``, so that no bin closes while shorter pieces are still to come.
PIECES_PER_TASK = 50_000


@lru_cache(maxsize=2)
def encoder(folder: str, name: str):
    """A function from text to token ids.

    The rank file holds the vocabulary of the JSON file; it is several times
    as fast.  Texts that spell out a special token go through the JSON file,
    and so do those with more white space in a row than the fast way can split.
    """
    import tiktoken
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
    special = [t.content for t in whole.get_added_tokens_decoder().values()]
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    fast = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if any(t in text for t in special):
            return np.array(whole.encode(text, add_special_tokens=False).ids, "<u4")
        try:
            return fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)
        except ValueError:
            return np.array(whole.encode(text, add_special_tokens=False).ids, "<u4")

    return encode


def cut_points(tokens: int, most: int) -> list[int]:
    """Bounds of the pieces of a document: whole ones of ``most`` tokens, after a first one with the rest."""
    first = tokens % most or most
    return [0, *range(first, tokens + 1, most)]


def tokenize(docs: DataFrame, tokenizer_dir: str, name: str = "byte_bpe_50k", most: int = SEQUENCE_TOKENS,
             separator: int = SEPARATOR_ID, with_ids: bool = True) -> DataFrame:
    """The token ids of every document, ended by ``separator`` and cut into pieces that fit a sequence.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, unless
    ``with_ids`` is false, ``ids`` (little-endian unsigned 32-bit numbers).  A
    null or empty text is the separator alone.  Repeated documents give
    repeated rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir, name)
        for batch in batches:
            _, sizes = utf8_column(batch.column(1))
            for a, b in chunks(sizes, 8 << 20):
                rows: list[tuple] = []
                part = batch.slice(a, b - a)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(separator)).astype("<u4")
                    cuts = cut_points(len(ids), most)
                    for i, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        piece = ids[x:y].tobytes()
                        rows.append((doc, i, x, y - x, zlib.crc32(piece), piece))
                columns = list(zip(*rows, strict=True))[:len(schema)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]
    schema = pa.schema(fields if with_ids else fields[:-1])
    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ddl)


class OpenBins:
    """A fixed number of open bins, found by their free space through a bitset.

    Bit ``f`` of ``levels`` is set while a bin with ``f`` free places is open.
    The best fit for a piece is the lowest set bit at or above its length.
    When one bin too many is open, the fullest closes.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.levels, self.open, self.made = 0, 0, 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        found = self.bins[free].pop()
        if not self.bins[free]:
            self.levels &= ~(1 << free)
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the place in it for a piece of ``length``."""
        fitting = self.levels >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(free)
        else:
            free, chosen = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            if self.open == self.most:
                self._take((self.levels & -self.levels).bit_length() - 1)
            self.bins[left].append(chosen)
            self.levels |= 1 << left
            self.open += 1
        return chosen, self.capacity - free


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS,
         pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Place rows with a ``length`` of 1 to ``capacity`` into sequences by best fit.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow each
    other without gaps from 0.  Spark deals the rows to tasks and sorts them,
    longest first; each task then packs its rows one at a time as they come, so
    its memory holds the open bins and one batch.  ``pieces`` is read twice
    (for its size, then to pack), so pass a stored table.
    """
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))
    spread = pieces.repartition(tasks, F.xxhash64(*[c for c, t in pieces.dtypes if t != "binary"]))
    ordered = spread.sortWithinPartitions(F.desc("length"), *[c for c in ("doc_id", "piece") if c in pieces.columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, task = OpenBins(capacity, open_bins), None
        for batch in batches:
            if batch.num_rows:
                task = batch.column(batch.num_columns - 1)[0].as_py()
                placed = np.array([bins.place(n) for n in batch.column(at).to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(placed[:, 0] + (task << 40)), pa.array(placed[:, 1])],
                    names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    at = pieces.columns.index("length")
    numbered = ordered.withColumn("_task", F.spark_partition_id().cast("long"))
    out = numbered.drop("_task").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(run, out)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenize documents and pack them into sequences of 1024 tokens.

    Returns one row per piece with its place.  ``tokenizer_dir`` defaults to
    the environment variable ``TOKENIZER_DIR``.  An empty table gives no rows.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(store(tokenize(docs, folder, with_ids=with_ids), "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document of the table in the training sequences, with a checksum of its ids."""
    return pack_documents(read_table(spark, folder, "documents"), with_ids=False)
