"""Find near-duplicate documents with compressed MinHash registers, confirmed on whole shingle sets.

Documents count as near copies when their sets of five-word shingles have a
Jaccard similarity of at least three quarters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.common import connected_components, read_table, share_package, sorted_runs, store
from cardledger.llm.textscan import chunks, mixed, shingle_hashes, utf8_column

#: Similarity as a fraction, so that the limit is met exactly.
LEAST_SHARED, OF_ALL = 75, 100
REGISTERS, BAND_REGISTERS = 128, 4
#: A register keeps the leading-zero count of its least hash and so many bits after it.
MANTISSA_BITS = 10
#: Pairs go on to the exact test from an estimate this far below the limit: over four standard errors.
ESTIMATE_SLACK = 0.16
#: Documents of one block, where the members of a neighbourhood are compared in blocks.
BLOCK_DOCUMENTS = 2_000

_KEYS = mixed(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
_FLIPS, _FACTORS = _KEYS[:REGISTERS], _KEYS[REGISTERS:] | np.uint64(1)


def distinct_shingles(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one after the other, and where each begins."""
    hashes, counts = shingle_hashes(data, starts)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
    return np.concatenate(sets) if sets else hashes, np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def registers_of(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """HyperMinHash registers, one row per set; ``begins`` has the first hash of each non-empty set.

    Every register sees every shingle under a hash function of its own, so
    that short texts fill all registers.  The least hash is kept as the
    exponent and the first bits of its floating-point form, which are its
    leading-zero count and the bits that follow.
    """
    out = np.empty((len(begins), REGISTERS), np.uint16)
    for i in range(REGISTERS):
        least = np.minimum.reduceat((hashes ^ _FLIPS[i]) * _FACTORS[i], begins)
        bits = np.maximum(least, np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
        out[:, i] = bits - np.uint64(1023 << MANTISSA_BITS)
    return out


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit digest of the shingle set and its registers (null when empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8_column(batch.column(1))
            for a, b in chunks(starts):
                hashes, begins = distinct_shingles(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                sizes = np.diff(begins)
                filled = np.flatnonzero(sizes)
                digests = [np.zeros(b - a, np.uint64) for _ in range(2)]
                registers: list[bytes | None] = [None] * (b - a)
                if len(filled):
                    for digest, factor in zip(digests, _FACTORS[:2], strict=True):
                        digest[filled] = np.add.reduceat(mixed(hashes * factor), begins[:-1][filled])
                    for i, row in zip(filled, registers_of(hashes, begins[:-1][filled]), strict=True):
                        registers[i] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests), pa.array(registers, pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "registers"])

    share_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, registers binary")


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from two arrays of registers, less the matches expected by chance.

    Two unequal minima fall into one cell with a probability that follows from
    the sets' sizes and the number of bits kept.
    """
    equal = (a == b).mean(1)
    chance = 0.72 * size_a * size_b / (size_a + size_b) ** 2.0 / (1 << MANTISSA_BITS)
    return np.clip((equal - chance) / (1 - chance), 0, 1)


def _pairs_where(pairs: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The ``a, b`` of those pairs for which ``keep`` holds, a batch at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.select(["a", "b"]).filter(pa.array(keep(batch)))

    return pairs.mapInArrow(run, "a long, b long")


def _likely(batch: pa.RecordBatch) -> np.ndarray:
    a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
    likeness = estimated_similarity(a, b, batch["size_a"].to_numpy(), batch["size_b"].to_numpy())
    return likeness >= LEAST_SHARED / OF_ALL - ESTIMATE_SLACK


def _alike(batch: pa.RecordBatch) -> np.ndarray:
    out = np.zeros(batch.num_rows, bool)
    sides = [utf8_column(batch[c]) for c in ("text_a", "text_b")]
    for first, last in chunks(sides[0][1] + sides[1][1]):
        (a, in_a), (b, in_b) = (distinct_shingles(data[s[first]:s[last]], s[first:last + 1] - s[first]) for data, s in sides)
        for i in range(last - first):
            x, y = a[in_a[i]:in_a[i + 1]], b[in_b[i]:in_b[i + 1]]
            shared = np.isin(x, y, assume_unique=True).sum() if len(x) and len(y) else 0
            out[first + i] = shared and OF_ALL * shared >= LEAST_SHARED * (len(x) + len(y) - shared)
    return out


def _with_both(pairs: DataFrame, table: DataFrame, values: dict[str, str]) -> DataFrame:
    """``pairs`` with columns of ``table`` for either side, named with ``_a`` and ``_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("doc_id").alias(side), *[F.col(v).alias(f"{n}_{side}") for n, v in values.items()]), side)
    return pairs


def _joining_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In each run of documents, links between strays and others that join two parts.

    Each stray's set is compared with all others in one pass over the run's
    shingles.  A link between parts that are joined already is left out.
    """
    for table in sorted_runs(batches):
        rows = table.combine_chunks().to_batches()[0]
        ids, strays = rows["doc_id"].to_pylist(), np.flatnonzero(rows["stray"].to_numpy(zero_copy_only=False))
        parts = rows["part"].to_numpy().copy()
        hashes, begins = distinct_shingles(*utf8_column(rows["text"]))
        _, numbers = np.unique(hashes, return_inverse=True)
        sizes, links = np.diff(begins), []
        marked = np.zeros(len(numbers) + 1, bool)
        for x in strays:
            own = numbers[begins[x]:begins[x + 1]]
            marked[own] = True
            shared = np.add.reduceat(marked[numbers], begins[:-1], dtype=np.int64)
            marked[own] = False
            for y in np.flatnonzero(OF_ALL * shared >= LEAST_SHARED * (sizes + sizes[x] - shared)):
                if parts[x] != parts[y]:
                    links.append((ids[x], ids[y]))
                    parts[parts == parts[y]] = parts[x]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], names=["a", "b"])


def _links_across(members: DataFrame, parts: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between documents of one bucket that ``parts`` (``doc_id, part``) holds apart.

    Parts that meet in buckets form a neighbourhood.  All of its documents
    outside the largest part, the strays, are compared with all of its
    documents, in blocks of a fixed size, and only links that join parts are
    returned.
    """
    placed = members.join(parts, "doc_id", "left").select("band", "doc_id", F.coalesce("part", "doc_id").alias("part"))
    lowest = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high").select("band", "low")
    apart = store(placed.join(lowest, "band").select("doc_id", "part", "low").distinct(), "unsettled")
    near = connected_components(apart.filter("low < part").select("low", "part").distinct())
    there = store(apart.select("doc_id", "part").distinct().join(near.select(F.col("id").alias("part"), F.col("component").alias("area")), "part"), "areas")
    by_part = there.groupBy("area", "part").agg(F.count("*").alias("n"))
    areas = by_part.groupBy("area").agg(F.max(F.struct("n", "part")).alias("home"), F.sum("n").alias("n"))
    blocks, stray_blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS), F.ceil((F.col("n") - F.col("home.n")) / BLOCK_DOCUMENTS)
    turn = F.xxhash64("doc_id")
    dealt = there.join(areas, "area").select(
        "area", "doc_id", "part", (F.col("part") != F.col("home.part")).alias("stray"), F.pmod(turn, blocks).alias("block"),
        F.pmod(turn, stray_blocks).alias("stray_block"), blocks.alias("blocks"), stray_blocks.alias("stray_blocks"))
    as_target = dealt.select("area", "doc_id", "part", F.lit(False).alias("stray"), "block", F.explode(F.sequence(F.lit(0), F.col("stray_blocks") - 1)).alias("stray_block"))
    as_stray = dealt.filter("stray").select("area", "doc_id", "part", "stray", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "stray_block")
    tasks = as_target.union(as_stray).groupBy("area", "block", "stray_block", "doc_id", "part").agg(F.max("stray").alias("stray"))
    rows = tasks.select(F.xxhash64("area", "block", "stray_block").alias("task"), "doc_id", "part", "stray").join(texts, "doc_id")
    sorted_rows = rows.select("task", "doc_id", "part", "stray", "text").repartition("task").sortWithinPartitions("task", "doc_id")
    return store(sorted_rows.mapInArrow(_joining_links, "a long, b long"), "links")


def band_keys(registers: Column) -> Column:
    """One key per band of consecutive registers."""
    width = 2 * BAND_REGISTERS
    return F.array(*[F.xxhash64(F.lit(i), F.substring(registers, i * width + 1, width)) for i in range(REGISTERS // BAND_REGISTERS)])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of near copies of every document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` that links reach; that document
    is ``kept``.  Texts without words, and nulls, stand alone.  A repeated
    ``doc_id`` gives repeated rows.

    Documents with equal shingle sets form one class, so copies are never
    paired.  In each band's bucket every class is first tried against the
    smallest id only.  What those links leave apart in one bucket is then
    compared as whole sets, block by block, so no link is lost and no table of
    all pairs of a large group arises.
    """
    signed = store(signatures(docs), "signatures")
    classes = store(signed.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id")), "classes")
    sets = store(signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
                 .select("doc_id", "n_shingles", "registers"), "sets")
    bands = sets.select("doc_id", F.explode(band_keys(F.col("registers"))).alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    members = store(bands.join(shared.drop("n"), "band"), "bucket-members")

    wanted = members.select("doc_id").distinct()
    texts = store(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(wanted.hint("merge"), "doc_id")
                  .dropDuplicates(["doc_id"]), "shared-texts")

    tried = members.filter("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    likely = _pairs_where(_with_both(tried, sets, {"registers": "registers", "size": "n_shingles"}), _likely)
    links = store(_pairs_where(_with_both(store(likely, "likely-pairs"), texts, {"text": "text"}), _alike), "links")
    parts = connected_components(links).select(F.col("id").alias("doc_id"), F.col("component").alias("part"))
    links = links.union(_links_across(members, parts, texts))

    groups = connected_components(links).select(F.col("id").alias("class_id"), "component")
    of_class = classes.join(groups, "class_id", "left").select("set_a", "set_b", F.coalesce("component", "class_id").alias("component"))
    found = signed.drop("registers").join(of_class, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
