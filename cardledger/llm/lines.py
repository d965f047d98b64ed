"""Remove lines that repeat, exactly or nearly, an earlier line of the corpus.

Two lines match when their sets of five-word shingles have a Jaccard
similarity of at least three quarters.  A shorter line is one shingle.  Matches are found by an exact set-similarity join.
Shingles are hashed and sketches compared on whole Arrow columns; Spark groups, joins and stores the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.common import read_table, share_package, store
from cardledger.llm.textscan import SHINGLE_WORDS, chunks, mixed, utf8_column
from cardledger.llm.wordscan import Words, hash_filter, may_hold

#: Wanted lines are marked in so many words of 64 bits, whatever the corpus's size.
MARK_WORDS = 1 << 20
#: A shingle's hash has so many bits; the rest of 64 number the lines that are sorted together.
HASH_BITS = 52
#: Numbers of 64 bits in the sketch of a set.
SKETCH = ("s0", "s1", "s2", "s3")
#: So many rows, and the rest of the last shingle's, are compared at a time.
GROUPED_ROWS = 1 << 17

_BETWEEN = np.zeros(256, bool)
_BETWEEN[[9, 10, 11, 12, 13, 32]] = True


def split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each shingle of each line, and the number of shingles of each line."""
    counts = words.counts
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    begins = np.repeat(np.cumsum(counts) - counts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    length = np.repeat(np.minimum(counts, SHINGLE_WORDS), sizes)
    hashes = np.zeros(len(begins), np.uint64)
    for n, runs in enumerate(words.runs(SHINGLE_WORDS), 1):
        here = length == n
        hashes[here] = runs[begins[here]]
    return mixed(hashes) >> np.uint64(64 - HASH_BITS), sizes


def shingle_sets(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each line, one line after the other, and the size of each line's set."""
    hashes, sizes = _shingles(Words(data, starts, _BETWEEN))
    bounds, together = np.concatenate([[0], np.cumsum(sizes)]), 1 << (64 - HASH_BITS)
    sets, counts = [hashes[:0]], [sizes[:0]]
    for a in range(0, len(sizes), together):
        some = sizes[a:a + together]
        number = np.repeat(np.arange(len(some), dtype=np.uint64), some) << np.uint64(HASH_BITS)
        keys = np.sort(hashes[bounds[a]:bounds[a + len(some)]] | number)
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        sets.append(keys & np.uint64((1 << HASH_BITS) - 1))
        counts.append(np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(some)))
    return np.concatenate(sets), np.concatenate(counts)


def parity_sketches(shingles: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    """256 bits for each set, each bit telling whether an odd number of its shingles fall on it.

    Two sketches differ in at most as many bits as their sets have shingles
    that the other lacks, so they can rule out a pair but never lose one.
    """
    bits, part = np.uint64(1) << (shingles & np.uint64(63)), shingles >> np.uint64(6) & np.uint64(3)
    return [np.bitwise_xor.reduceat(np.where(part == i, bits, np.uint64(0)), begins) for i in range(len(SKETCH))]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values.view(np.int64)))


def line_sets(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` that are not blank, each with what tells its shingle set.

    ``id`` is a hash of the set, ``n`` its size and ``prefix`` its first
    shingles: alike sets have one of these in common.  Sets of one or two
    shingles have no prefix, since they are only like equal ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8_column(batch.column(1))
            for a, b in chunks(starts):
                part, bounds = data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]
                breaks = np.flatnonzero(part == 10) + 1
                per_text = np.diff(np.searchsorted(breaks, bounds, "right")) + 1
                begins = np.sort(np.concatenate([bounds[:-1], breaks]))
                text = np.repeat(np.arange(b - a), per_text)
                number = np.arange(len(begins)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
                shingles, sizes = shingle_sets(part, np.append(begins, len(part)))
                full = np.flatnonzero(sizes)
                if not len(full):
                    continue
                sizes = sizes[full]
                firsts = np.cumsum(sizes) - sizes
                heads = np.where(sizes > 2, sizes // 4 + 1, 0)
                in_prefix = np.arange(len(shingles)) - np.repeat(firsts, sizes) < np.repeat(heads, sizes)
                numbers = [np.add.reduceat(mixed(shingles), firsts), *parity_sketches(shingles, firsts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[full] + a)), pa.array(number[full], pa.int32()), pa.array(sizes, pa.int32()),
                     _lists(shingles[in_prefix], heads), *(pa.array(x.view(np.int64)) for x in numbers)],
                    names=["doc_id", "line", "n", "prefix", "id", *SKETCH])

    share_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.lower("text")).mapInArrow(
        run, f"doc_id {kind}, line int, n int, prefix array<long>, id long, " + ", ".join(f"{s} long" for s in SKETCH))


def _mark(key: Column) -> tuple[Column, Column]:
    """The word and the bit that mark a hash."""
    bit = F.shiftright(key, 20).bitwiseAND(F.lit(63)).cast("int")
    return key.bitwiseAND(F.lit(MARK_WORDS - 1)).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def _likely_in(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted`` (one column of hashes).

    No wanted row is lost, and none is shuffled.
    """
    word, bit = _mark(F.col(wanted.columns[0]))
    marks = wanted.groupBy(word).agg(F.bit_or(bit).alias("_marks"))
    word, bit = _mark(key)
    return rows.withColumn("_word", word).join(F.broadcast(marks), "_word").filter(F.col("_marks").bitwiseAND(bit) != 0).drop("_word", "_marks")


def _with_common(lines: DataFrame, common: np.ndarray) -> DataFrame:
    """The lines whose prefix has shingles that ``common`` may hold: those shingles as ``shared``, their places as ``at``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch["prefix"]
            sizes, shingles = prefix.value_lengths().to_numpy(), prefix.flatten().to_numpy().view(np.uint64)
            held = may_hold(common, shingles)
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(shingles)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            counts = np.bincount(row[held], minlength=len(sizes))
            full = np.flatnonzero(counts)
            rows = batch.drop_columns(["prefix"]).take(pa.array(full))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, _lists(shingles[held], counts[full]), _lists(at[held], counts[full])], names=[*rows.schema.names, "shared", "at"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema if f.name != "prefix")
    return lines.mapInArrow(run, f"{fields}, shared array<long>, at array<long>")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches that never part rows of equal ``shingle``, which must come sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        shingle = batch["shingle"].to_numpy()
        cut = int(np.searchsorted(shingle, shingle[-1]))
        if sum(b.num_rows for b in held) >= GROUPED_ROWS and (cut or held[-1]["shingle"][-1].as_py() != shingle[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks().to_batches()[0]
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _candidates(nearest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of an ``open`` line and an earlier one that share a shingle and may be alike, by sizes, places and sketches.

    Alike sets share one of their prefixes' shingles, and at the first that
    they share, enough others are still to come.  ``nearest`` gives each line
    only the earlier one with the most similar sketch, for each shingle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches):
            shingle, n, at, line, ids = (batch[c].to_numpy() for c in ("shingle", "n", "at", "line", "id"))
            sketch, wanted = [batch[s].to_numpy().view(np.uint64) for s in SKETCH], batch["open"].to_numpy(zero_copy_only=False)
            order = pc.rank(batch["doc_id"], null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64) << 32 | line
            best, least = np.full(len(n), -1), np.full(len(n), 64 * len(SKETCH) + 1)
            found, row, step = [], np.arange(len(n)), 0
            while len(row):  # a shingle's rows are sorted by size, so each meets only those of similar size
                step += 1
                row = row[row >= step]
                row = row[(shingle[row - step] == shingle[row]) & (4 * n[row - step] >= 3 * n[row])]
                after = order[row - step] < order[row]
                later, earlier = np.where(after, row, row - step), np.where(after, row - step, row)
                both = n[later] + n[earlier]
                likely = wanted[later] & (order[later] > order[earlier]) & (7 * np.minimum(n[later] - at[later], n[earlier] - at[earlier]) >= 3 * both)
                later, earlier, both = later[likely], earlier[likely], both[likely]
                apart = sum((np.bitwise_count(s[later] ^ s[earlier]).astype(np.int64) for s in sketch), np.zeros(len(later), np.int64))
                near = 7 * apart <= both
                later, earlier, apart = later[near], earlier[near], apart[near]
                if not nearest:
                    found.append(np.stack([ids[earlier], ids[later]]))
                    continue
                for side in (later > earlier, later < earlier):  # a line is once at most on either side
                    closer = side & (apart < least[later])
                    best[later[closer]], least[later[closer]] = earlier[closer], apart[closer]
            if nearest:
                later = np.flatnonzero(best >= 0)
                found = [np.stack([ids[best[later]], ids[later]])]
            earlier, later = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(earlier), pa.array(later)], names=["earlier", "later"])

    return run


def _lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` that are not blank: ``doc_id, line, words``."""
    return docs.select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("line", "words")).filter(F.col("words").rlike(r"\S"))


def _full_sets(lines: DataFrame) -> DataFrame:
    """The whole shingle set of each line: ``id, set`` from ``id, words``, as far as the words have that ``id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            shingles, sizes = shingle_sets(*utf8_column(batch.column(1)))
            same = np.add.reduceat(mixed(shingles), np.cumsum(sizes) - sizes).view(np.int64) == batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(shingles, sizes)], names=["id", "set"]).filter(pa.array(same))

    return lines.select("id", F.lower("words")).mapInArrow(run, "id long, set array<long>")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` (``doc_id, text``) that match an earlier line: ``doc_id, line`` (from 0).

    Earlier means a smaller ``doc_id``, or a smaller place in the same
    document.  Every line is judged on the input, whether or not the earlier
    one stays.  Blank lines never match.

    Alike sets share one of their first shingles.  For each of these, a line
    is first compared with the earlier line whose sketch is nearest.  Only
    lines that match none of those are compared with others, so a large group
    of similar lines does not form all its pairs.
    """
    docs = docs.filter("text is not null")
    lines = store(line_sets(docs), "lines")
    # Half an id tells two lines of one shingle apart, and takes less room in the largest shuffle.
    places = lines.select(F.shiftright("id", 32).cast("int").alias("half"), F.explode("prefix").alias("shingle"))
    common = store(places.groupBy("shingle").agg(F.min("half").alias("low"), F.max("half").alias("high")).filter("low < high").select("shingle"), "common-shingles")
    first = F.min(F.struct("doc_id", "line", "n", *SKETCH, "shared", "at")).alias("first")
    sets = store(_with_common(lines, hash_filter(common, "shingle")).groupBy("id").agg(first).select("id", "first.*"), "shared-shingles")

    def candidates(sets: DataFrame, nearest: bool) -> DataFrame:
        rows = sets.select("id", "doc_id", "line", "n", *SKETCH, "open", F.inline(F.arrays_zip(F.col("shared").alias("shingle"), "at")))
        if not nearest:
            rows = _likely_in(rows, F.col("shingle"), sets.filter("open").select(F.explode("shared").alias("shingle")))
        grouped = rows.repartition("shingle").sortWithinPartitions("shingle", "n")
        return store(grouped.mapInArrow(_candidates(nearest), "earlier long, later long").distinct(), "candidate-pairs")

    def alike(pairs: DataFrame) -> DataFrame:
        """The later sets of those pairs that are alike."""
        wanted = pairs.select(F.explode(F.array("earlier", "later")).alias("id")).distinct().join(sets, "id")
        wanted = store(wanted.select("id", "doc_id", "line", F.xxhash64("doc_id", "line").alias("place")), "candidate-lines")
        found = _likely_in(_lines(docs), F.xxhash64("doc_id", "line"), wanted.select("place")).join(wanted.drop("place"), ["doc_id", "line"])
        full = store(_full_sets(found), "candidate-sets")
        for name in ("earlier", "later"):
            pairs = pairs.join(full.select(F.col("id").alias(name), F.col("set").alias(f"set_{name}")), name)
        both = F.size(F.array_intersect("set_earlier", "set_later"))
        return store(pairs.filter(4 * both >= 3 * (F.size("set_earlier") + F.size("set_later") - both)).select(F.col("later").alias("id")).distinct(), "alike-lines")

    met = candidates(sets.withColumn("open", F.lit(True)), nearest=True)
    settled = alike(met)
    # A line that met no candidate has none.
    left = met.select(F.col("later").alias("id")).distinct().join(settled, "id", "left_anti").withColumn("_left", F.lit(True))
    others = candidates(sets.join(left, "id", "left").withColumn("open", F.col("_left").isNotNull()), nearest=False)
    repeats = settled.union(alike(others)).withColumn("repeats", F.lit(True))

    firsts = lines.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies"))
    judged = firsts.join(repeats, "id", "left").filter("copies > 1 or repeats").select("id", "first", "repeats")
    return lines.select("doc_id", "line", "id").join(judged, "id").filter(
        (F.struct("doc_id", "line") != F.col("first")) | F.col("repeats").isNotNull()).select("doc_id", "line")


def remove_repeated_lines(docs: DataFrame, counted: bool = False) -> DataFrame:
    """``docs`` with lines that match earlier ones taken out of ``text``.

    Null texts stay null, and a document may end up empty but is never
    dropped.  Rows that repeat a ``doc_id`` lose the lines that any of them
    loses.  ``counted`` adds ``n_lines`` and ``n_removed``.
    """
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    lines, texts = split_lines(F.col("text")), docs.join(gone.hint("merge"), "doc_id", "left")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("_gone", i)), "\n")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text")
    counts = [F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed")]
    return texts.select(*[text if c == "text" else F.col(c) for c in docs.columns], *(counts if counted else []))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the table without the lines that repeat earlier ones."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"), counted=True)
