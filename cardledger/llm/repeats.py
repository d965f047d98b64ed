"""Remove long passages that an earlier document has, byte for byte.

A byte goes when it lies in a string of ``LEAST_BYTES`` bytes that also starts
in a document with a smaller id.  Sorting the suffixes of all documents would
find these strings but move many times the corpus.  Instead, each string is
represented by an anchor, the least hashed piece inside it.  Equal strings
have equal anchors, so strings are compared only where their anchors occur in
several documents, which leaves out most of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.common import read_table, share_package, store
from cardledger.llm.textscan import byte_sums, chunks, mixed, utf8_column

LEAST_BYTES = 50
#: Length of the hashed pieces: longer ones are shared less by chance, shorter ones give fewer anchors.
PIECE_BYTES = 24
#: Text whose strings are compared by one task, on average.
BYTES_PER_TASK = 8 << 20
CHUNK = 1 << 20
_PLACE_BITS = np.uint64(28)


def anchored_strings(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with a common anchor.

    Returns the anchor's hash, where the first string starts, the number of
    strings, and the text of each run.
    """
    if len(data) < LEAST_BYTES:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    sums, factors = byte_sums(data)
    pieces = mixed((sums[PIECE_BYTES:] - sums[:-PIECE_BYTES]) * factors[:len(sums) - PIECE_BYTES])
    least = (pieces >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(pieces), dtype=np.uint64)
    width, window = 1, LEAST_BYTES - PIECE_BYTES + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    anchor = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:len(anchor)]
    inside = np.arange(len(anchor)) + LEAST_BYTES <= starts[1:][text]
    first = np.ones(len(anchor), bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first &= inside
    begins = np.flatnonzero(first)
    number = np.cumsum(first)[inside] - 1
    return pieces[anchor[begins]], begins, np.bincount(number, minlength=len(begins)), text[begins]


def _by_task(task: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[tuple[int, dict[str, bytes]]]:
    order = np.argsort(task, kind="stable")
    cuts = np.flatnonzero(np.diff(task[order], prepend=-1, append=-1)) if len(task) else []
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield int(task[order[a]]), {name: values[order[a:b]].tobytes() for name, values in columns.items()}


def _batches(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=schema)


def _texts(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, bytes and starts of a block's documents."""
    docs = docs.combine_chunks()
    text = docs["text"].combine_chunks() if docs.num_rows else pa.array([], pa.string())
    return docs["doc_id"].to_numpy(), *utf8_column(text)


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """The numbers that the rows of a binary column hold, one after the other."""
    return np.frombuffer(b"".join(x or b"" for x in table[name].to_pylist()), kind)


def _blocks(docs: DataFrame, tasks: int) -> DataFrame:
    """Documents with the block that they are handled in; ``tasks`` is a prime, so that no pattern in the ids piles up."""
    return docs.withColumn("block", F.pmod("doc_id", F.lit(tasks)).cast("int"))


def shared_anchors(docs: DataFrame, tasks: int) -> DataFrame:
    """Hashes of the anchors that documents share with others: ``block, anchors``, in several rows per block."""
    sent = pa.schema([("task", pa.int32()), ("anchors", pa.binary()), ("docs", pa.binary())])
    back = pa.schema([("block", pa.int32()), ("anchors", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, (data, starts) = batch.column(0).to_numpy(), utf8_column(batch.column(1))
            for a, b in chunks(starts, CHUNK):
                anchors, _, _, text = anchored_strings(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                task = (anchors % np.uint64(tasks)).astype(np.int64)
                yield from _batches([{"task": t, **c} for t, c in _by_task(task, {"anchors": anchors, "docs": ids[a:b][text]})], sent).to_batches()

    def meet(table: pa.Table) -> pa.Table:
        anchors = np.frombuffer(b"".join(table["anchors"].to_pylist()), np.uint64)
        docs = np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64)
        order = np.argsort(anchors, kind="stable")
        anchors, docs = anchors[order], docs[order]
        begins = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
        several = np.minimum.reduceat(docs, begins) != np.maximum.reduceat(docs, begins)
        shared = np.repeat(several, np.diff(begins, append=len(anchors)))
        return _batches([{"block": t, **c} for t, c in _by_task(docs[shared] % tasks, {"anchors": anchors[shared]})], back)

    return docs.mapInArrow(send, "task int, anchors binary, docs binary").groupBy("task").applyInArrow(meet, "block int, anchors binary")


def earlier_strings(docs: DataFrame, anchors: DataFrame, tasks: int) -> DataFrame:
    """Runs of strings that start in an earlier document, too: ``block, docs, at, n``, in several rows per block.

    Only strings with one of their block's shared ``anchors`` are looked at.
    Each run has its document, the place of its first string, and the number
    of strings.  Of equal runs in one block only the earliest document's is sent on; the
    others are known to repeat it, so a very common passage costs little.
    """
    names = ["docs", "at", "n", "text", "known_docs", "known_at", "known_n"]
    sent = pa.schema([("task", pa.int32()), *[(n, pa.binary()) for n in names]])
    back = pa.schema([("block", pa.int32()), *[(n, pa.binary()) for n in names[:3]]])

    def send(docs: pa.Table, shared: pa.Table) -> pa.Table:
        ids, data, starts = _texts(docs)
        wanted, rows = np.unique(_joined(shared, "anchors", np.uint64)), []
        if len(wanted):
            for a, b in chunks(starts, CHUNK):
                part, own = data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]
                anchors, at, n, text = anchored_strings(part, own)
                found = np.isin(anchors, wanted)
                anchors, at, n, text = (x[found] for x in (anchors, at, n, text))
                if not len(at):
                    continue
                doc, sums = ids[a:b][text], byte_sums(part)
                whole = mixed((sums[0][at + n + LEAST_BYTES - 1] - sums[0][at]) * sums[1][at]) + n.astype(np.uint64)
                order = np.lexsort([doc, whole])
                begins = np.flatnonzero(np.diff(whole[order], prepend=~whole[order[:1]]))
                earliest = np.repeat(order[begins], np.diff(begins, append=len(order)))
                repeats = np.zeros(len(at), bool)
                repeats[order] = doc[order] > doc[earliest]
                task, place = (anchors % np.uint64(tasks)).astype(np.int64), at - own[text]
                known = dict(_by_task(task[repeats], {"known_docs": doc[repeats], "known_at": place[repeats].astype(np.int32), "known_n": n[repeats].astype(np.int32)}))
                rest = np.flatnonzero(~repeats)
                rest = rest[np.argsort(task[rest], kind="stable")]
                cuts = np.flatnonzero(np.diff(task[rest], prepend=-1, append=-1)) if len(rest) else []
                for x, y in zip(cuts, cuts[1:], strict=False):
                    i = rest[x:y]
                    sizes = n[i] + LEAST_BYTES - 1
                    letters = np.repeat(at[i] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    t = int(task[i[0]])
                    rows.append({"task": t, "docs": doc[i].tobytes(), "at": place[i].astype(np.int32).tobytes(), "n": n[i].astype(np.int32).tobytes(), "text": part[letters].tobytes(), **known.pop(t, {})})
                rows += [{"task": t, **k} for t, k in known.items()]
        return _batches(rows, sent)

    def meet(table: pa.Table) -> pa.Table:
        doc, at, n, text = _joined(table, "docs", np.int64), _joined(table, "at", np.int32), _joined(table, "n", np.int32).astype(np.int64), _joined(table, "text", np.uint8)
        ends = np.concatenate([[0], np.cumsum(n + LEAST_BYTES - 1)])
        hashes = [np.zeros(0, np.uint64)]
        for a, b in chunks(ends, CHUNK):
            sums, factors = byte_sums(text[ends[a]:ends[b]])
            i = np.repeat(ends[a:b] - ends[a] - np.cumsum(n[a:b]) + n[a:b], n[a:b]) + np.arange(n[a:b].sum())
            hashes.append(mixed((sums[i + LEAST_BYTES] - sums[i]) * factors[i]))
        strings, of = np.concatenate(hashes), np.repeat(np.arange(len(n)), n)
        order = np.argsort(strings)
        begins = np.flatnonzero(np.diff(strings[order], prepend=~strings[order[:1]]))
        gone = np.zeros(len(strings), bool)
        if len(strings):
            first = np.minimum.reduceat(doc[of[order]], begins)
            gone[order] = doc[of[order]] > np.repeat(first, np.diff(begins, append=len(order)))
        edge = np.diff(of, prepend=-1) != 0
        opens = gone & (edge | ~np.concatenate([[False], gone[:-1]]))
        begins, run = np.flatnonzero(opens), np.cumsum(opens)[gone] - 1
        place = at[of[begins]] + begins - (np.cumsum(n) - n)[of[begins]]
        docs = np.concatenate([doc[of[begins]], _joined(table, "known_docs", np.int64)])
        runs = {"docs": docs, "at": np.concatenate([place, _joined(table, "known_at", np.int32)]).astype(np.int32),
                "n": np.concatenate([np.bincount(run, minlength=len(begins)), _joined(table, "known_n", np.int32)]).astype(np.int32)}
        return _batches([{"block": t, **c} for t, c in _by_task(docs % tasks, runs)], back)

    ddl = "task int, " + ", ".join(f"{n} binary" for n in names)
    sent_on = _blocks(docs, tasks).groupBy("block").cogroup(anchors.groupBy("block")).applyInArrow(send, ddl)
    return sent_on.groupBy("task").applyInArrow(meet, "block int, docs binary, at binary, n binary")


def cut_out(docs: DataFrame, runs: DataFrame, tasks: int) -> DataFrame:
    """Take the strings of ``runs`` out of the texts: ``doc_id, n_bytes, n_removed, n_spans, kept``."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(docs: pa.Table, runs: pa.Table) -> pa.Table:
        ids, data, starts = _texts(docs)
        doc, at, n = _joined(runs, "docs", np.int64), _joined(runs, "at", np.int32).astype(np.int64), _joined(runs, "n", np.int32)
        order = np.argsort(doc, kind="stable")
        doc, at, n, rows = doc[order], at[order], n[order], []
        for i, (first, last) in enumerate(zip(np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right"), strict=True)):
            text = data[starts[i]:starts[i + 1]]
            begin, size = at[first:last], len(text) + 1
            change = np.bincount(begin, minlength=size) - np.bincount(begin + n[first:last] + LEAST_BYTES - 1, minlength=size)
            gone = np.cumsum(change[:-1]) > 0
            spans = gone & ~np.concatenate([[False], gone[:-1]])
            rows.append({"doc_id": int(ids[i]), "n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": int(spans.sum()), "kept": text[~gone].tobytes()})
        return _batches(rows, schema)

    return _blocks(docs, tasks).groupBy("block").cogroup(runs.groupBy("block")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the passages of 50 bytes or more that earlier ones have.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` and the bytes ``kept``.
    All texts are judged as they came.  Matches do not cross documents, and
    rows of one ``doc_id`` do not match each other.  A null text is empty.
    """
    share_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tasks = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_TASK) + 2
    while any(tasks % i == 0 for i in range(2, int(tasks ** 0.5) + 1)):
        tasks += 1
    anchors = store(shared_anchors(docs, tasks), "shared-anchors")
    return cut_out(docs, store(earlier_strings(docs, anchors, tasks), "earlier-strings"), tasks)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document of the table keeps when passages of earlier ones are removed."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
