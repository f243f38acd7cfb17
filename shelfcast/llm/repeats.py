"""Removing repeated byte strings by merged Burrows-Wheeler transforms.

A byte goes if it lies in a string of LENGTH bytes that also starts earlier,
in a smaller doc_id or before in the same document.

1. Every window of LENGTH bytes is named by the smallest hash of the GRAM-byte
   strings in it. Equal windows have equal names, and neighbours mostly share
   theirs, so texts fall into short stretches. Stretches with equal bytes meet
   by name; all but the first are repeats as a whole. A name that only one
   stretch has is done with.
2. Stretches that share a name but differ are cut from their texts and indexed
   in shards. The shards' transforms are merged by refining their interleaving:
   after step k the merged order is right for the first k bytes, and the runs
   that still agree are the strings of k bytes that repeat. No suffix is sorted
   again. After LENGTH steps each run keeps its first string and gives up the others.
3. A name with more stretches than one merge should hold has its windows
   grouped by hash instead, which spreads them over all tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import whole_groups
from shelfcast.llm.words import mix, text_runs
from shelfcast.session import stored
from shelfcast.operators.ranking import global_position

LENGTH, GRAM = 100, 32
#: Bytes in a shard, and in all shards that are merged at once.
SHARD, MERGE = 1 << 16, 1 << 19
#: Bytes by which each step extends the merged order.
STEP = 2

_VALUE = np.random.default_rng(8).integers(1, 2**63, 256, dtype=np.uint64)
_P = 0x9E3779B97F4A7C15
_STRETCHES = "name long, content long, doc long, start long, n long, again int"


class _Hashes:
    """Hashes of any substring of a run of bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.full(n + 1, _P, np.uint64)
        inverse = np.full(n + 1, pow(_P, -1, 2**64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUE[data] * np.multiply.accumulate(powers)[:n])))

    def of(self, start, end) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start])


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (minimum or maximum) of each `width` neighbours."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _stretches(data: np.ndarray, at: np.ndarray):
    """(text, start in it, windows, name, content hash, whether its name occurs twice in it) of adjacent texts."""
    grams = LENGTH - GRAM + 1
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none, none
    hashes = _Hashes(data)
    h = hashes.of(slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1))
    least = _sliding(h, grams, np.minimum)
    room = np.repeat(at[1:], np.diff(at))[: len(least)] - np.arange(len(least)) >= LENGTH
    if not room.any():
        return none, none, none, none, none, none
    change = np.concatenate(([True], (least[1:] != least[:-1]) | (room[1:] != room[:-1])))
    change[at[:-1][at[:-1] < len(change)]] = True
    start = np.flatnonzero(change)
    stop = np.append(start[1:], len(least))
    start, stop = start[room[start]], stop[room[start]]
    # Positions whose gram names some window, and pairs of neighbours among them with equal grams.
    padded = np.concatenate((np.zeros(grams - 1, np.uint64), least, np.zeros(grams - 1, np.uint64)))
    naming = np.flatnonzero(_sliding(padded, grams, np.maximum) == h)
    twice = np.flatnonzero(h[naming[1:]] == h[naming[:-1]])
    lo = np.searchsorted(stop - 1 + grams - 1, naming[twice + 1])
    hi = np.searchsorted(start, naming[twice], "right")
    marks = np.bincount(lo[lo < hi], minlength=len(start) + 1) - np.bincount(hi[lo < hi], minlength=len(start) + 1)
    again = np.cumsum(marks)[: len(start)] > 0
    text = np.searchsorted(at, start, "right") - 1
    content = hashes.of(start, stop + LENGTH - 1)
    return text, start - at[text], stop - start, least[start].view(np.int64), content.view(np.int64), again.astype(np.int64)


def _rows(name, content, doc, start, n, again) -> pa.RecordBatch:
    columns = [pa.array(np.asarray(x, np.int64), pa.int64()) for x in (name, content, doc, start, n)] + [pa.array(np.asarray(again, np.int32), pa.int32())]
    return pa.record_batch(columns, names=["name", "content", "doc", "start", "n", "again"])


def _split_repeats(name, content, doc, start, n, again):
    """(first stretches of each content, joined spans of the others as doc, start, n); rows come out by name."""
    order = np.lexsort((start, doc, content, name))
    name, content, doc, start, n, again = (x[order] for x in (name, content, doc, start, n, again))
    first = np.concatenate(([True], (name[1:] != name[:-1]) | (content[1:] != content[:-1]))) if len(name) else np.zeros(0, bool)
    d, s, m = doc[~first], start[~first], n[~first]
    order = np.lexsort((s, d))
    d, s, m = d[order], s[order], m[order]
    begins = np.flatnonzero(np.concatenate(([True], (d[1:] != d[:-1]) | (s[1:] != s[:-1] + m[:-1])))) if len(d) else np.zeros(0, np.int64)
    spans = (d[begins], s[begins], np.add.reduceat(m, begins)) if len(d) else (d, s, m)
    return tuple(x[first] for x in (name, content, doc, start, n, again)), spans


_SPAN = -1  # in `again`: the row is a span of repeats, and its name only spreads such rows


def _span_rows(spans) -> pa.RecordBatch:
    doc, start, n = spans
    return _rows(mix(doc.astype(np.uint64).copy()).view(np.int64), start, doc, start, n, np.full(len(doc), _SPAN))


def _find_stretches(docs: DataFrame) -> DataFrame:
    """Spans of repeats, and the first stretches of each content whose name needs a closer look."""

    def send(batches):
        for batch in batches:
            ids, found = batch.column("doc").to_numpy(), []
            for first, data, at in text_runs(batch.column("text"), 1 << 22):
                text, start, n, name, content, again = _stretches(data, at)
                found.append((name, content, ids[first + text], start, n, again))
            if found:
                kept, spans = _split_repeats(*map(np.concatenate, zip(*found)))
                yield _rows(*kept)
                yield _span_rows(spans)

    def gather(batches):
        for rows in whole_groups(batches, "name"):
            columns = [rows[c].to_numpy() for c in ("name", "content", "doc", "start", "n", "again")]
            span = columns[-1] == _SPAN
            yield _span_rows(tuple(c[span] for c in columns[2:5]))
            kept, spans = _split_repeats(*(c[~span] for c in columns))
            yield _span_rows(spans)
            name, again = kept[0], kept[-1]
            if len(name):
                same = name[1:] == name[:-1]
                unclear = (again > 0) | np.concatenate(([False], same)) | np.concatenate((same, [False]))
                yield _rows(*(x[unclear] for x in kept))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.mapInArrow(send, _STRETCHES).repartition(parts, "name").sortWithinPartitions("name").mapInArrow(gather, _STRETCHES)


def _index(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(suffix array, the STEP bytes before each row's suffix, the row of the suffix that begins there) of a shard."""
    key, size = np.zeros(len(data), np.int64), 7
    for i in range(size):
        key = key << 8 | np.roll(data, -i)
    while True:
        order = np.argsort(key)
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(np.concatenate(([False], key[order][1:] != key[order][:-1])))
        if size >= len(data) or rank[order[-1]] == len(data) - 1:
            break
        key = rank * len(data) + np.roll(rank, -size)
        size *= 2
    row = np.empty(len(data), np.int64)
    row[order] = np.arange(len(data))
    return order, data[order - 2].astype(np.uint16) << 8 | data[order - 1], row[order - STEP]


def repeated_runs(shards: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the joined shards whose first `length` bytes occur again, with the number of their run of equal strings.

    `length` is a multiple of STEP. A suffix that nothing agrees with any more
    leaves the interleaving: no longer string that ends in it can repeat.
    """
    suffixes, before, previous, at = [], [], [], 0
    for shard in shards:
        s, b, p = _index(shard)
        suffixes.append(s + at)
        before.append(b)
        previous.append(p + at)
        at += len(shard)
    suffixes, before, previous = map(np.concatenate, (suffixes, before, previous))
    rows, run = np.arange(at), np.zeros(at, np.int32)  # the interleaving of the shards' rows, right for 0 bytes
    for _ in range(length // STEP):
        symbol = before[rows]
        order = np.argsort(symbol, kind="stable")
        rows, run, symbol = previous[rows[order]], run[order], symbol[order]
        new = np.concatenate(([True], (symbol[1:] != symbol[:-1]) | (run[1:] != run[:-1]), [True]))[: len(rows) + 1]
        shared = ~(new[:-1] & new[1:])
        rows, run = rows[shared], np.cumsum(new[:-1], dtype=np.int32)[shared]
    return suffixes[rows], run


def _later_windows(texts: list[bytes], doc: np.ndarray, start: np.ndarray):
    """(doc, start) of the windows in `texts` that equal an earlier one; text i begins at start[i] of doc[i]."""
    shards, held, size = [], [], 0
    for text in texts:
        held += [text, b"\xff"]
        size += len(text) + 1
        if size >= SHARD:
            shards.append(np.frombuffer(b"".join(held), np.uint8))
            held, size = [], 0
    if held:
        shards.append(np.frombuffer(b"".join(held), np.uint8))
    length = np.array([len(t) + 1 for t in texts])
    first = np.cumsum(length) - length
    position, run = repeated_runs(shards, LENGTH)
    text = np.searchsorted(first, position, "right") - 1
    offset = position - first[text]
    whole = offset + LENGTH < length[text]
    run, d, s = run[whole], doc[text[whole]], (start[text] + offset)[whole]
    order = np.lexsort((s, d, run))
    run, d, s = run[order], d[order], s[order]
    later = np.concatenate(([False], run[1:] == run[:-1])) if len(run) else np.zeros(0, bool)
    return d[later], s[later]


def _spans(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    begins = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)))) if len(doc) else np.zeros(0, np.int64)
    return doc[begins], start[begins], np.diff(np.append(begins, len(doc)))


def _merge(batches):
    """Rows (name, doc, start, bytes) by name to spans of later windows."""
    for rows in whole_groups(batches, "name"):
        name, doc, start = (rows[c].to_numpy() for c in ("name", "doc", "start"))
        texts = rows["bytes"].to_pylist()
        cuts = np.flatnonzero(np.concatenate((name[1:] != name[:-1], [True]))) + 1
        a, sizes = 0, np.cumsum([0, *map(len, texts)])
        for i, b in enumerate(cuts):
            if b == cuts[-1] or sizes[cuts[i + 1]] - sizes[a] > MERGE:
                yield _span_rows(_spans(*_later_windows(texts[a:b], doc[a:b], start[a:b])))
                a = b


def _cut(batches):
    """The bytes of each stretch: rows (name, large, doc, start, bytes)."""
    for batch in batches:
        for text, found in zip(batch.column("text"), batch.column("found")):
            data, out = (text.as_py() or "").encode(), found.as_py()
            yield pa.record_batch([
                pa.array([x["name"] for x in out], pa.int64()), pa.array([x["large"] for x in out], pa.bool_()), pa.array([x["doc"] for x in out], pa.int64()),
                pa.array([x["start"] for x in out], pa.int64()), pa.array([data[x["start"] : x["start"] + x["n"] + LENGTH - 1] for x in out], pa.binary()),
            ], names=["name", "large", "doc", "start", "bytes"])


def _windows(batches):
    """Two hashes of each window: rows (a, b, doc, start)."""
    for batch in batches:
        for doc, start, data in zip(*(batch.column(c) for c in ("doc", "start", "bytes"))):
            data = np.frombuffer(data.as_py(), np.uint8)
            n = len(data) - LENGTH + 1
            a = _Hashes(data).of(slice(0, n), slice(LENGTH, len(data) + 1)).view(np.int64)
            b = _Hashes(data[::-1]).of(slice(0, n), slice(LENGTH, len(data) + 1)).view(np.int64)[::-1]
            yield pa.record_batch([pa.array(a), pa.array(b), pa.array(np.full(n, doc.as_py())), pa.array(start.as_py() + np.arange(n))], names=["a", "b", "doc", "start"])


def _removed(batches):
    for batch in batches:
        out = []
        for doc_id, text, found in zip(*(batch.column(c) for c in ("doc_id", "text", "found"))):
            data = (text.as_py() or "").encode()
            spans = sorted((x["start"], x["start"] + x["n"] + LENGTH - 1) for x in found.as_py() or [])
            kept, n, removed, at = hashlib.sha256(), 0, 0, 0
            end = -1
            for a, b in spans:
                if a > end:
                    kept.update(data[at:a])
                    n += 1
                removed += max(0, b - max(a, end))
                at = end = max(end, b)
            kept.update(data[at:])
            out.append((doc_id.as_py(), len(data), removed, n, kept.hexdigest()))
        columns = list(zip(*out)) or [[]] * 5
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 4 + [pa.string()])], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text without repeated strings of LENGTH bytes.

    docs: doc_id (integer) and text; other columns are ignored. Texts count as
    UTF-8; a null text is empty. Strings are judged on the input and never
    cross documents.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 (of the remaining bytes, joined). Where ids repeat or are
    null, rows follow each other by id, nulls first, then by a hash of the text.
    """
    ids = docs.agg(F.count(F.lit(1)), F.count("doc_id")).first()
    if ids[0] != ids[1] or docs.groupBy("doc_id").count().filter("count > 1").limit(1).count():
        rows = docs.select("doc_id", "text").withColumn("tie", F.xxhash64("text"))
        docs = global_position(rows, [F.col("doc_id").asc_nulls_first(), F.col("tie")], "doc").select("doc_id", "text", F.col("doc").cast("long"))
    else:
        docs = docs.select("doc_id", "text", F.col("doc_id").cast("long").alias("doc"))

    found = stored(_find_stretches(docs.select("doc", "text")), "repeats")
    spans = found.filter(F.col("again") == _SPAN).select("doc", "start", "n")
    unclear = found.filter(F.col("again") != _SPAN)
    sizes = unclear.groupBy("name").agg((F.sum(F.col("n") + LENGTH) > MERGE).alias("large"))
    wanted = unclear.join(sizes, "name").groupBy("doc").agg(F.collect_list(F.struct("name", "large", "doc", "start", "n")).alias("found"))
    cut = stored(docs.select("doc", "text").join(wanted, "doc").mapInArrow(_cut, "name long, large boolean, doc long, start long, bytes binary"), "repeats")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = cut.filter("not large").select("name", "doc", "start", "bytes").repartition(parts, "name").sortWithinPartitions("name").mapInArrow(_merge, _STRETCHES)
    windows = cut.filter("large").select("doc", "start", "bytes").mapInArrow(_windows, "a long, b long, doc long, start long")
    firsts = windows.groupBy("a", "b").agg(F.min(F.struct("doc", "start")).alias("first"))
    later = windows.join(firsts, ["a", "b"]).filter(F.struct("doc", "start") != F.col("first")).select("doc", "start", F.lit(1).cast("long").alias("n"))

    spans = spans.union(merged.select("doc", "start", "n")).union(later)
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("found"))
    return docs.join(spans, "doc", "left").select("doc_id", "text", "found").mapInArrow(
        _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
