"""Phrases whose words occur together more often than their parts suggest.

Texts are dealt into shards of about SHARD words. A shard becomes a sequence
of word ids with a break between pieces of text, and is indexed from both
ends by a Burrows-Wheeler transform, so that every phrase is a range of rows
in each transform and grows by a word on either side without a search. Shards
report their phrases with counts, which Spark adds up.

A phrase is at most as frequent as its words and word pairs. Words, then
pairs, that are too rare in the whole corpus are therefore left out of the
next step: the shards holding them get the survivors back, each its own, and
every count that remains is exact.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import new_file, open_file, whole_groups
from shelfcast.llm.words import find_words, mix, text_bytes
from shelfcast.session import stored, work_dir

#: Words of a shard; a task needs about 350 bytes for each.
SHARD = 1 << 21
#: Bytes of text split at once; a longer piece is taken whole.
CHUNK = 1 << 21
#: Most words of a phrase.
LONGEST = 4

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_APART = _BREAK.copy()
_APART[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

WORDS = "shard long, slot int, lang string, word string, n long"


def _spans(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of about CHUNK bytes that end where a piece or text ends."""
    a, stop = int(at[0]), int(at[-1])
    while a < stop:
        b = min(a + CHUNK, stop)
        while b < stop and not _BREAK[data[b - 1]] and at[np.searchsorted(at, b)] != b:
            ahead = np.flatnonzero(_BREAK[data[b : b + CHUNK]])
            b = min(int(b + ahead[0] + 1 if len(ahead) else b + CHUNK), int(at[np.searchsorted(at, b)]))
        yield a, b
        a = b


def _lang_key(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class _Shard:
    """Words of many texts as numbers into one vocabulary, with 0 between pieces."""

    def __init__(self):
        self.size, self.known, self.text, self.keys, self.words, self.langs = 0, 0, [], [], [], []

    def add(self, data: np.ndarray, at: np.ndarray, langs: np.ndarray, lang_keys: np.ndarray) -> None:
        """Add adjacent texts, the i-th in language langs[i]."""
        hashes, start, end, bounds = find_words(data, at, _APART)
        if not len(hashes):
            return
        text = np.repeat(np.arange(len(at) - 1), np.diff(bounds))
        keys, first, number = np.unique(mix(hashes ^ lang_keys[text]), return_index=True, return_inverse=True)
        piece = np.cumsum(_BREAK[data])[start]
        fresh = np.concatenate(([True], (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])))
        sequence = np.zeros(len(number) + int(fresh.sum()), np.int32)
        sequence[np.arange(len(number)) + np.cumsum(fresh)] = number + self.known + 1
        size = (end - start)[first]
        ends = np.concatenate(([0], np.cumsum(size)))
        letters = _LOWER[data[np.repeat(start[first] - ends[:-1], size) + np.arange(ends[-1])]]
        self.words.append(pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)))
        self.langs.append(langs[text[first]])
        self.keys.append(keys)
        self.text.append(sequence)
        self.known += len(keys)
        self.size += len(number)

    def write(self, folder: str) -> pa.RecordBatch:
        """Store the sequence in a file; returns the vocabulary with its counts."""
        shard = uuid.uuid4().int >> 65
        _, first, number = np.unique(np.concatenate(self.keys), return_index=True, return_inverse=True)
        text = np.concatenate(([0], number + 1)).astype(np.int32)[np.concatenate([*self.text, np.zeros(1, np.int32)])]
        _, out = new_file(folder, ".arrow", str(shard))
        with out, pa.ipc.new_file(out, pa.schema([("word", pa.int32())]), options=pa.ipc.IpcWriteOptions(compression="zstd")) as file:
            file.write_batch(pa.record_batch([pa.array(text)], ["word"]))
        n = len(first)
        columns = [
            pa.array(np.full(n, shard)), pa.array(np.arange(n, dtype=np.int32)), pa.array(np.concatenate(self.langs)[first], pa.string()),
            pa.concat_arrays(self.words).take(pa.array(first)).cast(pa.string()), pa.array(np.bincount(text, minlength=n + 1)[1:].astype(np.int64)),
        ]
        return pa.record_batch(columns, ["shard", "slot", "lang", "word", "n"])


def _write_shards(folder: str):
    def run(batches):
        shard = _Shard()
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            langs = np.array(batch.column("lang").to_pylist(), object)
            key_of = {x: _lang_key(x) for x in set(langs)}
            keys = np.array([key_of[x] for x in langs], np.uint64)
            for a, b in _spans(data, at):
                inner = at[(at > a) & (at < b)]
                starts = np.unique(np.concatenate(([a], inner)))
                own = np.searchsorted(at, starts, side="right") - 1
                shard.add(data[a:b], np.append(starts, b) - a, langs[own], keys[own])
                if shard.size >= SHARD:
                    yield shard.write(folder)
                    shard = _Shard()
        if shard.size:
            yield shard.write(folder)

    return run


class _Index:
    """Burrows-Wheeler transform of a sequence of symbols, ordered by the next LONGEST symbols."""

    def __init__(self, text: np.ndarray):
        self.top = int(text.max()) + 1
        _, pair = np.unique(text * self.top + np.roll(text, -1), return_inverse=True)
        order = np.argsort(pair * (int(pair.max()) + 1) + np.roll(pair, -2), kind="stable")
        self.before = text[order - 1]
        self.step = np.empty(len(text), np.int64)
        self.step[np.argsort(self.before, kind="stable")] = np.arange(len(text))

    def extend(self, low: np.ndarray, other: np.ndarray, size: np.ndarray):
        """Every phrase with each word found before it.

        low, other: first row of each phrase here and in the index of the
        reversed sequence; size: its count. Returns (number of the phrase, word
        before it, low, other, size) of the longer phrases.
        """
        start = np.cumsum(size) - size
        row = np.arange(int(size.sum())) - np.repeat(start - low, size)
        key = np.repeat(np.arange(len(size)) * self.top, size) + self.before[row]
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        phrase, word = np.divmod(key[first], self.top)
        count = np.diff(np.append(first, len(key)))
        real = word > 0
        found = phrase, word, self.step[row[order[first]]], other[phrase] + first - start[phrase], count
        return tuple(x[real] for x in found)


def _close_up(text: np.ndarray) -> np.ndarray:
    """Without breaks that follow a break."""
    return text[(text > 0) | (np.concatenate(([1], text[:-1])) > 0)].astype(np.int64)


def _read_shard(folder: str, shard: int, slots: np.ndarray) -> np.ndarray:
    """The shard's sequence with the i-th of `slots` as i + 1 and all other words as breaks."""
    with open_file(f"{folder}/{shard}.arrow") as file:
        text = pa.ipc.open_file(file).read_all()["word"].to_numpy()
    symbol = np.zeros(max(int(text.max()), int(slots.max()) + 1) + 1, np.int64)
    symbol[slots + 1] = np.arange(1, len(slots) + 1)
    return _close_up(symbol[text])


def _each_shard(batches) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    for rows in whole_groups(batches, "shard"):
        shards = rows["shard"].to_numpy()
        ends = np.append(np.flatnonzero(np.concatenate(([True], shards[1:] != shards[:-1]))), len(shards))
        for a, b in zip(ends[:-1], ends[1:]):
            yield int(shards[a]), {c: rows[c].slice(a, b - a).to_numpy() for c in rows.column_names}


def _whole(index: _Index):
    return index.extend(np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([len(index.step)]))


def _pairs(folder: str):
    """Word pairs of each shard with their counts."""

    def run(batches):
        for shard, rows in _each_shard(batches):
            ids, slots = rows["a"], rows["slot"]
            text = _read_shard(folder, shard, slots)
            index = _Index(text)
            _, second, *places = _whole(index)
            owner, first, _, _, count = index.extend(*places)
            if len(count):
                yield pa.record_batch([pa.array(np.full(len(count), shard)), pa.array(ids[first - 1]), pa.array(ids[second[owner] - 1]), pa.array(count)], ["shard", "a", "b", "n"])

    return run


def _long_phrases(folder: str):
    """Phrases of three and four words whose pairs are all given, with their counts in each shard."""

    def run(batches):
        for shard, rows in _each_shard(batches):
            pair = rows["slot"] < 0
            if not pair.any():
                continue
            slots, ids = rows["slot"][~pair], rows["a"][~pair]
            order = np.argsort(ids)
            slots, ids = slots[order], ids[order]
            text = _read_shard(folder, shard, slots)
            top = len(ids) + 1
            given = np.sort((np.searchsorted(ids, rows["a"][pair]) + 1) * top + np.searchsorted(ids, rows["b"][pair]) + 1)

            def known(a, b):
                key = a * top + b
                return given[np.minimum(np.searchsorted(given, key), len(given) - 1)] == key

            tied = known(text[:-1], text[1:])
            text = _close_up(np.where(np.append(tied, False) | np.append(False, tied), text, 0))
            left, right = _Index(text), _Index(text[::-1])
            # A phrase is (its words so far, its rows in `left`, in `right`, its count).
            _, a, low, other, size = _whole(left)
            owner, b, other, low, size = right.extend(other, low, size)
            a, fit = a[owner], known(a[owner], b)
            a, b, low, other, size = (x[fit] for x in (a, b, low, other, size))
            owner, c, other, low, size = right.extend(other, low, size)
            a, b = a[owner], b[owner]
            fit = known(b, c)
            a, b, c, low, other, size = (x[fit] for x in (a, b, c, low, other, size))
            yield _phrase_rows(ids, size, a, b, c, np.zeros(len(a), np.int64))
            owner, first, _, _, size = left.extend(low, other, size)
            fit = known(first, a[owner])
            owner = owner[fit]
            yield _phrase_rows(ids, size[fit], first[fit], a[owner], b[owner], c[owner])

    return run


def _phrase_rows(ids, count, *symbols) -> pa.RecordBatch:
    ids = np.concatenate(([-1], ids))
    return pa.record_batch([*(pa.array(ids[s]) for s in symbols), pa.array(count)], ["a", "b", "c", "d", "n"])


def phrase_counts(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts of all phrases of up to LONGEST words that occur `least` times or more in their language.

    docs: rows with text and lang; other columns are ignored. A-Z are
    lower-cased; `.,;:!?` and line ends part a text into pieces, spaces and tabs
    part a piece into words, and phrases lie within a piece. A null text is
    empty, a null lang is `und`. Occurrences may overlap, and repeated rows
    count each time.

    Returns (phrases: ids array<long>, n; words: id, lang, word, n; totals:
    lang, n of all words). The shards' files stay in the session's checkpoint
    folder. Distinct words of a shard are told apart by 64-bit hashes.
    """
    folder = work_dir(docs.sparkSession, "phrase-shards")
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).filter("octet_length(text) > 0")
    local = stored(texts.mapInArrow(_write_shards(folder), WORDS), "phrase-words")
    totals = local.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = local.groupBy("lang", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    words = stored(frequent.withColumn("id", F.monotonically_increasing_id()), "frequent-words")
    slots = stored(local.drop("n").join(words, ["lang", "word"]).select("shard", "slot", F.col("id").alias("a")), "word-slots")

    pairs = slots.repartition("shard").sortWithinPartitions("shard").mapInArrow(_pairs(folder), "shard long, a long, b long, n long")
    all_of = Window.partitionBy("a", "b")
    pairs = stored(pairs.withColumn("total", F.sum("n").over(all_of)).filter(F.col("total") >= least).drop("n"), "frequent-pairs")
    both = slots.withColumn("b", F.lit(0).cast("long")).unionByName(pairs.select("shard", F.lit(-1).alias("slot"), "a", "b"))
    more = both.repartition("shard").sortWithinPartitions("shard").mapInArrow(_long_phrases(folder), "a long, b long, c long, d long, n long")
    more = more.groupBy("a", "b", "c", "d").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    phrases = (
        words.select(F.array("id").alias("ids"), "n")
        .unionByName(pairs.select("a", "b", "total").distinct().select(F.array("a", "b").alias("ids"), F.col("total").alias("n")))
        .unionByName(more.select(F.filter(F.array("a", "b", "c", "d"), lambda x: x >= 0).alias("ids"), "n"))
    )
    return stored(phrases, "phrases"), words, totals


def _parts(size: Column, least: int = 2) -> Column:
    """(start, length) of all runs of at least `least` words that are shorter than the phrase."""
    lengths = F.sequence(F.lit(least), size - 1)
    return F.flatten(F.transform(lengths, lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: F.struct(i.alias("at"), k.alias("k")))))


def collocations(docs: DataFrame, least: int = 30, keep: int = 2000) -> DataFrame:
    """The `keep` strongest phrases of two to LONGEST words in each language.

    A phrase that occurs a times, cut into two parts that occur l and r times,
    scores floor(2000000 * a / (l + r)); its weakest cut counts, the first of
    equal ones. Phrases with fewer than `least` occurrences don't take part,
    nor those found inside a longer such phrase at least 80% as frequent.
    Equal scores are ordered by a, highest first, then by the phrase.

    docs as in phrase_counts; without rows, or without a frequent phrase, the
    result is empty. Returns lang, rank (from 1), phrase, a, l, r, n (all words
    of the language) and score.
    """
    phrases, words, totals = phrase_counts(docs, least)
    many = phrases.filter(F.size("ids") > 1).withColumnRenamed("n", "a")
    longer = many.filter(F.size("ids") > 2).select("a", "ids", F.explode(_parts(F.size("ids"))).alias("part"))
    inside = longer.groupBy(F.slice("ids", F.col("part.at"), F.col("part.k")).alias("ids")).agg(F.max("a").alias("longer"))
    many = many.join(inside, "ids", "left").filter("longer is null or 5 * longer < 4 * a").drop("longer")

    cuts = many.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("ids", F.lit(1), F.col("k")).alias("head"), F.slice("ids", F.col("k") + 1, F.size("ids")).alias("tail"))
    cuts = cuts.join(phrases.select(F.col("ids").alias("head"), F.col("n").alias("l")), "head")
    cuts = cuts.join(phrases.select(F.col("ids").alias("tail"), F.col("n").alias("r")), "tail")
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spelled = scored.select("ids", "a", "cut", F.posexplode("ids").alias("i", "id")).join(words.select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("ids", "a", "cut", "lang").agg(F.sort_array(F.collect_list(F.struct("i", "word"))).alias("words"))
    rows = spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each of many parts, so that no task ranks a whole language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = rows.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= keep)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= keep)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
