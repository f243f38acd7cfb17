"""Benchmark items that documents contain, found by SimHash over item-sized windows.

A window of a document as long as an item gets a 64-bit SimHash of its
shingles, each weighted by its count in the window. Fingerprints are cut into blocks; two that differ in at
most RADIUS bits differ in few bits of at least one block, so looking up each
block with that tolerance finds every item within the radius. Each candidate
is then verified by the exact weighted Jaccard similarity of its shingles.
Weights don't depend on the other items, so a passage that many items share
is found as surely as any other.

Windows without a single shingle of the items can't be similar to any, so
only documents that hold one are fingerprinted, for the lengths of the items
concerned. Documents are read once and never shuffled. Items are sent to the
tasks in blocks of bounded number, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tokens import _rows
from shelfcast.llm.words import find_words, shingle_hashes, text_runs

SHINGLE = 5
#: Similar windows at 0.8 differ in 10 bits on average and in more than 20 once in 5,000 times.
RADIUS = 20
#: First bits of the seven blocks; one of them differs in at most RADIUS // 7 bits.
CUTS = [0, 9, 18, 27, 36, 45, 54, 64]
ITEMS = 20_000
#: Windows times items compared at once (about 50 MB).
WINDOWS = 1 << 23

LEAKS = "doc_id long, item_id long, similarity double, first_word long, n_words long"

# Punctuation parts words here, so that a passage is found in other surroundings too.
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _votes(grams: np.ndarray) -> np.ndarray:
    """Running sums of the 64 signed bit votes of the shingles."""
    bits = np.unpackbits(grams.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate((np.zeros((1, 64), np.int64), np.cumsum(2 * bits.astype(np.int64) - 1, axis=0)))


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<u8").ravel()


def _similarity(a: dict[int, int], b: dict[int, int]) -> float:
    """Weighted Jaccard similarity of two multisets."""
    both = sum(min(n, b[g]) for g, n in a.items() if g in b)
    either = sum(a.values()) + sum(b.values()) - both
    return both / either if either else 0.0


def _bag(grams: np.ndarray) -> dict[int, int]:
    return dict(zip(*(x.tolist() for x in np.unique(grams, return_counts=True))))


class _Length:
    """Items of one length in words, with their multi-index of fingerprint blocks."""

    def __init__(self, items: list[tuple]):
        self.ids = [i for i, _ in items]
        self.bags = [_bag(g) for _, g in items]
        self.prints = _fingerprints(np.array([_votes(g)[-1] for _, g in items]))
        self.blocks = []
        for a, b in zip(CUTS[:-1], CUTS[1:]):
            own = (self.prints >> np.uint64(a)) & np.uint64(2 ** (b - a) - 1)
            values = np.arange(2 ** (b - a), dtype=np.uint64)
            self.blocks.append((np.uint64(a), np.uint64(2 ** (b - a) - 1), np.bitwise_count(values[:, None] ^ own) <= RADIUS // (len(CUTS) - 1)))

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) pairs within the radius."""
        maybe = np.zeros((len(prints), len(self.ids)), bool)
        for first, mask, table in self.blocks:
            maybe |= table[((prints >> first) & mask).astype(np.int64)]
        window, item = np.nonzero(maybe)
        within = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        return window[within], item[within]


def _near_windows(grams: np.ndarray, starts: np.ndarray, size: int, items: _Length):
    """(start, item) of the windows of `size` shingles whose fingerprint is near an item's, a stretch of windows at a time."""
    stretch = max(64, WINDOWS // len(items.ids))
    while len(starts):
        part = starts[: np.searchsorted(starts, starts[0] + stretch)]
        votes = _votes(grams[part[0] : part[-1] + size])
        at = part - part[0]
        window, item = items.near(_fingerprints(votes[at + size] - votes[at]))
        yield from zip(part[window].tolist(), item.tolist())
        starts = starts[len(part) :]


class Items:
    """A block of benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[int | None, str]]):
        grams: dict[int, list] = {}
        for item_id, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            words, _, _, bounds = find_words(data, np.array([0, len(data)]), _APART)
            if len(words):
                n = min(SHINGLE, len(words))
                grams.setdefault(n, []).append((item_id, len(words), shingle_hashes(words, bounds, n)[0]))
        self.lengths = {n: {m: _Length([(i, g) for i, k, g in own if k == m]) for m in {k for _, k, _ in own}} for n, own in grams.items()}
        self.index = {}
        for n, own in grams.items():
            gram = np.concatenate([g for _, _, g in own])
            length = np.concatenate([np.full(len(g), k) for _, k, g in own])
            pairs = np.unique(np.column_stack((gram, length.astype(np.uint64))), axis=0)
            flags = np.zeros(1 << 20, bool)
            flags[(gram >> np.uint64(44)).astype(np.int64)] = True
            self.index[n] = pairs[:, 0], pairs[:, 1].astype(np.int64), flags

    def search(self, words: np.ndarray, bounds: np.ndarray, least: float):
        """Yields (text, item_id, similarity, first word, words) of the best window for each item found in each text."""
        for n, lengths in self.lengths.items():
            grams, at = shingle_hashes(words, bounds, n)
            known, length, flags = self.index[n]
            hits = np.flatnonzero(flags[(grams >> np.uint64(44)).astype(np.int64)])
            lo, hi = (np.searchsorted(known, grams[hits], side) for side in ("left", "right"))
            hits, lo, hi = hits[hi > lo], lo[hi > lo], hi[hi > lo]
            texts = np.searchsorted(at, hits, "right") - 1
            for text in np.unique(texts):
                own, best = grams[at[text] : at[text + 1]], {}
                here = texts == text
                held = np.concatenate(([0], np.cumsum(np.bincount(hits[here] - at[text], minlength=len(own)))))
                concerned = {int(m) for a, b in set(zip(lo[here].tolist(), hi[here].tolist())) for m in length[a:b]}
                for m in concerned:
                    size = m - n + 1
                    if bounds[text + 1] - bounds[text] < n or len(own) < 1:
                        continue
                    size = min(size, len(own))  # a text shorter than the item is one window
                    # A similar window holds at least this many shingles of items.
                    starts = np.flatnonzero(held[size:] - held[:-size] >= least * size)
                    items = lengths[m]
                    for w, i in _near_windows(own, starts, size, items):
                        score = _similarity(_bag(own[w : w + size]), items.bags[i])
                        if score >= least and score > best.get((m, i), (0,))[0]:
                            best[m, i] = score, w, size + n - 1
                for (m, i), (score, w, size) in best.items():
                    yield int(text), lengths[m].ids[i], score, w, size


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Passages of `docs` whose weighted shingle similarity to a benchmark item is at least `least`.

    docs: doc_id and text; benchmark: item_id and text; other columns are
    ignored. Words are lower-cased (A-Z) and parted by ASCII white space and
    punctuation. Shingles have five words; an item with fewer is one shingle.

    Returns doc_id, item_id, similarity, first_word and n_words of the best
    window per document row and item (the first of equals). Clean documents
    have no row. Null or wordless texts and items match nothing. Repeated
    items count once.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null").distinct()
    blocks = max(1, -(-items.count() // ITEMS))
    found = None
    for k in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text")
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in own.collect()])

        def run(batches, shared=shared):
            wanted = Items(shared.value)
            for batch in batches:
                ids = batch.column("doc_id")
                for first, data, at in text_runs(batch.column("text")):
                    words, _, _, bounds = find_words(data, at, _APART)
                    yield _rows(LEAKS, [(ids[first + t].as_py(), *rest) for t, *rest in wanted.search(words, bounds, least)])

        part = docs.select("doc_id", "text").mapInArrow(run, LEAKS)
        found = part if found is None else found.union(part)
    return found
