"""Phrase mining on texts made up for the tests, against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import collocations as c

SCHEMA = "text string, lang string, n long, id int"


def counted(rows, least, keep):
    """The definition, phrase by phrase."""
    found, total = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        here = found.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            here.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, here in found.items():
        many = {p: a for p, a in here.items() if len(p) > 1 and a >= least}
        parts = ((p[i : i + k], a) for p, a in many.items() for k in range(2, len(p)) for i in range(len(p) - k + 1))
        inside = {part for part, a in parts if 100 * a >= 80 * many[part]}
        scored = []
        for p, a in many.items():
            if p not in inside:
                cuts = [(2_000_000 * a // (here[p[:k]] + here[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), here[p[:k]], here[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:keep]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    vocabulary = ["sea", "See", "über", "a", "b", "c", "d", "-", "x\x00y", "日本"]
    marks = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "; ", "!?"]
    texts = ["".join(w + pick.choice(marks) for w in pick.choices(vocabulary, k=pick.randint(0, 300))) for _ in range(60)]
    texts += [None, "", "...", "a", "one two three four five " * 40, "go go go go " * 30] + texts[:5]
    return [(t, pick.choice(["en", None, "de", "und"])) for t in texts]


@pytest.mark.parametrize("shard, chunk", [(1 << 20, 1 << 21), (500, 64)])
def test_phrases_equal_plain_counts(spark, rows, monkeypatch, shard, chunk):
    monkeypatch.setattr(c, "SHARD", shard)
    monkeypatch.setattr(c, "CHUNK", chunk)
    docs = spark.createDataFrame([(t, lang, 0, 0) for t, lang in rows], SCHEMA).repartition(3)
    got = c.collocations(docs, least=5, keep=40)
    assert sorted(tuple(r) for r in got.collect()) == counted(rows, 5, 40)


def test_no_texts_no_phrases(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert c.collocations(spark.createDataFrame([("a b c", "en", 0, 0)], SCHEMA)).count() == 0


def test_long_texts_are_cut_between_pieces():
    data = np.frombuffer(b"aa bb. cc dd ee ff gg\nhh" * 50, np.uint8)
    at = np.array([0, 600, len(data)])
    old, c.CHUNK = c.CHUNK, 10
    try:
        spans = list(c._spans(data, at))
    finally:
        c.CHUNK = old
    assert spans[0][0] == 0 and spans[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert all(data[b - 1] in b".\n" or b in at for _, b in spans)
