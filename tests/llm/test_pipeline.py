"""Each stage of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline

SYLLABLES = ["ka", "lo", "mi", "ren", "tus", "vo", "pa", "shi", "dor", "ne"]
# `size`, `toxic` and `component_id` also name columns that stages work with.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, toxic string, component_id long"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=3)) for _ in range(n))


def doc(i: int, text: str | None, source: str | None = "a") -> tuple:
    return i, text, "en", source, None, 1, "x", -5


ODD = [doc(900, None), doc(901, ""), doc(902, " \n "), doc(903, "one"), doc(None, words(9, 30)), doc(904, words(10, 20_000), None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels of documents 0 to 399, of which every fourth is toxic, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, words(500, 40)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, stage, rows: list[tuple], folder: str) -> list[tuple]:
    docs = spark.createDataFrame(rows, DOCS)
    assert stage(spark, docs.limit(0), folder).count() == 0
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return [tuple(r) for r in out.collect()]


def test_toxic_documents_go(spark, folder):
    # "blarg" is a made-up insult.
    rows = [doc(i, words(i, 40) + (" blarg " + words(i + 1000, 5) if i % 4 == 0 else "")) for i in range(400)]
    got = Counter(kept(spark, corpus_pipeline.without_toxic, rows + ODD + ODD[:4], folder))
    assert got == Counter([r for r in rows if r[0] % 4] + ODD + ODD[:4])


def test_one_document_of_each_near_duplicate_group_stays(spark, folder):
    base = words(1, 100)
    rows = [doc(5, base), doc(3, base.upper()), doc(8, base + " more"), doc(9, words(2, 100)), doc(10, base[: len(base) // 2])]
    got = Counter(kept(spark, corpus_pipeline.without_near_duplicates, rows + ODD, folder))
    assert got == Counter([rows[1], rows[3], rows[4]] + ODD)


def test_documents_with_a_benchmark_item_go(spark, folder):
    rows = [doc(1, words(3, 50) + " " + words(500, 40) + " " + words(4, 50)), doc(2, words(5, 90))]
    assert Counter(kept(spark, corpus_pipeline.without_benchmark, rows + ODD, folder)) == Counter(rows[1:] + ODD)


def test_sources_reach_their_weights_in_whole_documents(spark, folder):
    rows = [doc(i, words(i, 10), "ab"[i % 2]) for i in range(600)]
    got = Counter(r[3] for r in kept(spark, corpus_pipeline.mixed, rows, folder))
    assert abs(got["a"] - 200) <= 1 and abs(got["b"] - 400) <= 1
    odd = kept(spark, corpus_pipeline.mixed, ODD[:3], folder)
    assert Counter(odd) == Counter(ODD[:3])


def test_token_ids_cover_every_row(spark, folder):
    docs = spark.createDataFrame([doc(2, "one two"), doc(2, "one two"), doc(1, None)], DOCS)
    got = sorted(tuple(r) for r in corpus_pipeline.as_token_ids(spark, docs, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect())
    end_only = zlib.crc32((2).to_bytes(4, "little"))
    assert got[0] == (1, 0, 1, end_only) and [r[0] for r in got] == [1, 2, 2]
    assert got[1][1] == 1 and got[2][1] == 1 + got[1][2] and got[1][2:] == got[2][2:]


def test_run_applies_all_stages(spark, folder, tmp_path):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    copy = words(1, 100)
    rows = [doc(1001, copy), doc(1002, copy), doc(1003, words(500, 40)), doc(1004, words(6, 100))]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1001, 1004}
