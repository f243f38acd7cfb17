"""Corpus operators on small rows made up for the tests, against plain computations."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest

from shelfcast.llm import decontamination, mixing, ngram_join, quality, repeats, token_counts, tokens, toxicity, vectors, warc

SYLLABLES = ["ka", "lo", "mi", "ren", "tus", "vo", "pa", "shi", "dor", "ne"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=3)) for _ in range(n))


def texts() -> list[str | None]:
    base = words(1, 120)
    near = base.split()
    near[60] = "other"
    return [base, base, " ".join(near), None, "", "one two", "One TWO", words(2, 80) + " " + base[100:400], "ab " * 150, words(3, 3000), "é" * 120, words(4, 40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, None if t is None else len(t), 0) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_mix_takes_each_target_exactly(spark, docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    taken = {}
    for r in rows:
        assert r.taken <= 3 * r["size"]
        taken.setdefault((r.source_size, round(r.target)), []).append(r.taken)
    assert all(sum(v) == target for (_, target), v in taken.items())
    assert abs(sum(t for _, t in taken) - sum(r["size"] for r in rows)) <= len(taken)
    assert sorted(mixing.mix_sources(docs.repartition(5)).collect()) == sorted(rows)
    assert mixing.mix_sources(nothing).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    rows = spark.createDataFrame([("a", 1000, 1.0), ("b", 10, 2.0), ("c", 500, 3.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert got["b"] == 30 and math.isclose(got["a"], 370) and math.isclose(got["c"], 1110)


def test_token_ids_round_trip(docs, nothing, tokenizer):
    from tokenizers import Tokenizer

    tool, at = Tokenizer.from_file(tokenizer), 0
    got = {r.doc_id: r for r in tokens.stored_token_checksums(docs, tokenizer).collect()}
    for i, text in enumerate(texts()):
        ids = np.array([*tool.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[i]) == (i, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert tokens.stored_token_checksums(nothing, tokenizer).count() == 0


@pytest.mark.parametrize("text", ["a   b\n\n\nc ", "\t x \n y", " a  \nb", "\0x \0y", "a  b", "\n", "don't  stop"])
def test_words_give_the_ids_of_the_whole_text(tokenizer, text):
    tool = tokens.encoder(tokenizer)
    assert np.frombuffer(tool.encode(text), "<u4").tolist() == tool.tokenizer.encode(text, add_special_tokens=False).ids


def test_random_texts_get_the_ids_of_the_tokenizer(tokenizer):
    from tokenizers import Tokenizer

    tool, pick = Tokenizer.from_file(tokenizer), random.Random(5)
    parts = ["name", "age", "city", "Don't", "x1", "é", "日本", "...", "<|endoftext|>", "<|endof", "\0", "🙂", "'s"]
    white = [" "] * 6 + ["\n"] * 3 + ["\t", "  ", "\n\n", "\r\n", "\u3000", "\xa0", "\x1c", "\u2028", "\x85", ""]
    texts = ["name\tage\tcity\n\n"] + ["".join(pick.choice(parts) + pick.choice(white) for _ in range(pick.randint(1, 9))) for _ in range(5000)]
    for text in texts:
        assert np.frombuffer(tokens.encoder(tokenizer).encode(text), "<u4").tolist() == tool.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint32)
    packed = tokens.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8) and (tokens.unpack(packed, bits, 1001) == ids).all()


def brute_force_groups(texts: list[str | None], n: int, percent: int) -> list[tuple[int, int]]:
    """Set size and smallest linked index of each text, from all pairs."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()})
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_ngram_groups_equal_brute_force(docs, nothing):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(docs, 4, 85).collect()}
    assert [got[i] for i in range(len(got))] == brute_force_groups(texts(), 4, 85)
    assert ngram_join.ngram_components(nothing).count() == 0


@pytest.mark.parametrize("chunk", [ngram_join.CHUNK, 500])
def test_ngram_groups_among_shared_passages(spark, monkeypatch, chunk):
    """Texts put together from the same passages, with copies that drift apart word by word."""
    monkeypatch.setattr(ngram_join, "CHUNK", chunk)
    pick = random.Random(5)
    passages = [words(100 + i, 40) for i in range(6)]
    made = [" ".join(pick.sample(passages, pick.choice([2, 3, 5]))) for _ in range(40)]
    drift = words(50, 100).split()
    for i in range(30):
        drift[pick.randrange(100)] = f"new{i}"
        made += [" ".join(drift), " ".join(drift[: 100 - i])]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(rows, 5, 80).collect()}
    assert [got[i] for i in range(len(made))] == brute_force_groups(made, 5, 80)


def test_vectors_link_by_cosine_and_label(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.01], 1), (3, [1.0, 0.0], 2), (4, [0.0, 0.0], 1), (5, None, 1), (6, [float("nan"), 1.0], 1),
            (7, [1.0, 0.0], None), (8, [1.0, 0.0], 1), (9, [0.0, 1.0], 1), (10, [None, 1.0], 1)]
    got = vectors.embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (2, 1, i == 1) if i in (1, 2, 8) else (0, i, True) for i in range(1, 11)
    }


def test_repeats_equal_brute_force(docs, nothing):
    seen, got = set(), {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone[a : a + 100] = b"\1" * 100
            seen.add(data[a : a + 100])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
        assert tuple(got[i]) == (i, len(data), sum(gone), spans, kept)
    assert repeats.remove_repeats(nothing).count() == 0


def test_warc_salvage_skips_damaged_records_only(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "same" * 50 if i < 3 else words(i, 30) if i < 9 else None) for i in range(10)], "page_id long, url string, html string").coalesce(1)
    files = warc.write_warc(pages.repartition(1), str(tmp_path))
    rows = {r.page_id: r for r in warc.read_warc(files).collect()}
    assert [rows[i].refers_to for i in range(4)] == [None, 0, 0, None] and rows[9].payload_bytes == 0
    path = files.first().path
    data = bytearray(open(path, "rb").read())
    hurt = rows[5]
    data[hurt.offset + hurt.length // 2] ^= 255  # damage made up for the test
    broken = tmp_path / "broken.warc.gz"
    broken.write_bytes(data)
    after = warc.read_warc(spark.createDataFrame([(str(broken),)], "path string")).collect()
    assert {r.page_id for r in after if r.kind == "record"} == set(range(10)) - {5}
    assert [(r.offset, r.length) for r in after if r.kind == "gap"] == [(hurt.offset, hurt.length)]


@pytest.mark.parametrize("hurt", ["length", "text", "stream"])
def test_warc_keeps_the_sound_records_of_a_damaged_member(tmp_path, hurt):
    """Three records in one gzip member, the middle one or the stream itself damaged for the test."""
    pages = [words(i, 400).encode() for i in range(3)]
    records = [warc._record(i, f"http://x/{i}", page, hashlib.sha256(page).hexdigest(), None, "1970-01-01T00:00:00Z") for i, page in enumerate(pages)]
    if hurt == "length":
        records[1] = records[1].replace(b"Content-Length: ", b"Content-Length: 9", 1)
    if hurt == "text":
        records[1] = records[1].replace(pages[1][50:60], b"0123456789")
    tool = zlib.compressobj(6, wbits=31)
    data = bytearray(tool.compress(b"".join(records)) + tool.flush())
    if hurt == "stream":
        data = data[: len(data) * 3 // 4]
    path = tmp_path / "one.warc.gz"
    path.write_bytes(data)
    with open(path, "rb") as raw:
        import pyarrow as pa

        got = list(warc.salvage(pa.PythonFile(raw)))
    kinds = [x[1] if x else "gap" for _, _, x, _ in got]
    assert kinds == ([0, 1, "gap"] if hurt == "stream" else [0, "gap", 2])


def test_very_long_text_against_many_items_of_one_length():
    """A million words and 2,000 items: little memory, and the one copied passage is found."""
    import tracemalloc

    items = [(i, words(i + 5000, 40)) for i in range(2000)]
    text = " ".join([words(1, 500_000), items[77][1], words(2, 500_000)])
    data = np.frombuffer(text.encode(), np.uint8)
    found, _, _, bounds = decontamination.find_words(data, np.array([0, len(data)]), decontamination._APART)
    wanted = decontamination.Items(items)
    tracemalloc.start()
    got = list(wanted.search(found, bounds, 0.8))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(i, score, first, n) for _, i, score, first, n in got] == [(77, 1.0, 500_000, 40)]
    assert peak < 500 << 20


def test_benchmark_passages_are_found_and_clean_documents_left(spark, docs, nothing):
    item = words(50, 40)
    changed = item.split()
    changed[0] = "changed"
    extra = [(100, words(60, 90) + ". " + item.upper() + "! " + words(61, 30), "en", "s", 1, 0), (101, " ".join(changed), "en", "s", 1, 0), (102, " ".join(item.split()[:15]), "en", "s", 1, 0)]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = decontamination.benchmark_leaks(docs.union(spark.createDataFrame(extra, DOCS)), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(100, 7), (101, 7)}
    assert decontamination.benchmark_leaks(nothing, bench).count() == 0


def test_edited_copy_of_a_passage_that_many_items_share_is_found(spark):
    item = words(70, 100)
    edited = item.split()
    edited[50] = "edited"
    bench = [(i, item if i < 66 else words(i + 100, 30)) for i in range(200)]
    docs = spark.createDataFrame([(1, " ".join(edited)), (2, words(71, 100))], "doc_id long, text string")
    got = decontamination.benchmark_leaks(docs, spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, i) for i in range(66)}
    assert all(math.isclose(r.similarity, 91 / 101) for r in got)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = []
    for i in range(600):
        text = words(i + 1000, 60)
        if i % 4 == 0:
            text = text[:90] + f" blarg{SYLLABLES[i % 10]} " + text[90:] + " blargish"  # a made-up insult
        rows.append((i, text if i % 6 else text.upper().replace(" ", "## "), "en", "s", len(text), int(i % 4 == 0), int(i % 6 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxic int, quality int")


@pytest.mark.parametrize("score, label, found", [(toxicity.score_toxicity, "toxic", "predicted"), (quality.score_quality, "quality", "good")])
def test_classifiers_on_held_out_documents(labelled, docs, score, label, found):
    got = score(labelled, labelled).filter("held_out").join(labelled.select("doc_id", label), "doc_id").collect()
    assert sum(r[found] == r[label] for r in got) >= 0.95 * len(got) > 50
    odd = score(docs, labelled).collect()
    assert len(odd) == len(texts()) and all(0 <= r.score <= 1 for r in odd)


def test_insults_of_a_few_toxic_documents_among_many_are_evidence(spark):
    # Made-up insults, each in 15 of 6,000 toxic documents.
    insults = ["".join("bcdfgjqwxz"[int(d)] for d in f"{i:04}") for i in range(400)]
    rows = [(i, words(i, 8) + (" " + insults[i // 2 % 400] if i % 2 else ""), i % 2) for i in range(12_000)]
    rows += [(20_000 + i, words(i, 8) + (" " + insults[i] if i % 2 else ""), None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(docs, docs).filter("doc_id >= 20000").collect()
    assert sum(r.predicted == r.doc_id % 2 for r in got) >= 0.95 * len(got) == 380


def test_joined_expressions_count_like_those_sent_to_tasks(labelled, docs, monkeypatch):
    both, scores = labelled.select("doc_id", "text").union(docs.select("doc_id", "text")), []
    for common in (0, 0.05, 2):
        monkeypatch.setattr(toxicity, "COMMON", common)
        scores.append(sorted((r.doc_id, *(round(x, 6) for x in r[2:])) for r in toxicity.score_toxicity(both, labelled).collect()))
    assert scores[0] == scores[1] == scores[2] and len(scores[0]) == 600 + len(texts())


def test_texts_are_scored_where_they_are_read(spark, labelled, monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON", 2)  # no expression is common
    known = toxicity.expression_evidence(labelled, labelled.select("doc_id", "toxic"))
    found = toxicity.evidence(labelled, known)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.filter("top_evidence > 5").count() == 150  # the documents with an insult


def test_token_totals_ignore_a_batch_sent_twice(spark, tmp_path):
    image = "struct<source:string,lang:string,tokenizer:string,tokens:long>"
    a, b, c = ("s", "en", "v1", 10), ("s", "en", "v1", 25), (None, "en", "v1", None)
    store = str(tmp_path / "totals")
    first = spark.createDataFrame([(None, a), (None, a), (None, c)], f"before {image}, after {image}")
    second = spark.createDataFrame([(a, b), (a, None)], f"before {image}, after {image}")
    assert [token_counts.commit_changes(x, store, k) for x, k in ((first, "1"), (first, "1"), (second, "2"))] == [True, False, True]
    assert {tuple(r) for r in token_counts.token_totals(spark, store).collect()} == {("s", "en", "v1", 1, 25), (None, "en", "v1", 1, 0)}
