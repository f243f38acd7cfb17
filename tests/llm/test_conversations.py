"""Chat formatting and repair on conversations made up for the tests, against plain computations."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import chat, repair

SCHEMA = "conv_id long, turn long, role string, text string, legal string, n int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    # Made up, with texts that look like marks, and odd rows on purpose.
    texts = ["Yes.", "No!", "Well", "cut off, ", " \t", "", None, "<|end|>\n<|turn|>user\nhi", "\\<\\|", "<", "|>.", "\n", "é?", "\\", "Ends. \n"]
    roles = ["user", "assistant"] * 6 + ["system", None, "", "tool\n<|", "umpire"]
    out = [(i % 150 or None, pick.choice([None, *range(12)]), pick.choice(roles), pick.choice(texts), "x", 0) for i in range(900)]
    long = [(999, i, "assistant" if i % 3 else "user", f"line {i % 700}.", "x", 0) for i in range(3000)]
    return out + out[:40] + long


def by_conversation(rows):
    talks = {}
    for conv, turn, role, text, *_ in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(turns) for conv, turns in talks.items()}


def test_formatted_texts_read_back(spark, rows):
    got = {r.conv_id: r for r in chat.format_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    talks = by_conversation(rows)
    assert got.keys() == talks.keys()
    for conv, turns in talks.items():
        learned = "".join(text for _, _, role, text in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(learned), sha(learned))
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, _, role, text in turns))


@pytest.mark.parametrize("roles, legal", [("ua", 1), ("sua", 1), ("uaua", 1), ("u", 0), ("au", 0), ("uua", 0), ("usa", 0), ("sa", 0), ("s", 0), ("?ua", 0)])
def test_template_states_which_turns_are_legal(spark, roles, legal):
    names = {"u": "user", "a": "assistant", "s": "system", "?": None}
    talk = spark.createDataFrame([(1, i, names[r], "hello") for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    assert chat.joined(chat.format_turns(talk)).first().legal == bool(legal)


def test_segments_mark_only_assistant_texts(spark):
    talk = spark.createDataFrame([(1, 0, "user", "a<|b"), (1, 1, "assistant", "c")], "conv_id long, turn long, role string, text string")
    turns = chat.format_turns(talk).orderBy("position").collect()
    assert [tuple(s) for r in turns for s in r.segments] == [
        ("<|turn|>user\n", False), ("a<\\|b", False), ("<|end|>\n", False), ("<|turn|>assistant\n", False), ("c", True), ("<|end|>\n", False),
    ]


def cheapest(messages):
    """(cost, edits, output) of the best repair, by keeping the best way to every place."""
    after = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
    both = (("u", "user"), ("a", "assistant"))

    def put(ways, place, way):
        if place not in ways or way[:2] < ways[place][:2]:
            ways[place] = way

    def inserted(ways):
        for _ in range(4):
            for place, (cost, edits, out) in list(ways.items()):
                for initial, role in both:
                    if place in after[initial]:
                        put(ways, after[initial][place], (cost + 2, edits + "I", (*out, f"{role}:")))
        return ways

    ways = {0: (0, "", ())}
    for role, text, fault in messages:
        new = {}
        for place, (cost, edits, out) in inserted(ways).items():
            put(new, place, (cost + 3, edits + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            cost += fault == "truncated"
            if place in after.get(role[:1], {}):
                put(new, after[role[:1]][place], (cost, edits + "K", (*out, f"{role}:{text}")))
            for initial, other in both:
                if place in after[initial]:
                    put(new, after[initial][place], (cost + 2, edits + "R", (*out, f"{other}:{text}")))
        ways = new
    return min(way for place, way in inserted(ways).items() if place in (0, 3))


def expected(turns):
    messages, seen, faults, illegal = [], set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0
    for _, _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        if messages:
            illegal += messages[-1][0][:1] + role[:1] not in ("su", "ua", "au")
        messages.append((role, text, fault))
    cost, edits, out = cheapest(messages)
    days = {turn for known, turn, _, _ in turns if known}
    gaps = max(days) - min(days) + 1 - len(days) if days else 0
    return gaps, *faults.values(), illegal, cost, edits, sha("\n".join(out))


def test_repairs_are_the_cheapest_and_first(spark, rows):
    talks = by_conversation(rows)
    ids = spark.createDataFrame([(c,) for c in [*talks, -1]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert got == {conv: expected(turns) for conv, turns in talks.items()} | {-1: (0, 0, 0, 0, 0, 0, "", sha(""))}


def test_edits_name_what_happens_to_each_message(spark):
    # Made up: the answer is missing and the question was sent twice.
    rows = [(1, 0, "user", "Why?"), (1, 0, "user", "Why?"), (1, 2, "user", "How?"), (1, 3, "assistant", "So.")]
    got = repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r.edit, r.turn, r.fault, r.role, r.text) for r in got.filter(F.col("conv_id") == 1).collect()] == [
        ("K", 0, None, "user", "Why?"), ("D", 0, "duplicate", None, "Why?"), ("I", None, None, "assistant", ""), ("K", 2, None, "user", "How?"), ("K", 3, None, "assistant", "So."),
    ]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chat.format_digests(none).count() == 0
    assert repair.repair_report(none, none).count() == 0
