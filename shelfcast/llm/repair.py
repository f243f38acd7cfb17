"""Cheapest repair of conversations whose turns are missing, repeated, blank or cut off.

A repaired conversation is empty, or an optional system message followed by
pairs of a user and an assistant message. Messages can be kept, given another
role, deleted or inserted, each at a price. The cheapest way is found by
dynamic programming over the four places of that pattern, BLOCK messages at a
time: what the rest of a conversation costs from each place, less the least of
the four, takes few distinct values, so one table holds the step over every
possible block. A first pass looks blocks up from the end of a conversation to
its start; a second one opens each block again from behind and writes down the
edits, the alphabetically first of equally cheap ones. Both read sorted rows
and keep one block, so a conversation can be of any length.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import whole_groups

#: Messages looked up at once.
BLOCK = 4
DELETE, CHANGE, INSERT, CUT_OFF = 3, 2, 2, 1

# Places in the pattern: before it, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_TURN = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
_END = (0, 2 * INSERT, INSERT, 0)

# A message as a symbol: 0 must go, 1 to 8 are its role's initial (s, u, a, any other) and whether it is cut off.
_SYMBOLS = 9
_ROLES = "sua?"


def _moves(place: int, symbol: int) -> list[tuple[str, int, int, str]]:
    """(edit, price, next place, role) of what can be done at a message, by the edit's letter."""
    turn = _TURN[place]
    moves = [("D", DELETE, place, ""), ("I", INSERT, _NEXT[turn][place], turn)]
    if symbol:
        role, cut = _ROLES[(symbol - 1) // 2], (symbol - 1) % 2 * CUT_OFF
        if place in _NEXT.get(role, {}):
            moves.append(("K", cut, _NEXT[role][place], role))
        moves.append(("R", CHANGE + cut, _NEXT[turn][place], turn))
    return moves


def _before(costs: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Costs of the rest from each place before a message, given those after it."""
    out = [min(price + costs[to] for edit, price, to, _ in _moves(place, symbol) if edit != "I") for place in range(4)]
    for _ in range(2):  # two insertions reach every place that any number reaches
        out = [min(out[p], INSERT + out[_NEXT[_TURN[p]][p]]) for p in range(4)]
    return tuple(out)


@lru_cache(1)
def _tables() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """(all cost vectors less their least value, number of the vector before each block from each vector)."""
    vectors, steps = [_END], []
    for vector in vectors:
        row = []
        for symbol in range(_SYMBOLS):
            before = _before(vector, symbol)
            before = tuple(c - min(before) for c in before)
            if before not in vectors:
                vectors.append(before)
            row.append(vectors.index(before))
        steps.append(row)
    step = np.array(steps)
    jump = np.arange(len(vectors))[:, None]
    for _ in range(BLOCK):  # one more symbol in front
        jump = step[jump].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, jump


@lru_cache(1 << 16)
def _edits(after: int, symbols: tuple[int, ...], place: int, last: bool) -> tuple[list[tuple[int, str, str]], int]:
    """([(message or -1, edit, role)], next place) of the cheapest edits of a block, the first of equal ones."""
    costs = [_tables()[0][after]]
    for symbol in reversed(symbols):
        costs.insert(0, _before(costs[0], symbol))
    out = []
    for i, symbol in enumerate(symbols):
        edit = "I"
        while edit == "I":
            edit, place, role = next(
                (edit, to, role) for edit, price, to, role in _moves(place, symbol) if price + costs[i + (edit != "I")][to] == costs[i][place]
            )
            out.append((-1 if edit == "I" else i, edit, role))
    while last and _END[place]:
        role = _TURN[place]
        out.append((-1, "I", role))
        place = _NEXT[role][place]
    return out, place


def _look_up(batches):
    """From the end of each conversation: how many messages follow, and the number of the costs behind the message's block."""
    jump = _tables()[1]
    conv, left, after, code = object(), 0, 0, 0
    for batch in batches:
        lefts, afters = [], []
        for own, symbol in zip(batch.column("conv_id").to_pylist(), batch.column("symbol").to_pylist()):
            if own != conv:
                conv, left, after, code = own, 0, 0, 0
            elif left % BLOCK == 0:
                after, code = int(jump[after, code]), 0
            code += symbol * _SYMBOLS ** (left % BLOCK)
            lefts.append(left)
            afters.append(after)
            left += 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lefts, pa.int64()), pa.array(afters, pa.int32())], [*batch.schema.names, "left", "after"])


_NAMES = {"s": "system", "u": "user", "a": "assistant"}


def _write_down(batches):
    """From the start of each conversation: its messages with their edits, inserted ones between them."""
    conv, place = object(), START
    for rows in whole_groups(batches, "block"):
        convs, symbols, lefts, afters = (rows[c].to_pylist() for c in ("conv_id", "symbol", "left", "after"))
        source, edits, roles, owners, i = [], [], [], [], 0
        while i < len(convs):
            if convs[i] != conv:
                conv, place = convs[i], START
            n = lefts[i] % BLOCK + 1
            done, place = _edits(afters[i], tuple(symbols[i : i + n]), place, lefts[i] < BLOCK)
            for at, edit, role in done:
                source.append(None if at < 0 else i + at)
                edits.append(edit)
                roles.append(_NAMES[role] if edit in "IR" else None)
                owners.append(conv)
            i += n
        old = rows.select(["turn", "role", "text", "fault"]).take(pa.array(source, pa.int64()))
        new = pa.table([pa.array(owners, rows["conv_id"].type), pa.array(edits, pa.string()), *old.columns, pa.array(roles, pa.string())], ["conv_id", "edit", "turn", "old_role", "text", "fault", "role"])
        yield from new.to_batches()


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that put each conversation right, one row per message or edit.

    conversations: rows with conv_id, turn, role and text; other columns are
    ignored. Messages are ordered by turn, nulls first, then by role and text.
    A null role or text is empty, a null conv_id is a conversation. An empty
    table gives no rows.

    fault is the first that a message has: `blank` (nothing but white space),
    `duplicate` (an earlier message has its role and text) or `truncated` (its
    last character but white space isn't one of `.!?`). edit is K (kept), R
    (given another role), D (deleted) or I (inserted with an empty text).
    Blank and duplicate messages are always deleted. old_role is the role
    before and null for an inserted message, role the one after and null for a
    deleted one.

    Rows leave in the order of their conversation, all of it in one partition:
    a map over the partitions that follows at once can rely on that.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("nth") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    rows = rows.withColumn("nth", F.row_number().over(alike)).withColumn("fault", fault)
    initial = F.instr(F.lit(_ROLES[:3]), F.left("role", F.lit(1)))
    kind = F.when((initial > 0) & (F.col("role") != ""), initial).otherwise(len(_ROLES))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(2 * kind - 1 + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    rows = rows.withColumn("symbol", symbol.cast("int")).sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("nth"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    rows = rows.mapInArrow(_look_up, f"{schema}, left long, after int")
    rows = rows.withColumn("block", F.xxhash64("conv_id", F.expr(f"left div {BLOCK}"))).sortWithinPartitions("conv_id", F.desc("left"))
    conv, turn = (rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    done = rows.mapInArrow(_write_down, f"conv_id {conv}, edit string, turn {turn}, old_role string, text string, fault string, role string")
    kept = F.when(F.col("edit") == "K", F.col("old_role")).otherwise(F.col("role"))
    return done.select("conv_id", "turn", "edit", "fault", "old_role", kept.alias("role"), F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


class _Report:
    """Figures of one conversation, taken from its edits in order."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.turn = None
        self.turns = self.illegal = self.cost = 0
        self.initial, self.audit, self.digest, self.empty = None, [], hashlib.sha256(), True

    def add(self, turn, edit, fault, old_role, role, text) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": CHANGE, "D": DELETE, "I": INSERT}[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au")
            self.initial = old_role[:1]
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


_FIGURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def _report(batches):
    conv, report, done = None, None, []
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "edit", "fault", "old_role", "role", "text"))
        for own, *edit in zip(*columns):
            if report is None or own != conv:
                if report:
                    done.append((conv, *report.row()))
                conv, report = own, _Report()
            report.add(*edit)
        if done:
            yield _report_rows(done, batch)
            done = []
    if report:
        yield _report_rows([(conv, *report.row())], batch)


def _report_rows(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    kinds = [like.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["conv_id", *_FIGURES])


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cost and digest of each conversation's cheapest repair.

    conv_ids: the conversations to report, with or without messages. Returns
    conv_id; gaps (turns missing between the first and last); blank, duplicate,
    truncated (messages with that fault); illegal (neighbours whose roles'
    initials aren't su, ua or au); cost; audit (the edits' letters);
    repaired_sha256 (the remaining `role:text`, joined by line ends).
    """
    edits = repair_conversations(conversations)
    kind = edits.schema["conv_id"].dataType.simpleString()
    rows = edits.mapInArrow(_report, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in _FIGURES[:6]) + ", audit string, repaired_sha256 string")
    ids = conv_ids.select(F.col("conv_id").alias("_id")).distinct()
    none = dict.fromkeys(_FIGURES[:6], 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(rows, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(F.col("_id").alias("conv_id"), *(F.coalesce(c, F.lit(none[c])).alias(c) for c in _FIGURES))
