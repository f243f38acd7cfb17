"""Conversations as training text, with the parts that a model learns from marked.

A template states the marks around a turn, which roles may follow which, and
whose texts count towards the loss. Texts are escaped, so that one that holds
a mark can't end its turn, and everything can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks of a turn, which is written `open`, role, line end, text, `close`.

    mark: how both marks begin; it is the string escaped in texts.
    follows: the automaton over roles: to each role, those that may come
    before it; "" is the start. last: roles that may end a conversation.
    """

    open: str = "<|turn|>"
    close: str = "<|end|>\n"
    mark: str = "<|"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {"system": ("",), "user": ("", "system", "assistant"), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)


CHAT = Template()


def escape(text: Column, template: Template = CHAT) -> Column:
    r"""`text` with backslashes doubled and one put into every mark: `<|` becomes `<\|`."""
    safe = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(safe, F.lit(template.mark), F.lit(template.mark[0] + "\\" + template.mark[1:]))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per turn with its text segments and whether the turn may stand there.

    conversations: rows with conv_id, turn, role and text; other columns are
    ignored. Turns are ordered by turn, nulls first, then by role and text;
    rows that repeat are turns of their own. A null text or role is empty, a
    null conv_id is a conversation. An empty table gives no rows.

    Returns conv_id, position (from 1), role, segments (array of text and
    loss), legal (the automaton allows the role after the one before, and the
    end after the last turn). Turns that aren't legal are formatted as well;
    leave out their conversations by this column. The segments of a
    conversation, joined by position, are its training text. Nothing grows with
    the length of a conversation but its number of rows.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    state, ahead = F.lag("role", 1, "").over(in_order), F.lead("role").over(in_order)
    rows = rows.select("*", F.row_number().over(in_order).alias("position"), state.alias("_state"), ahead.alias("_next"))

    legal = F.lit(False)
    for role, before in template.follows.items():
        legal = legal | ((F.col("role") == role) & F.col("_state").isin(*before) & ((F.col("_state") != "") | (F.col("position") == 1)))
    legal = legal & (F.col("_next").isNotNull() | F.col("role").isin(*template.last))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    never = F.lit(False)
    segments = F.array(
        # url_encode keeps role names as they are and frees odd ones of marks and line ends.
        segment(F.concat(F.lit(template.open), F.url_encode("role"), F.lit("\n")), never),
        segment(escape(F.col("text"), template), F.col("role").isin(*template.learned)),
        segment(F.lit(template.close), never),
    )
    return rows.select("conv_id", "position", "role", segments.alias("segments"), legal.alias("legal"))


def joined(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, learned, legal) of the conversations that `format_turns` gives.

    formatted: the whole training text. learned: the unescaped texts under the
    loss, in order. A conversation has to fit into one row (2 GB).
    """
    parts = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "segments"))).alias("turns"), F.every("legal").alias("legal"))
    segments = F.flatten("turns.segments")
    learned = F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return parts.select(
        "conv_id",
        F.array_join(F.transform(segments, lambda s: s["text"]), "").alias("formatted"),
        F.array_join(learned, "").alias("learned"),
        "legal",
    )


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns (array of role and text) that a training text was made of."""
    # Marks stand nowhere but between turns, so plain splitting finds them.
    turns = F.filter(F.split(formatted, "\\Q" + template.close + "\\E"), lambda t: t != "")
    bare = F.transform(turns, lambda t: F.substr(t, F.lit(len(template.open) + 1)))
    return F.transform(
        bare,
        lambda t: F.struct(
            F.url_decode(F.substring_index(t, "\n", 1)).alias("role"),
            unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text"),
        ),
    )


def format_digests(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """Lengths and digests of every conversation, read back from its training text.

    turns_sha256 covers role, line end, text, line end of each turn, and
    loss_sha256 the texts under the loss. Input as in format_turns.
    """
    text = joined(format_turns(conversations, template)).withColumn("turns", read_turns(F.col("formatted"), template))
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return text.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spelled, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "legal",
    )
