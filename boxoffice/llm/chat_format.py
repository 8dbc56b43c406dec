r"""Chat conversations as training text, with a mask of the parts to learn from.

A conversation is written as

    <|role|>user<|text|>first turn<|next|>second turn<|end|><|role|>assistant<|text|>answer<|end|>

where adjacent turns of one role share a block, parted by `<|next|>`.  A text that
holds something like a marker gets a backslash after each `<` that is followed by
`|`, or by backslashes and `|`.  No text can then open a marker, and taking one
backslash away again restores it exactly.

The output is a list of segments, which concatenated are the formatted text, each
with a `loss` flag.  Only what an assistant said is flagged, without markers.

Nulls: a null text or role is empty; null turns come first.  Turns with equal
numbers are ordered by role and text, repeated rows stay.  Rows with a null
conversation id form one conversation.  An empty table gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.common import let

LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", r"<$1")


def _segments(turns: Column) -> Column:
    def of_turn(turn: Column, i: Column) -> Column:
        role = turn["role"]
        starts = ~role.eqNullSafe(F.get(turns, i - 1)["role"])
        ends = ~role.eqNullSafe(F.get(turns, i + 1)["role"])
        header = F.when(starts, F.concat(F.lit("<|role|>"), escape(role), F.lit("<|text|>"))).otherwise("<|next|>")
        parts = [(header, F.lit(False)), (escape(turn["text"]), role == LEARNED_ROLE)]
        parts.append((F.when(ends, "<|end|>").otherwise(""), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    return F.flatten(F.transform(turns, of_turn))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per `conv_id`: `segments` (text and loss flag) and their text, `formatted`."""
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = let(F.col("turns"), _segments).alias("segments")
    text = F.array_join(F.transform("segments", lambda x: x["text"]), "").alias("formatted")
    return whole.select("conv_id", segments).select("conv_id", "segments", text)


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) of a formatted conversation, as they were before."""

    def of_block(block: Column) -> Column:
        role = unescape(F.regexp_replace(block[0], r"^<\|role\|>", ""))
        return F.transform(
            F.split(block[1], r"<\|next\|>"), lambda x: F.struct(role.alias("role"), unescape(x).alias("text"))
        )

    blocks = F.array_remove(F.split(formatted, r"<\|end\|>"), "")
    return F.flatten(F.transform(blocks, lambda x: let(F.split(x, r"<\|text\|>"), of_block)))


def learned_text(segments: Column) -> Column:
    """What the loss mask covers, without escapes."""
    learned = F.filter(segments, lambda x: x["loss"])
    return F.array_join(F.transform(learned, lambda x: unescape(x["text"])), "")
