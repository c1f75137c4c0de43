"""Format conversations for training so that every turn can be read back exactly."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of this template: a turn is TURN role SAYS text END.
TURN, SAYS, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Strings that tokenizers or other chat templates treat as control marks.
CONTROL = (TURN, SAYS, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

_REST = "|".join(re.escape(mark[1:]) for mark in CONTROL)
_BARE = rf"[<\[](?:{_REST})"


def escape(text: Column) -> Column:
    r"""Put one more backslash after the first character of each control string.

    ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``; everything
    else stays as it is, and ``unescape`` takes exactly that backslash away.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", "$1$2$3")


def _render(turns: Column, write) -> Column:
    """The formatted text as segments; ``trained`` marks those on which the loss is taken."""
    return F.flatten(F.transform(turns, lambda turn: F.array(
        F.struct(F.concat(F.lit(TURN), write(turn["role"]), F.lit(SAYS)).alias("text"), F.lit(False).alias("trained")),
        F.struct(write(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("trained")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("trained")),
    )))


def joined(segments: Column) -> Column:
    """The text of the segments as one string."""
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def parse_turns(formatted: Column) -> Column:
    """Read a formatted conversation back: an array of ``role`` and ``text``.

    A turn that does not follow the grammar, or holds a control string that is
    not escaped, gives NULL parts instead of an error.
    """
    quoted = re.escape
    turns = F.filter(F.split(formatted, quoted(TURN)), lambda part: part != "")

    def turn(part: Column) -> Column:
        halves = F.split(part, quoted(SAYS))
        said = F.split(F.get(halves, F.lit(1)), quoted(END))
        whole = (F.size(halves) == 2) & (F.size(said) == 2) & (F.get(said, F.lit(1)) == "")
        whole = whole & ~(F.get(halves, F.lit(0)).rlike(_BARE) | F.get(said, F.lit(0)).rlike(_BARE))
        return F.struct(
            F.when(whole, unescape(F.get(halves, F.lit(0)))).alias("role"),
            F.when(whole, unescape(F.get(said, F.lit(0)))).alias("text"),
        )

    return F.transform(turns, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are put in order of ``turn`` (NULL first), equal numbers
    by role and text, so repeated rows stay repeated turns. A NULL role or text
    is empty, and NULL is a conversation id like any other. ``segments`` cut
    ``formatted`` into pieces and mark those on which the loss is taken: the
    texts of assistant turns.

    The conversation is rendered plain and read back by the parser. Where the
    turns read differ from the source, its control strings are escaped and the
    result is read back again; a conversation that still differed would stop
    the job.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = F.transform(F.col("turns"), lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(said)).alias("turns"))
        .select("conv_id", source.alias("turns"))
        .withColumn("segments", _render(F.col("turns"), lambda text: text))
        .withColumn("formatted", joined(F.col("segments")))
        .withColumn("plain", F.coalesce(parse_turns(F.col("formatted")) == F.col("turns"), F.lit(False)))
        .withColumn("segments", F.when(F.col("plain"), F.col("segments")).otherwise(_render(F.col("turns"), escape)))
        .withColumn("formatted", joined(F.col("segments")))
        .withColumn("same", F.coalesce(parse_turns(F.col("formatted")) == F.col("turns"), F.lit(False)))
        .select("conv_id", "segments", F.when(F.col("same"), F.col("formatted")).otherwise(
            F.raise_error(F.concat(F.lit("conversation can't be read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("NULL"))))
        ).alias("formatted"))
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and sum up what the output holds, read back from the output alone.

    ``turns_sha256`` covers role, newline, text, newline of each turn read by
    the parser; ``loss_chars`` and ``loss_sha256`` cover the unescaped text
    under the loss mask; ``formatted_chars`` is the length of the output.
    """
    read = parse_turns(F.col("formatted"))
    spoken = F.array_join(F.flatten(F.transform(F.col("read"), lambda turn: F.array(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))), "")
    trained = F.array_join(F.transform(F.filter(F.col("segments"), lambda segment: segment["trained"]), lambda segment: unescape(segment["text"])), "")
    return (
        format_conversations(turns)
        .withColumns({"read": read, "loss": trained})
        .select(
            "conv_id",
            F.size("read").cast("long").alias("n_turns"),
            F.sha2(spoken, 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
