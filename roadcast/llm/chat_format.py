"""Chat transcripts rebuilt from event logs and rendered for training.

A conversation is logged as events: a message, pieces of one as they stream in,
an edit that replaces it, or a regeneration that discards it. Sorted by
sequence, the events fold into the final messages, which a template renders
with turn marks. Control strings inside texts are escaped reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, TEXT, END = "<|turn|>", "<|text|>", "</s>"
# Control strings of this and of common chat templates, without their first character.
CONTROL = r"\|[a-z_]+\||/?s|<SYS>|</SYS>|/?INST"
REPLACING = ("message", "edit", "regenerate")


def escaped(text: Column) -> Column:
    """The text with a backslash after the first character of every control string, so that none is left."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{CONTROL})[>\]])", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*(?:{CONTROL})[>\]])", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of each message after all its events.

    Events have conv_id, turn, seq, kind, role and text. ``delta`` appends to
    the message of its turn; ``message`` and ``edit`` replace it; ``regenerate``
    empties it. Null texts are empty. The role is that of the last event.
    """
    turn = Window.partitionBy("conv_id", "turn")
    start = F.max(F.when(F.col("kind").isin(*REPLACING), F.col("seq"))).over(turn)
    live = (events.repartition("conv_id").withColumn("start", F.coalesce(start, F.min("seq").over(turn)))
            .where(F.col("seq") >= F.col("start")))
    text = F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))
    pieces = F.sort_array(F.collect_list(F.struct("seq", text.alias("text"))))
    return live.groupBy("conv_id", "turn").agg(
        F.max_by(F.coalesce("role", F.lit("")), "seq").alias("role"), F.array_join(pieces["text"], "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """conv_id, the formatted conversation, and its loss mask: start and length of each assistant text in it.

    Positions are code points from 0. A conversation becomes one row, so it has to fit in a task's memory.
    """
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    parts = (messages.withColumn("head", head).withColumn("body", escaped(F.col("text")))
             .withColumn("part", F.concat("head", "body", F.lit(END))))
    so_far = Window.partitionBy("conv_id").orderBy("turn")
    ends = parts.withColumn("stop", F.sum(F.char_length("part")).over(so_far) - len(END))
    span = F.when(F.col("role") == "assistant", F.struct(
        (F.col("stop") - F.char_length("body")).alias("start"), F.char_length("body").alias("length")))
    return ends.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("turn", "part")))["part"], "").alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"))


def parsed(formatted: Column) -> Column:
    """The turns (role, text) read back from a formatted conversation."""
    parts = F.filter(F.split(formatted, END), lambda part: part != "")
    after = lambda part: F.substring(part, F.lit(len(TURN) + 1), F.char_length(part))
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.substring_index(after(part), TEXT, 1)).alias("role"),
        unescaped(F.substring(after(part), F.locate(TEXT, after(part)) + len(TEXT), F.char_length(part))).alias("text")))


def read_back(rendered: DataFrame) -> DataFrame:
    """Checks on the rendered conversations: turns and text under the loss mask as read from the output."""
    learned = F.array_join(F.transform("loss_spans", lambda s: unescaped(
        F.substring("formatted", s["start"].cast("int") + 1, s["length"].cast("int")))), "")
    turns = rendered.select("conv_id", "formatted", parsed(F.col("formatted")).alias("turns"), learned.alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def format_log(events: DataFrame) -> DataFrame:
    """Rebuild, render and read back every conversation of an event log."""
    return read_back(render(final_messages(events)))
