"""Rebuild chats from their event logs and format them for training.

A log holds what happened: messages, pieces of a streamed answer, edits and
regenerations.  Folding it gives each message as it stands in the end.  The
formatted text marks turns with control strings; the same strings inside a message
are escaped, and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows the first character of a control string: own markers and those of common
# chat templates, <|name|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
CONTROL = r"(?:\|[A-Za-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"
EVENT_KINDS = ("message", "delta", "edit", "regenerate")


def escape(text: str | Column) -> Column:
    """Put a backslash behind the first character of every control string.

    One that already has backslashes there gets one more, so nothing is lost.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*{CONTROL})", r"$1\\$2")


def unescape(text: str | Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*{CONTROL})", "$1$2")


def turn_events(turns: DataFrame) -> DataFrame:
    """A log with one event for each row of ``turns`` (``conv_id, turn, role, text``).

    Rows go by ``turn`` (null last), then role and text.  Equal rows are messages
    of their own.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("seq"), "role", "text").select(
        "conv_id", "seq", F.col("seq").alias("message"), F.lit("message").alias("kind"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of event logs.

    ``events`` has ``conv_id, seq`` (order in the conversation), ``message``
    (which one the event is about), ``kind, role, text``.  ``delta`` appends to
    its message.  ``message``, ``edit`` and ``regenerate`` start it afresh with
    their text, if any; so deltas of an answer that was generated again are gone.
    A kind that is null or unknown counts as ``message``.

    Returns ``conv_id, position, message, role, text``.  A message stands where
    its first event was, and has the last role that an event gave it, or an empty
    one.  Null texts are empty.  Events with equal ``seq`` go by kind and text;
    repeated events count each.  A null conversation or message is one of its own.
    """
    ordered = F.sort_array(F.collect_list(F.struct(
        "seq", (F.coalesce("kind", F.lit("message")) == "delta").alias("appends"),
        F.coalesce("text", F.lit("")).alias("text"), "role")))
    last = F.array_max(F.transform("log", lambda e, i: F.when(~e["appends"], i).otherwise(0)))
    parts = F.filter("log", lambda e, i: i >= F.col("last"))
    roles = F.filter("log", lambda e: e["role"].isNotNull())
    return (events.groupBy("conv_id", "message").agg(ordered.alias("log")).withColumn("last", last)
            .select("conv_id", F.col("log")[0]["seq"].alias("position"), "message",
                    F.coalesce(F.get(roles, F.size(roles) - 1)["role"], F.lit("")).alias("role"),
                    F.array_join(F.transform(parts, lambda e: e["text"]), "").alias("text")))


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Each conversation of :func:`fold_events` as one training text.

    Returns ``conv_id``, ``formatted`` and ``loss``: an array of ``start`` and
    ``length``, in characters, of the parts of ``formatted`` to learn from.  These
    are the texts of ``learned_role``, escaped as they stand there, without their
    markers.  A conversation becomes one row and so one value, however long it is.
    """
    head = F.concat(F.lit(TURN), escape("role"), F.lit(TEXT))
    body = escape("text")
    order = Window.partitionBy("conv_id").orderBy("position", "message")
    before = F.coalesce(F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.struct((F.col("before") + F.col("head")).alias("start"), F.col("body").cast("long").alias("length"))
    return (messages.select("conv_id", "position", "message", (F.col("role") == learned_role).alias("learned"),
                            F.concat(head, body, F.lit(END)).alias("piece"),
                            F.length(head).alias("head"), F.length(body).alias("body"))
            .withColumn("before", before).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("before", "piece"))).alias("pieces"),
                 F.sort_array(F.collect_list(F.when(F.col("learned"), span))).alias("loss"))
            .select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss"))


def read_turns(formatted: str | Column) -> Column:
    """The turns in a formatted text: an array of ``role`` and ``text``, as they were given."""
    pieces = F.split(formatted, r"<\|end\|>")
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        parts = F.split(F.substr(piece, F.lit(len(TURN) + 1)), r"<\|text\|>")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))
    return F.transform(turns, turn)


def read_loss(formatted: str, loss: str) -> Column:
    """All text under the loss mask, as it was given, without anything between."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substr(F.col(formatted), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
