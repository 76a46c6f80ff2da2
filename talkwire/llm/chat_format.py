"""Rebuild conversations from their event log and render them as training text.

A conversation is a log of events: ``message`` opens a message, ``delta`` appends to it, and ``edit``
and ``regenerate`` replace what it said so far. The log is folded into final messages, which a
reversible template renders with the places of the assistant's words (the loss mask). All of it is
DataFrame expressions.

Template: ``<turn>role`` + line feed + text + ``</turn>`` + line feed. Inside roles and texts the
template's own strings are written as two-character codes, so a text can't close or open a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>"
# What stands inside roles and texts, and its code. The backslash comes first when writing and
# last when reading, so each backslash in rendered text starts exactly one code.
CODES = (("\\", "\\b"), (OPEN, "\\o"), (CLOSE, "\\c"))
LINE_CODE = ("\n", "\\n")


def escape(text: Column) -> Column:
    for plain, code in CODES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log.

    ``events`` has conv_id, turn, seq, kind, role and text. Within a conversation's turn, events apply
    by seq; ties apply by kind (message first), role and text. Each ``message`` event opens a message of
    its own, so repeated rows stay repeated. A null kind counts as ``message``, a null text as empty, a
    null role as an empty role, and null turns come first. A log that starts without ``message`` opens
    one. Other columns are left out.

    Returns conv_id, turn, part (number of the message within its turn), role and text.
    """
    kind = F.coalesce("kind", F.lit("message"))
    rank = F.when(kind == "message", 0).otherwise(1)
    clean = events.select("conv_id", "turn", "seq", rank.alias("rank"), kind.alias("kind"),
                          F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id", "turn").orderBy("seq", "rank", "kind", "role", "text")
    whole = Window.partitionBy("conv_id", "turn", "part")
    return (
        clean.withColumn("at", F.row_number().over(order))
        .withColumn("part", F.greatest(F.lit(1), F.sum((F.col("rank") == 0).cast("long")).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
        .withColumn("reset", F.max(F.when(F.col("kind") != "delta", F.col("at"))).over(whole))
        .where(F.col("reset").isNull() | (F.col("at") >= F.col("reset")))
        .groupBy("conv_id", "turn", "part")
        .agg(F.min_by("role", "at").alias("role"), F.sort_array(F.collect_list(F.struct("at", "text"))).alias("said"))
        .withColumn("text", F.concat_ws("", "said.text")).drop("said")
    )


def render(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` text and ``loss_mask``.

    ``messages`` has conv_id, turn, part, role and text, as ``fold_events`` returns them. ``loss_mask``
    lists the places (``start`` from 1 and ``length``, in code points of ``formatted``) of the texts whose
    role is ``learn_role``, in order. Null conversation ids form one conversation.
    """
    body = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(OPEN), F.replace(escape(F.coalesce("role", F.lit(""))), F.lit(LINE_CODE[0]), F.lit(LINE_CODE[1])), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy("turn", "part")
    learned = F.when(F.col("role") == learn_role, F.struct(
        (F.col("end") - F.char_length("shown") + F.col("head") + 1).cast("long").alias("start"),
        F.col("body").cast("long").alias("length")))
    rows = (
        messages.withColumns({"shown": F.concat(head, body, F.lit(CLOSE + "\n")),
                              "head": F.char_length(head), "body": F.char_length(body)})
        .withColumn("end", F.sum(F.char_length("shown")).over(order))
        .select("conv_id", "end", "shown", learned.alias("learned"))
    )
    return (
        rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("end", "shown", "learned"))).alias("turns"))
        .select("conv_id", F.concat_ws("", "turns.shown").alias("formatted"),
                F.filter("turns.learned", lambda x: x.isNotNull()).alias("loss_mask"))
    )


def read_turns(formatted: Column) -> Column:
    """The messages back from rendered text: an array of role and text."""
    pieces = F.split(formatted, CLOSE + "\n", -1)
    inner = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.substr(p, F.lit(len(OPEN) + 1)))

    def message(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(unescape(F.replace(role, F.lit(LINE_CODE[1]), F.lit(LINE_CODE[0]))).alias("role"),
                        unescape(F.substr(piece, F.char_length(role) + 2)).alias("text"))

    return F.transform(inner, message)


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, unescaped and joined in order."""
    return F.concat_ws("", F.transform(loss_mask, lambda m: unescape(
        F.substr(formatted, m["start"].cast("int"), m["length"].cast("int")))))
