"""Chat formatting: one training text per conversation, built by Spark expressions alone.

A conversation's turns are collected as structs, sorted, and concatenated. Each run of turns
by the same role becomes one message, whose turns stay apart by a boundary mark:

    <|start|>user\\nfirst turn<|turn|>second turn<|end|><|start|>assistant\\nanswer<|end|>

Marks begin with ``<|``. Inside roles and texts a backslash is doubled and ``<|`` becomes
``<\\|``, so no text can pose as a mark and every text can be read back exactly. A line break
inside a role becomes ``<\\n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TURN, END = "<|start|>", "<|turn|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n"), F.lit("\n")))


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text",
                         trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(key, formatted, loss_spans) per conversation.

    Turns come in order of ``turn``, nulls first; turns with the same number come by role, then
    by text, and repeated rows are all kept. A null role or text is an empty one. ``loss_spans``
    is the loss mask: the (start, length) in characters of every text by a role in ``trained``,
    marks and role names left out. A null key is a conversation of its own. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = turns.select(
        F.col(key).alias("key"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                 F.coalesce(F.col(text), F.lit("")).alias("text")).alias("turn"))
    talk = rows.groupBy("key").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)
        head = F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n"))
        mark = (F.when(i == 0, head).when(before["role"] == t["role"], F.lit(TURN))
                .otherwise(F.concat(F.lit(END), head)))
        return F.struct(mark.alias("mark"), escape(t["text"]).alias("body"),
                        t["role"].isin(*trained).alias("trained"))

    def add(state: Column, p: Column) -> Column:
        start = state["at"] + F.char_length(p["mark"])
        span = F.struct(start.alias("start"), F.char_length(p["body"]).alias("length"))
        return F.struct(
            (start + F.char_length(p["body"])).alias("at"),
            F.when(p["trained"], F.concat(state["spans"], F.array(span)))
            .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,length:int>>")
    return (talk.select("key", F.transform("turns", piece).alias("pieces"))
            .select(F.col("key").alias(key),
                    F.concat(F.array_join(F.transform(
                        "pieces", lambda p: F.concat(p["mark"], p["body"])), ""),
                        F.lit(END)).alias("formatted"),
                    F.aggregate("pieces", F.struct(F.lit(0).alias("at"), none.alias("spans")), add,
                                lambda state: state["spans"]).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """array<struct<role, text>>: the turns of a formatted conversation, as they were."""
    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substr(message, F.char_length(role) + 2)
        return F.transform(F.split(body, r"<\|turn\|>", -1),
                           lambda text: F.struct(unescape_role(role).alias("role"),
                                                 unescape(text).alias("text")))

    messages = F.split(formatted, r"(<\|end\|>)?<\|start\|>|<\|end\|>$", -1)
    return F.flatten(F.transform(F.slice(messages, 2, F.size(messages) - 2), turns))


def read_trained(formatted: Column, spans: Column) -> Column:
    """array<string>: the texts under the loss mask, as they were before escaping."""
    return F.transform(spans, lambda s: unescape(
        F.substr(formatted, s["start"] + 1, s["length"])))
