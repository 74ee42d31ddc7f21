"""Chat conversations as training texts.

A message is a list of typed parts. A visitor turns them into text in order: text parts with all
control strings escaped, other parts as a placeholder, with a record of what it stands for and of
how many tokens it will take. Every turn is framed by markers, and the loss mask names the places of
the assistant's words. Nothing is lost: `turns` and `masked_text` read a conversation back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|body|>", "<|end|>"
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TOKENS = {"image": 576, "audio": 250, "document": 1024}  # taken by a part that doesn't say
TURN = f"(?s){re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}"
# A backslash, or the place after the first character of a control string.
ESCAPED = r"\\|" + "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROL)


def escape(text: Column) -> Column:
    """Break up control strings with a backslash; backslashes are doubled."""
    return F.regexp_replace(text, ESCAPED, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def visit_parts(parts: Column) -> Column:
    """The text of a message: a placeholder for every attachment, and the text between them escaped.
    Neighbouring text parts are escaped as one, so no control string can be put together from several."""
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))

    def visit(so_far: Column, part: Column) -> Column:
        placeholder = F.concat(so_far["done"], escape(so_far["text"]), F.lit("<|"), part["type"], F.lit("|>"))
        more = F.concat(so_far["text"], F.coalesce(part["text"], F.lit("")))
        return F.when(part["type"].isin(*TOKENS), F.struct(placeholder.alias("done"), F.lit("").alias("text"))).otherwise(
            F.struct(so_far["done"].alias("done"), more.alias("text"))
        )

    return F.aggregate(parts, start, visit, lambda end: F.concat(end["done"], escape(end["text"])))


def attachment(part: Column) -> Column:
    usual = F.coalesce(*[F.when(part["type"] == kind, F.lit(n)) for kind, n in TOKENS.items()])
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), F.coalesce(part["tokens"], usual).alias("tokens"))


def text_parts(text: Column) -> Column:
    """The parts of a message that is only text."""
    return F.array(F.struct(
        F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens")
    ))


def format_conversations(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts",
    learn_from: str = "assistant",
) -> DataFrame:
    """(conversation, formatted, loss, attachments), one row per conversation.

    `parts` is array<struct<type, text, ref, tokens>>. `loss` holds where the words of `learn_from`
    stand, as struct<first, length> in code points; `attachments` the image, audio and document
    parts in the order of their placeholders. Messages go by turn, NULL last, then by role and
    text; equal ones all count. A NULL role or text is empty, NULL parts are no text, and messages
    with a NULL conversation form one."""
    content = visit_parts(F.col(parts))
    rows = messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(content, F.lit("")).alias("content"),
        F.transform(F.filter(parts, lambda p: p["type"].isin(*TOKENS)), attachment).alias("attachments"),
    ).withColumn("head", F.concat(F.lit(START), escape("role"), F.lit(BODY)))
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_last(), "role", "content")
    length = F.char_length("head") + F.char_length("content") + len(END)
    before = F.coalesce(F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    framed = rows.select(
        "conversation",
        F.struct(
            F.row_number().over(order).alias("n"),
            F.concat("head", "content", F.lit(END)).alias("text"),
            F.when(F.col("role") == learn_from, F.struct(
                (before + F.char_length("head")).alias("first"), F.char_length("content").cast("long").alias("length"))).alias("loss"),
            F.col("attachments"),
        ).alias("message"),
    )
    ordered = framed.groupBy("conversation").agg(F.sort_array(F.collect_list("message")).alias("m"))
    return ordered.select(
        F.col("conversation").alias(conversation),
        F.array_join("m.text", "").alias("formatted"),
        F.array_compact("m.loss").alias("loss"),
        F.flatten(F.array_compact("m.attachments")).alias("attachments"),
    )


def turns(formatted: Column) -> Column:
    """array<struct<role, text>>: the turns of a formatted conversation, placeholders included."""
    pattern = F.lit(TURN)
    return F.zip_with(
        F.regexp_extract_all(formatted, pattern, F.lit(1)), F.regexp_extract_all(formatted, pattern, F.lit(2)),
        lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")),
    )


def masked_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, (s["first"] + 1).cast("int"), s["length"].cast("int")))), "")
