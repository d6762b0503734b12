"""Formatting conversations of typed content parts as training text.

A turn is a list of parts: text, or an image, audio clip or document that is
kept elsewhere. Formatting visits the parts in order. Text is written out; any
other part leaves a placeholder and an entry in the conversation's list of
attachments, with its reference and the number of tokens that it will take in
the placeholder's stead.

The template puts turns to be learned between ``<s>`` and ``</s>`` and all others
between ``[INST]`` and ``[/INST]``; each begins with its role and a line break.
Where a text or role itself holds one of these strings, a backslash is put after
its first character (one more, if there are some already), so that control
strings come from the template alone and reading back is exact. Neighbouring text
parts are joined first, as a control string may begin in one and end in the next.
A line break in a role is written as ``<line>``.

Everything is a DataFrame expression and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
#: A conversation's rows come as (conv_id, turn, role, parts).
PARTS = "array<struct<type:string,text:string,ref:string,amount:double>>"
#: Tokens for each unit of ``amount``: image tiles, seconds of audio, pages.
TOKENS = {"image": 256, "audio": 25, "document": 600}
#: Text tokens are estimated at so many characters each.
CHARACTERS_PER_TOKEN = 4

_NAMES = r"(/?(?:s|image|audio|document|part|line)>|/?INST\])"
_TURN = r"(?s)\[INST\].*?\[/INST\]|<s>.*?</s>"


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``unescaped`` gives it back."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _NAMES, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _NAMES, "$1$2$3")


def text_part(text: Column) -> Column:
    """A turn of one text part; null is empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("amount")))


def _other_parts(parts: Column) -> Column:
    """The places of all parts that aren't text, from 1, and one place behind the last part."""
    places = F.sequence(F.lit(1), F.size(parts) + 1)
    return F.filter(places, lambda i: (i > F.size(parts)) | ~F.equal_null(F.get(parts, i - 1)["type"], F.lit("text")))


def _visit(parts: Column, others: Column) -> tuple[Column, Column]:
    """(the turn's text, its attachments) of a list of parts. A part of an unknown type is a ``<part>``."""

    def kind(part: Column) -> Column:
        return F.when(part["type"].isin(*TOKENS), part["type"]).otherwise("part")

    def written(place: Column, i: Column) -> Column:
        """The text since the part before, and this part's placeholder."""
        before = F.coalesce(F.get(others, i - 1), F.lit(0))
        text = F.array_join(F.transform(F.slice(parts, before + 1, place - before - 1), lambda p: F.coalesce(p["text"], F.lit(""))), "")
        return F.concat(escaped(text), F.when(place > F.size(parts), "").otherwise(F.concat(F.lit("<"), kind(F.get(parts, place - 1)), F.lit(">"))))

    rate = F.create_map(*(F.lit(x) for pair in {**TOKENS, "part": 1}.items() for x in pair))
    attached = F.transform(
        F.filter(parts, lambda p: ~F.equal_null(p["type"], F.lit("text"))),
        lambda p: F.struct(kind(p).alias("type"), p["ref"].alias("ref"), F.ceil(F.coalesce(p["amount"], F.lit(1.0)) * F.element_at(rate, kind(p))).cast("long").alias("tokens")),
    )
    return F.array_join(F.transform(others, written), ""), attached


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, attachments, n_tokens) of each conversation in ``turns`` (conv_id, turn, role, parts).

    Turns are ordered by ``turn``, null first, then by role and text, so the
    order is fixed where numbers repeat. Null roles and parts are empty. A
    conversation is one value in the result and so in one task; turns are
    formatted before they are brought together.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    given = turns.select("conv_id", "turn", "role", F.coalesce(F.col("parts"), F.expr(f"cast(array() as {PARTS})")).alias("parts"))
    text, attached = _visit(F.col("parts"), F.col("others"))
    body = F.concat(F.replace(escaped(role), F.lit("\n"), F.lit("<line>")), F.lit("\n"), F.col("_text"))
    wrapped = F.when(role == LEARNED_ROLE, F.concat(F.lit("<s>"), body, F.lit("</s>"))).otherwise(F.concat(F.lit("[INST]"), body, F.lit("[/INST]")))
    each = given.withColumn("others", _other_parts(F.col("parts"))).select("conv_id", "turn", "role", text.alias("_text"), attached.alias("attached")).select("conv_id", F.struct("turn", role.alias("role"), wrapped.alias("text"), "attached").alias("one"))
    whole = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    written = whole.select("conv_id", F.array_join("all.text", "").alias("formatted"), F.flatten("all.attached").alias("attachments"))
    tokens = F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
    return written.withColumn("n_tokens", F.ceil(F.length("formatted") / CHARACTERS_PER_TOKEN) + tokens)


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation, as array of (role, text, learned); placeholders stay in the text."""

    def turn(string: Column) -> Column:
        learned = string.startswith("<s>")
        body = F.when(learned, F.substring(string, F.lit(4), F.length(string) - 7)).otherwise(F.substring(string, F.lit(7), F.length(string) - 13))
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescaped(F.replace(role, F.lit("<line>"), F.lit("\n"))).alias("role"), unescaped(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"), learned.alias("learned"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader of the formatted text finds in it, for ``turns`` (conv_id, turn, role, text) of text alone.

    For each conversation: the number of turns, a digest of their roles and
    texts, the length and digest of all text to be learned, and the length of
    the formatted text.
    """
    written = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = written.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = read.withColumn("said", said).withColumn("learned", F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), ""))
    return learned.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.col("said").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
    )
