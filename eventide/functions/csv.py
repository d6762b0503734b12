"""Splitting a CSV record into fields with Spark expressions.

A record is split on commas. A field that starts with a double quote runs to
the next quote that is not doubled; commas and line breaks inside it are
literal and two quotes stand for one. Text after the closing quote, up to the
next comma, is kept as it is, and a quote left open takes the rest of the
record. A quote inside an unquoted field is an ordinary character. This is
the behaviour of Python's ``csv`` reader with its default dialect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field preceded by its separator. Possessive quantifiers keep the regex
# engine from backtracking or recursing on very long quoted fields.
FIELD_TOKEN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,"]?[^,]*+)'
QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'

# Field texts the loader reads as SQL NULL, quoted or not.
LOAD_NULL_TOKENS = ("", "NULL", "null")

# Field texts type inference reads as missing after stripping white space,
# besides the empty string.
INFERENCE_NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def drop_final_cr(record: Column) -> Column:
    """The record without one trailing carriage return."""
    return F.regexp_replace(record, r"\r\z", "")


def unquote(token: Column) -> Column:
    """The value of one raw field token: quotes removed and doubled quotes undone."""
    inner = F.regexp_replace(F.regexp_extract(token, QUOTED_FIELD, 1), '""', '"')
    return F.when(token.startswith('"'), F.concat(inner, F.regexp_extract(token, QUOTED_FIELD, 2))).otherwise(token)


def split_tokens(text: Column) -> Column:
    """array<string> of raw field tokens (quotes kept); an empty record gives an empty array.

    Field ``i`` is ``unquote(get(tokens, i))``; reading fields by position this
    way keeps the work inside generated code.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_TOKEN), 1)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(tokens)


def split_fields(text: Column) -> Column:
    """array<string> of field values; an empty record gives an empty array."""
    return F.transform(split_tokens(text), unquote)


def load_null(value: Column) -> Column:
    """The field as the loader stores it: NULL for empty, NULL and null."""
    return F.when(~value.isin(*LOAD_NULL_TOKENS), value)


def strip_ws(value: Column) -> Column:
    """Strip Unicode white space from both ends, as Python's ``str.strip`` does."""
    return F.regexp_replace(value, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def inference_value(value: Column) -> Column:
    """The stripped value type inference sees, NULL for the missing-value tokens."""
    s = strip_ws(value)
    return F.when((s != "") & ~s.isin(*INFERENCE_NULL_TOKENS), s)
