"""Typing staged text: keys, event dates and JSON metadata, plus JSON reads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TEXT = r"^[+-]?[0-9]+$"

# Date shapes the loader accepts, with the Spark pattern that reads each one.
DATE_FORMS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
)
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]"
    r"(:[0-5][0-9](\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)

# Marker appended after a JSON text so that trailing junk is detected: the
# wrapped array must hold exactly the value and this marker.
_END = "eventide:end-of-value"
JSON_WS_CONTAINER = r"^[ \t\n\r]*[\[{]"


def parse_key(text: Column) -> Column:
    """The key as a 64-bit integer after trimming spaces, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(KEY_TEXT), t.try_cast("bigint"))


def bad_key(text: Column) -> Column:
    """True for a non-null key text that is not a 64-bit integer."""
    return text.isNotNull() & parse_key(text).isNull()


def parse_event_date(text: Column) -> Column:
    """The real date written in one of the accepted forms, else NULL."""
    parts = [F.when(text.rlike(shape), F.try_to_date(text, fmt)) for shape, fmt in DATE_FORMS]
    parts.append(F.when(text.rlike(ISO_DATE_TIME), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")))
    return F.coalesce(*parts)


def parse_json_value(text: Column) -> Column:
    """The variant of a text that is exactly one JSON value, else NULL."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END)) & F.variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(wrapped, "$[0]", "variant"))


def json_value_sql(parsed: str) -> str:
    """SQL of :func:`parse_json_value`, where the column ``parsed`` holds :func:`wrapped_json_sql` of the text."""
    return (
        f"CASE WHEN try_variant_get({parsed}, '$[1]', 'string') = '{_END}' AND variant_get({parsed}, '$[2]', 'variant') IS NULL "
        f"THEN variant_get({parsed}, '$[0]', 'variant') END"
    )


def wrapped_json_sql(text: str) -> str:
    return f"try_parse_json(concat('[', {text}, ',\"{_END}\"]'))"


def parse_json_container(text: Column) -> Column:
    """The variant of a text that is exactly one JSON object or array, else NULL."""
    return F.when(text.rlike(JSON_WS_CONTAINER), parse_json_value(text))


# Text that is a plain number; casts alone would also read "NaN", "Infinity" or "1d".
NUMBER_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_NUMBER_TEXT = "^[+-]?[0-9]+([.][0-9]*)?$"


def _json_text_sql(column: str, path: str) -> str:
    """``path`` may be a plain key or start at the root, as in ``$.a.b``."""
    return f"trim(try_variant_get({column}, '{path if path.startswith('$') else '$.' + path}', 'string'))"


def json_whole_number_sql(column: str, path: str) -> str:
    """SQL reading a JSON value as a whole number: its fraction is dropped, numeric text is read, anything else is NULL."""
    text = _json_text_sql(column, path)
    return (
        f"CASE WHEN {text} RLIKE '{PLAIN_NUMBER_TEXT}' THEN try_cast(substring_index({text}, '.', 1) AS BIGINT) "
        f"WHEN {text} RLIKE '{NUMBER_TEXT}' THEN try_cast(try_cast({text} AS DECIMAL(38, 18)) AS BIGINT) END"
    )


def json_double_sql(column: str, path: str) -> str:
    """SQL reading a JSON value as a double: numeric text is read, anything else is NULL."""
    text = _json_text_sql(column, path)
    return f"CASE WHEN {text} RLIKE '{NUMBER_TEXT}' THEN try_cast({text} AS DOUBLE) END"
