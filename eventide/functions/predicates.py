"""View predicates: Spark SQL text in which ``column:path`` reads a JSON value.

Spark parses the predicate. Each JSON value in it is then read by what it is used
with: as a number beside numbers and in arithmetic, as text beside text, as true or
false beside these or where a condition is expected, and as the type of a column
beside that column. Against numbers, JSON text that holds a number counts as one;
against text, only JSON text does. With an explicit ``::type`` a value is read as
that type, and is null where it can't be. Everything else stays as it is written.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

from eventide.functions.typing import json_double_sql

_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_COMPARISONS = {"EqualTo", "EqualNullSafe", "GreaterThan", "GreaterThanOrEqual", "LessThan", "LessThanOrEqual", "In"}
_ARITHMETIC = {"Add", "Subtract", "Multiply", "Divide", "IntegralDivide", "Remainder", "UnaryMinus", "UnaryPositive"}
_CONDITIONS = {"And", "Or", "Not"}
_NUMBERS = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


def _class(node) -> str:
    return node.getClass().getSimpleName()


def _children(node) -> list:
    found = node.children()
    return [found.apply(i) for i in range(found.size())]


def _is_json(node) -> bool:
    return _class(node) == "Alias" and _class(node.child()) == "SemiStructuredExtract"


def _kind(node, columns: Mapping[str, str]) -> str | None:
    """What an operand is: number, or the name of another type; None for a JSON value or where it can't be told."""
    name = _class(node)
    if _is_json(node):
        return None
    if name in _ARITHMETIC:
        return "number"
    if name in _COMPARISONS | _CONDITIONS:
        return "boolean"
    if name in ("Literal", "Cast"):
        kind = node.dataType().catalogString()
    elif name == "UnresolvedAttribute":
        kind = columns.get(node.name().lower())
    else:
        return next((k for k in (_kind(c, columns) for c in _children(node)) if k), None)
    return "number" if kind and kind.startswith(_NUMBERS) else None if kind == "void" else kind


def _read(extract, kind: str | None) -> str:
    """SQL reading a JSON value as ``kind``."""
    column, path = extract.child().sql(), extract.field().replace("\\", "\\\\").replace("'", "\\'")
    if kind == "number":
        return f"({json_double_sql(column, path)})"
    value = f"try_variant_get({column}, '{path}', 'variant')"
    if kind in ("string", "boolean"):
        return f"(CASE WHEN schema_of_variant({value}) = '{kind.upper()}' THEN try_variant_get({column}, '{path}', '{kind}') END)"
    return f"try_variant_get({column}, '{path}', '{kind or 'variant'}')"


def _reads(node, wanted: str | None, columns: Mapping[str, str]) -> Iterator[tuple[int, int, str]]:
    """(start, end, SQL) for each JSON value below ``node``, which is to be read as ``wanted`` if it is one itself."""

    def place(n, sql: str) -> tuple[int, int, str]:
        return n.origin().startIndex().get(), n.origin().stopIndex().get() + 1, sql

    name = _class(node)
    if _is_json(node):
        yield place(node, _read(node.child(), wanted))
        return
    if name == "Cast" and _is_json(node.child()):
        yield place(node, _read(node.child().child(), node.dataType().catalogString()))
        return
    below = _children(node)
    if name in _COMPARISONS or name == "UnresolvedFunction" and node.toString().lower().startswith("'between("):
        inner = next((k for k in (_kind(c, columns) for c in below) if k), "string")
    elif name in _CONDITIONS:
        inner = "boolean"
    else:
        inner = "number" if name in _ARITHMETIC else None if name in ("IsNull", "IsNotNull") else "string"
    for child in below:
        yield from _reads(child, inner, columns)


def json_paths_to_sql(predicate: str, columns: Mapping[str, str] | None = None) -> str:
    """``predicate`` with its JSON values read by type; ``columns`` gives the types of the table's columns by name.

    Raises ParseException where Spark can't parse the predicate.
    """
    parser = SparkSession.active()._jsparkSession.sessionState().sqlParser()
    known = {k.lower(): v for k, v in (columns or {}).items()}
    out, at = [], 0
    # The parser counts characters as code points, as Python does.
    for start, end, sql in sorted(_reads(parser.parseExpression(predicate), "boolean", known)):
        out += [predicate[at:start], sql]
        at = end
    return "".join([*out, predicate[at:]])


def valid_view_name(name: str) -> bool:
    """Letters, digits and underscores, starting with a letter."""
    return bool(name) and bool(_NAME.fullmatch(name))
