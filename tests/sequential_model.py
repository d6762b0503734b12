"""Brute-force, single-process versions of the load rules, used as test oracles.

They follow the documented rules with plain Python (the csv module, int(),
datetime.strptime, json) and apply files strictly one after another.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re

LOAD_NULLS = {"", "NULL", "null"}
DATE_FORMS = [
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
    (r"[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
    (r"[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
]
ISO_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?")


def split(text: str) -> list[str]:
    rows = list(csv.reader([text]))
    return rows[0] if rows else []


def drop_cr(record: str) -> str:
    return record[:-1] if record.endswith("\r") else record


def staged(records):
    """records: (line_no, record) of one object -> list of 6-field rows (nulls applied)."""
    out = []
    for line_no, rec in sorted(records):
        if line_no <= 1:
            continue
        text = drop_cr(rec)
        if text == "":
            continue
        fields = split(text)
        if len(fields) != 6:
            continue
        out.append([None if f in LOAD_NULLS else f for f in fields])
    return out


def parse_key(text):
    if text is None:
        return None, False
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63:
        return int(t), False
    return None, True


def parse_date(text):
    if text is None:
        return None
    for shape, fmt in DATE_FORMS:
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    if ISO_TIME.fullmatch(text):
        try:
            return dt.datetime.strptime(text[:10], "%Y-%m-%d").date()
        except ValueError:
            return None
    return None


def _no_constants(name):
    raise ValueError(name)


def parse_json_container(text):
    if text is None or not re.match(r"[ \t\n\r]*[\[{]", text):
        return None
    try:
        return json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return None


def typed_file(rows):
    """-> (typed rows, failure reason or None)."""
    typed, seen, reason = [], set(), None
    for r in rows:
        key, bad = parse_key(r[0])
        if bad:
            reason = "invalid_key"
        typed.append((key, r[1], r[2], r[3], parse_date(r[4]), parse_json_container(r[5])))
    if reason is None:
        for t in typed:
            if t[0] is not None:
                if t[0] in seen:
                    reason = "duplicate_key"
                    break
                seen.add(t[0])
    return typed, reason


def apply_sequentially(table: list, files: list) -> list:
    """Apply typed files one by one: replace every row with the key, insert otherwise."""
    for rows in files:
        keys = {r[0] for r in rows if r[0] is not None}
        table = [t for t in table if t[0] is None or t[0] not in keys] + list(rows)
    return table


def canonical(value):
    """JSON value with numbers as floats, for comparing across parsers."""
    if isinstance(value, dict):
        return {k: canonical(v) for k, v in value.items()}
    if isinstance(value, list):
        return [canonical(v) for v in value]
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    return float(value)


def row_key(row):
    return json.dumps([row[0], row[1], row[2], row[3], str(row[4]) if row[4] else None, canonical(row[5])], sort_keys=True, default=str)
