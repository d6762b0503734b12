import datetime as dt
import json

from pyspark.sql import functions as F

import sequential_model as ref
from eventide.functions.csv import drop_final_cr, split_fields
from eventide.functions.typing import parse_event_date, parse_json_container, parse_json_value, parse_key
from eventide.operators.staging import accepted_records, quarantined_records

# Made-up CSV records, including deliberately malformed ones.
ODD_RECORDS = [
    'a,b,"c,d",e', ",", '"abc"de"f,g', '"open,x', 'a,"b""c",""', '"ab""', 'x,"y\nz",w', "", " ", 'a, "b"',
    '1,Zoë,DE,signup,2024-01-01,"{""user_id"": 1}"', 'ab"c,d', '"",""', ',,,,,', '"a""",b',
]


def test_split_matches_python_csv_on_odd_records(spark):
    df = spark.createDataFrame([(r,) for r in ODD_RECORDS], "t string")
    got = [r[0] for r in df.select(split_fields(F.col("t"))).collect()]
    assert got == [ref.split(r) for r in ODD_RECORDS]


def test_split_matches_python_csv_on_every_landed_record(spark, medium):
    lines = spark.read.parquet(f"{medium}/landed_lines.parquet")
    rows = lines.select("record", split_fields(drop_final_cr(F.col("record"))).alias("f")).collect()
    assert len(rows) > 10000
    for r in rows:
        assert r["f"] == ref.split(ref.drop_cr(r["record"])), r["record"][:200]


def test_staging_and_quarantine_partition_the_records(spark, medium):
    lines = spark.read.parquet(f"{medium}/landed_lines.parquet")
    body = lines.filter("line_no > 1").filter(drop_final_cr(F.col("record")) != "").count()
    assert accepted_records(lines).count() + quarantined_records(lines).count() == body


def test_staged_rows_match_python_csv(spark, small):
    lines = spark.read.parquet(f"{small}/landed_lines.parquet")
    by_obj = {}
    for r in lines.collect():
        by_obj.setdefault(r["object_key"], []).append((r["line_no"], r["record"]))
    expected = sorted((k, tuple(row)) for k, recs in by_obj.items() for row in ref.staged(recs))
    cols = ["ID", "NAME", "COUNTRY", "EVENT_TYPE", "EVENT_DATE", "EVENT_METADATA"]
    got = sorted((r["OBJECT_KEY"], tuple(r[c] for c in cols)) for r in accepted_records(lines).collect())
    assert got == expected


def test_key_typing(spark):
    texts = [" 12", "+5", "1.0", "1e3", "abc", "#12", "", "99999999999999999999", "-7", "\t3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_key(F.col("t"))).collect()]
    assert got == [ref.parse_key(t)[0] for t in texts]


def test_date_typing(spark):
    texts = ["2024-02-29", "2024-02-30", "2024-47-63", "02/29/2024", "13/01/2024", "31-12-2024", "2024/01/05",
             "2024-01-05T10:11:12", "2024-01-05T25:11:12", "2024-1-5", " 2024-01-05", "2024-01-05 junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_date(F.col("t"))).collect()]
    assert got == [ref.parse_date(t) for t in texts]
    assert got[0] == dt.date(2024, 2, 29)


def test_json_typing(spark):
    texts = ['{"a":1}', '{"a":1} x', '{"a":1}]', '{"a":1,}', '{"a":1,"a":2}', ' {"a":1} ', "[1,2]", '"x"', "true",
             "null", "NaN", "", "n/a", '{"a":1},{"b":2}', '{"a": {"b": [1, 2.50]}}', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [None if r[0] is None else json.loads(r[0]) for r in df.select(F.to_json(parse_json_container(F.col("t")))).collect()]
    want = [ref.parse_json_container(t) for t in texts]
    assert [ref.canonical(g) for g in got] == [ref.canonical(w) for w in want]
    assert got[4] == {"a": 2}


def test_any_json_value_keeps_scalars(spark):
    df = spark.createDataFrame([('"x"',), ("3",), ("tru",)], "t string")
    got = [r[0] for r in df.select(F.to_json(parse_json_value(F.col("t")))).collect()]
    assert got == ['"x"', "3", None]
