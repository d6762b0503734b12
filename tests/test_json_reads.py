"""Numbers read out of the JSON metadata, and predicates on JSON paths."""

import pytest
from pyspark.sql import functions as F

from eventide.functions.predicates import json_paths_to_sql, valid_view_name
from eventide.functions.typing import json_double_sql, json_whole_number_sql


@pytest.mark.parametrize(
    "value, whole, double",
    [
        ('"NaN"', None, None), ('"Infinity"', None, None), ('"1d"', None, None), ('"150f"', None, None), ("true", None, None), ("null", None, None),
        ('"u123"', None, None), ("12.99999999999", 12, 12.99999999999), ("-0.5", 0, -0.5), ("1e2", 100, 100.0), ("100", 100, 100.0), ('" 7.5 "', 7, 7.5),
    ],
)
def test_json_numbers(spark, value, whole, double):
    row = spark.range(1).select(F.parse_json(F.lit(f'{{"a": {value}}}')).alias("v"))
    assert tuple(row.selectExpr(json_whole_number_sql("v", "a"), json_double_sql("v", "a")).first()) == (whole, double)


ROWS = ['{"n": 5, "t": "a"}', '{"n": "60.5", "t": "b"}', '{"n": "NaN", "t": "5"}', '{"t": null}', '{"n": 300}']


@pytest.mark.parametrize(
    "predicate, rows",
    [
        ("m:n BETWEEN 1 AND 200", [0, 1]), ("m:n IN (5, 6)", [0]), ("100 < m:n", [4]), ("m:n > 5.5", [1, 4]), ("m:t IN ('a', 'b')", [0, 1]),
        ("'b' = m:t", [1]), ("m:n::int = 5", [0]), ("s <> 'm:n > 5'", [0, 1, 2, 3, 4]), ("s = 'it''s m:n' OR m:t = '5'", [2]), ("m:n not between 1 and 200", [4]),
    ],
)
def test_json_predicates(spark, predicate, rows):
    table = spark.createDataFrame([(i, x, "s") for i, x in enumerate(ROWS)], "i int, j string, s string").select("i", "s", F.parse_json("j").alias("m"))
    assert sorted(r.i for r in table.where(json_paths_to_sql(predicate)).collect()) == rows


def test_view_names():
    assert valid_view_name("A_1") and not valid_view_name("A\n") and not valid_view_name("1A") and not valid_view_name("")
