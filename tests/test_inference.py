from eventide.operators.inference import column_profile, detect_schema

# Made-up single-column files, one per inference rule; values are written as CSV fields.
CASES = {
    "json_80": (['"{""a"":1}"'] * 4 + ["text"], "VARIANT"),
    "json_60": (['"{""a"":1}"'] * 3 + ["text", "more"], "VARCHAR"),
    "json_scalars": (['"""x"""', "true", "1.5x"], "VARCHAR"),
    "json_junk": (['"{""a"":1} x"', '"{""a"":1}]"', '"{""a"":1,}"'], "VARCHAR"),
    "json_dup_key": (['"{""a"":1,""a"":2}"'], "VARIANT"),
    "dates_mixed_half": (["2025-01-02", "2025-01-03", "01/02/2025", "01/03/2025"], "DATE"),
    "dates_and_text": (["2025-01-02", "2025-01-03", "01/02/2025", "soon"], "VARCHAR"),
    "dates_impossible": (["2025-99-99", "2025-98-98"], "DATE"),
    "iso_times": (["2024-01-05T10:11:12", "2024-01-06T00:00:00"], "DATE"),
    "years": (["2020", "2021"], "INTEGER"),
    "whole_numbers": (["1.0", "1e3"], "INTEGER"),
    "fractions": (["1", "2.5"], "FLOAT"),
    "suffix": (["1", "1d"], "VARCHAR"),
    "all_null": (["", "NA", "null"], "VARCHAR"),
    "null_tokens": (["1", "NA", "2", " 3 "], "INTEGER"),
    "huge": (["99999999999999999999"], "FLOAT"),
    "month_names": (["Jan 5, 2024", "05-Feb-2024", "3/4/2024"], "DATE"),
}


def landed(spark):
    rows = []
    for name, (values, _) in CASES.items():
        rows.append((name, 1, "c"))
        rows += [(name, i + 2, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "object_key string, line_no bigint, record string")


def test_inference_rules(spark):
    got = {r["OBJECT_KEY"]: r["COLUMN_TYPE"] for r in detect_schema(landed(spark)).collect()}
    assert got == {name: want for name, (_, want) in CASES.items()}


def test_profile_counts_do_not_depend_on_partitioning(spark):
    df = landed(spark)
    one = sorted(map(tuple, column_profile(df.coalesce(1)).collect()))
    many = sorted(map(tuple, column_profile(df.repartition(7)).collect()))
    assert one == many


def test_header_names_trimmed_and_upper_cased(spark):
    df = spark.createDataFrame([("f", 1, " id, Name ,x\r"), ("f", 2, "1,a,2")], "object_key string, line_no bigint, record string")
    got = [(r["POSITION"], r["COLUMN_NAME"], r["COLUMN_TYPE"]) for r in detect_schema(df).orderBy("POSITION").collect()]
    assert got == [(1, "ID", "INTEGER"), (2, "NAME", "VARCHAR"), (3, "X", "INTEGER")]
