import datetime as dt
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F

import sequential_model as ref
from eventide.plans import jobs
from test_loading import Model


def test_error_alerts_match_a_python_count(spark, medium):
    runs = spark.read.parquet(f"{medium}/run_records.parquet")
    docs = {tuple(r) for r in runs.select(*[F.to_json(F.struct(c)).alias(c) for c in runs.columns]).collect()}
    cols = runs.columns
    errors = defaultdict(list)
    for d in docs:
        row = dict(zip(cols, d))
        if '"error"' in row["status"]:
            errors[row["file"]].append(row["started_at"])
    want = {}
    for f, times in errors.items():
        if len(times) >= 3:
            want[f[9:-2]] = (len(times), sorted(times)[2])
    got = jobs.stream_error_alerts(spark, medium).select("FILE", "ERRORS", F.to_json(F.struct(F.col("THIRD_ERROR_AT").alias("started_at"))).alias("t")).collect()
    assert {r["FILE"]: (r["ERRORS"], r["t"]) for r in got} == want


def test_watermarked_counts_match_file_by_file_replay(spark, medium):
    model = Model(spark, medium)
    counts, top = defaultdict(lambda: [0, 0]), None
    for key in model.order:
        dates = [ref.parse_date(r[4]) for r in ref.staged(model.records.get(key, []))]
        dates = [d for d in dates if d is not None]
        mark = top - dt.timedelta(days=7) if top else None
        for d in dates:
            counts[d][1 if (mark and d < mark) else 0] += 1
        if dates:
            top = max([top] + dates) if top else max(dates)
    got = {r["EVENT_DATE"]: [r["ON_TIME"], r["LATE"]] for r in jobs.stream_watermarked_daily_counts(spark, medium).collect()}
    assert got == dict(counts)


def test_daily_type_counts_match_batch(spark, medium):
    model = Model(spark, medium)
    want = Counter()
    for key in model.order:
        for r in ref.staged(model.records.get(key, [])):
            want[(ref.parse_date(r[4]), r[3])] += 1
    got = {(r["EVENT_DATE"], r["EVENT_TYPE"]): r["RECORDS"] for r in jobs.stream_daily_type_counts(spark, medium).collect()}
    assert got == dict(want)


def test_hourly_statement_cost_matches_sql(spark, medium):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    want = con.execute(f"""
        SELECT date_trunc('hour', timezone('UTC', start_time)) AS w, query_tag, COUNT(*), SUM(total_elapsed_time)
        FROM read_parquet('{medium}/query_history.parquet') GROUP BY 1, 2""").fetchall()
    got = jobs.stream_hourly_statement_cost(spark, medium).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
