"""Upkeep jobs against plain versions of what they state."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.functions.predicates import json_paths_to_sql
from eventide.operators.inference import unique_names
from eventide.plans import jobs, upkeep
from eventide.plans.store import EventTable
from eventide.session import run_dir

from test_loading import Model, as_rows, ref


def figures(df):
    return {(r.EVENT_DATE, r.COUNTRY): (r.EVENTS, r.SIGNUPS, r.PURCHASES, r.REVENUE and round(r.REVENUE, 2), r.USERS) for r in df.collect()}


def test_summary_follows_the_table_and_then_rests(spark, small):
    state = run_dir(spark, "summary-test")
    before, wanted = figures(jobs.daily_country_activity(spark, small)), figures(upkeep.jobs.activity.daily_country_activity(upkeep.ev.flatten(jobs.watch_ingest_once(spark, small))))
    found = upkeep.refresh_summary_after_load(spark, small, state)
    assert figures(found) == wanted
    assert {(r.EVENT_DATE, r.COUNTRY) for r in found.collect() if r.CHANGED} == {k for k, v in wanted.items() if before.get(k) != v}
    again = upkeep.refresh_summary_after_load(spark, small, state)
    assert figures(again) == wanted and again.where("CHANGED").count() == 0


def test_lost_rows_come_back_once_from_their_last_file(spark, small):
    model, last = Model(spark, small), {}
    for key in model.order:
        if key in model.marked:
            rows, reason = model.typed(key)
            last |= {r[0]: (ref.row_key(r), key) for r in rows if r[0] is not None} if reason is None else {}
    have = {r[0] for r in model.base}
    table = EventTable(spark, run_dir(spark, "repair-test"))
    table.write(jobs.parent(spark, small))
    found = upkeep.restore_lost_rows(spark, small, table)
    assert {r.ID: r.SOURCE_FILE for r in found.collect()} == {k: f for k, (_, f) in last.items() if k not in have}
    assert as_rows(found) == Counter(r for k, (r, _) in last.items() if k not in have)
    assert table.read().count() == len(model.base) + found.count()
    assert upkeep.restore_lost_rows(spark, small, table).count() == 0


def test_idle_runs_change_nothing(spark, small):
    model = Model(spark, small)
    failed = len(model.failures([k for k in model.order if k not in model.marked]))
    rows = [tuple(r)[:6] + (r.TABLE_CHANGED,) for r in upkeep.watch_idle_run(spark, small).orderBy("RUN").collect()]
    assert rows == [(2, "retried" if failed else "idle", failed, 0, 0, failed, False), (3, "idle", 0, 0, 0, 0, False)]


def test_idle_runs_over_tables_stored_as_folders(spark, small, tmp_path):
    for name in ("landing_objects", "landed_lines", "processed_marks", "parent_events"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    whole, parts = (sorted(map(tuple, upkeep.watch_idle_run(spark, str(d)).collect())) for d in (small, tmp_path))
    assert parts == whole


def test_step_costs_come_from_the_shared_log(spark, small):
    rows = {(r.QUERY_TAG, r.STEP): r.RUNS for r in upkeep.step_log_cost_report(spark, small).collect()}
    assert rows == {("etl_ingest", s): 2 for s in ("infer", "create", "stage", "merge", "publish", "cleanup", "validate")} | {("custom_views", "publish"): 1}


def test_segments_hold_the_rows_that_they_name(spark, small):
    wanted = Counter()
    for r in Model(spark, small).base:
        meta = r[5] if isinstance(r[5], dict) else {}

        def number(key):
            try:
                return None if isinstance(meta.get(key), bool) else float(meta.get(key))
            except (TypeError, ValueError):
                return None

        device = meta.get("device")
        wanted["MID_SPENDERS"] += number("amount") is not None and 50 <= number("amount") <= 100
        wanted["KEY_USERS"] += number("user_id") in (4242, 7)
        wanted["LONG_SESSIONS"] += (number("session_duration") or 0) > 30
        wanted["MOBILE"] += isinstance(device, dict) and device.get("os") in ("ios", "android")
        wanted["GERMAN_NAMED"] += r[2] == "DE" and r[1] is not None and r[1] != "event_metadata:amount"
    found = upkeep.segment_views(spark, small)
    assert found.columns == ["VIEW_NAME", *jobs.flatten_events(spark, small).columns]
    assert {r.VIEW_NAME: r["count"] for r in found.groupBy("VIEW_NAME").count().collect()} == {k: n for k, n in wanted.items() if n}


@pytest.mark.parametrize("predicate, rows", [
    ("m:n > (5)", [1]), ("(m:n) > 5", [1]), ("m:n + 1 > 6", [1]), ("m:t = c", [0]), ("m:f = true", [0]), ("m:f", [0]), ("m:t = '7'", []),
    ("m:t IS NULL", []), ("m:x.y IS NULL", [0, 1]), ("'é' <> 'm:t' AND m:t IN ('a', '7')", [0]), ("-1 < m:n", [0, 1]), ("lower(m:t) = 'a'", [0]),
])
def test_json_values_are_read_by_what_they_are_compared_with(spark, predicate, rows):
    table = spark.createDataFrame([(0, '{"n":5,"t":"a","f":true}', "a"), (1, '{"n":"60.5","t":7,"f":"true"}', "7")], "i int, j string, c string").select("i", "c", F.parse_json("j").alias("m"))
    assert sorted(r.i for r in table.where(json_paths_to_sql(predicate, dict(table.dtypes))).collect()) == rows


def test_tables_of_other_shapes_load_whole_and_once(spark, small):
    found = upkeep.load_tables_by_schema(spark, small).collect()
    for name in ("customer", "supplier", "part", "orders"):
        source = spark.read.parquet(f"{small}/{name}.parquet")
        rows = sorted((r for r in found if r.TABLE_NAME == name), key=lambda r: r.POSITION)
        assert [r.COLUMN_NAME for r in rows] == [c.upper() for c in source.columns]
        assert {r.TABLE_ROWS for r in rows} == {source.count()}
        kinds = {c.upper(): k for c, k in source.dtypes}
        for r in rows:
            if kinds[r.COLUMN_NAME].startswith(("timestamp", "date")):
                assert r.COLUMN_TYPE == "DATE" and r.NON_NULL == r.TABLE_ROWS


def test_first_file_loads_by_its_own_columns(spark, tmp_path):
    """A made-up file whose dates take forms of the all-dates rule, and with a repeated and an empty name."""
    records = ["id,When,when,", '1,"Jan 5, 2024",3/5/2024,x', '2,"Feb 6, 2024",4/5/2024,y', "3,too,many,fields,here"]
    lines = spark.createDataFrame([("a.csv", i, r) for i, r in enumerate(records, 1)], "object_key string, line_no long, record string")
    lines.write.parquet(f"{tmp_path}/landed_lines.parquet")
    spark.sql("select 'a.csv' as object_key, 9L as size_bytes, timestamp'2024-01-01' as last_modified").write.parquet(f"{tmp_path}/landing_objects.parquet")
    table = EventTable(spark, run_dir(spark, "first-test"))
    schema = jobs.etl_first_load(spark, str(tmp_path), table)
    assert [r.COLUMN_TYPE for r in schema.orderBy("POSITION").collect()] == ["INTEGER", "DATE", "DATE", "VARCHAR"]
    assert table.read().columns == ["ID", "WHEN", "WHEN_2", "COLUMN_4"]
    assert sorted(tuple(map(str, r)) for r in table.read().collect()) == [("1", "2024-01-05", "2024-03-05", "x"), ("2", "2024-02-06", "2024-04-05", "y")]
    assert unique_names(["A", "A", "A_2", "", "A"]) == ["A", "A_3", "A_2", "COLUMN_4", "A_4"]


def test_equal_numbers_in_json_are_equal_however_they_are_written(spark):
    from eventide.operators.merge import json_value_text
    pairs = [("1e7", "10000000"), ("1.23456785e7", "12345678.5"), ("100.0", "1e2"), ('["1e7 1.0", 3E8]', '["1e7 1.0",300000000]')]
    for a, b in pairs:
        row = spark.range(1).select(*[json_value_text(F.parse_json(F.lit(json_text))) for json_text in (a, b)]).first()
        assert row[0] == row[1], (a, b, row)
    assert json.loads(spark.range(1).select(json_value_text(F.parse_json(F.lit('{"t":"2e9","n":2e9}')))).first()[0]) == {"t": "2e9", "n": 2000000000}
