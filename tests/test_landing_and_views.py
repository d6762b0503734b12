import gzip
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from eventide.functions.typing import json_double_sql
from eventide.functions.predicates import json_paths_to_sql, valid_view_name
from eventide.operators import events as ev
from eventide.operators.quality import validation_report
from eventide.operators.staging import accepted_records, data_file_lines
from eventide.plans import jobs
from eventide.plans.etl import publish_default_views
from eventide.plans.store import EventTable
from eventide.session import run_dir


def test_landed_files_round_trip(spark, small):
    target = tempfile.mkdtemp(prefix="landing-")
    written = {r["OBJECT_KEY"]: r for r in jobs.land_csv_files(spark, small, target_dir=target).collect()}
    lines = spark.read.parquet(f"{small}/landed_lines.parquet").collect()
    objects = spark.read.parquet(f"{small}/landing_objects.parquet").collect()
    by_key = {}
    for r in lines:
        by_key.setdefault(r["object_key"], []).append((r["line_no"], r["record"]))
    for o in objects:
        key = o["object_key"]
        path = os.path.join(target, key)
        if key.endswith("/"):
            assert os.path.isdir(path)
            continue
        want = b"".join(rec.encode("utf-8") + b"\n" for _, rec in sorted(by_key.get(key, [])))
        with open(path, "rb") as fh:
            assert fh.read() == want, key
        assert written[key]["BYTES"] == len(want)
        assert written[key]["RECORDS"] == len(by_key.get(key, []))
        assert abs(os.path.getmtime(path) - o["last_modified"].timestamp()) < 1


def test_gzip_stage_equals_plain_stage(spark, medium):
    target = tempfile.mkdtemp(prefix="landing-gz-")
    got = jobs.gzip_roundtrip_stage(spark, medium, target_dir=target)
    lines = spark.read.parquet(f"{medium}/landed_lines.parquet")
    objects = spark.read.parquet(f"{medium}/landing_objects.parquet")
    plain = accepted_records(data_file_lines(lines, objects)).select("OBJECT_KEY", "ID", "NAME", "COUNTRY", "EVENT_TYPE", "EVENT_DATE", "EVENT_METADATA")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.collect()))
    some = [f for f in os.listdir(target) if f.endswith(".csv.gz")][0]
    with gzip.open(os.path.join(target, some)) as fh:
        fh.read()


def test_json_path_predicates():
    assert json_paths_to_sql("event_metadata:amount > 100") == f"({json_double_sql('event_metadata', 'amount')}) > 100"
    assert json_paths_to_sql("event_metadata:amount::double >= 99.99") == "try_variant_get(event_metadata, '$.amount', 'double') >= 99.99"
    assert json_paths_to_sql("country = 'US'") == "country = 'US'"
    assert valid_view_name("US_EVENTS") and not valid_view_name(" NAMIBIA") and not valid_view_name("1X")


def test_custom_views_follow_requests(spark, medium):
    got = {r["VIEW_NAME"]: r for r in jobs.publish_custom_views(spark, medium).collect()}
    requests = spark.read.parquet(f"{medium}/view_requests.parquet").orderBy("request_id").collect()
    alive = {}
    for r in requests:
        name = r["view_name"].upper()
        if not valid_view_name(name):
            continue
        if r["action"] == "drop":
            alive.pop(name, None)
        elif (r["source_table"] or "PARENT_EVENTS").upper() == "PARENT_EVENTS" and r["filter_condition"] not in (
                "amount >> 5", "country = 'US' AND", "no_such_column = 1"):
            alive[name] = r
    assert set(got) == set(alive)
    table = jobs.parent(spark, medium)
    for name, r in alive.items():
        want = table.filter(F.coalesce(F.expr(json_paths_to_sql(r["filter_condition"])), F.lit(False))).count()
        assert got[name]["ROW_COUNT"] == want
        assert got[name]["CREATED"] == r["requested_at"].replace(tzinfo=None) or got[name]["CREATED"] == r["requested_at"]


def test_views_see_new_versions_and_missing_relations_count_minus_one(spark):
    table = EventTable(spark, run_dir(spark, "views-test"))
    rows = [(1, "a", "DE", "signup", None, '{"user_id": 1}'), (2, "b", "FR", "purchase", None, "not json")]
    schema = "id bigint, name string, country string, event_type string, event_date date, event_metadata string"
    table.write(ev.typed_table(spark.createDataFrame(rows, schema)))
    publish_default_views(table)
    assert spark.table(table.view_name("GERMANY_EVENTS")).count() == 1
    more = rows + [(3, "c", "DE", "signup", None, None)]
    table.write(ev.typed_table(spark.createDataFrame(more, schema)))
    assert spark.table(table.view_name("GERMANY_EVENTS")).count() == 2
    props = spark.sql(f"SHOW TBLPROPERTIES {table.view_name('GERMANY_EVENTS')}").collect()
    assert ("secure", "true") in [(p[0], p[1]) for p in props]
    report = {(r["CHECK"], r["SUBJECT"]): (r["VALUE"], r["OK"]) for r in validation_report(
        spark, [("T", table.qualified), ("GONE", f"`{table.database}`.`NOPE`")], table.qualified).collect()}
    assert report[("row_count", "T")] == (3, True)
    assert report[("row_count", "GONE")] == (-1, False)
    assert report[("non_null_json", "EVENT_METADATA")] == (1, True)
    assert report[("has_user_id", "EVENT_METADATA")] == (1, True)
