"""Jobs over a small data folder written by hand, with the rows that each must give."""

import datetime as dt

import pytest

from eventide.plans import jobs
from eventide.plans.store import EventTable, child_names
from eventide.session import run_dir

HEADER = "id,name,country,event_type,event_date,event_metadata"
#: Made-up events; the fourth has broken JSON on purpose.
STORED = [
    (1, "Ana", "DE", "signup", dt.date(2024, 3, 1), '{"user_id": 7, "session_duration": 40}'),
    (2, "Bo", "US", "purchase", dt.date(2024, 3, 2), '{"user_id": "8", "amount": 1e2}'),
    (3, "Cy", "US", "purchase", dt.date(2024, 4, 5), '{"user_id": null, "amount": "60.5"}'),
    (4, "Di", "de", "signup", None, "broken{"),
    (None, "Ed", "FR", "signup", dt.date(2024, 3, 31), '{"amount": "NaN"}'),
]
#: Made-up files in load order; the last holds a key twice and so fails.
FILES = {
    "a.csv": [
        HEADER,
        '1,Ana,DE,signup,2024-03-01,"{""session_duration"": 40.0, ""user_id"": 7}"',
        "2,Bob,US,purchase,2024-03-02,",
        '9,New,UK,signup,2024-47-63,"{bad"',
        ",NoKey,UK,signup,,",
        "5,short",
    ],
    "b.csv": [HEADER, '9,New,UK,signup,2024-47-63,"{bad"', "2,Bo,US,purchase,2024-03-02,NULL"],
    "c.csv": [HEADER, "9,x,UK,signup,,", "9,y,UK,signup,,"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("data"))
    spark.createDataFrame(STORED, "id long, name string, country string, event_type string, event_date date, event_metadata string").coalesce(1).write.parquet(f"{path}/parent_events.parquet")
    lines = [(key, i + 1, record) for key, records in FILES.items() for i, record in enumerate(records)]
    spark.createDataFrame(lines, "object_key string, line_no long, record string").coalesce(1).write.parquet(f"{path}/landed_lines.parquet")
    listed = [(key, 100, dt.datetime(2024, 5, day + 1), "e", "text/csv") for day, key in enumerate(FILES)]
    spark.createDataFrame(listed, "object_key string, size_bytes long, last_modified timestamp, etag string, content_type string").write.parquet(f"{path}/landing_objects.parquet")
    return path


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_flattened_events_and_filters(spark, folder):
    assert rows(jobs.flatten_events(spark, folder), "ID", "USER_ID", "SESSION_DURATION", "AMOUNT") == rows(spark.createDataFrame(
        [(1, 7, 40, None), (2, 8, None, 100.0), (3, None, None, 60.5), (4, None, None, None), (None, None, None, None)], "a long, b long, c long, d double"))
    expected = {
        jobs.amount_over_100: [], jobs.us_amount_over_50: [2, 3], jobs.sessions_over_30: [1], jobs.events_by_country: [2, 3],
        jobs.event_by_id: [1], jobs.events_in_date_range: [1, 2, None], jobs.view_germany_events: [1], jobs.view_signups: [1, 4, None],
    }
    for job, ids in expected.items():
        assert rows(job(spark, folder), "ID") == [(i,) for i in ids], job.__name__
    assert rows(jobs.view_recent_signups(spark, folder, as_of="2024-04-01"), "name") == [("Ed",)]


def test_checks_read_the_table_in_place(spark, folder):
    assert rows(jobs.validate_row_counts(spark, folder)) == [
        ("GERMANY_EVENTS", 1, True), ("NO_SUCH_TABLE", -1, False), ("PARENT_EVENTS", 5, True), ("RECENT_SIGNUPS", 3, True)]
    assert rows(jobs.json_column_check(spark, folder)) == [("PARENT_EVENTS", "EVENT_METADATA", 5, 4, 3, True)]
    table = jobs.stored_table(spark, folder, "in-place")
    assert table.read().count() == 5 and not child_names(spark, f"{table.root}/parent_events"), "no event row is written"


def test_reports_on_landed_files(spark, folder):
    assert rows(jobs.cast_failure_counts(spark, folder)) == [("a.csv", 4, 0, 1, 1, 1), ("b.csv", 2, 0, 0, 1, 1), ("c.csv", 2, 0, 0, 0, 0)]
    assert rows(jobs.duplicate_keys_in_files(spark, folder)) == [("c.csv", 9, 2, 2)]
    assert rows(jobs.batch_change_classification(spark, folder)) == [("a.csv", 1, 1, 1, 1), ("b.csv", 1, 1, 0, 0)]
    kinds = [r[1] for r in rows(jobs.detect_schema_per_file(spark, folder).where("OBJECT_KEY = 'a.csv'"), "POSITION", "COLUMN_TYPE")]
    assert kinds == ["INTEGER", "VARCHAR", "VARCHAR", "VARCHAR", "DATE", "VARCHAR"]


def test_versions_of_events(spark, folder):
    day = [dt.datetime(2024, 5, n) for n in (1, 2)]
    assert rows(jobs.event_version_history(spark, folder), "ID", "VERSION", "NAME", "VALID_FROM", "VALID_TO", "SOURCE_FILE") == [
        (1, 1, "Ana", day[0], None, "a.csv"), (2, 1, "Bob", day[0], day[1], "a.csv"), (2, 2, "Bo", day[1], None, "b.csv"), (9, 1, "New", day[0], None, "a.csv")]


def test_counts_of_loads(spark, folder):
    assert rows(jobs.merge_counts_per_file(spark, folder)) == [
        ("a.csv", 1, "loaded", 2, 2, 1, 7), ("b.csv", 2, "loaded", 0, 2, 1, 7), ("c.csv", 3, "failed", 0, 0, 0, 7)]
    result = jobs.run_load(spark, jobs._lines(spark, folder), jobs._objects(spark, folder), jobs.parent(spark, folder))
    assert result.merge_result == {"merge_result": 4, "total_rows": 7, "updated": 2, "inserted": 2}
    assert result.table.read().count() == 7 and result.table.version == 1
    assert rows(result.rejected) == [("a.csv", 6, 2, "5,short")]


def test_first_load_creates_the_table_once(spark, folder):
    table = EventTable(spark, run_dir(spark, "first"))
    jobs.etl_first_load(spark, folder, table)
    assert rows(table.read(), "ID", "NAME") == [(1, "Ana"), (2, "Bob"), (9, "New"), (None, "NoKey")]
    jobs.etl_first_load(spark, folder, table)
    assert table.version == 1
