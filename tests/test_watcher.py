"""The watcher while files arrive, fail and wait, and when it is stopped part-way."""

import datetime as dt

import pytest

from eventide.plans import jobs
from eventide.session import run_dir

HEADER = "id,name,country,event_type,event_date,event_metadata"
TIME = dt.datetime(2024, 5, 1)


class Bucket:
    """A made-up landing area whose tables grow by a file for each arrival."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.files = spark, str(folder), 0
        self.write("processed_marks", [("old.csv", TIME)], "object_key string, marked_at timestamp")
        self.write("parent_events", [(1, "Ann", "DE", "signup", TIME.date(), "{}")], "id long, name string, country string, event_type string, event_date date, event_metadata string")

    def write(self, name, rows, schema):
        self.spark.createDataFrame(rows, schema).toPandas().to_parquet(f"{self.folder}/{name}.parquet", coerce_timestamps="us")

    def list(self, key, size=9):
        self.files += 1
        more = f"_{self.files}" if self.files > 1 else ""
        self.write(f"landing_objects{more}", [(key, size, TIME + dt.timedelta(hours=self.files), "e", None)], "object_key string, size_bytes long, last_modified timestamp, etag string, content_type string")
        return more

    def fill(self, key, *records, more=""):
        rows = [(key, i, r) for i, r in enumerate([HEADER, *records], 1)]
        self.write(f"landed_lines{more}", rows, "object_key string, line_no long, record string")


@pytest.fixture
def bucket(spark, tmp_path):
    out = Bucket(spark, tmp_path)
    out.fill("a.csv", "2,Bo,FR,signup,2024-04-30,{}", more=out.list("a.csv"))
    return out


def test_late_failed_and_unfinished_files(spark, bucket):
    seen = []

    def between(w):
        seen.append((sorted(r.ID for r in w.table.read().collect()), w.version))
        if len(seen) == 1:
            bucket.fill("late.csv", "3,Cy,US,signup,2024-05-01,{}", "4,Di,US,signup,2024-05-01,{}", more=bucket.list("late.csv"))
            bucket.fill("bad.csv", "x,Ed,US,signup,2024-05-01,{}", more=bucket.list("bad.csv"))
            bucket.list("unfinished.csv")
        if len(seen) == 3:
            bucket.fill("unfinished.csv", "5,Flo,US,signup,2024-05-01,{}", more="_5")

    w = jobs._watch(spark, bucket.folder, run_dir(spark, "watch-test"), polls=4, poll_seconds=0, between=between)
    assert [ids for ids, _ in seen] == [[1, 2], [1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 3, 4, 5]]
    assert seen[1][1] == seen[2][1], "a poll that loads nothing writes no version"
    tries = sorted((r.file, r.status) for r in w.run_log().collect())
    assert tries == [("a.csv", "success")] + [("bad.csv", "error")] * 3 + [("late.csv", "success"), ("unfinished.csv", "success")]
    assert sorted(r.object_key for r in w.ledger().collect()) == ["a.csv", "late.csv", "unfinished.csv"]


def test_a_stop_before_the_ledger_leaves_one_log_row(spark, bucket):
    state = run_dir(spark, "watch-stop")
    with pytest.raises(Exception, match="Interrupted|stopped between"):
        jobs._watch(spark, bucket.folder, state, interrupt_after=0)
    w = jobs._watch(spark, bucket.folder, state)
    assert [(r.file, r.status) for r in w.run_log().collect()] == [("a.csv", "success")]
    assert sorted(r.ID for r in w.table.read().collect()) == [1, 2]


@pytest.fixture
def parts(spark, bucket, tmp_path_factory):
    """The same made-up landing area with each table stored as a folder of files."""
    out = tmp_path_factory.mktemp("parts")
    for name in ("landing_objects", "landed_lines", "processed_marks", "parent_events"):
        spark.read.parquet(f"{bucket.folder}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_tables_may_be_folders_of_files(spark, parts):
    assert sorted(r.ID for r in jobs.watch_ingest_once(spark, parts).collect()) == [1, 2]


def test_files_that_join_a_folder_load_at_the_next_poll(spark, bucket, parts):
    def between(w):
        if w.polls == 1:
            more = bucket.list("late.csv")
            bucket.fill("late.csv", "3,Cy,US,signup,2024-05-01,{}", more=more)
            for name in ("landed_lines", "landing_objects"):
                spark.read.parquet(f"{bucket.folder}/{name}{more}.parquet").write.mode("append").parquet(f"{parts}/{name}.parquet")

    w = jobs._watch(spark, parts, run_dir(spark, "watch-parts"), polls=2, poll_seconds=0, between=between)
    assert sorted(r.ID for r in w.table.read().collect()) == [1, 2, 3]
