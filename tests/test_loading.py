import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

import sequential_model as ref
from eventide.plans import jobs


class Model:
    """The landing area and event table of a data folder, loaded with plain Python."""

    def __init__(self, spark, folder):
        lines = spark.read.parquet(f"{folder}/landed_lines.parquet").collect()
        objects = spark.read.parquet(f"{folder}/landing_objects.parquet").collect()
        marks = spark.read.parquet(f"{folder}/processed_marks.parquet").collect()
        self.records = {}
        for r in lines:
            self.records.setdefault(r["object_key"], []).append((r["line_no"], r["record"]))
        data = [o for o in objects if "/" not in o["object_key"] and o["object_key"].endswith(".csv")]
        self.order = [o["object_key"] for o in sorted(data, key=lambda o: (o["last_modified"], o["object_key"]))]
        self.marked = {m["object_key"] for m in marks}
        self.base = []
        for p in spark.read.parquet(f"{folder}/parent_events.parquet").collect():
            self.base.append((p["id"], p["name"], p["country"], p["event_type"], p["event_date"], _any_json(p["event_metadata"])))

    def typed(self, key):
        return ref.typed_file(ref.staged(self.records.get(key, [])))

    def load(self, keys, base):
        files = []
        for k in keys:
            rows, reason = self.typed(k)
            if reason is None:
                files.append(rows)
        return ref.apply_sequentially(list(base), files)

    def failures(self, keys):
        return {k: self.typed(k)[1] for k in keys if self.typed(k)[1]}


def _any_json(text):
    if text is None:
        return None
    try:
        return json.loads(text, parse_constant=ref._no_constants)
    except ValueError:
        return None


def as_rows(df):
    out = []
    for r in df.select("ID", "NAME", "COUNTRY", "EVENT_TYPE", "EVENT_DATE", F.to_json("EVENT_METADATA").alias("J")).collect():
        meta = None if r["J"] is None else json.loads(r["J"])
        out.append(ref.row_key((r["ID"], r["NAME"], r["COUNTRY"], r["EVENT_TYPE"], r["EVENT_DATE"], meta)))
    return Counter(out)


@pytest.fixture(scope="module")
def model(spark, medium):
    return Model(spark, medium)


def test_batch_load_equals_files_applied_one_by_one(spark, medium, model):
    want = Counter(ref.row_key(r) for r in model.load(model.order, model.base))
    assert as_rows(jobs.etl_batch_load(spark, medium)) == want


def test_full_reload_from_empty_table(spark, medium, model):
    want = Counter(ref.row_key(r) for r in model.load(model.order, []))
    assert as_rows(jobs.final_table_after_all_files(spark, medium)) == want


def test_watcher_loads_only_pending_files(spark, medium, model):
    pending = [k for k in model.order if k not in model.marked]
    want = Counter(ref.row_key(r) for r in model.load(pending, model.base))
    assert as_rows(jobs.watch_ingest_once(spark, medium)) == want


def test_failed_files_are_isolated(spark, medium, model):
    pending = [k for k in model.order if k not in model.marked]
    got = {r["FILE"]: r["REASON"] for r in jobs.failed_file_isolation(spark, medium).collect()}
    assert got == model.failures(pending)


def test_restart_marks_each_loaded_file_once(spark, medium, model):
    pending = [k for k in model.order if k not in model.marked]
    loaded = {k for k in pending if k not in model.failures(pending)}
    got = {r["FILE"]: r["MARKS"] for r in jobs.watch_restart_recovery(spark, medium, files_per_commit=5, stop_after_files=10).collect()}
    assert got == {k: 1 for k in loaded}


def test_upsert_and_replay(spark, medium, model):
    rows, reason = model.typed("events_full_export.csv")
    assert reason is None
    once = ref.apply_sequentially(model.base, [rows])
    assert as_rows(jobs.upsert_full_export(spark, medium)) == Counter(ref.row_key(r) for r in once)
    twice = ref.apply_sequentially(once, [rows])
    assert as_rows(jobs.replay_is_noop(spark, medium)) == Counter(ref.row_key(r) for r in twice)


def test_merge_counts_per_file(spark, medium, model):
    got = {r["OBJECT_KEY"]: r for r in jobs.merge_counts_per_file(spark, medium).collect()}
    table = list(model.base)
    for seq, key in enumerate(model.order, 1):
        rows, reason = model.typed(key)
        g = got[key]
        assert g["SEQ"] == seq
        if reason:
            assert (g["STATUS"], g["INSERTED"], g["UPDATED"], g["CHANGED"], g["TOTAL_ROWS"]) == ("failed", 0, 0, 0, len(table))
            continue
        keys = {r[0] for r in rows if r[0] is not None}
        replaced = [t for t in table if t[0] is not None and t[0] in keys]
        new = {r[0]: r for r in rows if r[0] is not None}
        changed = sum(1 for t in replaced if ref.row_key(t) != ref.row_key(new[t[0]]))
        present = {t[0] for t in replaced}
        inserted = sum(1 for r in rows if r[0] is None or r[0] not in present)
        table = ref.apply_sequentially(table, [rows])
        assert (g["STATUS"], g["INSERTED"], g["UPDATED"], g["CHANGED"], g["TOTAL_ROWS"]) == ("loaded", inserted, len(replaced), changed, len(table)), key


def test_stream_latest_version_per_id(spark, medium, model):
    latest = {}
    for key in model.order:
        rows, reason = model.typed(key)
        if reason:
            continue
        for r in rows:
            if r[0] is not None:
                latest[r[0]] = (r, key)
    got = jobs.stream_latest_version_per_id(spark, medium)
    assert as_rows(got) == Counter(ref.row_key(r) for r, _ in latest.values())
    files = {r["ID"]: r["SOURCE_FILE"] for r in got.select("ID", "SOURCE_FILE").collect()}
    assert files == {k: f for k, (_, f) in latest.items()}


def test_batch_load_on_tables_with_nulls_and_repeats(spark, data_root):
    folder = f"{data_root}/odd"
    odd = Model(spark, folder)
    want = Counter(ref.row_key(r) for r in odd.load(odd.order, odd.base))
    assert as_rows(jobs.etl_batch_load(spark, folder)) == want
    pending = [k for k in odd.order if k not in odd.marked]
    got = {r["FILE"]: r["REASON"] for r in jobs.failed_file_isolation(spark, folder).collect()}
    assert got == odd.failures(pending)


def test_second_watcher_run_retries_failures_and_changes_nothing(spark, medium, model):
    from eventide.session import run_dir
    state = run_dir(spark, "watch-twice")
    first = jobs._watch(spark, medium, state)
    rows_first = as_rows(first.table.read())
    failed_first = first.run_log().filter("status = 'error'").count()
    second = jobs._watch(spark, medium, state)
    assert as_rows(second.table.read()) == rows_first
    assert second.ledger().filter("batch_id >= 0").groupBy("object_key").count().filter("count > 1").count() == 0
    pending = [k for k in model.order if k not in model.marked]
    assert failed_first == len(model.failures(pending))
    assert second.run_log().filter("status = 'error'").count() == 2 * failed_first
    assert second.run_log().filter("status = 'success'").count() == first.run_log().filter("status = 'success'").count()


def test_compacted_ledger_gives_the_same_marks(spark, small):
    from eventide.session import run_dir
    w = jobs._watch(spark, small, run_dir(spark, "watch-compact"), files_per_commit=2, compact_every=2)
    plain = jobs._watch(spark, small, run_dir(spark, "watch-plain"), files_per_commit=2, compact_every=0)
    assert w.version == plain.version and w.version > 2
    assert w._latest_compact() > 0
    marks = lambda x: sorted(r[0] for r in x.ledger().select("object_key").collect())
    assert marks(w) == marks(plain)
    assert as_rows(w.table.read()) == as_rows(plain.table.read())
