"""Correction jobs against plain versions that apply files one by one."""

import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import sequential_model as ref
from eventide.operators.staging import EVENT_COLUMNS
from eventide.plans import corrections, jobs, widening
from eventide.plans.store import EventTable, VersionTaken, add_text
from eventide.session import run_dir

from test_loading import Model, as_rows


def keyed(rows):
    return Counter(ref.row_key(r) for r in rows)


def test_withdrawn_files_give_earlier_values_back(spark, small):
    model = Model(spark, small)
    when = {r.object_key: str(r.last_modified) for r in jobs._objects(spark, small).collect()}
    others = [k for k in model.order if not "2024-07-01" <= when[k] < "2024-10-01"]
    assert len(others) < len(model.order)
    before, after = keyed(model.load(model.order, model.base)), keyed(model.load(others, model.base))
    lines, objects, base = jobs._lines(spark, small), jobs._objects(spark, small), jobs.parent(spark, small)
    table = corrections.run_load(spark, lines, objects, base, validate=False).table
    change = corrections.withdraw(table, base, lines, objects, F.col("last_modified").between("2024-07-01", "2024-09-30 23:59:59.999999"))
    assert as_rows(table.read()) == after
    removed, restored = as_rows(change.where("CHANGE = 'removed'")), as_rows(change.where("CHANGE = 'restored'"))
    assert removed and restored and removed <= before
    assert before - removed + restored == after
    assert as_rows(corrections.withdraw_loaded_files(spark, small)) == removed + restored


def test_exchange_takes_out_one_of_equal_rows_without_a_key(spark):
    def rows(*values):
        return spark.createDataFrame(list(values), "ID bigint, NAME string")

    table = EventTable(spark, run_dir(spark, "exchange-test"), parts=4)
    table.write(rows((1, "a"), (1, "b"), (2, "c"), (None, "x"), (None, "x"), (None, "x"), (None, None)))
    table.exchange(rows((1, "any"), (None, "x"), (None, "absent")), rows((1, "new"), (3, "d"), (None, "y")))
    assert Counter(map(tuple, table.read().collect())) == Counter([(1, "new"), (2, "c"), (3, "d"), (None, "x"), (None, "x"), (None, None), (None, "y")])
    version = table.version
    assert table.exchange(rows((9, "none"), (None, "absent")).limit(0), rows().limit(0)) == version


def test_loads_at_the_same_time_lose_nothing(spark, medium):
    model = Model(spark, medium)
    assert as_rows(corrections.two_loads_at_once(spark, medium)) == keyed(model.load(model.order, model.base))


def test_the_later_file_wins_whichever_load_ends_first(spark):
    def rows(*values):
        return spark.createDataFrame(list(values), "ID bigint, NAME string, PLACE int")

    batches = {"old": rows((1, "old", 1), (2, "old", 1), (None, "old", 1)), "new": rows((1, "new", 2), (3, "new", 2), (None, "new", 2))}
    for order in (("old", "new"), ("new", "old")):
        root = run_dir(spark, "beside-test")
        EventTable(spark, root, parts=4).write(rows((1, "given", 0), (4, "given", 0)).drop("PLACE"))
        loads = [(EventTable(spark, root), batches[name]) for name in order]
        applied = [table.merge_beside_others(batch, "PLACE") for table, batch in loads]
        assert applied == ([3, 3] if order[0] == "old" else [3, 2])
        assert Counter(map(tuple, EventTable(spark, root).read().collect())) == Counter([(1, "new"), (2, "old"), (3, "new"), (4, "given"), (None, "old"), (None, "new")])
        assert not add_text(spark, f"{root}/parent_events/versions/v000002.json", "taken")
        with pytest.raises(VersionTaken):
            stale = EventTable(spark, root)
            stale.open(2)
            stale.merge(rows((5, "late", 0)).drop("PLACE"), next_only=True)


def test_changed_files_apply_once_and_undo_nothing(spark, medium):
    model = Model(spark, medium)
    marked = {}
    for m in spark.read.parquet(f"{medium}/processed_marks.parquet").collect():
        marked[m.object_key] = max(marked.get(m.object_key, m.marked_at), m.marked_at)
    changed = {o.object_key for o in jobs._objects(spark, medium).collect() if o.object_key in marked and o.last_modified > marked[o.object_key]}
    last = {}
    for key in model.order:
        rows, reason = model.typed(key)
        if key in marked and reason is None:
            last |= {r[0]: (r, key) for r in rows if r[0] is not None}
    wanted = {i: (r, key) for i, (r, key) in last.items() if key in changed}
    held = {}
    for r in model.base:
        held.setdefault(r[0], []).append(ref.row_key(r))

    def action(r):
        return "inserted" if r[0] not in held else "unchanged" if held[r[0]] == [ref.row_key(r)] else "replaced"

    state = run_dir(spark, "changed-test")
    found = corrections.apply_changed_files(spark, medium, state)
    assert wanted and {r.ID: (r.ACTION, r.SOURCE_FILE) for r in found.collect()} == {i: (action(r), key) for i, (r, key) in wanted.items()}
    assert as_rows(found) == keyed(r for r, _ in wanted.values())
    table = EventTable(spark, f"{state}/table")
    assert as_rows(table.read()) == keyed([r for r in model.base if r[0] not in wanted] + [r for r, _ in wanted.values()])
    assert corrections.apply_changed_files(spark, medium, state).count() == 0


def test_erased_users_are_gone_from_files_and_table(spark, small, tmp_path):
    folder = f"{tmp_path}/landing"
    jobs.land_csv_files(spark, small, folder)
    names = re.compile(r'"user_id"\s*:\s*"?(4242|7)(?!\d)')
    model = Model(spark, small)
    kept = {k: [r for _, r in sorted(v) if not names.search(r.replace('""', '"'))] for k, v in model.records.items()}
    old = {k: os.stat(f"{folder}/{k}") for k in kept}
    found = {r.OBJECT_KEY: r for r in corrections.erase_users(spark, small, folder=folder).collect()}
    assert set(found) == {None, *kept} and any(r.ERASED for r in found.values())
    for key, records in kept.items():
        with open(f"{folder}/{key}", "rb") as f:
            data = f.read()
        assert data == "".join(r + "\n" for r in records).encode()
        assert (found[key].ROWS_BEFORE, found[key].ERASED, found[key].BYTES_AFTER) == (len(model.records[key]), len(model.records[key]) - len(records), len(data))
        new = os.stat(f"{folder}/{key}")
        assert new.st_mtime_ns == old[key].st_mtime_ns and (new.st_ino == old[key].st_ino) == (not found[key].ERASED)
    assert not [f for _, _, files in os.walk(folder) for f in files if f.endswith(".draft")]
    events = [r.event_metadata for r in spark.read.parquet(f"{small}/parent_events.parquet").collect()]
    assert tuple(found[None])[1:] == (len(events), sum(bool(names.search(m or "")) for m in events), None)


def by_name(model, keys):
    """The table, added columns and failed files after the files are applied one by one, fields taken by header name."""
    table, added, failed = [dict(zip(EVENT_COLUMNS, r)) for r in model.base], {}, set()
    for key in keys:
        records = dict(model.records.get(key, []))
        if not records:
            continue
        names = [n.strip().upper() for n in ref.split(ref.drop_cr(records.get(1, "")))]
        texts = [ref.split(ref.drop_cr(r)) for n, r in sorted(records.items()) if n > 1 and ref.drop_cr(r)]
        texts = [dict(zip(names, [None if f in ref.LOAD_NULLS else f for f in t])) for t in texts if len(t) == len(names)]
        rows, reason = ref.typed_file([[t.get(c) for c in EVENT_COLUMNS] for t in texts])
        if "ID" not in names or "" in names or len(set(names)) < len(names) or reason:
            failed.add(key)
            continue
        held = {}
        for r in table:
            held.setdefault(r["ID"], []).append(r)
        for text, row in zip(texts, rows):
            new = text | {c: v for c, v in zip(EVENT_COLUMNS, row) if c in names}
            if row[0] is None or row[0] not in held:
                table.append(new)
            else:
                for r in held[row[0]]:
                    r |= new
        for n in names:
            if n not in EVENT_COLUMNS:
                added.setdefault(n, key)
    return table, added, failed


def check_by_name(spark, folder):
    table, added, failed = by_name(Model(spark, folder), Model(spark, folder).order)
    lines, objects = jobs._lines(spark, folder), jobs._objects(spark, folder)
    result = widening.load_by_name(spark, lines, objects, jobs.parent(spark, folder))
    assert {r.COLUMN_NAME: r.FIRST_FILE for r in result.added.collect()} == added
    assert {r.FILE for r in result.failures.collect()} == failed
    assert set(result.table.read().columns) == {*EVENT_COLUMNS, *added}
    wanted = Counter((ref.row_key([r.get(c) for c in EVENT_COLUMNS]), *[r.get(n) for n in sorted(added)]) for r in table)
    rows = result.table.read().withColumn("EVENT_METADATA", F.to_json("EVENT_METADATA")).collect()
    assert Counter((ref.row_key([*[r[c] for c in EVENT_COLUMNS[:5]], json.loads(r.EVENT_METADATA or "null")]), *[r[n] for n in sorted(added)]) for r in rows) == wanted
    return result


def test_files_load_by_header_name(spark, medium):
    check_by_name(spark, medium)


def test_files_set_only_the_columns_that_they_have(spark, tmp_path):
    """Made-up files: few, reordered, repeated or clashing columns, a missing header, and an added column in a file that fails."""
    files = {
        "a.csv": ["name,ID,seq", "Ann,1,x", "Bob,2,NULL", "Eve,,z", "too,many,fields,9"], "b.csv": [" id , Object_Key\r", "1,k\r", "3,\r", "\r"], "c.csv": ["id,seq", "1,", "4,y"],
        "d.csv": ["id,other", "5,v", "5,w"], "e.csv": ["id,name,NAME", "6,a,b"], "f.csv": ["name", "7"], "g.csv": ["id,", "8,"], "h.csv": [], "i.csv": [None, "9"],
    }
    lines = [(k, i, r) for k, v in files.items() for i, r in enumerate(v, 1) if r is not None]
    spark.createDataFrame(lines, "object_key string, line_no long, record string").write.parquet(f"{tmp_path}/landed_lines.parquet")
    spark.createDataFrame([(k, 9) for k in files], "object_key string, size_bytes long").withColumn("last_modified", F.lit("2024-01-01").cast("timestamp")).write.parquet(f"{tmp_path}/landing_objects.parquet")
    base = [(1, "Old", "DE", None, None, '{"a":1}'), (1, "Older", None, None, None, None), (None, "Nil", None, None, None, None)]
    spark.createDataFrame(base, "id long, name string, country string, event_type string, event_date date, event_metadata string").write.parquet(f"{tmp_path}/parent_events.parquet")
    spark.createDataFrame([], "object_key string, marked_at timestamp").write.parquet(f"{tmp_path}/processed_marks.parquet")
    result = check_by_name(spark, str(tmp_path))
    assert result.rejected.count() == 1
    assert widening.load_with_new_columns(spark, str(tmp_path)).where("SOURCE IS NOT NULL").count() == 0


def test_exported_table_reads_back_whole(spark, small, tmp_path):
    """Real rows, and made-up ones whose texts need quotes or that share an ID."""
    odd = [
        (1, " a,b ", 'say "hi"', '"', None, '{"user_id": 1, "t": "x\\"y"}\r'), (1, "line\nbreak", "\r", "x\r", None, "[1]"), (1, "line\nbreak", "\r", "x\r", None, "[1]"),
        (None, "#c", "\\", '\\"', None, None), (None, "#c", "\\", '\\"', None, None), (2, "", "NULL", "null", None, "n/a"), (3, "é世", " ", "\t", None, '{"a":[1,2]}'),
    ]
    schema = "id bigint, name string, country string, event_type string, event_date date, event_metadata string"
    spark.read.parquet(f"{small}/parent_events.parquet").select("id", "name", "country", "event_type", "event_date", "event_metadata").union(
        spark.createDataFrame(odd, schema)).write.parquet(f"{tmp_path}/parent_events.parquet")
    found = corrections.export_event_table(spark, str(tmp_path), f"{tmp_path}/export").cache()
    wanted = []
    for r in spark.read.parquet(f"{tmp_path}/parent_events.parquet").collect():
        texts = [None if t in ref.LOAD_NULLS else t for t in (r.name, r.country, r.event_type)]
        wanted.append((r.id, *texts, r.event_date, ref.parse_json_container(r.event_metadata)))
    assert as_rows(found) == keyed(wanted)
    assert found.where("ID IS NOT NULL").groupBy("FILE", "ID").count().where("count > 1").count() == 0
    with open(f"{tmp_path}/export/{found.first().FILE}") as f:
        assert f.readline() == "id,name,country,event_type,event_date,event_metadata\n"
