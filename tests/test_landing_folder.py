"""Landing folders: records across splits, loads that equal those of the landed tables, and a folder that is watched."""

import csv
import random
from collections import Counter

import pytest

from eventide.plans import jobs
from eventide.plans.store import EventTable
from eventide.session import run_dir
from eventide.sources.folder import folder_listing, read_folder

from test_loading import Model, as_rows, ref


def written(folder, name, text):
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.mark.parametrize("split_bytes", [7, 64, 1000, 1 << 20])
def test_records_are_found_whatever_the_splits(spark, tmp_path, split_bytes):
    rng, wanted = random.Random(1), []
    pieces = ['"a\n\nb"', '"x ""q"" , y"', "plain", 'in"side', "", '""', '"\n"', "é日本", '"tail" more', '"' + "long\n" * 30 + '"']
    for i in range(6):
        records = [",".join(rng.choices(pieces, k=rng.randint(1, 4))) for _ in range(rng.randint(0, 40))]
        end = "\n" if i % 2 else ""
        written(tmp_path, f"_{i}.csv", "\n".join(records) + end * bool(records))
        line = 1
        for n, r in enumerate(records):
            if r or n < len(records) - 1 or end:
                wanted.append((f"_{i}.csv", line, r))
            line += r.count("\n") + 1
    listing = folder_listing(spark, str(tmp_path))
    found = read_folder(spark, f"file:{tmp_path}", listing, split_bytes).collect()
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_an_open_quote_takes_the_rest_of_its_file(spark, tmp_path):
    written(tmp_path, "a.csv", 'h\n1,"open\n2,b\n3,c\n')
    written(tmp_path, "b.csv", "h\n1\n")
    found = read_folder(spark, str(tmp_path), folder_listing(spark, str(tmp_path)), 4).collect()
    assert sorted(map(tuple, found)) == [("a.csv", 1, "h"), ("a.csv", 2, '1,"open\n2,b\n3,c'), ("b.csv", 1, "h"), ("b.csv", 2, "1")]


def test_records_equal_those_of_a_csv_reader(spark, tmp_path):
    rng = random.Random(2)
    rows = [[rng.choice(["a", "b,c", 'd"e', "f\ng", ""]) for _ in range(3)] for _ in range(500)]
    with open(tmp_path / "all.csv", "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows(rows)
    found = sorted(read_folder(spark, str(tmp_path), folder_listing(spark, str(tmp_path)), 100).collect(), key=lambda r: r.line_no)
    assert [next(csv.reader([r.record])) if "\n" not in r.record else next(csv.reader(r.record.splitlines(True))) for r in found] == rows


def test_folder_load_equals_files_applied_one_by_one(spark, small):
    model = Model(spark, small)
    assert as_rows(jobs.load_landing_folder(spark, small)) == Counter(ref.row_key(r) for r in model.load(model.order, model.base))


def test_each_poll_tries_new_and_failed_files(spark, small):
    model = Model(spark, small)
    early = {o.object_key for o in spark.read.parquet(f"{small}/landing_objects.parquet").where("last_modified < '2024-07-01'").collect()}
    pending = [k for k in model.order if k not in model.marked]
    failed = set(model.failures(pending))
    want = [(1, k, "error" if k in failed else "success") for k in pending if k in early]
    want += [(2, k, "error" if k in failed else "success") for k in pending if k not in early or k in failed]
    want += [(3, k, "error") for k in failed]
    assert sorted(map(tuple, jobs.watch_landing_folder(spark, small).collect())) == sorted(want)


def test_loads_write_only_the_parts_that_they_touch(spark, small):
    model = Model(spark, small)
    rows = jobs.upsert_touched_parts(spark, small).orderBy("LOAD").collect()
    assert [r.OBJECT_KEY for r in rows] == [None, *model.order[-5:]]
    for r in rows:
        typed = [model.typed(k) for k in (model.order[:-5] if r.LOAD == 0 else [r.OBJECT_KEY])]
        ids = [x[0] for found, reason in typed if reason is None for x in found]
        assert (r.KEYS, r.NULL_KEYS) == (len(set(ids) - {None}), ids.count(None))
        assert (r.PARTS_REWRITTEN > 0) == bool(ids) and r.PARTS_REWRITTEN <= min(64, len(ids))
    assert rows[-1].TABLE_ROWS == len(model.load(model.order, model.base))


def test_a_small_batch_leaves_other_files_alone_and_old_versions_readable(spark):
    rows = spark.range(1000).selectExpr("id as ID", "'a' as NAME", "parse_json('{}') as M")
    table = EventTable(spark, run_dir(spark, "parts"))
    table.write(rows)
    before = table.stored()
    table.merge(spark.createDataFrame([(5, "b"), (2000, "c")], "ID long, NAME string").selectExpr("ID", "NAME", "parse_json('[1]') as M"))
    assert table.changed_parts(1) <= 2
    assert table.read().count() == 1001 and {r.NAME for r in table.read().where("ID in (5, 2000)").collect()} == {"b", "c"}
    assert before.count() == 1000 and before.where("NAME <> 'a'").count() == 0
    again = EventTable(spark, table.root)
    assert again.version == 2 and again.read().count() == 1001
    assert again.merge(rows.limit(0)) == 2, "an empty batch writes no version"
