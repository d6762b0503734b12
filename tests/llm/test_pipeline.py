"""The whole pipeline over made-up documents with odd ids and columns."""

import random

import pytest

import corpus_pipeline
from eventide.llm import simhash

WORKING_NAMES = ("score", "predicted", "tokens", "before", "passes", "copy", "doc", "turn", "n_words", "block")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good documents are of one vocabulary, bad ones of another; the labels say so."""
    rng, path = random.Random(8), tmp_path_factory.mktemp("corpus")
    good, bad = ([f"{kind}{i}" for i in range(400)] for kind in ("river", "click"))
    rows = [(i, " ".join(rng.choices(good if i % 4 else bad, k=60)), "en", f"s{i % 3}") for i in range(400)]
    item = " ".join(rng.choices(good, k=30))
    rows += [(400, "Well " + item + " indeed.", "en", "s1")]
    rows += [(500 + i, rows[1][1], "en", "s0") for i in range(5)]
    rows += [(None, rows[2][1], "en", None), (None, " ".join(rng.choices(good, k=60)), "en", None)]
    rows += [(600, "river1 river2 river3 river4 river5 " * 9, "en", "s2")] * 3
    extra = [(*r, len(r[1]), *range(len(WORKING_NAMES))) for r in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in WORKING_NAMES)
    spark.createDataFrame(extra, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages_keep_ids_and_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, texts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        path = f"{folder}/{name}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        rows = docs.collect()
        assert all(tuple(r)[5:] == tuple(range(len(WORKING_NAMES))) for r in rows), name
        texts[name] = [(r.doc_id, r.text) for r in rows]
    ids = {name: [i for i, _ in found] for name, found in texts.items()}
    assert all(i % 4 for i in ids["quality"] if i is not None and i < 400)
    assert len(set(ids["copies"]) - {None}) == len(ids["copies"]) - 1 == 302, "one of each group stays, with or without an id"
    assert 400 in ids["copies"] and 400 not in ids["benchmark"] and None in ids["benchmark"]
    assert set(texts["mix"]) == set(texts["benchmark"])


def test_the_last_stage_has_every_document(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} >= {1, 2, 3, 600, None} and all(r.n_tokens > 30 for r in rows)


def test_equal_rows_and_empty_tables_have_one_first_copy(spark):
    docs = spark.createDataFrame([(1, "a b c d")] * 4 + [(None, None)] * 3, "doc_id long, text string")
    assert sorted(map(repr, (tuple(r) for r in simhash.first_copies(docs).collect()))) == ["(1, 'a b c d')", "(None, None)"]
    assert simhash.first_copies(docs.limit(0)).count() == 0
