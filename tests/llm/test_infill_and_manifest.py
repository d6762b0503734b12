"""Fill-in-middle texts and Merkle proofs against plain versions of their definitions."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import infill, manifest

# Made-up texts; some hold sentinels or pieces of them.
TEXTS = ["", None, "a", "One two, three.", "naïve  café\n\n日本語 text 🎉🎉 end", "has <S> inside", "ends with <", "<P", "x" * 5000, "1 2 3 4 5 6 7 8 9 " * 30]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def filled(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha(f"1:{doc_id}")[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_follows_its_definition_and_is_undone(spark):
    docs = [(i, TEXTS[i % len(TEXTS)], 1) for i in range(300)] + [(7, "twice", 2), (7, "twice", 2)]
    rows = infill.restored(infill.infill(spark.createDataFrame(docs, "doc_id long, text string, output int"))).collect()
    assert sorted(map(repr, (tuple(r)[1:6] for r in rows))) == sorted(repr(filled(i, t)) for i, t, _ in docs)
    assert sorted((r.doc_id, r.restored) for r in rows) == sorted((i, t or "") for i, t, _ in docs)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert infill.infill(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("sizes", [(0, 5), (5, 0), (1, 200_000), (70_000, 131_072), (300_000, 300_001)])
def test_segments_change_places_within_their_buffer(sizes):
    data = np.random.default_rng(1).integers(0, 256, 3 + sum(sizes) + 2).astype(np.uint8)
    own, (a, b) = data.copy(), sizes
    infill.exchange(own, 3, 3 + a, 3 + a + b)
    assert own.tobytes() == b"".join(data[i:j].tobytes() for i, j in ((0, 3), (3 + a, 3 + a + b), (3, 3 + a), (3 + a + b, None)))


def reduced(nodes):
    """All levels of a tree, by its definition."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def beside(levels, i):
    out = []
    for level in levels[:-1]:
        out += level[i ^ 1 : (i ^ 1) + 1]
        i //= 2
    return out


@pytest.mark.parametrize("height", [1, 2, 3, 12])
def test_proofs_follow_the_definition_of_the_tree(spark, height):
    sizes = {None: 3, "de": 1, "en": 37, "es": 8, "ß": 9, "": 2}
    docs = [(100 * i + 7 * k % 97, f"s{k % 3}" if k % 5 else None, lang, None if k % 6 == 0 else k, f"text é {k}" if k % 4 else None) for i, (lang, n) in enumerate(sizes.items()) for k in range(n)]
    tampered = F.col("doc_id") % 3 == 0
    found = {r.doc_id: r for r in manifest.verified(spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string").repartition(5), tampered, height).collect()}

    def leaf(doc):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in doc))

    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: reduced([leaf(d) for d in sorted((d for d in docs if d[2] == x), key=lambda d: d[0])]) for x in langs}
    top = reduced([trees[x][-1][0] for x in langs])
    assert len(found) == len(docs)
    for lang in langs:
        for i, d in enumerate(sorted((d for d in docs if d[2] == lang), key=lambda d: d[0])):
            r = found[d[0]]
            assert (r.leaf.hex(), r.subroot.hex(), r.root.hex()) == (leaf(d), trees[lang][-1][0], top[-1][0])
            assert [bytes(h).hex() for h in r.proof] == beside(trees[lang], i) + beside(top, langs.index(lang))
            assert r.verified == (r.folded_root == r.root) == (d[0] % 3 != 0 or d[3] is None)


def test_repeated_ids_and_empty_tables_have_proofs(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, tree int, path int"
    rows = [(1, "a", "en", 1, "x", 0, 0)] * 3 + [(None, None, None, None, None, 0, 0)] * 2
    found = manifest.verified(spark.createDataFrame(rows, schema), F.lit(False)).collect()
    assert len(found) == 5 and all(r.verified for r in found)
    assert manifest.verified(spark.createDataFrame([], schema), F.lit(False)).count() == 0


@pytest.mark.parametrize("levels", range(1, 14))
def test_every_node_has_an_address_of_its_own(levels):
    where = manifest.addresses(levels)
    assert [len(x) for x in where] == [1 << i for i in range(levels)]
    assert sorted(np.concatenate(where)) == list(range((1 << levels) - 1))


def test_registered_tables_give_whole_results(spark, small):
    import duckdb
    docs = duckdb.sql(f"select doc_id, text from '{small}/documents.parquet'").fetchall()
    rows = {r.doc_id: r for r in infill.document_infills(spark, small).collect()}
    for doc_id, text in docs:
        n, form, prefix, middle, output = filled(doc_id, text)
        assert tuple(rows[doc_id])[1:] == (n, form, prefix, middle, sha(output), sha(text or ""))
    proofs = manifest.document_proofs(spark, small).collect()
    assert len(proofs) == len(docs) and len({r.root for r in proofs}) == 1
    assert all(r.verified == (zlib.crc32(str(r.doc_id).encode()) % 7 != 0) for r in proofs)
