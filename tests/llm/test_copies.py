"""Near copies, components, benchmark items and licences against brute force."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import components, decontaminate, licenses, simhash


def reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (500, 499), (499, 500)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {499: 499, 500: 499}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    order = random.Random(5).sample(range(300), 300)
    found = components.components(spark.createDataFrame(list(zip(order, order[1:])), "a long, b long"))
    assert found.count() == 300 and found.where("root <> 0").isEmpty()
    assert int(str(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1 << 40


@pytest.mark.parametrize("crowd", [2, 32])
def test_near_links_connect_what_all_pairs_would(spark, crowd):
    rng = random.Random(3)
    points = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(12):
        family = rng.getrandbits(64)
        for _ in range(25):
            own = family
            for _ in range(rng.randint(0, 4)):
                own ^= 1 << rng.randrange(64)
            points.add(own - (own >> 63 << 64))
    links = simhash.near_links(spark.createDataFrame([(p,) for p in points], "bits long"), crowd=crowd)
    found = {r.node: r.root for r in components.components(links).collect()}
    wanted = reachable(sorted(points), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {p: found.get(p, p) for p in points} == wanted


def test_cells_are_not_collected_on_the_driver(spark):
    points = spark.range(2_000).select(F.xxhash64("id").alias("bits"))
    plan = simhash.near_links(points)._jdf.queryExecution().executedPlan().toString()
    joins = [step for step in plan.splitlines() if "Join [cell#" in step]
    assert joins and all("SortMergeJoin" in step for step in joins)


def test_fingerprint_follows_its_definition(spark):
    for text in (b"one two three four", b"One  TWO\tthree four five one two three", b"a b", b"a", b"a b c"):
        words = text.decode().lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [h % (1 << 64) for h in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).toPandas().iloc[:, 0].tolist()]
        bits = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == bits
    assert simhash.fingerprint(b" \n") == 0


def test_near_duplicates_with_odd_rows(spark):
    rows = [(5, "the same text here", "x"), (3, "The SAME text here", "y"), (9, None, "z"), (8, "", "z"), (1, "quite another one", None), (1, "quite another one", None)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bits string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (3, 3), (5, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


ITEM = "a river bends where the old stones lie under moss and nobody counts the boats that pass before dawn"


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        match rng.randrange(3):
            case 0:
                words[at] = "changed"
            case 1:
                words.insert(at, "added")
            case 2:
                del words[at]
    return words


def test_edit_distance_against_the_full_table():
    rng = random.Random(5)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(n)] for n in (rng.randint(1, 12), rng.randint(0, 14)))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        import numpy as np

        assert decontaminate.edit_distance(np.array(a), np.array(b, int)) == min(row)


def test_edited_items_are_found_and_others_left_alone():
    rng = random.Random(6)
    index = decontaminate.build([7, 8], pa.array([ITEM, "too short"]))
    filler = ["filler"] * 50
    texts = [" ".join(filler[: rng.randrange(50)] + changed(rng, ITEM.split(), edits) + filler) for edits in (0, 1, 2, 3) for _ in range(25)]
    found = [x for x in decontaminate.search(index, pa.array(texts))]
    assert {x[1] for x in found} == {7} and len({x[0] for x in found}) >= 99 and all(x[3] <= 3 for x in found)
    far = [" ".join(reversed(ITEM.split())), "a river bends where the old stones lie and nothing else is the same as there", None, "", "too short"]
    assert list(decontaminate.search(index, pa.array(far))) == [(4, 8, 0, 0)]  # a short item, but the whole text


def test_short_items_are_found_as_whole_lines():
    index = decontaminate.build([1, 2, 3, 4, 5], pa.array(["Who wrote Hamlet?", "yes", "who wrote\nHamlet", "?!", "天空"]))
    texts = ["who wrote hamlet", "A quiz:\r\nWho wrote Hamlet?\r\nNobody knows.", "He asked who wrote Hamlet.", "who wrote\nHamlet\nyes\nyes", "who wrote", "hamlet", None, "?!", "天空。\nx", "天空海"]
    found = sorted(decontaminate.search(index, pa.array(texts)))
    assert found == [(0, 1, 0, 0), (0, 3, 0, 0), (1, 1, 2, 0), (1, 3, 2, 0), (3, 1, 0, 0), (3, 2, 3, 0), (3, 3, 0, 0), (8, 5, 0, 0)]


@pytest.mark.parametrize("item", ["古い石が苔の下に眠る川の曲がり角で、夜明け前に通る舟を数える者はいない。", "河流在古老的石头旁转弯，没有人数过黎明前经过的船只。", "แม่น้ำโค้งไปตามก้อนหินเก่าใต้ตะไคร่น้ำ"])
def test_items_without_spaces_are_found_with_edits(item):
    index = decontaminate.build([7], pa.array([item]))
    texts = [f"前の文{item}次の文", "x " + item[:6] + "新" + item[7:] + " y", item[::-1], "天" * 40]
    assert [(row, edits) for row, _, _, edits in sorted(decontaminate.search(index, pa.array(texts)))] == [(0, 0), (1, 1)]


def test_documents_with_items_are_dropped(spark):
    docs = spark.createDataFrame([(1, ITEM.upper() + "!", 0), (2, "clean", 0), (3, None, 0), (4, f"x {ITEM} y {ITEM}", 0)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, ITEM)], "item_id long, text string")
    assert sorted(r.doc_id for r in decontaminate.without_items(docs, items).collect()) == [2, 3]
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.matches(docs, items, block=1).collect()) == [(1, 1), (1, 3), (4, 1), (4, 3)]
    assert decontaminate.matches(docs, items.limit(0)).count() == 0


def test_licences_survive_small_changes(spark):
    texts = ["x y\nLicensed under the Apache License, Version 2.0.", "released under the new MIT license", "Licensed to drive under a bridge", None, "", "licensed under CC BY-NC 4.0 " * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.licence, r.first_word) for r in licenses.licences(docs).collect()) == [(0, "Apache-2.0", 2), (1, "MIT", 0), (5, "CC-BY-NC-4.0", 0), (5, "CC-BY-NC-4.0", 7)]


@pytest.mark.parametrize("between", ["", " and some words", " word" * 500])
def test_every_notice_of_a_document_is_found(spark, between):
    lesser, general = (f"This work is licensed under the GNU {x}General Public License, version 3" for x in ("Lesser ", ""))
    texts = [f"Licensed under CC BY-SA 4.0{between} Licensed under CC BY 4.0", f"{lesser}{between} {general}", f"{general}{between} {general}{between} {lesser}"]
    found = licenses.licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id", "first_word").collect()
    assert [(r.doc_id, r.licence) for r in found] == [(0, "CC-BY-SA-4.0"), (0, "CC-BY-4.0"), (1, "LGPL-3.0"), (1, "GPL-3.0"), (2, "GPL-3.0"), (2, "GPL-3.0"), (2, "LGPL-3.0")]
    assert all(r.coverage == 1 for r in found)


@pytest.mark.parametrize(
    "text, found",
    [
        ("Released under the BSD License", ["BSD"]),
        ("Released under the BSD 3-Clause License", ["BSD-3-Clause"]),
        ("Released under the Some Other License", []),
        ("Licensed under CC BY-ND 4.0", ["CC-BY-ND-4.0"]),
        ("Licensed by Acme SA under CC BY 4.0", ["CC-BY-4.0"]),
        ("Licensed under CC BY-NC-SA 3.0", ["CC-BY-NC-SA-3.0"]),
        ("Licensed under CC0 1.0", ["CC0-1.0"]),
        ("This work is licensed under the GNU Affero General Public License, version 3", ["AGPL-3.0"]),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1", ["LGPL-2.1"]),
        ("This work is licensed under the GNU General Public License, version 3. See chapter 2.", ["GPL-3.0"]),
        ("This work is licensed under the GNU General Public License", ["GPL"]),
        ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", ["GPL-2.0-notice"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0-notice"]),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", ["ISC-text"]),
        ("This work is licensed under the GNU Free Documentation License", ["GFDL"]),
        ("This work is licensed under a Creative Commons Attribution-Noncommercial-Share Alike 3.0 Unported License.", ["CC-BY-NC-SA-3.0-notice"]),
        ("Licensed under CC BY 2.1", ["CC-BY"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0-notice"]),
    ],
)
def test_licences_are_told_apart(spark, text, found):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [r.licence for r in licenses.licences(docs).collect()] == found


def test_alignment_ascends_on_both_sides():
    rng = random.Random(8)
    for _ in range(100):
        a, b = ([rng.randrange(12) for _ in range(20)] for _ in range(2))
        pairs = licenses.align(a, b)
        assert all(a[x] == b[y] for x, y in pairs) and all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
