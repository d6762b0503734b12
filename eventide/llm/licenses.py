"""Finding licence texts in documents by patience alignment.

A document is aligned with a licence template as follows. Words that occur once
in both are anchors; of these, the longest run that is in the same order on
both sides is kept. The stretches between kept anchors are aligned in the same
way, until none has anchors of its own; what is equal at the ends of a stretch
is matched too. The coverage is the share of the template's words that are
matched, so a notice is found with words added, lost or changed, and wherever
it stands. The words that tell the licence from others must be among them, and
none that tells another from it may stand between.

Few documents hold a licence. A document that lacks too many of a template's
words altogether cannot reach the wanted coverage and is not aligned.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide.llm import grams
from eventide.llm.common import table

COVERAGE = 0.8

#: Creative Commons licences: the short name of each and the ways its words are written in full.
_ALIKE, _WHOLE = ("{ShareAlike}", "{Share} {Alike}"), ("{NoDerivatives}", "{NoDerivs}", "No {Derivative} Works")
_COMMONS = {
    "BY": ("{Attribution}",),
    "BY-SA": tuple(f"{{Attribution}}-{x}" for x in _ALIKE),
    "BY-NC": ("{Attribution}-{NonCommercial}",),
    "BY-ND": tuple(f"{{Attribution}}-{x}" for x in _WHOLE),
    "BY-NC-SA": tuple(f"{{Attribution}}-{{NonCommercial}}-{x}" for x in _ALIKE),
    "BY-NC-ND": tuple(f"{{Attribution}}-{{NonCommercial}}-{x}" for x in _WHOLE),
}
#: GNU licences: name in full, version and date.
_GNU = {
    "GPL-2.0": ("{GNU} {General} Public License", "{2}", "June 1991"),
    "GPL-3.0": ("{GNU} {General} Public License", "{3}", "29 June 2007"),
    "LGPL-2.0": ("{GNU} {Library} {General} Public License", "{2}", "June 1991"),
    "LGPL-2.1": ("{GNU} {Lesser} {General} Public License", "{2}.{1}", "February 1999"),
    "LGPL-3.0": ("{GNU} {Lesser} {General} Public License", "{3}", "29 June 2007"),
    "AGPL-3.0": ("{GNU} {Affero} {General} Public License", "{3}", "19 November 2007"),
}
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)

#: Texts by which documents declare or hold a licence, by SPDX name; without a version where the text gives none.
#: ``-notice`` is the longer notice of source files, ``-text`` a passage of the licence itself.
#: Words in braces tell the licence from others. Several texts are forms of one notice.
TEMPLATES: dict[str, str | tuple[str, ...]] = {
    "Apache": "Licensed under the {Apache} License",
    "Apache-2.0": "Licensed under the {Apache} License, Version {2}.0",
    "Apache-2.0-text": "{Apache} License Version {2}.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "BSD": "Released under the {BSD} License",
    "BSD-2-Clause": "Released under the {BSD} {2}-Clause License",
    "BSD-3-Clause": "Released under the {BSD} {3}-Clause License",
    "BSD-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "BSD-2-Clause-text": _BSD_2,
    "BSD-3-Clause-text": _BSD_2 + (
        " 3. {Neither} the name of the copyright holder nor the names of its contributors may be used to {endorse} or promote "
        "products derived from this software without specific prior written permission."
    ),
    "CC0-1.0": "Licensed under {CC}{0} {1}.0",
    "CC0-1.0-notice": "To the extent possible under law, the author has {waived} all copyright and related or neighboring rights to this work",
    "CC0-1.0-text": "Creative Commons Legal Code {CC}{0} {1}.0 Universal",
    "EPL-2.0": "Licensed under the {Eclipse} Public License, version {2}.0",
    "GFDL": "This work is licensed under the {GNU} Free {Documentation} License",
    "GFDL-1.3": "This work is licensed under the {GNU} Free {Documentation} License, Version {1}.{3}",
    "GFDL-1.3-notice": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the {GNU} Free {Documentation} "
        "License, Version {1}.{3} or any later version published by the Free Software Foundation"
    ),
    "ISC": "Released under the {ISC} License",
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without {fee} is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MIT": "Released under the {MIT} License",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "MPL-2.0": "Licensed under the {Mozilla} Public License, version {2}.0",
    "MPL-2.0-notice": "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0.",
    "MPL-2.0-text": "{Mozilla} Public License Version {2}.0 1. Definitions 1.1. Contributor",
    "Unlicense-text": "This is free and {unencumbered} software released into the public domain.",
}
for _name, (_words, _version, _date) in _GNU.items():
    TEMPLATES[_name.split("-")[0]] = f"This work is licensed under the {_words}"
    TEMPLATES[_name] = f"This work is licensed under the {_words}, version {_version}"
    TEMPLATES[f"{_name}-notice"] = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {_words} as published "
        f"by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."
    )
    TEMPLATES[f"{_name}-text"] = (
        f"{_words} Version {_version}, {_date} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and "
        "distribute verbatim copies of this license document, but changing it is not allowed."
    )
for _name, _forms in _COMMONS.items():
    _short = "-".join(f"{{{x}}}" for x in _name.split("-"))
    for _version in ("", "-1.0", "-2.0", "-2.5", "-3.0", "-4.0"):
        _number = re.sub("([1-9])", r"{\1}", _version[1:])
        TEMPLATES[f"CC-{_name}{_version}"] = f"Licensed under {{CC}} {_short} {_number}"
        TEMPLATES[f"CC-{_name}{_version}-notice"] = tuple(f"This work is licensed under a Creative Commons {x} {_number} International License" for x in _forms)


class Template(NamedTuple):
    name: str
    words: np.ndarray
    marks: frozenset[int]  # places of the words that tell the licence from others
    foreign: frozenset[int]  # words that tell others from it
    sizes: list[int]  # bytes of each word


def prepared(templates: dict[str, str | tuple[str, ...]]) -> list[Template]:
    """The templates in the order of their names.

    Where a licence is named by all marked words of another and more, as CC BY-ND
    is by those of CC BY, the further ones are foreign to the other. Version
    numbers are foreign to a licence with another version.
    """
    numbers = frozenset(_hashes([str(i) for i in range(1, 10)]).tolist())
    read = []
    for name, texts in sorted(templates.items()):
        for text in (texts,) if isinstance(texts, str) else texts:
            # Every second piece is marked.
            pieces = [re.findall(r"[^\W\d_]+|\d+", x) for x in re.split(r"[{}]", text)]
            flat = [(word, i % 2 == 1) for i, piece in enumerate(pieces) for word in piece]
            marks = [i for i, (_, marked) in enumerate(flat) if marked]
            words = _hashes([word for word, _ in flat])
            read.append((name, words, marks, frozenset(words[marks].tolist()), [len(word.encode()) for word, _ in flat]))
    named = {own - numbers for *_, own, _ in read}
    out = []
    for name, words, marks, own, sizes in read:
        foreign = frozenset().union(*(x for x in named if own and own - numbers < x), numbers if own & numbers else ())
        out.append(Template(name, words, frozenset(marks), foreign - own, sizes))
    return out


def _hashes(words: list[str]) -> np.ndarray:
    return grams.words(pa.array([" ".join(words)]), signs=False)[0]


def names_it(match: list[tuple[int, int]], template: Template, text: np.ndarray, start: np.ndarray) -> bool:
    """Whether a match holds all marked words of its template, and no foreign one from the first of them on.

    A word joined to the last one counts as inside: the 1 of "2.1", the ND of "BY-ND". ``start`` is the first byte of each word.
    """
    place = {b: a for a, b in match}
    if not template.marks <= place.keys():
        return False
    if not template.foreign:
        return True
    (last, end), matched = match[-1], set(place.values())
    joined = last + 1 < len(text) and start[last + 1] - start[last] == template.sizes[end] + 1
    inside = range(place[min(template.marks)], last + 1 + int(joined))
    return not any(int(text[i]) in template.foreign for i in inside if i not in matched)


def in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs`` (ascending in the first) that ascends in the second too: cards laid on piles."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        if pile:
            before[i] = last[pile - 1]
        tops[pile : pile + 1], last[pile : pile + 1] = [b], [i]
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """The matched words as pairs of positions (in ``text``, in ``template``), ascending in both."""
    matched, stretches = [], [(0, len(text), 0, len(template))]
    while stretches:
        a, b, c, d = stretches.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        ours, theirs = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if theirs[w] == 1 and ours[w] == 1}
        anchors = in_order([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place])
        if anchors:
            matched += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            stretches += [(x + 1, y, p + 1, q) for (x, p), (y, q) in zip(edges, edges[1:])]
    return sorted(matched)


def alignments(text: np.ndarray, template: np.ndarray, coverage: float = COVERAGE) -> Iterator[list[tuple[int, int]]]:
    """The alignments of ``template`` with places in ``text`` that reach ``coverage``; those of one place may overlap.

    A match begins with one of the template's first words, as few may be lost.
    In a long text a template's words may occur elsewhere too and then are no
    anchors. So the text is cut to windows of the template's length up to twice
    that, from each such word on.
    """
    known, own = text.tolist(), template.tolist()
    size, theirs = len(own), Counter(own)
    least = max(1, math.ceil(coverage * size - 1e-9))
    held = np.concatenate([[0], np.cumsum(np.isin(text, template))])
    starts = np.flatnonzero(np.isin(text, template[: size - least + 1]))
    starts = starts[held[np.minimum(starts + 2 * size, len(text))] - held[starts] >= least]
    done = 0
    for start in starts.tolist():
        if start < done or (Counter(known[start : start + 2 * size]) & theirs).total() < least:
            continue
        for length in (size, size + size // 2, 2 * size):
            found = align(known[start : start + length], own)
            if len(found) >= least:
                yield [(start + a, b) for a, b in found]
            if len(found) == size:
                # Nothing that begins inside a verbatim copy is a better match.
                done = start + size if found[-1][0] == size - 1 else done
                break


def licences(docs: DataFrame, templates: dict[str, str | tuple[str, ...]] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, licence, coverage, first_word, last_word) for each place where a document covers a template so far.

    Where matches overlap, only the one with the most matched words is given
    (then the better covered, then the shortest, then the first by name). Null
    and empty texts hold none. Words are runs of letters or digits, and their
    positions count from 0.
    """
    known = prepared(templates)
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *(x.words for x in known)]))
    holds, marked = (np.array([np.isin(vocabulary, own) for own in x], np.float32).reshape(len(known), -1) for x in ([x.words for x in known], [x.words[sorted(x.marks)] for x in known]))
    # A text that covers a template holds so many of its different words.
    least = np.array([max(1, len(np.unique(own)) - len(own) + math.ceil(coverage * len(own) - 1e-9)) for own in (x.words for x in known)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept: list[tuple] = []
            for first, texts in grams.slices(batch["text"]):
                words, row, begin = grams.words(texts, signs=False)
                hit = np.flatnonzero(np.isin(words, vocabulary))
                held = np.zeros((len(texts), len(vocabulary)), np.float32)
                held[row[hit], np.searchsorted(vocabulary, words[hit])] = 1
                likely = (held @ holds.T >= least) & (held @ marked.T >= marked.sum(axis=1))
                for text in np.flatnonzero(likely.any(axis=1)).tolist():
                    start, end = np.searchsorted(row, [text, text + 1])
                    found = []
                    for template, is_likely in zip(known, likely[text]):
                        for match in alignments(words[start:end], template.words, coverage) if is_likely else ():
                            if names_it(match, template, words[start:end], begin[start:end]):
                                found.append((-len(match), -len(match) / len(template.words), match[-1][0] - match[0][0], template.name, match[0][0], match[-1][0]))
                    kept += [(first + text, *one) for one in apart(found)]
            doc = batch["doc_id"].take(pa.array([x[0] for x in kept], pa.int64()))
            yield pa.RecordBatch.from_arrays([doc, pa.array([x[4] for x in kept], pa.string()), pa.array([-x[2] for x in kept], pa.float64()), *(pa.array([x[i] for x in kept], pa.int64()) for i in (5, 6))], ["doc_id", "licence", "coverage", "first_word", "last_word"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(find, "doc_id long, licence string, coverage double, first_word long, last_word long")


def apart(found: list[tuple]) -> list[tuple]:
    """The least of ``found`` (which end with first and last word), then the least that overlaps none before it, and so on."""
    kept: list[tuple] = []
    places: list[tuple[int, int]] = []
    for one in sorted(found):
        at = bisect_left(places, one[-2:])
        if (at == 0 or places[at - 1][1] < one[-2]) and (at == len(places) or one[-1] < places[at][0]):
            places.insert(at, one[-2:])
            kept.append(one)
    return kept


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices that each document holds."""
    return licences(table(spark, data_dir, "documents"))
