"""Finding benchmark items in documents, edits included.

A document holds an item if some stretch of its words turns into the item's
words by editing (inserting, dropping or replacing) at most a fifth of them.
Only letters and digits count, lower-cased in ASCII. In scripts that put no
spaces between words, such as Chinese or Thai, each character is a word.

Items of very few words occur in part in any text. A document holds such an item
if its words, without edits, are the whole text or whole lines of it.

The search embeds edit distance into Hamming distance by a random walk: a
pointer moves over the words, one step at a time, and at each step a random bit
drawn for that step and the word under it says whether it moves on. Two word
sequences with few edits make walks that fall into step again soon after each
edit, so most steps of their embeddings agree. Each repetition draws a walk and
compares the words at a few of its steps; enough repetitions are made to reach
the target recall. What agrees in any repetition is then verified by exact edit
distance.

Not every window of a document is embedded. An item cut into one piece more
than the edits allowed keeps one piece unedited, so windows that hold no piece
of any item are passed over without loss.

Documents are read once for each block of items and nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import grams
from eventide.llm.common import table

SIMILARITY = 0.8
#: Items of fewer words are found as whole lines only; a character of a script without spaces counts as half a word.
LEAST_WORDS = 5
RECALL = 0.99
#: Steps compared in a repetition, and the share of steps at least that agree at the most edits allowed.
STEPS, AGREEMENT = 3, 0.5
#: Items searched for in one pass, which bounds what is sent to the tasks.
BLOCK = 20_000
LINE_ENDS = (10, 13)

_PAD = np.uint64(0)


class Index(NamedTuple):
    """A block of items, made ready for search."""

    ids: np.ndarray
    items: list[np.ndarray]  # word hashes
    edits: np.ndarray  # allowed
    pieces: dict[int, np.ndarray]  # by length in words, the sorted hashes of the pieces
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # steps compared, sorted keys, item of each key
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by length in words, the sorted hashes of the short items and their ids


def repetitions(recall: float) -> int:
    return math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**STEPS))


def walk(words: np.ndarray, start: np.ndarray, steps: np.ndarray, seed: int) -> np.ndarray:
    """One hash for each start: of the words under the pointer at ``steps`` (ascending)."""
    turns = np.random.default_rng(seed).integers(0, 1 << 63, int(steps[-1]) + 1, np.uint64) | np.uint64(1)
    at, key, compared = start.copy(), np.zeros(len(start), np.uint64), set(steps.tolist())
    for step, turn in enumerate(turns):
        word = words[at]
        if step in compared:
            key = grams.mix(key * np.uint64(0xA24BAED4963EE407) + word)
        at += (grams.mix(word * turn) >> np.uint64(63)).astype(np.int64)
    return key


def build(ids: list[int], texts: pa.Array, similarity: float = SIMILARITY, recall: float = RECALL) -> Index:
    hashes, row, start = grams.words(texts, signs=False, characters=True)
    cuts = np.searchsorted(row, np.arange(len(texts) + 1))
    characters = np.isin(start, grams.unspaced(grams.text_bytes(texts)[0])[0][0])
    weight = np.concatenate([[0], np.cumsum(np.where(characters, 0.5, 1))])
    kept, few = [], {}
    for i, a, b in zip(ids, cuts.tolist(), cuts[1:].tolist()):
        if weight[b] - weight[a] >= LEAST_WORDS:
            kept.append((i, hashes[a:b]))
        elif b > a:
            few.setdefault(b - a, []).append((int(_runs(hashes[a:b], b - a)[0]), i))
    short = {n: (np.array([x for x, _ in sorted(own)], np.uint64), np.array([i for _, i in sorted(own)], np.int64)) for n, own in few.items()}
    items = [words for _, words in kept]
    sizes = np.array([len(x) for x in items], np.int64)
    edits = np.floor(sizes * (1 - similarity) + 1e-9).astype(np.int64)
    pieces: dict[int, set[int]] = {}
    for words, most in zip(items, edits):
        length = len(words) // (most + 1)
        starts = np.arange(most + 1) * length
        pieces.setdefault(int(length), set()).update(_runs(words, int(length))[starts].tolist())
    tables = []
    # Items of about one size are searched for together, over as many steps as their shortest has.
    for size in np.unique(np.floor(np.log2(np.maximum(sizes, 1)))):
        own = np.flatnonzero(np.floor(np.log2(sizes)) == size)
        longest = sizes[own].max()
        padded = np.concatenate([np.concatenate([items[i], np.full(longest * 2 - len(items[i]), _PAD)]) for i in own])
        for _ in range(repetitions(recall)):
            seed = len(tables)
            steps = np.sort(np.random.default_rng([7, seed]).choice(int(1.5 * sizes[own].min()), STEPS, replace=False))
            keys = walk(padded, np.arange(len(own)) * longest * 2, steps, seed)
            order = np.argsort(keys)
            tables.append((steps, keys[order], own[order]))
    return Index(np.array([i for i, _ in kept], np.int64), items, edits, {k: np.sort(np.fromiter(v, np.uint64)) for k, v in pieces.items()}, tables, short)


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    return grams.ngrams(words, np.zeros(len(words), np.int64), length)[0]


def _within(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = np.searchsorted(sorted_keys, keys)
    at[at == len(sorted_keys)] = 0
    return sorted_keys[at] == keys


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """The least edits that turn ``item`` into a prefix of ``text``; one machine operation handles a whole column of the table."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, now = full, 0, len(item)
    best = now
    for word in text.tolist():
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, fewer = down | (full & ~(across | up)), up & across
        now += bool(more & top) - bool(fewer & top)
        best = min(best, now)
        more, fewer = more << 1 | 1, fewer << 1
        same |= down
        up, down = (fewer | ~(same | more)) & full, more & same & full
    return best


def whole_lines(index: Index, words: np.ndarray, row: np.ndarray, line: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(row, item id, word) once for each text and short item that is one or more whole lines of it; ``line`` is the line of each word."""
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(line, prepend=-1) != 0))
    begins, ends = np.zeros(len(words) + 1, bool), np.zeros(len(words) + 1, bool)
    begins[new] = ends[new] = ends[-1] = True
    for length, (keys, ids) in index.short.items():
        at = np.flatnonzero(begins[: max(0, len(words) - length + 1)])
        at = at[ends[at + length]]
        at = at[row[at] == row[at + length - 1]]
        key = words[at]
        for i in range(1, length):
            key = grams.chain(key, words[at + i])
        low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
        seen = set()
        for i in np.flatnonzero(high > low).tolist():
            for item in ids[low[i] : high[i]].tolist():
                if (row[at[i]], item) not in seen:
                    seen.add((row[at[i]], item))
                    yield int(row[at[i]]), item, int(at[i])


def search(index: Index, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    """(row, item id, first word, edits) once for each text and item it holds."""
    longest = max(map(len, index.items), default=0)
    for first, part in grams.slices(texts):
        words, row, begin = grams.words(part, signs=False, characters=True)
        if index.short and len(words):
            line = np.searchsorted(np.flatnonzero(np.isin(grams.text_bytes(part)[0], LINE_ENDS)), begin)
            for text, item, at in whole_lines(index, words, row, line):
                yield first + text, item, at - int(np.searchsorted(row, text)), 0
        # Windows that can hold a piece start at most an item and its edits before it.
        near = np.zeros(len(words) + 1, np.int64)
        for length, pieces in index.pieces.items():
            hit = np.flatnonzero(_within(pieces, grams.ngrams(words, np.zeros(len(words), np.int64), length)[0]))
            np.add.at(near, np.maximum(hit - 2 * longest, 0), 1)
            np.add.at(near, hit + 1, -1)
        start = np.flatnonzero(np.cumsum(near[:-1]) > 0)
        if not len(start):
            continue
        padded = np.concatenate([words, np.full(3 * longest, _PAD)])
        found: dict[tuple[int, int], dict[int, int]] = {}
        for seed, (steps, keys, items) in enumerate(index.tables):
            own = walk(padded, start, steps, seed)
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
            for at in np.flatnonzero(high > low):
                for item in items[low[at] : high[at]]:
                    votes = found.setdefault((int(row[start[at]]), int(item)), {})
                    votes[int(start[at])] = votes.get(int(start[at]), 0) + 1
        ends = np.searchsorted(row, np.arange(len(part)), side="right")
        for (text, item), votes in sorted(found.items()):
            most = int(index.edits[item])
            # The window that agreed most often is most likely the right one.
            for at in sorted(votes, key=lambda x: (-votes[x], x)):
                distance = edit_distance(index.items[item], words[at : min(ends[text], at + len(index.items[item]) + most)])
                if distance <= most:
                    yield first + text, int(index.ids[item]), at - int(np.searchsorted(row, text)), distance
                    break


def item_blocks(benchmark: DataFrame, block: int = BLOCK) -> Iterator[Index]:
    """The items of ``benchmark`` (item_id, text) as indexes of about ``block`` items; null texts take no part."""
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = max(1, math.ceil(items.count() / block))
    for i in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toArrow().combine_chunks()
        yield build(own["item_id"].to_pylist(), pa.array(own["text"].to_pylist(), pa.large_string()))


def matches(docs: DataFrame, benchmark: DataFrame, block: int = BLOCK) -> DataFrame:
    """(doc_id, item_id, first_word, edits) once for each document and item it holds; null texts hold none."""
    out = None
    for index in item_blocks(benchmark, block):

        def find(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(search(index, batch["text"]))
                row, *rest = (np.array([x[i] for x in found], np.int64) for i in range(4))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row)), *map(pa.array, rest)], ["doc_id", "item_id", "first_word", "edits"])

        own = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, item_id long, first_word long, edits long")
        out = own if out is None else out.union(own)
    return out


def without_items(docs: DataFrame, benchmark: DataFrame, block: int = BLOCK) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no item of ``benchmark``."""
    for index in item_blocks(benchmark, block):
        docs = docs.where(~_holds(index)("text"))
    return docs


def _holds(index: Index):
    @F.arrow_udf("boolean")
    def holds(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), bool)
        out[[x[0] for x in search(index, texts)]] = True
        return pa.array(out)

    return holds


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
