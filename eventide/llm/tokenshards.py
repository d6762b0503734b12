"""Token ids of a corpus in grammar-compressed shards with random access.

Documents are encoded in ascending doc_id order, each followed by an end id.
Their ids are cut into shards of about a million, and each shard is compressed
by its own grammar: frequent pairs of neighbouring ids are replaced by new
symbols, pairs of those again, and so on. A shard keeps its rules and how many
ids each symbol expands to, so a document or any range of ids is decoded by
looking up where it begins, without expanding what comes before.

The format is a Parquet table, one row for a shard:

* ``part``, ``shard``, ``start``: the place of the shard: parts in order, then
  shards in order; ``start`` counts the ids before it in its part;
* ``doc_ids``, ``sizes``: its documents and the number of ids of each;
* ``left``, ``right``: the rules; rule i makes symbol FIRST_RULE + i of two
  earlier symbols (32-bit little-endian integers);
* ``lengths``: how many ids each rule expands to (likewise);
* ``low``, ``high``: the symbols of the shard, their lower 16 bits and their
  upper 8 bits.

Spark commits the table as a whole, and a task that is run again writes the
same rows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventide.llm import grams
from eventide.llm.common import new_dir, table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
#: Ids of a shard, about; a longer document is a shard of its own.
SHARD_IDS = 1 << 20
#: Symbols from here on are rules. Vocabularies must stay below.
FIRST_RULE = 1 << 16
#: Pairs that occur so often are replaced, the most frequent first: a round takes those above its number, and the last one is repeated until there are none.
ROUNDS = (256, 64, 16)
#: Pairs are first counted in so many slots, which rules out most of them.
TABLE_BITS = 17
#: A worker keeps the ids of about so many words at hand, found over a table of 2 ** KNOWN_BITS slots.
KNOWN_WORDS, KNOWN_BITS = 1_000_000, 21

#: White space, as the tokenizer drops it between words; full stop and comma; ASCII letters.
BLANK = np.where(np.isin(np.arange(256), [9, 10, 11, 12, 13, 32]), grams.SPACE, grams.LETTER).astype(np.uint8)
MARK = np.isin(np.arange(256), [44, 46])
ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])

SCHEMA = "part int, shard int, start long, doc_ids array<long>, sizes array<long>, left binary, right binary, lengths binary, low binary, high binary"


@lru_cache(maxsize=1)
def tokenizers(definition: str) -> tuple:
    """The tokenizer, and one of its model alone; a worker builds them once for all its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import WhitespaceSplit

    whole = Tokenizer.from_str(definition)
    model = Tokenizer(whole.model)
    model.pre_tokenizer = WhitespaceSplit()
    return whole, model


class Encoder:
    """Encodes texts word by word, each different word once.

    Holds for tokenizers that drop white space and never join two words, as
    the one used here; the result is that of encoding the whole text. Words are
    told apart by two hashes of 64 bits, one of all their bytes and one of their
    length and ends, so that only new ones become Python objects.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer, self.model = tokenizers(definition)
        # The tokenizer's vocabulary writes each byte of a word as a printable character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [x for x in range(256) if x not in shown]
        self.letters = {x: chr(x) for x in shown} | {x: chr(256 + i) for i, x in enumerate(hidden)}
        self.forget()

    def forget(self) -> None:
        """Start with the end id as the only known word."""
        self.known, self.place = np.zeros((2, 1 << KNOWN_BITS), np.uint64), np.zeros(1 << KNOWN_BITS, np.int32)
        self.flat, self.size = np.array([END_ID], np.uint32), np.array([1])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, how many each has)."""
        plain, mixed, odd = [], [], []
        for i, word in enumerate(words):
            if word.isalpha() and max(word) < "ɐ":
                plain.append(i)
            else:
                (odd if "." in word or "<" in word else mixed).append(i)
        # Plain Latin letters are one piece to the tokenizer, so its model alone can do.
        pieces = [w if w.isascii() else w.encode().decode("latin-1").translate(self.letters) for w in (words[i].lower() for i in plain)]
        found = [between_stops(self.model, pieces), between_stops(self.tokenizer, [words[i] for i in mixed])]
        for i in odd:
            ids = self.tokenizer.encode(words[i], add_special_tokens=False).ids
            found.append((np.array(ids, np.uint32), np.array([len(ids)])))
        flat, size = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(np.array(plain + mixed + odd, np.int64))
        return gather(flat, np.cumsum(size) - size, size, order), size[order]

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with its end id, and how many each has."""
        data, offsets = grams.text_bytes(texts)
        kind = BLANK[data]
        start, end = grams.runs(data, offsets, kind)
        # A full stop or comma after an ASCII letter is always a piece of its own, which leaves fewer different words.
        last = end - 1
        cut = start[(end - start > 1) & MARK[data[last]] & ASCII_LETTER[data[last - 1]]]
        where = np.searchsorted(start, cut)
        start, end = np.insert(start, where + 1, end[where] - 1), np.insert(end, where, end[where] - 1)
        # Case never matters to the ids but in the tokenizer's own control strings, which have this sign.
        own = data if (data == ord("<")).any() else grams.LOWER[data]
        place = self.places(data, start, end, grams.hashed(own, start, end), grams.outer_bytes(own, start, end))
        cuts = np.searchsorted(start, offsets[1:])
        used = np.insert(place, cuts, 0)
        total = np.concatenate([[0], np.cumsum(self.size[used])])
        bounds = np.concatenate([[0], cuts + np.arange(1, len(cuts) + 1)])
        return gather(self.flat, np.cumsum(self.size) - self.size, self.size, used), np.diff(total[bounds])

    def places(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, key: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of each word are kept; new words are encoded first. ``key`` and ``ends`` are the words' hashes."""
        if len(self.size) > KNOWN_WORDS:
            self.forget()
        slot = (key >> np.uint64(64 - KNOWN_BITS)).astype(np.int64)
        place = self.place[slot].astype(np.int64)
        missed = np.flatnonzero((self.known[0][slot] != key) | (self.known[1][slot] != ends) | (place == 0))
        if len(missed):
            order = missed[np.lexsort((ends[missed], key[missed]))]
            new = np.concatenate([[True], (key[order[1:]] != key[order[:-1]]) | (ends[order[1:]] != ends[order[:-1]])])
            text, at = data.tobytes(), order[new]
            flat, size = self.encode([text[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist())])
            places = len(self.size) + np.arange(len(at))
            self.size, self.flat = np.concatenate([self.size, size]), np.concatenate([self.flat, flat])
            # Words that share a slot: the last one stays in all three tables.
            last = {s: i for i, s in enumerate(slot[at].tolist())}
            kept = np.fromiter(last.values(), np.int64, len(last))
            slots = slot[at[kept]]
            self.known[0][slots], self.known[1][slots], self.place[slots] = key[at[kept]], ends[at[kept]], places[kept]
            place[order] = places[np.cumsum(new) - 1]
        return place


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """The encoder of this worker, which knows the words of the tasks before."""
    return Encoder(definition)


def between_stops(tokenizer, words: list[str], at_once: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """(ids in a row, how many of each word) of words without a full stop, encoded many to a text with stops between them."""
    texts = [" . ".join([*words[i : i + at_once], ""]) for i in range(0, len(words), at_once)]
    ids = np.concatenate([np.empty(0, np.uint32), *(np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False))])
    stop = ids == tokenizer.encode(".", add_special_tokens=False).ids[0]
    return ids[~stop], np.diff(np.flatnonzero(stop), prepend=-1) - 1


def gather(flat: np.ndarray, start: np.ndarray, size: np.ndarray, used: np.ndarray) -> np.ndarray:
    """The pieces ``used`` in a row, each flat[start : start + size]."""
    n = size[used]
    end = np.cumsum(n)
    return flat[np.repeat(start[used] - (end - n), n) + np.arange(end[-1] if len(end) else 0)]


def frequent_pairs(symbols: np.ndarray, least: int, places: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(places, which pair begins there, the pairs, their counts) of all neighbouring symbols that occur ``least`` times or more.

    Only ``places`` are looked at, if given.
    """
    if places is None:
        pair = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        slot = ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).view(np.int64)
        places = np.flatnonzero((np.bincount(slot, minlength=1 << TABLE_BITS) >= least)[slot])
        pair = pair[places]
    else:
        pair = (symbols[places].astype(np.uint64) << np.uint64(32)) | symbols[places + 1]
    pairs, which, often = np.unique(pair, return_inverse=True, return_counts=True)
    kept = often[which] >= least
    return places[kept], which[kept], pairs, often


def apart(at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which of the pairs at places ``at`` to replace, so that none overlap.

    Of two neighbouring pairs that is the one of the higher ``rank``. Where a
    pair overlaps itself, as in a run of one id, it is every second place.
    """
    close = np.diff(at) == 1
    same = close & (rank[1:] == rank[:-1])
    start = np.concatenate([[True], ~same])
    run = np.flatnonzero(start)
    taken = (np.arange(len(at)) - run[np.cumsum(start) - 1]) % 2 == 0
    taken[1:] &= ~close | same | (rank[1:] > rank[:-1])
    taken[:-1] &= ~close | same | (rank[:-1] > rank[1:])
    return taken


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, left, right): the ids with all frequent pairs replaced, and the rules."""
    symbols, left, right, made, level, places = ids.astype(np.uint32), [], [], FIRST_RULE, 0, None
    while len(symbols) > 1:
        at, which, pairs, often = frequent_pairs(symbols, ROUNDS[level], places)
        before = at
        if len(at):
            taken = apart(at, often[which] * len(pairs) + which)
            at, which = at[taken], which[taken]
            # A pair that mostly overlaps more frequent ones waits for a later round.
            used = np.bincount(which, minlength=len(pairs)) >= ROUNDS[-1] // 4
            at, which = at[used[which]], which[used[which]]
        if not len(at):
            if level == len(ROUNDS) - 1:
                break
            level, places = level + 1, None
            continue
        rules = np.flatnonzero(used)
        if made + len(rules) >= 1 << 24:
            break
        name = np.zeros(len(pairs), np.uint32)
        name[rules] = np.arange(made, made + len(rules))
        left.append((pairs[rules] >> np.uint64(32)).astype(np.uint32))
        right.append(pairs[rules].astype(np.uint32))
        made += len(rules)
        symbols[at] = name[which]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        if level < len(ROUNDS) - 1:
            level += 1
        else:
            # From now on only pairs that are left over or hold a new symbol can be frequent.
            near = np.zeros(len(symbols), bool)
            near[before] = near[at] = near[np.maximum(at - 1, 0)] = True
            near = near[kept]
            near[-1] = False
            places = np.flatnonzero(near)
        symbols = symbols[kept]
    none = np.empty(0, np.uint32)
    return symbols, np.concatenate([none, *left]), np.concatenate([none, *right])


def rule_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many ids each rule expands to."""
    out: list[int] = []
    for a, b in zip(left.tolist(), right.tolist()):
        out.append((out[a - FIRST_RULE] if a >= FIRST_RULE else 1) + (out[b - FIRST_RULE] if b >= FIRST_RULE else 1))
    return np.array(out, np.uint32)


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(rules := np.flatnonzero(symbols >= FIRST_RULE)):
        own = symbols[rules] - FIRST_RULE
        symbols = np.insert(symbols, rules + 1, right[own])
        symbols[rules + np.arange(len(rules))] = left[own]
    return symbols


class Shard:
    """A stored shard, opened for reading ranges of its ids."""

    def __init__(self, row: dict) -> None:
        self.left, self.right, lengths = (np.frombuffer(row[k], "<u4") for k in ("left", "right", "lengths"))
        self.symbols = np.frombuffer(row["low"], "<u2").astype(np.uint32) | (np.frombuffer(row["high"], np.uint8).astype(np.uint32) << np.uint32(16))
        self.size = np.ones(len(self.symbols), np.int64)
        rules = self.symbols >= FIRST_RULE
        self.size[rules] = lengths[self.symbols[rules] - FIRST_RULE]
        self.end = np.cumsum(self.size)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard; only the symbols that hold them are expanded."""
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = np.searchsorted(self.end, [start, stop - 1], side="right")
        skipped = int(self.end[first] - self.size[first])
        return expand(self.symbols[first : last + 1], self.left, self.right)[start - skipped : stop - skipped]


def write_shards(docs: DataFrame, path: str, definition: str, shard_ids: int = SHARD_IDS, sort: bool = True) -> None:
    """Encode ``docs`` (doc_id, text) into a new table at ``path``; null texts are empty.

    Without ``sort``, documents stay in the order in which they are stored, as a
    mix has put them. Otherwise null doc_ids come first.

    ``definition`` is the tokenizer's JSON text, which is sent to the tasks, so
    executors need no file of it. Repeated doc_ids are kept, next to each other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(definition), TaskContext.get().partitionId()
        start = shard = held = 0
        ids: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        names: list[pa.Array] = []

        def row() -> pa.RecordBatch:
            symbols, left, right = compress(np.concatenate(ids))
            arrays = [left, right, rule_lengths(left, right), symbols.astype("<u2"), (symbols >> np.uint32(16)).astype(np.uint8)]
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()), "start": [start], "doc_ids": pa.ListArray.from_arrays([0, sum(map(len, names))], pa.concat_arrays(names)), "sizes": pa.array([np.concatenate(sizes)], pa.list_(pa.int64()))}
                | {k: pa.array([v.tobytes()], pa.binary()) for k, v in zip(("left", "right", "lengths", "low", "high"), arrays)}
            )

        for batch in batches:
            for first, texts in grams.slices(batch["text"]):
                own, size = encoder.texts(texts)
                doc, done = batch["doc_id"].slice(first, len(texts)), 0
                ends = np.cumsum(size)
                while done < len(texts):
                    # Up to the document that fills the shard.
                    stop = min(len(texts), int(np.searchsorted(ends, (ends[done - 1] if done else 0) + shard_ids - held)) + 1)
                    a, b = int(ends[done - 1]) if done else 0, int(ends[stop - 1])
                    ids.append(own[a:b])
                    sizes.append(size[done:stop])
                    names.append(doc.slice(done, stop - done))
                    held, done = held + b - a, stop
                    if held >= shard_ids:
                        yield row()
                        start, shard, held = start + held, shard + 1, 0
                        ids, sizes, names = [], [], []
        if held:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long"), "text")
    if sort:
        ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document at ``path``, decoded from its shard; ``with_ids`` adds ``ids``.

    ``start`` counts the ids of all documents before it. The checksum is over the ids as 32-bit little-endian integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["sizes"])
                ids = Shard(row).read(0, int(ends[-1]))
                starts = ends - row["sizes"]
                each = [ids[a:b] for a, b in zip(starts, ends)]
                columns = {"part": pa.array([row["part"]] * len(ends), pa.int32()), "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(starts + row["start"]), "n_tokens": pa.array(row["sizes"], pa.int64()), "ids_crc32": pa.array([zlib.crc32(x) for x in each], pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array([x.astype(np.int32) for x in each], pa.list_(pa.int32()))} if with_ids else {}))

    shards = spark.read.parquet(path)
    # One row for each part: the ids in the parts before it.
    parts = shards.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    documents = shards.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
    placed = documents.join(before, "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids)


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, sort: bool = True) -> DataFrame:
    """Write the token shards of ``docs`` to a new folder and read every document back."""
    spark = docs.sparkSession
    path = new_dir(spark, "token-shards")
    write_shards(docs, path, tokenizer_definition(), sort=sort)
    return read_documents(spark, path)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place, size and checksum of every document's token ids, read back from the shards."""
    return encode_documents(table(spark, data_dir, "documents"))
