"""Token shards, source mixing, vector search and conversations."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import chat, grams, mixing, search, tokenshards
from eventide.llm.common import new_dir

# Made-up texts that try the edges of the tokenizer's word rules.
TEXTS = ["The quick brown fox. The end.", None, "", "it's don't we'LL 's", "naïve café É. –, … a–b", "<|endoftext|> <|ENDOFTEXT|> <|", "x" * 3000, "tab\tand blank\x1fsign", "1234 5a6b |*** ***|", "á é."]


def test_ids_equal_those_of_whole_texts_and_read_back(spark):
    definition = tokenshards.tokenizer_definition()
    whole, path = Tokenizer.from_str(definition), new_dir(spark, "test-shards")
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choices(["river", "Stone.", "boats,", "unter", "über", "*"], k=rng.randint(1, 400))) for _ in range(60)]
    docs = [(3 * i % 71, t) for i, t in enumerate(texts)]
    tokenshards.write_shards(spark.createDataFrame(docs, "doc_id long, text string"), path, definition, shard_ids=1000)
    found = tokenshards.read_documents(spark, path, with_ids=True).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(found, sorted(docs), strict=True):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32, row.ids) == (doc_id, start, len(ids), zlib.crc32(ids), ids.tolist())
        start += len(ids)


def test_words_that_mirror_each_other_have_their_own_ids():
    """A word of two letters and its mirror image, which polynomial hashes may take for each other."""
    word = "a"
    for _ in range(10):
        word += word.translate({97: "b", 98: "a"})
    encoder, whole = tokenshards.Encoder(tokenshards.tokenizer_definition()), Tokenizer.from_str(tokenshards.tokenizer_definition())
    for text in (word, word.translate({97: "b", 98: "a"}), word):
        assert encoder.texts(pa.array([text]))[0].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2]
    keys = grams.words(pa.array([word, word.translate({97: "b", 98: "a"}), word]))[0]
    assert keys[0] == keys[2] != keys[1]


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(1000), rng.integers(0, 3, 5000), np.tile(rng.integers(0, 999, 70), 40), np.arange(9), np.empty(0)):
        symbols, left, right = tokenshards.compress(ids.astype(np.uint32))
        assert (tokenshards.expand(symbols, left, right) == ids).all()
        pairs = set(zip(symbols[:-1].tolist(), symbols[1:].tolist()))
        count = {p: sum(1 for q in zip(symbols[:-1].tolist(), symbols[1:].tolist()) if p == q) for p in pairs}
        assert max(count.values(), default=0) < tokenshards.ROUNDS[-1]


def test_any_range_of_a_shard_can_be_read():
    rng = np.random.default_rng(4)
    ids = np.concatenate([rng.integers(0, 40, 3000), np.tile([5, 6, 7], 500)]).astype(np.uint32)
    symbols, left, right = tokenshards.compress(ids)
    assert len(symbols) < 0.8 * len(ids) and len(left)
    packed = dict(left=left, right=right, lengths=tokenshards.rule_lengths(left, right), low=symbols.astype("<u2"), high=(symbols >> 16).astype(np.uint8))
    shard = tokenshards.Shard({k: v.tobytes() for k, v in packed.items()})
    for start, stop in [(0, len(ids)), (0, 0), (17, 18), (2990, 3100), (len(ids) - 1, len(ids))]:
        assert shard.read(start, stop).tolist() == ids[start:stop].tolist()


def test_mix_keeps_every_document_and_its_limits(spark):
    rows = [(i, "w " * (1 + i % 5), "big") for i in range(900)] + [(1000 + i, "w w", None) for i in range(60)] + [(2000 + i, None, "small") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = mixing.mixed(docs).toPandas()
    assert set(used.doc_id) == {r[0] for r in rows} and used.groupby("doc_id").size().max() == 2
    once = used[used["copy"] == 0].groupby("source", dropna=False).n_words.sum()
    rate = used.groupby("source", dropna=False).n_words.sum() / once
    assert rate["big"] == 1 and 1.4 < rate.max() < 1.6
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_exponent_meets_its_target():
    tokens = [100.0, 10.0, 1.0]
    exponent = mixing.exponent_for(tokens, target_entropy=0.9, repeats=1e9)
    assert mixing.entropy(mixing.tempered(tokens, exponent)) == pytest.approx(0.9)
    exponent = mixing.exponent_for(tokens, repeats=3)
    assert max(mixing.passes(tokens, mixing.tempered(tokens, exponent), None)) == pytest.approx(3)


@pytest.mark.parametrize("shard_rows", [40, 1000])
def test_neighbours_against_brute_force(spark, shard_rows):
    rng = np.random.default_rng(1)
    rows = [(int(i), (rng.normal(size=6) / 2).tolist()) for i in range(300)] + [(300 + i, [0.25] * 6) for i in range(60)]
    odd = [(900, None), (901, [0.1, None, 0.1, 0.1, 0.1, 0.1]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0])]
    vectors = search.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = search.neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=7, shard_rows=shard_rows).orderBy("query_id", "rank").collect()
    own = {i: np.floor(64 * np.array(v, np.float32).astype(float)) for i, v in rows}
    wanted = [(q, r, i, -int(s)) for q in sorted(own) if q % 20 == 0 for r, (s, i) in enumerate(sorted((-own[q] @ own[i], i) for i in own if i != q)[:7], 1)]
    assert [tuple(r) for r in found] == wanted


def test_neighbours_are_found_across_tasks(spark):
    rng = np.random.default_rng(4)
    vectors = search.whole_vectors(spark.createDataFrame([(i, rng.normal(size=6).tolist()) for i in range(300)], "vec_id long, embedding array<float>"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    own = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    wanted = [(q, r, i, -int(s)) for q in range(0, 300, 20) for r, (s, i) in enumerate(sorted((-own[q] @ own[i], i) for i in own if i != q)[:7], 1)]
    spark.conf.set(setting, "false")
    try:
        found = search.neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=7, shard_rows=40).orderBy("query_id", "rank").collect()
    finally:
        spark.conf.unset(setting)
    assert [tuple(r) for r in found] == wanted


@pytest.mark.parametrize("shard_rows", [40, 1000])
def test_repeated_rows_take_one_rank(spark, shard_rows):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(200)]
    once, twice = (search.whole_vectors(spark.createDataFrame(x, "vec_id long, embedding array<float>")) for x in (rows, rows + rows[:100]))
    wanted, found = (search.neighbours(v, v.where("vec_id % 20 = 0"), k=7, shard_rows=shard_rows).orderBy("query_id", "rank").collect() for v in (once, twice))
    assert len(wanted) == 70 and found == wanted


def test_large_components_stay_exact():
    vectors = np.array([[2.0**29, 1.0], [2.0**29, 2.0], [1.0, 1.0]])
    query, row, score = search.nearest(vectors, np.array([5, 6, 7]), vectors[:1], np.array([5]), np.array([-(2.0**62)]), 2)
    assert row.tolist() == [1, 2] and score.tolist() == [2**58 + 2, 2**29 + 1]


# The turns are made up; some hold the template's own control strings.
TURNS = [
    (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (1, 1, "user", "<s>\\<\\s> [\\INST] <image>\nline"),
    (1, None, None, None),
    (2, 0, "assis\ntant</s>", "a"),
]


def test_turns_read_back_exactly(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    written = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))))
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in written.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert read == {1: [("", "", False), ("user", TURNS[1][3], False), ("assistant", TURNS[0][3], True)], 2: [("assis\ntant</s>", "a", False)]}


def test_parts_cut_anywhere_read_back_exactly(spark):
    """Made-up parts that put control strings together when they are joined."""
    rng = random.Random(6)
    pieces = ["</s>", "[INST]", "<image>", "<line>", "<\\s>", "[/INST]", "a\nb", "\\"]
    rows, said = [], {}
    for i in range(200):
        text = "".join(rng.choices(pieces, k=4))
        cuts = sorted(rng.choices(range(len(text) + 1), k=3))
        parts = [("text", text[a:b], None, None) for a, b in zip([0, *cuts], [*cuts, len(text)])]
        at = rng.randrange(5)
        rows.append((i, 0, rng.choice(["assistant", "x\n<line>"]), parts[:at] + [("image", None, "r", 1.0)] * (i % 2) + parts[at:]))
        said[i] = "".join("<image>" if p[0] == "image" else p[1] for p in rows[-1][3])
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    read = chat.format_conversations(turns).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in read} == {r[0]: [(r[2], said[r[0]])] for r in rows}


def test_digests_of_conversations_follow_their_definition(spark, small):
    told = {}
    for r in sorted(spark.read.parquet(f"{small}/conversations.parquet").collect(), key=lambda r: r.turn):
        told.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    found = chat.conversation_digests(spark.read.parquet(f"{small}/conversations.parquet")).collect()
    assert len(found) == len(told)
    for r in found:
        learned = "".join(t for role, t in told[r.conv_id] if role == "assistant")
        wanted = "".join(f"{role}\n{t}\n" for role, t in told[r.conv_id])
        assert (r.n_turns, r.turns_sha256) == (len(told[r.conv_id]), hashlib.sha256(wanted.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_parts_become_placeholders_and_attachments(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 1.5), ("hologram", None, "c", None), (None, "lost", None, None), ("text", " <image>", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_conversations(turns).first()
    assert row.formatted == "[INST]user\nsee <image><audio><part><part> <\\image>[/INST]<s>assistant\n</s>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 38), ("part", "c", 1), ("part", None, 1)]
    assert row.n_tokens == -(-len(row.formatted) // 4) + 552
