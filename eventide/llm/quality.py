"""Quality classifier: logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates (a learning
rate for each weight, and an L1 term that keeps weights of rare n-grams at
zero). A score is the sparse dot product of a text's n-gram counts and the
weights.

Training reads a bounded sample of the labelled documents, dealt over a fixed
number of shards; each shard fits its own weights and the model is their
mean. Scoring runs over all documents, reads only the text and needs no
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import grams
from eventide.llm.common import bounded_sample, fold, table

#: Labelled documents read for training at most (about; they are chosen by hash).
TRAINING_ROWS = 20_000
SHARDS = 8
#: Passes over a shard: enough for about UPDATES updates of the weights, within these bounds.
PASSES = (3, 40)
UPDATES = 9_000
BITS = 18
THRESHOLD = 0.7

#: The hash that stands for any word that is repeated at once.
AGAIN = np.uint64(0x5851F42D4C957F2D)

ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1


def features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, slot, value) of the hashed words and word pairs of each text, ordered by row.

    A word that comes again next, or next but one, also counts in one slot for
    all words, so stuttering text shows whatever it repeats. A value is the root
    of the count, divided by the length of the text's vector.
    Slot 0 is the constant term, so an empty text has one feature too.
    """
    hashes, row, _ = grams.words(texts)
    pair, pair_row = grams.ngrams(hashes, row, 2)
    again = np.concatenate([row[d:][(hashes[d:] == hashes[:-d]) & (row[d:] == row[:-d])] for d in (1, 2)])
    rows = np.concatenate([row, pair_row, again]).astype(np.uint64)
    slots = np.concatenate([hashes, pair, np.full(len(again), AGAIN)]) >> np.uint64(64 - bits)
    slots[slots == 0] = 1
    keys, counts = np.unique((rows << np.uint64(bits)) | slots, return_counts=True)
    row, slot, value = (keys >> np.uint64(bits)).astype(np.int64), (keys & np.uint64((1 << bits) - 1)).astype(np.int64), np.sqrt(counts)
    value /= np.sqrt(np.bincount(row, value * value, minlength=len(texts)))[row]
    n = len(texts)
    order = np.argsort(np.concatenate([row, np.arange(n)]), kind="stable")
    return np.concatenate([row, np.arange(n)])[order], np.concatenate([slot, np.zeros(n, np.int64)])[order], np.concatenate([value, np.ones(n)])[order]


def fit_shard(examples: list[tuple[np.ndarray, np.ndarray, float]], bits: int) -> np.ndarray:
    """Weights after some passes of follow-the-regularised-leader updates."""
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    turn = np.random.default_rng(5)
    for _ in range(min(PASSES[1], max(PASSES[0], UPDATES // len(examples)))):
        for i in turn.permutation(len(examples)):
            slot, value, label = examples[i]
            own = n[slot]
            w = weights(z[slot], own)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            grown = own + gradient * gradient
            z[slot] += gradient - (np.sqrt(grown) - np.sqrt(own)) / ALPHA * w
            n[slot] = grown
    return weights(z, n)


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS, bits: int = BITS, shards: int = SHARDS) -> np.ndarray:
    """The weights for ``labelled`` (doc_id, text, label 0 or 1); rows with a null label take no part.

    Without any labelled row all weights are zero, and every score is 0.5.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            label = batch["label"].to_numpy(zero_copy_only=False)
            for first, texts in grams.slices(batch["text"]):
                row, slot, value = features(texts, bits)
                cuts = np.searchsorted(row, np.arange(len(texts) + 1))
                examples += [(slot[a:b].astype(np.int32), value[a:b].astype(np.float32), label[first + i]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        if examples:
            w = fit_shard(examples, bits)
            used = np.flatnonzero(w)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(w[used] * len(examples))], ["slot", "weight"])

    known = bounded_sample(labelled.where("label is not null").select("doc_id", "text", F.col("label").cast("double")), "doc_id", rows)
    # The mean is taken where the shards are; a row for each used slot goes to the driver.
    fitted = known.repartition(shards).mapInArrow(train, "slot long, weight double").groupBy("slot").agg(F.sum("weight").alias("weight")).toArrow()
    weights = np.zeros(1 << bits, np.float32)
    weights[fitted["slot"].to_numpy()] = fitted["weight"].to_numpy() / max(1, known.count())
    return weights


def score(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with score (0 to 1; higher: good quality likelier) and predicted (1 from ``threshold`` on).

    A null text scores as an empty one. Columns of these names are replaced.
    """
    bits = int(len(weights)).bit_length() - 1

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        out = np.empty(len(texts))
        for first, part in grams.slices(texts):
            row, slot, value = features(part, bits)
            total = np.bincount(row, weights[slot] * value, minlength=len(part))
            out[first : first + len(part)] = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return pa.array(out)

    return docs.withColumn("score", probability("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents outside the held-out quarter, as (doc_id, text, label)."""
    known = labels.where(fold("doc_id", 4) != 2).select("doc_id", F.col("quality").alias("label"))
    return docs.select("doc_id", "text").join(known, "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from a model of the labels outside the held-out quarter."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    weights = fit(training_rows(docs, table(spark, data_dir, "labels")))
    return score(docs, weights).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
