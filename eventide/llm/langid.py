"""Language identification with error-correcting output codes.

Each language has a codeword. For every bit of the codewords a binary
classifier over character n-grams tells whether a text belongs to a language
with that bit set: its weights are the log-odds of each n-gram between the two
sides. A text gets the language whose codeword costs least, where a bit's
disagreement costs more the surer its classifier is and the better that
classifier did in training. A bit or two gone wrong is thus outvoted, and a
text that lies about as near to a second codeword is flagged.

Training counts n-grams per language over all labelled texts in one pass, with
sums in every task before anything is sent; what reaches the driver is one
table of languages by n-gram slots.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import grams
from eventide.llm.common import fold, table

BITS = 16
#: Codeword bits at most; with few languages all different splits of them are used, if fewer.
CODE_BITS = 15
#: More languages than this are refused: the table of counts goes to the driver.
MOST_LANGUAGES = 500
#: A text is ambiguous if its score is below this.
SURE = 0.9


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray  # language by bit, -1 or 1
    weights: np.ndarray  # slot by bit: log-odds of the n-gram
    trust: np.ndarray  # by bit


def codewords(languages: int, bits: int = CODE_BITS) -> np.ndarray:
    """A codeword of -1 and 1 for each language, no two columns making the same split.

    Up to five languages this is the exhaustive code. For more, columns are
    drawn with a fixed seed and the draw whose nearest codewords lie farthest
    apart is kept.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if 2 ** (languages - 1) - 1 <= bits:
        return np.array([(1, *rest) for rest in itertools.product((1, -1), repeat=languages - 1)][1:], float).T
    draw, best, widest = np.random.default_rng(11), None, -1
    bits = max(bits, 6 * int(np.ceil(np.log2(languages))))
    for _ in range(200):
        code = draw.choice([-1.0, 1.0], (languages, bits))
        apart = (bits - code @ code.T) / 2 + np.eye(languages) * bits
        if np.ptp(code, axis=0).all() and apart.min() > widest:
            best, widest = code, apart.min()
    return best


def slots(texts: pa.Array, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """(row, slot) of the hashed byte trigrams of each text, lower-cased in ASCII; digits and signs count as blanks."""
    data, offsets = grams.text_bytes(texts)
    if len(data) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    plain = grams.LETTERS[data].astype(np.uint32)
    key = plain[:-2] | (plain[1:-1] << np.uint32(8)) | (plain[2:] << np.uint32(16))
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    whole = (row[:-2] == row[2:]) & (plain[1:-1] != 32)
    return row[:-2][whole], ((key * np.uint32(2654435761)) >> np.uint32(32 - bits)).astype(np.int64)[whole]


def fit(labelled: DataFrame, code_bits: int = CODE_BITS, bits: int = BITS) -> Model:
    """The model for ``labelled`` (text, lang); rows with a null language take no part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            lang = np.asarray(batch["lang"].to_pylist(), object)
            for first, texts in grams.slices(batch["text"]):
                row, slot = slots(texts, bits)
                own = lang[first : first + len(texts)]
                for name in set(own):
                    totals.setdefault(name, np.zeros(1 << bits, np.int64))
                    totals[name] += np.bincount(slot[(own == name)[row]], minlength=1 << bits)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(used), pa.string()), "slot": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})

    known = labelled.where("lang is not null").select("text", "lang")
    summed = known.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    rows = summed.groupBy("lang").agg(F.collect_list("slot").alias("slot"), F.collect_list("n").alias("n")).orderBy("lang").limit(MOST_LANGUAGES + 1).toArrow()
    if len(rows) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    counts = np.zeros((len(rows), 1 << bits))
    for i in range(len(rows)):
        counts[i, rows["slot"][i].values.to_numpy()] = rows["n"][i].values.to_numpy()
    # Each language weighs the same, however many texts it has.
    share = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    code = codewords(len(rows), code_bits)
    up, down = (code > 0).astype(float), (code < 0).astype(float)
    weights = np.log(share.T @ (up / np.maximum(up.sum(axis=0), 1)) + 1e-9) - np.log(share.T @ (down / np.maximum(down.sum(axis=0), 1)) + 1e-9)
    # How far each bit's classifier pulls the languages apart, on their own n-grams.
    trust = np.abs((share @ weights) * code).mean(axis=0)
    return Model([x.as_py() for x in rows["lang"]], code, weights.astype(np.float32), trust / max(trust.sum(), 1e-9))


def identify(docs: DataFrame, model: Model, bits: int = BITS) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and ambiguous.

    A null text and one without any letter get ``und``, score 0 and ambiguous;
    so does every text if the model knows no language. Ties go to the language
    first in the alphabet. Columns of these names are replaced.
    """
    names = np.asarray([*model.languages, "und"], object)

    @F.arrow_udf("lang_pred string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        for first, part in grams.slices(texts):
            if len(names) < 2:
                break
            row, slot = slots(part, bits)
            n = np.bincount(row, minlength=len(part))
            start = np.concatenate([[0], np.cumsum(n)])[:-1]
            vote = np.zeros((len(part), model.code.shape[1]))
            if len(slot):
                vote[n > 0] = np.add.reduceat(model.weights[slot], start[n > 0], axis=0, dtype=np.float64)
            # The logistic loss of each bit against each codeword, for the whole text.
            loss = (np.logaddexp(0, -np.clip(vote, -500, 500)[:, None, :] * model.code[None]) * model.trust).sum(axis=2)
            chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
            chance /= chance.sum(axis=1, keepdims=True)
            best[first : first + len(part)] = loss.argmin(axis=1)
            score[first : first + len(part)] = chance.max(axis=1)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", nearest("text"))
    return (
        found.withColumn("lang_pred", F.when(lettered, F.col("_found.lang_pred")).otherwise("und"))
        .withColumn("score", F.when(lettered, F.col("_found.score")).otherwise(0.0))
        .withColumn("ambiguous", F.col("score") < SURE)
        .drop("_found")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model of the labelled ones outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    model = fit(docs.where(fold("doc_id", 5) != 0).select("text", "lang"))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")
