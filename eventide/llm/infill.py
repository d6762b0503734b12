"""Rearranging documents so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix at token bounds, and the middle is
moved to the end behind a sentinel, so that a model that writes from left to
right sees both sides first. Two orders are used: prefix, suffix, middle (psm)
and suffix, prefix, middle (spm). Some documents stay as they are (plain), and
so do empty texts and texts that hold a sentinel themselves.

The sentinels are first put where the three segments begin, which leaves the
text in its own order:

    <P>prefix<M>middle<S>suffix

Either order is one exchange of neighbouring segments away. The exchange is
done in place, in the buffer of the text, by three reversals: each segment, then
both together. The same exchange with the lengths swapped takes it back.

Cuts and forms come from a hash of the doc_id alone, so a task that is run again
gives the same rows, and rows with equal ids and texts are equal in the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import grams
from eventide.llm.common import table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Of 100 documents, so many are rearranged, and so many of those are spm.
REARRANGED, SUFFIX_FIRST = 90, 20
SEED = 1
#: A reversal swaps pieces of this many bytes, which is all the memory it takes beside the buffer.
PIECE = 1 << 16

_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
#: Bytes that go on with a character: 10xxxxxx.
_GOES_ON = np.arange(256) >> 6 == 2


def token_starts(data: np.ndarray) -> np.ndarray:
    """Where each token of a UTF-8 text begins: a run of ASCII letters, or any other single character."""
    letter = _LETTER[data]
    new = ~_GOES_ON[data]
    new[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(new)


def reverse(buffer: np.ndarray, start: int, end: int) -> None:
    """Reverse ``buffer[start:end]`` in place."""
    while end - start > 2 * PIECE:
        head = buffer[start : start + PIECE].copy()
        buffer[start : start + PIECE] = buffer[end - PIECE : end][::-1]
        buffer[end - PIECE : end] = head[::-1]
        start, end = start + PIECE, end - PIECE
    buffer[start:end] = buffer[start:end][::-1].copy()


def exchange(buffer: np.ndarray, start: int, middle: int, end: int) -> None:
    """Swap the neighbouring segments ``start:middle`` and ``middle:end`` in place."""
    reverse(buffer, start, middle)
    reverse(buffer, middle, end)
    reverse(buffer, start, end)


def choices(doc_id: int, seed: int) -> list[int]:
    """Four numbers below 2 ** 32 for a document: two cuts, whether it is rearranged, and in which order."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: bytes, cuts: tuple[int, int], suffix_first: bool) -> bytearray:
    """``text`` with its middle, from ``cuts[0]`` to ``cuts[1]``, at the end."""
    first, last = cuts
    out = bytearray(text)
    out[last:last] = SUFFIX
    out[first:first] = MIDDLE
    out[0:0] = PREFIX
    middle, suffix = first + len(PREFIX), last + len(PREFIX) + len(MIDDLE)
    exchange(np.frombuffer(out, np.uint8), 0 if suffix_first else middle, suffix, len(out))
    return out


def restore(text: bytes, form: str) -> bytearray:
    """The text that :func:`rearrange` was given; a plain text is returned as it is."""
    out = bytearray(text)
    if form == "plain":
        return out
    middle = out.index(MIDDLE)
    if form == "psm":
        start = out.index(SUFFIX)
        exchange(np.frombuffer(out, np.uint8), start, middle, len(out))
    else:
        start = 0
        exchange(np.frombuffer(out, np.uint8), start, out.index(PREFIX), len(out))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = out.index(sentinel)
        del out[at : at + len(sentinel)]
    return out


def infill(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """(doc_id, n_tokens, form, prefix_chars, middle_chars, output) for each row of ``docs`` (doc_id, text).

    ``form`` is plain, psm or spm, and ``output`` the rearranged text. The
    lengths count characters and are null for plain rows. Null texts are
    empty; a null doc_id draws its cuts like an id of its own. Repeated rows
    stay repeated, and other columns are left aside.
    """

    def apply(doc_id: int | None, text: bytes) -> tuple:
        data = np.frombuffer(text, np.uint8)
        starts = token_starts(data)
        n = len(starts)
        h = choices(doc_id, seed)
        if not n or h[2] % 100 >= rearranged or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, text
        ends = np.append(starts, len(data))
        first, last = sorted(int(ends[x % (n + 1)]) for x in h[:2])
        spm = h[3] % 100 < suffix_first
        chars = [int(np.count_nonzero(~_GOES_ON[data[a:b]])) for a, b in ((0, first), (first, last))]
        return n, "spm" if spm else "psm", *chars, rearrange(text, (first, last), spm)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in grams.slices(batch["text"]):
                ids = batch["doc_id"].slice(first, len(texts))
                rows = [apply(i, t or b"") for i, t in zip(ids.to_pylist(), texts.cast(pa.large_binary()).to_pylist())]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                     pa.array(output, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_tokens", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, form string, prefix_chars long, middle_chars long, output string")


def restored(rows: DataFrame) -> DataFrame:
    """``rows`` (form, output and more) with a column ``restored``: the text before it was rearranged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in grams.slices(batch["output"]):
                own = batch.slice(first, len(texts))
                back = [restore(t, f) for t, f in zip(texts.cast(pa.large_binary()).to_pylist(), own["form"].to_pylist())]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(back, pa.binary()).cast(pa.string())], [*own.schema.names, "restored"])

    return rows.mapInArrow(run, rows.withColumn("restored", F.lit("")).schema)


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cuts and form of every document, with digests of the rearranged text and of the text rebuilt from it."""
    rows = restored(infill(table(spark, data_dir, "documents")))
    return rows.select(
        "doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"), F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))
