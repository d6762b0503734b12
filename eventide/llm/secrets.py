"""Finding secrets in texts with patterns and two character models.

Patterns find assignments of long values to names like ``token``, access key
ids and long hexadecimal strings. Secrets without such a form are told by how
their characters follow each other: one Markov model is trained on random
strings, one on ordinary identifiers, and a string that the first explains
clearly better (by the mean log-likelihood ratio of its steps) is reported.

Everything is a DataFrame expression and runs inside the JVM. The trained
model is a table of one number for each pair of ASCII characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import table

#: Kind and pattern. A run of hexadecimal digits or key characters that is too short holds no longer one, so these patterns ask for the length.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", r"AKIA[A-Z0-9]{14,}"),
    ("hex", r"[0-9a-f]{16,}"),
)
#: An assigned value has so many characters at least; shorter ones are matched and then dropped.
VALUE_LENGTH = 12
KINDS = (*(kind for kind, _ in PATTERNS), "random")
#: What the models judge: unbroken strings of at least so many characters.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: The mean log-likelihood ratio of a step from which a string counts as random.
THRESHOLD = 1.0
#: Random strings made to train their model.
RANDOM_STRINGS = 20_000
#: Steps that a model's counts stand for at most, so that steps never seen are as unlikely in a large corpus as in a small one.
MOST_STEPS = 1 << 24

SPANS = "array<struct<start:int,kind:int,end:int,match:string>>"


def _spans(text: Column, found: Column, pattern: str, kind: int) -> Column:
    """Where the matches ``found`` of a pattern lie, as SPANS. Offsets count code points; the end is exclusive."""
    # Between n matches lie n + 1 pieces; the lengths of both add up to the offsets.
    pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("match"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["all"], F.array(span)).alias("all"))

    none = F.expr(f"cast(array() as {SPANS})")
    return F.when(F.size(found) > 0, F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("all")), add, lambda state: state["all"])).otherwise(none)


def _steps(string: Column) -> Column:
    """Each pair of neighbouring characters as first * 128 + second; the string must be ASCII."""
    letters = F.transform(F.split(string, ""), F.ascii)
    return F.zip_with(F.slice(letters, 1, F.length(string) - 1), F.slice(letters, 2, F.length(string) - 1), lambda a, b: a * 128 + b)


def fit(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each step (first * 128 + second character) for ``samples`` (string, random).

    Both models are smoothed, so every step has a finite ratio; without samples
    all are 0. Strings that are null or not ASCII take no part.
    """
    plain = samples.where(F.col("string").rlike(r"^[\x00-\x7F]{2,}$"))
    # Every two neighbouring characters, line breaks included.
    pairs = F.regexp_extract_all("string", F.lit("(?s)(?=(..))"), F.lit(1))
    counts = plain.select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count().collect()
    seen = {kind: sum(r["count"] for r in counts if r.random == kind) for kind in (True, False)}
    total = {(r.random, ord(r.pair[0]) * 128 + ord(r.pair[1])): r["count"] * min(1, MOST_STEPS / seen[r.random]) for r in counts}
    start = {}
    for (random, step), n in total.items():
        start[random, step // 128] = start.get((random, step // 128), 0) + n

    def log_chance(random: bool, step: int) -> float:
        return math.log((total.get((random, step), 0) + 0.5) / (start.get((random, step // 128), 0) + 32))

    # A character after itself tells nothing: rulers and padding are neither random nor words.
    return [log_chance(True, step) - log_chance(False, step) if total and step // 128 != step % 128 else 0.0 for step in range(128 * 128)]


def scan(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``found``: the secrets in ``text`` as array of (start, kind, end, match), ordered by start, then kind.

    ``kind`` is an index into KINDS. Pattern matches all stay; strings that only
    the models find are added where they touch none of them. Null and empty texts
    have none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = (*PATTERNS, (KINDS[-1], CANDIDATE))
    matched = docs.withColumns({f"_m{i}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for i, (_, p) in enumerate(patterns)})
    placed = matched.withColumns({f"_s{i}": _spans(text, F.col(f"_m{i}"), p, i) for i, (_, p) in enumerate(patterns)})
    # A literal that Spark evaluates once, when it plans.
    table_ = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def random(span: Column) -> Column:
        total = F.aggregate(_steps(span["match"]), F.lit(0.0), lambda sum_, step: sum_ + F.get(table_, step))
        return total / (F.length(span["match"]) - 1) >= threshold

    value = F.filter("_s0", lambda x: F.length(F.regexp_extract(x["match"], PATTERNS[0][1], 2)) >= VALUE_LENGTH)
    based = placed.withColumn("_base", F.concat(value, "_s1", "_s2"))
    apart = F.filter(f"_s{len(PATTERNS)}", lambda x: ~F.exists("_base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])) & random(x))
    return based.withColumn("found", F.array_sort(F.concat("_base", apart))).select(*(c for c in docs.columns if c != "found"), "found")


def as_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def training_strings(docs: DataFrame, strings: int = RANDOM_STRINGS) -> DataFrame:
    """Labelled samples (string, random): digests in base 64, and the words of all documents, joined as names are."""
    digest = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    made = docs.sparkSession.range(strings).select(F.base64(F.unhex(digest)).alias("string"), F.lit(True).alias("random"))
    # Words alone would make every capital or underscore inside a name look random.
    styles = F.array(F.regexp_replace(F.initcap("text"), "[^A-Za-z]+", ""), F.regexp_replace(F.lower("text"), "[^a-z]+", "_"), F.regexp_replace(F.upper("text"), "[^A-Z]+", "_"), F.regexp_replace("text", "[^A-Za-z/-]+", "/"))
    names = docs.select(F.explode(styles).alias("string"), F.lit(False).alias("random"))
    return made.union(names)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan(docs, fit(training_strings(docs)))
    base = F.filter("found", lambda x: x["kind"] < len(PATTERNS))
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts[:-1], F.sha2(as_text(base).cast("binary"), 256).alias("base_sha256"), as_text(F.col("found")).alias("spans"), counts[-1])
