"""Learned forecasts: statement run time and the risk that a file's load fails.

Both are Spark ML pipelines trained and scored on the cluster; the train and
held-out sets are chosen by a hash of the row's key, so they are stable
across runs and independent of partitioning.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.csv import strip_ws
from eventide.operators.audit import fingerprint
from eventide.functions.csv import load_null
from eventide.operators.staging import EXPECTED_HEADER, body_records, data_files, field, headers
from eventide.operators.typing import typed_keys

log = logging.getLogger(__name__)


def held_out(key) -> F.Column:
    """True for the fifth of keys held out from training."""
    return F.pmod(F.xxhash64(key), F.lit(5)) == 0


def statement_runtime_model(history: DataFrame) -> DataFrame:
    """Predict each statement's elapsed milliseconds from its tag, kind and masked text.

    A linear model on log(1 + ms) over one-hot tag and kind, text length and
    hashed tokens of the statement's fingerprint. Returns every statement with
    its prediction and whether it was held out.
    """
    rows = history.select(
        "query_id", "query_tag", "total_elapsed_time",
        F.coalesce(F.nullif(F.lower(strip_ws(F.col("query_tag"))), F.lit("")), F.lit("(none)")).alias("tag"),
        fingerprint(F.col("query_text")).alias("fp"),
    ).withColumn("kind", F.coalesce(F.nullif(F.regexp_extract("fp", r"^([A-Z]+)", 1), F.lit("")), F.lit("(none)"))).withColumn(
        "text_len", F.log1p(F.length("fp").cast("double"))
    ).withColumn("label", F.log1p(F.col("total_elapsed_time").cast("double"))).withColumn("HELD_OUT", held_out(F.col("query_id")))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["tag", "kind"], outputCols=["tag_i", "kind_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["tag_i", "kind_i"], outputCols=["tag_v", "kind_v"], handleInvalid="keep"),
        RegexTokenizer(inputCol="fp", outputCol="tokens", pattern=r"[^A-Z_?]+"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 12),
        VectorAssembler(inputCols=["tag_v", "kind_v", "text_len", "tf"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.5, elasticNetParam=0.0, maxIter=50),
    ])
    model = pipeline.fit(rows.filter(~F.col("HELD_OUT")))
    scored = model.transform(rows)
    rmse = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(scored.filter("HELD_OUT"))
    log.info("statement run-time model: held-out RMSE of log(1 + ms) = %.3f", rmse)
    return scored.select(
        F.col("query_id").alias("QUERY_ID"), F.col("query_tag").alias("QUERY_TAG"), F.col("kind").alias("KIND"),
        F.col("total_elapsed_time").alias("ACTUAL_MS"), F.expm1("prediction").alias("PREDICTED_MS"), "HELD_OUT",
    )


def file_features(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Per data file: listing facts and record statistics that hint at a failed load."""
    files = data_files(objects)
    chosen = lines.join(files.select("object_key"), "object_key", "left_semi")
    body = body_records(chosen)
    per_file = body.groupBy("OBJECT_KEY").agg(
        F.count("*").alias("records"), F.count_if(F.col("N_FIELDS") != 6).alias("malformed"))
    staged = body.filter(F.col("N_FIELDS") == 6).select("OBJECT_KEY", load_null(field(0)).alias("ID"))
    typed = typed_keys(staged, keep=("OBJECT_KEY",))
    keys = typed.groupBy("OBJECT_KEY").agg(F.count_if("BAD_KEY").alias("bad_keys"), F.count("ID").alias("keys"),
                                           F.count_distinct("ID").alias("distinct_keys"))
    head = headers(chosen).select("OBJECT_KEY", (F.col("HEADER_TEXT") != EXPECTED_HEADER).alias("odd_header"))
    key = F.col("object_key")
    return (
        files.select(key.alias("OBJECT_KEY"), "size_bytes", key.startswith("_").alias("hidden_name"))
        .join(per_file, "OBJECT_KEY", "left").join(keys, "OBJECT_KEY", "left").join(head, "OBJECT_KEY", "left")
        .select(
            "OBJECT_KEY",
            F.log1p(F.col("size_bytes").cast("double")).alias("log_size"),
            F.col("hidden_name").cast("double").alias("hidden_name"),
            F.log1p(F.coalesce("records", F.lit(0)).cast("double")).alias("log_records"),
            (F.coalesce("malformed", F.lit(0)) / F.greatest(F.coalesce("records", F.lit(0)), F.lit(1))).alias("malformed_share"),
            (F.coalesce("bad_keys", F.lit(0)) > 0).cast("double").alias("has_bad_key"),
            (F.coalesce("keys", F.lit(0)) > F.coalesce("distinct_keys", F.lit(0))).cast("double").alias("has_repeated_key"),
            F.coalesce(F.col("odd_header"), F.lit(False)).cast("double").alias("odd_header"),
        )
    )


def load_failure_risk(runs: DataFrame, lines: DataFrame, objects: DataFrame) -> DataFrame:
    """RISK in [0, 1] that each data file's load fails, from a logistic model.

    Labels come from the run log: 1 for files with an error and no success,
    0 for files with a success. A fifth of the labelled files, chosen by key
    hash, is held out and scored for the log.
    """
    labels = runs.groupBy(F.col("file").alias("OBJECT_KEY")).agg(
        F.max(F.col("status") == "error").alias("err"), F.max(F.col("status") == "success").alias("ok")
    ).select("OBJECT_KEY", F.when(F.col("ok"), 0.0).when(F.col("err"), 1.0).alias("label")).filter(F.col("label").isNotNull())
    feats = file_features(lines, objects)
    cols = ["log_size", "hidden_name", "log_records", "malformed_share", "has_bad_key", "has_repeated_key", "odd_header"]
    train = feats.join(labels, "OBJECT_KEY").filter(~held_out(F.col("OBJECT_KEY")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(train)
    scored = model.transform(feats)
    test = scored.join(labels, "OBJECT_KEY").filter(held_out(F.col("OBJECT_KEY")))
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
        log.info("load failure model: held-out ROC AUC = %.3f", auc)
    return scored.select("OBJECT_KEY", vector_to_array("probability")[1].alias("RISK"))
