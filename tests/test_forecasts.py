from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from eventide.operators.models import held_out
from eventide.plans import jobs


def test_load_failure_risk_ranks_held_out_files(spark, medium):
    risk = jobs.load_failure_risk(spark, medium)
    runs = spark.read.parquet(f"{medium}/run_records.parquet")
    labels = runs.groupBy(F.col("file").alias("OBJECT_KEY")).agg(
        F.max(F.col("status") == "error").alias("err"), F.max(F.col("status") == "success").alias("ok")
    ).select("OBJECT_KEY", F.when(F.col("ok"), 0.0).when(F.col("err"), 1.0).alias("label")).filter("label is not null")
    scored = risk.join(labels, "OBJECT_KEY")
    assert risk.filter((F.col("RISK") < 0) | (F.col("RISK") > 1)).count() == 0
    objects = spark.read.parquet(f"{medium}/landing_objects.parquet")
    data = objects.filter(~F.col("object_key").contains("/") & F.col("object_key").endswith(".csv")).count()
    assert risk.count() == data
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="RISK").evaluate(scored)
    assert auc >= 0.6
    test = scored.filter(held_out(F.col("OBJECT_KEY")))
    if test.select("label").distinct().count() == 2:
        assert BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="RISK").evaluate(test) >= 0.6


def test_statement_runtime_model_is_no_worse_than_the_mean(spark, medium):
    """Elapsed times carry little signal; the regularised model must not overfit it."""
    pred = jobs.statement_runtime_model(spark, medium).filter("HELD_OUT")
    logs = pred.select(F.log1p("ACTUAL_MS").alias("y"), F.log1p("PREDICTED_MS").alias("p"))
    mean = logs.agg(F.avg("y")).first()[0]
    err = logs.agg(F.avg((F.col("y") - F.col("p")) ** 2).alias("m"), F.avg((F.col("y") - F.lit(mean)) ** 2).alias("b")).first()
    assert err["m"] <= 1.05 * err["b"]
