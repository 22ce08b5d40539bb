"""Training jobs: learn from resolved complaints, evaluate on later ones.

One learns categories from the text, the other how long a complaint takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityvoice import schemas
from cityvoice.operators import model, response
from cityvoice.operators.curation import clean_complaints, export_vocabulary, latest_per_key
from cityvoice.plans.tables import read_export
from cityvoice.session import new_run_dir

TRAIN_YEARS = ("2022", "2023")
EVAL_YEARS = ("2024",)


def _years(prefixes) -> F.Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("ticket_id").startswith(p)
    return cond


def train_category_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit indicator rules on 2022–2023 tickets and return predictions for 2024 tickets."""
    predictions, _ = fit_and_evaluate(spark, read_export(spark, source_dir), new_run_dir(spark, "category_model"))
    return predictions


def fit_and_evaluate(spark: SparkSession, raw: DataFrame, out: str) -> tuple[DataFrame, dict]:
    """Fit, save the model under ``out``, predict the evaluation tickets and report.

    The rules table is saved as the model; micro-F1 on the evaluation tickets,
    with the most-frequent-label baseline beside it, is saved as a one-row
    report and returned as a dict.
    """
    curated = clean_complaints(raw)
    train = curated.filter(_years(TRAIN_YEARS))
    evaluation = latest_per_key(curated.filter(_years(EVAL_YEARS)).select("ticket_id", "timestamp", "complaint", "categories"))
    rules = model.fit_indicator_rules(train)
    rules.write.mode("overwrite").parquet(f"{out}/model")
    saved = spark.read.parquet(f"{out}/model")
    predicted = model.predict_with_rules(evaluation, saved).select("ticket_id", "categories", "predicted")
    predicted.write.mode("overwrite").parquet(f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")

    top = model.most_frequent_label(train).first()
    baseline = result.withColumn("predicted", F.array(F.lit(top["category"])) if top else F.array())
    report = model.micro_f1(result).select(
        F.col("micro_f1"), F.lit(model.micro_f1(baseline).first()["micro_f1"]).alias("baseline_micro_f1")
    )
    report.write.mode("overwrite").parquet(f"{out}/report")
    return result, spark.read.parquet(f"{out}/report").first().asDict()


def predict_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours that complaints made from 2024 on took, next to what the earlier ones let expect."""
    return fit_response_model(spark, read_export(spark, source_dir), new_run_dir(spark, "response_times"))


def fit_response_model(spark: SparkSession, raw: DataFrame, out: str, since: str = "2024-01-01") -> DataFrame:
    """Fit on complaints made before ``since``, predict the finished ones made later (one row per ticket).

    Saved under ``out``: the model, these predictions, a report of the shares
    that took no longer than predicted, and predictions for unfinished complaints.
    """
    finished = response.finished_in(raw)
    response.fit_response_times(finished.where(F.col("created") < F.lit(since).cast("timestamp_ntz"))).write.parquet(f"{out}/model")
    saved = spark.read.parquet(f"{out}/model")
    later = finished.where(F.col("created") >= F.lit(since).cast("timestamp_ntz")).select("ticket_id", "district", "type", "hours")
    predicted = response.predict_response(later.dropDuplicates(["ticket_id"]), saved)
    predicted.select("ticket_id", "hours", "expected_hours", "late_after_hours").write.parquet(f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")
    response.shares_in_time(result).write.parquet(f"{out}/report")
    unfinished = raw.where(~F.col("state").eqNullSafe(schemas.FINISHED_STATE)).select("ticket_id", "district", "type")
    response.predict_response(unfinished, saved).drop("district", "type").write.parquet(f"{out}/unfinished")
    return result
