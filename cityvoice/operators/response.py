"""How long a complaint will take: quantiles of the hours that similar ones took.

The model is a table of groups with their median and 90th percentile. A
complaint is judged by the narrowest group with enough finished complaints:
those of its district and first category, else of its district, else all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityvoice import schemas
from cityvoice.functions.parsing import parse_label_set, parse_wall_clock
from cityvoice.operators.bounded import sized_broadcast
from cityvoice.operators.offices import HOUR, microseconds_between


def finished_in(raw: DataFrame) -> DataFrame:
    """Finished export rows with ``created`` and the ``hours`` they took, where both times are readable and in order."""
    rows = raw.where(F.col("state") == schemas.FINISHED_STATE).withColumn("created", parse_wall_clock("timestamp"))
    span = microseconds_between(F.col("created"), parse_wall_clock("last_activity"))
    return rows.withColumn("hours", span / HOUR).where("hours >= 0")


def similar_groups() -> list[Column]:
    """Names of the groups that an export row belongs to, the narrowest first."""
    category = F.get(parse_label_set("type"), F.lit(0)).alias("category")
    return [F.to_json(F.struct("district", category)), F.to_json(F.struct("district")), F.lit("all")]


def fit_response_times(finished: DataFrame, least: int = 300) -> DataFrame:
    """The model (group, expected_hours, late_after_hours) of rows with ``hours``; groups under ``least`` rows are left to wider ones."""
    quantiles = F.percentile_approx("hours", [0.5, 0.9], 10_000)
    return (
        finished.select("hours", F.explode(F.array_distinct(F.array(*similar_groups()))).alias("group"))
        .groupBy("group")
        .agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("q"))
        .where((F.col("rows") >= least) | (F.col("group") == "all"))
        .select("group", F.col("q")[0].alias("expected_hours"), F.col("q")[1].alias("late_after_hours"))
    )


def predict_response(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add expected_hours and late_after_hours to export rows; NULL if the model is empty.

    Only district and type are read, which are known when a complaint is made.
    """
    table = sized_broadcast(model.select("group", F.struct("expected_hours", "late_after_hours").alias("hours_of_group")))
    out = rows
    for i, group in enumerate(similar_groups()):
        found = table.select(F.col("group").alias(f"_group{i}"), F.col("hours_of_group").alias(f"_hours{i}"))
        out = out.withColumn("_of", group).join(found, F.col("_of") == F.col(f"_group{i}"), "left").drop("_of")
    best = F.coalesce("_hours0", "_hours1", "_hours2")
    return out.select(*rows.columns, best["expected_hours"].alias("expected_hours"), best["late_after_hours"].alias("late_after_hours"))


def shares_in_time(predicted: DataFrame) -> DataFrame:
    """One row: how many predicted rows there are, and the shares that took no longer than each bound."""
    within = [F.avg((F.col("hours") <= F.col(c)).cast("int")).alias(f"within_{c}") for c in ("expected_hours", "late_after_hours")]
    return predicted.agg(F.count(F.lit(1)).alias("rows"), *within)
