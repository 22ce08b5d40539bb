"""Jobs that look for patterns behind single complaints: repeated reports, backlogs, delays and trouble spots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityvoice.functions.sphere import on_earth
from cityvoice.operators import backlog, duplicates, hotspots, nearest, priorities, survival, weekly
from cityvoice.operators.curation import store_view
from cityvoice.plans.tables import read_export, read_table
from cityvoice.plans.training import fit_response_model
from cityvoice.session import new_run_dir


def group_duplicate_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of each ticket with those that report the same problem."""
    return duplicates.group_duplicate_reports(read_export(spark, source_dir))


def open_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets opened, closed and still open per district and day."""
    return backlog.open_backlog_by_day(read_export(spark, source_dir))


def nearest_traffic_lights(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three traffic lights nearest to each stored complaint."""
    placed = on_earth(F.col("latitude"), F.col("longitude"))
    lights = read_table(spark, source_dir, "traffic_lights").select("location_traffic_light", F.col("lat").alias("latitude"), F.col("long").alias("longitude"))
    complaints = store_view(read_export(spark, source_dir), ("ticket_id", "latitude", "longitude"))
    found = nearest.nearest_places(complaints.where(placed), lights.where(placed))
    return found.select("ticket_id", "rank", "place.location_traffic_light", "distance_m")


def resolution_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each category's complaints that are still unsolved after so many days."""
    return survival.resolution_survival(read_export(spark, source_dir))


def complaint_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells of the city with their complaints per category, and whether these stand out."""
    return hotspots.complaint_hotspots(store_view(read_export(spark, source_dir), ("latitude", "longitude", "categories")))


def prioritise_open_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unsolved problems of the city in the order of their urgency, judged by the saved response-time model."""
    raw, run = read_export(spark, source_dir), new_run_dir(spark, "response_times")
    fit_response_model(spark, raw, run)
    return priorities.prioritise_issues(raw, duplicates.group_duplicate_reports(raw), spark.read.parquet(f"{run}/model"))


def forecast_weekly_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complaints of each district and week of 2024, next to what was expected four weeks before."""
    return fit_weekly_forecast(spark, read_export(spark, source_dir), new_run_dir(spark, "weekly_forecast"))


def fit_weekly_forecast(spark: SparkSession, raw: DataFrame, out: str, first: str = "2024-01-01", last: str = "2024-12-23") -> DataFrame:
    """Fit on what was known four weeks before the Monday ``first``; predict the weeks from then to ``last``.

    Saved under ``out``: the model, these predictions, a report of their error
    next to that of a plain guess, and the forecast of the four weeks after the
    newest complaint.
    """
    counts = weekly.weekly_complaints(raw).checkpoint()
    weekly.fit_window(counts, first).write.parquet(f"{out}/model")
    window = spark.read.parquet(f"{out}/model").orderBy("error", "weeks").first()["weeks"]
    predicted = weekly.expected_complaints(counts, window, F.lit(first), F.lit(last))
    predicted.write.parquet(f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")
    weekly.forecast_errors(result).write.parquet(f"{out}/report")
    newest = F.lit(counts.agg(F.max("week").cast("string")).first()[0]).cast("date")
    weekly.expected_complaints(counts, window, F.date_add(newest, 7), F.date_add(newest, 28)).select("district", "week", "expected").write.parquet(f"{out}/forecast")
    return result.select("district", "week", "complaints", "expected")
