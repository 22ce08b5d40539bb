"""Readers for the named tables in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityvoice import schemas
from cityvoice.session import table_path
from cityvoice.sources.files import read_parquet


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(source_dir, name))


def read_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw complaint export, every column read as text."""
    return read_parquet(spark, table_path(source_dir, "complaint_export"), schemas.RAW_EXPORT)


def read_inbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """New submissions with their inbox arrival time."""
    return read_parquet(spark, table_path(source_dir, "intake_queue"), schemas.INBOX)
