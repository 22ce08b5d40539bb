"""Gazetteer jobs: district reference tables from the landed encyclopedia pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityvoice.operators import pages
from cityvoice.plans.tables import read_table


def _parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages.parse_pages(read_table(spark, source_dir, "wiki_pages"))


def _linked(spark: SparkSession, source_dir: str) -> DataFrame:
    parsed = _parsed(spark, source_dir)
    return pages.linked_pages(parsed, pages.extract_links(parsed))


def index_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles and absolute URLs of the links in the index pages' link tables."""
    return pages.extract_links(_parsed(spark, source_dir))


def district_infobox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infobox fields of each linked district page."""
    return pages.extract_infobox(_linked(spark, source_dir))


def district_section_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six landmark lists per linked district page."""
    return pages.extract_section_lists(_linked(spark, source_dir))


def subdistrict_table_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each linked district page's subdistrict table."""
    return pages.extract_table(_linked(spark, source_dir))


def expand_district_subdistricts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each linked district paired with its subdistrict rows, or one row without."""
    linked = _linked(spark, source_dir)
    return pages.expand_children(pages.extract_infobox(linked), pages.extract_table(linked))


def build_gazetteer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The district and subdistrict reference table."""
    return pages.build_gazetteer(read_table(spark, source_dir, "wiki_pages"))
