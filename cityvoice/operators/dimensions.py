"""Reference data: district and subdistrict facts, landmarks, PM2.5, traffic lights.

Lookups are left joins against dimensions that have one row per key, so they
never multiply rows; a dimension is broadcast after a size check. "First row
per key" is taken in table order, read from Parquet's own row index rather
than from task scheduling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cityvoice.functions.parsing import fill_placeholder, parse_grouped_number
from cityvoice.functions.literals import parse_list_literal
from cityvoice.operators.bounded import number_in_order, sized_broadcast

# Month prefixes of the wide PM2.5 sheet, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Landmark list columns of the saved gazetteer, in sheet order.
LANDMARK_LISTS = [
    "Place_of_worship",
    "Education_location",
    "Cultural_heritage",
    "Commercial_areas",
    "Transportation",
    "Agency",
]

ORDER_COL = "_table_order"


def with_table_order(df: DataFrame) -> DataFrame:
    """Add ``_table_order``: (file path, row index in file) of each scanned row.

    Must be applied to a DataFrame read straight from Parquet files.
    """
    return df.withColumn(ORDER_COL, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = ORDER_COL) -> DataFrame:
    """The first row of each key by ``order`` (``row_number() == 1``)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def table_position(df: DataFrame, name: str = "position") -> DataFrame:
    """0-based position of each row in table order."""
    return number_in_order(df, ORDER_COL, name).withColumn(name, F.col(name).cast("bigint"))


def lookup_district(df: DataFrame, dim: DataFrame, on: str = "district") -> DataFrame:
    """Add English name, geocode, postal code and office address of ``df[on]``."""
    cols = dim.select(
        F.col("district_name").alias("_dname"),
        "district_english_name",
        "district_geocode",
        "district_postal_code",
        "district_office_address",
    )
    joined = df.join(sized_broadcast(cols), F.col(on) == F.col("_dname"), "left")
    return joined.drop("_dname")


def typed_subdistricts(dim: DataFrame) -> DataFrame:
    """Subdistrict dimension with grouped-number text read as numbers."""
    return dim.select(
        "district_name",
        "subdistrict_name",
        "subdistrict_english_name",
        parse_grouped_number("subdistrict_area").alias("area"),
        parse_grouped_number("subdistrict_population_2566").cast("bigint").alias("population"),
        parse_grouped_number("subdistrict_density_2566").alias("density"),
    )


def lookup_subdistrict(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Add subdistrict facts, matching on both district and subdistrict names."""
    typed = typed_subdistricts(dim).withColumnRenamed("district_name", "_d").withColumnRenamed(
        "subdistrict_name", "_s"
    )
    cond = (F.col("district") == F.col("_d")) & (F.col("subdistrict") == F.col("_s"))
    return df.join(sized_broadcast(typed), cond, "left").drop("_d", "_s")


def landmarks(sheet: DataFrame, lists: Sequence[str] = LANDMARK_LISTS[:5]) -> DataFrame:
    """Landmark lists of each district's first gazetteer row; blanks shown as "none"."""
    first = first_per_key(with_table_order(sheet), ["District_Thai_Name"])
    return first.select(
        F.col("District_Thai_Name").alias("district"),
        *[fill_placeholder(F.col(f"District_{c}")).alias(c.lower()) for c in lists],
    )


def lookup_landmarks(df: DataFrame, sheet: DataFrame, on: str = "district") -> DataFrame:
    """Add the district's five landmark lists (first gazetteer row; blanks as "none")."""
    marks = landmarks(sheet).withColumnRenamed("district", "_lm_district")
    return df.join(sized_broadcast(marks), F.col(on) == F.col("_lm_district"), "left").drop("_lm_district")


def parse_sheet_lists(sheet: DataFrame) -> DataFrame:
    """Each gazetteer row with its six list columns restored to arrays."""
    positioned = table_position(with_table_order(sheet))
    return positioned.select(
        "position",
        "District_Thai_Name",
        "SubDistrict_Thai_Name",
        *[parse_list_literal(F.col(f"District_{c}")).alias(f"District_{c}") for c in LANDMARK_LISTS],
    )


def monthly_series(pm: DataFrame, measure: str = "average") -> DataFrame:
    """Monthly readings of each district's first station, one row per month."""
    stations = with_table_order(pm).filter(F.col("district_name").isNotNull())
    first = first_per_key(stations, ["district_name"])
    months = F.array(
        *[
            F.struct(F.lit(i + 1).alias("month"), F.lit(m).alias("month_name"), F.col(f"{m}_{measure}_pm25").alias("raw"))
            for i, m in enumerate(MONTHS)
        ]
    )
    long = first.select(F.col("district_name").alias("district"), F.inline(months))
    return long.select(
        "district", "month", "month_name", parse_grouped_number("raw").alias(f"{measure}_pm25")
    )


def _name_lengths(names: DataFrame, col: str) -> list[int]:
    rows = names.select(F.char_length(col).alias("n")).distinct().collect()
    return sorted(r["n"] for r in rows if r["n"])


def substrings_of_lengths(text: Column, lengths: Sequence[int]) -> Column:
    """Distinct substrings of ``text`` whose length is one of ``lengths``."""
    n = F.char_length(text)

    def of_length(size: int) -> Column:
        starts = F.sequence(F.lit(1), n - F.lit(size - 1))
        grams = F.transform(starts, lambda p: F.substring(text, p, size))
        return F.when(n >= F.lit(size), grams).otherwise(F.array().cast("array<string>"))

    per_len = [of_length(size) for size in lengths]
    return F.array_distinct(F.flatten(F.array(*per_len))) if per_len else F.array().cast("array<string>")


def match_by_substring(places: DataFrame, names: DataFrame, text: str, name: str) -> DataFrame:
    """Pairs of a place and a name that occurs in its text as a literal substring.

    An equi-join, not a nested loop: each place emits its distinct substrings
    of the lengths that names have, and those are joined to the names. Work
    grows with text length, not with the number of names. Each place row
    (repeats included) pairs with each matching name once.
    """
    lengths = _name_lengths(names, name)
    grams = places.select("*", F.explode(substrings_of_lengths(F.col(text), lengths)).alias("_gram"))
    return grams.join(sized_broadcast(names), F.col("_gram") == F.col(name)).drop("_gram")


def lights_by_district(lights: DataFrame, districts: DataFrame) -> DataFrame:
    """Traffic lights whose location text contains a district name."""
    names = districts.select("district_name").distinct()
    pairs = match_by_substring(lights, names, "location_traffic_light", "district_name")
    return pairs.select(
        "district_name",
        "location_traffic_light",
        F.col("lat").cast("double").alias("latitude"),
        F.col("long").cast("double").alias("longitude"),
    )
