"""District reference tables from landed encyclopedia pages.

Each page is parsed once (``html_facts``); every field rule below is a Spark
expression over the parsed structure: regular expressions over infobox row
texts, heading patterns over section lists, header lookups over table rows.
Pages are matched to the index's links with a semi join on URL, so each
linked page is read once however often it is linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityvoice.functions.html import html_facts
from cityvoice.session import shared_root
from cityvoice.workers import ship_package

DEFAULT_BASE_URL = "https://th.wiki.example"

# Landmark kinds and the heading patterns that introduce their lists.
SECTION_PATTERNS = {
    "worship": "วัด|มัสยิด|ศาลเจ้า",
    "heritage": "วัง|อนุสาวรีย์",
    "commerce": "ตลาด|ศูนย์การค้า",
    "education": "โรงเรียน|มหาวิทยาลัย|วิทยาลัยของรัฐ|สถาบันการศึกษา",
    "agency": "ราชการ|หน่วยงาน",
    "transport": "คมนาคม",
}

# Infobox rules: words and patterns over a row's text.
POPULATION_WORDS = ("ทั้งหมด", "คน")
DENSITY_PATTERN = r"(?U)ความหนาแน่น\s*([0-9,.]+)\s*คน/ตร\.กม\."
POSTAL_PATTERN = r"(?U)รหัสไปรษณีย์\s*(\d{5})"
GEOCODE_PATTERN = r"(?U)รหัสภูมิศาสตร์\s*(\d+)"
ADDRESS_HEADER = "ที่อยู่"
ROMAN_HEADER = "อักษรโรมัน"

# Subdistrict table: output field ← exact header text.
TABLE_FIELDS = {
    "thai_name": "อักษรไทย",
    "english_name": "อักษรโรมัน",
    "area": "พื้นที่ (ตร.กม.)",
    "population": "จำนวนประชากร (ธันวาคม 2566)",
    "density": "ความหนาแน่นประชากร (ธันวาคม 2566)",
}


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def parse_pages(
    pages: DataFrame, container=("table", "role", "presentation"), materialize: bool = True
) -> DataFrame:
    """``(page_id, url, html)`` → ``(page_id, url, facts)``, one parse per page.

    The parsed facts feed both the link list and the linked pages, so by
    default they are checkpointed to the session's checkpoint folder: each
    page is parsed once, and a lost executor does not send pages back through
    the parser.
    """
    spark = pages.sparkSession
    ship_package(spark)
    parsed = pages.select("page_id", "url", html_facts(F.col("html"), tuple(container)).alias("facts"))
    if not materialize:
        return parsed
    shared_root(spark)
    return parsed.checkpoint(eager=True)


def extract_links(parsed: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Title and absolute URL of each link inside the link containers, in page order."""
    return parsed.select("page_id", F.posexplode("facts.links").alias("position", "link")).select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        F.col("link.title").alias("title"),
        F.concat(F.lit(base_url), F.col("link.href")).alias("url"),
    )


def linked_pages(parsed: DataFrame, links: DataFrame) -> DataFrame:
    """Parsed pages that some link points to and that carry a title span."""
    urls = links.select("url").distinct()
    return parsed.join(urls, "url", "left_semi").filter(F.col("facts.title").isNotNull())


def _last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def infobox_fields() -> dict[str, Column]:
    """Infobox fields of a parsed page, by name, as columns (see ``extract_infobox``)."""
    rows = F.coalesce(F.col("facts.infobox"), F.array())
    pop_rows = F.filter(
        rows,
        lambda r: r["text"].contains(POPULATION_WORDS[0])
        & r["text"].contains(POPULATION_WORDS[1])
        & (F.regexp_extract(r["td"], r"[0-9,]+", 0) != ""),
    )
    population = F.replace(F.regexp_extract(_last(pop_rows)["td"], r"[0-9,]+", 0), F.lit(","), F.lit(""))

    def last_match(pattern: str) -> Column:
        found = F.transform(rows, lambda r: F.regexp_extract(r["text"], pattern, 1))
        return _last(F.filter(found, lambda v: v != ""))

    def last_td(header: str) -> Column:
        hits = F.filter(rows, lambda r: r["th"].contains(header) & r["td"].isNotNull())
        return strip_text(_last(hits)["td"])

    return {
        "thai_name": F.substring(strip_text(F.col("facts.title")), 4, 1 << 30),
        "english_name": F.substring(last_td(ROMAN_HEADER), 6, 1 << 30),
        "population": population.try_cast("bigint"),
        "density": F.replace(last_match(DENSITY_PATTERN), F.lit(","), F.lit("")),
        "postal_code": last_match(POSTAL_PATTERN),
        "geocode": last_match(GEOCODE_PATTERN),
        "office_address": last_td(ADDRESS_HEADER),
    }


def extract_infobox(linked: DataFrame) -> DataFrame:
    """Names, population, density, codes and address from each page's infobox.

    Where several rows match a rule, the last one wins.
    """
    return linked.select("page_id", *[c.alias(n) for n, c in infobox_fields().items()])


def section_items(sections: Column, pattern: str) -> Column:
    """Items of the lists after matching ``h3`` headings, then ``h2`` headings."""

    def under(tag: str) -> Column:
        hits = F.filter(sections, lambda s: (s["tag"] == tag) & s["text"].rlike(pattern))
        return F.flatten(F.transform(hits, lambda s: s["items"]))

    return F.concat(under("h3"), under("h2"))


def extract_section_lists(linked: DataFrame, patterns: dict = SECTION_PATTERNS) -> DataFrame:
    """One row per page and landmark kind with the kind's list items."""
    sections = F.coalesce(F.col("facts.sections"), F.array())
    kinds = F.array(
        *[F.struct(F.lit(k).alias("kind"), section_items(sections, p).alias("items")) for k, p in patterns.items()]
    )
    return linked.select("page_id", F.inline(kinds))


def _field(headers: Column, cells: Column, header: str) -> Column:
    """Cell paired with the last position of ``header``; "" when absent."""
    n = F.least(F.size(headers), F.size(cells) - 1)
    hits = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda i: (i < n) & (F.get(headers, i) == header))
    k = F.array_max(hits)
    return F.coalesce(F.get(cells, k + 1), F.lit(""))


def extract_table(linked: DataFrame, fields: dict = TABLE_FIELDS) -> DataFrame:
    """One row per data row of each page's first ``wikitable``."""
    rows = linked.select(
        "page_id",
        F.col("facts.wikitable.headers").alias("headers"),
        F.posexplode("facts.wikitable.rows").alias("row_no", "cells"),
    )
    return rows.select(
        "page_id",
        F.col("row_no").cast("int").alias("row_no"),
        *[_field(F.col("headers"), F.col("cells"), h).alias(name) for name, h in fields.items()],
    )


def expand_children(districts: DataFrame, rows: DataFrame) -> DataFrame:
    """Each district with each of its table rows; a district with none keeps one row."""
    sub = rows.select(
        "page_id",
        "row_no",
        F.col("thai_name").alias("subdistrict_thai_name"),
        F.col("english_name").alias("subdistrict_english_name"),
        "area",
        "population",
        "density",
    )
    return districts.select("page_id", F.col("thai_name").alias("district_thai_name")).join(sub, "page_id", "left")


# Gazetteer columns for the landmark kinds, in the saved sheet's names.
GAZETTEER_LISTS = {
    "worship": "District_Place_of_worship",
    "education": "District_Education_location",
    "heritage": "District_Cultural_heritage",
    "commerce": "District_Commercial_areas",
    "transport": "District_Transportation",
    "agency": "District_Agency",
}


def build_gazetteer(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One row per linked district and subdistrict: infobox, landmark lists, table row.

    Columns follow the saved gazetteer sheet (``District_*``, ``SubDistrict_*``),
    with the landmark lists as real arrays. Every field comes from one parse of
    each page in a single projection: the table rows are exploded with
    ``posexplode_outer``, so a district without subdistrict rows keeps one row
    and no join is needed.
    """
    parsed = parse_pages(pages)
    linked = linked_pages(parsed, extract_links(parsed, base_url))
    info = infobox_fields()
    sections = F.coalesce(F.col("facts.sections"), F.array())
    wide = linked.select(
        "page_id",
        info["thai_name"].alias("District_Thai_Name"),
        info["english_name"].alias("District_English_Name"),
        info["postal_code"].alias("District_Postal_Code"),
        info["geocode"].alias("District_Geocode"),
        info["office_address"].alias("District_Office_Address"),
        info["population"].alias("District_Population_2566"),
        info["density"].alias("District_Density_2566"),
        *[section_items(sections, SECTION_PATTERNS[k]).alias(name) for k, name in GAZETTEER_LISTS.items()],
        F.col("facts.wikitable.headers").alias("_headers"),
        F.posexplode_outer("facts.wikitable.rows").alias("row_no", "_cells"),
    )
    sub = {
        "SubDistrict_Thai_Name": TABLE_FIELDS["thai_name"],
        "SubDistrict_English_Name": TABLE_FIELDS["english_name"],
        "SubDistrict_Area": TABLE_FIELDS["area"],
        "SubDistrict_Population_2566": TABLE_FIELDS["population"],
        "SubDistrict_Density_2566": TABLE_FIELDS["density"],
    }
    return wide.select(
        *[c for c in wide.columns if not c.startswith("_") and c != "row_no"],
        F.col("row_no").cast("int").alias("row_no"),
        *[
            F.when(F.col("_cells").isNotNull(), _field(F.col("_headers"), F.col("_cells"), h)).alias(name)
            for name, h in sub.items()
        ],
    )
