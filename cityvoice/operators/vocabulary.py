"""The category vocabulary: fitted once, stored, shared by cleaning and prediction.

Categories are numbered from 0 in ascending code-point order of their text,
which is what ``StringIndexer(stringOrderType="alphabetAsc")`` does; frequency
plays no part. Encoding maps names to numbers without regrouping the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityvoice.operators.bounded import INLINE_MAX_ENTRIES, collect_bounded, dense_index, sized_broadcast
from cityvoice.schemas import VOCABULARY


def fit_vocabulary(df: DataFrame, col: str = "categories", bound: int = INLINE_MAX_ENTRIES) -> DataFrame:
    """Distinct elements of ``col`` as ``(category, category_idx)``, 0-based, alphabetical.

    A vocabulary of at most ``bound`` names is numbered on the driver after one
    distinct aggregate (code-point order, as Spark sorts strings); a larger one
    is numbered in parallel with ``dense_index``.
    """
    distinct = df.select(F.explode(F.col(col)).alias("category")).distinct()
    rows = collect_bounded(distinct, bound)
    if rows is None:
        numbered = dense_index(distinct, "category", "category_idx")
        return numbered.withColumn("category_idx", F.col("category_idx").cast(VOCABULARY["category_idx"].dataType))
    names = sorted((r["category"] for r in rows), key=lambda s: s.encode("utf-8"))
    return df.sparkSession.createDataFrame(list(zip(names, range(len(names)))), VOCABULARY)


def new_entries(vocabulary: DataFrame, df: DataFrame, col: str = "categories") -> DataFrame:
    """Entries for the elements of ``col`` that ``vocabulary`` lacks.

    They get the numbers after its last one, in alphabetical order, so that
    what was encoded before stays readable.
    """
    found = df.select(F.explode(F.col(col)).alias("category")).distinct()
    unknown = found.join(vocabulary, "category", "left_anti")
    last = vocabulary.agg(F.max("category_idx").alias("last")).first()["last"]
    numbered = fit_vocabulary(unknown.select(F.array("category").alias("names")), "names")
    return numbered.withColumn("category_idx", F.col("category_idx") + (0 if last is None else last + 1))


def vocabulary_labels(vocabulary: DataFrame, bound: int | None = None) -> list[str] | None:
    """Category names in index order; with ``bound``, None if there are more entries.

    A scorer returns one number per label for every row, so the list of labels
    is no larger than what each task already holds.
    """
    entries = vocabulary.select("category", "category_idx")
    rows = entries.collect() if bound is None else collect_bounded(entries, bound)
    if rows is None:
        return None
    return [r["category"] for r in sorted(rows, key=lambda r: r["category_idx"])]


def encode_column(categories, labels: list[str]) -> Column:
    """``categories`` → aligned ``array<float>`` of indices; unknown names give NULL."""
    lookup = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(float(i)))])
    col = F.col(categories) if isinstance(categories, str) else categories
    if not labels:
        return F.transform(col, lambda c: F.lit(None).cast("float"))
    return F.transform(col, lambda c: F.try_element_at(lookup, c).cast("float"))


def encode_categories(
    df: DataFrame,
    vocabulary: DataFrame,
    col: str = "categories",
    out: str = "categories_idx",
    bound: int = INLINE_MAX_ENTRIES,
) -> DataFrame:
    """Add ``out``: the vocabulary index of each element of ``col``, aligned, as float.

    A vocabulary of at most ``bound`` entries travels inside the plan as a map
    literal, so encoding is a per-row expression with no shuffle. A larger one
    is joined instead: elements are exploded with their positions, joined to
    the vocabulary, and regrouped per row.
    """
    labels = vocabulary_labels(vocabulary, bound)
    if labels is not None:
        return df.withColumn(out, encode_column(col, labels))
    return _encode_by_join(df, vocabulary, col, out)


def _encode_by_join(df: DataFrame, vocabulary: DataFrame, col: str, out: str) -> DataFrame:
    """Encode through joins: distinct label arrays are exploded, looked up and regrouped.

    Encoding depends only on the array's value, so it is computed once per
    distinct array and joined back on the array itself (deterministic under
    task retries, and repeated rows need no row identity).
    """
    arrays = df.select(F.col(col).alias("_arr")).filter(F.col("_arr").isNotNull()).distinct()
    elems = arrays.select("_arr", F.posexplode("_arr").alias("_pos", "category"))
    entries = F.struct("_pos", F.col("category_idx").cast("float").alias("i"))
    encoded = (
        elems.join(vocabulary.select("category", "category_idx"), "category", "left")
        .groupBy("_arr")
        .agg(F.array_sort(F.collect_list(entries)).alias("_e"))
        .select("_arr", F.transform("_e", lambda e: e["i"]).alias("_idx"))
    )
    joined = df.join(sized_broadcast(encoded), F.col(col) == F.col("_arr"), "left")
    value = F.when(F.col(col).isNotNull(), F.coalesce(F.col("_idx"), F.array().cast("array<float>")))
    return joined.withColumn(out, value).drop("_arr", "_idx")
