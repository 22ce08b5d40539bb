"""A stand-in multi-label text classifier learned with group-bys and a join.

The model is a table of indicator rules ``token → category``: a token (a
whitespace-separated word of the complaint) predicts a category when at least
``min_support`` training complaints contain it and at least
``min_confidence`` of them carry that category. Fitting is two partial
aggregates over (token) and (token, category); predicting is an equi-join of
each complaint's distinct tokens with the rules. Both scale with the data and
never gather a document set in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityvoice.operators.bounded import sized_broadcast


def tokens(text) -> Column:
    """Distinct whitespace-separated words of ``text`` (Unicode whitespace)."""
    c = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_distinct(F.filter(F.split(c, r"(?U)\s+"), lambda t: t != F.lit("")))


def fit_indicator_rules(
    train: DataFrame,
    text: str = "complaint",
    labels: str = "categories",
    min_support: int = 3,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Rules ``(token, category, support, confidence)`` learned from labelled rows."""
    docs = train.select(tokens(text).alias("toks"), F.array_distinct(F.col(labels)).alias("labs"))
    per_token = docs.select(F.explode("toks").alias("token"))
    support = per_token.groupBy("token").agg(F.count(F.lit(1)).alias("support")).filter(
        F.col("support") >= min_support
    )
    pairs = docs.select(F.explode("toks").alias("token"), "labs").select(
        "token", F.explode("labs").alias("category")
    )
    hits = pairs.groupBy("token", "category").agg(F.count(F.lit(1)).alias("hits"))
    return (
        hits.join(support, "token")
        .withColumn("confidence", F.col("hits") / F.col("support"))
        .filter(F.col("confidence") >= min_confidence)
        .select("token", "category", "support", "confidence")
    )


def predict_with_rules(
    df: DataFrame, rules: DataFrame, key: str = "ticket_id", text: str = "complaint",
    out: str = "predicted",
) -> DataFrame:
    """Add ``out``: categories whose rules fire on the row's text, in alphabetical order."""
    words = df.select(key, F.explode(tokens(text)).alias("token"))
    fired = words.join(sized_broadcast(rules.select("token", "category")), "token").groupBy(key).agg(
        F.collect_set("category").alias("_fired")
    )
    return df.join(fired, key, "left").withColumn(out, F.coalesce(F.array_sort("_fired"), F.array().cast("array<string>"))).drop(
        "_fired"
    )


def micro_f1(df: DataFrame, predicted: str = "predicted", truth: str = "categories") -> DataFrame:
    """One row: true positives, false positives, false negatives and micro-F1 over label sets."""
    p, t = F.array_distinct(F.col(predicted)), F.array_distinct(F.col(truth))
    tp = F.size(F.array_intersect(p, t))
    counts = df.agg(
        F.sum(tp).alias("tp"), F.sum(F.size(p) - tp).alias("fp"), F.sum(F.size(t) - tp).alias("fn")
    )
    return counts.select(
        "tp", "fp", "fn",
        F.coalesce(F.try_divide(2.0 * F.col("tp"), 2.0 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0)).alias(
            "micro_f1"
        ),
    )


def most_frequent_label(train: DataFrame, labels: str = "categories") -> DataFrame:
    """One row: the label carried by the most training rows (ties: smallest name)."""
    per_row = train.select(F.explode(F.array_distinct(F.col(labels))).alias("category"))
    return per_row.groupBy("category").count().orderBy(F.col("count").desc(), "category").limit(1)
