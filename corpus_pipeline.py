"""From a table of documents to the tokens of a training mix.

Each stage reads what the one before it kept: texts of poor quality go, then
exact copies, then near copies; the rest is mixed by the weights of its sources
and turned into tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityvoice.llm import copies, jaccard, jobs, mixing, pieces, quality
from cityvoice.plans.tables import read_table
from cityvoice.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, jobs.train_quality(spark, sf_dir), jobs.GOOD_ENOUGH)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares nearly all its shingles."""
    return jaccard.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    tokens = pieces.encode_and_decode(docs, jobs.piece_model_file())
    return tokens.select("doc_id", "ids", F.size("ids").alias("n_tokens"), "decoded")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each result written before the next stage reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
