"""Jobs over a folder of Parquet tables, each applying one operator to its whole table.

Every function takes the session and the folder. What is learned from labelled
rows leaves a fixed part of them out, which the result marks as held out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityvoice.llm import copies, jaccard, language, main_text, mixing, near_vectors, perplexity, pieces, private_data, quality
from cityvoice.plans.tables import read_table

GOOD_ENOUGH = 0.7


def piece_model_file() -> str:
    """The tokenizer model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed split of documents into folds, by the checksum of their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def mix_to_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    mix = mixing.mix_sources(read_table(spark, source_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def link_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of each document among those with nearly the same 5-word shingles."""
    return jaccard.link_documents(read_table(spark, source_dir, "documents"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of each document; a fifth of them is never learned from."""
    documents = read_table(spark, source_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language.train(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def tokenize_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text that they decode to."""
    tokens = pieces.encode_and_decode(read_table(spark, source_dir, "documents"), piece_model_file())
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def locate_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: matches of the fixed patterns by kind, and all spans."""
    found = private_data.find_private_data(read_table(spark, source_dir, "documents"), private_data.train())
    fixed = F.filter("spans", lambda s: s["pattern"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(fixed, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(fixed).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def group_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document, which of those with the same text stays."""
    found = copies.find_copies(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def train_quality(spark: SparkSession, source_dir: str) -> quality.QualityModel:
    """The quality model of the folder's labels; a quarter of the documents is never learned from."""
    labels = read_table(spark, source_dir, "labels").where(fold(F.col("doc_id"), 4) != 2)
    return quality.train(read_table(spark, source_dir, "documents"), labels)


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How good each document is, from 0 to 1, and whether that is good enough."""
    scores = quality.score_documents(read_table(spark, source_dir, "documents"), train_quality(spark, source_dir))
    held_out = fold(F.col("doc_id"), 4) == 2
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def extract_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of each web page."""
    found = main_text.extract_main_text(read_table(spark, source_dir, "pages"), main_text.train())
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def apply_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of the quality rules for each document."""
    return perplexity.judge_documents(read_table(spark, source_dir, "documents"))


def link_near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links of each embedding to those of its label that point nearly the same way, and their component."""
    return near_vectors.link_vectors(read_table(spark, source_dir, "embeddings"))
