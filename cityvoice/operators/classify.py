"""Multi-label classification of complaint text with a pluggable scorer.

A scorer maps a list of texts to a ``(len(texts), n_labels)`` array of logits.
It is built on each Python worker once, from a small picklable factory, and
applied to Arrow batches split into bounded chunks, so memory per call does
not grow with partition size. Thresholding and decoding are native column
expressions.

Two scorers are provided: ``KeywordScorer`` (logit = occurrences of the
label's exact text, minus 1), which is deterministic and has an exact SQL
counterpart, and ``OnnxScorer``, an adapter for an exported transformer. The
keyword scorer can also be written as a column expression, which
``classify`` uses so that keyword labelling never leaves the JVM.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityvoice.functions.labels import decode_labels, keyword_logits, threshold_labels
from cityvoice.workers import ship_package

DEFAULT_BATCH_SIZE = 256

# Scorers already built in this Python process, by factory key.
_SCORERS: dict = {}


class KeywordScorer:
    """Logit of label i = non-overlapping occurrences of its exact text, minus 1.

    Counting is left to right and case- and form-sensitive; an empty text gives
    -1 for every label, so a label is predicted (sigmoid >= 0.5) exactly when
    it occurs at least once.
    """

    def __init__(self, labels: Sequence[str]):
        self.labels = list(labels)

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.empty((len(texts), len(self.labels)), dtype=np.float32)
        for r, text in enumerate(texts):
            t = text or ""
            for c, label in enumerate(self.labels):
                out[r, c] = t.count(label) - 1
        return out


@dataclass(frozen=True)
class KeywordScorerFactory:
    labels: tuple

    def key(self):
        return ("keyword", self.labels)

    def __call__(self) -> KeywordScorer:
        return KeywordScorer(self.labels)

    def native_logits(self, text):
        """The same logits as a JVM expression (no Python worker involved)."""
        return keyword_logits(text, self.labels)


def keyword_scorer(labels: Sequence[str]) -> KeywordScorerFactory:
    return KeywordScorerFactory(tuple(labels))


class OnnxScorer:
    """A sequence-classification model exported to ONNX, with its tokenizer.

    Both are given as a path or as the file's bytes. Texts are padded and cut as
    the tokenizer file says; where it says nothing, they are cut at
    ``max_length`` tokens. The model's logits are returned as they are.
    """

    def __init__(self, model: str | bytes, tokenizer: str | bytes, max_length: int = 256):
        import onnxruntime as ort
        from tokenizers import Tokenizer

        options = ort.SessionOptions()
        options.intra_op_num_threads = 1  # each Spark task has one core
        self.session = ort.InferenceSession(model, options, providers=ort.get_available_providers())
        self.tokenizer = Tokenizer.from_buffer(tokenizer) if isinstance(tokenizer, bytes) else Tokenizer.from_file(tokenizer)
        if self.tokenizer.truncation is None:
            self.tokenizer.enable_truncation(max_length)
        if self.tokenizer.padding is None:
            self.tokenizer.enable_padding()
        self.inputs = {i.name for i in self.session.get_inputs()}

    def __call__(self, texts: list[str]) -> np.ndarray:
        enc = self.tokenizer.encode_batch([t or "" for t in texts])
        feed = {
            "input_ids": np.array([e.ids for e in enc], dtype=np.int64),
            "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64),
        }
        if "token_type_ids" in self.inputs:
            feed["token_type_ids"] = np.array([e.type_ids for e in enc], dtype=np.int64)
        feed = {k: v for k, v in feed.items() if k in self.inputs}
        return np.asarray(self.session.run(None, feed)[0], dtype=np.float32)


@dataclass(frozen=True)
class OnnxScorerFactory:
    model_path: str
    tokenizer_path: str
    max_length: int = 256

    def key(self):
        return ("onnx", self.model_path, self.tokenizer_path, self.max_length)

    def __call__(self) -> OnnxScorer:
        return OnnxScorer(self.model_path, self.tokenizer_path, self.max_length)


@dataclass(frozen=True)
class SavedModelFactory:
    """An ONNX model whose two files reach the workers as a broadcast, so that they share no folder."""

    files: Broadcast
    digest: str

    def key(self):
        return ("saved", self.digest)

    def __call__(self) -> OnnxScorer:
        return OnnxScorer(self.files.value["model.onnx"], self.files.value["tokenizer.json"])


def saved_model_scorer(files: DataFrame) -> SavedModelFactory:
    """Scorer of a model saved as a table with one row (file_name, content) per file.

    The files ``model.onnx`` and ``tokenizer.json`` are read; every worker has
    to hold them whole anyway.
    """
    rows = files.where(F.col("file_name").isin("model.onnx", "tokenizer.json")).select("file_name", "content").collect()
    contents = {r["file_name"]: bytes(r["content"]) for r in rows}
    digest = hashlib.sha256(b"".join(contents[name] for name in sorted(contents))).hexdigest()
    return SavedModelFactory(files.sparkSession.sparkContext.broadcast(contents), digest)


def worker_scorer(make_scorer, key):
    """The scorer known by ``key``, built at most once per Python worker."""
    scorer = _SCORERS.get(key)
    if scorer is None:
        scorer = _SCORERS[key] = make_scorer()
    return scorer


def score_batches(texts: Iterator[pd.Series], make_scorer, key, batch_size: int) -> Iterator[pd.Series]:
    scorer = worker_scorer(make_scorer, key)
    for series in texts:
        values = [None if v is None or v is pd.NA else v for v in series.tolist()]
        rows: list = []
        for start in range(0, len(values), batch_size):
            logits = np.asarray(scorer(values[start : start + batch_size]), dtype=np.float32)
            rows.extend(list(logits))
        yield pd.Series(rows, dtype=object)


def score_text(
    df: DataFrame,
    make_scorer,
    text_col: str = "complaint",
    out: str = "logits",
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Add ``out``: one float logit per label for each row's own text.

    Runs as an iterator pandas UDF: Arrow batches in, the scorer built once per
    worker, texts scored ``batch_size`` at a time. The result does not depend
    on batch size or partitioning.
    """
    ship_package(df.sparkSession)
    # a factory without a key of its own gets one for this call, the same on every worker
    key = make_scorer.key() if hasattr(make_scorer, "key") else uuid.uuid4().hex

    @F.pandas_udf("array<float>")
    def _score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from score_batches(texts, make_scorer, key, batch_size)

    return df.withColumn(out, _score(F.col(text_col)))


def classify(
    df: DataFrame,
    make_scorer,
    labels: Sequence[str],
    text_col: str = "complaint",
    threshold: float = 0.5,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Add ``categories`` and ``categories_idx`` predicted from ``text_col``.

    ``categories_idx`` holds the ascending indices whose sigmoid score reaches
    ``threshold`` (as float); ``categories`` their names in the same order. An
    index outside ``labels`` stays in the indices and is left out of the names.
    Rows with no label get empty arrays. A scorer that can be written as a
    column expression (``native_logits``, as the keyword scorer can) is
    evaluated in the JVM; any other runs through ``score_text``.
    """
    base = df.drop("categories", "categories_idx")
    native = getattr(make_scorer, "native_logits", None)
    if native is not None:
        scored = base.withColumn("_logits", native(F.col(text_col)))
    else:
        scored = score_text(base, make_scorer, text_col, "_logits", batch_size)
    idx = threshold_labels(F.col("_logits"), threshold)
    return (
        scored.withColumn("categories_idx", idx)
        .withColumn("categories", decode_labels(F.col("categories_idx"), labels))
        .select(*[c for c in df.columns if c not in ("categories", "categories_idx")], "categories", "categories_idx")
    )


def attach_predictions(df: DataFrame, predictions: DataFrame, key: str = "ticket_id") -> DataFrame:
    """Left equi-join of prediction columns onto rows by ``key``."""
    return df.join(predictions, key, "left")


def label_agreement(store: DataFrame, make_scorer, labels: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """Per vocabulary category: rows storing it, rows predicted with it, rows with both.

    Each row contributes once per category it stores or is predicted with;
    the per-category counts are partial aggregates, and the vocabulary's
    categories with no rows appear with zeros.
    """
    predicted = classify(
        store.select("complaint", F.array_distinct("categories").alias("stored")), make_scorer, labels
    ).select("stored", F.array_distinct("categories").alias("predicted"))
    per_cat = predicted.select(
        "stored", "predicted", F.explode(F.array_union("stored", "predicted")).alias("category")
    )
    s = F.array_contains("stored", F.col("category"))
    p = F.array_contains("predicted", F.col("category"))
    counts = per_cat.groupBy("category").agg(
        F.count_if(s).alias("stored_rows"), F.count_if(p).alias("predicted_rows"), F.count_if(s & p).alias("both_rows")
    )
    return vocabulary.select("category").join(counts, "category", "left").select(
        "category",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("stored_rows", "predicted_rows", "both_rows")],
    )
