"""Language identification by the nearest centroid.

A text becomes a vector of letter trigrams, hashed into ``PLACES`` places,
weighted by term frequency and inverse document frequency and scaled to unit
length. Each language has several centroids, found by clustering its labelled
texts, so that it may come in more than one style. The centroid with the
largest cosine names the language. A text farther from it than nearly all
texts that the centroid was made of is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cityvoice.llm.batches import map_columns, text_buffers

PLACES = 4096
UNKNOWN = "und"
# ASCII bytes that are no letters all read as a space; bytes of other letters stay.
LETTERS = np.where((np.arange(256) >= 128) | np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)), np.arange(256), 32).astype(np.uint32)


def gram_counts(texts: pa.Array) -> np.ndarray:
    """One row of trigram counts for each text, letters in lower case."""
    data, ends = text_buffers(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
    letters = LETTERS[data]
    counts = np.zeros((len(ends) - 1, PLACES), np.float32)
    for row, (a, b) in enumerate(zip(ends, ends[1:])):
        text = np.concatenate(([32], letters[a:b], [32])).astype(np.uint32)
        grams = text[:-2] | text[1:-1] << 8 | text[2:] << 16
        grams = grams[text[1:-1] != 32]
        counts[row] = np.bincount((grams * np.uint32(0x9E3779B1)) >> 20, minlength=PLACES)
    return counts


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Unit centroids, the language of each, and the least cosine at which each accepts a text."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    nearest: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.idf)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to its centroid and whether that is too far off; ``und`` without any letter."""
        written = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        cosines = self.vectors(gram_counts(texts)) @ self.centroids.T
        best = cosines.argmax(1)
        score = np.where(written, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0.0)
        return [self.languages[b] if w else UNKNOWN for b, w in zip(best, written)], score, score < self.nearest[best]


def cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids and the cluster of each vector. Starts from vectors spread evenly by distance from the mean."""
    by_distance = np.argsort(vectors @ vectors.mean(0), kind="stable")
    centroids = vectors[by_distance[np.linspace(0, len(vectors) - 1, min(count, len(vectors)) * 2 + 1).astype(int)[1::2]]]
    for _ in range(rounds):
        member = (vectors @ centroids.T).argmax(1)
        centroids = unit(np.array([vectors[member == i].mean(0) if (member == i).any() else centroids[i] for i in range(len(centroids))]))
    return centroids, (vectors @ centroids.T).argmax(1)


def fit(counts: np.ndarray, languages: np.ndarray, clusters: int = 4, rejected_share: float = 0.005) -> LanguageModel:
    """Centroids of labelled trigram counts. Rejection starts where ``rejected_share`` of a centroid's own texts lie."""
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    model = LanguageModel(idf.astype(np.float32), np.zeros((0, PLACES), np.float32), [], np.zeros(0))
    vectors = model.vectors(counts)
    centroids, nearest = [], []
    for language in sorted(set(languages.tolist())):
        own = vectors[languages == language]
        found, member = cluster(own, clusters)
        for i in np.unique(member):
            centroids.append(found[i])
            nearest.append(np.quantile(own[member == i] @ found[i], rejected_share))
            model.languages.append(language)
    if centroids:
        model.centroids, model.nearest = np.array(centroids, np.float32), np.array(nearest)
    return model


def train(documents: DataFrame, rows: int = 3000) -> LanguageModel:
    """Fit on at most about ``rows`` texts, as many for each language (10 at least).

    ``documents`` needs doc_id, text and lang; rows without a language or any
    letter teach nothing. The texts taken are those with the smallest hashed
    doc_id.
    """
    known = documents.where("lang is not null and text is not null and doc_id is not null")
    languages = max(1, known.select("lang").distinct().count())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        known.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= max(10, rows // languages))
        .select("doc_id")
        .distinct()
    )
    texts = known.select("lang", "text", "doc_id").join(F.broadcast(chosen), "doc_id").select("lang", "text")

    def function(part: pa.RecordBatch) -> list:
        return [part.column(0), [row.tobytes() for row in gram_counts(part.column(1)).astype("<u2")]]

    found = map_columns(texts, function, "lang string, counts binary").toArrow()
    counts = np.frombuffer(b"".join(found.column("counts").to_pylist()), "<u2").reshape(-1, PLACES).astype(np.float32)
    used = counts.any(1)
    return fit(counts[used], np.array(found.column("lang").to_pylist(), object)[used])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every text of ``documents`` (doc_id, text).

    Returns doc_id, lang_pred, score (cosine to the nearest centroid, 0 to 1)
    and rejected. Null texts and texts without a letter are ``und``, score 0 and
    rejected; other texts always get the nearest language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def function(part: pa.RecordBatch) -> list:
        return [part.column(0), *shared.value.predict(part.column(1))]

    return map_columns(documents.select("doc_id", "text"), function, "doc_id long, lang_pred string, score double, rejected boolean")
