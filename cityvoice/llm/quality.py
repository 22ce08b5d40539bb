"""Quality classifier: a linear support vector machine on naive Bayes features.

A text's features are the byte n-grams that occur in it, each hashed into one of
2**17 places and scaled by the log ratio of how common it is among good and
among bad texts. The machine is fitted by dual coordinate descent on a bounded
sample of labelled rows; its margin becomes a probability by a logistic curve
fitted to rows that the machine has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityvoice.llm.batches import map_columns, text_buffers
from cityvoice.workers import ship_package

PLACES = 1 << 17
# Added to the number of features when a text is scaled to unit length, so that a few words weigh little.
DAMPING = 300
MULTIPLIER = 0x9E3779B1


def text_places(data: np.ndarray) -> np.ndarray:
    """Places of one text's distinct features, ascending: its byte pairs and
    triples, and one for the share, in eighths, of words that repeat the word before."""
    seen = np.zeros(PLACES, bool)
    words = data.tobytes().split()
    if same := sum(map(eq, words, words[1:])):
        seen[8 * same // len(words)] = True  # pairs with a zero byte leave these places free
    if len(data) > 1:
        pairs = data[:-1].astype(np.uint32) | data[1:].astype(np.uint32) << 8
        seen[pairs] = True
        triples = (pairs[:-1] | data[2:].astype(np.uint32) << 16) * np.uint32(MULTIPLIER)
        seen[(triples >> 16) | (PLACES >> 1)] = True
    return np.flatnonzero(seen)


def _scale(places: np.ndarray) -> float:
    return 1 / np.sqrt(len(places) + DAMPING)


@dataclass
class QualityModel:
    """``weights`` by place; a margin m has the probability 1 / (1 + exp(-(slope * m + shift)))."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, places: np.ndarray) -> float:
        margin = self.weights[places].sum() * _scale(places) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each place's share among good and among bad texts, with one added to each count."""
    counts = np.ones((2, PLACES))
    for row, side in zip(rows, good):
        counts[1 - side][row] += 1
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def descend(rows: list[np.ndarray], values: np.ndarray, signs: np.ndarray, cost: float, epochs: int, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias with the least hinge loss, by dual coordinate descent.

    Row i has the value values[place], scaled by the row's length, at each of its places, and a
    constant 1 for the bias. Each step solves one row's dual variable exactly.
    """
    weights, bias = np.zeros(PLACES), 0.0
    duals = np.zeros(len(rows))
    scales = [_scale(r) for r in rows]
    norms = [float(((values[r] * s) ** 2).sum()) + 1 for r, s in zip(rows, scales)]
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            features = values[rows[i]] * scales[i]
            gradient = signs[i] * (weights[rows[i]] @ features + bias) - 1
            dual = min(max(duals[i] - gradient / norms[i], 0.0), cost)
            step = (dual - duals[i]) * signs[i]
            if step:
                weights[rows[i]] += step * features
                bias += step
                duals[i] = dual
    return weights, bias


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through margins and labels, by Newton's method with a light prior."""
    slope, shift = 1.0, 0.0
    inputs = np.stack([margins, np.ones(len(margins))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ [slope, shift], -30, 30)))
        gradient = inputs.T @ (p - good) + 0.01 * np.array([slope - 1, shift])
        curvature = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(2)
        slope, shift = np.array([slope, shift]) - np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return max(float(slope), 0.0), float(shift)


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 8) -> QualityModel:
    """A model of labelled texts. With one class only, every text scores as that class."""
    good = np.asarray(good, int)
    if len(set(good.tolist())) < 2:
        return QualityModel(np.zeros(PLACES), 0.0, 0.0, 4.0 if good.sum() or not len(good) else -4.0)
    held = np.arange(len(rows)) % 5 == 0
    if len(set(good[~held].tolist())) < 2 or len(rows) < 50:
        held[:] = False
    used = np.flatnonzero(~held)
    kept = [rows[i] for i in used]
    ratios = log_count_ratios(kept, good[used])
    weights, bias = descend(kept, ratios, good[used] * 2 - 1, cost, epochs)
    model = QualityModel(weights * ratios, bias, 1.0, 0.0)
    check = np.flatnonzero(held) if held.any() else used
    margins = np.array([model.weights[rows[i]].sum() * _scale(rows[i]) + bias for i in check])
    model.slope, model.shift = _logistic(margins, good[check])
    return model


def train(documents: DataFrame, labels: DataFrame, rows: int = 6000) -> QualityModel:
    """Fit on at most ``rows`` labelled documents, those with the smallest hashed doc_id.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null in
    either are left out.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")

    def function(part: pa.RecordBatch) -> list:
        data, ends = text_buffers(part.column(1))
        return [part.column(0), [text_places(data[a:b]).astype(np.int32) for a, b in zip(ends, ends[1:])]]

    found = map_columns(texts, function, "quality int, places array<int>").toArrow()
    places = [np.asarray(x.values) for x in found.column("places")]
    return fit(places, found.column("quality").to_numpy())


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row; null counts as an empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def function(part: pa.RecordBatch) -> list:
        data, ends = text_buffers(part.column(1))
        return [part.column(0), [shared.value.score(text_places(data[a:b])) for a, b in zip(ends, ends[1:])]]

    return map_columns(documents.select("doc_id", "text"), function, "doc_id long, score double")


def good_documents(documents: DataFrame, model: QualityModel, least: float = 0.7) -> DataFrame:
    """The rows of ``documents`` whose text scores ``least`` or more, with all their columns."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        encoded = (np.frombuffer((t or "").encode(), np.uint8) for t in texts)
        return pd.Series([shared.value.score(text_places(t)) for t in encoded], dtype=float)

    return documents.where(score("text") >= least)
