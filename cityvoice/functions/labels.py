"""Column expressions over label sets and model scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityvoice.functions._util import as_col


def threshold_labels(logits, p: float = 0.5) -> Column:
    """Ascending 0-based indices whose ``sigmoid(logit) >= p``, as floats.

    May be empty; NULL logits give NULL. The test runs as a higher-order
    function inside the JVM, one pass over the score array.
    """
    scores = as_col(logits)
    idx = F.sequence(F.lit(0), F.size(scores) - 1)
    kept = F.filter(
        idx,
        lambda i: (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.get(scores, i).cast("double")))) >= F.lit(p),
    )
    kept = F.when(F.size(scores) > 0, kept).otherwise(F.array().cast("array<int>"))
    return F.when(scores.isNotNull(), F.transform(kept, lambda i: i.cast("float")))


def decode_labels(indices, labels: Sequence[str]) -> Column:
    """Indices → names. An index outside ``labels`` is left out of the names.

    ``labels`` is the vocabulary in index order; it is small and bounded, so it
    travels inside the plan as a literal array.
    """
    lab = F.array(*[F.lit(x) for x in labels]).cast("array<string>")
    named = F.transform(as_col(indices), lambda i: F.get(lab, i.cast("int")))
    return F.filter(named, lambda x: x.isNotNull())


def keyword_logits(text, labels: Sequence[str]) -> Column:
    """One float per label: non-overlapping occurrences of its exact text, minus 1.

    The native form of the keyword scorer. Occurrences are counted left to
    right, as ``replace`` removes them; NULL text counts as empty.
    """
    t = F.coalesce(as_col(text), F.lit(""))
    n = F.char_length(t)
    per_label = [
        ((n - F.char_length(F.replace(t, F.lit(lab), F.lit("")))) / F.lit(len(lab)) - 1).cast("float")
        for lab in labels
    ]
    return F.array(*per_label).cast("array<float>") if per_label else F.array().cast("array<float>")
