"""New submissions: retry-safe ticket ids, then locate, score and decode in one plan.

``enrich_submissions`` uses only per-row expressions, a stream-static
broadcast join and a pandas UDF, so the same function runs on a batch
DataFrame and on a streaming one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityvoice.operators import classify as clf
from cityvoice.operators import geo

TICKET_ID_LENGTH = 18


def ticket_id_for(key) -> Column:
    """An 18-character ``[0-9a-z]`` id that depends only on ``key``.

    The SHA-256 of the key is read as two 56-bit numbers, each written in base
    36 and padded to 11 characters; the id is the first 18 characters (about
    92 bits), so distinct keys give distinct ids in practice. Reruns and retried
    tasks produce the same id.
    """
    c = F.col(key) if isinstance(key, str) else key
    h = F.sha2(c.cast("string"), 256)
    a = F.lpad(F.lower(F.conv(F.substring(h, 1, 14), 16, 36)), 11, "0")
    b = F.lpad(F.lower(F.conv(F.substring(h, 15, 14), 16, 36)), 11, "0")
    return F.substring(F.concat(a, b), 1, TICKET_ID_LENGTH)


def stamp_submissions(df: DataFrame, key: str = "submission_key", now: Column | None = None) -> DataFrame:
    """Add ``ticket_id`` (from ``key``) and ``received_at`` (one time per run) after ``key``."""
    received = now if now is not None else F.current_timestamp()
    rest = [c for c in df.columns if c != key]
    return df.select(key, ticket_id_for(key).alias("ticket_id"), received.alias("received_at"), *rest)


def enrich_submissions(
    df: DataFrame,
    regions: DataFrame,
    make_scorer,
    labels: Sequence[str],
    key: str = "submission_key",
    index: geo.RegionIndex | None = None,
) -> DataFrame:
    """Submissions → located, labelled complaint rows, in one plan.

    Stamp an id and arrival time, keep the submissions some region contains
    (with its district and subdistrict), score the text and decode the labels.
    Rows with no predicted label are kept with empty arrays; ``image_after``
    stays optional.
    """
    stamped = stamp_submissions(df, key)
    located = geo.tag_regions(stamped, regions, index=index).filter(F.col("district").isNotNull())
    return clf.classify(located, make_scorer, list(labels))
