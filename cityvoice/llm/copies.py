"""Exact duplicates by exchange of compressed fingerprints.

Each sender (a partition of the corpus) sorts the distinct fingerprints of its
texts and sends them, Golomb-Rice coded, to the owner of their range. An owner
answers each message with a bitmap of the fingerprints that occur again
elsewhere. Only texts under such a suspect fingerprint are then shuffled and
compared byte by byte; all other texts never leave their partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityvoice.llm.batches import broadcast_numbers
from cityvoice.session import shared_root
from cityvoice.workers import ship_package

# Rows whose fingerprints one owner compares, about.
ROWS_PER_OWNER = 500_000


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def rice_encode(values: np.ndarray) -> bytes:
    """Sorted unsigned 64-bit values as Golomb-Rice coded gaps.

    Layout: the width of the remainders (1 byte), the remainders' bits, then
    the quotients in unary, each a run of zeros closed by a one.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(values[-1] // np.uint64(len(values))).bit_length() - 1) if len(values) else 0
    low = gaps.astype(">u8").view(np.uint8).reshape(-1, 8)
    low = np.unpackbits(low, axis=1)[:, 64 - width :]
    quotients = (gaps >> np.uint64(width)).astype(np.int64) if width < 64 else np.zeros(len(gaps), np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    return bytes([width]) + np.packbits(low.ravel()).tobytes() + np.packbits(unary).tobytes()


def rice_decode(message: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``rice_encode`` packed."""
    width = message[0]
    split = 1 + (count * width + 7) // 8
    bits = np.zeros((count, 64), np.uint8)
    bits[:, 64 - width :] = np.unpackbits(np.frombuffer(message[1:split], np.uint8), count=count * width).reshape(count, width)
    low = np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(message[split:], np.uint8)))[:count]
    quotients = (np.diff(ends, prepend=-1) - 1).astype(np.uint64)
    return np.cumsum((quotients << np.uint64(width)) + low if width < 64 else low, dtype=np.uint64)


MESSAGE = "sender int, owner int, count int, fingerprints binary, repeated binary"


def _send(owners: int):
    """Messages of one sender: its distinct fingerprints by owner, and which of them it holds more than once."""
    edges = np.array([(i << 64) // owners for i in range(1, owners)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            senders = batch.column(0).to_numpy(zero_copy_only=False)
            prints = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            for sender in np.unique(senders):
                held.setdefault(int(sender), []).append(prints[senders == sender])
        for sender, parts in held.items():
            values, counts = np.unique(np.concatenate(parts), return_counts=True)
            bounds = [0, *np.searchsorted(values, edges), len(values)]
            rows = [
                (sender, owner, b - a, rice_encode(values[a:b]), np.packbits(counts[a:b] > 1).tobytes())
                for owner, (a, b) in enumerate(zip(bounds, bounds[1:]))
                if b > a
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                names=["sender", "owner", "count", "fingerprints", "repeated"],
            )

    return send


def _answer(messages: pa.Table) -> pa.Table:
    """An owner's answers: for each message, which of its fingerprints occur again anywhere."""
    rows = messages.select(["sender", "owner", "count", "fingerprints", "repeated"]).to_pylist()
    values = [rice_decode(r["fingerprints"], r["count"]) for r in rows]
    distinct, place, senders = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    own = np.concatenate([np.unpackbits(np.frombuffer(r["repeated"], np.uint8), count=r["count"]) for r in rows]) > 0
    again = senders > 1
    again[place[own]] = True
    marks = np.split(again[place], np.cumsum([r["count"] for r in rows])[:-1])
    return pa.table(
        {
            "sender": pa.array([r["sender"] for r in rows], pa.int32()),
            "owner": pa.array([r["owner"] for r in rows], pa.int32()),
            "bitmap": pa.array([np.packbits(m).tobytes() for m in marks], pa.binary()),
        }
    )


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A sender reads the answers: the fingerprints whose bit is set."""
    for batch in batches:
        for count, message, bitmap in zip(*(batch.column(i).to_pylist() for i in range(3))):
            marked = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count) > 0
            if marked.any():
                found = rice_decode(message, count)[marked].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found)], names=["fingerprint"])


def repeated_fingerprints(prints: DataFrame, owners: int) -> DataFrame:
    """Distinct fingerprints that occur in more than one row of ``prints`` (sender, fingerprint)."""
    ship_package(prints.sparkSession)
    messages = prints.select("sender", "fingerprint").mapInArrow(_send(owners), MESSAGE).checkpoint()
    answers = messages.groupBy("owner").applyInArrow(_answer, "sender int, owner int, bitmap binary")
    replied = messages.join(answers, ["sender", "owner"]).select("count", "fingerprints", "bitmap")
    return replied.mapInArrow(_suspects, "fingerprint long").distinct()


def find_copies(documents: DataFrame) -> DataFrame:
    """Groups of documents with equal texts, white space aside.

    ``documents`` needs doc_id and text. Returns one row per input row: doc_id,
    keep_id, group_size, kept and text_sha256 (hex digest of the text without
    white space). Of a group, the document with the most code points stays,
    then the one with the smallest doc_id; a null doc_id comes last. Null and
    empty texts are equal. Rows that repeat a doc_id are judged alike.
    """
    shared_root(documents.sparkSession)
    text = documents.select("doc_id", "text").withColumn("plain", normalised(F.col("text")))
    points = F.coalesce(F.char_length("text"), F.lit(0))
    rows = text.select(
        "doc_id",
        F.spark_partition_id().alias("sender"),
        F.xxhash64("plain").alias("fingerprint"),
        F.sha2(F.encode("plain", "UTF-8"), 256).alias("text_sha256"),
    ).checkpoint()
    owners = max(1, rows.count() // ROWS_PER_OWNER + 1)
    suspects = repeated_fingerprints(rows, owners)

    # the bytes decide: grouping by the text itself
    compared = (
        text.withColumn("points", points)
        .withColumn("fingerprint", F.xxhash64("plain"))
        .join(broadcast_numbers(suspects), "fingerprint", "left_semi")
        .groupBy("plain")
        .agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("points", F.bitwise_not("doc_id").alias("rank"))).alias("best"))
        .where("group_size > 1")
        .select(
            F.sha2(F.encode("plain", "UTF-8"), 256).alias("text_sha256"),
            F.bitwise_not("best.rank").alias("keep_id"),
            "group_size",
        )
    )
    grouped = F.col("group_size").isNotNull()
    return rows.join(broadcast_numbers(compared, 300_000), "text_sha256", "left").select(
        "doc_id",
        F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(grouped, F.col("doc_id").eqNullSafe(F.col("keep_id"))).otherwise(True).alias("kept"),
        "text_sha256",
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` without the rows that ``find_copies`` does not keep."""
    dropped = find_copies(documents).where("not kept").select("doc_id").distinct()
    return documents.join(broadcast_numbers(dropped), "doc_id", "left_anti").select(*documents.columns)
