"""Explicit schemas for every boundary a complaint crosses.

Raw export → (clean) curated table → store; new submissions → untagged queue →
located queue → store. Declaring them once keeps readers free of inference and
lets an empty input still carry its full schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw CSV export, in file order; all read as text.
RAW_EXPORT_COLUMNS = [
    "ticket_id",
    "type",
    "organization",
    "comment",
    "photo",
    "photo_after",
    "address",
    "coords",
    "subdistrict",
    "district",
    "province",
    "timestamp",
    "state",
    "star",
    "count_reopen",
    "last_activity",
]

RAW_EXPORT = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_EXPORT_COLUMNS])

# Workflow state of a finished complaint.
FINISHED_STATE = "เสร็จสิ้น"


def _fields(spec, nullable, notes=None):
    return [T.StructField(name, dtype, nullable.get(name, True), (notes or {}).get(name)) for name, dtype in spec]


_BASE = [
    ("ticket_id", T.StringType()),
    ("complaint", T.StringType()),
    ("timestamp", T.TimestampNTZType()),
    ("image", T.StringType()),
    ("image_after", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
]
_AREA = [("district", T.StringType()), ("subdistrict", T.StringType())]
_LABELS = [
    ("categories", T.ArrayType(T.StringType())),
    ("categories_idx", T.ArrayType(T.FloatType())),
]

CURATED_COLUMNS = [n for n, _ in _BASE + _AREA + _LABELS]

# What the curated table says about its columns; saved with the table as column metadata.
CURATED_NOTES = {
    "ticket_id": {"description": "Ticket ID"},
    "complaint": {"description": "Complaint text"},
    "timestamp": {"description": "Timestamp of complaint"},
    "image": {"description": "Image URL"},
    "image_after": {"description": "Image URL after processing"},
    "latitude": {"description": "Latitude"},
    "longitude": {"description": "Longitude"},
    "district": {"description": "District", "attribute_type": "nominal"},
    "subdistrict": {"description": "Subdistrict", "attribute_type": "nominal"},
    "categories": {"description": "Categories"},
    "categories_idx": {"description": "Categories indices"},
}

# Curated table: every column required (the cleaning job drops incomplete rows).
CURATED = T.StructType(_fields(_BASE + _AREA + _LABELS, {n: False for n in CURATED_COLUMNS}, CURATED_NOTES))

# Store as fed by new submissions: the after-photo is still optional there.
STORED = T.StructType(
    _fields(_BASE + _AREA + _LABELS, {n: n == "image_after" for n in CURATED_COLUMNS})
)

# Parsed export: typed but not yet filtered or encoded.
PARSED_EXPORT = T.StructType(_fields(_BASE + _AREA + [_LABELS[0]], {}))

# New submissions waiting to be located.
UNTAGGED = T.StructType(_fields(_BASE, {}))

# Inbox entry: a submission plus the time it reached the inbox.
INBOX = T.StructType(_fields(_BASE + [("arrived_at", T.TimestampNTZType())], {}))

# Located submissions waiting to be classified.
UNPREDICTED = T.StructType(_fields(_BASE + _AREA, {}))

VOCABULARY = T.StructType(
    [T.StructField("category", T.StringType(), False), T.StructField("category_idx", T.IntegerType(), False)]
)
