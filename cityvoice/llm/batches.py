"""Run a function over the columns of a DataFrame, Arrow batch by Arrow batch.

The operators here see a whole text at a time but never a whole partition:
``map_columns`` hands over slices of a batch whose texts stay within
``SLICE_BYTES`` together (a longer single text is a slice of its own).
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from cityvoice.operators.bounded import row_count_at_most
from cityvoice.session import shared_root
from cityvoice.workers import ship_package

SLICE_BYTES = 4 << 20

# Entries that a worker remembers at least; it holds up to twice as many.
REMEMBERED = 100_000


class Memory(dict):
    """A dictionary that computes what it lacks and forgets what has not been used for long."""

    def __init__(self, compute, limit: int = REMEMBERED):
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

    def shrink(self) -> None:
        """Forget what has not been used for long."""
        self.older = {}


def broadcast_numbers(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df``, whose columns are numbers or digests, marked for broadcast if it has at most ``most`` rows.

    Its rows have a fixed width, so their number bounds its size; a larger
    table is joined by a shuffle. It is written to the checkpoint folder first,
    so that counting it does not compute it twice.
    """
    shared_root(df.sparkSession)
    fixed = df.checkpoint()
    return F.broadcast(fixed) if row_count_at_most(fixed, most) else fixed


def text_slices(batch: pa.RecordBatch, text_index: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with at most ``limit`` bytes of text each."""
    ends = text_buffers(batch.column(text_index))[1]
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column end to end, and the offsets of its texts; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return values[ends[0] : ends[-1]], ends - ends[0]


def release_memory() -> None:
    """Give the process's free memory back to the system, as far as Arrow and the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_columns(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], list],
    schema: str,
    text_index: int | None = 1,
    at_end: Callable[[], None] | None = None,
) -> DataFrame:
    """``function`` turns a slice of ``df`` into a list of equally long columns of ``schema``.

    ``at_end`` is called in the worker after each partition. The worker lives on
    and serves other jobs, so it then gives the memory that is free back to the system.
    """
    ship_package(df.sparkSession)
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for part in [batch] if text_index is None else text_slices(batch, text_index):
                    columns = [
                        (c if isinstance(c, pa.Array) else pa.array(c)).cast(f.type)
                        for c, f in zip(function(part), arrow, strict=True)
                    ]
                    yield pa.RecordBatch.from_arrays(columns, schema=arrow)
        finally:
            if at_end:
                at_end()
            batch = part = columns = None
            release_memory()

    return df.mapInArrow(run, schema)
