"""Records of large CSV files whose quoted fields hold line breaks, read by many tasks.

Spark hands out a text file in blocks of lines, but a line may be the middle of
a quoted field. So each block is first asked how it ends if it begins inside
such a field, and if it doesn't; from the first block on, this tells how each
one does begin. Then the lines of a record are put together again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cityvoice.workers import ship_package

# Parts of records that run from one block into the next: what a block ends an earlier record with, or begins one with.
CONTINUED, BEGUN = 0, 1


def open_field(separator: str = ","):
    """A test whether a quoted field is open at the end of a line, given whether one is at its start."""
    other = f"[^{re.escape(separator)}]*+"
    field = f'(?:"(?:[^"]++|"")*+"{other}|(?!"){other})'
    closed = re.compile(f"{field}(?:{re.escape(separator)}{field})*+", re.DOTALL)
    return lambda line, inside: inside if '"' not in line else not closed.fullmatch('"' + line if inside else line)


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Block and lines, in order; a block may come in several pieces."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch.column(1)), 0
        for block, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield block, batch.column(0).slice(start, end - start).to_pylist()
            start = end


def _block_ends(is_open):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: dict[str, tuple[bool, bool]] = {}
        for block, lines in _by_block(batches):
            outside, inside = ends.get(block, (False, True))
            for line in lines:
                if '"' in line:
                    same, outside = outside == inside, is_open(line, outside)
                    inside = outside if same else is_open(line, inside)
            ends[block] = outside, inside
        yield pa.RecordBatch.from_pydict({"block": pa.array(ends, pa.string()), "outside": pa.array([e[0] for e in ends.values()], pa.bool_()), "inside": pa.array([e[1] for e in ends.values()], pa.bool_())})

    return run


def _join_lines(is_open, begin_inside: set[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, inside, part, header = None, [], False, None, False

        def rest() -> list[tuple]:
            return [("\n".join(held), current, BEGUN if part is None else part)] if held and not header else []

        for block, lines in _by_block(batches):
            found = []
            if block != current:
                found += rest()
                current, held, inside, header = block, [], block in begin_inside, block.endswith(":0")
                part = CONTINUED if inside else None
            for line in lines:
                held.append(line)
                inside = is_open(line, inside)
                if not inside:
                    if not header and held != [""]:
                        found.append(("\n".join(held), current, part))
                    held, part, header = [], None, False
            yield _batch(found)
        yield _batch(rest())

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    record, block, part = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(record, pa.string()), pa.array(block, pa.string()), pa.array(part, pa.int32())], ["record", "block", "part"])


def csv_records(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """One row (record) per record of the CSV files at ``path``, without their header rows and blank lines."""
    ship_package(spark)
    is_open = open_field(separator)
    block = F.concat_ws(":", "_metadata.file_path", "_metadata.file_block_start").alias("block")
    lines = spark.read.option("lineSep", "\n").text(path).select("value", block)
    ends = lines.mapInArrow(_block_ends(is_open), "block string, outside boolean, inside boolean").collect()  # one row per block

    begin_inside, inside = set(), False
    for (_, start), end in sorted(((file, int(start)), end) for end in ends for file, start in [end["block"].rsplit(":", 1)]):
        inside = inside and start > 0
        if inside:
            begin_inside.add(end["block"])
        inside = end["inside"] if inside else end["outside"]

    records = lines.mapInArrow(_join_lines(is_open, begin_inside), "record string, block string, part int")
    whole = records.where("part is null").select("record")
    cut = records.where("part is not null").select(
        "record", "part", F.substring_index("block", ":", -1).cast("long").alias("start"), F.expr("left(block, length(block) - length(substring_index(block, ':', -1)))").alias("file")
    )
    order = Window.partitionBy("file").orderBy("start", "part")
    pieces = cut.withColumn("number", F.sum("part").over(order)).where("number > 0")
    joined = pieces.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "part", "record"))).alias("pieces"))
    return whole.union(joined.select(F.array_join("pieces.record", "\n")))
