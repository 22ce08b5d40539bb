"""CSV reading and landing on small files written by the test (made-up rows)."""

import os

from pyspark.sql import types as T

from cityvoice.operators.cleaning import drop_incomplete, split_categorised
from cityvoice.sources.files import csv_header, csv_to_parquet, read_csv, read_csv_tolerant, read_json, read_parquet, write_parquet

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("ticket_id", "comment", "coords")])


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_tolerant_reader_keeps_quoted_newlines_and_drops_bad_records(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export", "a.csv")
    _write(path, 'ticket_id,comment,coords\nT1,"line one\nline ""two""","100.5,13.7"\nT2,plain,n/a\nT3,x,y,extra\n')
    rows = [tuple(r) for r in read_csv_tolerant(spark, os.path.dirname(path), SCHEMA).orderBy("ticket_id").collect()]
    assert rows == [("T1", 'line one\nline "two"', "100.5,13.7"), ("T2", "plain", "n/a")]


def test_a_large_file_with_line_breaks_is_shared_between_tasks(spark, scratch_dir):
    comments = [("x" * (i % 7) + '\n' * (i % 5) + '"' * (i % 3) + "," * (i % 2)) or None for i in range(400)]
    comments[200] = "long\n" * 300  # runs through several blocks
    lines = [f'T{i},"{(c or "").replace(chr(34), chr(34) * 2)}","100.5,13.7"' for i, c in enumerate(comments)]
    lines[100:100] = ["T,one,two,three", "", 'U,5" pipe,n/a']
    path = os.path.join(scratch_dir, "large", "a.csv")
    _write(path, "ticket_id,comment,coords\n" + "\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for size in ("97", "500", "4000"):
            spark.conf.set(key, size)
            found = read_csv_tolerant(spark, os.path.dirname(path), SCHEMA)
            rows = {r[0]: (r[1], r[2]) for r in found.collect()}
            assert found.count() == 401 and rows == {f"T{i}": (c, "100.5,13.7") for i, c in enumerate(comments)} | {"U": ('5" pipe', "n/a")}
            assert found.rdd.getNumPartitions() > 2
    finally:
        spark.conf.set(key, before)


def test_landing_reports_shape_from_the_header(spark, scratch_dir):
    src = os.path.join(scratch_dir, "land", "a.csv")
    _write(src, "b_col,a_col\n1,2\n3,4\n")
    assert csv_header(spark, os.path.dirname(src)) == ["b_col", "a_col"]
    out = os.path.join(scratch_dir, "landed")
    report = csv_to_parquet(spark, os.path.dirname(src), out)
    assert report == {"row_count": 2, "column_count": 2, "column_names": ["b_col", "a_col"], "output_path": out}
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [("1", "2"), ("3", "4")]


def test_relative_paths_resolve_against_a_base(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "base", "t.csv"), "x\n1\n")
    df = read_csv(spark, "t.csv", base_uri=os.path.join(scratch_dir, "base"))
    assert df.collect()[0]["x"] == "1"


def test_json_and_partitioned_parquet_round_trip(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "json", "a.json"), '{"ticket_id":"T1","comment":"one"}\n{"ticket_id":"T2","coords":null}\n')
    rows = read_json(spark, os.path.join(scratch_dir, "json"), SCHEMA)
    assert sorted(rows.collect()) == [("T1", "one", None), ("T2", None, None)]
    out = os.path.join(scratch_dir, "by_ticket")
    for _ in range(2):  # writing again replaces the table
        write_parquet(rows, out, partition_by="ticket_id")
    assert os.path.isdir(os.path.join(out, "ticket_id=T1"))
    assert sorted(read_parquet(spark, out, SCHEMA).select("ticket_id", "comment").collect()) == [("T1", "one"), ("T2", None)]


def test_rows_without_categories_or_required_fields(spark):
    schema = T.StructType([T.StructField("ticket_id", T.StringType(), False), T.StructField("categories", T.ArrayType(T.StringType()))])
    table = spark.createDataFrame([("a", ["road"]), ("b", []), ("c", None), (None, ["drain"])], "ticket_id string, categories array<string>")
    some, none = split_categorised(table)
    assert [r.ticket_id for r in some.collect()] == ["a", None] and [r.ticket_id for r in none.collect()] == ["b", "c"]
    assert [r.ticket_id for r in drop_incomplete(table, schema).collect()] == ["a", "b", "c"]
