import pytest

from cityvoice.operators import curation
from cityvoice.plans import curated
from oracle import assert_matches

CASES = [
    (curated.parse_export_fields, curation.PARSE_EXPORT_FIELDS_SQL),
    (curated.uncategorised_complaints, curation.UNCATEGORISED_COMPLAINTS_SQL),
    (curated.drop_audit, curation.DROP_AUDIT_SQL),
    (curated.incomplete_complaints, curation.INCOMPLETE_COMPLAINTS_SQL),
    (curated.null_profile, curation.NULL_PROFILE_SQL),
    (curated.fit_vocabulary, curation.FIT_VOCABULARY_SQL),
    (curated.encode_with_vocabulary, curation.ENCODE_WITH_VOCABULARY_SQL),
    (curated.clean_complaints, curation.CLEAN_COMPLAINTS_SQL),
    (curated.store_curated_complaints, curation.STORE_CURATED_COMPLAINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_cleaning_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_matches(job(spark, source), sql, source)


def test_clean_report_counts(spark, sf_small, scratch_dir):
    report = curated.run_clean_complaints(
        spark, f"{sf_small}/complaint_export.parquet", f"{scratch_dir}/c", f"{scratch_dir}/v"
    )
    audit = curated.drop_audit(spark, sf_small).first()
    assert (report.rows_before, report.rows_after) == (audit["rows_before"], audit["rows_after"])
    df = curated.read_curated(spark, report.curated_path)
    assert df.count() == report.rows_after
    import glob

    import pyarrow.parquet as pq

    files = glob.glob(f"{scratch_dir}/c/*.parquet")
    assert files and all(not f.nullable for f in pq.read_schema(files[0]))


def test_store_skips_known_and_can_fail(spark, sf_small, scratch_dir):
    from cityvoice.sources.store import KnownKeyError, append_unique

    rows = curated.clean_complaints(spark, sf_small)
    target = f"{scratch_dir}/store"
    first = append_unique(rows, target)
    assert first == rows.select("ticket_id").distinct().count()
    assert append_unique(rows, target) == 0
    with pytest.raises(KnownKeyError):
        append_unique(rows, target, on_conflict="error")


def test_join_encoding_equals_inline_encoding(spark, sf_small):
    from pyspark.sql import functions as F

    from cityvoice.operators.curation import parse_export
    from cityvoice.operators.vocabulary import encode_categories
    from cityvoice.plans.tables import read_export

    raw = read_export(spark, sf_small)
    rows = parse_export(raw).select("ticket_id", "categories")
    vocab = curated.fit_vocabulary(spark, sf_small)
    inline = encode_categories(rows, vocab)
    joined = encode_categories(rows, vocab, bound=1)
    cols = ["ticket_id", "categories", "categories_idx"]
    a, b = inline.select(*cols), joined.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert joined.filter(F.col("categories").isNull() & F.col("categories_idx").isNotNull()).count() == 0


def test_bucketed_store_reads_only_the_batch_buckets(spark, sf_small, scratch_dir):
    from pyspark.sql import functions as F

    from cityvoice import schemas
    from cityvoice.sources.store import _bucket_filter, append_unique, read_store

    rows = curated.clean_complaints(spark, sf_small)
    target = f"{scratch_dir}/bucketed"
    first = append_unique(rows, target, buckets=16)
    assert first == rows.select("ticket_id").distinct().count()
    assert append_unique(rows, target, buckets=16) == 0
    back = read_store(spark, target, schemas.CURATED)
    assert back.columns == schemas.CURATED_COLUMNS and back.count() == first
    one = rows.select("ticket_id").limit(1)
    probe = _bucket_filter(spark, target, schemas.CURATED, one, 16)
    plan = probe._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(key_bucket" in plan
    assert probe.join(one, "ticket_id").count() == 1
    assert back.filter(F.col("ticket_id").isNull()).count() == 0


def test_join_encoding_handles_null_empty_and_unknown(spark):
    from cityvoice.operators.vocabulary import encode_categories

    vocab = spark.createDataFrame([("a", 0), ("b", 1)], "category string, category_idx int")
    rows = spark.createDataFrame(
        [(1, ["b", "a", "b"]), (2, []), (3, None), (4, ["zz", "a"]), (5, ["b", "a", "b"])],
        "id int, categories array<string>",
    )
    for bound in (10, 1):
        got = {r["id"]: r["categories_idx"] for r in encode_categories(rows, vocab, bound=bound).collect()}
        assert got == {1: [1.0, 0.0, 1.0], 2: [], 3: None, 4: [None, 0.0], 5: [1.0, 0.0, 1.0]}


def test_later_export_extends_the_store_and_keeps_category_numbers(spark, scratch_dir):
    from cityvoice import schemas
    from cityvoice.sources.store import read_current

    def export(*rows):  # made-up tickets
        fixed = {"comment": "x", "photo": "p", "photo_after": "q", "coords": "100.5,13.7", "district": "d", "subdistrict": "s", "state": schemas.FINISHED_STATE}
        full = [fixed | {"ticket_id": t, "type": c, "last_activity": f"{day} 10:00:00+07"} for t, c, day in rows]
        return spark.createDataFrame([tuple(r.get(c) for c in schemas.RAW_EXPORT_COLUMNS) for r in full], schemas.RAW_EXPORT)

    store, names = f"{scratch_dir}/store", f"{scratch_dir}/names"
    first = export(("1", "{road,tree}", "2023-01-02"), ("2", "{tree}", "2023-01-02"), ("3", "{road}", "2023-01-02"))
    later = export(("1", "{bin,tree}", "2023-02-02"), ("2", "{road}", "2022-12-02"), ("4", "{air}", "2023-02-02"), ("4", "{tree}", "2023-01-02"))
    reports = [curated.run_load_export(spark, e, store, names) for e in (first, later, later)]
    assert [(r.tickets_added, r.tickets_replaced) for r in reports] == [(3, 0), (1, 1), (0, 0)]
    assert {r["category"]: r["category_idx"] for r in curated.read_vocabulary(spark, names).collect()} == {"road": 0, "tree": 1, "air": 2, "bin": 3}
    held = {r["ticket_id"]: r["categories_idx"] for r in read_current(spark, store, schemas.CURATED).collect()}
    assert held == {"1": [3.0, 1.0], "2": [1.0], "3": [0.0], "4": [2.0]}
