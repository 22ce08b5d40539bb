"""Cleaning jobs: from the raw complaint export to the curated table and store.

``run_clean_complaints`` is the batch entry point from an export path to a
curated-table path. The other jobs read a folder of tables, write what they
must under the session's shared checkpoint folder, and return their result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cityvoice import schemas
from cityvoice.operators import cleaning, curation
from cityvoice.operators.vocabulary import encode_categories, fit_vocabulary as fit_vocab, new_entries
from cityvoice.plans.tables import read_export
from cityvoice.session import new_run_dir, table_path
from cityvoice.sources.files import read_csv_tolerant
from cityvoice.sources.store import append_newer, append_unique, path_exists, read_store


@dataclass
class CleanReport:
    rows_before: int
    rows_after: int
    curated_path: str
    vocabulary_path: str

    @property
    def rows_dropped(self) -> int:
        return self.rows_before - self.rows_after


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw export with every column as text, from Parquet or CSV."""
    if fmt == "csv":
        return read_csv_tolerant(spark, path, schemas.RAW_EXPORT)
    return spark.read.schema(schemas.RAW_EXPORT).parquet(path)


def save_vocabulary(vocabulary: DataFrame, path: str) -> DataFrame:
    """Write the vocabulary table (replacing it) and return the stored copy."""
    vocabulary.select("category", "category_idx").write.mode("overwrite").parquet(path)
    return vocabulary.sparkSession.read.schema(schemas.VOCABULARY).parquet(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.VOCABULARY).parquet(path)


def extend_vocabulary(spark: SparkSession, candidates: DataFrame, path: str) -> DataFrame:
    """Add the new categories of ``candidates`` to the saved vocabulary, which may be missing; return the stored copy."""
    if not path_exists(spark, path):
        return save_vocabulary(fit_vocab(candidates), path)
    entries = new_entries(read_vocabulary(spark, path), candidates)
    entries.select("category", "category_idx").coalesce(1).write.mode("append").parquet(path)
    return read_vocabulary(spark, path)


@dataclass
class LoadReport:
    tickets_added: int
    tickets_replaced: int


def run_load_export(spark: SparkSession, raw: DataFrame, store_path: str, vocabulary_path: str) -> LoadReport:
    """Clean an export and bring the saved store and vocabulary up to date with it.

    Both may be missing. Known categories keep their numbers. A ticket that is
    stored already is replaced only by a row with a later timestamp; read the
    store with ``read_current``. Loading an export again changes nothing.
    """
    candidates = curation.resolved_categorised(raw)
    vocabulary = extend_vocabulary(spark, candidates, vocabulary_path)
    rows = cleaning.conform_schema(encode_categories(candidates, vocabulary), schemas.CURATED)
    return LoadReport(*append_newer(rows, store_path))


def run_clean_complaints(
    spark: SparkSession,
    export_path: str,
    curated_path: str,
    vocabulary_path: str,
    fmt: str = "parquet",
    keep_numbers: bool = False,
) -> CleanReport:
    """Batch job: export → curated Parquet table (replaced) and vocabulary table.

    The vocabulary is fitted on resolved, categorised rows and saved first;
    the curated rows are then encoded with the saved copy, so cleaning and
    prediction share one numbering. With ``keep_numbers``, a vocabulary saved
    earlier is extended instead of fitted anew. Row counts before and after the NULL drop
    are observed during the write, in the same pass.
    """
    raw = read_raw(spark, export_path, fmt)
    candidates = curation.resolved_categorised(raw)
    if keep_numbers:
        vocabulary = extend_vocabulary(spark, candidates, vocabulary_path)
    else:
        vocabulary = save_vocabulary(fit_vocab(candidates), vocabulary_path)
    encoded = encode_categories(candidates, vocabulary)
    obs = Observation("clean_complaints")
    audited = encoded.observe(
        obs,
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(cleaning.complete_rows(schemas.CURATED)).alias("rows_after"),
    )
    curated = cleaning.conform_schema(audited, schemas.CURATED)
    curated.write.mode("overwrite").parquet(curated_path)
    counts = obs.get
    return CleanReport(int(counts["rows_before"]), int(counts["rows_after"]), curated_path, vocabulary_path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """A written curated table. Plain columns, so filters on them reach the Parquet scan."""
    return spark.read.schema(schemas.CURATED).parquet(path)


def clean_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated table of the folder's export, written and read back."""
    out = new_run_dir(spark, "clean_complaints")
    report = run_clean_complaints(
        spark, table_path(source_dir, "complaint_export"), f"{out}/curated", f"{out}/vocabulary"
    )
    return read_curated(spark, report.curated_path)


def describe_curated_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data dictionary of the saved curated table, from what was saved with it."""
    out = new_run_dir(spark, "described_complaints")
    report = run_clean_complaints(
        spark, table_path(source_dir, "complaint_export"), f"{out}/curated", f"{out}/vocabulary"
    )
    return cleaning.describe_columns(spark.read.parquet(report.curated_path))


def parse_export_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed view of every export row."""
    return curation.parse_export(read_export(spark, source_dir))


def uncategorised_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved complaints without any category."""
    return curation.uncategorised(read_export(spark, source_dir))


def drop_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after the curated table's NULL drop."""
    return curation.drop_audit(read_export(spark, source_dir))


def incomplete_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of the rows the NULL drop removes, written to its own table."""
    out = new_run_dir(spark, "incomplete_complaints")
    curation.incomplete_complaints(read_export(spark, source_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-column NULL profile of the raw export."""
    return cleaning.null_profile(read_export(spark, source_dir))


def fit_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category vocabulary, saved as a table and read back."""
    out = new_run_dir(spark, "vocabulary")
    return save_vocabulary(curation.export_vocabulary(read_export(spark, source_dir)), out)


def encode_with_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every parsed export row with indices from the stored vocabulary."""
    raw = read_export(spark, source_dir)
    vocabulary = fit_vocabulary(spark, source_dir)
    return encode_categories(curation.parse_export(raw), vocabulary)


def run_store_curated(spark: SparkSession, curated: DataFrame, store_path: str, on_conflict: str = "skip") -> int:
    """Append curated rows to the store, each ticket once; return rows written."""
    return append_unique(curated, store_path, "ticket_id", "timestamp", on_conflict)


def store_curated_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the curated rows twice over and return what the store holds.

    The first run creates the store; the rerun writes nothing.
    """
    out = new_run_dir(spark, "complaint_store")
    curated = clean_complaints(spark, source_dir)
    first = run_store_curated(spark, curated, out)
    rerun = run_store_curated(spark, curated, out)
    if rerun != 0:
        raise RuntimeError(f"store rerun wrote {rerun} rows after {first}")
    return read_store(spark, out, schemas.CURATED)
