"""Classification jobs: score new complaint text and add labelled rows to the store.

The vocabulary is the table the cleaning job saves, so an index means the
same category in the curated table and in predictions. The default scorer is
the keyword scorer over that vocabulary; any scorer factory can be passed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cityvoice import schemas
from cityvoice.operators import classify as clf
from cityvoice.operators import curation
from cityvoice.operators.curation import export_vocabulary, store_rows
from cityvoice.operators.vocabulary import vocabulary_labels
from cityvoice.plans import curated, intake
from cityvoice.plans.tables import read_export, read_inbox, read_table
from cityvoice.session import new_run_dir, table_path
from cityvoice.sources.store import append_unique, read_store


def labels_of(vocabulary: DataFrame) -> list[str]:
    return vocabulary_labels(vocabulary)


def score_complaint_text(spark: SparkSession, source_dir: str, make_scorer=None) -> DataFrame:
    """One logit per vocabulary label for each new complaint (one per ticket)."""
    labels = labels_of(export_vocabulary(read_export(spark, source_dir)))
    scorer = make_scorer or clf.keyword_scorer(labels)
    rows = intake.one_per_ticket(read_inbox(spark, source_dir)).select("ticket_id", "complaint")
    return clf.score_text(rows, scorer).select("ticket_id", "logits")


@dataclass
class ClassifyReport:
    rows_scored: int
    rows_appended: int


def run_classify_batch(
    spark: SparkSession,
    located: DataFrame,
    vocabulary_path: str,
    archive_path: str,
    store_path: str,
    make_scorer=None,
    batch_id: str | None = None,
) -> ClassifyReport:
    """Label located rows, archive the predictions, append new tickets to the store.

    Predictions go to their own ``batch=`` folder of the archive; the store
    then gets the tickets it does not hold yet.
    """
    labels = labels_of(curated.read_vocabulary(spark, vocabulary_path))
    scorer = make_scorer or clf.keyword_scorer(labels)
    predicted = clf.classify(located.select(*schemas.UNPREDICTED.names), scorer, labels)
    batch_dir = f"{archive_path.rstrip('/')}/batch={batch_id or uuid.uuid4().hex}"
    predicted.write.mode("overwrite").parquet(batch_dir)
    archived = spark.read.schema(schemas.STORED).parquet(batch_dir)
    appended = append_unique(archived, store_path)
    return ClassifyReport(archived.count(), appended)


def classify_new_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the export (saving its vocabulary), tag new submissions, classify them.

    Returns the archived predictions; the store gets the curated rows and then
    each new ticket once.
    """
    out = new_run_dir(spark, "classify_new_complaints")
    report = curated.run_clean_complaints(
        spark, table_path(source_dir, "complaint_export"), f"{out}/curated", f"{out}/vocabulary"
    )
    store = f"{out}/store"
    append_unique(curated.read_curated(spark, report.curated_path), store)
    intake.run_tag_batch(
        spark,
        read_inbox(spark, source_dir),
        intake.regions_of(spark, source_dir),
        f"{out}/inbox_archive",
        f"{out}/located",
        f"{out}/unlocated",
    )
    located = read_store(spark, f"{out}/located", schemas.UNPREDICTED)
    run_classify_batch(spark, located, report.vocabulary_path, f"{out}/predictions", store)
    return spark.read.schema(schemas.STORED).parquet(f"{out}/predictions").drop("batch")


def classify_with_pretrained_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories of each new complaint (one per ticket) by the folder's saved transformer.

    The model's outputs stand in the order of the category vocabulary.
    """
    labels = labels_of(export_vocabulary(read_export(spark, source_dir)))
    scorer = clf.saved_model_scorer(read_table(spark, source_dir, "category_model"))
    rows = intake.one_per_ticket(read_inbox(spark, source_dir)).select("ticket_id", "complaint")
    return clf.classify(rows, scorer, labels)


def label_agreement(spark: SparkSession, source_dir: str, make_scorer=None) -> DataFrame:
    """Per category: stored labels against the scorer's predictions on the store."""
    raw = read_export(spark, source_dir)
    vocabulary = export_vocabulary(raw)
    labels = labels_of(vocabulary)
    scorer = make_scorer or clf.keyword_scorer(labels)
    return clf.label_agreement(store_rows(raw), scorer, labels, vocabulary)


# Reference SQL (DuckDB dialect). The keyword scorer: a label is predicted when
# its exact text occurs in the complaint; its logit is the number of
# non-overlapping occurrences minus 1.
def _occurrences_sql(text: str, label: str) -> str:
    return f"((length({text}) - length(replace({text}, {label}, ''))) // length({label}))"


_LABELS_CTE = r""",
labels AS (SELECT list(category ORDER BY category_idx) AS names FROM vocabulary)"""

SCORE_COMPLAINT_TEXT_SQL = curation.CURATED_SQL + _LABELS_CTE + f"""
SELECT q.ticket_id,
       list_transform(l.names, lambda n: CAST({_occurrences_sql("coalesce(q.complaint, '')", "n")} - 1 AS FLOAT))
         AS logits
FROM (SELECT DISTINCT ON (ticket_id) ticket_id, complaint FROM intake_queue) q, labels l"""

CLASSIFY_NEW_COMPLAINTS_SQL = (
    curation.CURATED_SQL
    + _LABELS_CTE
    + ",\n"
    + intake.tagged_ctes(intake.TICKET_POINTS)
    + f""",
predicted AS (
  SELECT t.*, list_filter(range(len(l.names)),
                          lambda i: {_occurrences_sql("coalesce(t.complaint, '')", "l.names[i + 1]")} >= 1) AS idx,
         l.names
  FROM tagged t, labels l WHERE t.district IS NOT NULL
)
SELECT {intake.UNTAGGED_COLS}, district, subdistrict,
       list_transform(idx, lambda i: names[i + 1]) AS categories,
       list_transform(idx, lambda i: CAST(i AS FLOAT)) AS categories_idx
FROM predicted"""
)

LABEL_AGREEMENT_SQL = curation.STORE_SQL + r"""
SELECT v.category,
       CAST(count(s.ticket_id) FILTER (WHERE list_contains(s.categories, v.category)) AS BIGINT) AS stored_rows,
       CAST(count(s.ticket_id) FILTER (WHERE contains(s.complaint, v.category)) AS BIGINT) AS predicted_rows,
       CAST(count(s.ticket_id) FILTER (WHERE list_contains(s.categories, v.category)
                                       AND contains(s.complaint, v.category)) AS BIGINT) AS both_rows
FROM vocabulary v LEFT JOIN store s ON true
GROUP BY v.category"""
