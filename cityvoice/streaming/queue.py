"""The intake chain as Structured Streaming queries.

inbox files → (drain) archive → (tag) classification queue → (classify) store
→ (count) category counts. Each query has its own checkpoint, runs with the
run-until-caught-up trigger and can be stopped after any batch: a restart
resumes after the last committed batch. Sinks are idempotent, so a batch that
is replayed after a failure, or an inbox file delivered twice, adds nothing:

* the drain writes through the file sink, which commits each batch once;
* the tag and classify sinks append only tickets the target does not hold
  and replace their per-batch archive partitions;
* the counts are a streaming aggregation over the store's new files, whose
  state is committed with the source offsets.

No watermark is needed: no state grows with event time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cityvoice import schemas
from cityvoice.operators import classify as clf
from cityvoice.operators import geo
from cityvoice.operators.explore import explode_categories
from cityvoice.sources.store import append_unique


def inbox_stream(spark: SparkSession, inbox: str, schema: T.StructType = schemas.INBOX,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files in ``inbox`` as a stream, with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


def _run(writer, checkpoint: str) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def drain_queue(
    spark: SparkSession,
    inbox: str,
    archive: str,
    checkpoint: str,
    schema: T.StructType = schemas.INBOX,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Archive every pending inbox entry exactly once, then stop.

    ``max_files_per_trigger`` bounds the files per micro-batch (all pending
    files by default). The file sink writes each micro-batch with its own commit log, so a batch
    is in the archive once even if it ran twice; the checkpoint records which
    inbox files were taken, so a later run sees only newer ones.
    """
    stream = inbox_stream(spark, inbox, schema, max_files_per_trigger)
    return _run(stream.writeStream.format("parquet").option("path", archive), checkpoint)


@dataclass
class BatchReport:
    batch_id: int
    rows_processed: int
    rows_located: int

    @property
    def match_rate(self) -> float:
        return self.rows_located / self.rows_processed if self.rows_processed else 0.0


@dataclass
class TagStreamResult:
    query: StreamingQuery
    reports: list = field(default_factory=list)


def tag_stream(
    stream: DataFrame,
    regions: DataFrame,
    queue: str,
    unlocated: str,
    checkpoint: str,
    metrics: str | None = None,
    cell_size: float = geo.DEFAULT_CELL_SIZE,
    buckets: int | None = None,
    index: geo.RegionIndex | None = None,
) -> TagStreamResult:
    """Geo-tag new submissions as they arrive and append located ones to ``queue``.

    The spatial join is a stream-static broadcast join against the region
    index. Per batch, repeats of a ticket collapse to one row, located rows are
    appended for tickets ``queue`` does not hold, unlocated rows likewise to
    ``unlocated``, and rows processed, rows located and the match rate are
    reported (and appended to ``metrics`` when given). ``buckets`` lays the
    queue and the unlocated table out by key hash, so each batch's check reads
    only the folders of its own keys. A prebuilt ``index`` (from
    ``geo.build_region_index``) can be passed to reuse it across restarts.
    """
    index = index or geo.build_region_index(regions, cell_size)
    untagged = stream.select(*schemas.UNTAGGED.names)
    tagged = geo.tag_regions(untagged, regions, index=index)
    result = TagStreamResult(query=None)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["ticket_id"])
        obs = Observation(f"tag_{batch_id}")
        rows = rows.observe(
            obs, F.count(F.lit(1)).alias("processed"), F.count_if(F.col("district").isNotNull()).alias("located")
        )
        staged = f"{checkpoint.rstrip('/')}_staged/batch={batch_id}"
        rows.write.mode("overwrite").parquet(staged)
        counts = obs.get
        fixed = spark.read.schema(schemas.UNPREDICTED).parquet(staged)
        report = BatchReport(batch_id, int(counts["processed"]), int(counts["located"]))
        located = fixed.filter(F.col("district").isNotNull())
        append_unique(located, queue, max_rows=report.rows_located, unique=True, buckets=buckets)
        append_unique(
            fixed.filter(F.col("district").isNull()).select(*schemas.UNTAGGED.names),
            unlocated,
            max_rows=report.rows_processed - report.rows_located,
            unique=True,
            buckets=buckets,
        )
        result.reports.append(report)
        if metrics:
            spark.createDataFrame(
                [(batch_id, report.rows_processed, report.rows_located, report.match_rate)],
                "batch_id long, rows_processed long, rows_located long, match_rate double",
            ).write.mode("overwrite").parquet(f"{metrics.rstrip('/')}/batch_id={batch_id}")

    result.query = _run(tagged.writeStream.foreachBatch(sink), checkpoint)
    return result


def classify_stream(
    stream: DataFrame,
    make_scorer,
    labels: list[str],
    archive: str,
    store: str,
    checkpoint: str,
    buckets: int | None = None,
) -> StreamingQuery:
    """Classify located rows as they arrive; archive predictions; append new tickets to the store.

    Scoring runs in the streaming plan (an iterator pandas UDF). The archive
    keeps one partition per batch, replaced if the batch is replayed; the
    store skips tickets it already holds. The input holds each ticket once
    (the queue is appended to with ``append_unique``).
    """
    predicted = clf.classify(stream.select(*schemas.UNPREDICTED.names), make_scorer, labels)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"{archive.rstrip('/')}/batch_id={batch_id}"
        obs = Observation(f"classify_{batch_id}")
        batch.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(part)
        rows = int(obs.get["rows"])
        append_unique(spark.read.schema(schemas.STORED).parquet(part), store, max_rows=rows, unique=True, buckets=buckets)

    return _run(predicted.writeStream.foreachBatch(sink), checkpoint)


def category_count_stream(
    spark: SparkSession,
    store: str,
    counts: str,
    checkpoint: str,
    schema: T.StructType = schemas.STORED,
    write: Callable[[DataFrame, str], None] | None = None,
) -> StreamingQuery:
    """Running occurrences per (district, category) over the store's new rows.

    The store holds each ticket once, so counting its new files counts every
    ticket once however often it was delivered. The aggregation state is
    checkpointed with the source offsets; each batch replaces the counts table
    with the complete, updated result.
    """
    rows = spark.readStream.schema(schema).parquet(store).select("district", "categories")
    agg = explode_categories(rows).groupBy("district", "category").agg(F.count(F.lit(1)).alias("occurrences"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        (write or (lambda df, path: df.write.mode("overwrite").parquet(path)))(batch, counts)

    return _run(agg.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)
