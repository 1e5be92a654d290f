"""Streaming loads: loan pages into a loans sink, snapshot records into links.

Both run as ``foreachBatch`` queries over file stream sources. The stream
checkpoint records which input files each batch took, and every batch writes
to batch-keyed logs (``lendscope.streaming.logs``), so a query can be
stopped and restarted any number of times: a replayed batch overwrites its
own output, and no file is taken twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendscope.operators.links import accepted_links, decide_link_records, rejected_records
from lendscope.plans.loads import loan_page_rejects, page_record_versions, resolve_latest
from lendscope.schemas import LOAN_COLUMNS, LOAN_LENDERS, LOANS
from lendscope.session import new_work_dir
from lendscope.sinks.tables import write_table
from lendscope.sources.snapshot import snapshot_records
from lendscope.streaming.logs import init_log, read_log, write_batch

# Order key of a page record: later fetch, then higher page id, then later element.
RECORD_ORDER = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
)
LOAN_VERSIONS = T.StructType([*LOANS.fields, T.StructField("_order", RECORD_ORDER)])

PAGE_REJECTS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("loan_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("repaired", T.BooleanType()),
    ]
)

LINK_RECORDS = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("loan_id", T.LongType()),
        T.StructField("lender_ids", T.ArrayType(T.StringType())),
    ]
)


def run_batches(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    available_now: bool = True,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query; with ``available_now`` it processes
    everything present at start (in bounded batches) and stops."""
    writer = (
        stream.writeStream.queryName(name)
        .foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------------ loans


def ingest_loan_pages(
    pages: DataFrame, sink: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stream saved loan pages into the loans sink at ``sink``.

    Each batch parses its pages once (persisted for the batch), writes the
    pages and records it cannot use to ``quarantine`` and, for every loan id
    in the batch, its newest record with the record's order key to ``sink``.
    The sink is merge-on-read: :func:`read_loans_sink` keeps the version with
    the greatest order key per id, so pages may arrive in any order.
    """
    spark = pages.sparkSession
    init_log(spark, sink, LOAN_VERSIONS)
    init_log(spark, quarantine, PAGE_REJECTS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(loan_page_rejects(batch).select(*PAGE_REJECTS.names), quarantine, batch_id)
            write_batch(page_record_versions(batch).select(*LOAN_VERSIONS.names), sink, batch_id)
        finally:
            batch.unpersist()

    return run_batches(pages, on_batch, checkpoint, "ingest_loan_pages", available_now)


UPTO = "upto"


def compact_loans_sink(spark: SparkSession, sink: str, compacted: str, upto: int) -> None:
    """Fold the sink's versions of batches ``<= upto`` (and any earlier
    snapshot) into one snapshot at ``<compacted>/upto=<upto>``.

    ``upto`` must be a committed batch, for example the stream's last
    progress batch id, so a batch still being written is never folded.
    Versions keep their order key, so the snapshot resolves against later
    batches by the same rule. The folded batch folders stay where they are;
    readers given ``compacted`` skip them.
    """
    # An empty snapshot before any batch keeps the folder readable from the start.
    spark.createDataFrame([], LOAN_VERSIONS).write.mode("overwrite").parquet(f"{compacted}/{UPTO}=-1")
    versions = _sink_versions(spark, sink, compacted).where(F.col("batch") <= upto).drop("batch")
    resolve_latest(versions, keep_order=True).select(*LOAN_VERSIONS.names).write.mode("overwrite").parquet(
        f"{compacted}/{UPTO}={upto}"
    )


def _sink_versions(spark: SparkSession, sink: str, compacted: str | None) -> DataFrame:
    """Versions with their batch: the newest snapshot (as its ``upto``) and
    the logged batches after it."""
    log = read_log(spark, sink, LOAN_VERSIONS)
    if compacted is None:
        return log
    snaps = spark.read.schema(T.StructType([*LOAN_VERSIONS.fields, T.StructField(UPTO, T.LongType())])).parquet(
        compacted
    )
    newest = snaps.agg(F.max(UPTO)).first()[0]
    if newest is None:
        # Only the empty placeholder: nothing has been compacted yet.
        return log
    snapshot = snaps.where(F.col(UPTO) == newest).withColumnRenamed(UPTO, "batch")
    return snapshot.unionByName(log.where(F.col("batch") > newest))


def read_loans_sink(spark: SparkSession, sink: str, compacted: str | None = None) -> DataFrame:
    """The loans table the stream has built: one row per id, newest record.

    With ``compacted``, the newest snapshot there stands in for the batches
    it folded.
    """
    versions = _sink_versions(spark, sink, compacted).drop("batch")
    return resolve_latest(versions).select(*LOAN_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_log(spark, quarantine, PAGE_REJECTS).drop("batch")


# ------------------------------------------------------------------ links


def ingest_lender_snapshot(
    snapshot: DataFrame, records: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stream snapshot records into the log at ``records``.

    A batch parses its records and logs them as they are. Which of them
    conflict is decided on read, in snapshot order
    (:func:`decide_logged_records`), so files may land in any order and in
    batches of any size.
    """
    spark = snapshot.sparkSession
    init_log(spark, records, LINK_RECORDS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(snapshot_records(batch).select(*LINK_RECORDS.names), records, batch_id)

    return run_batches(snapshot, on_batch, checkpoint, "ingest_lender_snapshot", available_now)


def decide_logged_records(spark: SparkSession, records: str, stored_links: DataFrame) -> DataFrame:
    """The link-load conflict rule over all records logged so far.

    ``stored_links`` are the links from before the stream. Pass the result to
    ``accepted_links`` and ``rejected_records``.
    """
    return decide_link_records(read_log(spark, records, LINK_RECORDS), stored_links)


def append_streamed_links(
    spark: SparkSession, records: str, stored_links: DataFrame, append_path: str, rejects_path: str
) -> DataFrame:
    """Append the links of accepted records to ``append_path`` and log the rejected ones at ``rejects_path``.

    ``stored_links`` are the links from before the stream. What an earlier call
    appended isn't appended again, so this can follow every run of the
    stream, provided that files land in the snapshot's order: an appended link
    stays. Returns all links that the stream has added so far.
    """
    decisions = write_table(decide_logged_records(spark, records, stored_links), new_work_dir(spark, "link-decisions"))
    write_table(rejected_records(decisions), rejects_path)
    spark.createDataFrame([], LOAN_LENDERS).write.mode("append").parquet(append_path)  # readable before the first links
    added = spark.read.schema(LOAN_LENDERS).parquet(append_path)
    fresh = accepted_links(decisions).join(added, ["loan_id", "lender_id"], "left_anti")
    write_table(fresh, new_work_dir(spark, "new-links")).write.mode("append").parquet(append_path)
    return spark.read.schema(LOAN_LENDERS).parquet(append_path)
