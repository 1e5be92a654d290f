"""Report series maintained while loans and links arrive as streams.

Arrival order is arbitrary: a late loan may carry an old funded day, and a
link may arrive before or after its loan. Each query keeps exact state in
Spark's checkpointed state store (daily aggregates, the stream-stream join
buffers, seen lender-months) and writes per-batch changes to batch-keyed
logs. The series themselves are small (one row per day or month) and are
derived from the logs on read, with the same calendar and window code as the
batch reports, so the final series equals the batch report over the same
rows.

State sizes: the daily state has one row per calendar day; the join keeps
every funded loan's day and every link (no watermark can bound it, since a
link may precede its loan by any time); the dedup keeps one row per
lender-month. The package's session settings select the RocksDB state
store, so that state lives on executor disk rather than the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendscope.functions import json as J
from lendscope.functions.dates import CALENDAR_START, FUNDED, FUNDED_DATE_CUTOFF, funded_on, is_funded
from lendscope.operators.timeseries import calendar, latest, trailing_series
from lendscope.sources import pages as P
from lendscope.streaming.ingest import run_batches
from lendscope.streaming.logs import BATCH, init_log, read_log, write_batch

DAILY = T.StructType(
    [
        T.StructField("funded_on", T.DateType()),
        T.StructField("number_funded", T.LongType()),
        T.StructField("amount_funded", T.LongType()),
    ]
)
MONTH_ADDED = T.StructType(
    [T.StructField("month", T.DateType()), T.StructField("added", T.LongType())]
)
FIRST_LOANS = T.StructType(
    [T.StructField("lender_id", T.StringType()), T.StructField("first_loan_on", T.DateType())]
)


def _funded_days(loans: DataFrame, status: str, cutoff: str) -> DataFrame:
    return (
        loans.where(is_funded(value=status))
        .select("id", funded_on(cutoff=cutoff).alias("funded_on"), "funded_amount")
        .where(F.col("funded_on").isNotNull())
    )


# --------------------------------------------------------- funded per day


def maintain_daily_funded(
    loans: DataFrame,
    log: str,
    checkpoint: str,
    status: str = FUNDED,
    cutoff: str = FUNDED_DATE_CUTOFF,
    available_now: bool = True,
) -> StreamingQuery:
    """Running count and amount of funded loans per funded day.

    A streaming aggregation in update mode: the state holds each day's
    totals, and every batch logs the full new totals of the days it touched,
    however old (a late loan updates its past day).
    """
    init_log(loans.sparkSession, log, DAILY)
    daily = (
        _funded_days(loans, status, cutoff)
        .groupBy("funded_on")
        .agg(
            F.count(F.lit(1)).alias("number_funded"),
            F.sum("funded_amount").cast("bigint").alias("amount_funded"),
        )
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*DAILY.names), log, batch_id)

    return run_batches(daily, on_batch, checkpoint, "daily_funded", available_now, output_mode="update")


def read_daily_funded(spark: SparkSession, log: str) -> DataFrame:
    """Current totals per day: each day's row from its latest batch."""
    rows = read_log(spark, log, DAILY)
    return rows.groupBy("funded_on").agg(
        F.max_by(F.struct("number_funded", "amount_funded"), BATCH).alias("_t")
    ).select("funded_on", "_t.number_funded", "_t.amount_funded")


def funded_trailing_series(
    spark: SparkSession, log: str, start: str = CALENDAR_START, window_days: int = 28
) -> DataFrame:
    """The trailing funded series from the daily log (as ``funded_loans_trailing``)."""
    daily = read_daily_funded(spark, log)
    return trailing_series(daily, "funded_on", ["number_funded", "amount_funded"], window_days, start).orderBy(
        "date"
    )


# ------------------------------------------------------ dated link stream


def dated_link_stream(
    loans: DataFrame, links: DataFrame, status: str = FUNDED, cutoff: str = FUNDED_DATE_CUTOFF
) -> DataFrame:
    """Links joined to funded loans with both sides streaming, in either order.

    A stream-stream inner join on ``loan_id = id``: each side is buffered in
    the state store until (and after) its match arrives, so a link emitted
    before its loan is joined when the loan lands.
    """
    funded = _funded_days(loans, status, cutoff).select("id", "funded_on")
    return links.select("loan_id", "lender_id").join(funded, F.col("loan_id") == F.col("id")).select(
        "loan_id", "lender_id", "funded_on"
    )


# ------------------------------------------------ monthly active lenders


def maintain_monthly_active(
    loans: DataFrame,
    links: DataFrame,
    log: str,
    checkpoint: str,
    status: str = FUNDED,
    cutoff: str = FUNDED_DATE_CUTOFF,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct lenders per month, kept exactly.

    The dated links are reduced to ``(month, lender_id)`` and de-duplicated in
    the state store; every batch logs how many new lender-months each month
    gained. A month's active lenders is the sum of its gains.
    """
    init_log(loans.sparkSession, log, MONTH_ADDED)
    pairs = (
        dated_link_stream(loans, links, status, cutoff)
        .select(F.trunc("funded_on", "month").alias("month"), "lender_id")
        .dropDuplicates(["month", "lender_id"])
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        gains = batch.groupBy("month").agg(F.count(F.lit(1)).alias("added"))
        write_batch(gains, log, batch_id)

    return run_batches(pairs, on_batch, checkpoint, "monthly_active_lenders", available_now)


def monthly_active_series(
    spark: SparkSession, month_log: str, daily_log: str, start: str = CALENDAR_START
) -> DataFrame:
    """Months from ``start`` to the latest funded day (from the daily log),
    with the distinct lenders of each (0 when none)."""
    active = read_log(spark, month_log, MONTH_ADDED).groupBy("month").agg(F.sum("added").alias("n"))
    months = calendar(latest(read_daily_funded(spark, daily_log), "funded_on"), start, "1 month", out_col="month")
    return (
        months.join(active, "month", "left")
        .select("month", F.coalesce("n", F.lit(0)).cast("bigint").alias("active_lenders"))
        .orderBy("month")
    )


# ----------------------------------------------------------- new lenders


def maintain_first_loans(
    loans: DataFrame,
    links: DataFrame,
    log: str,
    checkpoint: str,
    status: str = FUNDED,
    cutoff: str = FUNDED_DATE_CUTOFF,
    available_now: bool = True,
) -> StreamingQuery:
    """Each lender's earliest funded day, revised when earlier loans arrive.

    Every batch logs the earliest day of each of its lenders and reads nothing
    back; the earliest one over all batches is taken when the log is read.
    """
    init_log(loans.sparkSession, log, FIRST_LOANS)
    dated = dated_link_stream(loans, links, status, cutoff)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("lender_id").agg(F.min("funded_on").alias("first_loan_on")), log, batch_id)

    return run_batches(dated, on_batch, checkpoint, "first_loans", available_now)


def new_lenders_series(
    spark: SparkSession, log: str, start: str = CALENDAR_START, window_days: int = 28
) -> DataFrame:
    """The trailing new-lender series from the first-loan log (as ``new_lenders_trailing``)."""
    first = read_log(spark, log, FIRST_LOANS).groupBy("lender_id").agg(F.min("first_loan_on").alias("first_loan_on"))
    daily = first.groupBy("first_loan_on").agg(F.count(F.lit(1)).alias("new_lenders"))
    return trailing_series(daily, "first_loan_on", ["new_lenders"], window_days, start).orderBy("date")


# ------------------------------------------------- event-time daily counts


def daily_funded_event_time(
    pages: DataFrame,
    sink: str,
    checkpoint: str,
    lateness: str = "7 days",
    status: str = FUNDED,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily funded loans and amount by funding time, from a page stream.

    Event time is the record's ``funded_date``. The watermark trails the
    latest funding time seen by ``lateness``: a record whose day closed
    before the watermark is no longer counted, and a day's row is final and
    written once the watermark passes its end. A loan re-fetched in several
    pages is counted once (de-duplicated by id within the watermark).
    """
    # Watermarks need instants. Times without a zone are read as UTC, and days are UTC days,
    # so that the session's time zone changes nothing.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    funding = F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", epoch, F.try_variant_get("rec", "$.funded_date", "timestamp_ntz"))
    )
    records = P.loan_records(P.parse_loan_pages(pages)).select(
        J.field(F.col("rec"), "$.id", "bigint").alias("id"),
        F.try_variant_get("rec", "$.status", "string").alias("status"),
        J.field(F.col("rec"), "$.funded_amount", "int").alias("funded_amount"),
        funding.alias("event_time"),
    )
    funded = (
        records.where(is_funded(value=status) & F.col("id").isNotNull() & F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["id"])
    )
    daily = funded.groupBy(F.window("event_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("funded_loans"), F.sum("funded_amount").cast("bigint").alias("funded_amount")
    )
    out = daily.select(
        F.date_from_unix_date(F.floor(F.unix_seconds("w.start") / 86400).cast("int")).alias("day"), "funded_loans", "funded_amount"
    )
    writer = (
        out.writeStream.queryName("daily_funded_event_time")
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
