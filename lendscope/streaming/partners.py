"""The versioned partner history, maintained while partner listings arrive.

Each micro-batch logs its good listings and their partners; the history is
worked out on read, in fetch order, so it is the same whatever the order in
which the listings land. The logs are batch-keyed: a replayed batch rewrites
only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendscope.plans.loads import good_partner_listings, partner_versions
from lendscope.sources import pages as P
from lendscope.streaming.ingest import run_batches
from lendscope.streaming.logs import init_log, read_log, write_batch

LISTINGS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)
PARTNERS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_date", T.TimestampNTZType()),
    ]
)


def maintain_partner_history(
    pages: DataFrame, log_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the partner history under ``log_root`` while ``pages`` stream in."""
    spark = pages.sparkSession
    init_log(spark, f"{log_root}/listings", LISTINGS)
    init_log(spark, f"{log_root}/partners", PARTNERS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        good = good_partner_listings(batch).persist()
        try:
            write_batch(good.select(*LISTINGS.names), f"{log_root}/listings", batch_id)
            write_batch(P.project_partners(good).select(*PARTNERS.names), f"{log_root}/partners", batch_id)
        finally:
            good.unpersist()

    return run_batches(pages, on_batch, checkpoint, "partner_history", available_now)


def read_partner_history(spark: SparkSession, log_root: str) -> DataFrame:
    """The history so far: closed versions and the open ones (``valid_to`` NULL)."""
    return partner_versions(
        read_log(spark, f"{log_root}/listings", LISTINGS), read_log(spark, f"{log_root}/partners", PARTNERS)
    )
