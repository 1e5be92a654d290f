"""Operators binding the lending schema: funded loans and dated links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.dates import FUNDED, FUNDED_DATE_CUTOFF, funded_on, is_funded


def funded_loans(
    loans: DataFrame,
    *extra: str,
    status: str = FUNDED,
    cutoff: str = FUNDED_DATE_CUTOFF,
) -> DataFrame:
    """Funded loans as ``(id, funded_on, *extra)``.

    The status filter is pushed to the Parquet scan; only the columns named
    here are read.
    """
    return loans.where(is_funded(value=status)).select(
        "id", funded_on(cutoff=cutoff).alias("funded_on"), *extra
    )


def dated_links(
    links: DataFrame,
    loans: DataFrame,
    *extra: str,
    status: str = FUNDED,
    cutoff: str = FUNDED_DATE_CUTOFF,
) -> DataFrame:
    """Links of funded loans, each carrying the loan's effective funded day.

    Inner equi-join on ``loan_id = id``: orphan links and loans without links
    drop out. The join shuffles on the loan id, which is never hot (a loan has
    a bounded number of lenders); the skewed lender key is only grouped later,
    with map-side partial aggregation. Adaptive execution turns this into a
    broadcast join when the funded loans turn out small.
    """
    funded = funded_loans(loans, *extra, status=status, cutoff=cutoff)
    return links.select("loan_id", "lender_id").join(
        funded, F.col("loan_id") == F.col("id")
    ).select("loan_id", "lender_id", "funded_on", *extra)
