"""Lenders with highly overlapping loan sets, found with MinHash and LSH.

A lender's set is the loans it is linked to. The Jaccard similarity of two
sets is |A ∩ B| / |A ∪ B|. Comparing every pair of lenders is quadratic, so
candidates come from locality-sensitive hashing:

1. Signature: for each of ``bands * rows`` hash functions, the smallest hash
   of the lender's loans. Two sets agree on one function with probability
   equal to their Jaccard similarity. All minimums come from one aggregate
   per lender that combines map-side, so a lender holding a large share of
   all links costs one partial row per partition.
2. Bands: the signature is cut into ``bands`` groups of ``rows`` values; two
   lenders become candidates when they agree on a whole band. A pair with
   similarity J is found with probability 1 - (1 - J^rows)^bands (0.998 at
   J = 0.6 with 25 bands of 3). The lenders sharing a band share the loans
   that gave its minimums, so a band bucket never holds more lenders than
   one loan has.
3. Check: candidates whose set sizes alone rule out the threshold are
   dropped (J <= smaller / larger), and the rest get their exact overlap by
   joining the smaller set's links to the larger set's, so the similarity
   reported is exact and no pair below the threshold is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS = 25
ROWS = 3
MIN_LOANS = 5
MIN_JACCARD = 0.5


def minhash_bands(
    links: DataFrame, bands: int = BANDS, rows: int = ROWS, min_loans: int = MIN_LOANS
) -> DataFrame:
    """``(lender_id, n, band, key)``: each lender with at least ``min_loans``
    distinct loans, its set size and the hash of each band of its signature."""
    edges = links.select("loan_id", "lender_id").where(
        F.col("loan_id").isNotNull() & F.col("lender_id").isNotNull()
    ).distinct()
    sizes = edges.groupBy("lender_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_loans)
    lowest = [F.min(F.xxhash64("loan_id", F.lit(i))).alias(f"h{i}") for i in range(bands * rows)]
    signatures = edges.join(sizes, "lender_id").groupBy("lender_id", "n").agg(*lowest)
    keys = F.array(*[F.xxhash64(*[f"h{band * rows + i}" for i in range(rows)]) for band in range(bands)])
    return signatures.select("lender_id", "n", F.posexplode(keys).alias("band", "key"))


def lender_similarity(
    links: DataFrame,
    min_jaccard: float = MIN_JACCARD,
    bands: int = BANDS,
    rows: int = ROWS,
    min_loans: int = MIN_LOANS,
) -> DataFrame:
    """Pairs ``lender_a < lender_b`` (binary string order) with Jaccard
    similarity of their loan sets at least ``min_jaccard``, as ``est_jaccard``."""
    edges = links.select("loan_id", "lender_id").where(
        F.col("loan_id").isNotNull() & F.col("lender_id").isNotNull()
    ).distinct()
    banded = minhash_bands(edges, bands, rows, min_loans)
    a, b = banded.alias("a"), banded.alias("b")
    candidates = (
        a.join(
            b,
            (F.col("a.band") == F.col("b.band"))
            & (F.col("a.key") == F.col("b.key"))
            & (F.col("a.lender_id") < F.col("b.lender_id")),
        )
        .select(
            F.col("a.lender_id").alias("lender_a"),
            F.col("b.lender_id").alias("lender_b"),
            F.col("a.n").alias("n_a"),
            F.col("b.n").alias("n_b"),
        )
        .distinct()
        .where(F.least("n_a", "n_b") >= F.lit(min_jaccard) * F.greatest("n_a", "n_b"))
    )
    a_smaller = F.col("n_a") <= F.col("n_b")
    oriented = candidates.select(
        "lender_a",
        "lender_b",
        "n_a",
        "n_b",
        F.when(a_smaller, F.col("lender_a")).otherwise(F.col("lender_b")).alias("small"),
        F.when(a_smaller, F.col("lender_b")).otherwise(F.col("lender_a")).alias("large"),
    )
    common = (
        oriented.join(edges.withColumnRenamed("lender_id", "small"), "small")
        .join(edges.withColumnRenamed("lender_id", "large"), ["large", "loan_id"], "left_semi")
        .groupBy("lender_a", "lender_b", "n_a", "n_b")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    jaccard = F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))
    return (
        common.select("lender_a", "lender_b", jaccard.cast("double").alias("est_jaccard"))
        .where(F.col("est_jaccard") >= F.lit(min_jaccard))
    )
