"""Lending partners grouped by the profile of their loans."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["x1", "x2", "x3", "x4"]

#: Far more rounds than clustering a few hundred partners takes to settle.
MAX_ROUNDS = 1000


def partner_profiles(loans: DataFrame) -> DataFrame:
    """Per partner: logarithms of the amount requested (``x1``), of the mean loan (``x3``) and of the
    number of countries (``x4``), and the share of loans that expired (``x2``).

    Loans are summed for each partner and country first, so that no partner's loans meet in one task.
    """
    per_country = loans.where("partner_id IS NOT NULL").groupBy("partner_id", "country").agg(
        F.sum("loan_amount").alias("amount"),
        F.count("loan_amount").alias("amounts"),
        F.count_if(F.col("status") == "expired").alias("expired"),
        F.count("status").alias("statuses"),
    )
    amount = F.coalesce(F.sum("amount"), F.lit(0))
    return per_country.groupBy("partner_id").agg(
        F.log1p(amount).alias("x1"),
        F.coalesce(F.try_divide(F.sum("expired"), F.sum("statuses")), F.lit(0.0)).alias("x2"),
        F.log1p(F.coalesce(F.try_divide(amount, F.sum("amounts")), F.lit(0.0))).alias("x3"),
        F.log1p(F.count("country")).alias("x4"),
    )


def standardized(profiles: DataFrame) -> DataFrame:
    """Every feature with mean 0 and standard deviation 1 over all partners; 0 where partners don't differ."""
    stats = profiles.agg(
        *[F.avg(x).alias(f"{x}_mean") for x in FEATURES], *[F.stddev_pop(x).alias(f"{x}_sd") for x in FEATURES]
    ).first()
    return profiles.select(
        "partner_id",
        *[((F.col(x) - stats[f"{x}_mean"]) / stats[f"{x}_sd"] if stats[f"{x}_sd"] else F.lit(0.0)).alias(x) for x in FEATURES],
    )


def partner_segments(profiles: DataFrame, segments: int = 5) -> DataFrame:
    """``partner_id``, its ``segment`` and its standardized features.

    K-means runs until no partner changes its segment. Segment 0 has the partners with the
    largest portfolios. If there are no more different profiles than segments, each is a segment.
    Read ``profiles`` from a stored table: every round goes over it.
    """
    points = standardized(profiles)
    if points.select(*FEATURES).distinct().count() <= segments:
        order = Window.orderBy(F.desc("x1"), *FEATURES[1:])  # one row for each partner
        return points.select("partner_id", (F.dense_rank().over(order) - 1).alias("segment"), *FEATURES)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(points)
    model = KMeans(k=segments, seed=1, tol=0.0, maxIter=MAX_ROUNDS, predictionCol="cluster").fit(vectors)
    centers = model.clusterCenters()
    by_size = sorted(range(len(centers)), key=lambda c: -centers[c][0])
    rank = F.array(*[F.lit(by_size.index(c)) for c in range(len(centers))])
    return model.transform(vectors).select("partner_id", rank[F.col("cluster")].alias("segment"), *FEATURES)
