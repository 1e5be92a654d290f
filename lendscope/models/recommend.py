"""Partners that a lender may like next, learned from which partners lenders used together.

The model is a linear one with a closed solution (Steck, "Embarrassingly
Shallow Autoencoders for Sparse Data", 2019): every partner is predicted from
the other partners of the same lender. It needs only the number of lenders
that each two partners share, so its size depends on the partners, some
hundreds, and not on the lenders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Penalty on the weights, as a share of the mean number of lenders per partner.
PENALTY = 0.5

TOP = 5


def partners_of_lenders(loans: DataFrame, links: DataFrame) -> DataFrame:
    """``lender_id`` and the distinct ``partners`` of its loans; an empty list if no loan has one.

    A list is never longer than the table of partners, however many loans the lender has.
    """
    partner_of = loans.where("partner_id IS NOT NULL").select(F.col("id").alias("loan_id"), "partner_id")
    return (
        links.join(partner_of, "loan_id", "left")
        .groupBy("lender_id")
        .agg(F.array_sort(F.collect_set("partner_id")).alias("partners"))
    )


def partner_weights(lenders: DataFrame, penalty: float = PENALTY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted partner ids, how many lenders each has, and the weight of each (row) for each other (column).

    Lenders with equal sets of partners are counted together before pairs are made.
    """
    pairs = (
        lenders.groupBy("partners")
        .agg(F.count(F.lit(1)).alias("lenders"))
        .select("partners", "lenders", F.explode("partners").alias("a"))
        .select("lenders", "a", F.explode("partners").alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("lenders").alias("lenders"))
        .toPandas()  # at most the square of the number of partners
    )
    ids = np.unique(pairs["a"].to_numpy(dtype=np.int64))
    shared = np.zeros((len(ids), len(ids)))
    shared[np.searchsorted(ids, pairs["a"]), np.searchsorted(ids, pairs["b"])] = pairs["lenders"]
    popularity = shared.diagonal().copy()
    if not len(ids):
        return ids, popularity, shared
    inverse = np.linalg.inv(shared + penalty * popularity.mean() * np.eye(len(ids)))
    weights = -inverse / inverse.diagonal()
    np.fill_diagonal(weights, 0)
    return ids, popularity, weights


def recommend_partners(lenders: DataFrame, partners: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` active partners with the highest score that each lender hasn't used, best first.

    Where nothing is known about a lender, or scores are equal, the partner
    with more lenders comes first. Partners without any lender are never
    suggested. Read ``lenders`` from a stored table: it is used twice.
    """
    ids, popularity, weights = partner_weights(lenders)
    active = {row.id for row in partners.where("status = 'active'").select("id").toLocalIterator()}
    closed = ~np.isin(ids, list(active))
    by_popularity = np.argsort(-popularity, kind="stable")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["partners"].str.len().to_numpy()
            row = np.repeat(np.arange(len(batch)), sizes)
            used = np.zeros((len(batch), len(ids)), dtype=bool)
            if len(row):
                used[row, np.searchsorted(ids, np.concatenate(batch["partners"].to_list()).astype(np.int64))] = True
            scores = np.where(used | closed, -np.inf, used @ weights)[:, by_popularity]
            order = np.argsort(-scores, axis=1, kind="stable")[:, :top]
            best = np.take_along_axis(scores, order, axis=1)
            lender, rank = np.nonzero(best > -np.inf)
            yield pd.DataFrame(
                {
                    "lender_id": batch["lender_id"].to_numpy()[lender],
                    "rank": rank + 1,
                    "partner_id": ids[by_popularity[order[lender, rank]]],
                    "score": best[lender, rank],
                }
            )

    return lenders.mapInPandas(score, "lender_id string, rank int, partner_id long, score double")
