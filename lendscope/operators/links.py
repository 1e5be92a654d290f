"""The link-load conflict rule.

Records of one loan are applied in file order, starting from the loan's
stored pairs: a record whose distinct handles include a pair already present
(stored, or added by an earlier accepted record of the same loan) is
rejected whole, otherwise all its pairs are added. Conflicts never span
loans, so the rule partitions by loan id.

Hits against stored pairs are found with a semi-join of the exploded
handles, so stored links are never gathered per loan. Only each loan's
snapshot records (their handle lists) are folded in order with
``aggregate``; a loan appears in a handful of records, so that per-loan
array stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCEPTED = "accepted"
CONFLICT = "conflict"
NULL_KEY = "null_key"

_OUTCOME = T.ArrayType(
    T.StructType(
        [
            T.StructField("pos", T.LongType()),
            T.StructField("decision", T.StringType()),
            T.StructField("conflicts", T.IntegerType()),
        ]
    )
)


def decide_link_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Decide every snapshot record with a non-empty handle list.

    ``records``: ``(pos, loan_id, lender_ids)``; ``stored``: ``(loan_id, lender_id)``.
    Returns ``(pos, loan_id, lender_ids, decision, conflicts)`` where
    ``lender_ids`` is the distinct list and ``conflicts`` the number of its
    pairs already present (0 for ``null_key``). Records with a NULL, empty or
    absent list are never rejected and are left out.
    """
    recs = records.select(
        "pos", "loan_id", F.array_distinct("lender_ids").alias("lender_ids")
    ).where(F.coalesce(F.size("lender_ids") > 0, F.lit(False)))
    null_key = F.col("loan_id").isNull() | F.exists("lender_ids", lambda x: x.isNull())
    keyed = recs.where(~null_key)
    hits = (
        keyed.select("pos", "loan_id", F.explode("lender_ids").alias("lender_id"))
        .join(stored.select("loan_id", "lender_id"), ["loan_id", "lender_id"], "left_semi")
        .groupBy("pos")
        .agg(F.count(F.lit(1)).cast("int").alias("stored_hits"))
    )
    candidates = keyed.join(hits, "pos", "left").select(
        "pos", "loan_id", "lender_ids", F.coalesce("stored_hits", F.lit(0)).alias("stored_hits")
    )
    init = F.struct(
        F.array().cast("array<string>").alias("seen"),
        F.array().cast(_OUTCOME).alias("out"),
    )

    def step(acc, r):
        added_hits = F.size(F.array_intersect(r["lender_ids"], acc["seen"]))
        ok = (r["stored_hits"] == 0) & (added_hits == 0)
        return F.struct(
            F.when(ok, F.array_union(acc["seen"], r["lender_ids"])).otherwise(acc["seen"]).alias("seen"),
            F.array_append(
                acc["out"],
                F.struct(
                    r["pos"].alias("pos"),
                    F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(CONFLICT)).alias("decision"),
                    (r["stored_hits"] + added_hits).cast("int").alias("conflicts"),
                ),
            ).alias("out"),
        )

    folded = (
        candidates.groupBy("loan_id")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "lender_ids", "stored_hits"))).alias("recs"))
        .select("loan_id", F.explode(F.aggregate("recs", init, step, lambda acc: acc["out"])).alias("o"))
        .select(F.col("o.pos").alias("pos"), "o.decision", "o.conflicts")
    )
    decided = candidates.select("pos", "loan_id", "lender_ids").join(folded, "pos")
    rejected_null = recs.where(null_key).select(
        "pos", "loan_id", "lender_ids", F.lit(NULL_KEY).alias("decision"), F.lit(0).alias("conflicts")
    )
    return decided.unionByName(rejected_null)


def accepted_links(decisions: DataFrame) -> DataFrame:
    """``(loan_id, lender_id)`` pairs added by accepted records."""
    return decisions.where(F.col("decision") == ACCEPTED).select(
        "loan_id", F.explode("lender_ids").alias("lender_id")
    )


def rejected_records(decisions: DataFrame) -> DataFrame:
    """``(pos, loan_id, reason, conflicts)`` of rejected records."""
    return decisions.where(F.col("decision") != ACCEPTED).select(
        "pos", "loan_id", F.col("decision").alias("reason"), "conflicts"
    )
