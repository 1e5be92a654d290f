"""Lender communities: connected components of the lender-loan graph.

Nodes are lender handles and loan ids; every link is an edge. A component is
named by the smallest loan id in it.

The labels live on loans. Each round, every lender takes the smallest label
among its loans, every loan the smallest label among its lenders, and then
each loan's label jumps to its label's label (pointer jumping; a label is a
loan id, so it has a label of its own). A smaller label that reaches any loan
is also handed to the loan that named the old one, so whole groups merge at
once and long chains settle in a logarithmic number of rounds, whatever the
order of ids. Rounds repeat until no label changes.

Before the rounds the graph is contracted once. Each lender is merged with all
others whose smallest loan is the same, and each loan with the smallest loan
that one of its lenders has. So only the first steps handle every link; the
rounds go over what is left, as pairs of numbers.

Skew: a lender holding a large share of all links appears only as a group
key of ``min`` aggregates, which combine map-side, and as the key of a join
whose other side has one row per lender; adaptive execution splits the
skewed join partition. Each round's labels are checkpointed to the shared
checkpoint folder, cutting the lineage that would otherwise grow per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lender_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``(lender_id, label)``: smallest label among each lender's loans."""
    return (
        links.join(labels, "loan_id")
        .groupBy("lender_id")
        .agg(F.min("label").alias("label"))
    )


def _round(links: DataFrame, labels: DataFrame) -> DataFrame:
    by_lender = _lender_labels(links, labels)
    via_lenders = (
        links.join(by_lender, "lender_id")
        .groupBy("loan_id")
        .agg(F.min("label").alias("label"))
    )
    # The loan that named a group learns of the smallest label that any member got.
    handed = (
        via_lenders.join(labels.withColumnRenamed("label", "old"), "loan_id")
        .groupBy(F.col("old").alias("loan_id"))
        .agg(F.min("label").alias("label"))
    )
    via_lenders = via_lenders.unionByName(handed).groupBy("loan_id").agg(F.min("label").alias("label"))
    # Every loan has a lender, so ``via_lenders`` covers all loans and its
    # label is never above the loan's own.
    jumped = via_lenders.alias("a").join(
        via_lenders.alias("b"), F.col("a.label") == F.col("b.loan_id"), "left"
    )
    return jumped.select(
        F.col("a.loan_id").alias("loan_id"),
        F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
    )


def loan_components(links: DataFrame) -> DataFrame:
    """``(loan_id, label)``: each loan's component, the smallest loan id in it."""
    edges = links.select("loan_id", "lender_id").distinct()
    labels = edges.select("loan_id").distinct().select("loan_id", F.col("loan_id").alias("label"))
    labels = labels.checkpoint()
    while True:
        nxt = _round(edges, labels).checkpoint()
        changed = (
            nxt.join(labels.withColumnRenamed("label", "_old"), "loan_id")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = nxt
        if changed == 0:
            return labels


def lender_components(links: DataFrame) -> DataFrame:
    """One row per lender: its component and the component's distinct
    lenders and loans."""
    edges = links.select("loan_id", "lender_id")
    lenders = edges.groupBy("lender_id").agg(F.min("loan_id").alias("hub")).checkpoint()
    hubs = edges.join(lenders, "lender_id").select("loan_id", "hub").distinct()
    loans = hubs.groupBy("loan_id").agg(F.min("hub").alias("first")).checkpoint()
    rest = hubs.join(loans, "loan_id").select(F.col("first").alias("loan_id"), F.col("hub").alias("lender_id"))
    found = loan_components(rest).select(F.col("loan_id").alias("first"), F.col("label").alias("component"))
    loans = loans.join(found, "first").select("loan_id", "component")
    lenders = lenders.join(loans, F.col("hub") == F.col("loan_id")).select("lender_id", "component")
    lender_counts = lenders.groupBy("component").agg(F.count(F.lit(1)).alias("component_lenders"))
    loan_counts = loans.groupBy("component").agg(F.count(F.lit(1)).alias("component_loans"))
    return (
        lenders.join(lender_counts, "component")
        .join(loan_counts, "component")
        .select("lender_id", "component", "component_lenders", "component_loans")
        .orderBy("lender_id")
    )
