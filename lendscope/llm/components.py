"""Connected components of a graph given as a table of links.

Large-star and small-star rounds: every node links its larger neighbours to
its smallest neighbour, then its smaller neighbours to their smallest, until
each component is a star around its smallest node. A node with very many
links is only ever the key of a ``min`` that combines before the shuffle and
of a join that adaptive execution can split; no neighbour list is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.session import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node with a link to another one.

    ``root`` is the smallest node of the component, itself included. Nulls,
    links of a node to itself and repeated links change nothing; any ordered
    type will do as a node. Rounds go on until nothing changes and each round
    is checkpointed to the shared folder.
    """
    checkpoint_root(links.sparkSession)
    stars = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") > F.col("root")))
        .distinct()
        .checkpoint()
    )
    seen = _content(stars)
    while seen[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = _content(stars)
        if now == seen:
            break
        seen = now
    return stars


def _content(stars: DataFrame) -> tuple:
    """The number of links and a sum over their hashes: equal for equal tables."""
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.min("root").alias("low"))
    return (
        both.where(F.col("root") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("root").alias("low"))
    moved = links.join(smallest, "node").where(F.col("root") > F.col("low"))
    return smallest.select("node", F.col("low").alias("root")).unionByName(
        moved.select(F.col("root").alias("node"), F.col("low").alias("root"))
    ).distinct()
