"""Sharding by a Hilbert curve through several columns.

Every column is quantised into 16 levels of about equally many rows. Rows are
ordered by where their cell lies on a Hilbert curve through all levels, and
the order is cut into shards of equal size. A shard then covers a small range
of every column, so filters on any of them skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.numbering import number_rows

#: Bits for each column: 4 columns of 16 levels make 65,536 cells at most.
BITS = 4
COLUMNS = 4


def sortable(text: str | Column) -> Column:
    """A number that orders strings by their first six bytes."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(text, "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double")


def hilbert_index(levels: str | Column, bits: int = BITS, columns: int = COLUMNS) -> Column:
    """The place on the Hilbert curve of a cell, given as an array of ``columns`` levels of ``bits`` bits."""
    masks = [1 << b for b in range(bits - 1, 0, -1)]
    steps = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(k).alias("at")) for m in masks for k in range(columns)])

    def turn(cell: Column, step: Column) -> Column:
        low = step["mask"] - 1
        set_ = F.get(cell, step["at"]).bitwiseAND(step["mask"]) != 0
        swap = F.get(cell, F.lit(0)).bitwiseXOR(F.get(cell, step["at"])).bitwiseAND(low)
        return F.transform(
            cell,
            lambda v, k: F.when(set_, F.when(k == 0, v.bitwiseXOR(low)).otherwise(v))
            .when((k == 0) | (k == step["at"]), v.bitwiseXOR(swap))
            .otherwise(v),
        )

    def xor(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, b: a.bitwiseXOR(b))

    cell = levels if isinstance(levels, Column) else F.col(levels)
    gray = F.aggregate(
        F.aggregate(steps, cell, turn),
        F.array().cast("array<int>"),
        lambda a, v: F.concat(a, F.array(v.bitwiseXOR(F.coalesce(F.get(a, F.size(a) - 1), F.lit(0))))),
    )

    def finish(cell: Column) -> Column:
        last = F.get(cell, F.lit(columns - 1))
        flip = xor(F.array(*[F.when(last.bitwiseAND(F.lit(m)) != 0, F.lit(m - 1)).otherwise(F.lit(0)) for m in masks]))
        place = F.lit(0)
        for b in range(bits - 1, -1, -1):
            for k in range(columns):
                bit = F.shiftright(F.get(cell, F.lit(k)).bitwiseXOR(flip), b).bitwiseAND(F.lit(1))
                place = place * 2 + bit
        return place

    return F.transform(F.array(gray), finish)[0]


def shard_rows(rows: DataFrame, by: Sequence[Column], spread: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: shard sizes differ by one row at most, and slots have no gaps.

    ``by`` are up to four numeric columns; null counts as the lowest level.
    ``spread`` names columns that tell rows apart; they settle the order inside
    a cell. Rows equal in all of them may trade places.
    """
    named = {f"_by{k}": c.cast("double") for k, c in enumerate([*by, *[F.lit(0)] * (COLUMNS - len(by))])}
    ranks = [k / 2**BITS for k in range(1, 2**BITS)]
    measured = rows.select(*[c.alias(k) for k, c in named.items()]).agg(
        F.count(F.lit(1)).alias("total"), *[F.percentile_approx(k, ranks, 1000).alias(k) for k in named]
    ).first()  # 15 numbers for each column
    total = measured["total"]

    def level(column: Column, cuts: list[float] | None) -> Column:
        found = sum(((column > F.lit(c)).cast("int") for c in sorted(set(cuts or []))), F.lit(0))
        return F.coalesce(found, F.lit(0))

    levels = [level(c, measured[k]) for k, c in named.items()]
    cell = sum((v * 2 ** (BITS * k) for k, v in enumerate(levels)), F.lit(0))
    placed = number_rows(rows.withColumn("_cell", cell), "_cell", spread, total, "_nth")
    coordinates = F.array(*[F.shiftright("_cell", BITS * k).bitwiseAND(F.lit(2**BITS - 1)) for k in range(COLUMNS)])
    before = Window.orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        rows.select(cell.alias("_cell")).groupBy("_cell").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_place", hilbert_index(coordinates))
        .select("_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    at = F.col("_before") + F.col("_nth")
    return (
        placed.join(F.broadcast(cells), "_cell")  # 65,536 rows at most
        .withColumn("_at", at)
        .withColumn("shard", F.expr(f"cast(_at * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"_at - (shard * {total}L + {shards - 1}) div {shards}"))
        .drop("_cell", "_nth", "_before", "_at")
    )
