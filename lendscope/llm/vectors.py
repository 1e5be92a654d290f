"""Near-duplicate embeddings: links between vectors whose cosine reaches a threshold.

1. Equal vectors become one node. Each node gets a binary code: the signs of
   its coordinates after random rotations, with a correction factor that turns
   the code's product with any vector into an unbiased estimate of the cosine.
2. Nodes that agree in some of the code's bits meet in a cell of one of several
   tables. Those whose codes differ little enough to allow a link are tied
   together; tied nodes form a cluster, and all links are inside clusters.
   Only codes travel here, 32 bytes a node and table.
3. In a cluster, vectors that are all within half the threshold's angle of the
   cluster's middle are linked with each other, so a crowd of near copies needs
   no comparisons. The other members are compared with the whole cluster: the
   estimate and its confidence bound rule pairs out, and the remaining cosines
   are computed in double precision.

Large cells and clusters are dealt over tasks in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.components import connected_components
from lendscope.session import new_work_dir
from lendscope.sinks.tables import write_table

BITS = 256
#: Nodes of a cell, and of each side of a block of comparisons.
CELL = 1024
#: The chance to miss a pair at the threshold in all tables.
MISSED = 1e-4
#: Standard deviations that codes and estimates may be off.
CODE_SPREAD, ESTIMATE_SPREAD = 4.0, 5.0


@lru_cache(maxsize=4)
def rotations(size: int) -> np.ndarray:
    """``BITS`` directions for vectors of a length: the axes of random rotations."""
    random = np.random.default_rng(size)
    blocks = [
        np.linalg.qr(random.standard_normal((size, min(size, BITS))))[0].T for _ in range(-(-BITS // size))
    ]
    return np.concatenate(blocks)[:BITS]


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of unit vectors, as four 64-bit words each, and their correction factors."""
    turned = units @ rotations(units.shape[1]).T
    codes = np.packbits(turned >= 0, axis=1).view(np.uint64)
    return codes, np.abs(turned).sum(axis=1)


def estimates(codes: np.ndarray, factors: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of coded vectors (rows) with unit vectors (columns), and their standard deviation by row."""
    size = units.shape[1]
    signs = np.unpackbits(codes.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
    decoded = signs @ rotations(size).astype(np.float32)
    off = np.maximum((decoded**2).sum(axis=1) - factors**2, 0) / max(size - 1, 1)
    return (decoded / factors[:, None].astype(np.float32)) @ units.T.astype(np.float32), np.sqrt(off) / factors


def table_shape(nodes: int, cosine: float) -> tuple[int, int]:
    """Bits of a cell's key and number of tables, for cells of about ``CELL`` nodes."""
    bits = max(0, math.ceil(math.log2(max(nodes, 1) / CELL)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-together)) if bits else 1


# --- work inside tasks -----------------------------------------------------


def _nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(vec_id, node, unit, code, factor)``; all but the id are null for vectors without a direction."""
    for batch in batches:
        for first in range(0, batch.num_rows, 2048):
            part = batch.slice(first, 2048)
            values = part.column("embedding")
            sizes = pc.fill_null(pc.list_value_length(values), 0).to_numpy(zero_copy_only=False)
            names: list[bytes | None] = [None] * len(sizes)
            rows: list[tuple | None] = [None] * len(sizes)
            for size in np.unique(sizes[sizes > 0]).tolist():
                at = np.flatnonzero(sizes == size)
                found = values.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                good = np.isfinite(found).all(axis=1) & (found != 0).any(axis=1)
                at, found = at[good], found[good]
                found = found / np.abs(found).max(axis=1, keepdims=True) + 0.0  # no overflow, no negative zero
                units = found / np.linalg.norm(found, axis=1, keepdims=True)
                codes, factors = encode(units)
                for row, unit, code, factor in zip(at.tolist(), units, codes, factors.tolist(), strict=True):
                    names[row] = xxhash.xxh3_128_digest(unit.tobytes())
                    rows[row] = (unit, code.tobytes(), factor)
            unit, code, factor = (
                pa.array([None if r is None else r[k] for r in rows], kind)
                for k, kind in enumerate((pa.list_(pa.float64()), pa.binary(), pa.float64()))
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(names, pa.binary()), unit, code, factor],
                names=["vec_id", "node", "unit", "code", "factor"],
            )


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITS // 64)


def _keys(bits: int, tables: int):
    """One row for each node and table: ``(region, node, code)``."""
    random = np.random.default_rng(bits)
    order = np.concatenate([random.permutation(BITS) for _ in range(-(-tables * bits // BITS) or 1)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, BITS // 8)
            signs = np.unpackbits(codes, axis=1)
            sizes = batch.column("size").to_numpy().astype(np.int64)
            for table in range(tables):
                chosen = signs[:, order[table * bits : (table + 1) * bits]].astype(np.int64)
                region = (sizes * 1024 + table << 32) + chosen @ (1 << np.arange(bits))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(region), batch.column("node"), batch.column("code")], names=["region", "node", "code"]
                )

    return run


def _cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell at a time, from rows sorted by ``cell``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        cell = rest.column("cell").to_numpy()
        ends = np.flatnonzero(cell[1:] != cell[:-1]) + 1
        for start, end in zip([0, *ends[:-1]], ends, strict=False):
            yield rest.slice(start, end - start)
        rest = rest.slice(ends[-1] if len(ends) else 0)
    if rest is not None and rest.num_rows:
        yield rest


def forest(near: np.ndarray, rows: np.ndarray, own: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs that join different groups: row ``k`` of ``near`` marks what is close to ``rows[k]``.

    ``own`` numbers the groups and is kept up to date, so there are fewer pairs than members.
    """
    for row in np.flatnonzero(near.any(axis=1)).tolist():
        close = np.flatnonzero(near[row])
        close = close[own[close] != own[rows[row]]]
        if len(close):
            groups, first = np.unique(own[close], return_index=True)
            yield from ((int(rows[row]), int(close[k])) for k in first)
            own[np.isin(own, groups)] = own[rows[row]]


def _ties(limit: int):
    """Pairs ``(a, b)`` that tie the nodes of each cell together, where few enough bits differ."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _cells(batches):
            codes = _codes(table.column("code"))
            own = table.column("group").combine_chunks().dictionary_encode().indices.to_numpy().copy()
            asks = np.flatnonzero(table.column("asks").to_numpy())
            found = []
            for k in range(0, len(asks), 32):
                rows = asks[k : k + 32]
                differ = np.bitwise_count(codes[rows, None] ^ codes[None]).sum(axis=2, dtype=np.int16)
                near = differ <= limit
                near[np.arange(len(rows)), rows] = False
                found += forest(near, rows, own)
            node = table.column("node").combine_chunks()
            left, right = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([node.take(pa.array(left)), node.take(pa.array(right))], names=["a", "b"])

    return run


def _compare(cosine: float):
    """Links of those who ask in each cell: ``(a, b, links)``, pairs that connect, and counts where ``b`` is null."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _cells(batches):
            node = table.column("node").combine_chunks()
            name = node.dictionary_encode().indices.to_numpy()
            units = table.column("unit").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
            codes, factors = _codes(table.column("code")), table.column("factor").to_numpy()
            weight, core = table.column("weight").to_numpy(), table.column("core").to_numpy()
            asking = table.column("asks").to_numpy()
            asks, others = np.flatnonzero(asking), np.flatnonzero(~asking)
            own, links, found = name.copy(), np.zeros(len(node), np.int64), []
            for k in range(0, len(asks), 256):
                rows = asks[k : k + 256]
                guess, spread = estimates(codes[others], factors[others], units[rows])
                y, x = np.nonzero(guess + ESTIMATE_SPREAD * spread[:, None] >= cosine)
                sure = np.zeros((len(rows), len(node)), bool)
                for part in range(0, len(x), 65536):
                    a, b = x[part : part + 65536], others[y[part : part + 65536]]
                    linked = np.einsum("ij,ij->i", units[rows[a]], units[b]) >= cosine
                    linked &= name[rows[a]] != name[b]
                    sure[a[linked], b[linked]] = True
                links[rows] += sure @ weight
                # Those at the heart of a cluster don't ask, so they are told.
                links += np.where(core, weight[rows] @ sure, 0)
                found += forest(sure, rows, own)
            told = np.flatnonzero(links)
            left, right = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [
                    node.take(pa.array(np.concatenate([left, told]))),
                    pa.concat_arrays([node.take(pa.array(right)), pa.nulls(len(told), node.type)]),
                    pa.array(np.concatenate([np.zeros_like(left), links[told]])),
                ],
                names=["a", "b", "links"],
            )

    return run


# --- spreading the work ----------------------------------------------------


def _dealt(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """``members`` in cells where each one who ``asks`` meets all others of its ``region``.

    ``sizes`` has ``(region, n, asking)``. Both sides are cut into blocks of
    ``CELL`` nodes and each pair of blocks is a cell.
    """
    rows = members.join(sizes, "region")
    across, down = F.ceil(F.col("n") / CELL), F.ceil(F.col("asking") / CELL)

    def side(rows: DataFrame, asks: bool) -> DataFrame:
        count, other = (down, across) if asks else (across, down)
        block = F.pmod(F.xxhash64("node", "region"), count)
        rows = rows.withColumns({"_own": block, "_other": F.explode(F.sequence(F.lit(0), other - 1))})
        place = ("region", "_own", "_other") if asks else ("region", "_other", "_own")
        return rows.withColumns({"cell": F.xxhash64(*place), "asks": F.lit(asks)})

    both = side(rows, False).unionByName(side(rows.where("asks"), True))
    return both.repartition("cell").sortWithinPartitions("cell")


def _clusters(nodes: DataFrame, cosine: float) -> DataFrame:
    """``(node, root)`` of nodes whose codes allow a link with another one, without the roots themselves."""
    count = nodes.count()
    turn = math.acos(cosine) / math.pi
    limit = int(BITS * turn + CODE_SPREAD * math.sqrt(BITS * turn * (1 - turn)))
    tables = nodes.select("node", "code", F.size("unit").alias("size")).mapInArrow(
        _keys(*table_shape(count, cosine)), "region long, node binary, code binary"
    )
    tables = write_table(tables, new_work_dir(nodes.sparkSession, "code-tables"))
    crowds = tables.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A crowded region is first cut into blocks, differently in each table.
    block = F.pmod(F.xxhash64("node", "region"), F.ceil(F.col("n") / (2 * CELL)))
    cells = (
        tables.join(crowds, "region")
        .select(F.xxhash64("region", block).alias("cell"), "node", F.col("node").alias("group"), F.lit(True).alias("asks"), "code")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    ties = cells.mapInArrow(_ties(limit), "a binary, b binary").distinct().checkpoint()
    groups = connected_components(ties, "a", "b")
    # Then all but its largest group meet the whole region.
    crowded = (
        tables.join(crowds.where(F.col("n") > 2 * CELL), "region")
        .join(groups, "node", "left")
        .select("region", "node", "code", F.coalesce("root", "node").alias("group"))
    )
    largest = (
        crowded.groupBy("region", "group")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("region")
        .agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("top"))
        .select("region", "n", (F.col("n") - F.col("top.n")).alias("asking"), F.col("top.group").alias("top"))
        .where("asking > 0")
    )
    asking = crowded.join(largest.select("region", "top"), "region").withColumn("asks", F.col("group") != F.col("top"))
    more = (
        _dealt(asking.drop("top"), largest.drop("top"))
        .select("cell", "node", "group", "asks", "code")
        .mapInArrow(_ties(limit), "a binary, b binary")
        .distinct()
        .checkpoint()
    )
    if more.isEmpty():
        return groups
    return connected_components(groups.toDF("a", "b").unionByName(more), "a", "b")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, a row per row of ``vectors`` ``(vec_id, embedding)``.

    ``n_links`` counts the other rows whose vector has a cosine of ``cosine`` or
    more with this one; ``component_id`` is the smallest id reachable by links,
    and ``kept`` marks the rows that carry it. Null and zero vectors, and those
    with a null or non-finite component, link with nothing, nor do vectors of
    different length. Rows that repeat an id count one by one. Null ids are the
    smallest of a group only if it has no other. Further columns are ignored;
    an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = write_table(
        vectors.select("vec_id", "embedding").mapInArrow(
            _nodes, "vec_id long, node binary, unit array<double>, code binary, factor double"
        ),
        new_work_dir(spark, "vector-codes"),
    )
    nodes = write_table(
        rows.where("node is not null").groupBy("node").agg(
            F.count(F.lit(1)).alias("weight"),
            *(F.any_value(c).alias(c) for c in ("unit", "code", "factor")),
        ),
        new_work_dir(spark, "vectors"),
    )
    tied = _clusters(nodes, cosine)
    roots = tied.select(F.col("root").alias("node"), "root").distinct()
    members = tied.unionByName(roots).withColumnRenamed("root", "region").join(nodes, "node")
    middle = members.groupBy("region").agg(Summarizer.mean(array_to_vector("unit")).alias("middle"))
    product = F.aggregate(F.zip_with("unit", "middle", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(F.aggregate("middle", F.lit(0.0), lambda s, x: s + x * x))
    near = math.cos(math.acos(cosine) / 2 - 1e-7)
    members = write_table(
        members.join(middle.select("region", vector_to_array("middle").alias("middle")), "region")
        .withColumn("core", (length > 0) & (product >= near * length))
        .withColumn("asks", ~F.col("core"))
        .drop("middle"),
        new_work_dir(spark, "vector-clusters"),
    )
    sizes = members.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("asks").alias("asking"),
        F.sum(F.when(F.col("core"), F.col("weight"))).alias("core_weight"),
        F.min(F.when(F.col("core"), F.col("node"))).alias("heart"),
    )
    compared = write_table(
        _dealt(members, sizes.where("asking > 0").select("region", "n", "asking"))
        .select("cell", "node", "asks", "unit", "code", "factor", "weight", "core")
        .mapInArrow(_compare(cosine), "a binary, b binary, links long"),
        new_work_dir(spark, "vector-links"),
    )
    hearts = members.where("core").join(sizes.select("region", "core_weight", "heart"), "region")
    pairs = compared.where("b is not null").select("a", "b").unionByName(hearts.select(F.col("node").alias("a"), F.col("heart").alias("b")))
    links = (
        compared.where("b is null").select(F.col("a").alias("node"), "links")
        .unionByName(hearts.select("node", (F.col("core_weight") - F.col("weight")).alias("links")))
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    found = (
        nodes.select("node", "weight")
        .join(links, "node", "left")
        .join(connected_components(pairs, "a", "b"), "node", "left")
        .select("node", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root"))
    )
    placed = rows.select("vec_id", "node").join(found, "node", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "root")
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("smallest"))
    return placed.join(smallest, "root", "left").select(
        "vec_id",
        "n_links",
        F.when(F.col("root").isNull(), F.col("vec_id")).otherwise(F.col("smallest")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
