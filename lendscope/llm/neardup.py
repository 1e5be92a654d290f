"""Near-duplicate documents by an LSH forest of MinHash signatures.

Each text becomes its set of distinct word shingles; two texts are linked
when the Jaccard similarity of their full sets reaches the threshold, and a
group is a connected component of links.

1. Equal sets collapse into one node, so exact copies cost one row whatever
   their number.
2. A node has 16 signatures of 8 labels, one per tree. Nodes that share the
   first four labels of a tree form a region; regions with many nodes go on
   to all eight labels, so depth follows density. In each region a node is
   compared with its most similar neighbours by signature.
3. Candidates are confirmed on their full shingle sets.
4. Nodes of one region that are still in different groups are all compared,
   so no link is lost to closer neighbours or to the blocks of a crowd.

At a similarity of 0.8 a pair shares a region of some tree with probability
1 - (1 - 0.8**4)**16 = 0.9998, and more above it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.components import connected_components
from lendscope.llm.hashing import mix, shingle_sets
from lendscope.llm.sharing import frees_memory, join_by_key
from lendscope.session import new_work_dir
from lendscope.sinks.tables import write_table

TREES = 16
LABELS = 8
#: Regions with more nodes than this go one level deeper.
REGION_NODES = 2048
#: Neighbours by signature that a node of a larger region is compared with, in each tree.
NEIGHBOURS = 4
#: Nodes of a region this small are all compared with each other.
SMALL_REGION = 5
#: Regions that hold several groups are compared in cells of this many nodes a side.
CELL_NODES = 512
#: How far a signature's estimate may fall below the threshold: over four standard deviations at 0.8.
SLACK = 0.16

_N = TREES * LABELS
_FACTORS = (mix(np.arange(1, _N + 1).astype(np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = mix(np.arange(_N + 1, 2 * _N + 1).astype(np.uint64)).astype(np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash labels of one shingle set, 16 bits each."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(_N, 2**32 - 1, np.uint32)
    for i in range(0, len(values), 512):
        hashed = values[None, i : i + 512] * _FACTORS[:, None]
        hashed += _SHIFTS[:, None]
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    return ((lowest * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def _set_id(shingles: np.ndarray) -> bytes | None:
    """128 bits that name a shingle set; null for the empty set."""
    if not len(shingles):
        return None
    return np.array([shingles.sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()]).tobytes()


def _fingerprint(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, labels = [], [], []
            for shingles in shingle_sets(batch.column("text").to_pylist(), width):
                sizes.append(len(shingles))
                names.append(_set_id(shingles))
                # Four labels to a long: a tree's first long names its region, the second one goes deeper.
                labels.append(signature(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(sizes, pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.array(labels, pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "labels"],
            )

    return run


def _shingles(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                found = list(shingle_sets(batch.column("text").slice(row, 256).to_pylist(), width))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([_set_id(s) for s in found], pa.binary()),
                        pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
                    ],
                    names=["set_id", "shingles"],
                )

    return run


def _whole_regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by region, cut anew so that no region is split."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        region = table.column("region").to_numpy()
        last = int(np.searchsorted(region, region[-1])) if len(region) else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield rest


def close_pairs(region: np.ndarray, labels: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of pairs with ``least`` or more equal labels, from rows sorted by region.

    All pairs of a small region, and each row's nearest neighbours of a larger one.
    """
    edges = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1], [True]]))
    size = np.repeat(np.diff(edges), np.diff(edges))
    lefts, rights = [], []
    for step in range(1, SMALL_REGION):
        left = np.flatnonzero((region[step:] == region[:-step]) & (size[step:] <= SMALL_REGION))
        left = left[(labels[left] == labels[left + step]).sum(axis=1) >= least]
        lefts.append(left)
        rights.append(left + step)
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end - start <= SMALL_REGION:
            continue
        members = labels[start:end]
        for i in range(0, len(members), 32):
            alike = (members[i : i + 32, None] == members[None]).sum(axis=2, dtype=np.int16)
            rows = np.arange(len(alike))
            alike[rows, rows + i] = -1
            best = np.argpartition(-alike, NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS]
            row, column = np.nonzero(np.take_along_axis(alike, best, axis=1) >= least)
            lefts.append(start + i + row)
            rights.append(start + best[row, column])
    return np.concatenate(lefts), np.concatenate(rights)


def _candidates(least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_regions(batches):
            names = table.column("set_id").combine_chunks()
            labels = table.column("labels").combine_chunks().flatten().to_numpy().view(np.uint16).reshape(-1, _N)
            left, right = close_pairs(table.column("region").to_numpy(), labels, least)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(left)), names.take(pa.array(right))], names=["a", "b"])

    return run


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose region has two nodes or more, with their number ``n``."""
    return rows.join(rows.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "region")


def _neighbourhoods(nodes: DataFrame) -> DataFrame:
    """``(set_id, tree, region, deeper, n)`` for each tree where a node shares its region."""

    def label(k: int) -> Column:
        return F.element_at("labels", F.col("tree") * 2 + k)

    trees = nodes.select("set_id", "labels", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    return _shared(trees.select("set_id", "tree", F.xxhash64("tree", label(1)).alias("region"), label(2).alias("deeper")))


def _regions(shallow: DataFrame) -> DataFrame:
    """``(set_id, region)`` for every region with two nodes or more, none above the limit."""
    crowded = shallow.where(F.col("n") > REGION_NODES)
    deep = _shared(crowded.select("set_id", F.xxhash64("region", "deeper").alias("region")))
    # All labels alike: blocks that differ from tree to tree, joined by a text that is in all of them.
    blocks = F.ceil(F.col("n") / REGION_NODES)
    block = F.pmod(F.xxhash64("set_id", "region"), blocks)
    shared = deep.where(F.col("n") > REGION_NODES).groupBy("region").agg(F.min("set_id").alias("shared"))
    deep = deep.join(shared, "region", "left").select(
        "set_id",
        "region",
        F.explode(
            F.when(F.col("set_id") == F.col("shared"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(block))
        ).alias("block"),
    )
    return shallow.where(F.col("n") <= REGION_NODES).select("set_id", "region").unionByName(
        deep.select("set_id", F.xxhash64("region", "block").alias("region"))
    )


def _links_between_groups(least: float, percent: int):
    """Links that join different groups of a cell, from rows sorted by cell."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_regions(batches):
            names = table.column("set_id").combine_chunks()
            group = table.column("group").combine_chunks().dictionary_encode().indices.to_numpy().copy()
            labels = table.column("labels").combine_chunks().flatten().to_numpy()
            regions, labels = labels.reshape(-1, 2 * TREES)[:, ::2], labels.view(np.uint16).reshape(-1, _N)
            sets = table.column("shingles").combine_chunks()
            size = sets.value_lengths().to_numpy()
            ends = np.cumsum(size)
            values = sets.flatten().to_numpy().view(np.uint64)
            tree, asks = table.column("tree").to_numpy(), table.column("asks").to_numpy()
            cell = table.column("region").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
            found = []
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                own = group[start:end]
                others = np.flatnonzero(~asks[start:end])
                for x in np.flatnonzero(asks[start:end]):
                    at = others[own[others] != own[x]]
                    alike = (labels[start + at] == labels[start + x]).sum(axis=1)
                    # A pair is looked at in the first tree where it shares a region.
                    before = slice(0, tree[start])
                    known = (regions[start + at, before] == regions[start + x, before]).any(axis=1)
                    order = np.argsort(-alike, kind="stable")
                    at = at[order[((alike >= least) & ~known)[order]]]
                    mine = values[ends[start + x] - size[start + x] : ends[start + x]]
                    while len(at):
                        now, at = at[:16], at[16:]
                        theirs = np.concatenate([values[ends[k] - size[k] : ends[k]] for k in start + now])
                        place = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
                        sizes = size[start + now]
                        shared = np.add.reduceat((mine[place] == theirs).astype(np.int64), np.cumsum(sizes) - sizes)
                        for y in now[100 * shared >= percent * (sizes + len(mine) - shared)]:
                            if own[y] != own[x]:
                                found.append((start + x, start + y))
                                own[own == own[y]] = own[x]
                        at = at[own[at] != own[x]]
            left, right = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([names.take(pa.array(left)), names.take(pa.array(right))], names=["a", "b"])

    return run


def _missing_links(shallow: DataFrame, nodes: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join what ``groups`` keeps apart, among all nodes that share a region."""
    members = shallow.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", F.coalesce("root", "set_id").alias("group"), "tree", "region"
    )
    # All but the largest group of a region ask; every pair of two groups has one who does.
    mixed = (
        members.groupBy("region", "group").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("region")
        .agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("group", F.struct("n", "group")).alias("largest"))
        .where("n > most")
    )
    rows = members.join(mixed, "region")
    across, down = F.ceil(F.col("n") / CELL_NODES), F.ceil((F.col("n") - F.col("most")) / CELL_NODES)

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        count, other = (down, across) if asks else (across, down)
        own = F.pmod(F.xxhash64("set_id", "region"), count)
        rows = rows.select("set_id", "group", "tree", "region", own.alias("own"), F.explode(F.sequence(F.lit(0), other - 1)).alias("other"))
        cell = ("region", "own", "other") if asks else ("region", "other", "own")
        return rows.select("set_id", "group", "tree", F.xxhash64(*cell).alias("region"), F.lit(asks).alias("asks"))

    cells = dealt(rows, False).unionByName(dealt(rows.where("group != largest"), True)).checkpoint()
    return (
        cells.join(sets.join(nodes, "set_id"), "set_id")
        .repartition("region")
        .sortWithinPartitions("region")
        .select("region", "set_id", "group", "tree", "asks", "labels", "shingles")
        .mapInArrow(frees_memory(_links_between_groups(_N * (percent / 100 - SLACK), percent)), "a binary, b binary")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, group, component_id, kept)``, a row per row of ``docs``.

    Documents are linked when the sets of their ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more. ``component_id`` is the smallest
    ``doc_id`` of the group and ``kept`` marks the rows that carry it.
    ``text_hash`` (of the text) tells rows apart that share a ``doc_id``, and
    ``group`` tells groups apart that share a ``component_id``.

    Null texts and texts without words have no shingles and form no group.
    Null ids are never the smallest one unless the group has no other. Only
    the columns ``doc_id`` and ``text`` are read. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    prints = write_table(
        texts.mapInArrow(
            frees_memory(_fingerprint(width)),
            "doc_id long, text_hash long, n_shingles long, set_id binary, labels array<long>",
        ),
        new_work_dir(spark, "fingerprints"),
    )
    nodes = prints.where("n_shingles > 0").groupBy("set_id").agg(F.any_value("labels").alias("labels"))
    nodes = write_table(nodes, new_work_dir(spark, "shingle-sets"))
    shallow = write_table(_neighbourhoods(nodes), new_work_dir(spark, "neighbourhoods"))
    # Texts are read again once, for the sets of all nodes that may have a link.
    sets = _sets(shallow.select("set_id").distinct(), prints, texts, width)
    pairs = (
        _regions(shallow)
        .join(nodes, "set_id")
        .repartition("region")
        .sortWithinPartitions("region")
        .select("region", "set_id", "labels")
        .mapInArrow(frees_memory(_candidates(_N * (percent / 100 - SLACK))), "a binary, b binary")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    linked = _confirm(pairs, sets, percent)
    groups = connected_components(linked, "a", "b")
    missing = _missing_links(shallow, nodes, groups, sets, percent).checkpoint()
    if not missing.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionByName(missing), "a", "b")
    placed = prints.drop("labels").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    # Rows without shingles are groups of their own, named by what tells them apart.
    group = F.coalesce("root", "set_id", F.encode(F.concat_ws(":", "doc_id", "text_hash"), "UTF-8"))
    placed = write_table(
        placed.select("doc_id", "text_hash", "n_shingles", group.alias("group")), new_work_dir(spark, "document-groups")
    )
    smallest = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    return join_by_key(placed, smallest, "group", placed.count()).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        "group",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _sets(named: DataFrame, prints: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``(set_id, shingles)`` of the sets in ``named``."""
    # One text stands for each set; where an id is repeated, the set's name settles which text it is.
    wanted = prints.join(named, "set_id").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("row")
    ).select("row.*").distinct()
    on = [texts.doc_id.eqNullSafe(wanted.doc_id), texts.text_hash == wanted.text_hash]
    sets = (
        texts.join(wanted, on, "left_semi")
        .select("text")
        .mapInArrow(frees_memory(_shingles(width)), "set_id binary, shingles array<long>")
        .groupBy("set_id")
        .agg(F.any_value("shingles").alias("shingles"))
    )
    return write_table(sets, new_work_dir(named.sparkSession, "shared-sets"))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return (
        both.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("total"))
        .where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared")))
        .select("a", "b")
    )


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that are kept when one document of each near-duplicate group stays.

    Whole rows that are repeated with the same id and text leave one row too.
    """
    found = near_duplicates(docs, width, percent)
    # All kept rows of a group have the same id.
    kept = found.where("kept").groupBy("group").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash"), (F.count(F.lit(1)) > 1).alias("repeated")
    )
    columns = docs.columns
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    left = hashed.join(
        kept, [hashed.doc_id.eqNullSafe(kept.doc_id), hashed["_hash"] == kept.text_hash]
    ).select(*[hashed[c] for c in columns], hashed["_hash"], "repeated")
    once = left.where(~F.col("repeated")).select(*columns)
    return once.unionByName(left.where("repeated").dropDuplicates(["doc_id", "_hash"]).select(*columns))
