"""Packing tokenized documents into sequences of fixed length.

All lengths together form a histogram of at most ``capacity`` bars, which is
small whatever the corpus. Patterns of a few length classes that fill a
sequence are enumerated, non-negative least squares finds how often to repeat
each, and what rounding leaves over is packed best fit first. The plan says
which document of each length goes where; documents look their place up by
their number among those of equal length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.numbering import number_rows
from lendscope.llm.sharing import frees_memory
from lendscope.llm.tokens import Encoder
from lendscope.session import new_work_dir
from lendscope.sinks.tables import write_table

CAPACITY = 2048
END_ID = 0
#: Classes of length that patterns are made of, and documents in a pattern at most.
CLASSES = 24
PATTERN_DOCUMENTS = 4


# --- tokens ----------------------------------------------------------------


def _tokenize(path: str, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        for batch in batches:
            # Texts become tokens a few at a time, so a batch of long ones needs little memory.
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows = []
                for row, text in enumerate(part.column("text")):
                    ids = np.append(encoder.ids(text.as_py() or ""), END_ID).astype("<u4").tobytes()
                    n = len(ids) // 4
                    # Only the first piece of a long document may be short.
                    ends = range((n - 1) % capacity + 1, n + 1, capacity)
                    for k, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                        rows.append((row, k, a, b - a, ids[4 * a : 4 * b]))
                at, piece, start, length, data = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(at)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(data, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return run


# --- the plan --------------------------------------------------------------


def nonnegative_fit(matrix: np.ndarray, target: np.ndarray, sweeps: int = 2000) -> np.ndarray:
    """Non-negative least squares by multiplicative updates, for matrices without negative entries."""
    square, goal = matrix.T @ matrix, matrix.T @ target
    found = np.full(matrix.shape[1], max(target.sum(), 1e-9) / max(matrix.sum(), 1e-9))
    for _ in range(sweeps):
        found *= goal / np.maximum(square @ found, 1e-12)
    return found


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """``(repeats, lengths)`` of sequences that hold exactly the documents of a histogram by length.

    The work depends on the number of distinct lengths, not on the counts.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    runs: list[tuple[int, list[int]]] = []

    def fill(chosen: list[int], most: int) -> int:
        """Close a sequence with the longest documents that still fit; returns how often it could be repeated."""
        room = capacity - sum(chosen)
        used = {length: chosen.count(length) for length in chosen}
        while room:
            fits = np.flatnonzero(left[1 : room + 1])[::-1] + 1
            length = next((int(x) for x in fits if left[x] > used.get(int(x), 0)), 0)
            if not length:
                break
            chosen.append(length)
            used[length] = used.get(length, 0) + 1
            room -= length
        repeats = min(most, *(int(left[x]) // n for x, n in used.items()))
        for length, n in used.items():
            left[length] -= n * repeats
        runs.append((repeats, chosen))
        return repeats

    step = -(-capacity // CLASSES)
    classes = (np.arange(capacity + 1) + step - 1) // step  # 1 to CLASSES by length
    patterns = [
        p
        for n in range(1, PATTERN_DOCUMENTS + 1)
        for p in combinations_with_replacement(range(CLASSES, 0, -1), n)
        # Of average members, so that the last one can make up for the others.
        if CLASSES - 1 <= sum(p) - (n - 1) / 2 <= CLASSES + 0.5
    ]
    matrix = np.array([[p.count(c) for p in patterns] for c in range(1, CLASSES + 1)], float)
    target = np.bincount(classes, weights=left, minlength=CLASSES + 1)[1 : CLASSES + 1]
    for pattern, wanted in zip(patterns, np.floor(nonnegative_fit(matrix, target)).astype(np.int64), strict=True):
        while wanted > 0:
            chosen: list[int] = []
            for c in pattern[:-1] or pattern:  # the last place goes to the best fit
                low, high = (c - 1) * step + 1, min(c * step, capacity - sum(chosen))
                free = [x for x in range(high, low - 1, -1) if left[x] > chosen.count(x)]
                if not free:
                    break
                chosen.append(free[0])
            else:
                wanted -= fill(chosen, int(wanted))
                continue
            break
    for length in range(capacity, 0, -1):
        while left[length]:
            fill([length], int(left[length]))
    return runs


# --- placing documents -----------------------------------------------------


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> tuple[DataFrame, DataFrame]:
    """Tokenized pieces, and where each goes.

    The first table has ``(doc_id, piece, start, length, ids, row)``: ``ids``
    are little-endian 32-bit token ids, with id 0 after each document; only
    documents longer than ``capacity`` have several pieces. The second one has
    ``(row, sequence_id, offset)``, with gapless offsets in each sequence.

    Null texts count as empty and become one end mark. Rows that share a
    ``doc_id`` are packed separately. ``tokenizer`` is the path of a
    tokenizer's JSON file, which executors can read too.
    """
    spark = docs.sparkSession
    pieces = write_table(
        docs.select("doc_id", "text")
        .mapInArrow(frees_memory(_tokenize(tokenizer, capacity)), "doc_id long, piece int, start long, length long, ids binary")
        .withColumn("row", F.monotonically_increasing_id()),
        new_work_dir(spark, "token-pieces"),
    )
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    places, sequences = [], 0
    taken = dict.fromkeys(histogram, 0)
    for repeats, lengths in plan(histogram, capacity):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], taken[length] + repeats, sequences, offset))
            taken[length] += repeats
            offset += length
        sequences += repeats
    by_length: dict[int, list[tuple[int, ...]]] = {}
    for length, *place in places:
        by_length.setdefault(length, []).append(tuple(place))
    slots = spark.createDataFrame(
        list(by_length.items()), "length long, places array<struct<first:long,end:long,sequence:long,offset:long>>"
    )
    numbered = number_rows(pieces.select("row", "length"), "length", ["row"], sum(histogram.values()), "nth")
    # The plan has a few places for each length, so it is small enough to broadcast at any scale.
    place = F.filter("places", lambda p: (p["first"] <= F.col("nth")) & (F.col("nth") < p["end"]))[0]
    placed = numbered.join(F.broadcast(slots), "length").select("row", "nth", place.alias("place"))
    return pieces, placed.select(
        "row",
        (F.col("place.sequence") + F.col("nth") - F.col("place.first")).alias("sequence_id"),
        F.col("place.offset").alias("offset"),
    )
