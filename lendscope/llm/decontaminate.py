"""Finding benchmark items inside documents, allowing for edits.

An item of n words may differ by k words. Cut into k + 1 pieces, at least one
piece must then occur unchanged (pigeonhole), so documents are searched for
exact pieces only, and each hit is verified with Myers' bit-parallel edit
distance on words. Case, white space and ASCII punctuation don't count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.hashing import mix, slabs, word_hashes

#: Words that may differ, as a share of an item's words.
ERROR_RATE = 0.15
#: Shorter items are common phrases and prove nothing.
LEAST_WORDS = 8
#: Benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000


def edit_distance(item: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """The smallest edit distance of ``item`` to any run of ``words``, and where that run ends (exclusive)."""
    n = len(item)
    full, top = (1 << n) - 1, 1 << (n - 1)
    where: dict[int, int] = defaultdict(int)
    for k, word in enumerate(item):
        where[word] |= 1 << k
    up, down, score = full, 0, n
    best, end = n, 0
    for k, word in enumerate(words, 1):
        same = where.get(word, 0)
        steady = (((same & up) + up) ^ up) | same | down
        right, left = down | (full & ~(steady | up)), up & steady
        score += bool(right & top) - bool(left & top)
        if score < best:
            best, end = score, k
        right = right << 1 & full
        left = left << 1 & full
        up, down = left | (full & ~(steady | right)), right & steady
    return best, end


class Benchmark:
    """The items of one block, ready to be looked up."""

    def __init__(self, items: Iterable[tuple[int, str]], error_rate: float = ERROR_RATE):
        self.items: list[tuple[int, list[int], int]] = []
        pieces: list[tuple[int, int, int, np.ndarray]] = []
        for item_id, text in items:
            words = np.concatenate([word_hashes(slab, punctuation=True)[0] for slab in slabs([text])] or [[]])
            if len(words) < LEAST_WORDS:
                continue
            errors = int(error_rate * len(words))
            cuts = [k * len(words) // (errors + 1) for k in range(errors + 2)]
            pieces += [(len(self.items), a, b - a, words[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            self.items.append((item_id, words.tolist(), errors))
        # All pieces are looked up by their first words, as many as the shortest has.
        self.width = min((p[2] for p in pieces), default=1)
        keys = _runs(np.concatenate([p[3][: self.width] for p in pieces]), self.width)[:: self.width] if pieces else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.at = [(pieces[k][0], pieces[k][1]) for k in order]

    def search(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(item_id, errors, first word, end word)`` of each item found in a text's words."""
        if not len(self.keys) or len(words) < self.width:
            return
        runs = _runs(words, self.width)
        low = np.searchsorted(self.keys, runs)
        done: dict[int, int] = {}
        for hit in np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == runs).tolist():
            k = int(low[hit])
            while k < len(self.keys) and self.keys[k] == runs[hit]:
                index, offset = self.at[k]
                k += 1
                if hit < done.get(index, 0):
                    continue
                item_id, item, errors = self.items[index]
                start = max(0, hit - offset - errors)
                found, end = edit_distance(item, words[start : hit - offset + len(item) + errors].tolist())
                if found <= errors:
                    done[index] = start + end
                    yield item_id, found, max(0, start + end - len(item)), start + end


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    weights = mix(np.arange(1, width + 1).astype(np.uint64)) | np.uint64(1)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled += words[k : k + len(rolled)] * weights[k]
    return rolled


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``(doc_id, text_hash, item_id, errors, first_word, end_word)``, a row for each place that holds an item.

    Positions count the text's words. Null and empty texts match nothing, nor
    do items with fewer than eight words. Items with equal text are each
    reported. A large benchmark is searched for in blocks of bounded size, each
    with a pass of its own over all documents.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where("text is not null")
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = texts.mapInArrow(
            _search(docs.sparkSession.sparkContext.broadcast(Benchmark(map(tuple, rows), error_rate))),
            "doc_id long, text_hash long, item_id long, errors int, first_word int, end_word int",
        )
        found = part if found is None else found.unionByName(part)
    return found


def _search(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, row = [], 0
            for slab in slabs(batch.column("text").to_pylist()):
                words, begins = word_hashes(slab, punctuation=True)
                for a, b in zip(begins[:-1], begins[1:], strict=True):
                    rows += [(row, *found) for found in shared.value.search(words[a:b])]
                    row += 1
            at, *values = np.array(rows, np.int64).reshape(-1, 5).T
            keys = [batch.column(k).take(pa.array(at)) for k in ("doc_id", "text_hash")]
            kinds = [np.int64, np.int32, np.int32, np.int32]
            yield pa.RecordBatch.from_arrays(
                [*keys, *(pa.array(v.astype(k)) for v, k in zip(values, kinds, strict=True))],
                names=["doc_id", "text_hash", "item_id", "errors", "first_word", "end_word"],
            )

    return run


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, unchanged."""
    leaks = find_leaks(docs, benchmark, error_rate).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")
    ).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["_id"]) & (F.xxhash64(docs["text"]) == leaks["_hash"])
    return docs.join(leaks, same, "left_anti")
