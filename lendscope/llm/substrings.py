"""Removing passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the text: each character shifts it and adds a value of
its own, so it depends on the last eight characters only. Chunks begin at words
after whose first eight characters it is the lowest of some window of words, so
an insertion shifts no later boundary. Chunks are compared by digest: one that an earlier document has too
is a repeat. Runs of repeats with enough words are passages; all documents but
the first lose them.

Every window inside a shared passage picks the same word in both documents.
Eight characters cover four words at most. The first and last of these words are
less than a window away from the passage's start and from its last four words,
and all chunks between them are equal: of 50 shared words at least
50 - 4 - 2 * 10 = 26 are found, whatever surrounds them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.hashing import mix
from lendscope.llm.sharing import frees_memory, join_by_key
from lendscope.session import new_work_dir
from lendscope.sinks.tables import write_table

#: A chunk begins in every so many words at least.
WINDOW = 11
#: Characters that the rolling hash covers: each shifts it by 64 / GEAR_CHARS bits.
GEAR_CHARS = 8
#: A digest covers this many words from the chunk's start, so that short chunks don't match by chance.
DIGEST_WORDS = 12
#: Words in a run of repeated chunks that make a passage; every shared passage of 50 words leaves as many.
PASSAGE_WORDS = 25


def _slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``WINDOW`` consecutive values."""
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def gear_values(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The rolling hash ``GEAR_CHARS`` characters after each of the places ``starts``."""
    points = np.pad(points, (0, GEAR_CHARS)).astype(np.uint64) + np.uint64(1)
    rolled = np.zeros(len(starts), np.uint64)
    for k in range(GEAR_CHARS):
        rolled = (rolled << np.uint64(64 // GEAR_CHARS)) + mix(points[starts + k])
    return mix(rolled)


def boundaries(values: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a chunk, from the rolling hash at each word."""
    if len(values) < WINDOW:
        return np.zeros(0, np.int64)
    lowest = np.pad(_slide(values, np.minimum), WINDOW - 1)
    # The highest of the lowest values around a word is its own if it is the lowest of a window.
    return np.flatnonzero(_slide(lowest, np.maximum) == values)


def chunks(text: str) -> Iterator[tuple[int, int, int]]:
    """``(start, words, digest)`` of each chunk of a text that isn't empty."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    white = np.concatenate([[True], (points == 32) | ((points >= 9) & (points <= 13)), [True]])
    starts, ends = np.flatnonzero(white[:-1] & ~white[1:]), np.flatnonzero(~white[:-1] & white[1:])
    first = boundaries(gear_values(points, starts))
    first = np.concatenate([[0], first[first > 0]])
    after = np.append(first[1:], len(starts))
    begin = np.append(0, starts[first[1:]])
    end = np.append(begin[1:], len(points))
    reach = np.maximum(end, np.append(ends, len(points))[np.minimum(first + DIGEST_WORDS - 1, len(ends))])
    data = memoryview(points).cast("B")
    for start, stop, words in zip(begin.tolist(), reach.tolist(), (after - first).tolist(), strict=True):
        yield start, words, xxhash.xxh3_64_intdigest(data[4 * start : 4 * stop]) - (1 << 63)


def _chunk_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_hash", "start", "size", "words", "digest"]
    for batch in batches:
        rows: list[tuple[int, int, int, int, int]] = []
        for row, text in enumerate(batch.column("text")):
            value = text.as_py()
            if value:
                found = list(chunks(value))
                ends = [c[0] for c in found[1:]] + [len(value)]
                rows += [(row, s, e - s, w, d) for (s, w, d), e in zip(found, ends, strict=True)]
            if len(rows) > 50_000 or row == batch.num_rows - 1:
                at, start, size, words, digest = np.array(rows, np.int64).reshape(-1, 5).T
                keys = [batch.column(k).take(pa.array(at)) for k in names[:2]]
                counts = [pa.array(x.astype(np.int32)) for x in (start, size, words)]
                yield pa.RecordBatch.from_arrays([*keys, *counts, pa.array(digest)], names=names)
                rows = []


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``(doc_id, text_hash, start, size, words, first_doc_id)``: each passage that an earlier document has too.

    ``start`` and ``size`` count characters of the text; ``first_doc_id`` is the
    smallest document that has the passage's first chunk. What repeats only
    inside one document isn't reported, nor are rows of a repeated ``doc_id``
    compared with each other. Null and empty texts have no passages; rows with
    a null id are compared as if they were one document after all others.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"
    )
    parts = write_table(
        texts.mapInArrow(
            frees_memory(_chunk_rows), "doc_id long, text_hash long, start int, size int, words int, digest long"
        ),
        new_work_dir(spark, "chunks"),
    )
    shared = (
        parts.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
        .where("first_doc_id < last")
        .drop("last")
        .checkpoint()
    )
    repeats = join_by_key(parts, shared, "digest", parts.count()).where("doc_id > first_doc_id").drop("digest").distinct()
    # Chunks tile a text, so start minus the size of all repeats before is the same along a run.
    one = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    before = F.sum("size").over(one.rowsBetween(Window.unboundedPreceding, -1))
    runs = repeats.withColumn("run", F.col("start") - F.coalesce(before, F.lit(0)))
    return (
        runs.groupBy("doc_id", "text_hash", "run")
        .agg(
            F.min("start").alias("start"),
            F.sum("size").cast("int").alias("size"),
            F.sum("words").cast("int").alias("words"),
            F.min_by("first_doc_id", "start").alias("first_doc_id"),
        )
        .where(F.col("words") >= passage_words)
        .select(F.expr("nullif(doc_id, 9223372036854775807)").alias("doc_id"),
                "text_hash", "start", "size", "words", "first_doc_id")
    )


def cut(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """``text`` without the ``(start, size)`` spans, each shrunk to whole words."""
    kept, at = [], 0
    for start, size in sorted(spans):
        end = start + size
        while start < end and start > 0 and not text[start - 1].isspace():
            start += 1
        while end > start and end < len(text) and not text[end].isspace():
            end -= 1
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]])


def without_repeats(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_chars``.

    Every row stays, with all its columns; a text that only repeats others ends
    up empty or nearly so. The first document with a passage keeps it.
    """
    spans = (
        repeated_passages(docs, passage_words)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "size")).alias("_spans"))
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_spans")
    )

    @F.pandas_udf("string")
    def shorten(texts, found):
        import pandas as pd

        return pd.Series([
            t if s is None or t is None else cut(t, [(x["start"], x["size"]) for x in s])
            for t, s in zip(texts, found, strict=True)
        ], dtype=object)

    columns = [c for c in docs.columns if c not in ("text", "removed_chars")]
    joined = docs.join(
        spans, docs["doc_id"].eqNullSafe(spans["_id"]) & (F.xxhash64(docs["text"]) == spans["_hash"]), "left"
    )
    short = joined.withColumn("_short", F.when(F.col("_spans").isNull(), docs["text"]).otherwise(shorten(docs["text"], "_spans")))
    order = [F.col("_short").alias("text") if c == "text" else docs[c] for c in docs.columns if c in (*columns, "text")]
    return short.select(*order, (F.length(docs["text"]) - F.length("_short")).alias("removed_chars"))
