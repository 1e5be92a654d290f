"""Periodic runs: stretches of a text that say the same words over and over.

A run is a stretch of words that repeats every ``period`` words, at least
three times and over 24 words or more, and can't be made longer. It is found
by seed and extension on diagonals: a run of period p has a long stretch of
words that are all equal to the word p places on, so it has two equal grams of
that guaranteed length p apart. Equal grams are indexed, pairs of them close to
each other become seeds, and each seed not yet covered on its diagonal is
extended word by word.

Periods are looked for in classes with a gram length of their own, long enough
that no pairs beyond the third next occurrence are needed: if a gram of k words
came again after d < p words with d + p <= k, its stretch would have a shorter
period than p. So even a text of one word, repeated a million times, has a few
seeds for each word, not a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.llm.hashing import mix, slabs

#: A run has as many words at least, and repeats its period as often.
LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Later occurrences that each gram is paired with.
PARTNERS = 3
#: Bytes of text whose grams are sorted at once.
SLAB = 1 << 20

_NEXT, _LAST = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def period_classes(longest: int) -> Iterator[tuple[int, int, int]]:
    """``(first, last, gram)``: classes of periods up to ``longest``, with the gram length that finds them."""
    first = 1
    while first <= longest:
        last, gram = first, _overlap(first)
        while True:
            shorter = min(gram, _overlap(last + 1))
            # Occurrences between a gram and its partner are more than gram - period apart.
            if PARTNERS * (shorter - last) < last + 1:
                break
            last, gram = last + 1, shorter
        yield first, last, gram
        first = last + 1


def _overlap(period: int) -> int:
    """Words in a run that surely have an equal one a period later."""
    return max(LEAST_WORDS, LEAST_REPEATS * period) - period


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    width = 1
    while 2 * width <= size:
        words = mix(words[:-width] * _NEXT + words[width:])
        width *= 2
    rest = size - width
    return mix(words[: len(words) - rest] * _LAST + words[rest:]) if rest else words


def _seeds(words: np.ndarray, first: int, last: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """``(period, place)`` where equal grams begin a chain of such pairs on their diagonal."""
    if len(words) < gram + first:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = _grams(words, gram)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    periods, places = [], []
    for step in range(1, PARTNERS + 1):
        gap = order[step:] - order[:-step]
        same = (hashes[step:] == hashes[:-step]) & (gap >= first) & (gap <= last)
        periods.append(gap[same])
        places.append(order[:-step][same])
    period, place = np.concatenate(periods), np.concatenate(places)
    order = np.lexsort((place, period))
    period, place = period[order], place[order]
    head = np.ones(len(place), bool)
    head[1:] = (period[1:] != period[:-1]) | (place[1:] != place[:-1] + 1)
    return period[head], place[head]


def _reach(one: np.ndarray, other: np.ndarray) -> int:
    """How many words from the start are equal."""
    at, step = 0, 32
    limit = min(len(one), len(other))
    while at < limit:
        differ = np.flatnonzero(one[at : min(at + step, limit)] != other[at : min(at + step, limit)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return limit


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a sequence of word hashes, by start, then period.

    Several texts may stand in one sequence with a value of its own between each two.
    """
    found: dict[tuple[int, int], int] = {}
    for first, last, gram in period_classes(len(words) // LEAST_REPEATS):
        covered: dict[int, int] = {}
        for period, place in zip(*(x.tolist() for x in _seeds(words, first, last, gram)), strict=True):
            if place < covered.get(period, 0):
                continue
            left = _reach(words[:place][::-1], words[: place + period][::-1])
            right = _reach(words[place:], words[place + period :])
            covered[period] = place + right
            start, length = place - left, left + right + period
            if length >= max(LEAST_WORDS, LEAST_REPEATS * period):
                # The same stretch may repeat every 2 and every 4 words: the shortest period counts.
                found[start, length] = min(period, found.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in found.items())


def _word_hashes(text: bytes, names: dict[bytes, int]) -> np.ndarray:
    """A value for each word; equal words have equal ones."""
    split = text.split()
    return np.fromiter((names.setdefault(word, len(names)) for word in split), np.int64, len(split))


def text_runs(texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, int, int]], str]]:
    """For each text, its number of words, its runs, and the text with each run cut to its first period."""
    least = next(period_classes(1))[2]
    for slab in slabs(texts, SLAB):
        names: dict[bytes, int] = {}
        words = [_word_hashes(text, names) for text in slab]
        # A value that no other place has ends each text.
        ends = np.cumsum([len(w) + 1 for w in words])
        line = np.zeros(int(ends[-1]), np.uint64)
        for end, own in zip(ends.tolist(), words, strict=True):
            line[end - 1 - len(own) : end - 1] = own
        line[ends - 1] = len(names) + np.arange(len(words))
        line = mix(line + np.uint64(1))
        # Any run has two equal grams of the shortest kind, which few texts have.
        owner = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
        repeats: set[int] = set()
        if len(line) > least:
            grams = _grams(line, least)
            order = np.argsort(grams, kind="stable")
            same = (grams[order[1:]] == grams[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
            repeats = set(np.unique(owner[order[1:]][same]).tolist())
        for k, text in enumerate(slab):
            runs = find_runs(line[ends[k] - 1 - len(words[k]) : ends[k] - 1]) if k in repeats else []
            split = text.split()
            if runs:
                keep = np.ones(len(split), bool)
                for start, length, period in runs:
                    keep[start + period : start + length] = False
                split = [split[i] for i in np.flatnonzero(keep).tolist()]
            yield len(words[k]), runs, b" ".join(split).decode("utf-8", "surrogatepass")


_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_FOUND = T.StructType(
    [
        T.StructField("words", T.LongType()),
        T.StructField("runs", T.ArrayType(_RUN)),
        T.StructField("text", T.StringType()),
    ]
)


@F.arrow_udf(_FOUND)
def _collapse(texts: pa.Array) -> pa.Array:
    counts, runs, short = [], [], []
    for count, found, text in text_runs(texts.to_pylist()):
        counts.append(count)
        runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
        short.append(text)
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(short, pa.string())],
        names=["words", "runs", "text"],
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed`` (replaced where they exist).

    ``runs`` lists ``(start, length, period)`` in words, numbered from 0, by
    start, then period. ``collapsed`` is the text without the words that a run
    repeats: its words joined by one space, each run cut to its first period.
    Words are separated by space, tab and line ends, and must be equal to the
    letter to count as a repeat. Null and empty texts have no words, no runs
    and an empty ``collapsed``. Each row stands for itself, so repeated rows and ids
    change nothing, and whole texts are read whatever their length.
    """
    return (
        docs.withColumn("_found", _collapse("text"))
        .withColumns(
            {
                "n_words": F.col("_found.words"),
                "runs": F.col("_found.runs"),
                "collapsed": F.col("_found.text"),
            }
        )
        .drop("_found")
    )
