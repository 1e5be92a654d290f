"""Fill-in-the-middle training texts: a span of each text moves to its end.

A text is cut into a prefix, a middle and a suffix between units: whole runs of
Latin letters, or single other characters. Cuts are drawn as unit numbers, so
each unit is equally likely, but texts are cut by characters. An indexable
skip list leads from one to the other: its express lanes hold a thinning
choice of units, each with its distance to the next one in units and in
characters, and adding up distances on the way down ends exactly at the cut.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.llm.hashing import mix

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


@dataclass(frozen=True)
class Lane:
    """Units of one lane: distances to the next one, and where each stands in the lane below."""

    units: list[int] | np.ndarray
    chars: list[int] | np.ndarray
    below: np.ndarray


class SkipList:
    """The units of a text, to be found by number."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        lower = points | 0x20
        letter = (lower >= 97) & (lower <= 122)
        inside = np.zeros(len(points), bool)
        inside[1:] = letter[1:] & letter[:-1]
        starts = np.flatnonzero(~inside)
        self.size, self.chars = len(starts), len(points)
        self.lanes: list[Lane] = []
        numbers = np.arange(self.size)
        below = numbers
        while len(numbers):
            self.lanes.append(
                Lane(np.diff(numbers, append=self.size), np.diff(starts[numbers], append=self.chars), below)
            )
            if len(numbers) <= 4:
                break
            # One unit in four goes on to the next lane, and the first one always.
            keep = mix(numbers.astype(np.uint64) + np.uint64(len(self.lanes))) % np.uint64(4) == 0
            keep[0] = True
            below = np.flatnonzero(keep)
            numbers = numbers[keep]

    def place(self, unit: int) -> int:
        """Characters before the unit with this number; all of them for the number of units."""
        units = chars = at = 0
        for lane in reversed(self.lanes):
            while at < len(lane.units) and units + lane.units[at] <= unit:
                units += int(lane.units[at])
                chars += int(lane.chars[at])
                at += 1
            if at == len(lane.units):
                break  # the end of the text
            at = int(lane.below[at])
        return chars


_PLACES = T.StructType([T.StructField(name, T.LongType()) for name in ("units", "first", "last")])


@F.pandas_udf(_PLACES)
def _cuts(texts, one, other):
    import pandas as pd

    rows = []
    for text, a, b in zip(texts, one, other, strict=True):
        units = SkipList(text or "")
        a, b = sorted((int(a) % (units.size + 1), int(b) % (units.size + 1)))
        rows.append((units.size, units.place(a), units.place(b)))
    return pd.DataFrame(rows, columns=["units", "first", "last"])


def _draws(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with ``text`` rearranged, and ``form``, ``units``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: an unchanged text. About ``plain_percent`` of the
    texts stay plain, and so do empty ones and those that hold a mark
    themselves. ``suffix_first_percent`` of the others are ``spm``. Draws
    depend on ``doc_id`` and ``seed``, so a second run gives the same rows and
    rows with the same id and text are treated alike; a null id counts as an
    empty one. A null text counts as empty. The five columns are replaced
    where they exist; the other ones stay.
    """
    one, other, plain, order = _draws("doc_id", seed)
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains(text, F.lit(mark))
    form = (
        F.when((text == "") | marked | (plain % 100 >= 100 - plain_percent), PLAIN)
        .when(order % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    first, last = F.col("_cuts.first").cast("int"), F.col("_cuts.last").cast("int")
    before, behind = F.substr(text, F.lit(1), first), F.substr(text, last + 1)
    middle = F.substr(text, first + 1, last - first)
    p, s, m = map(F.lit, MARKS)
    moved = F.col("form") != PLAIN
    return (
        docs.withColumns({"form": form, "_cuts": _cuts(text, one, other)})
        .withColumns(
            {
                "units": F.col("_cuts.units"),
                "prefix_chars": F.when(moved, F.col("_cuts.first")),
                "middle_chars": F.when(moved, F.col("_cuts.last") - F.col("_cuts.first")),
                "text": F.when(F.col("form") == PREFIX_FIRST, F.concat(p, before, s, behind, m, middle))
                .when(F.col("form") == SUFFIX_FIRST, F.concat(s, behind, p, before, m, middle))
                .otherwise(text),
            }
        )
        .drop("_cuts")
    )


def restored(text: str | Column = "text", form: str | Column = "form") -> Column:
    """The original text, from a rearranged one and its form."""
    column = F.col(text) if isinstance(text, str) else text
    kind = F.col(form) if isinstance(form, str) else form
    parts = F.split(column, "|".join(MARKS), -1)  # nothing stands before the first mark
    return (
        F.when(kind == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .when(kind == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
        .otherwise(column)
    )
