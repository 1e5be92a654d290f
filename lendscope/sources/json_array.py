"""Large files that hold one JSON array each, read by many tasks.

Nothing marks the beginning of an element in the middle of such a file: a
brace may be part of a string or of an inner object. So the file is read in
splits, cut after some ``}``, and looked at twice. First, each split reports how
it changes the state of the reader (inside a string or not, and how many braces
are open), for either state it may begin in. These reports, a row for each
split, are chained to find the state that each split really begins in. Then
every split cuts its elements, and those that lie across splits are put together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.session import new_work_dir
from lendscope.sinks.append import LoadError
from lendscope.sinks.tables import write_table

#: Bits of an element's position that count within a split.
PLACE_BITS = 33

_ESCAPE = re.compile(rb"\\.", re.S)
_GAP = {True: re.compile(rb"\s*\[\s*"), False: re.compile(rb"\s*,\s*")}
_END, _EMPTY = re.compile(rb"\s*\]\s*"), re.compile(rb"\s*\[\s*\]\s*")


def scan(data: bytes, inside: bool) -> tuple[bool, np.ndarray, np.ndarray]:
    """Whether a string is open after ``data``, and where and how braces outside of strings change the depth.

    ``inside`` tells whether ``data`` begins in a string. It never begins
    between a backslash and the character that it escapes.
    """
    plain = np.frombuffer(_ESCAPE.sub(b"__", data) if b"\\" in data else data, np.uint8)
    quoted = (np.cumsum(plain == ord('"')) + inside) % 2 == 1
    opens, closes = plain == ord("{"), plain == ord("}")
    places = np.flatnonzero((opens | closes) & ~quoted)
    return bool(quoted[-1]) if len(quoted) else inside, places, np.where(opens[places], 1, -1)


def _splits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bytes]]:
    """``((file, first byte), text)`` in file order, a batch at a time; every text ends with a brace."""
    for batch in batches:
        file, start = batch.column("file").to_pylist(), batch.column("start").to_numpy()
        values = batch.column("value").cast(pa.binary()).to_pylist()
        edges = [0, *(k for k in range(1, len(values)) if start[k] != start[k - 1] or file[k] != file[k - 1]), len(values)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b > a:
                yield (file[a], int(start[a])), b"}".join([*values[a:b], b""])


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(file, start, turns, outside, within)``: the change by each split, for both states it may begin in."""
    found: dict[tuple[str, int], list] = {}
    for split, data in _splits(batches):
        now = found.setdefault(split, [False, 0, 0])
        turned = now[0]
        for begin in (False, True):
            inside, _, steps = scan(data, begin != turned)
            now[1 + begin] += int(steps.sum())
        now[0] = not inside
    rows = [(*split, *now) for split, now in found.items()]
    yield pa.RecordBatch.from_pylist(
        [dict(zip(("file", "start", "turns", "outside", "within"), row, strict=True)) for row in rows],
        pa.schema([("file", pa.string()), ("start", pa.int64()), ("turns", pa.bool_()), ("outside", pa.int64()), ("within", pa.int64())]),
    )


def _elements(begin: dict[tuple[str, int], tuple[int, bool, int, bool, bool]]) -> Callable:
    """Cut splits into elements: ``(pos, begins, ends, record)``; only an element across splits lacks an end."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, state = None, None
        for now, data in _splits(batches):
            if now != split:
                if state:
                    yield state.rest(split)
                split, state = now, _Cutter(*begin[now])
            yield state.cut(data, now)
        if state:
            yield state.rest(split)

    return run


class _Cutter:
    """Cuts one split, a text at a time."""

    def __init__(self, number: int, inside: bool, depth: int, first: bool, last: bool):
        self.pos, self.inside, self.depth = number << PLACE_BITS, inside, depth
        self.first, self.last = first, last
        self.begun = depth == 0  # whether the element being read begins in this split
        self.open = b""

    def cut(self, data: bytes, split: tuple[str, int]) -> pa.RecordBatch:
        self.inside, places, steps = scan(data, self.inside)
        depth = self.depth + np.cumsum(steps)
        self.depth = int(depth[-1]) if len(depth) else self.depth
        rows, at = [], 0
        for end in (places[(depth == 0) & (steps < 0)] + 1).tolist():
            rows.append(self._row(self.open + data[at:end], True, split))
            self.open, at = b"", end
        self.open += data[at:]
        return _batch(rows)

    def rest(self, split: tuple[str, int]) -> pa.RecordBatch:
        """What is left at the split's end: an element that goes on, or the end of the array."""
        if not self.last:
            return _batch([self._row(self.open, False, split)] if self.open else [])
        # The last brace was added when the file was cut at braces.
        end = self.open[:-1]
        if not (_EMPTY if self.first and self.begun else _END).fullmatch(end):
            raise ValueError(f"{split[0]} is no complete JSON array: it ends with {end[-80:]!r}")
        return _batch([])

    def _row(self, text: bytes, ends: bool, split: tuple[str, int]) -> tuple[int, bool, bool, bytes]:
        begins = self.begun
        if begins:
            gap = _GAP[self.first].match(text)
            if not gap or text[gap.end() : gap.end() + 1] != b"{":
                raise ValueError(f"{split[0]} is no JSON array of objects: {text[:80]!r}")
            text = text[gap.end() :]
        self.pos += 1
        self.begun, self.first = True, False
        return self.pos - 1, begins, ends, text


def _batch(rows: list[tuple[int, bool, bool, bytes]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    kinds = (pa.int64(), pa.bool_(), pa.bool_(), pa.binary())
    arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
    return pa.RecordBatch.from_arrays([*arrays[:3], arrays[3].cast(pa.string())], names=["pos", "begins", "ends", "record"])


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """``(pos, record)``: the text of every object in the JSON array that each file at ``path`` holds.

    ``pos`` rises in file order, files by name, and has gaps. White space may
    stand wherever JSON allows it. A file that is cut off, has anything but
    objects in its array, or something around it, fails the read; whether each
    object is valid JSON is left to whoever parses it.
    """
    text = spark.read.text(path, lineSep="}")
    pieces = text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    # One row for each split of a file.
    reports = pieces.mapInArrow(_reports, "file string, start long, turns boolean, outside long, within long").collect()
    if len({r.file for r in reports}) < len(text.inputFiles()):
        raise LoadError(f"an empty file at {path} is no JSON array")
    begin: dict[tuple[str, int], tuple[int, bool, int, bool, bool]] = {}
    reports.sort(key=lambda r: (r.file, r.start))
    for number, report in enumerate(reports):
        first = not number or reports[number - 1].file != report.file
        last = number + 1 == len(reports) or reports[number + 1].file != report.file
        if first:
            inside, depth = False, 0
        begin[report.file, report.start] = (number, inside, depth, first, last)
        depth += report.within if inside else report.outside
        inside ^= report.turns
    rows = write_table(
        pieces.mapInArrow(_elements(begin), "pos long, begins boolean, ends boolean, record string"),
        new_work_dir(spark, "json-array"),
    )
    whole = F.col("begins") & F.col("ends")
    # At most two parts for each split, so one task can put them in order.
    parts = rows.where(~whole).withColumn(
        "element", F.max(F.when(F.col("begins"), F.col("pos"))).over(Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    )
    glued = parts.groupBy(F.col("element").alias("pos")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "record"))), lambda p: p["record"]), "").alias("record")
    )
    return rows.where(whole).select("pos", "record").unionByName(glued)
