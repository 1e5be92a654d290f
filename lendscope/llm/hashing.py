"""Word and shingle hashes of many texts at once, in numpy.

A word is a run of characters other than space and the control characters
tab to carriage return; A-Z count as a-z. Texts are hashed in slabs of a
quarter megabyte, so memory stays bounded whatever the size of a batch, and no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLAB_BYTES = 1 << 18

_ROOT = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_BREAKS = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_CODES = mix((_LOWER + 1).astype(np.uint64) * _ROOT)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, for ``n`` positions."""
    global _powers, _inverse
    if len(_powers) < n:
        base = int(_ROOT)
        for name, factor in (("_powers", base), ("_inverse", pow(base, -1, 1 << 64))):
            table = np.full(n, factor, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers[:n], _inverse[:n]


def slabs(texts: Sequence[str | None], limit: int = SLAB_BYTES) -> Iterator[list[bytes]]:
    """UTF-8 texts (null: empty) in lists of about ``limit`` bytes; a longer text comes alone."""
    batch: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if batch and size + len(data) > limit:
            yield batch
            batch, size = [], 0
        batch.append(data)
        size += len(data) + 1
    if batch:
        yield batch


def word_hashes(slab: list[bytes], punctuation: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words of a slab, and where each text's words begin (and the last end).

    With ``punctuation``, words also end at ASCII punctuation.
    """
    data = np.frombuffer(b"\n".join(slab) + b"\n", np.uint8)
    white = (_BREAKS if punctuation else _WHITE)[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    if not white[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in slab])])
    return hashes, np.searchsorted(starts, begins)


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has none.
    """
    weights = mix(np.arange(1, width + 1).astype(np.uint64)) | np.uint64(1)
    for slab in slabs(texts):
        words, begins = word_hashes(slab)
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            rolled += words[k : k + len(rolled)] * weights[k]
        rolled = mix(rolled)
        for a, b in zip(begins[:-1], begins[1:], strict=True):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                yield mix(np.sum(words[a:b] * weights[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield rolled[:0]
