"""A quality score from a small convolutional network over bytes, in numpy.

A text is read as symbols: its bytes, each with a mark where the same four
bytes stood a few places before (so that repeated words show locally).
Learned filters slide over overlapping chunks that cover the whole text; each
filter's strongest answer in a chunk is kept, and the mean and the maximum of
these over all chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.hashing import slabs

FILTERS = 16
WIDTH = 12
STRIDE = 4
CHUNK = 512
OVERLAP = 64
#: How far back a repeat of four bytes is looked for.
ECHO = 24
SYMBOLS = 512

#: Labelled documents used for fitting at most, and chunks taken from each.
SAMPLE_DOCUMENTS = 4000
SAMPLE_CHUNKS = 6


def symbols(data: np.ndarray) -> np.ndarray:
    """Bytes, plus 256 where the four bytes from here also begin up to ``ECHO`` places earlier."""
    grams = np.zeros(len(data), np.uint32)
    for k in range(min(4, len(data))):
        grams[: len(data) - k] |= data[k:].astype(np.uint32) << np.uint32(8 * k)
    echo = np.zeros(len(data), bool)
    for back in range(2, ECHO + 1):
        echo[back:] |= grams[back:] == grams[:-back]
    return data + echo * np.int16(256)


def chunk_rows(text: bytes) -> np.ndarray:
    """The overlapping chunks of a text, a row each; the last one is moved back to the text's end."""
    found = symbols(np.frombuffer(text, np.uint8))
    if len(found) <= CHUNK:
        return np.pad(found, (0, CHUNK - len(found)))[None]
    starts = np.append(np.arange(0, len(found) - CHUNK, CHUNK - OVERLAP), len(found) - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(found, CHUNK)[starts]


@dataclass
class QualityNet:
    """Filters as one table per offset, and a logistic layer over the pooled answers."""

    kernel: np.ndarray  # WIDTH x SYMBOLS x FILTERS
    bias: np.ndarray
    weights: np.ndarray  # means, then maxima
    offset: float

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each chunk, and where it was."""
        places = np.arange(0, CHUNK - WIDTH + 1, STRIDE)
        answers = np.zeros((len(rows), len(places), FILTERS), np.float32)
        for k in range(WIDTH):
            answers += self.kernel[k].take(rows[:, places + k], axis=0)
        best = answers.argmax(axis=1)
        top = np.take_along_axis(answers, best[:, None], axis=1)[:, 0] + self.bias
        return np.maximum(top, 0), places[best]

    def combine(self, top: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features and scores of documents whose chunks begin at the rows ``begins``."""
        counts = np.diff(np.append(begins, len(top)))[:, None]
        features = np.hstack([np.add.reduceat(top, begins) / counts, np.maximum.reduceat(top, begins)])
        return features, 1 / (1 + np.exp(-np.clip(features @ self.weights + self.offset, -30, 30)))

    def scores(self, texts: list[str | None]) -> Iterator[float]:
        """The probability of good quality for each text; null counts as empty."""
        for slab in slabs(texts, 1 << 18):
            top, begins, n = [], [], 0
            for text in slab:
                begins.append(n)
                rows = chunk_rows(text)
                n += len(rows)
                top.append(rows)
            rows = np.concatenate(top)
            found = np.concatenate([self.pooled(rows[k : k + 256])[0] for k in range(0, len(rows), 256)])
            yield from self.combine(found, np.array(begins))[1].tolist()


def fit(texts: list[str], good: list[int], steps: int = 800, rate: float = 0.01, seed: int = 7) -> QualityNet:
    """Train on labelled texts with about ``steps`` steps of Adam; of a long text, ``SAMPLE_CHUNKS`` evenly spread chunks take part."""
    random = np.random.default_rng(seed)
    net = QualityNet(
        (random.standard_normal((WIDTH, SYMBOLS, FILTERS)) * 0.1).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        (random.standard_normal(2 * FILTERS) * 0.1).astype(np.float32),
        0.0,
    )
    if not texts:
        return net
    chunks = [chunk_rows(t.encode("utf-8", "surrogatepass")) for t in texts]
    chunks = [c[np.unique(np.linspace(0, len(c) - 1, SAMPLE_CHUNKS).astype(int))] for c in chunks]
    labels = np.array(good, np.float32)
    params = [net.kernel, net.bias, net.weights, np.zeros(1, np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step, epochs = 0, max(1, round(steps * 64 / len(texts)))
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            rows = np.concatenate([chunks[k] for k in batch])
            counts = np.array([len(chunks[k]) for k in batch])
            begins = np.cumsum(counts) - counts
            top, place = net.pooled(rows)
            features, score = net.combine(top, begins)
            error = (score - labels[batch]) / len(batch)
            back = error[:, None] * net.weights
            owner = np.repeat(np.arange(len(batch)), counts)
            mean, peak = back[:, :FILTERS], back[:, FILTERS:]
            grad = mean[owner] / counts[owner, None] + peak[owner] * (top == features[owner, FILTERS:])
            grad = (grad * (top > 0)).astype(np.float32)
            kernel = np.zeros_like(net.kernel)
            each, filters = np.arange(len(rows))[:, None], np.arange(FILTERS)
            for k in range(WIDTH):
                np.add.at(kernel[k], (rows[each, place + k], filters), grad)
            grads = [kernel, grad.sum(0), (features * error[:, None]).sum(0), error.sum(keepdims=True)]
            step += 1
            pace = rate * (1 - epoch / epochs)
            for p, g, a, b in zip(params, grads, first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                p -= pace * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
            net.offset = float(params[3][0])
    return net


def fit_quality(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityNet:
    """Learn from rows ``(doc_id, text, quality)``; at most about ``sample`` of them, drawn by a hash of the id.

    Rows without a text or label teach nothing. With no labelled rows at all,
    the untrained network scores every text close to a half.
    """
    known = labelled.where("text is not null and quality is not null").select("doc_id", "text", "quality")
    total = known.count()
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(max(total, 1))) < sample)
    long = CHUNK * 40
    # Very long texts teach by their first 20,000 characters; scores read all of them.
    rows = sorted(map(tuple, drawn.select("doc_id", F.substring("text", 1, long), "quality").collect()))
    return fit([r[1] for r in rows], [int(r[2]) for r in rows])


def score_quality(docs: DataFrame, net: QualityNet) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good (replaced where the column exists).

    Whole texts are read. Null and empty texts get the score of a text of no symbols.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(list(shared.value.scores(list(texts))), dtype=float)

    return docs.withColumn("score", score("text"))
