"""Periodic runs against a search over all periods and places."""

import random

import numpy as np

from lendscope.llm import periodic


def all_runs(words):
    """Every run, by trying each period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for place in range(len(words) - period + 1):
            if place == len(words) - period or words[place] != words[place + period]:
                length = place - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = place + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(draw):
    """A made-up text with repeats inside repeats, broken in places."""
    words = draw.choices("abcd"[: draw.randrange(1, 5)], k=draw.randrange(1, 12))
    while len(words) < 200:
        kind = draw.randrange(4)
        if kind == 0:
            words = words * draw.randrange(2, 6)
        elif kind == 1:
            words += draw.choices("abcdefgh", k=draw.randrange(1, 30))
        elif kind == 2:
            words = words[draw.randrange(len(words)) :] + words + words[: draw.randrange(len(words)) + 1]
        else:
            words[draw.randrange(len(words))] = "x"
        if draw.random() < 0.1:
            break
    return words[:900]


def test_runs_match_a_full_search():
    draw = random.Random(11)
    texts = [random_words(draw) for _ in range(700)]
    texts += [["a"] * n for n in (23, 24, 400)] + [(["a"] * 13 + ["b"]) * n for n in (2, 3, 9)]
    # Long blocks that each come several times inside one period.
    a, b = [f"a{k}" for k in range(30)], [f"b{k}" for k in range(25)]
    texts += [(a + a + a + b + b + b + a + b) * 3, (a + b + a + a + b) * 4 + a]
    got = list(periodic.text_runs([" ".join(words) for words in texts]))
    some = 0
    for words, (count, runs, short) in zip(texts, got, strict=True):
        want = all_runs(words)
        assert runs == want, words
        gone = {k for s, n, p in want for k in range(s + p, s + n)}
        assert count == len(words) and short == " ".join(w for k, w in enumerate(words) if k not in gone)
        some += bool(want)
    assert some > 300


def test_classes_cover_all_periods_with_guaranteed_grams():
    classes = list(periodic.period_classes(100_000))
    assert [c[0] for c in classes[1:]] == [c[1] + 1 for c in classes[:-1]] and classes[-1][1] >= 100_000
    for first, last, gram in classes:
        assert all(gram <= max(24, 3 * p) - p for p in (first, last)) and gram >= last
    assert len(classes) < 30


def test_long_texts_have_few_seeds():
    one = np.full(300_000, 7, np.uint64)
    assert periodic.find_runs(one) == [(0, 300_000, 1)]
    words = np.random.default_rng(3).integers(0, 2**40, 50_000).astype(np.uint64)
    assert periodic.find_runs(np.concatenate([words] * 4)) == [(0, 200_000, 50_000)]


def test_odd_rows(spark):
    say = "one two three " * 9
    rows = [(1, None), (1, None), (None, ""), (2, " \t\n"), (3, say), (3, say), (4, "One " + "one " * 30), (5, "é\u00a0b\n" * 24)]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, runs int")
    found = periodic.collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "n_words", "collapsed"]
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 0, [], "")] * 2 + [(None, 0, [], ""), (2, 0, [], "")] + [(3, 27, [(0, 27, 3)], "one two three")] * 2
        + [(4, 31, [(1, 30, 1)], "One one"), (5, 24, [(0, 24, 1)], "é\u00a0b")],
        key=str,
    )
    assert periodic.collapse_runs(docs.where("false")).count() == 0
