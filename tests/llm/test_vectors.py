"""Near-duplicate vectors against all cosines."""

import numpy as np
import pytest

from lendscope.llm import vectors


def by_brute_force(rows, cosine=0.9):
    """``{(vec_id, row): (n_links, component_id)}`` from the whole matrix of cosines."""
    good = [k for k, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    links = {k: set() for k in range(len(rows))}
    for size in {len(rows[k][1]) for k in good}:
        own = [k for k in good if len(rows[k][1]) == size]
        units = np.array([rows[k][1] for k in own], float)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        for i, j in zip(*np.nonzero(units @ units.T >= cosine), strict=True):
            if i != j:
                links[own[i]].add(own[j])
    found = []
    for k, (vec_id, _) in enumerate(rows):
        seen, stack = {k}, [k]
        while stack:
            new = links[stack.pop()] - seen
            seen |= new
            stack += new
        found.append((vec_id, len(links[k]), min(rows[x][0] for x in seen)))
    return sorted(found)


def made_up(seed, size, spread):
    """Random vectors, with groups of copies that lie ``spread`` around a common one."""
    random = np.random.default_rng(seed)
    rows = [random.standard_normal(size) for _ in range(600)]
    for members in (2, 2, 3, 5, 40, 300):
        middle = random.standard_normal(size)
        middle /= np.linalg.norm(middle)
        rows += [middle + random.standard_normal(size) * spread / np.sqrt(size) for _ in range(members)]
    rows += rows[-2:] + rows[:1] * 3
    return [(int(k), [float(x) for x in v]) for k, v in zip(random.permutation(len(rows)), rows, strict=True)]


@pytest.mark.parametrize("spread", [0.1, 0.33])
def test_links_match_brute_force(spark, monkeypatch, spread):
    # Small cells, so that crowded ones are cut and compared in blocks.
    monkeypatch.setattr(vectors, "CELL", 64)
    rows = made_up(int(100 * spread), 64, spread)
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = found.collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == by_brute_force(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0])]
    rows += [(7, [1e300, 1e300]), (8, [1e-300, 1e-300]), (9, [-1.0, -1.0]), (10, [1.0]), (11, [5.0]), (12, [1.0, 1.0]), (12, [1.0, 1.0])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, node int")
    got = sorted(map(tuple, vectors.near_duplicate_vectors(docs).select("vec_id", "n_links", "component_id").collect()))
    assert got == [(k, 0, k) for k in range(1, 7)] + [(7, 3, 7), (8, 3, 7), (9, 0, 9), (10, 1, 10), (11, 1, 10), (12, 3, 7), (12, 3, 7)]
    assert vectors.near_duplicate_vectors(docs.where("false")).count() == 0


def test_estimates_are_unbiased_and_bounded():
    random = np.random.default_rng(1)
    units = random.standard_normal((400, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    codes, factors = vectors.encode(units)
    guess, spread = vectors.estimates(codes, factors, units)
    off = guess - units @ units.T
    assert abs(off.mean()) < 0.001 and (np.abs(off) < vectors.ESTIMATE_SPREAD * spread[:, None] + 1e-5).mean() > 0.9999
