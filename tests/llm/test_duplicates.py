"""Near duplicates, repeated passages and benchmark leaks against brute force on built texts."""

import random

import pytest
from pyspark.sql import functions as F

from lendscope.llm import components, decontaminate, neardup, substrings

SCHEMA = "doc_id long, text string, text_hash string"  # the last column clashes with a name used inside
pick = random.Random(3)
WORDS = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(3000)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_groups_match_all_pairs(spark):
    # Made-up texts: families of edited copies, exact copies, odd rows.
    texts = []
    for family in range(12):
        words = prose(150, family).split()
        for copy in range(8):
            changed = list(words)
            for at in random.Random(copy).sample(range(150), copy % 5):
                changed[at] = "edit" + str(copy)
            texts.append(" ".join(changed))
    texts += [None, "", " \n ", "two words", "Two Words", prose(30_000, 99)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = neardup.near_duplicates(spark.createDataFrame(rows, SCHEMA), width=4).collect()
    sets = [shingles(t, 4) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }


def test_a_crowd_of_copies_is_one_group(spark, monkeypatch):
    monkeypatch.setattr(neardup, "REGION_NODES", 200)
    # Made-up texts that differ in one number.
    form = prose(400, 5)
    rows = [(i, f"{form} {i} {form[::-1]}", "x") for i in range(300)]
    found = neardup.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {r.component_id for r in found.collect()} == {0}


def test_closer_copies_hide_no_link(spark):
    # Made-up texts: pairs of versions just similar enough, with closer copies of each.
    rows = []
    for family in range(30):
        old = prose(200, 100 + family).split()
        new = old[:100] + ["new"] * 18 + old[118:]
        for version in (old, new):
            for copy in range(12):
                at = 5 + 15 * (copy % 6)
                changed = version[:at] + [f"copy{copy}"] + version[at + 1 :]
                rows.append((len(rows), " ".join(changed if copy else version), "x"))
    found = neardup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 24 * 24 for i in range(len(rows))}


def test_a_version_beside_a_crowd_is_found(spark, monkeypatch):
    monkeypatch.setattr(neardup, "REGION_NODES", 64)
    monkeypatch.setattr(neardup, "CELL_NODES", 32)
    # Made-up texts: many copies that differ in their last word, and versions just similar enough.
    form = prose(400, 6).split()
    rows = [(i, " ".join([*form, str(i)]), "x") for i in range(300)]
    for k in range(60):
        rows.append((300 + k, " ".join([*form[: 5 * k], *prose(36, 700 + k).split(), *form[5 * k + 36 :]]), "x"))
    found = neardup.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {r.component_id for r in found.collect()} == {0}


def test_one_row_stays_of_repeated_rows(spark):
    # Made-up rows: the same row twice, an id with two texts, missing ids.
    rows = [(1, prose(50, 1), "x")] * 2 + [(2, prose(50, 2), "x"), (2, prose(50, 3), "x")]
    rows += [(None, prose(50, k), "x") for k in (4, 5, 6, 6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = neardup.one_per_group(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted({str(r) for r in docs.collect()})
    assert neardup.one_per_group(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (7, 7), (None, 3)], "a long, b long")
    assert {(r.node, r.root) for r in components.connected_components(links, "a", "b").collect()} >= {(k, 0) for k in range(1, 200)}


def test_passages_are_cut_from_later_documents_only(spark):
    shared = prose(80, 50)
    rows = [(1, f"{prose(60, 51)} {shared} {prose(40, 52)}", "x"), (2, f"{prose(33, 53)} {shared} {prose(70, 54)}", "x"),
            (3, prose(200, 55), "x"), (4, None, "x"), (5, "", "x"), (3, f"{shared} {shared}", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    cut = substrings.without_repeats(docs)
    got = {(r.doc_id, r.removed_chars and r.removed_chars > 0): r.text for r in cut.collect()}
    assert cut.columns == [*docs.columns, "removed_chars"]
    assert got[1, False] == rows[0][1] and got[3, False] == rows[2][1] and got[4, None] is None
    left = got[2, True].split()
    assert left[:33] == rows[1][1].split()[:33] and left[-70:] == rows[1][1].split()[-70:]
    assert len(left) < 33 + 70 + 40
    assert substrings.repeated_passages(docs.limit(0)).count() == 0


def test_every_passage_of_fifty_words_is_found(spark):
    rows = []
    for k in range(400):
        shared = prose(50, 1000 + k)
        rows += [(2 * k, f"{prose(30, 2000 + k)} {shared} {prose(30, 3000 + k)}", "x"),
                 (2 * k + 1, f"{prose(41, 4000 + k)}\n{shared}\n{prose(20, 5000 + k)}", "x")]
    found = substrings.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.first_doc_id) for r in found) == [(2 * k + 1, 2 * k) for k in range(400)]
    for r in found:
        assert rows[r.doc_id][1][r.start : r.start + r.size] in rows[r.first_doc_id][1]


def plain_distance(item, words):
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    for seed in range(300):
        r = random.Random(seed)
        item, words = r.choices(range(4), k=r.randint(1, 80)), r.choices(range(4), k=r.randint(0, 90))
        assert decontaminate.edit_distance(item, words)[0] == plain_distance(item, words)


@pytest.mark.parametrize("edits,caught", [(0, True), (4, True), (12, False)])
def test_leaks_with_edits(spark, edits, caught):
    item = prose(30, 70).split()
    changed = list(item)
    for at in random.Random(edits).sample(range(30), edits):
        changed[at] = "other"
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "the")], "item_id long, text string")
    rows = [(1, f"{prose(100, 71)}, {' '.join(changed).upper()}! {prose(100, 72)}", "x"), (2, "the " + prose(90, 73), "x"), (3, None, "x"), (4, "", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()] == [(1, 1)] * caught
    clean = decontaminate.without_leaks(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [1, 2, 3, 4][caught:]
    assert decontaminate.without_leaks(docs, benchmark.limit(0)).where(F.col("doc_id") > 0).count() == 4
