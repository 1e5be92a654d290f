"""Fill-in-the-middle texts against a plain version, and the way back."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from lendscope.llm import infill


def plainly(doc_id, text):
    """The same rearrangement by splitting the text into a list of units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_unit_is_found_by_its_number():
    for text in ["", "a", "ab", " ", "a b", "é日本 語\n\n<P", "word " * 3000, "x" * 100_000, "🙂a" * 500]:
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
        found = infill.SkipList(text)
        places = [0]
        for unit in units:
            places.append(places[-1] + len(unit))
        assert found.size == len(units)
        assert [found.place(k) for k in range(len(units) + 1)] == places


def test_texts_match_plain_python_and_can_be_restored(spark):
    letters = random.Random(5)
    rows = [(k, "".join(letters.choices("abAZ é日🙂\n.<>PSM", k=letters.randrange(60)))) for k in range(500)]
    rows += [(7, "twice"), (7, "twice"), (None, "without an id"), (600, None), (601, ""), (602, "a <S> b"), (603, "long text, " * 50_000)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, form string")
    found = infill.fill_in_middle(docs).withColumn("back", infill.restored())
    assert found.columns == ["doc_id", "text", "form", "units", "prefix_chars", "middle_chars", "back"]
    got = sorted(map(tuple, found.select("doc_id", "units", "form", "prefix_chars", "middle_chars", "text", "back").collect()), key=str)
    assert got == sorted(((k, *plainly(k, text), text or "") for k, text in rows), key=str)
    assert {row[2] for row in got} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.where("false")).count() == 0
    assert docs.select(F.lit("a").alias("doc_id"), "text").transform(infill.fill_in_middle).count() == len(rows)
