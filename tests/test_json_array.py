"""JSON array files read in splits, against a whole-file parser."""

import json
import random
import tempfile

import pytest

from lendscope.sources.json_array import read_json_array


@pytest.fixture
def small_splits(spark):
    """Splits of 50 bytes, so that elements lie across two or more."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def put(text, name="a.json", folder=None):
    folder = folder or tempfile.mkdtemp(prefix="json-array-")
    with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
        out.write(text)
    return folder


def objects(draw, n):
    """Made-up records whose strings are full of braces, brackets, quotes and escapes."""
    parts = ["{", "}", "[", "]", ",", '"', "\\", "}, {", "é", "\n", " ", "a", '\\"', "🙂"]

    def text():
        return "".join(draw.choices(parts, k=draw.randrange(9)))

    return [
        {"loan_id": k, text(): [text() for _ in range(draw.randrange(4))], "more": {text(): [{}, {"x": text()}]}}
        for k in range(n)
    ]


def test_many_splits_give_the_same_elements(spark, small_splits):
    draw = random.Random(4)
    folder, want = None, []
    for name in ("a.json", "b.json", "c.json"):
        records = objects(draw, 15)
        space = [draw.choice(["", " ", "\n", "\r\n\t"]) for _ in range(31)]
        body = ",".join(space.pop() + json.dumps(r, ensure_ascii=draw.random() < 0.5, indent=draw.choice([None, 1])) + space.pop() for r in records)
        folder = put(f"\n [{body}]{space.pop()}", name, folder)
        want += records
    found = read_json_array(spark, folder)
    rows = found.orderBy("pos").collect()
    assert [json.loads(r.record) for r in rows] == want
    assert len({r.pos for r in rows}) == len(want)


def test_one_long_element_over_many_splits(spark, small_splits):
    record = {"loan_id": 1, "lender_ids": [f"}}{k}" for k in range(300)]}
    [row] = read_json_array(spark, put(json.dumps([record]))).collect()
    assert json.loads(row.record) == record


@pytest.mark.parametrize("text", ["[]", " [\n] \n"])
def test_empty_array(spark, text):
    assert read_json_array(spark, put(text)).count() == 0


def test_cut_off_files_fail_wherever_they_end(spark):
    text = json.dumps([{"a": "}"}, {"b": {}}])
    for end in range(len(text)):
        with pytest.raises(Exception):
            read_json_array(spark, put(text[:end])).collect()


@pytest.mark.parametrize("text", ['[{"a": 1} {"a": 2}]', '[1, {"a": 1}]', '{"a": 1}', '[{"a": 1},]', '[{"a": 1}] {"a": 2}', '[{"a": 1}]]', "[[]]"])
def test_other_files_fail(spark, text):
    with pytest.raises(Exception):
        read_json_array(spark, put(text)).collect()
