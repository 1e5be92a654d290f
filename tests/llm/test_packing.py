"""Tokens, the packing plan and places in sequences."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from lendscope.llm import packing, tokens


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_pieces_have_the_tokenizers_ids(spark, folder):
    # Made-up texts of odd characters, one with an end mark written out and one with a very long run of spaces.
    theirs = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pick = random.Random(1)
    odd = " \n\t\r\x0b\x0c\x1c\x1f\x85\xa0 　ab'sZ9.,-é漢字ß½²\U0001f600<|endoftext|>"
    texts = ["", "  a  b ", "a <|endoftext|> b", " " * 1_000_000, *("".join(pick.choices(odd, k=40)) for _ in range(500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces, _ = packing.pack(docs, f"{folder}/byte_bpe_50k.json")
    got = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        got.setdefault(r.doc_id, []).extend(memoryview(r.ids).cast("I"))
    for k, text in enumerate(texts):
        assert got[k] == [*theirs.encode(text, add_special_tokens=False).ids, 0], repr(text[:50])
    assert 50256 in got[2]


def test_every_character_has_the_tokenizers_ids(folder):
    theirs = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ours = tokens.Encoder(f"{folder}/byte_bpe_50k.json")
    assert ours.fast
    chars = [chr(k) for k in range(0x110000) if not 0xD800 <= k < 0xE000]
    for k in range(0, len(chars), 64):
        # Each character after a letter, a space, a digit and another one like it.
        text = "".join(f"a{c} {c}1{c}{c}" for c in chars[k : k + 64])
        assert ours.ids(text).tolist() == theirs.encode(text, add_special_tokens=False).ids, hex(ord(chars[k]))
    for text in ["x" * 5000, "a" + "\n" * 5000, "it's IT'S '<|endoftext|>'s", "<|endoftext|", " <|endoftext|> "]:
        assert ours.ids(text).tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_other_kinds_of_tokenizers(folder):
    theirs = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    ours = tokens.Encoder(f"{folder}/word_bpe_49k.json")
    assert not ours.fast
    assert ours.ids("Some words, é 12").tolist() == theirs.encode("Some words, é 12", add_special_tokens=False).ids


def test_plan_places_every_document_once_in_few_sequences():
    pick = random.Random(2)
    lengths = Counter(min(2048, int(pick.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    runs = packing.plan(dict(lengths))
    placed = Counter()
    for repeats, chosen in runs:
        assert repeats > 0 and sum(chosen) <= 2048
        for length in chosen:
            placed[length] += repeats
    assert placed == lengths
    total = sum(k * n for k, n in lengths.items())
    assert sum(n for n, _ in runs) <= 1.01 * total / 2048 + 1


def test_packed_pieces_restore_the_documents(spark, folder):
    # Made-up rows: null, empty, long and repeated texts, a repeated and a missing id.
    texts = [(1, None), (2, ""), (3, "word " * 9000), (4, "a b"), (4, "a b"), (None, "c d e")]
    docs = spark.createDataFrame([(*t, 7) for t in texts], "doc_id long, text string, length int")
    pieces, places = packing.pack(docs, f"{folder}/byte_bpe_50k.json")
    rows = pieces.join(places, "row").collect()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    want = Counter((k, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (0,)) for k, t in texts if k != 3)
    got = Counter((r.doc_id, tuple(memoryview(r.ids).cast("I"))) for r in rows if r.doc_id != 3)
    assert got == want
    long = sorted((r.piece, r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == 3)
    assert [r[2] for r in long][1:] == [2048] * (len(long) - 1)
    assert list(memoryview(b"".join(r[3] for r in long)).cast("I")) == [*tokenizer.encode("word " * 9000, add_special_tokens=False).ids, 0]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_no_documents(spark, folder):
    pieces, places = packing.pack(spark.createDataFrame([], "doc_id long, text string"), f"{folder}/byte_bpe_50k.json")
    assert pieces.count() == places.count() == 0
