"""Token ids of texts, as ``tokenizers`` gives them for a tokenizer's JSON file.

Most time goes into byte-level vocabularies, for which ``tiktoken`` finds the
same ids several times faster. It is given the vocabulary of the JSON file,
and only texts that it reads the same way: very long words or white space,
which it can't handle, and some control characters are left to ``tokenizers``,
as are all texts where the file describes another kind of tokenizer.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np

#: How byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer words and runs of white space are left to ``tokenizers``.
LONGEST = 1000

_UNUSUAL = re.compile(r"[\x1c-\x1f\x85]|\s{%d}" % LONGEST)


def byte_names() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _fast(path: str):
    """A ``tiktoken`` encoding with the ids of the JSON file, or none where it would differ."""
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    model, cut, added = whole["model"], whole.get("pre_tokenizer") or {}, whole.get("added_tokens") or []
    plain = (
        whole.get("normalizer") is None
        and (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex", True)) == ("ByteLevel", False, True)
        and model.get("type") == "BPE"
        and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
        and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
    )
    if not plain:
        return None
    special = {t["content"]: t["id"] for t in added}
    names = byte_names()
    ranks = {bytes(names[c] for c in token): k for token, k in model["vocab"].items() if token not in special}
    merged = [ranks[bytes(names[c] for part in (m.split(" ") if isinstance(m, str) else m) for c in part)] for m in model["merges"]]
    if len(ranks) != 256 + len(merged) or any(a >= b for a, b in zip(merged, merged[1:])):
        return None  # ids don't follow the order of merges
    import tiktoken

    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Ids of texts by the tokenizer at ``path``, without special tokens around them."""

    def __init__(self, path: str):
        self.path = path
        self.fast = _fast(path)

    @cached_property
    def exact(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def ids(self, text: str) -> np.ndarray:
        if self.fast and not _UNUSUAL.search(text) and max(map(len, text.split()), default=0) <= LONGEST:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        [found] = self.exact.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, np.uint32)
