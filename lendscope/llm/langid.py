"""Language identification by cross-parsing.

For each language a suffix automaton is built over a sample of its text. A
new text is cut greedily into the longest phrases that occur in that sample;
the language that needs the fewest phrases per character explains the text
best. The automata are stored as dense tables, so a worker follows thousands
of text segments through all languages at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.hashing import SLAB_BYTES

UNKNOWN = "und"
#: Characters of sample text for each language, and the most taken from one document.
SAMPLE_CHARS = 20_000
CHARS_PER_DOCUMENT = 400
#: Codes for the letters of each language's automaton. Where it has more letters, rare ones share the last codes.
ALPHABET, SHARED = 250, 50
#: Texts are followed in segments of this many characters; a phrase ends with its segment.
SEGMENT = 256

# A letter that a language's sample lacks ends every phrase.
_SPACE, _UNSEEN, _PAD, _FIRST = range(4)


def suffix_automaton(codes: Iterable[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a sequence; state 0 is the empty match."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new, state = len(step), last
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and code not in step[state]:
            step[state][code] = new
            state = link[state]
        if state >= 0:
            after = step[state][code]
            if length[state] + 1 == length[after]:
                link[new] = after
            else:
                copy = len(step)
                step.append(dict(step[after]))
                link.append(link[after])
                length.append(length[state] + 1)
                while state >= 0 and step[state].get(code) == after:
                    step[state][code] = copy
                    state = link[state]
                link[after] = link[new] = copy
        last = new
    return step


@dataclass(frozen=True)
class LanguageModel:
    """The automata of all languages in one table, with the codes of characters."""

    languages: list[str]
    #: Codes of characters that all languages share, and the letters they stand for in each one.
    codes: np.ndarray
    letters: np.ndarray
    roots: np.ndarray
    #: For (state, character): twice the row of the next state, plus one where a new phrase begins.
    table: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, str]) -> LanguageModel:
        """Build the automata from sample text by language."""
        samples = {lang: text.lower() for lang, text in sorted(samples.items())}
        seen = sorted({c for text in samples.values() for c in text if c.isalpha()})
        codes = np.zeros(0x110000, np.uint16)
        codes[[k for k in range(0x110000) if chr(k).isalpha()]] = _UNSEEN
        for k, char in enumerate(seen):
            codes[[ord(char), *(ord(c) for c in {char.upper()} if len(c) == 1)]] = _FIRST + k
        letters = np.full((len(samples), _FIRST + len(seen)), _UNSEEN, np.uint8)
        letters[:, :_FIRST] = range(_FIRST)
        width = _FIRST + min(ALPHABET, max((len(set(filter(str.isalpha, t))) for t in samples.values()), default=0))
        roots, tables, size = [], [np.zeros((0, width), np.int64)], 0
        for own, text in zip(letters, samples.values(), strict=True):
            found = Counter(c for c in text if c.isalpha()).most_common()
            place = np.arange(len(found))
            place = np.where(place < ALPHABET, place, ALPHABET - SHARED + place % SHARED)
            own[codes[[ord(c) for c, _ in found]]] = _FIRST + place
            steps = suffix_automaton(own[encode(text, codes)].tolist())
            table = np.zeros((len(steps), width), np.int64)
            # A missing step ends the phrase; the next one starts with this character.
            table[:] = 2 * size * width + 1
            for code, after in steps[0].items():
                table[:, code] = 2 * (size + after) * width + 1
            for state, row in enumerate(steps):
                for code, after in row.items():
                    table[state, code] = 2 * (size + after) * width + (state == 0)
            table[:, _PAD] = 2 * (size + np.arange(len(steps))) * width
            roots.append(size * width)
            tables.append(table)
            size += len(steps)
        return cls(list(samples), codes, letters, np.array(roots, np.int64), np.concatenate(tables).ravel().astype(np.int32))

    def phrases(self, segments: np.ndarray) -> np.ndarray:
        """Phrases by segment and language, for coded segments of equal length."""
        state = np.repeat(self.roots.astype(np.int32)[:, None], len(segments), axis=1)
        count = np.zeros(state.shape, np.int32)
        for column in np.ascontiguousarray(segments.T):
            after = self.table.take(state + self.letters[:, column])
            count += after & 1
            state = after >> 1
        return count.T

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and how clearly it leads, from 0.5 to 1 (0: no letters)."""
        coded = [encode(text or "", self.codes) for text in texts]
        pieces = [-(-len(c) // SEGMENT) for c in coded]
        segments = np.full((sum(pieces), SEGMENT), _PAD, np.uint16)
        flat, at = segments.reshape(-1), 0
        for c, n in zip(coded, pieces, strict=True):
            flat[at : at + len(c)] = c
            at += n * SEGMENT
        sums = np.zeros((len(segments) + 1, len(self.languages)), np.int64)
        np.cumsum(self.phrases(segments), axis=0, out=sums[1:])
        ends = np.cumsum(pieces)
        found, scores = [], []
        for c, a, b in zip(coded, ends - pieces, ends, strict=True):
            if not self.languages or not (c > _SPACE).any():
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            need = sums[b] - sums[a]
            order = np.argsort(need, kind="stable")
            found.append(self.languages[order[0]])
            scores.append(float(need[order[1]] / (need[order[0]] + need[order[1]])) if len(order) > 1 else 1.0)
        return found, scores


def encode(text: str, codes: np.ndarray) -> np.ndarray:
    """Codes of a text's letters, with one space for whatever stands between words."""
    coded = codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = coded != _SPACE
    keep[1:] |= coded[:-1] != _SPACE
    return coded[keep]


def fit_languages(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn from rows ``(doc_id, text, lang)``; rows without a text or language teach nothing.

    Without any such row the model knows no language and finds every text ``und``.

    The sample is bounded: for each language about ``sample_chars`` characters,
    the first few hundred of documents drawn by a hash of their id.
    """
    known = labelled.where("text is not null and lang is not null")
    counts = known.groupBy("lang").count()
    wanted = 2 * sample_chars // CHARS_PER_DOCUMENT
    drawn = (
        known.join(F.broadcast(counts), "lang")  # a row for each language
        .where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.col("count")) < wanted)
        .select("lang", F.xxhash64("doc_id", "text"), F.substring("text", 1, CHARS_PER_DOCUMENT))
    )
    samples: dict[str, str] = {}
    for lang, _, text in sorted(map(tuple, drawn.collect())):
        if len(samples.setdefault(lang, "")) < sample_chars:
            samples[lang] += text + "\n"
    return LanguageModel.fit({lang: text for lang, text in samples.items() if any(map(str.isalpha, text))})


def identify_languages(docs: DataFrame, model: LanguageModel, text: str | Column = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``lang_score`` (replaced where they exist).

    Whole texts count. A null text and one without letters are ``und`` with
    score 0; ties go to the alphabetically first language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts):
        import pandas as pd

        found: list[str] = []
        scores: list[float] = []
        batch: list[str | None] = []
        size = 0
        for value in [*texts, None]:
            batch.append(value)
            size += len(value or "")
            if size > SLAB_BYTES:
                for out, new in zip((found, scores), shared.value.predict(batch), strict=True):
                    out.extend(new)
                batch, size = [], 0
        for out, new in zip((found, scores), shared.value.predict(batch), strict=True):
            out.extend(new)
        return pd.DataFrame({"lang": found[:-1], "score": scores[:-1]})

    guess = docs.withColumn("_guess", predict(text))
    return guess.withColumns({"lang_pred": F.col("_guess.lang"), "lang_score": F.col("_guess.score")}).drop("_guess")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))
