"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes good, bad or not at all.
How far each rule can be trusted is estimated from how the rules agree, by
expectation-maximisation over the counts of all vote patterns; a text's votes
then give the probability that it is good.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.session import new_work_dir
from lendscope.sinks.tables import write_table

WHITE = r"[\x20\x09-\x0D]+"
ROUNDS = 25
#: Rules are written so as to spare good texts: this share of a rule's votes on them is
#: expected to be right, with a weight of so many times all texts.
FAIRNESS = 0.999
BELIEF = 5.0

#: A rule votes bad (-1) where the first condition holds, good (1) where the second does.
RULES: dict[str, tuple[str, str]] = {
    "length": ("n_words < 10", "n_words >= 50"),
    "word_length": ("word_chars < 2.5 * n_words or word_chars > 12 * n_words", "word_chars between 3 * n_words and 9 * n_words"),
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0"),
    "repeated_words": ("n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words"),
    "capitals": ("n_capitals > 0.3 * word_chars", "n_capitals <= 0.1 * word_chars"),
}


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` with counts over each whole text; null counts as empty.

    ``n_repeat_words`` are the words in three-word runs that occur twice or
    more in the text; ``n_dup_lines`` the lines with a word that equal an
    earlier line.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n", -1), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))

    def chars(pattern: str) -> Column:
        """How many characters are left without those of a pattern."""
        return F.length(F.regexp_replace("text", pattern, ""))

    base = text.select(
        "doc_id",
        chars(WHITE).alias("word_chars"),
        chars(r"[^#*$%&|<>]+").alias("n_symbols"),
        chars(r"[^\p{Lu}]+").alias("n_capitals"),
        lines.alias("lines"),
        F.array_remove(F.split("text", WHITE), "").alias("words"),
    )
    runs = F.transform("words", lambda w, k: F.xxhash64(w, F.get("words", k + 1), F.get("words", k + 2)))
    hashed = base.select(
        "*",
        F.size("words").alias("n_words"),
        F.slice(runs, 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("hashes"),
    ).drop("words")
    # Most texts repeat no run; the others are sorted, with each run's place in its hash's last bits.
    bits = F.length(F.bin(F.col("n_words")))
    place = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    placed = F.transform("hashes", lambda h, k: h.bitwiseAND(F.bitwise_not(F.col("place"))).bitwiseOR(k.cast("long")))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    none = F.array().cast("array<long>")
    marked = hashed.withColumn("place", place)
    sorted_runs = marked.withColumn("runs", F.when(repeats, F.sort_array(placed)).otherwise(none)).drop("hashes")

    def same(run: Column, other: Column) -> Column:
        return (run.bitwiseXOR(F.get("runs", other)) <= F.col("place")) & (run.bitwiseXOR(F.get("runs", other)) >= 0)

    # Equal runs are neighbours now; those with an equal one are left, in text order.
    equal = F.filter("runs", lambda r, k: same(r, k + 1) | same(r, k - 1))
    again = sorted_runs.withColumn(
        "again", F.sort_array(F.transform(equal, lambda r: r.bitwiseAND(F.col("place"))))
    ).drop("runs")
    # Each such run adds the words that the one before it doesn't hold already.
    gaps = F.transform("again", lambda k, at: F.least(F.lit(3).cast("long"), F.coalesce(k - F.get("again", at - 1), F.lit(3).cast("long"))))
    return again.select(
        "doc_id",
        *[F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_capitals")],
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"),
    )


def votes(rules: dict[str, tuple[str, str]]) -> dict[str, Column]:
    """A vote for each rule: -1, 1, or 0 where it abstains."""
    return {
        name: F.when(F.expr(bad), F.lit(-1)).when(F.expr(good), F.lit(1)).otherwise(F.lit(0))
        for name, (bad, good) in rules.items()
    }


Trust = dict[str, tuple[float, float]]


def _weights(prior: float, trust: Trust) -> tuple[float, dict[str, dict[int, float]]]:
    """Log-odds of good: without any vote, and what each vote of each rule adds."""
    weights = {n: {1: math.log(g / (1 - b)), 0: 0.0, -1: math.log((1 - g) / b)} for n, (g, b) in trust.items()}
    return math.log(prior / (1 - prior)), weights


def estimate_trust(patterns: Iterable[tuple[Sequence[int], int]], names: Sequence[str]) -> tuple[float, Trust]:
    """The share of good texts, and for each rule how often its votes are right on good and on bad texts.

    ``patterns`` are the combinations of votes, in the order of ``names``, with
    their counts. To begin with, a text with any bad vote is probably bad;
    that rules seldom condemn a good text is a prior belief (``FAIRNESS``).
    """
    known = [(tuple(v), n, 0.2 if -1 in v else 0.95) for v, n in patterns]
    prior, trust = 0.5, dict.fromkeys(names, (0.5, 0.5))
    belief = 1.0 + BELIEF * sum(n for _, n, _ in known)
    for _ in range(ROUNDS):
        good = sum(n * p for _, n, p in known)
        prior = (good + 1) / (sum(n for _, n, _ in known) + 2)
        for k, name in enumerate(names):
            seen = {(1, 1): belief * FAIRNESS, (-1, 1): belief * (1 - FAIRNESS), (1, 0): 1.0, (-1, 0): 1.0}
            for v, n, p in known:
                if v[k]:
                    seen[v[k], 1] += n * p
                    seen[v[k], 0] += n * (1 - p)
            trust[name] = (seen[1, 1] / (seen[1, 1] + seen[-1, 1]), seen[-1, 0] / (seen[1, 0] + seen[-1, 0]))
        start, weights = _weights(prior, trust)
        odds = [start + sum(weights[m][x] for m, x in zip(names, v, strict=True)) for v, _, _ in known]
        known = [(v, n, 1 / (1 + math.exp(-o))) for (v, n, _), o in zip(known, odds, strict=True)]
    return prior, trust


def judge_quality(docs: DataFrame, rules: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id`` with all counts, a vote column for each rule, and ``quality``, the probability that a text is good.

    A row per row of ``docs``; null texts count as empty.
    """
    spark = docs.sparkSession
    rules = rules or RULES
    counted = write_table(text_counts(docs), new_work_dir(spark, "text-counts"))
    voted = counted.withColumns(votes(rules))
    # Three to the power of the rules: at most 729 rows for six rules, whatever the corpus.
    patterns = [(tuple(row)[:-1], row["count"]) for row in voted.groupBy(*rules).count().collect()]
    start, weights = _weights(*estimate_trust(patterns, list(rules)))
    odds = F.lit(start)
    for name, added in weights.items():
        odds = odds + F.when(F.col(name) == 1, added[1]).when(F.col(name) == -1, added[-1]).otherwise(0.0)
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds)))
