"""From raw documents to packed training sequences.

Each stage gets all documents that the one before kept, as Parquet, and
returns documents with the same columns; the last one returns packed tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import decontaminate, langid, neardup, packing, substrings
from lendscope.session import new_work_dir
from lendscope.sinks.tables import write_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without text in any language; fills in languages that are missing.

    Without any language to learn from, all documents with letters stay.
    """
    model = langid.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = langid.identify_languages(docs, model).where(F.col("lang_pred") != langid.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return neardup.one_per_group(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; what has no text left goes."""
    short = substrings.without_repeats(docs).where(
        (F.col("removed_chars") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return short.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids with their place in sequences of 2,048 tokens."""
    pieces, places = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.join(places, "row").drop("row")


STAGES = [
    ("languages", known_languages),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark leaks", unseen_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), new_work_dir(spark, name.replace(" ", "-")))
    return docs
