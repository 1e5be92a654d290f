"""The operators over the stored tables of a folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import (
    decontaminate,
    extract,
    infill,
    langid,
    neardup,
    packing,
    quality_net,
    quality_rules,
    sharding,
    substrings,
    urls,
    vectors,
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are 80% alike or more."""
    found = neardup.near_duplicates(read(spark, data_dir, "documents"), width=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = langid.fit_languages(docs.where(~langid.held_out("doc_id")))
    found = langid.identify_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", langid.held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that a document shares with an earlier one, by position in its text."""
    return substrings.repeated_passages(read(spark, data_dir, "documents")).drop("text_hash")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the number of edited words."""
    found = decontaminate.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.drop("text_hash")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = langid.held_out("doc_id")
    labels = read(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    scored = quality_net.score_quality(docs, quality_net.fit_quality(docs.join(labels, "doc_id")))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every stored page, without what surrounds it."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    weights = extract.fit_extraction(pages, read(spark, data_dir, "documents"))
    return extract.extract_text(pages, weights).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces, places = packing.pack(read(spark, data_dir, "documents"), tokenizer)
    digests = pieces.select("row", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return digests.join(places, "row").drop("row")


#: Known hosts and sections.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed; pages of labelled documents teach which templates are good."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    labels = read(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("shown")).agg(F.min("quality").alias("quality"))
    shown = F.regexp_extract("url", r"/(\d{1,18})(?:\.\w+)?/?(?:[?#].*)?$", 1).try_cast("bigint")
    labelled = pages.withColumn("shown", shown).join(labels, "shown", "left")
    return urls.judge_urls(labelled, URL_RULES, F.col("quality") == 1).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of documents, clustered by language, source, length and id at once."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    by = [sharding.sortable("lang"), sharding.sortable("source"), F.col("size"), F.col("doc_id")]
    return sharding.shard_rows(docs, by, ["doc_id", "text_crc32", "size"], 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the base rules and are probably good by all rules' votes."""
    judged = quality_rules.judge_quality(read(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, as digests of the new and the restored text."""
    found = infill.fill_in_middle(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(infill.restored(), 256).alias("restored_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vectors with their links to others at a cosine of 0.9 or more, and one row kept of each group."""
    return vectors.near_duplicate_vectors(read(spark, data_dir, "embeddings"))
