"""Allowing and blocking URLs, by rules and by templates of paths.

Rules name a host and the start of a path. Where none fits, the URL's path
template decides: for each host the paths form a tree; segments that vary
become wildcards, branches whose labelled pages are about as good as their
siblings' merge, and a template whose labelled pages are mostly bad is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.session import checkpoint_root

#: Levels of the tree; segments below it are never told apart.
DEPTH = 6
#: A segment keeps its name if it has this many URLs, until its labels have been looked at.
SEGMENT_URLS = 20
#: Branches merge unless their purity differs by more standard errors than this.
DIFFERENCE = 2.0
#: Labelled pages of average purity that each template is given on top of its own.
SMOOTHING = 10
LEAST_PURITY = 0.5


def host_of(url: str | Column) -> Column:
    """The host, A-Z lower-cased; empty for null and without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, upper, upper.lower()), F.lit(""))


def path_of(url: str | Column) -> Column:
    """The path after the host, without query and fragment; empty where the host's ``://`` is missing."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of the ``(allow or block, host/path)`` rules that fits columns ``host`` and ``path``, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, rest = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(said)).otherwise(verdict)
    return rule, verdict


def path_templates(urls: DataFrame) -> DataFrame:
    """``urls`` with ``template``: the path with ``*`` for segments that vary.

    Reads the columns ``host`` and ``path``. An empty path has an empty template.
    """
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = urls.withColumns({"_parts": parts, "template": F.lit("")})
    for level in range(DEPTH):
        rows = rows.withColumn("_part", F.get("_parts", F.lit(level)))
        # Written out at each level: the plan would double with every use otherwise.
        branches = (
            rows.where("_part is not null")
            .groupBy("host", "template", "_part")
            .agg(F.count(F.lit(1)).alias("_n"))
            .checkpoint()
        )
        named = branches.where(F.col("_n") >= SEGMENT_URLS).select("host", "template", "_part", F.lit(True).alias("_named"))
        part = F.when(F.col("_named"), F.col("_part")).when(F.col("_part").isNotNull(), F.lit("*"))
        rows = rows.join(named, ["host", "template", "_part"], "left").withColumn(
            "template", F.concat("template", F.coalesce(F.concat(F.lit("/"), part), F.lit("")))
        ).drop("_named")
    deeper = F.when(F.size("_parts") > DEPTH, F.lit("/**")).otherwise(F.lit(""))
    return rows.withColumn("template", F.concat("template", deeper)).drop("_parts", "_part")


def template_purity(rows: DataFrame) -> DataFrame:
    """``(host, template, merged, purity)`` from rows ``(host, template, good)``; ``good`` is null without a label.

    ``merged`` is the template after merging; ``purity`` is its share of good
    labelled pages, smoothed towards that of all pages.
    """
    counts = rows.groupBy("host", "template").agg(
        F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0)).alias("g")
    )
    merged = counts.withColumn("merged", F.col("template")).checkpoint()
    overall = merged.agg(F.coalesce(F.try_divide(F.sum("g"), F.sum("n")), F.lit(1.0)).alias("average"))
    for level in range(DEPTH, 0, -1):
        # The same template with a wildcard at this level: what the branch would merge into.
        wide = F.regexp_replace("merged", rf"^((?:/[^/]+){{{level - 1}}})/[^/]+", "$1/*")
        own = merged.groupBy("host", "merged").agg(F.sum("n").alias("own_n"), F.sum("g").alias("own_g"))
        own = own.withColumn("wide", wide).checkpoint()
        pooled = own.groupBy("host", "wide").agg(F.sum("own_n").alias("all_n"), F.sum("own_g").alias("all_g"))
        share = (F.col("all_g") + 1) / (F.col("all_n") + 2)
        apart = F.abs(F.col("own_g") - F.col("own_n") * share) > DIFFERENCE * F.sqrt(F.col("own_n") * share * (1 - share))
        moves = own.join(pooled, ["host", "wide"]).select(
            "host", "merged", F.when(apart, F.col("merged")).otherwise(F.col("wide")).alias("next")
        )
        merged = merged.join(moves, ["host", "merged"]).drop("merged").withColumnRenamed("next", "merged").checkpoint()
    sums = merged.groupBy("host", "merged").agg(F.sum("n").alias("n"), F.sum("g").alias("g"))
    purity = (F.col("g") + SMOOTHING * F.col("average")) / (F.col("n") + SMOOTHING)
    sums = sums.crossJoin(F.broadcast(overall)).select("host", "merged", purity.alias("purity"))  # one row
    return merged.select("host", "template", "merged").join(sums, ["host", "merged"])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], good: str | Column) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``template``, ``purity``, ``rule`` and ``verdict`` (replaced where they exist).

    ``good`` says whether a page's content is known to be good or bad; null: unknown.
    Null URLs and those without ``://`` have empty hosts and paths, and are
    judged together as one template. Repeated rows stay.
    """
    checkpoint_root(pages.sparkSession)
    urls = pages.withColumns({"host": host_of("url"), "path": path_of("url"), "_good": F.col(good) if isinstance(good, str) else good})
    rows = path_templates(urls)
    known = template_purity(rows.select("host", "template", F.col("_good").alias("good"))).select(
        "host", "template", F.col("merged").alias("_merged"), F.col("purity").alias("_purity")
    )
    rule, verdict = matching_rule(rules)
    method = F.when(F.col("_purity") < LEAST_PURITY, F.lit("block")).otherwise(F.lit("allow"))
    return (
        rows.join(known, ["host", "template"])
        .withColumns({"rule": rule, "verdict": F.coalesce(verdict, method), "template": F.col("_merged"), "purity": F.col("_purity")})
        .drop("_merged", "_purity", "_good")
    )
