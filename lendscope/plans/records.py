"""Reports over the raw loan record kept in ``api_response``.

The record is parsed once per loan into a variant; keys, tags and languages
are exploded from it with built-in variant functions, so the work stays in
the JVM and is spread over the loans' partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions import json as J
from lendscope.operators.keys import join_on_keys
from lendscope.operators.shares import share


def _loans_per_year(loans: DataFrame) -> DataFrame:
    return loans.groupBy(F.year("posted_date").alias("year")).agg(F.count(F.lit(1)).alias("_year_loans"))


def api_response_key_inventory(loans: DataFrame) -> DataFrame:
    """Per posting year and top-level record key: loans having it, how many
    hold JSON null there, and the share of that year's loans."""
    entries = J.keep_last_of_repeated_keys(loans).select(
        F.year("posted_date").alias("year"),
        F.explode(J.as_map(J.parse_strict("api_response"))).alias("key", "value"),
    )
    # A record has each key once, and a loan one record.
    per_key = entries.groupBy("year", "key").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.is_variant_null("value")).alias("null_values")
    )
    return (
        join_on_keys(per_key, _loans_per_year(loans), ["year"])
        .select("year", "key", "loans", "null_values", share("loans", "_year_loans").alias("share"))
        .orderBy(F.asc_nulls_last("year"), "key")
    )


def loan_tags_by_year(loans: DataFrame) -> DataFrame:
    """Loans per tag name and posting year, and their share of the year's loans."""
    names = F.transform(
        J.as_array(J.parse_strict("api_response"), "$.tags"), lambda t: F.try_variant_get(t, "$.name", "string")
    )
    # A tag listed twice in one record still counts once for that loan.
    tags = J.keep_last_of_repeated_keys(loans).select(
        F.year("posted_date").alias("year"), F.explode(F.array_distinct(names)).alias("tag")
    )
    per_tag = tags.where(F.col("tag").isNotNull()).groupBy("year", "tag").agg(F.count(F.lit(1)).alias("loans"))
    return (
        join_on_keys(per_tag, _loans_per_year(loans), ["year"])
        .select("year", "tag", "loans", share("loans", "_year_loans").alias("share"))
        .orderBy(F.asc_nulls_last("year"), "tag")
    )


def loan_description_languages(loans: DataFrame) -> DataFrame:
    """Loans per country and description language, with the mean length (in
    code points) of that language's description text where it is a string.

    A record without a languages array counts under the language NULL.
    """
    v = J.parse_strict("api_response")
    recs = J.keep_last_of_repeated_keys(loans).select("country", v.alias("_v")).select(
        "country",
        J.as_array(F.col("_v"), "$.description.languages").alias("_langs"),
        J.as_map(F.try_variant_get("_v", "$.description.texts", "variant")).alias("_texts"),
    )
    string_langs = F.transform(
        F.filter("_langs", lambda x: J.is_string(x)),
        lambda x: F.try_variant_get(x, "$", "string"),
    )
    # A language listed twice in one record still counts once for that loan.
    langs = F.when(F.col("_langs").isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.array_distinct(string_langs))
    exploded = recs.select("country", "_texts", F.explode(langs).alias("language"))
    text = F.try_element_at("_texts", F.col("language"))
    length = F.when(J.is_string(text), F.length(F.try_variant_get(text, "$", "string")))
    with_len = exploded.select("country", "language", F.when(F.col("language").isNotNull(), length).alias("_len"))
    return (
        with_len.groupBy("country", "language")
        .agg(F.count(F.lit(1)).alias("loans"), F.avg("_len").alias("mean_text_length"))
        .orderBy(F.asc_nulls_last("country"), F.asc_nulls_last("language"))
    )
