"""Lender behaviour: first and last loans, cohorts, churn, spells, reach.

Lender activity is highly skewed (one handle can sit on a tenth of all
links). Every per-lender step here is an aggregate -- partial per partition,
then final -- or runs after one, so a heavy lender costs one row per
partition, never a task holding all its links. Windows only run over
per-lender rows already reduced to distinct days or months, whose number is
bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import FUNDED
from lendscope.operators.keys import join_on_keys
from lendscope.operators.lending import dated_links, funded_loans
from lendscope.operators.shares import share
from lendscope.session import new_work_dir
from lendscope.sinks.tables import write_table


def lender_first_loans(loans: DataFrame, links: DataFrame, status: str = FUNDED) -> DataFrame:
    """One row per lender with a funded loan: first and last funded day,
    funded loans joined, and how many of those have no date."""
    return (
        dated_links(links, loans, status=status)
        .groupBy("lender_id")
        .agg(
            F.min("funded_on").alias("first_loan_on"),
            F.max("funded_on").alias("last_loan_on"),
            F.count_distinct("loan_id").alias("loans"),
            F.count_distinct(F.when(F.col("funded_on").isNull(), F.col("loan_id"))).alias(
                "undated_loans"
            ),
        )
    )


def lender_churn(
    loans: DataFrame, links: DataFrame, inactive_days: int = 365, status: str = FUNDED
) -> DataFrame:
    """Lenders whose last funded loan is more than ``inactive_days`` before the
    latest funded day of any funded loan (a scalar subquery, not a join)."""
    as_of = funded_loans(loans, status=status).agg(F.max("funded_on")).scalar()
    per = dated_links(links, loans, status=status).groupBy("lender_id").agg(
        F.max("funded_on").alias("last_loan_on"), F.count_distinct("loan_id").alias("loans")
    )
    return (
        per.where(F.col("last_loan_on").isNotNull())
        .select(
            "lender_id",
            "last_loan_on",
            F.datediff(as_of, F.col("last_loan_on")).alias("days_inactive"),
            "loans",
        )
        .where(F.col("days_inactive") > inactive_days)
    )


def _lender_months(loans: DataFrame, links: DataFrame, status: str) -> DataFrame:
    """Distinct (lender, month) pairs of dated activity."""
    return (
        dated_links(links, loans, status=status)
        .where(F.col("funded_on").isNotNull())
        .select("lender_id", F.trunc("funded_on", "month").alias("month"))
        .distinct()
    )


def lender_cohort_retention(loans: DataFrame, links: DataFrame, status: str = FUNDED) -> DataFrame:
    """Monthly cohorts by first funded loan; active cohort lenders per later month."""
    months = _lender_months(loans, links, status)
    cohorts = months.groupBy("lender_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(cohorts, "lender_id")
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return (
        active.join(sizes, "cohort")
        .select("cohort", "months_since", "active", "cohort_size")
        .orderBy("cohort", "months_since")
    )


def new_vs_returning_lenders_monthly(
    loans: DataFrame, links: DataFrame, status: str = FUNDED
) -> DataFrame:
    """Per month: active lenders, those lending for the first time, and returning ones."""
    months = _lender_months(loans, links, status)
    firsts = months.groupBy("lender_id").agg(F.min("month").alias("first_month"))
    return (
        months.join(firsts, "lender_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count(F.when(F.col("month") == F.col("first_month"), 1)).alias("new"),
        )
        .select("month", "active", "new", (F.col("active") - F.col("new")).alias("returning"))
        .orderBy("month")
    )


def top_lenders_by_year(
    loans: DataFrame, links: DataFrame, top: int = 10, status: str = FUNDED
) -> DataFrame:
    """Lenders on the most funded loans per year (dense rank <= ``top``, ties kept).

    The filter on a dense rank lets Spark insert a partial group limit before
    the shuffle, so each task forwards only its local leaders of a year.
    """
    per = (
        dated_links(links, loans, status=status)
        .where(F.col("funded_on").isNotNull())
        .groupBy(F.year("funded_on").alias("year"), "lender_id")
        .agg(F.count_distinct("loan_id").alias("loans"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("loans"))
    return (
        per.withColumn("rank", F.dense_rank().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("year", "lender_id", "loans", "rank")
        .orderBy("year", "rank", "lender_id")
    )


def lender_active_spells(
    loans: DataFrame, links: DataFrame, max_gap_days: int = 90, status: str = FUNDED
) -> DataFrame:
    """Split each lender's dated history into spells separated by gaps longer
    than ``max_gap_days`` (a gap of exactly that many days continues a spell).

    Links are first reduced to (lender, day) with the number of distinct
    loans that day, so the ordered window per lender has at most one row per
    calendar day.
    """
    days = (
        dated_links(links, loans, status=status)
        .where(F.col("funded_on").isNotNull())
        .groupBy("lender_id", "funded_on")
        .agg(F.count_distinct("loan_id").alias("n"))
    )
    w = Window.partitionBy("lender_id").orderBy("funded_on")
    flagged = days.withColumn(
        "_new",
        F.when(
            F.datediff("funded_on", F.lag("funded_on").over(w)) <= max_gap_days, F.lit(0)
        ).otherwise(F.lit(1)),
    ).withColumn(
        "spell_no",
        F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
    )
    return (
        flagged.groupBy("lender_id", "spell_no")
        .agg(
            F.min("funded_on").alias("spell_start"),
            F.max("funded_on").alias("spell_end"),
            F.sum("n").alias("loans"),
        )
    )


# Histogram buckets above 10 loans: (low, high) inclusive; the last is open.
HISTOGRAM_BUCKETS = [(11, 20), (21, 50), (51, 100), (101, 1000), (1001, None)]


def loans_per_lender_histogram(links: DataFrame) -> DataFrame:
    """Lenders and links per bucket of distinct loans per lender (orphans count)."""
    per = links.groupBy("lender_id").agg(F.count_distinct("loan_id").alias("n"))
    bucket = F.when(F.col("n") <= 10, F.col("n"))
    for low, high in HISTOGRAM_BUCKETS:
        cond = F.col("n") >= low if high is None else F.col("n").between(low, high)
        bucket = bucket.when(cond, F.lit(low))
    return (
        per.groupBy(bucket.cast("bigint").alias("bucket_low"))
        .agg(F.count(F.lit(1)).alias("lenders"), F.sum("n").alias("links"))
        .orderBy("bucket_low")
    )


def country_lender_reach(loans: DataFrame, links: DataFrame, status: str = FUNDED) -> DataFrame:
    """Per country and year: funded loans, distinct lenders on them, and those
    of them who also lent in another country that year."""
    funded = funded_loans(loans, "country", status=status).where(F.col("funded_on").isNotNull())
    loan_counts = funded.groupBy("country", F.year("funded_on").alias("year")).agg(
        F.count(F.lit(1)).alias("loans")
    )
    triples = (
        dated_links(links, loans, "country", status=status)
        .where(F.col("funded_on").isNotNull())
        .select("lender_id", F.year("funded_on").alias("year"), "country")
        .distinct()
    )
    spread = triples.groupBy("lender_id", "year").agg(F.count(F.lit(1)).alias("_countries"))
    reach = (
        triples.join(spread, ["lender_id", "year"])
        .groupBy("country", "year")
        .agg(
            F.count(F.lit(1)).alias("lenders"),
            F.count(F.when(F.col("_countries") > 1, 1)).alias("lenders_elsewhere"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        join_on_keys(loan_counts, reach, ["country", "year"], "left")
        .select(
            "country",
            "year",
            "loans",
            F.coalesce("lenders", zero).alias("lenders"),
            F.coalesce("lenders_elsewhere", zero).alias("lenders_elsewhere"),
        )
        .orderBy(F.asc_nulls_last("country"), "year")
    )


def partner_lender_reach(
    loans: DataFrame, links: DataFrame, partners: DataFrame, status: str = FUNDED
) -> DataFrame:
    """Per partner and year: funded loans, distinct lenders and dated links."""
    dim = partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"))
    funded = (
        funded_loans(loans, "partner_id", status=status)
        .where(F.col("funded_on").isNotNull())
        .join(dim, "partner_id")
        .select("id", "partner_id", "partner_name", F.year("funded_on").alias("year"))
    )
    counts = funded.groupBy("partner_id", "partner_name", "year").agg(
        F.count(F.lit(1)).alias("loans")
    )
    linked = (
        links.select("loan_id", "lender_id")
        .join(funded, F.col("loan_id") == F.col("id"))
        .groupBy("partner_id", "year")
        .agg(
            F.count_distinct("lender_id").alias("lenders"),
            F.count(F.lit(1)).alias("links"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        counts.join(linked, ["partner_id", "year"], "left")
        .select(
            "partner_id",
            "partner_name",
            "year",
            "loans",
            F.coalesce("lenders", zero).alias("lenders"),
            F.coalesce("links", zero).alias("links"),
        )
        .orderBy("partner_id", "year")
    )


def lender_partner_affinity(loans: DataFrame, links: DataFrame) -> DataFrame:
    """Per lender: loans with a known partner id, distinct partners, and the
    partner lent through most (ties to the smallest id) with its share."""
    per_pair = (
        links.select("loan_id", "lender_id")
        .join(
            loans.where(F.col("partner_id").isNotNull()).select("id", "partner_id"),
            F.col("loan_id") == F.col("id"),
        )
        .groupBy("lender_id", "partner_id")
        .agg(F.count_distinct("loan_id").alias("n"))
    )
    best = F.max(F.struct(F.col("n"), (-F.col("partner_id")).alias("neg_id")))
    return (
        per_pair.groupBy("lender_id")
        .agg(
            F.sum("n").alias("loans"),
            F.count(F.lit(1)).alias("partners"),
            best.alias("_best"),
        )
        .select(
            "lender_id",
            "loans",
            "partners",
            (-F.col("_best.neg_id")).alias("top_partner_id"),
            F.col("_best.n").alias("top_loans"),
            share(F.col("_best.n"), F.col("loans")).alias("share"),
        )
    )


def lender_two_hop_reach(links: DataFrame) -> DataFrame:
    """Per lender: distinct loans and distinct other lenders on those loans.

    All others on each loan are counted without making pairs. Who shares
    several loans with a lender is then counted too often; only these pairs
    are looked for, and taken off.
    """
    edges = links.select("loan_id", "lender_id").distinct()
    present = edges.groupBy("loan_id").agg((F.count(F.lit(1)) - 1).alias("others"))
    counted = edges.join(present, "loan_id").groupBy("lender_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("others").alias("met")
    )
    again = (
        co_lending_pairs(links, 2)
        .select(F.explode(F.array("lender_a", "lender_b")).alias("lender_id"), (F.col("shared") - 1).alias("again"))
        .groupBy("lender_id")
        .agg(F.sum("again").alias("again"))
    )
    return counted.join(again, "lender_id", "left").select(
        "lender_id", "loans", (F.col("met") - F.coalesce("again", F.lit(0))).alias("co_lenders")
    )


#: Lenders with more loans are compared with all others on their loans, not by combinations of loans.
MANY_LOANS = 100


def co_lending_pairs(links: DataFrame, min_shared: int = 5) -> DataFrame:
    """Unordered lender pairs (``lender_a < lender_b``) sharing at least
    ``min_shared`` distinct loans, two or more.

    Most lenders who meet do so on one loan only, so pairs are not made from
    single loans but from combinations of two, which few lenders have in common.

    Order all loans by popularity. When two lenders share ``min_shared`` loans,
    the two least popular of those have ``min_shared - 2`` more popular ones
    above them in both lenders' lists. So each lender's ``min_shared - 2`` most
    popular loans are left out of the combinations. Candidates are checked
    exactly, on both lenders' whole lists.

    A lender with more than ``MANY_LOANS`` loans has too many combinations. Its
    shared loans are counted per other lender, in sums that combine before the
    shuffle; no list of its loans is ever gathered.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    spark = links.sparkSession
    edges = links.select("loan_id", "lender_id").where("loan_id IS NOT NULL AND lender_id IS NOT NULL").distinct()
    sizes = edges.groupBy("lender_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    many = write_table(sizes.where(F.col("n") > MANY_LOANS).select("lender_id"), new_work_dir(spark, "frequent-lenders"))
    popularity = edges.groupBy("loan_id").agg(F.count(F.lit(1)).alias("pop")).where("pop > 1")
    lists = (
        edges.join(many, "lender_id", "left_anti")
        .join(popularity, "loan_id")
        .groupBy("lender_id")
        .agg(F.sort_array(F.collect_list(F.struct("pop", "loan_id"))).getField("loan_id").alias("loans"))
        .where(F.size("loans") >= min_shared)
        .withColumn("n", F.monotonically_increasing_id())
    )
    lists = write_table(lists, new_work_dir(spark, "lender-loans"))
    rare = F.slice("loans", F.lit(1), F.size("loans") - (min_shared - 2))
    combined = (
        lists.select("n", rare.alias("loans"))
        .select("n", "loans", F.posexplode("loans").alias("at", "one"))
        .select("n", "one", F.explode(F.slice("loans", F.col("at") + 2, F.size("loans"))).alias("two"))
        .select("n", F.xxhash64("one", "two").alias("both"))
    )
    # Combinations take far more room than the lists, whose size Spark would go by to broadcast them.
    a, b = combined.alias("a"), combined.hint("merge").alias("b")
    candidates = (
        a.join(b, (F.col("a.both") == F.col("b.both")) & (F.col("a.n") < F.col("b.n")))
        .select(F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))
        .distinct()
    )
    few = (
        candidates.join(lists.toDF("one", "loans_one", "n_a"), "n_a")
        .join(lists.toDF("other", "loans_other", "n_b"), "n_b")
        .select("one", "other", F.size(F.array_intersect("loans_one", "loans_other")).cast("long").alias("shared"))
    )
    frequent = edges.join(many, "lender_id", "left_semi").withColumnRenamed("lender_id", "one")
    others = edges.join(many.select("lender_id", F.lit(True).alias("frequent")), "lender_id", "left")
    met = (
        frequent.join(others.withColumnRenamed("lender_id", "other"), "loan_id")
        .where((F.col("one") < F.col("other")) | (F.col("frequent").isNull()))
        .groupBy("one", "other")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    return (
        few.unionByName(met)
        .where(F.col("shared") >= min_shared)
        .select(F.least("one", "other").alias("lender_a"), F.greatest("one", "other").alias("lender_b"), "shared")
    )
