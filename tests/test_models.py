"""Models against plain rules on held-out rows, and their results against their definitions."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendscope.jobs import models
from lendscope.models import forecast, recommend, segments
from lendscope.schemas import LOANS
from lendscope.sources.tables import read_table

from helpers import duckdb_result


def area_under_curve(label, score):
    ranks, ones = pd.Series(score).rank().to_numpy(), np.asarray(label) == 1
    return (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())


def test_expired_loans_score_higher_and_the_saved_model_scores_alike(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    found = models.funding_outcome_model(spark, sf001, path).toPandas().set_index("id")
    known = duckdb_result(
        sf001,
        """SELECT id, (status = 'expired')::INT AS label, loan_amount FROM loans
        WHERE id % 5 = 0 AND status IN ('funded', 'paid', 'in_repayment', 'defaulted', 'expired')""",
    ).set_index("id").loc[found.index]
    assert len(found) == len(known) and (found.label == known.label).all() and found.score.between(0, 1).all()
    assert area_under_curve(known.label, found.score) >= area_under_curve(known.label, known.loan_amount) - 0.01
    first, again = (models.expiry_risk_scores(spark, sf001, path).toPandas() for _ in range(2))
    pd.testing.assert_frame_equal(first, again)
    assert len(first) == read_table(spark, sf001, "loans").where("status = 'fundraising'").count()
    assert first.score.is_monotonic_decreasing


def test_funding_times_are_closer_than_the_median_of_the_country(spark, sf001):
    found = models.time_to_fund_model(spark, sf001).toPandas()
    plain = duckdb_result(
        sf001,
        """WITH timed AS (
            SELECT id, country, date_diff('microsecond', posted_date, funded_date) / 86400e6 AS days
            FROM loans WHERE status = 'funded' AND funded_date >= posted_date
        ), usual AS (SELECT country, median(days) AS usual FROM timed WHERE id % 5 <> 0 GROUP BY country)
        SELECT id, days, coalesce(usual, (SELECT median(days) FROM timed WHERE id % 5 <> 0)) AS usual
        FROM timed LEFT JOIN usual USING (country) WHERE id % 5 = 0""",
    )
    both = found.merge(plain, on="id")
    assert len(both) == len(found) == len(plain) and np.allclose(both.days_x, both.days_y)
    assert (found.predicted_days >= 0).all()
    assert (both.days_x - both.predicted_days).abs().mean() <= (both.days_x - both.usual).abs().mean()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_partner_is_in_the_nearest_segment(spark, data_root, folder):
    found = models.partner_segments_kmeans(spark, f"{data_root}/{folder}").toPandas()
    plain = duckdb_result(
        f"{data_root}/{folder}",
        """SELECT partner_id, ln(1 + coalesce(sum(loan_amount), 0)) AS x1,
            coalesce(count(*) FILTER (status = 'expired') / nullif(count(status), 0), 0) AS x2,
            ln(1 + coalesce(avg(loan_amount), 0)) AS x3, ln(1 + count(DISTINCT country)) AS x4
        FROM loans WHERE partner_id IS NOT NULL GROUP BY partner_id""",
    ).set_index("partner_id")
    points = found.set_index("partner_id")[segments.FEATURES]
    assert np.allclose(points, ((plain - plain.mean()) / plain.std(ddof=0)).loc[points.index])
    centers = points.groupby(found.segment.to_numpy()).mean()
    assert len(centers) == 5 and centers.x1.is_monotonic_decreasing
    away = ((points.to_numpy()[:, None] - centers.to_numpy()) ** 2).sum(axis=2)
    assert (away[range(len(found)), found.segment] <= away.min(axis=1) + 1e-9).all()


def test_segments_of_few_or_equal_partners(spark):
    profile = "partner_id long, x1 double, x2 double, x3 double, x4 double"
    assert segments.partner_segments(spark.createDataFrame([], profile)).count() == 0
    equal = spark.createDataFrame([(1, 2.0, 0.0, 1.0, 1.0), (2, 2.0, 0.0, 1.0, 1.0)], profile)
    assert [tuple(r) for r in segments.partner_segments(equal).orderBy("partner_id").collect()] == [
        (1, 0, 0.0, 0.0, 0.0, 0.0),
        (2, 0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_recommendations_find_hidden_partners_better_than_popularity(spark):
    # Made-up lenders with one of two tastes: partners 0 to 9, or 10 to 19. One partner of each is hidden.
    draw = random.Random(4)
    rows, hidden = [], {}
    for k in range(600):
        own = draw.sample(range(10) if k % 3 else range(10, 20), 5)
        hidden[f"l{k}"] = own.pop()
        rows.append((f"l{k}", sorted(own)))
    rows.append(("new", []))
    lenders = spark.createDataFrame(rows, "lender_id string, partners array<long>")
    partners = spark.createDataFrame([(k, "closed" if k == 3 else "active") for k in range(20)], "id long, status string")
    found = recommend.recommend_partners(lenders, partners, top=5).toPandas()
    used = dict(rows)
    assert not any(p == 3 or p in used[lender] for lender, p in zip(found.lender_id, found.partner_id, strict=True))
    assert (found.groupby("lender_id").size() == 5).all() and found.lender_id.nunique() == 601
    popular = pd.Series([p for _, own in rows for p in own if p != 3]).value_counts(sort=False).sort_index()
    popular = list(popular.sort_values(ascending=False, kind="stable").index)
    assert list(found[found.lender_id == "new"].sort_values("rank").partner_id) == popular[:5]
    hits = sum(hidden.get(lender) == p for lender, p in zip(found.lender_id, found.partner_id, strict=True))
    plain_hits = sum(h in [p for p in popular if p not in used[lender]][:5] for lender, h in hidden.items())
    assert hits > 1.2 * plain_hits
    assert recommend.recommend_partners(lenders.limit(0), partners).count() == 0


def test_forecasts_are_closer_than_last_year(spark, data_root):
    months = forecast.monthly_amounts(read_table(spark, f"{data_root}/sf0.1", "loans")).cache()
    known = months.toPandas().set_index(["partner_id", "month"]).amount
    ours = last_year = 0
    for last in (dt.date(2016, 1, 1), dt.date(2017, 4, 1)):
        rows = forecast.partner_volume_forecast(months.where(F.col("month") <= F.lit(last))).collect()
        assert len(rows) == 3 * months.where(F.col("month") <= F.lit(last)).select("partner_id").distinct().count()
        for row in rows:
            amount = known.get((row.partner_id, row.month), 0)
            ours += abs(amount - row.expected_amount)
            last_year += abs(amount - known.get((row.partner_id, row.month.replace(year=row.month.year - 1)), 0))
    assert ours < 0.95 * last_year


def test_forecast_of_a_steady_partner(spark):
    # Made-up loans: partner 1 raises 100 a month, partner 2 stopped long ago, and the last month has just begun.
    def loan(k, partner, year, month):
        day = dt.datetime(year, month, 1)
        return (k, None, day, 100, day, 1, 100, "A", "funded", partner, "{}")

    rows = [loan(k, 1, 2010 + k // 12, k % 12 + 1) for k in range(61)] + [loan(99, 2, 2010, 1)]
    months = forecast.monthly_amounts(spark.createDataFrame(rows, LOANS))
    found = {(r.partner_id, r.month): r.expected_amount for r in forecast.partner_volume_forecast(months).collect()}
    assert set(found) == {(p, dt.date(2015, m, 1)) for p in (1, 2) for m in (1, 2, 3)}
    # The loan of partner 2 moves the season a little.
    assert all(amount == pytest.approx(100 if p == 1 else 0, abs=2) for (p, _), amount in found.items())
    assert forecast.partner_volume_forecast(months.limit(0)).count() == 0


@pytest.fixture(scope="module")
def all_held_out(spark, sf001, tmp_path_factory):
    """A quarter of the stored loans with ids made up for the test: all of them are held out."""
    out = tmp_path_factory.mktemp("steps")
    loans = read_table(spark, sf001, "loans").where("id % 4 = 0").withColumn("id", F.col("id") * 5)
    loans.write.parquet(str(out / "loans.parquet"))
    read_table(spark, sf001, "partners").write.parquet(str(out / "partners.parquet"))
    return str(out)


def test_open_loans_are_scored_by_held_out_ones_if_there_are_no_others(spark, all_held_out):
    risks = models.expiry_risk_scores(spark, all_held_out).toPandas()
    assert len(risks) == read_table(spark, all_held_out, "loans").where("status = 'fundraising'").count()
    assert risks.score.between(0, 1).all()
    assert risks.groupby("loan_amount").score.nunique().max() > 1  # learned from more than amounts
