"""Models trained on a folder of stored tables, and what they say."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models import forecast, recommend, segments
from lendscope.models import loans as loan_models
from lendscope.session import new_work_dir
from lendscope.sinks.tables import write_table
from lendscope.sources.tables import read_table


def _saved(spark: SparkSession, fitted: PipelineModel, path: str | None, purpose: str) -> PipelineModel:
    """``fitted`` as read back from where it was saved: ``path``, or a new folder."""
    path = path or new_work_dir(spark, purpose)
    fitted.save(path)
    return PipelineModel.load(path)


def funding_outcome_model(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Train and save (at ``model``) a model of which loans expire; scores of held-out loans."""
    rows = loan_models.outcomes(read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "partners"))
    fitted = _saved(spark, loan_models.fit_outcome(rows.where(~loan_models.held_out())), model, "outcome-model")
    return loan_models.expiry_score(fitted, rows.where(loan_models.held_out()), "id", "label")


def expiry_risk_scores(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Chance to expire of loans now raising money, riskiest first, by the model saved at ``model`` or a new one.

    A new model learns from the loans that aren't held out. If all are, it
    learns from them: none of the loans to score has an outcome yet.
    """
    loans, partners = read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "partners")
    if model:
        fitted = PipelineModel.load(model)
    else:
        known = loan_models.outcomes(loans, partners)
        train = known.where(~loan_models.held_out())
        fitted = loan_models.fit_outcome(known if train.isEmpty() else train)
    raising = loan_models.posted_features(loans.where("status = 'fundraising'"), "partner_id", "country", "loan_amount")
    rows = loan_models.with_partner_status(raising, partners)
    return loan_models.expiry_score(fitted, rows, "id", "partner_id", "country", "loan_amount").orderBy(F.desc("score"), "id")


def time_to_fund_model(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Train and save (at ``model``) a model of the days a loan takes to fund; predictions for held-out loans."""
    rows = loan_models.funding_times(read_table(spark, data_dir, "loans"))
    fitted = _saved(spark, loan_models.fit_funding_time(rows.where(~loan_models.held_out())), model, "funding-time-model")
    return fitted.transform(rows.where(loan_models.held_out())).select("id", "days", "predicted_days")


def partner_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners in five segments by size, expiry, mean loan and countries."""
    profiles = segments.partner_profiles(read_table(spark, data_dir, "loans"))
    return segments.partner_segments(write_table(profiles, new_work_dir(spark, "partner-profiles")))


def partner_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount that each partner's loans are expected to raise in each of the next three months."""
    months = forecast.monthly_amounts(read_table(spark, data_dir, "loans"))
    return forecast.partner_volume_forecast(write_table(months, new_work_dir(spark, "partner-months")))


def lender_partner_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five active partners for each lender that it hasn't lent through, best first."""
    lenders = recommend.partners_of_lenders(read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "loan_lenders"))
    stored = write_table(lenders, new_work_dir(spark, "lender-partners"))
    return recommend.recommend_partners(stored, read_table(spark, data_dir, "partners"))
