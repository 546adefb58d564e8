"""Dashboard, analyst-view and named-metric jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.timewin import DEFAULT_AS_OF
from churnwatch.operators import measures, reports, response
from churnwatch.operators.features import FEATURE_COLUMNS
from churnwatch.operators.reports import by_then_names, top_k
from churnwatch.operators.scoring import predict
from churnwatch.plans.common import features_of, predictions_of, tables


def analyst_view_of(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = tables(spark, root)
    return reports.analyst_view(features_of(t, as_of), t.customers, t.interventions, as_of)


def analyst_view(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per prediction with its features and any contact in the last 7 days."""
    return analyst_view_of(spark, root, as_of)


def last_intervention(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, the latest contact strictly within the last 7 days."""
    return reports.last_contact(tables(spark, root).interventions, as_of)


def join_prediction_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each prediction next to the features that produced it."""
    t = tables(spark, root)
    return predict(features_of(t, as_of), t.customers, as_of, keep=FEATURE_COLUMNS).select(
        "customer_id", "full_name", "churn_score", "risk_class", *FEATURE_COLUMNS)


def join_last_intervention(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each prediction flagged with its customer's latest contact in 7 days."""
    t = tables(spark, root)
    rows = predictions_of(t, as_of).select("customer_id", "full_name", "churn_score")
    flagged = reports.with_contact_flag(rows, reports.last_contact(t.interventions, as_of))
    return flagged.select("customer_id", "full_name", "churn_score", "email_sent_7d",
                          "email_sent_at")


def join_interventions_to_customers(spark: SparkSession, root: str,
                                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each logged intervention with the analyst-view rows of its customer."""
    t = tables(spark, root)
    return measures.interventions_with_customers(
        t.interventions, analyst_view_of(spark, root, as_of)).select(
        "intervention_id", "customer_id", "intervention_score", "created_at",
        "segment", "risk_class", "churn_score")


def customer_measures(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                      by: tuple[str, ...] = ("segment", "risk_class"),
                      where=None) -> DataFrame:
    """All customer metrics by segment and risk class, for customers not e-mailed in 7 days."""
    view = analyst_view_of(spark, root, as_of)
    condition = where if where is not None else (F.col("email_sent_7d") == F.lit(False))
    return measures.measure(view, list(measures.CUSTOMER_MEASURES), list(by), condition)


def intervention_measures(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          by: tuple[str, ...] = ("created_day", "segment")) -> DataFrame:
    """Messages and mean score at contact, by day and customer segment."""
    related = measures.interventions_with_customers(tables(spark, root).interventions,
                                                    analyst_view_of(spark, root, as_of))
    return measures.measure(related, list(measures.INTERVENTION_MEASURES), list(by), None,
                            measures.INTERVENTION_MEASURES, measures.INTERVENTION_DIMENSIONS)


def intervention_breakdown(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Messages and mean score at contact for every value of every dimension."""
    return measures.intervention_breakdown(tables(spark, root).interventions,
                                           analyst_view_of(spark, root, as_of))


def contact_response(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per retention contact, the customer's activity in the week before and after."""
    t = tables(spark, root)
    return response.contact_response(t.interventions, t.accounts, t.ledger, t.logs, t.cases, as_of)


def segment_contact_coverage(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per segment and risk class, how many customers were contacted in the last 7 days."""
    return reports.contact_coverage(analyst_view_of(spark, root, as_of))


def risk_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dashboard headline: totals per risk class and the mean score."""
    return reports.risk_summary(predictions_of(tables(spark, root), as_of))


def score_by_segment(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean churn score per segment."""
    return reports.score_by_segment(predictions_of(tables(spark, root), as_of))


def risk_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Prediction rows per risk class."""
    return reports.risk_distribution(predictions_of(tables(spark, root), as_of))


def avg_churn_by_segment(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean view score and row count per segment, highest first."""
    return reports.avg_churn_by_segment(analyst_view_of(spark, root, as_of))


def emails_sent_today(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retention messages logged in the last 24 hours."""
    return reports.emails_sent_today(tables(spark, root).interventions, as_of)


def high_risk_list(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The 100 riskiest HIGH-class predictions."""
    rows = predictions_of(tables(spark, root), as_of).filter(F.col("risk_class") == "HIGH")
    return top_k(rows, by_then_names(F.col("churn_score").desc_nulls_last()), k,
                 ["customer_id", "full_name", "segment", "churn_score", "risk_class",
                  "computed_at"])


def latest_transactions(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The 20 most recent ledger rows, future-dated rows first."""
    ledger = tables(spark, root).ledger
    order = [F.col("posting_date").desc_nulls_last(), F.col("transaction_ref").asc_nulls_last(),
             F.col("amount").asc_nulls_last()]
    return top_k(ledger, order, k, ledger.columns)


def latest_errors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The 20 most recent app-log rows carrying an error code."""
    logs = tables(spark, root).logs
    rows = logs.filter(F.col("error_code").isNotNull())
    order = [F.col("event_timestamp").desc_nulls_last(), F.col("log_id").asc_nulls_last()]
    return top_k(rows, order, k, logs.columns)


def latest_interventions(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The 50 most recent retention contacts, undated ones last."""
    log = tables(spark, root).interventions
    order = [F.col("created_at").desc_nulls_last(), F.col("intervention_id").asc_nulls_last()]
    return top_k(log, order, k, log.columns)


def high_risk_customers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                        k: int = 100) -> DataFrame:
    """The 100 highest-scoring HIGH-risk customers and whether they were e-mailed."""
    view = analyst_view_of(spark, root, as_of).filter(F.col("risk_class") == "HIGH")
    return top_k(view, by_then_names(F.col("churn_score").desc_nulls_last()), k,
                 ["customer_id", "full_name", "segment", "churn_score", "email_sent_7d"])


def high_wire_out_customers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                            k: int = 50) -> DataFrame:
    """The 50 customers with the largest 30-day outgoing wires."""
    view = analyst_view_of(spark, root, as_of)
    return top_k(view, by_then_names(F.col("wire_out_30d").desc_nulls_last()), k,
                 ["customer_id", "full_name", "segment", "wire_out_30d", "churn_score",
                  "risk_class"])


def low_sentiment_high_risk(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                            k: int = 100) -> DataFrame:
    """HIGH-risk customers with support sentiment below 0.4, unhappiest first."""
    view = analyst_view_of(spark, root, as_of).filter(
        (F.col("risk_class") == "HIGH") & (F.col("avg_sentiment") < F.lit(0.4)))
    return top_k(view, by_then_names(F.col("avg_sentiment").asc_nulls_last()), k,
                 ["customer_id", "full_name", "segment", "avg_sentiment", "churn_score",
                  "support_cases_30d"])
