"""Analyst view, dashboard aggregates and top-k lists.

Means that are reported rounded are computed from exact integers (score
points, thousandths, counts) and rounded half up in integer arithmetic, so a
result never depends on the order Spark adds partial sums in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.functions.exact import exact_mean, round_half_up_ratio, to_units
from churnwatch.functions.timewin import DEFAULT_AS_OF, trailing_window
from churnwatch.operators import scoring
from churnwatch.operators.features import FEATURE_COLUMNS

PREDICTION_COLUMNS = ["customer_id", "full_name", "segment", "email", "churn_score",
                      "risk_class", "computed_at"]
VIEW_COLUMNS = PREDICTION_COLUMNS + FEATURE_COLUMNS + ["email_sent_7d", "email_sent_at"]

COOLDOWN_DAYS = 7


def last_contact(interventions: DataFrame, as_of=DEFAULT_AS_OF,
                 days: int = COOLDOWN_DAYS) -> DataFrame:
    """Per customer, the latest contact strictly inside the trailing ``days``.

    Rows with no time never qualify; there is no upper bound, so a contact
    dated after ``as_of`` counts. Partial aggregation keeps a customer with
    many contacts to one row per map task.
    """
    recent = trailing_window(interventions, "created_at", as_of, days, inclusive=False)
    return recent.groupBy("customer_id").agg(F.max("created_at").alias("last_created_at"))


def with_contact_flag(df: DataFrame, contacts: DataFrame) -> DataFrame:
    """Left-join the latest contact; ``email_sent_7d`` is true exactly when one exists."""
    return (df.join(contacts, "customer_id", "left")
              .withColumn("email_sent_at", F.col("last_created_at"))
              .withColumn("email_sent_7d", F.col("last_created_at").isNotNull())
              .drop("last_created_at"))


def analyst_view(features: DataFrame, customers: DataFrame, interventions: DataFrame,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """One denormalised row per prediction with its features and recent contact.

    Predictions are built from the scored features in the same pass, so the
    features are computed once and joined to the customer rows once.
    """
    scored = scoring.score(features)
    profile = customers.select("customer_id", "full_name", "segment", "email")
    rows = profile.join(scored, "customer_id").select(
        "customer_id", "full_name", "segment", "email",
        round_half_up_ratio("score_points", F.lit(100), 3).alias("churn_score"),
        scoring.risk_class_of_points("score_points").alias("risk_class"),
        "computed_at", *FEATURE_COLUMNS)
    return with_contact_flag(rows, last_contact(interventions, as_of)).select(*VIEW_COLUMNS)


def _points(col: str = "churn_score") -> Column:
    return F.round(F.col(col) * 100).cast("long")


def risk_summary(predictions: DataFrame) -> DataFrame:
    """One row: total rows, rows per class and the mean score to 3 places.

    On empty input the total is 0 and the other four are NULL.
    """
    def n_of(cls: str) -> Column:
        return F.sum(F.when(F.col("risk_class") == cls, F.lit(1)).otherwise(F.lit(0)))

    agg = predictions.agg(
        F.count(F.lit(1)).alias("total"),
        n_of("HIGH").cast("long").alias("high"),
        n_of("MEDIUM").cast("long").alias("medium"),
        n_of("LOW").cast("long").alias("low"),
        F.sum(_points()).alias("points"),
        F.count("churn_score").alias("scored"))
    return agg.select(
        "total", "high", "medium", "low",
        round_half_up_ratio("points", F.col("scored") * 100, 3).alias("avg_score"))


def score_by_segment(predictions: DataFrame) -> DataFrame:
    """Mean churn score per segment, unrounded; NULL segment is its own group."""
    agg = predictions.groupBy("segment").agg(
        F.sum(_points()).alias("points"), F.count("churn_score").alias("n"))
    return agg.select("segment", exact_mean("points", "n", 100).alias("avg_score"))


def risk_distribution(predictions: DataFrame) -> DataFrame:
    """Prediction rows per risk class; empty classes are absent."""
    return predictions.groupBy("risk_class").agg(F.count(F.lit(1)).alias("n"))


def avg_churn_by_segment(view: DataFrame) -> DataFrame:
    """Mean view score (3 places, half up from the exact mean) and rows per segment."""
    agg = view.groupBy("segment").agg(
        F.sum(to_units("churn_score", 1000)).alias("units"),
        F.count("churn_score").alias("scored"),
        F.count(F.lit(1)).alias("customer_count"))
    return agg.select(
        "segment",
        round_half_up_ratio("units", F.col("scored") * 1000, 3).alias("avg_churn_score"),
        "customer_count").orderBy(F.col("avg_churn_score").desc_nulls_last(),
                                  F.col("segment").asc_nulls_last())


def emails_sent_today(interventions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Contacts logged in the rolling 24 hours ending at ``as_of`` (no upper bound)."""
    recent = trailing_window(interventions, "created_at", as_of, 1, inclusive=True)
    return recent.agg(F.count(F.lit(1)).alias("emails_sent_today"))


def by_then_names(first: Column) -> list[Column]:
    """A total order for top-k lists: the ranking column, then id, name, e-mail."""
    return [first, F.col("customer_id").asc_nulls_last(), F.col("full_name").asc_nulls_last(),
            F.col("email").asc_nulls_last()]


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` numbered ``rank`` 1 upward.

    ``orderBy().limit()`` runs as a per-partition top-k followed by one small
    merge, so no partition ever holds more than ``k`` candidate rows.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns)


def contact_coverage(view: DataFrame) -> DataFrame:
    """Per (segment, risk class): view rows, rows contacted within the cooldown, share."""
    agg = view.groupBy("segment", "risk_class").agg(
        F.expr("count(1) AS customers"),
        F.expr("CAST(sum(CASE WHEN email_sent_7d THEN 1 ELSE 0 END) AS BIGINT) AS contacted_7d"))
    return agg.selectExpr("segment", "risk_class", "customers", "contacted_7d",
                          "CAST(contacted_7d AS DOUBLE) / customers AS contacted_share")
