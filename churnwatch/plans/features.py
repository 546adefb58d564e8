"""Feature, scoring and prediction jobs over the stored tables.

Every job takes a Spark session and the folder holding the base tables and
returns a lazy DataFrame; the reporting time defaults to the end of the
stored history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.timewin import DEFAULT_AS_OF, trailing_window
from churnwatch.operators import features as feat
from churnwatch.operators import scoring
from churnwatch.operators.skew import salted_join
from churnwatch.plans.common import features_of, predictions_of, tables
from churnwatch.sources.tables import read_table


def customer_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, 30-day activity features with true (per-source) sums."""
    return features_of(tables(spark, root), as_of)


def customer_features_fanout(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The same features with money sums inflated as a join-before-aggregate has them."""
    return features_of(tables(spark, root), as_of, join_fanout=True)


def churn_score(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, the clamped sum of the five churn rules."""
    return scoring.score(features_of(tables(spark, root), as_of)).select(
        "customer_id", "churn_score")


def risk_class(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, the churn score and its HIGH / MEDIUM / LOW band."""
    scored = scoring.score(features_of(tables(spark, root), as_of))
    return scored.select("customer_id", "churn_score",
                         scoring.risk_class_of_points("score_points").alias("risk_class"))


def churn_predictions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer row: name, segment, e-mail, churn score, class, computed_at."""
    return predictions_of(tables(spark, root), as_of)


def rule_hits(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per churn rule, how many customers it fires for and their share."""
    return scoring.rule_hits(features_of(tables(spark, root), as_of))


def _ledger_features(spark, root, as_of, names: list[str]) -> DataFrame:
    t = tables(spark, root)
    return feat.select_features(
        feat.feature_aggregates(t.customers, t.accounts, ledger=t.ledger, as_of=as_of), names)


def _log_features(spark, root, as_of, names: list[str]) -> DataFrame:
    t = tables(spark, root)
    return feat.select_features(feat.feature_aggregates(t.customers, logs=t.logs, as_of=as_of),
                                names)


def _case_features(spark, root, as_of, names: list[str]) -> DataFrame:
    t = tables(spark, root)
    return feat.select_features(feat.feature_aggregates(t.customers, cases=t.cases, as_of=as_of),
                                names)


def txn_count_30d(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, distinct transaction refs on their accounts in 30 days."""
    return _ledger_features(spark, root, as_of, ["txn_count_30d"])


def total_spend_30d(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, exact sum of all amounts on their accounts in 30 days."""
    return _ledger_features(spark, root, as_of, ["total_spend_30d"])


def wire_out_30d(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, exact sum of outgoing wires on their accounts in 30 days."""
    return _ledger_features(spark, root, as_of, ["wire_out_30d"])


def error_count_30d(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, distinct app-log ids with an error code in 30 days."""
    return _log_features(spark, root, as_of, ["error_count_30d"])


def active_days_30d(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, distinct calendar days with app activity in 30 days."""
    return _log_features(spark, root, as_of, ["active_days_30d"])


def support_cases_30d(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, distinct support cases opened in 30 days."""
    return _case_features(spark, root, as_of, ["support_cases_30d"])


def avg_sentiment(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, exact mean sentiment of cases opened in 30 days, 0.5 if none."""
    return _case_features(spark, root, as_of, ["avg_sentiment"])


def join_recent_logs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, the 30-day app-log summary; zeros for customers without logs."""
    return _log_features(spark, root, as_of, ["log_rows", "error_count_30d", "active_days_30d"])


def join_recent_cases(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, the 30-day support-case summary; neutral sentiment if none."""
    return _case_features(spark, root, as_of, ["case_rows", "support_cases_30d", "avg_sentiment"])


def join_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Each customer row with each of its account rows; customers without accounts kept.

    A salted inner join (a customer owning a large share of the accounts is
    split across tasks) plus the customers without any account, instead of
    an outer join whose account side could not be split.
    """
    t = tables(spark, root)
    customers = t.customers.select("customer_id", "full_name", "segment")
    accounts = t.accounts.select("customer_id", "account_id", "product_code",
                                 "available_balance", "account_status")
    matched = salted_join(accounts, customers, "customer_id", "inner")
    owners = accounts.select("customer_id").distinct()
    without = customers.join(owners, "customer_id", "left_anti")
    return matched.unionByName(without, allowMissingColumns=True).select(
        "customer_id", "full_name", "segment", "account_id", "product_code",
        "available_balance", "account_status")


def join_recent_transactions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each account row with its ledger rows of the last 30 days; idle accounts kept.

    Written as a salted inner join plus the idle accounts instead of an outer
    join, so a hot account's ledger rows are joined by several tasks (an
    outer join could not split the ledger side). The idle accounts come from
    an anti-join against the distinct account ids of the window.
    """
    t = tables(spark, root)
    recent = feat.recent_ledger(t.ledger, as_of).select(
        "account_id", "transaction_ref", "posting_date", "transaction_code", "amount")
    accounts = t.accounts.select("account_id", "customer_id")
    matched = salted_join(recent, accounts, "account_id", "inner")
    idle = accounts.join(recent.select("account_id").distinct(), "account_id", "left_anti")
    return matched.unionByName(idle, allowMissingColumns=True).select(
        "account_id", "customer_id", "transaction_ref", "posting_date",
        "transaction_code", "amount")


def join_customer_profile(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Features with name, segment and e-mail, one row per customer row."""
    t = tables(spark, root)
    features = features_of(t, as_of)
    return t.customers.select("customer_id", "full_name", "segment", "email").join(
        features, "customer_id").select(
        "customer_id", "full_name", "segment", "email", *feat.FEATURE_COLUMNS, "computed_at")


def trailing_window_rows(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                         days: int = 30) -> DataFrame:
    """Ledger rows dated at or after ``as_of`` minus ``days``, no upper bound."""
    return trailing_window(read_table(spark, root, "fact_transaction_ledger"),
                           "posting_date", as_of, days)


def table_scan(spark: SparkSession, root: str, name: str = "fact_transaction_ledger") -> DataFrame:
    """One base table, every stored row, with its declared schema."""
    return read_table(spark, root, name)
