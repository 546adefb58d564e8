"""Which active customers will fall silent: outcomes from history and a model trained on them.

A customer is *active* at a snapshot if they have a ledger or app-log row in
the 30 days up to it, and *lapsed* if they have none in the 30 days after it.
A logistic model learns from an earlier snapshot, whose outcomes are known, and
predicts for a later one from the rows dated up to that snapshot alone. Its
mean prediction equals the lapsed share of the customers it learned from, so
the probabilities need no scaling as long as that share is stable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.functions.timewin import ts_literal
from churnwatch.operators.features import account_owners

# What the model looks at: how much, on how many days, how recently, and how it changed.
MODEL_INPUTS = ["log_txns", "log_logs", "log_days", "days", "idle_days", "recent_share"]


def _ntz(time: dt.datetime) -> str:
    return f"TIMESTAMP_NTZ '{time.isoformat(sep=' ', timespec='microseconds')}'"


def _daily(rows: DataFrame, key: str, time: str, kind: str, times: list[dt.datetime],
           days: int) -> DataFrame:
    """Rows per (snapshot, before or after it, key, calendar day), combined map-side."""
    span = dt.timedelta(days=days)
    cases = ", ".join(
        f"CASE WHEN {time} >= {_ntz(t - span)} AND {time} <= {_ntz(t + span)}"
        f" THEN named_struct('snapshot', {_ntz(t)}, 'later', {time} > {_ntz(t)}) END" for t in times)
    near = rows.filter(F.col(time).between(ts_literal(min(times) - span), ts_literal(max(times) + span)))
    return near.selectExpr(key, f"to_date({time}) AS day", f"{time} AS at",
                           f"inline(array_compact(array({cases})))") \
        .groupBy("snapshot", "later", key, "day").agg(
        F.count(F.lit(1)).alias("n"), F.max("at").alias("last")).withColumn("kind", F.lit(kind))


def activity_outcomes(customers: DataFrame, accounts: DataFrame, ledger: DataFrame, logs: DataFrame,
                      times: list[dt.datetime], days: int = 30) -> DataFrame:
    """One row per snapshot and customer active at it: past activity and whether they lapsed.

    Both fact tables are scanned once for all snapshots and reduced to days
    before accounts meet their owners.
    """
    spent = _daily(ledger, "account_id", "posting_date", "txn", times, days) \
        .join(account_owners(accounts), "account_id").drop("account_id")
    used = _daily(logs, "customer_id", "event_timestamp", "log", times, days)
    per_day = spent.unionByName(used).groupBy("snapshot", "customer_id", "later", "day").agg(
        F.expr("sum(CASE WHEN kind = 'txn' THEN n ELSE 0 END) AS txns"),
        F.expr("sum(CASE WHEN kind = 'log' THEN n ELSE 0 END) AS logs"), F.max("last").alias("last"))
    recent = f"day >= date_sub(to_date(snapshot), {days // 3})"
    totals = per_day.groupBy("snapshot", "customer_id").agg(
        F.expr("count_if(NOT later) AS days"), F.expr("count_if(later) = 0 AS lapsed"),
        F.expr(f"count_if(NOT later AND {recent}) AS recent_days"),
        F.expr("sum(CASE WHEN NOT later THEN txns END) AS txns"),
        F.expr("sum(CASE WHEN NOT later THEN logs END) AS logs"),
        F.expr("max(CASE WHEN NOT later THEN last END) AS last"))
    return totals.filter("days > 0").join(customers.select("customer_id").distinct(), "customer_id")


def model_inputs(outcomes: DataFrame) -> DataFrame:
    """The numbers that the model reads, beside the customer, snapshot and outcome."""
    return outcomes.selectExpr(
        "snapshot", "customer_id", "lapsed", "CAST(days AS DOUBLE) AS days",
        "log1p(txns) AS log_txns", "log1p(logs) AS log_logs", "log1p(days) AS log_days",
        "timestampdiff(HOUR, last, snapshot) / 24.0D AS idle_days", "recent_days / days AS recent_share")


def predict_lapses(inputs: DataFrame, learn_at: dt.datetime, predict_at: dt.datetime) -> DataFrame:
    """``customer_id``, ``lapsed`` and ``lapse_probability`` for those active at ``predict_at``.

    ``inputs`` should be a stored table, as training reads it once per
    iteration. With nobody to learn from, every probability is one half.
    """
    learned = inputs.filter(F.col("snapshot") == ts_literal(learn_at))
    asked = inputs.filter(F.col("snapshot") == ts_literal(predict_at))
    if learned.isEmpty():
        return asked.select("customer_id", "lapsed", F.lit(0.5).alias("lapse_probability"))
    vectors = VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50).fit(
        vectors.transform(learned.withColumn("label", F.col("lapsed").cast("double"))))
    # The fitted model holds on to the session, which tasks cannot always take along. Its weights suffice.
    margin = F.lit(float(model.intercept))
    for column, weight in zip(MODEL_INPUTS, model.coefficients.toArray()):
        margin += F.col(column) * F.lit(float(weight))
    return asked.select("customer_id", "lapsed", (1 - 1 / (1 + F.exp(margin))).alias("lapse_probability"))
