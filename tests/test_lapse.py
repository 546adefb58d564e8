"""The lapse model against its error limits, and the outcomes against plain Python."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from churnwatch.operators.lapse import MODEL_INPUTS, activity_outcomes, model_inputs, predict_lapses
from churnwatch.plans.cycle import lapse_model
from churnwatch.sources.tables import Tables
from conftest import data_dir
from tables import account, customer, frame, log, txn

LEARN, PREDICT = dt.datetime(2026, 5, 2), dt.datetime(2026, 6, 1)


def _ordered_pairs(rows: pd.DataFrame) -> float:
    """Share of (lapsed, not lapsed) pairs in which the lapsed one ranks higher, ties as half."""
    ranks = rows["lapse_probability"].rank()
    lapsed = rows["lapsed"]
    n, m = lapsed.sum(), (~lapsed).sum()
    return (ranks[lapsed].sum() - n * (n + 1) / 2) / (n * m)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predictions_rank_and_add_up(spark, scale):
    rows = lapse_model(spark, data_dir(scale)).toPandas()
    assert rows["customer_id"].is_unique and rows["lapse_probability"].between(0, 1).all()
    assert rows["lapsed"].sum() >= 50
    assert _ordered_pairs(rows) >= 0.75
    assert abs(rows["lapse_probability"].mean() - rows["lapsed"].mean()) <= 0.03


def test_outcomes_match_plain_python(spark, mid_root):
    t = Tables(spark, mid_root)
    got = {(r["snapshot"], r["customer_id"]): r["lapsed"] for r in activity_outcomes(
        t.customers, t.accounts, t.ledger, t.logs, [LEARN, PREDICT]).collect()}
    owners = t.accounts.select("account_id", "customer_id").distinct().toPandas()
    seen = pd.concat([
        t.ledger.select("account_id", "posting_date").toPandas().merge(owners, on="account_id")
        .rename(columns={"posting_date": "at"})[["customer_id", "at"]],
        t.logs.selectExpr("customer_id", "event_timestamp AS at").toPandas()])
    seen = seen[seen["customer_id"].isin({r[0] for r in t.customers.select("customer_id").collect()})]
    want, month = {}, dt.timedelta(days=30)
    for snapshot in (LEARN, PREDICT):
        active = set(seen[(seen["at"] >= snapshot - month) & (seen["at"] <= snapshot)]["customer_id"])
        after = set(seen[(seen["at"] > snapshot) & (seen["at"] <= snapshot + month)]["customer_id"])
        want |= {(snapshot, c): c not in after for c in active}
    assert got == want


def test_later_rows_change_no_prediction(spark):
    def probabilities(later):
        facts = [txn(f"T{c}{d}", f"A{c}", 1.0, when=t - dt.timedelta(days=d * c))
                 for t in (LEARN, PREDICT) for c in range(1, 7) for d in range(1, 5)]
        tables = [frame(spark, "dim_customers", [customer(f"C{c}") for c in range(1, 7)]),
                  frame(spark, "dim_accounts", [account(f"A{c}", f"C{c}") for c in range(1, 7)]),
                  frame(spark, "fact_transaction_ledger", facts + later),
                  frame(spark, "app_activity_logs", [log("L1", "C1", LEARN - dt.timedelta(days=1))])]
        inputs = model_inputs(activity_outcomes(*tables, [LEARN, PREDICT]))
        return {r["customer_id"]: r["lapse_probability"]
                for r in predict_lapses(inputs, LEARN, PREDICT).collect()}

    later = [txn("TX", "A3", 5.0, when=PREDICT + dt.timedelta(seconds=1))]
    assert probabilities([]) == pytest.approx(probabilities(later), abs=1e-9)


def test_predicts_in_a_session_that_observed_a_query(spark):
    """An observed query leaves state in the session that cannot be sent to tasks."""
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    inputs = spark.createDataFrame(
        [(time, f"C{n}", n % 3 == 0, *[float((n * k) % 7) for k in range(1, 7)])
         for time in (LEARN, PREDICT) for n in range(30)],
        "snapshot timestamp_ntz, customer_id string, lapsed boolean, "
        + ", ".join(f"{column} double" for column in MODEL_INPUTS))
    rows = predict_lapses(inputs, LEARN, PREDICT).toPandas()
    assert len(rows) == 30 and abs(rows["lapse_probability"].mean() - 1 / 3) < 0.01


def test_nobody_to_learn_from(spark):
    tables = [frame(spark, "dim_customers", [customer("C1")]), frame(spark, "dim_accounts", []),
              frame(spark, "fact_transaction_ledger", []),
              frame(spark, "app_activity_logs", [log("L1", "C1", PREDICT)])]
    inputs = model_inputs(activity_outcomes(*tables, [LEARN, PREDICT]))
    assert [tuple(r) for r in predict_lapses(inputs, LEARN, PREDICT).collect()] == [("C1", True, 0.5)]
