"""Thresholds, window edges, fan-out, repeats and orphans on hand-built rows.

Each case is one customer and at most one account; rows are one day old
unless stated. Features are (transactions, spend, wires, errors, cases,
sentiment, active days).
"""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from churnwatch.functions.exact import cents_sql
from churnwatch.operators.features import customer_features
from churnwatch.operators.measures import INTERVENTION_DIMENSIONS
from churnwatch.operators.scoring import DEFAULT_RULES, predict, score
from churnwatch.plans import reports
from tables import AS_OF, DAY, account, case, customer, frame, log, txn

US = __import__("datetime").timedelta(microseconds=1)


def _run(spark, customers, accounts=(), ledger=(), logs=(), cases=(), fanout=False):
    feats = customer_features(
        frame(spark, "dim_customers", list(customers)), frame(spark, "dim_accounts", list(accounts)),
        frame(spark, "fact_transaction_ledger", list(ledger)),
        frame(spark, "app_activity_logs", list(logs)), frame(spark, "support_cases", list(cases)),
        as_of=AS_OF, join_fanout=fanout)
    preds = predict(feats, frame(spark, "dim_customers", list(customers)), AS_OF)
    return feats.collect(), preds.collect()


def _features(row):
    return (row["txn_count_30d"], row["total_spend_30d"], row["wire_out_30d"],
            row["error_count_30d"], row["support_cases_30d"], row["avg_sentiment"],
            row["active_days_30d"])


C = "C1"
A = "A1"

CASES = {
    "idle": dict(customers=[customer(C)]),
    "fanout": dict(customers=[customer(C)], accounts=[account(A, C)],
                   ledger=[txn("T1", A, 3000.0, "WIRE_OUT")],
                   logs=[log("L1", C), log("L2", C)]),
    "on_every_threshold": dict(
        customers=[customer(C)], accounts=[account(A, C)],
        ledger=[txn("T1", A, 5000.0, "WIRE_OUT")],
        logs=[log(f"L{i}", C, AS_OF - (i + 1) * DAY, "ERR_500") for i in range(5)],
        cases=[case("K1", C, 0.1), case("K2", C, 0.7)]),
    "every_rule": dict(
        customers=[customer(C)], accounts=[account(A, C)],
        ledger=[txn("T1", A, 5000.01, "WIRE_OUT")],
        logs=[log(f"L{i}", C, AS_OF - DAY, "ERR_500") for i in range(6)],
        cases=[case(f"K{i}", C, 0.1) for i in range(3)]),
    "lowest_high": dict(
        customers=[customer(C)],
        logs=[log(f"L{i}", C, AS_OF - DAY, "ERR_500") for i in range(6)],
        cases=[case(f"K{i}", C, 0.1) for i in range(3)]),
    "lowest_medium": dict(customers=[customer(C)],
                          cases=[case(f"K{i}", C, None) for i in range(3)]),
    "window_edges": dict(customers=[customer(C)], accounts=[account(A, C)],
                         ledger=[txn("T1", A, 10.0, when=AS_OF - 30 * DAY),
                                 txn("T2", A, 20.0, when=AS_OF - 30 * DAY - US),
                                 txn("T3", A, 40.0, when=AS_OF + DAY)]),
    "repeated_ref": dict(customers=[customer(C)], accounts=[account(A, C)],
                         ledger=[txn("T1", A, 10.0), txn("T1", A, 10.0)]),
    "repeated_customer": dict(customers=[customer(C), customer(C, "Ann Other")],
                              accounts=[account(A, C)], ledger=[txn("T1", A, 3000.0, "WIRE_OUT")]),
    "orphan": dict(customers=[customer(C)], ledger=[txn("T1", "A9", 9000.0, "WIRE_OUT")]),
}

# (features, score, class, prediction rows) by default; then the fan-out
# money sums, score and class.
EXPECTED = {
    "idle": ((0, 0.0, 0.0, 0, 0, 0.5, 0), 0.2, "LOW", 1, (0.0, 0.0, 0.2, "LOW")),
    "fanout": ((1, 3000.0, 3000.0, 0, 0, 0.5, 1), 0.2, "LOW", 1, (6000.0, 6000.0, 0.45, "MEDIUM")),
    "on_every_threshold": ((1, 5000.0, 5000.0, 5, 2, 0.4, 5), 0.0, "LOW", 1,
                           (50000.0, 50000.0, 0.25, "LOW")),
    "every_rule": ((1, 5000.01, 5000.01, 6, 3, 0.1, 1), 1.0, "HIGH", 1,
                   (90000.18, 90000.18, 1.0, "HIGH")),
    "lowest_high": ((0, 0.0, 0.0, 6, 3, 0.1, 1), 0.75, "HIGH", 1, (0.0, 0.0, 0.75, "HIGH")),
    "lowest_medium": ((0, 0.0, 0.0, 0, 3, 0.5, 0), 0.4, "MEDIUM", 1, (0.0, 0.0, 0.4, "MEDIUM")),
    "window_edges": ((2, 50.0, 0.0, 0, 0, 0.5, 0), 0.2, "LOW", 1, (50.0, 0.0, 0.2, "LOW")),
    "repeated_ref": ((1, 20.0, 0.0, 0, 0, 0.5, 0), 0.2, "LOW", 1, (20.0, 0.0, 0.2, "LOW")),
    "repeated_customer": ((1, 3000.0, 3000.0, 0, 0, 0.5, 0), 0.2, "LOW", 2,
                          (6000.0, 6000.0, 0.45, "MEDIUM")),
    "orphan": ((0, 0.0, 0.0, 0, 0, 0.5, 0), 0.2, "LOW", 1, (0.0, 0.0, 0.2, "LOW")),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_boundary_case(spark, name):
    feats, preds = _run(spark, **CASES[name])
    features, churn, cls, n_preds, fan = EXPECTED[name]
    assert len(feats) == 1
    assert _features(feats[0]) == features
    assert len(preds) == n_preds
    assert {(p["churn_score"], p["risk_class"]) for p in preds} == {(churn, cls)}
    fan_feats, fan_preds = _run(spark, fanout=True, **CASES[name])
    row = fan_feats[0]
    assert (row["total_spend_30d"], row["wire_out_30d"]) == fan[:2]
    assert {(p["churn_score"], p["risk_class"]) for p in fan_preds} == {fan[2:]}
    assert _features(row)[0] == features[0] and _features(row)[3:] == features[3:]


def test_all_rule_combinations(spark):
    """All 32 combinations of the five rules give the exact sum of their points."""
    rows = []
    for combo in itertools.product([False, True], repeat=5):
        wire, cases, sentiment, errors, days = combo
        rows.append((
            "".join("1" if c else "0" for c in combo), 1,
            0.0, 5000.01 if wire else 5000.0, 6 if errors else 5, 3 if cases else 2,
            0.39 if sentiment else 0.4, 4 if days else 5))
    feats = spark.createDataFrame(
        rows, "customer_id string, txn_count_30d long, total_spend_30d double, "
              "wire_out_30d double, error_count_30d long, support_cases_30d long, "
              "avg_sentiment double, active_days_30d long")
    got = {r["customer_id"]: r["churn_score"] for r in score(feats).collect()}
    points = [rule.points for rule in DEFAULT_RULES]
    for key, value in got.items():
        fired = [p for bit, p in zip(key, points) if bit == "1"]
        assert value == sum(fired) / 100


def test_scores_are_exact_hundredths(spark, mid_root):
    from churnwatch.plans.features import churn_predictions
    scores = {r["churn_score"] for r in churn_predictions(spark, mid_root)
              .select("churn_score").distinct().collect()}
    allowed = {p / 100 for p in (0, 15, 20, 25, 35, 40, 45, 55, 60, 65, 75, 80, 85, 100)}
    assert scores <= allowed


def test_features_do_not_depend_on_partitioning(spark, mid_root):
    from churnwatch.plans.features import customer_features as job
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = job(spark, mid_root)
        few_rows = few.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = job(spark, mid_root).repartition(17)
    assert sorted(few_rows) == sorted(many.collect())
    assert few.filter(F.col("customer_id").isNull()).isEmpty()


def test_null_ids_never_match(spark):
    """A NULL customer id keeps its own all-zero row; NULL owners reach nobody."""
    customers = [customer(C), dict(customer("X"), customer_id=None)]
    accounts = [account(A, C), dict(account("A2", "X"), customer_id=None)]
    ledger = [txn("T1", A, 10.0), txn("T2", "A2", 99.0)]
    logs = [dict(log("L1", "X"), customer_id=None)]
    feats, _ = _run(spark, customers, accounts, ledger, logs)
    by_id = {r["customer_id"]: _features(r) for r in feats}
    assert by_id == {C: (1, 10.0, 0.0, 0, 0, 0.5, 0), None: (0, 0.0, 0.0, 0, 0, 0.5, 0)}


def test_every_intervention_dimension_can_be_grouped_by(spark, small_root):
    grouped = reports.intervention_measures(spark, small_root, by=tuple(INTERVENTION_DIMENSIONS))
    assert grouped.agg(F.sum("emails")).first()[0] == reports.join_interventions_to_customers(
        spark, small_root).count()


def test_amounts_round_to_the_same_cent_as_decimals(spark):
    amounts = [0.0, -0.0, 0.004999999999999999, 0.005, -0.005, 1.005, 2.675, -2.675, 0.285, 1.115, 8.345, 1234.565,
               -99999.995, 999999999999.99, 1e12, -1e12, 1e30, float("inf"), float("nan"), None]
    rows = spark.createDataFrame([(a,) for a in amounts + [n / 1000 for n in range(-3000, 3000)]], "amount double")
    by_decimal = ("CASE WHEN amount IS NOT NULL THEN CAST(ROUND(least(greatest(amount, -1e26D), 1e26D) * 100)"
                  " AS DECIMAL(29,0)) END")
    assert rows.filter(f"NOT (({cents_sql('amount')}) <=> ({by_decimal}))").isEmpty()


def test_features_do_not_group_log_rows_that_only_the_fan_out_needs(spark):
    tables = [frame(spark, "dim_customers", [customer("C1")]), frame(spark, "dim_accounts", [account("A1", "C1")]),
              frame(spark, "fact_transaction_ledger", [txn("T1", "A1", 1.0)]),
              frame(spark, "app_activity_logs", [log("L1", "C1", error="ERR_500"), log("L2", "C1")]),
              frame(spark, "support_cases", [case("K1", "C1", 0.5)])]
    plain, fanned = (customer_features(*tables, as_of=AS_OF, join_fanout=fan) for fan in (False, True))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (plain, fanned)]
    assert ["logrows" in plan for plan in plans] == [False, True]
    assert (plain.first()["total_spend_30d"], fanned.first()["total_spend_30d"]) == (1.0, 2.0)
