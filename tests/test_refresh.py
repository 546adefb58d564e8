"""Incremental refresh equals full recomputation as time advances; exact means."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnwatch.operators.features import (account_owners, customer_features, feature_aggregates,
                                           select_features)
from churnwatch.operators.incremental import advance_features
from churnwatch.plans.refresh import _history_until
from churnwatch.sources.tables import Tables
from tables import AS_OF, DAY, account, case, customer, frame, log, txn


def _features_until(spark, root, as_of):
    customers, accounts, ledger, logs, cases = _history_until(spark, root, as_of)
    return customer_features(customers, accounts, ledger, logs, cases, as_of=as_of)


def test_incremental_equals_full_for_other_dates(spark, mid_root):
    t = Tables(spark, mid_root)
    for prev, now in [(dt.datetime(2026, 6, 10, 12), dt.datetime(2026, 6, 20, 6)),
                      (dt.datetime(2026, 6, 25), dt.datetime(2026, 7, 2))]:
        previous = _features_until(spark, mid_root, prev)
        customers, accounts, ledger, logs, cases = _history_until(spark, mid_root, now)
        advanced = advance_features(previous, customers, accounts, ledger, logs, cases, prev, now)
        full = customer_features(customers, accounts, ledger, logs, cases, as_of=now)
        assert advanced.exceptAll(full).isEmpty() and full.exceptAll(advanced).isEmpty()
        assert advanced.count() == t.customers.select("customer_id").distinct().count()


def test_incremental_follows_customers_and_accounts_that_come_and_go(spark):
    names = ["dim_customers", "dim_accounts", "fact_transaction_ledger", "app_activity_logs",
             "support_cases"]
    facts = [[txn("T1", "A1", 10.0, when=AS_OF - 10 * DAY), txn("T2", "A2", 5.0, when=AS_OF - 9 * DAY)],
             [log("L1", "C1", AS_OF - 9 * DAY)], [case("K1", "C2", 0.25, AS_OF - 9 * DAY)]]
    before = [[customer("C1"), customer("C2"), customer("C3")],
              [account("A1", "C1"), account("A2", "C2")], *facts]
    # C3 left, the idle C4 came, A2 went to C1.
    after = [[customer("C1"), customer("C2"), customer("C4")],
             [account("A1", "C1"), account("A2", "C1")], *facts]
    old, new = ([frame(spark, n, rows) for n, rows in zip(names, side)] for side in (before, after))
    prev = AS_OF - 5 * DAY
    got = advance_features(customer_features(*old, as_of=prev), *new, prev, AS_OF,
                           previous_owners=account_owners(old[1]))
    want = customer_features(*new, as_of=AS_OF)
    assert sorted(got.collect()) == sorted(want.collect())
    assert {r["customer_id"]: r["total_spend_30d"] for r in got.collect()} == {
        "C1": 15.0, "C2": 0.0, "C4": 0.0}


def test_sums_over_joined_rows_may_outgrow_64_bits(spark):
    # 10^14 cents for each of 100 ledger rows, 100 log rows and 100 cases: 10^20.
    tables = [frame(spark, "dim_customers", [customer("C1")]),
              frame(spark, "dim_accounts", [account("A1", "C1")]),
              frame(spark, "fact_transaction_ledger", [txn(f"T{i}", "A1", 1e12) for i in range(100)]),
              frame(spark, "app_activity_logs", [log(f"L{i}", "C1") for i in range(100)]),
              frame(spark, "support_cases", [case(f"K{i}", "C1", 0.5) for i in range(100)])]
    row = customer_features(*tables, as_of=AS_OF, join_fanout=True).first()
    assert row["total_spend_30d"] == 1e18


def test_absurd_amounts_stop_no_feature(spark):
    # Up to 10^26 an amount counts exactly, beyond it as 10^26.
    amounts = {"C1": [1e18, 0.01], "C2": [float("inf"), 5.0], "C3": [1e300], "C4": [None, 2.5]}
    tables = [frame(spark, "dim_customers", [customer(c) for c in amounts]),
              frame(spark, "dim_accounts", [account(f"A{c}", c) for c in amounts]),
              frame(spark, "fact_transaction_ledger",
                    [txn(f"T{c}{i}", f"A{c}", a, "WIRE_OUT") for c, row in amounts.items()
                     for i, a in enumerate(row)]),
              frame(spark, "app_activity_logs", [log("L1", "C1")]),
              frame(spark, "support_cases", [case("K1", "C1", 0.5)])]
    for fanout in (False, True):
        got = {r["customer_id"]: r["total_spend_30d"] for r in
               customer_features(*tables, as_of=AS_OF, join_fanout=fanout).collect()}
        assert got == pytest.approx({"C1": 1e18, "C2": 1e26, "C3": 1e26, "C4": 2.5}, rel=1e-15)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=100)),
                min_size=1, max_size=12))
def test_mean_sentiment_is_the_exact_mean(spark, hundredths):
    rows = [case(f"K{i}", "C1", None if h is None else h / 100) for i, h in enumerate(hundredths)]
    aggregates = feature_aggregates(frame(spark, "dim_customers", [customer("C1")]),
                                    cases=frame(spark, "support_cases", rows), as_of=AS_OF)
    got = select_features(aggregates, ["avg_sentiment"]).collect()[0]["avg_sentiment"]
    present = [Fraction(h, 100) for h in hundredths if h is not None]
    want = float(sum(present) / len(present)) if present else 0.5
    assert got == want
