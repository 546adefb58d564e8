"""Salted joins equal plain joins and really split hot keys."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from churnwatch.operators.features import account_owners, feature_aggregates, recent_ledger
from churnwatch.operators.skew import hot_keys, salted_join
from churnwatch.sources.tables import Tables


def test_salted_join_equals_plain_join(spark, mid_root):
    t = Tables(spark, mid_root)
    recent = recent_ledger(t.ledger).select("account_id", "transaction_ref", "amount")
    owners = account_owners(t.accounts)
    plain = recent.join(owners, "account_id")
    salted = salted_join(recent, owners, "account_id", "inner", rows_per_task=50)
    assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()
    left_plain = recent.join(owners, "account_id", "left")
    left_salted = salted_join(recent, owners, "account_id", "left", rows_per_task=50)
    assert left_salted.exceptAll(left_plain).isEmpty()
    assert left_plain.exceptAll(left_salted).isEmpty()


def test_hot_account_is_split_into_several_salts(spark, mid_root):
    t = Tables(spark, mid_root)
    recent = recent_ledger(t.ledger)
    hot = {r["account_id"]: r["__salts"] for r in hot_keys(recent, "account_id", 100).collect()}
    assert hot.get("A10000003", 0) > 1
    hot_rows = recent.filter(F.col("account_id") == "A10000003").count()
    assert hot["A10000003"] == -(-hot_rows // 100)


def test_summary_does_not_depend_on_salting(spark, mid_root):
    t = Tables(spark, mid_root)
    a = feature_aggregates(t.customers, t.accounts, ledger=t.ledger, rows_per_task=40)
    b = feature_aggregates(t.customers, t.accounts, ledger=t.ledger, rows_per_task=10**9)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    buf = io.StringIO()
    with redirect_stdout(buf):
        a.explain()
    assert "__salt" in buf.getvalue()


def test_sampled_detection_finds_the_hot_account(spark):
    import os
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    recent = recent_ledger(t.ledger)
    hot = {r["account_id"]: r["__salts"] for r in hot_keys(recent, "account_id", 1000).collect()}
    exact = recent.filter(F.col("account_id") == "A10000003").count()
    assert set(hot) == {"A10000003"}
    assert abs(hot["A10000003"] - exact / 1000) <= 2
