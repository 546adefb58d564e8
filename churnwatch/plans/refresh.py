"""Snapshot refresh, incremental feature refresh and risk-change reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.timewin import DEFAULT_AS_OF, as_timestamp
from churnwatch.operators import incremental
from churnwatch.operators.features import account_owners, customer_features
from churnwatch.operators.scoring import predict
from churnwatch.plans.common import tables
from churnwatch.session import workspace
from churnwatch.sources.snapshots import SnapshotStore
from churnwatch.sources.tables import Tables

PREVIOUS_AS_OF = DEFAULT_AS_OF - dt.timedelta(days=7)


def refresh(spark: SparkSession, root: str, path: str, as_of=DEFAULT_AS_OF,
            snapshot_id: int | None = None) -> SnapshotStore:
    """Store features, then predictions from the stored features, both at ``as_of``.

    Predictions are computed from the features just written, so both tables
    of a snapshot come from the same reporting time and the features are
    computed once. The snapshot becomes visible only when both are stored.
    """
    return store_snapshot(tables(spark, root), path, as_of, snapshot_id)


def store_snapshot(t: Tables, path: str, as_of=DEFAULT_AS_OF,
                   snapshot_id: int | None = None) -> SnapshotStore:
    """``refresh`` over any set of tables, such as those of a shared store."""
    snaps = SnapshotStore(t.spark, path)
    features = customer_features(t.customers, t.accounts, t.ledger, t.logs, t.cases, as_of=as_of)
    snaps.publish({"features": features,
                   "predictions": lambda written: predict(written("features"), t.customers, as_of)},
                  as_timestamp(as_of), snapshot_id)
    return snaps


def refresh_snapshots(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recompute and store features and predictions; returns the stored predictions."""
    snaps = refresh(spark, root, workspace(spark, "snapshots"), as_of, snapshot_id=1)
    return snaps.read("predictions", 1)


def _history_until(spark: SparkSession, root: str, until: dt.datetime):
    """The tables as they stood at ``until``: fact rows dated at or before it."""
    t = tables(spark, root)
    bound = F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz")
    return (t.customers, t.accounts,
            t.ledger.filter(F.col("posting_date") <= bound),
            t.logs.filter(F.col("event_timestamp") <= bound),
            t.cases.filter(F.col("open_timestamp") <= bound))


def incremental_features(spark: SparkSession, root: str, prev_as_of=PREVIOUS_AS_OF,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Advance a stored feature snapshot to ``as_of``, recomputing only changed customers."""
    prev_as_of, as_of = as_timestamp(prev_as_of), as_timestamp(as_of)
    snaps = SnapshotStore(spark, workspace(spark, "feature-snapshots"))
    customers, accounts, ledger, logs, cases = _history_until(spark, root, prev_as_of)
    snaps.publish({"features": customer_features(customers, accounts, ledger, logs, cases,
                                                 as_of=prev_as_of),
                   "owners": account_owners(accounts)}, prev_as_of, snapshot_id=1)
    previous = snaps.read("features", 1)
    t = tables(spark, root)
    snaps.publish({
        "changed_customers": incremental.changed_customers(
            previous, t.customers, t.accounts, t.ledger, t.logs, t.cases, prev_as_of, as_of,
            previous_owners=snaps.read("owners", 1)),
        "features": lambda written: incremental.advance_features(
            previous, t.customers, t.accounts, t.ledger, t.logs, t.cases, prev_as_of, as_of,
            changed=written("changed_customers"))}, as_of, snapshot_id=2)
    return snaps.read("features", 2)


def _two_predictions(spark: SparkSession, root: str, prev_as_of, as_of):
    prev_as_of, as_of = as_timestamp(prev_as_of), as_timestamp(as_of)
    t = tables(spark, root)
    current = predict(customer_features(t.customers, t.accounts, t.ledger, t.logs, t.cases,
                                        as_of=as_of), t.customers, as_of)
    customers, accounts, ledger, logs, cases = _history_until(spark, root, prev_as_of)
    previous = predict(customer_features(customers, accounts, ledger, logs, cases,
                                         as_of=prev_as_of), customers, prev_as_of)
    return previous, current


def new_high_risk(spark: SparkSession, root: str, prev_as_of=PREVIOUS_AS_OF,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers HIGH now who were not HIGH at the previous reporting time."""
    previous, current = _two_predictions(spark, root, prev_as_of, as_of)
    return incremental.newly_high(previous, current)


def risk_transitions(spark: SparkSession, root: str, prev_as_of=PREVIOUS_AS_OF,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many customers moved between risk classes since the previous reporting time."""
    previous, current = _two_predictions(spark, root, prev_as_of, as_of)
    return incremental.transitions(previous, current)
