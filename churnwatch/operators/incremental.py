"""Incremental feature refresh and risk-change detection.

Between two reporting times ``prev_as_of`` and ``as_of`` a customer's
features can change because rows dated after ``prev_as_of`` arrived, because
rows dated in ``[prev_as_of - days, as_of - days)`` aged out of the window, or
because the customer or an account came, went or changed hands. Every other
customer keeps their values; only ``computed_at`` moves. So the refresh
recomputes the changed customers over their own rows (semi-joined down to them)
and restamps the rest of the previous snapshot. The result equals a full
recomputation at ``as_of``.

Without further word, a row counts as new if it is dated after ``prev_as_of``.
Where rows can arrive late, give the rows stored since the last refresh as
``news``: then arrival decides, and a late row updates its customer however
old it is.

A job that refreshes often keeps its snapshots in the running form
(``features.running_features``). The changed customers then come with what to
add to their sums, so a refresh costs what arrived and left the window, not the
whole windows of the customers it touches.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.functions.timewin import ts_literal, window_start
from churnwatch.operators.features import (FEATURE_COLUMNS, account_owners, add_sums, customer_features,
                                           running_features, sum_changes)
from churnwatch.operators.skew import salted_join


def _touched(df: DataFrame, col: str, key: str, prev_as_of: dt.datetime, as_of: dt.datetime,
             days: int, news: DataFrame | None) -> DataFrame:
    """Keys of rows that arrived since ``prev_as_of`` or left the window in between."""
    c = F.col(col)
    left = (c >= ts_literal(window_start(prev_as_of, days))) & \
           (c < ts_literal(window_start(as_of, days)))
    if news is None:
        return df.filter((c > ts_literal(prev_as_of)) | left).select(key)
    return df.filter(left).select(key).unionByName(news.select(key))


def _difference(before: DataFrame, now: DataFrame) -> DataFrame:
    """Distinct rows that only one of the two tables has."""
    return before.subtract(now).unionByName(now.subtract(before))


def changed_customers(previous: DataFrame, customers: DataFrame, accounts: DataFrame,
                      ledger: DataFrame, logs: DataFrame, cases: DataFrame,
                      prev_as_of: dt.datetime, as_of: dt.datetime, days: int = 30,
                      previous_owners: DataFrame | None = None,
                      news: tuple[DataFrame, DataFrame, DataFrame] | None = None,
                      new_customers: DataFrame | None = None) -> DataFrame:
    """Distinct ids whose features may differ between the two reporting times.

    ``previous`` is the earlier snapshot, ``previous_owners`` the ``account_owners``
    of its time; without them, accounts count as unchanged. ``news`` are the
    ledger, log and case rows that arrived since then, if not told by their dates.

    For a running ``previous``, give the customer rows that arrived as
    ``new_customers``, and as ``ledger``, ``logs`` and ``cases`` the rows without
    the news; each id then comes with the changes of its sums. Accounts must be
    the same at both times; a stored ``previous_owners`` saves finding the pairs anew.
    """
    if new_customers is not None:
        owners = account_owners(accounts) if previous_owners is None else previous_owners
        return sum_changes(new_customers, owners, (ledger, logs, cases), news, prev_as_of, as_of, days)
    new_ledger, new_logs, new_cases = news or (None, None, None)
    touched_accounts = _touched(ledger, "posting_date", "account_id", prev_as_of, as_of, days,
                                new_ledger).distinct()
    via_ledger = account_owners(accounts).join(touched_accounts, "account_id") \
        .select("customer_id")
    via_logs = _touched(logs, "event_timestamp", "customer_id", prev_as_of, as_of, days, new_logs)
    via_cases = _touched(cases, "open_timestamp", "customer_id", prev_as_of, as_of, days, new_cases)
    parts = [via_ledger, via_logs, via_cases,
             _difference(previous.select("customer_id"), customers.select("customer_id"))]
    if previous_owners is not None:
        owners = account_owners(accounts)
        parts.append(_difference(previous_owners.select(owners.columns), owners)
                     .select("customer_id"))
    return reduce(DataFrame.unionByName, parts).distinct()


def advance_features(previous: DataFrame, customers: DataFrame, accounts: DataFrame,
                     ledger: DataFrame, logs: DataFrame, cases: DataFrame,
                     prev_as_of: dt.datetime, as_of: dt.datetime, days: int = 30,
                     changed: DataFrame | None = None,
                     previous_owners: DataFrame | None = None) -> DataFrame:
    """The feature snapshot at ``as_of`` from the one at ``prev_as_of``.

    ``changed`` may be given as a stored table of the changed customer ids;
    it is read by five joins, so storing it once saves recomputing it. If it holds
    the changes of a running ``previous``, they are added up and nothing else is read.
    """
    if changed is not None and "customer_rows" in changed.columns:
        return running_features(add_sums(previous, changed), as_of)
    if changed is None:
        changed = changed_customers(previous, customers, accounts, ledger, logs, cases,
                                    prev_as_of, as_of, days, previous_owners)
    mine = customers.join(changed, "customer_id", "left_semi")
    my_accounts = accounts.join(changed, "customer_id", "left_semi")
    # The features join the ledger to these accounts, so it needs no join of its own here.
    recomputed = customer_features(
        mine, my_accounts, ledger, salted_join(logs, changed, "customer_id"),
        salted_join(cases, changed, "customer_id"), as_of=as_of, days=days)
    kept = previous.join(changed, "customer_id", "left_anti").select(
        "customer_id", *FEATURE_COLUMNS, ts_literal(as_of).alias("computed_at"))
    return kept.unionByName(recomputed)


def feature_changes(previous: DataFrame, current: DataFrame, changed: DataFrame) -> DataFrame:
    """Current rows of ``changed`` customers who are new or differ in any feature."""
    def values(prefix: str) -> str:
        return f"struct({', '.join(f'{prefix}.{c}' for c in FEATURE_COLUMNS)})"
    now = current.join(changed, "customer_id", "left_semi").alias("now")
    before = previous.join(changed, "customer_id", "left_semi").alias("before")
    return now.join(before, "customer_id", "left").filter(
        f"before.computed_at IS NULL OR NOT ({values('now')} <=> {values('before')})").select("now.*")


def newly_high(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Ids HIGH in ``current`` and not HIGH (or absent) in ``previous``.

    All prediction rows of one id share one score, so each side is reduced
    to one row per id before the join.
    """
    now = current.filter(F.col("risk_class") == "HIGH").groupBy("customer_id").agg(
        F.max("churn_score").alias("churn_score"))
    before = previous.groupBy("customer_id").agg(F.max("risk_class").alias("previous_class"))
    joined = now.join(before, "customer_id", "left")
    return joined.filter(F.col("previous_class").isNull() | (F.col("previous_class") != "HIGH")) \
        .select("customer_id", "previous_class", "churn_score")


def transitions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct customers per (previous class, current class); NULL means absent."""
    now = current.groupBy("customer_id").agg(F.max("risk_class").alias("current_class"))
    before = previous.groupBy("customer_id").agg(F.max("risk_class").alias("previous_class"))
    both = now.join(before, "customer_id", "full")
    return both.groupBy("previous_class", "current_class").agg(
        F.count(F.lit(1)).alias("customers"))
