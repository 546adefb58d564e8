"""30-day customer activity features.

For each distinct customer id the features are

* ``txn_count_30d``     distinct transaction refs on the customer's accounts,
* ``total_spend_30d``   sum of all amounts on those accounts,
* ``wire_out_30d``      sum of ``WIRE_OUT`` amounts,
* ``error_count_30d``   distinct app-log ids carrying an error code,
* ``support_cases_30d`` distinct support-case ids,
* ``avg_sentiment``     exact mean case sentiment, 0.5 when there is none,
* ``active_days_30d``   distinct calendar days with any app-log row,

all over rows dated at or after ``as_of`` minus 30 days, plus ``computed_at``.

Each source is reduced on its own to rows at its distinct-value level
(customer and transaction ref, customer and error log id or calendar day,
customer and case id); those rows and the customer ids are unioned and a
single ``groupBy(customer_id)`` computes every feature, so one customer's
ledger rows are never multiplied by their log and case rows, and there is no
chain of per-customer joins. Each grouping aggregates partially on the map
side and shuffles on (customer, value) pairs first, so a customer holding a
large share of the rows is spread across many tasks before its rows collapse
to one. The ledger-to-owner join, the one place a hot account's raw rows meet
a dimension, is salted: hot accounts are split across several tasks.
Broadcasting the owner map is left to adaptive execution, which does it only
when the map's measured size is under the broadcast threshold.

``join_fanout=True`` gives the sums of a query that joins all five tables
before grouping (kept for comparison with reports built that way): the counts
and the mean are unchanged, but each money sum is multiplied by (customer rows
with the id) x max(1, in-window log rows) x max(1, in-window case rows), and an
account row repeated for the same owner counts its ledger once per row. This
is computed from per-source counts, not by materialising the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.functions.exact import SENTIMENT_UNIT, cents_sql
from churnwatch.functions.timewin import (DEFAULT_AS_OF, as_timestamp, trailing_window,
                                         window_start)
from churnwatch.operators.skew import DEFAULT_ROWS_PER_TASK, salted_join

FEATURE_COLUMNS = ["txn_count_30d", "total_spend_30d", "wire_out_30d", "error_count_30d",
                   "support_cases_30d", "avg_sentiment", "active_days_30d"]

NEUTRAL_SENTIMENT = 0.5
WIRE_CODE = "WIRE_OUT"


def account_owners(accounts: DataFrame) -> DataFrame:
    """Distinct (account_id, customer_id) ownership pairs."""
    return accounts.select("account_id", "customer_id").distinct()


def recent_ledger(ledger: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return trailing_window(ledger, "posting_date", as_of, days)


# The rows every source contributes to the final per-customer aggregation:
# (customer_id, kind, value, n, cents, wire, units, scored).
_MEASURES = {"n": "BIGINT", "cents": "DECIMAL(38,0)", "wire": "DECIMAL(38,0)",
             "units": "BIGINT", "scored": "BIGINT"}


def _part(df: DataFrame, kind: str, value: str = "NULL", **cols: str) -> DataFrame:
    """Project rows onto the common layout; ``kind``, ``value`` and ``cols`` are SQL."""
    exprs = ["customer_id", f"CAST({kind} AS STRING) AS kind",
             f"CAST({value} AS STRING) AS value"]
    exprs += [f"CAST({cols.get(m, 'NULL')} AS {dtype}) AS {m}" for m, dtype in _MEASURES.items()]
    return df.selectExpr(*exprs)


def _window_sql(col: str, as_of, days: int) -> str:
    start = window_start(as_of, days).isoformat(sep=" ", timespec="microseconds")
    return f"{col} >= TIMESTAMP_NTZ '{start}'"


# Sums over any number of rows stay within 38 digits: an amount beyond 10^26 counts as 10^26.
_CENTS = cents_sql("amount")
_WIRE_CENTS = f"CASE WHEN transaction_code = '{WIRE_CODE}' THEN {_CENTS} ELSE 0 END"
_UNITS = f"CAST(ROUND(sentiment_score * {SENTIMENT_UNIT}) AS BIGINT)"


def _ledger_parts(accounts: DataFrame, ledger: DataFrame, as_of, days: int,
                  rows_per_task: int) -> DataFrame:
    """One row per (customer, transaction ref) with its exact cent sums."""
    recent = ledger.filter(_window_sql("posting_date", as_of, days)).selectExpr(
        "account_id", "transaction_ref", f"{_CENTS} AS cents",
        f"{_WIRE_CENTS} AS wire_cents")
    owned = salted_join(recent, account_owners(accounts), "account_id", "inner", rows_per_task)
    per_ref = owned.filter("customer_id IS NOT NULL").groupBy(
        "customer_id", "transaction_ref").agg(
        F.expr("sum(cents) AS cents"), F.expr("sum(wire_cents) AS wire"))
    return _part(per_ref, "'ref'", "transaction_ref", cents="cents", wire="wire")


def _log_parts(logs: DataFrame, as_of, days: int, count_rows: bool = True) -> DataFrame:
    """One row per (customer, error log id), (customer, day), plus a row count if asked for.

    A single scan feeds all of them: each log row is exploded into its
    keys and the grouped count collapses repeats map-side.
    """
    recent = logs.filter(_window_sql("event_timestamp", as_of, days)) \
                 .filter("customer_id IS NOT NULL")
    keys = ["CASE WHEN error_code IS NOT NULL THEN named_struct('kind', 'err', 'value', log_id) END",
            "named_struct('kind', 'day', 'value', CAST(to_date(event_timestamp) AS STRING))"]
    if count_rows:
        keys.append("named_struct('kind', 'logrows', 'value', CAST(NULL AS STRING))")
    keyed = recent.selectExpr("customer_id", f"explode(array_compact(array({', '.join(keys)}))) AS k")
    grouped = keyed.groupBy("customer_id", "k.kind", "k.value").agg(F.expr("count(1) AS n"))
    return _part(grouped, "kind", "value", n="n")


def _case_parts(cases: DataFrame, as_of, days: int) -> DataFrame:
    """One row per (customer, case id) with its rows and sentiment sums."""
    recent = cases.filter(_window_sql("open_timestamp", as_of, days)) \
                  .filter("customer_id IS NOT NULL")
    per_case = recent.groupBy("customer_id", "case_id").agg(
        F.expr("count(1) AS n"),
        F.expr(f"sum({_UNITS}) AS units"),
        F.expr("count(sentiment_score) AS scored"))
    return _part(per_case, "'case'", "case_id", n="n", units="units", scored="scored")


def _fanout_parts(accounts: DataFrame, ledger: DataFrame, as_of, days: int) -> DataFrame:
    """Per customer: ledger sums over every account row (not distinct owners).

    The ledger is first reduced to one row per account (partial aggregation
    collapses a hot account map-side), so the join meets one row per account.
    """
    per_account = ledger.filter(_window_sql("posting_date", as_of, days)).groupBy(
        "account_id").agg(
        F.expr(f"sum({_CENTS}) AS cents"),
        F.expr(f"sum({_WIRE_CENTS}) AS wire"))
    per_row = accounts.select("account_id", "customer_id").filter(
        "customer_id IS NOT NULL").join(per_account, "account_id")
    return _part(per_row, "'fan'", cents="cents", wire="wire")


# Per customer aggregates over the unioned rows: (output, SQL aggregate).
_FEATURE_AGGREGATES = [
    ("customer_rows", "sum(CASE WHEN kind = 'customer' THEN n END)"),
    ("txn_count_30d", "count(CASE WHEN kind = 'ref' THEN value END)"),
    ("spend_cents", "sum(CASE WHEN kind = 'ref' THEN cents END)"),
    ("wire_cents", "sum(CASE WHEN kind = 'ref' THEN wire END)"),
    ("error_count_30d", "count(CASE WHEN kind = 'err' THEN value END)"),
    ("active_days_30d", "count(CASE WHEN kind = 'day' THEN value END)"),
    ("log_rows", "sum(CASE WHEN kind = 'logrows' THEN n END)"),
    ("support_cases_30d", "count(CASE WHEN kind = 'case' THEN value END)"),
    ("case_rows", "sum(CASE WHEN kind = 'case' THEN n END)"),
    ("sentiment_units", "sum(CASE WHEN kind = 'case' THEN units END)"),
    ("sentiment_n", "sum(CASE WHEN kind = 'case' THEN scored END)"),
    ("fan_cents", "sum(CASE WHEN kind = 'fan' THEN cents END)"),
    ("fan_wire", "sum(CASE WHEN kind = 'fan' THEN wire END)"),
]


SOURCES = ("ledger", "logs", "cases")


def _moves(stored: DataFrame, news: DataFrame, time: str, prev_as_of, as_of, days: int) -> DataFrame:
    """Rows of either window; ``was`` and ``now`` are 1 where the earlier and the later one has the row."""
    now = f"CAST({_window_sql(time, as_of, days)} AS INT) AS now"
    return stored.filter(_window_sql(time, prev_as_of, days)).selectExpr("*", "1 AS was", now).unionByName(
        news.filter(_window_sql(time, as_of, days)).selectExpr("*", "0 AS was", "1 AS now"))


# A value counts once however many rows hold it, so it counts anew or no more only with its first or last row.
_COUNTED = "max(now) - max(was)"


def sum_changes(new_customers: DataFrame, owners: DataFrame, stored: tuple[DataFrame, DataFrame, DataFrame],
                news: tuple[DataFrame, DataFrame, DataFrame], prev_as_of, as_of, days: int = 30) -> DataFrame:
    """Per customer touched by rows that arrived or left the window: what to add to each of the ``SUMS``.

    ``stored`` are the ledger, log and case rows that were there at
    ``prev_as_of``, ``news`` those that arrived since, ``owners`` the
    ``account_owners``. Rows that stay in the window are read only to see which
    values they still hold: of the ledger, the references of arriving and leaving
    rows alone meet the owners.
    """
    ledger, logs, cases = (_moves(old, new, time, prev_as_of, as_of, days) for old, new, time in zip(
        stored, news, ("posting_date", "event_timestamp", "open_timestamp")))
    moved = ledger.filter("was <> now").selectExpr(
        "account_id", "transaction_ref", "was", "now", f"(now - was) * {_CENTS} AS cents",
        f"(now - was) * {_WIRE_CENTS} AS wire")
    # Hashes are shuffled and sorted faster than texts; a stray row that they let through changes no sum.
    staying = ledger.filter("was = now").withColumn("ref_hash", F.xxhash64("transaction_ref")).join(
        moved.select(F.xxhash64("transaction_ref").alias("ref_hash")).distinct(), "ref_hash", "left_semi").selectExpr(
        "account_id", "transaction_ref", "was", "now", "0 AS cents", "0 AS wire")
    refs = moved.unionByName(staying).join(owners, "account_id").groupBy(
        "customer_id", "transaction_ref").agg(
        F.expr(f"{_COUNTED} AS txn_count_30d"), F.expr("sum(cents) AS spend_cents"),
        F.expr("sum(wire) AS wire_cents"))
    errors = logs.filter("error_code IS NOT NULL").groupBy("customer_id", "log_id").agg(
        F.expr(f"{_COUNTED} AS error_count_30d"))
    active = logs.groupBy("customer_id", F.to_date("event_timestamp")).agg(
        F.expr(f"{_COUNTED} AS active_days_30d"))
    opened = cases.groupBy("customer_id", "case_id").agg(
        F.expr(f"{_COUNTED} AS support_cases_30d"),
        F.expr(f"sum((now - was) * {_UNITS}) AS sentiment_units"),
        F.expr("sum(CASE WHEN sentiment_score IS NOT NULL THEN now - was END) AS sentiment_n"))
    signed_up = new_customers.groupBy("customer_id").agg(F.expr("count(1) AS customer_rows"))
    return add_sums(*[part.filter("customer_id IS NOT NULL").filter(
        " OR ".join(f"{c} <> 0" for c in part.columns if c in SUMS)) for part in (refs, errors, active, opened)],
        signed_up)


def add_sums(*parts: DataFrame) -> DataFrame:
    """One row per customer id with the total of each of the ``SUMS``; a part may lack some of them."""
    def laid_out(part: DataFrame) -> DataFrame:
        return part.selectExpr("customer_id", *[
            f"CAST({n if n in part.columns else 'NULL'} AS {'DECIMAL(38,0)' if n.endswith('cents') else 'BIGINT'}) AS {n}"
            for n in SUMS])
    return reduce(DataFrame.unionByName, map(laid_out, parts)).groupBy("customer_id").agg(
        *[F.expr(f"sum({n}) AS {n}") for n in SUMS])


def feature_aggregates(customers: DataFrame, accounts: DataFrame | None = None,
                       ledger: DataFrame | None = None, logs: DataFrame | None = None,
                       cases: DataFrame | None = None, as_of=DEFAULT_AS_OF, days: int = 30,
                       join_fanout: bool = False,
                       rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                       count_log_rows: bool = True,
                       registered_only: bool = True) -> DataFrame:
    """Raw per-customer aggregates for every distinct customer id.

    Each given source contributes rows at its distinct-value level (customer
    and ref, customer and log id or day, customer and case); those rows and the
    customer ids are unioned and one ``groupBy(customer_id)`` computes every
    aggregate with conditional sums and counts. A source left out (None)
    contributes nothing, so reports that need one source read only that one.
    This single aggregation replaces a chain of per-customer outer joins: one
    shuffle instead of one per join, and its partial aggregation collapses a
    hot customer map-side. ``registered_only=False`` adds the ids that have
    activity but no customer row (yet).
    """
    ids = customers.groupBy("customer_id").agg(F.expr("count(1) AS n"))
    parts = [_part(ids, "'customer'", n="n")]
    if ledger is not None:
        parts.append(_ledger_parts(accounts, ledger, as_of, days, rows_per_task))
        if join_fanout:
            parts.append(_fanout_parts(accounts, ledger, as_of, days))
    if logs is not None:
        parts.append(_log_parts(logs, as_of, days, count_log_rows))
    if cases is not None:
        parts.append(_case_parts(cases, as_of, days))
    rows = reduce(DataFrame.union, parts)
    agg = rows.groupBy("customer_id").agg(
        *[F.expr(f"{sql} AS {name}") for name, sql in _FEATURE_AGGREGATES])
    return agg.filter("customer_rows > 0") if registered_only else agg


_MEAN_SENTIMENT = (f"CASE WHEN coalesce(sentiment_n, 0) > 0 THEN CAST(sentiment_units AS DOUBLE)"
                   f" / (CAST(sentiment_n AS DOUBLE) * {float(SENTIMENT_UNIT)}D)"
                   f" ELSE {NEUTRAL_SENTIMENT}D END")

# Output columns over ``feature_aggregates``: (name, SQL).
FEATURE_SQL = {
    "txn_count_30d": "CAST(coalesce(txn_count_30d, 0) AS BIGINT)",
    "total_spend_30d": "CAST(coalesce(spend_cents, 0) AS DOUBLE) / 100.0D",
    "wire_out_30d": "CAST(coalesce(wire_cents, 0) AS DOUBLE) / 100.0D",
    "error_count_30d": "CAST(coalesce(error_count_30d, 0) AS BIGINT)",
    "support_cases_30d": "CAST(coalesce(support_cases_30d, 0) AS BIGINT)",
    "avg_sentiment": _MEAN_SENTIMENT,
    "active_days_30d": "CAST(coalesce(active_days_30d, 0) AS BIGINT)",
    "log_rows": "CAST(coalesce(log_rows, 0) AS BIGINT)",
    "case_rows": "CAST(coalesce(case_rows, 0) AS BIGINT)",
}


def select_features(aggregates: DataFrame, names: list[str]) -> DataFrame:
    """``customer_id`` and the named output columns of ``feature_aggregates``."""
    return aggregates.selectExpr("customer_id", *[f"{FEATURE_SQL[n]} AS {n}" for n in names])


# What the features are computed from. Each is a sum, so a change of the rows adds to it.
SUMS = ["customer_rows", "txn_count_30d", "spend_cents", "wire_cents", "error_count_30d",
        "support_cases_30d", "sentiment_units", "sentiment_n", "active_days_30d"]


def running_features(sums: DataFrame, as_of) -> DataFrame:
    """The features and ``computed_at`` with the ``SUMS`` behind them, for the next refresh to add to.

    Ids without a customer row are kept, with ``customer_rows`` 0: their activity
    counts once they sign up.
    """
    computed_at = as_timestamp(as_of).isoformat(sep=" ", timespec="microseconds")
    return sums.selectExpr(
        "customer_id", *[f"{FEATURE_SQL[n]} AS {n}" for n in FEATURE_COLUMNS],
        f"TIMESTAMP_NTZ '{computed_at}' AS computed_at",
        *[f"coalesce({n}, 0) AS {n}" for n in SUMS if n not in FEATURE_COLUMNS])


def customer_features(customers: DataFrame, accounts: DataFrame, ledger: DataFrame,
                      logs: DataFrame, cases: DataFrame, as_of=DEFAULT_AS_OF,
                      days: int = 30, join_fanout: bool = False,
                      rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                      running: bool = False) -> DataFrame:
    """One row per distinct customer id with the seven features and ``computed_at``.

    ``running`` gives the form that ``running_features`` describes.
    """
    if running:
        return running_features(feature_aggregates(
            customers, accounts, ledger, logs, cases, as_of, days, rows_per_task=rows_per_task,
            count_log_rows=False, registered_only=False), as_of)
    agg = feature_aggregates(customers, accounts, ledger, logs, cases, as_of, days,
                             join_fanout, rows_per_task, count_log_rows=join_fanout)
    if join_fanout:
        # Three of the four factors grow with the data: their product outgrows 64 bits, and
        # with absurd amounts 38 digits, where only a double can hold it.
        multiplier = ("customer_rows * greatest(coalesce(log_rows, 0), 1)"
                      " * greatest(coalesce(case_rows, 0), 1)")
        spend, wire = (
            f"coalesce(CAST(try_multiply({cents}, {multiplier}) AS DOUBLE),"
            f" CAST({cents} AS DOUBLE) * ({multiplier}), 0.0D) / 100.0D"
            for cents in ("fan_cents", "fan_wire"))
    else:
        spend, wire = FEATURE_SQL["total_spend_30d"], FEATURE_SQL["wire_out_30d"]
    computed_at = as_timestamp(as_of).isoformat(sep=" ", timespec="microseconds")
    return agg.selectExpr(
        "customer_id",
        f"{FEATURE_SQL['txn_count_30d']} AS txn_count_30d",
        f"{spend} AS total_spend_30d",
        f"{wire} AS wire_out_30d",
        f"{FEATURE_SQL['error_count_30d']} AS error_count_30d",
        f"{FEATURE_SQL['support_cases_30d']} AS support_cases_30d",
        f"{FEATURE_SQL['avg_sentiment']} AS avg_sentiment",
        f"{FEATURE_SQL['active_days_30d']} AS active_days_30d",
        f"TIMESTAMP_NTZ '{computed_at}' AS computed_at")
