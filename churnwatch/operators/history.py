"""Scores at many reporting times from one pass over the history.

The 30-day windows of weekly reporting times overlap, so computing each on its
own reads most rows four or five times. Here every source is scanned once:
each row is given to the reporting times whose window holds it, and the
grouping keys gain the reporting time. The rows multiply only between the scan
and the map-side combination that follows in the same task.

At every time but the last, only rows dated up to it count: what was known
then. The last time is the present, where later-dated rows count too, as in
the current scores.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.functions.exact import SENTIMENT_UNIT, cents_sql
from churnwatch.functions.timewin import window_start
from churnwatch.operators import scoring
from churnwatch.operators.features import FEATURE_SQL, WIRE_CODE, account_owners

#: Rows (customers times reporting times) that one task should hold.
ROWS_PER_TASK = 500_000
#: Reporting times that one number can hold as bits.
BITS = 60

HISTORY_SCHEMA = T.StructType([
    T.StructField("reporting_time", T.TimestampNTZType(), True),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("churn_score", T.DoubleType(), True),
    T.StructField("risk_class", T.StringType(), True),
    T.StructField("previous_class", T.StringType(), True),
])


def _ntz(time: dt.datetime) -> str:
    return f"TIMESTAMP_NTZ '{time.isoformat(sep=' ', timespec='microseconds')}'"


def _times_of(col: str, times: list[dt.datetime], days: int) -> str:
    """SQL array of the reporting times whose window holds the row."""
    return _times_that_pass(_inside(col, times, days), times)


def _times_that_pass(tests: list[str], times: list[dt.datetime]) -> str:
    held = ", ".join(f"CASE WHEN {test} THEN {_ntz(t)} END" for test, t in zip(tests, times))
    return f"array_compact(array({held}))"


def _inside(col: str, times: list[dt.datetime], days: int) -> list[str]:
    """SQL tests, one per reporting time, for whether its window holds the row."""
    return [f"{col} >= {_ntz(window_start(t, days))}"
            + (f" AND {col} <= {_ntz(t)}" if t < times[-1] else "") for t in times]


def _at_times(df: DataFrame, col: str, times: list[dt.datetime], days: int, *columns: str) -> DataFrame:
    return df.filter(f"{col} >= {_ntz(window_start(times[0], days))}").selectExpr(
        f"explode({_times_of(col, times, days)}) AS reporting_time", *columns)


_PARTS = {"kind": "STRING", "cents": "DECIMAL(38,0)", "units": "BIGINT", "scored": "BIGINT"}


def _part(df: DataFrame, kind: str, **cols: str) -> DataFrame:
    values = {"kind": kind, **cols}
    return df.selectExpr("reporting_time", "customer_id", *[
        f"CAST({values.get(name, 'NULL')} AS {dtype}) AS {name}" for name, dtype in _PARTS.items()])


def _distinct_activity(logs: DataFrame, times: list[dt.datetime], days: int) -> DataFrame:
    """Distinct error logs and active days per reporting time and customer.

    Repeats are removed before the rows multiply: an error log or a day is one
    row that remembers its reporting times as bits, ``BITS`` of them in a number.
    """
    blocks = [range(n, min(n + BITS, len(times))) for n in range(0, len(times), BITS)]
    inside = _inside("event_timestamp", times, days)
    held = [" + ".join(f"CASE WHEN {inside[n]} THEN {1 << n - block[0]}L ELSE 0L END" for n in block)
            for block in blocks]
    tests = [f"held{i} & {1 << n - block[0]}L != 0" for i, block in enumerate(blocks) for n in block]
    return logs.filter(f"event_timestamp >= {_ntz(window_start(times[0], days))}").selectExpr(
        "customer_id", *[f"{bits} AS held{i}" for i, bits in enumerate(held)], """explode(array_compact(array(
        CASE WHEN error_code IS NOT NULL THEN named_struct('kind', 'error', 'value', log_id) END,
        named_struct('kind', 'day', 'value', CAST(to_date(event_timestamp) AS STRING))))) AS seen""") \
        .filter("seen.value IS NOT NULL").groupBy("customer_id", "seen").agg(
        *[F.bit_or(f"held{i}").alias(f"held{i}") for i in range(len(blocks))]) \
        .selectExpr(f"explode({_times_that_pass(tests, times)}) AS reporting_time", "customer_id", "seen")


def _parts(customers: DataFrame, times: list[dt.datetime]) -> int:
    """Tasks among which to spread all customers at all times.

    Ids compress so well that the runtime, which goes by bytes, would give
    millions of them to one task.
    """
    return 1 + customers.count() * len(times) // ROWS_PER_TASK


def scored_features(customers: DataFrame, accounts: DataFrame, ledger: DataFrame, logs: DataFrame,
                    cases: DataFrame, times: list[dt.datetime], days: int = 30,
                    parts: int | None = None) -> DataFrame:
    """The features that the churn rules read, per reporting time and distinct customer id.

    Customers are spread over ``parts`` tasks before each becomes a row per time.
    """
    times = sorted(times)
    parts = parts or _parts(customers, times)
    everyone = customers.select("customer_id").repartition(parts, "customer_id").distinct().selectExpr(
        f"explode(array({', '.join(map(_ntz, times))})) AS reporting_time", "customer_id")
    # Wires are summed per account before they meet the owners, so no account is too busy to join.
    wires = _at_times(ledger.filter(F.col("transaction_code") == WIRE_CODE), "posting_date", times,
                      days, "account_id", f"{cents_sql('amount')} AS cents") \
        .groupBy("reporting_time", "account_id").agg(F.sum("cents").alias("cents")) \
        .join(account_owners(accounts), "account_id")
    used = _distinct_activity(logs, times, days)
    opened = _at_times(cases, "open_timestamp", times, days, "customer_id", "case_id", "sentiment_score") \
        .groupBy("reporting_time", "customer_id", "case_id").agg(
        F.expr(f"sum(CAST(ROUND(sentiment_score * {SENTIMENT_UNIT}) AS BIGINT)) AS units"),
        F.count("sentiment_score").alias("scored"))
    rows = reduce(DataFrame.union, [
        _part(everyone, "'customer'"), _part(wires, "'wire'", cents="cents"),
        _part(used, "seen.kind"),
        _part(opened, "CASE WHEN case_id IS NOT NULL THEN 'case' END", units="units", scored="scored")])
    sums = rows.groupBy("reporting_time", "customer_id").agg(
        F.expr("count_if(kind = 'customer') AS known"),
        F.expr("sum(cents) AS wire_cents"), F.expr("count_if(kind = 'error') AS error_count_30d"),
        F.expr("count_if(kind = 'day') AS active_days_30d"),
        F.expr("count_if(kind = 'case') AS support_cases_30d"),
        F.expr("sum(units) AS sentiment_units"), F.expr("sum(scored) AS sentiment_n"))
    read = [rule.column for rule in scoring.DEFAULT_RULES]
    return sums.filter("known > 0").selectExpr("reporting_time", "customer_id",
                                               *[f"{FEATURE_SQL[c]} AS {c}" for c in read])


def score_history(customers: DataFrame, accounts: DataFrame, ledger: DataFrame, logs: DataFrame,
                  cases: DataFrame, times: list[dt.datetime], days: int = 30,
                  rules=scoring.DEFAULT_RULES) -> DataFrame:
    """One row per reporting time and customer: score, class and the class at the time before."""
    parts = _parts(customers, times)
    features = scored_features(customers, accounts, ledger, logs, cases, times, days, parts)
    scored = scoring.score(features, rules).select(
        "reporting_time", "customer_id", "churn_score",
        scoring.risk_class_of_points("score_points").alias("risk_class"))
    before = F.lag("risk_class").over(Window.partitionBy("customer_id").orderBy("reporting_time"))
    return scored.repartition(parts, "customer_id").withColumn("previous_class", before)
