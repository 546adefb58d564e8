"""What customers do before and after a retention contact.

Each contact has a week on either side. The weeks are laid out by date, 15
rows a contact, and meet the fact rows on (customer or account, date); the
exact times are checked after the join. So a fact row is read once and paired
only with contacts at most a week away, which the cooldown keeps to a few, and
the rows of a busy customer or account are spread over their dates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.functions.timewin import DEFAULT_AS_OF, ts_literal, window_start
from churnwatch.operators.features import account_owners

RESPONSE_COLUMNS = [f"{what}_{when}" for what in ("txns", "active_days", "cases")
                    for when in ("before", "after")]


def _around(weeks: DataFrame, facts: DataFrame, key: str, time: str, what: str, value: str,
            days: int) -> DataFrame:
    """Distinct (customer, contact time, period, value) of the facts around each contact."""
    rows = facts.selectExpr(key, f"to_date({time}) AS day", f"{time} AS happened", f"{value} AS value")
    near = weeks.join(rows, [key, "day"]).filter(
        f"happened >= created_at - INTERVAL {days} DAYS AND happened < created_at + INTERVAL {days} DAYS")
    return near.selectExpr(
        "customer_id", "created_at",
        f"concat('{what}_', CASE WHEN happened < created_at THEN 'before' ELSE 'after' END) AS period",
        "CAST(value AS STRING) AS value").distinct()


def contact_response(interventions: DataFrame, accounts: DataFrame, ledger: DataFrame,
                     logs: DataFrame, cases: DataFrame, as_of=DEFAULT_AS_OF,
                     days: int = 7) -> DataFrame:
    """Each contact whose later week is over, with the activity in both weeks.

    Undated contacts have no weeks and are left out. Repeated fact rows count
    once, an event in the weeks of two contacts once for each.
    """
    done = ts_literal(window_start(as_of, days))
    contacts = interventions.filter(F.col("created_at") <= done)
    weeks = contacts.select("customer_id", "created_at").distinct().withColumn("day", F.explode(F.expr(
        f"sequence(to_date(created_at - INTERVAL {days} DAYS), to_date(created_at + INTERVAL {days} DAYS))")))
    until = ts_literal(as_of)
    seen = reduce(DataFrame.unionByName, [
        _around(weeks.join(account_owners(accounts), "customer_id"),
                ledger.filter(F.col("posting_date") < until), "account_id", "posting_date", "txns",
                "transaction_ref", days),
        _around(weeks, logs.filter(F.col("event_timestamp") < until), "customer_id", "event_timestamp",
                "active_days", "to_date(event_timestamp)", days),
        _around(weeks, cases.filter(F.col("open_timestamp") < until), "customer_id", "open_timestamp",
                "cases", "case_id", days)])
    counts = seen.groupBy("customer_id", "created_at").agg(*[
        F.expr(f"count(CASE WHEN period = '{name}' THEN value END) AS {name}") for name in RESPONSE_COLUMNS])
    return contacts.join(counts, ["customer_id", "created_at"], "left").select(
        "intervention_id", "customer_id", "churn_score", "created_at",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in RESPONSE_COLUMNS])
