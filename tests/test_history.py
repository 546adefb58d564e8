"""The score history: how its work is spread, and repeats in the logs."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnwatch.operators import history
from tables import AS_OF, DAY, account, case, customer, frame, log, txn

WEEKS = [AS_OF - 7 * n * DAY for n in range(4, -1, -1)]


def _tables(spark, customers: int):
    logs = [log(f"L{n % 9}", f"C{n % 3}", AS_OF - n * DAY, error="ERR_1" if n % 2 else None) for n in range(60)]
    return [frame(spark, "dim_customers", [customer(f"C{n}") for n in range(customers)]),
            frame(spark, "dim_accounts", [account("A1", "C1")]),
            frame(spark, "fact_transaction_ledger", [txn("T1", "A1", -9000.0, "WIRE_OUT", AS_OF - 20 * DAY)]),
            frame(spark, "app_activity_logs", logs + logs),
            frame(spark, "support_cases", [case("S1", "C2", 0.1, AS_OF - 9 * DAY)])]


def test_no_task_holds_many_customers(spark, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 100)
    rows = history.score_history(*_tables(spark, 400), WEEKS)
    held = rows.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert held[0] == 2000 and held[1] <= 250


def test_repeated_logs_count_once_at_every_time(spark, monkeypatch):
    tables = _tables(spark, 4)

    def counts():
        return {(r["reporting_time"], r["customer_id"]): (r["error_count_30d"], r["active_days_30d"])
                for r in history.scored_features(*tables, WEEKS).collect()}

    want = {}
    for time in WEEKS:
        for c in range(4):
            days = [n for n in range(60) if n % 3 == c and AS_OF - n * DAY <= time <= AS_OF - (n - 30) * DAY]
            want[time, f"C{c}"] = (len({n % 9 for n in days if n % 2}), len(days))
    assert counts() == want
    monkeypatch.setattr(history, "BITS", 2)
    assert counts() == want
