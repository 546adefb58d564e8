"""The shared store: pruned dates, repeatable loads, and the cycle that runs on it."""

from __future__ import annotations

import datetime as dt
import glob

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnwatch.operators import quality
from churnwatch.operators.features import customer_features
from churnwatch.plans import outreach
from churnwatch.plans.common import features_of, reference_sql, tables
from churnwatch.plans.cycle import SEED_TABLES, held_dates, retention_cycle, seed_store
from churnwatch.plans.events import event_topic, parse_logs, parse_transactions, parse_users
from churnwatch.session import workspace
from churnwatch.sources import schemas
from churnwatch.sources.bank import EVENT_TIMES, BankStore
from churnwatch.sources.tables import read_table
from churnwatch.streaming.clock import run_clock, ticks
from churnwatch.streaming.ingest import SharedTables, start_ingest
from oracle import assert_same, duck_frame
from tables import AS_OF, DAY, frame, log, txn


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def seeded(spark, small_root):
    store = BankStore(spark, workspace(spark, "bank"))
    assert seed_store(spark, small_root, store, AS_OF) == [*SEED_TABLES, "agent_intervention_log"]
    return store


def test_a_window_opens_only_its_own_dates(spark, small_root, seeded):
    start = (AS_OF - 30 * DAY).date()
    for name in EVENT_TIMES:
        folder = seeded.path(name).removeprefix("file:")
        old = [p for p in glob.glob(f"{folder}/event_date=*/*/*.parquet")
               if p.split("event_date=")[1][:10] < str(start)]
        assert old
        for path in old:    # Made unreadable for this test: whoever opens an old date fails.
            with open(path, "wb") as handle:
                handle.write(b"not a table")
        for crc in glob.glob(f"{folder}/event_date=*/*/.*.crc"):
            if crc.split("event_date=")[1][:10] < str(start):
                with open(crc, "wb") as handle:
                    handle.write(b"crc\x00\x00\x00\x02\x00")
        with pytest.raises(Exception):
            seeded.read(name).select(F.max(EVENT_TIMES[name])).collect()
    assert _same(features_of(seeded.window(AS_OF), AS_OF), features_of(tables(spark, small_root), AS_OF))


def test_loads_replace_themselves_and_late_rows_join_their_date(spark):
    store = BankStore(spark, workspace(spark, "bank"))
    day = AS_OF - 5 * DAY
    first = frame(spark, "fact_transaction_ledger",
                  [txn("T1", "A1", 1.0, when=day), txn("T1", "A1", 1.0, when=day), txn("T2", "A1", 2.0)])
    late = frame(spark, "fact_transaction_ledger", [txn("T3", "A1", 3.0, when=day)])
    name = "fact_transaction_ledger"
    for _ in range(2):
        store.write(first, name, "seed")
        store.write(late, name, "late")
        assert _same(store.read(name), first.unionAll(late))
        held = {r["event_date"]: (r["rows"], r["ids"]) for r in held_dates(store).collect()}
        assert held == {day.date(): (3, 2), (AS_OF - DAY).date(): (1, 1)}
    assert store.read(name, since=AS_OF - DAY).count() == 1


def test_an_unfinished_seed_is_loaded_again_and_a_filled_table_is_not(spark, small_root):
    store = BankStore(spark, workspace(spark, "bank"))
    store.write(read_table(spark, small_root, "support_cases").limit(3), "support_cases", "seed")
    store.write(frame(spark, "app_activity_logs", [log("L1", "C1")]), "app_activity_logs", "stream-0")
    assert "app_activity_logs" not in seed_store(spark, small_root, store, AS_OF)
    assert store.read("support_cases").count() == read_table(spark, small_root, "support_cases").count()
    assert store.read("app_activity_logs").count() == 1
    assert seed_store(spark, small_root, store, AS_OF) == []


def test_cycle_equals_the_single_jobs_over_the_combined_tables(spark, small_root):
    store = BankStore(spark, workspace(spark, "bank"))
    view = retention_cycle(spark, small_root, store, AS_OF)
    combined = workspace(spark, "combined")
    streamed = {"fact_transaction_ledger": parse_transactions, "app_activity_logs": parse_logs,
                "dim_customers": parse_users}
    for name in SEED_TABLES:
        parts = [read_table(spark, small_root, name)]
        if name in streamed:
            parsed = workspace(spark, "parsed")
            streamed[name](spark, small_root).write.parquet(parsed)
            parts.append(spark.read.parquet(parsed).select(*schemas.BASE_TABLES[name].fieldNames()))
        valid = [quality.check_rows(p, name).filter("valid").drop("valid", "reason") for p in parts]
        rows = valid[0] if len(valid) == 1 else valid[0].unionAll(valid[1])
        rows.coalesce(1).write.parquet(f"{combined}/{name}")
    root = workspace(spark, "combined-root")
    spark.createDataFrame([(1,)], "n int").write.parquet(root)
    for name in SEED_TABLES:
        spark.read.parquet(f"{combined}/{name}").toPandas().to_parquet(
            f"{root.removeprefix('file:')}/{name}.parquet", index=False)
    read_table(spark, small_root, "agent_intervention_log").toPandas().to_parquet(
        f"{root.removeprefix('file:')}/agent_intervention_log.parquet", index=False)
    contacted = duck_frame(reference_sql("retention_run"), root.removeprefix("file:"))
    before = read_table(spark, small_root, "agent_intervention_log").toPandas()
    pd.concat([before, contacted.astype(before.dtypes.to_dict())]).to_parquet(
        f"{root.removeprefix('file:')}/agent_intervention_log.parquet", index=False)
    assert_same(view, reference_sql("analyst_view"), root.removeprefix("file:"))
    assert len(contacted) > 0
    told = view.filter(F.col("customer_id").isin(list(contacted["customer_id"])))
    assert told.filter(~F.col("email_sent_7d") | (F.col("email_sent_at") != F.lit(AS_OF))).isEmpty()

    # Repeating the cycle changes nothing; a second stream adds its rows beside the first.
    rows, ledger = view.collect(), store.read("fact_transaction_ledger").count()
    assert sorted(map(str, retention_cycle(spark, small_root, store, AS_OF).collect())) == \
        sorted(map(str, rows))
    start_ingest(spark, event_topic(small_root), SharedTables(store), workspace(spark, "second"),
                 available_now=True).awaitTermination()
    streamed_rows = ledger - quality.check_rows(
        read_table(spark, small_root, "fact_transaction_ledger"), "fact_transaction_ledger").filter("valid").count()
    assert store.read("fact_transaction_ledger").count() == ledger + streamed_rows


def test_clock_equals_separate_runs_and_survives_a_restart(spark, small_root, monkeypatch):
    source = tables(spark, small_root)
    clock = ticks(AS_OF - 14 * DAY, AS_OF, dt.timedelta(days=7))
    folder = workspace(spark, "clock")
    run, calls = outreach.run_retention, []

    def cut_off(*args, **kwargs):
        if len(calls) == 1:
            calls.append("cut off")
            raise RuntimeError("cut off")
        calls.append("run")
        return run(*args, **kwargs)

    monkeypatch.setattr(outreach, "run_retention", cut_off)
    with pytest.raises(RuntimeError):
        run_clock(source, folder, clock, cap=3)
    logged = run_clock(source, folder, clock, cap=3).appended().collect()
    assert calls == ["run", "cut off", "run", "run"]
    assert {r["created_at"] for r in logged} == set(clock)
    assert len({r["intervention_id"] for r in logged}) == len(logged) == 9
    # A restart after the end finds nothing to do.
    assert run_clock(source, folder, clock, cap=3).appended().count() == 9

    # The same contacts, chosen trigger by trigger from the rows known at each.
    earlier = []
    for now in clock:
        def known(rows, time):
            return rows if now == clock[-1] else rows.filter(F.col(time).isNull() | (F.col(time) <= F.lit(now)))
        features = customer_features(
            source.customers, source.accounts, known(source.ledger, "posting_date"),
            known(source.logs, "event_timestamp"), known(source.cases, "open_timestamp"), as_of=now).toPandas()
        points = (25 * (features["wire_out_30d"] > 5000) + 20 * (features["support_cases_30d"] > 2)
                  + 20 * (features["avg_sentiment"] < 0.4) + 15 * (features["error_count_30d"] > 5)
                  + 20 * (features["active_days_30d"] < 5))
        log_now = known(source.interventions, "created_at").collect() + earlier
        resting = {r["customer_id"] for r in log_now if r["created_at"] and r["created_at"] > now - 7 * DAY}
        high = sorted((-p, c) for p, c in zip(points, features["customer_id"]) if p >= 70 and c not in resting)
        chosen = [r for r in logged if r["created_at"] == now]
        assert {r["customer_id"] for r in chosen} == {c for _, c in high[:3]}
        earlier += chosen
