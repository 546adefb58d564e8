"""Cooldown edges, the per-run cap, replays, prompts and model failures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from churnwatch import session
from churnwatch.functions.text import clean_completion
from churnwatch.operators import outreach
from churnwatch.plans.outreach import drain, run_retention
from churnwatch.session import workspace
from churnwatch.sources.store import InterventionStore
from tables import AS_OF, DAY, contact, frame

US = dt.timedelta(microseconds=1)


def predictions(spark, rows):
    return spark.createDataFrame(
        [(cid, name, seg, email, score, cls, AS_OF) for cid, name, seg, email, score, cls in rows],
        "customer_id string, full_name string, segment string, email string, "
        "churn_score double, risk_class string, computed_at timestamp_ntz")


def test_cooldown_edges(spark):
    preds = predictions(spark, [("C1", "A", "Student", "a@x", 0.8, "HIGH"),
                                ("C2", "B", "Student", "b@x", 0.8, "HIGH"),
                                ("C3", "C", "Student", "c@x", 0.8, "HIGH"),
                                ("C4", "D", "Student", "d@x", 0.8, "HIGH")])
    log = frame(spark, "agent_intervention_log", [
        contact("I1", "C1", AS_OF - 7 * DAY),            # exactly 7 days: eligible
        contact("I2", "C2", AS_OF - 7 * DAY + US),       # a microsecond newer: blocked
        contact("I3", "C3", None),                       # no time: never blocks
        contact("I4", "C4", AS_OF + DAY),                # after as_of: blocks
    ])
    kept = {r["customer_id"] for r in outreach.cooldown(preds, log, AS_OF).collect()}
    assert kept == {"C1", "C3"}


def test_candidates_keep_one_row_per_customer(spark):
    preds = predictions(spark, [("C1", "Zed", "Student", "z@x", 0.8, "HIGH"),
                                ("C1", "Amy", "Student", None, 0.8, "HIGH"),
                                ("C1", "Amy", "Student", "b@x", 0.8, "HIGH"),
                                ("C2", "Bob", "Student", "c@x", 0.6, "MEDIUM")])
    log = frame(spark, "agent_intervention_log", [])
    rows = outreach.candidates(preds, log, AS_OF).collect()
    assert [(r["customer_id"], r["full_name"], r["email"]) for r in rows] == [("C1", "Amy", "b@x")]


def test_prompt_text_and_nulls(spark):
    rows = predictions(spark, [("C1", "Ann", "Student", "a@x", 0.75, "HIGH"),
                               ("C2", "Bea", None, "b@x", 1.0, "HIGH"),
                               ("C3", "Cy", "Established", "c@x", 0.285, "HIGH")])
    got = {r["customer_id"]: r for r in outreach.with_prompt(rows).collect()}
    assert got["C1"]["score_text"] == "0.75" and got["C2"]["score_text"] == "1.00"
    assert got["C3"]["score_text"] == "0.29"
    assert got["C2"]["prompt"] is None
    text = got["C1"]["prompt"]
    assert "Ann" in text and "Student" in text and "0.75" in text
    assert outreach.DEFAULT_SENDER in text and "three sentences" in text


def test_model_failures_are_recorded_not_raised(spark):
    def flaky(prompts):
        return [ValueError("made-up failure") if "Bad" in p else f"```\n\"Hi {p[-5:]}\"\n```"
                for p in prompts]
    df = spark.createDataFrame([("C1", "Good prompt"), ("C2", "Bad prompt"), ("C3", None)],
                               "customer_id string, prompt string")
    got = {r["customer_id"]: r for r in outreach.complete(df, "prompt", flaky).collect()}
    assert got["C1"]["completion"] == "Hi rompt" and got["C1"]["error"] is None
    assert got["C2"]["completion"] is None and "made-up failure" in got["C2"]["error"]
    assert got["C3"]["completion"] is None and got["C3"]["error"] is None


def test_clean_completion():
    assert clean_completion('  "Hello there."  ') == "Hello there."
    assert clean_completion("```text\nHello\n```") == "Hello"
    assert clean_completion(None) is None


def test_sixty_candidates_drain_in_runs_of_fifty(spark):
    rows = [(f"C{i:03d}", f"Name {i}", "Student", f"c{i}@x", 0.75 + (i % 3) * 0.05, "HIGH")
            for i in range(60)]
    preds = predictions(spark, rows)
    store = InterventionStore(spark, workspace(spark, "test-drain"),
                              base=frame(spark, "agent_intervention_log", []))
    results = drain(spark, preds, store, AS_OF, cap=50)
    assert results == [(1, 50), (2, 10), (3, 0)]
    logged = store.read()
    assert logged.count() == 60
    assert logged.select("customer_id").distinct().count() == 60
    first = store.run_rows(1).select("customer_id").collect()
    expected = sorted(rows, key=lambda r: (-r[4], r[0]))[:50]
    assert {r["customer_id"] for r in first} == {r[0] for r in expected}
    # Replaying a finished run appends nothing and keeps the log unchanged.
    _, again = run_retention(spark, preds, store, AS_OF, run_id=1, cap=50)
    assert again == 0 and store.read().count() == 60
    ids = [r["intervention_id"] for r in logged.collect()]
    assert len(set(ids)) == 60 and all(len(i) == 36 for i in ids)


def test_unfinished_run_is_redone_without_duplicates(spark):
    rows = [(f"C{i}", f"N{i}", "Student", f"c{i}@x", 0.8, "HIGH") for i in range(5)]
    preds = predictions(spark, rows)
    store = InterventionStore(spark, workspace(spark, "test-redo"),
                              base=frame(spark, "agent_intervention_log", []))
    # Simulate a run that wrote its rows but died before recording completion.
    from churnwatch.sources.store import write_partition
    partial = store.read().limit(0).unionByName(
        frame(spark, "agent_intervention_log", [contact("X", "C0", AS_OF)]))
    write_partition(partial, store.log_path, "run_id", 1)
    rows_out, appended = run_retention(spark, preds, store, AS_OF, run_id=1, cap=50)
    assert appended == 5
    assert store.read().count() == 5
    assert rows_out.filter(F.col("customer_id") == "C0").count() == 1


def test_a_dead_run_leaves_nothing_when_its_redo_drafts_nothing(spark, monkeypatch):
    preds = predictions(spark, [("C1", "N1", "Student", "c1@x", 0.8, "HIGH")])
    store = InterventionStore(spark, workspace(spark, "test-dead"),
                              base=frame(spark, "agent_intervention_log", []))
    with monkeypatch.context() as broken:
        # The rows are written, but the run dies before it is recorded.
        broken.setattr(store, "runs_path", "no-such-scheme://runs")
        try:
            store.append_run(frame(spark, "agent_intervention_log", [contact("X", "C1", AS_OF)]),
                             1, AS_OF)
        except Exception as died:
            assert "no-such-scheme" in str(died)
        else:
            raise AssertionError("the run was recorded")
    _, appended = run_retention(spark, preds, store, AS_OF, run_id=1,
                                model=lambda prompts: [ValueError("made-up failure")] * len(prompts))
    assert appended == 0 and store.read().isEmpty()


def test_a_resumed_drain_contacts_everyone_once(spark):
    preds = predictions(spark, [(f"C{i}", f"N{i}", "Student", f"c{i}@x", 0.8, "HIGH")
                                for i in range(5)])
    store = InterventionStore(spark, workspace(spark, "test-resume"),
                              base=frame(spark, "agent_intervention_log", []))
    run_retention(spark, preds, store, AS_OF, run_id=1, cap=2)
    assert drain(spark, preds, store, AS_OF, cap=2) == [(2, 2), (3, 1), (4, 0)]
    assert sorted(r["customer_id"] for r in store.read().collect()) == [f"C{i}" for i in range(5)]


def test_backlog_slices_follow_the_ranking(spark):
    rows = [(f"C{i:03d}", f"N{i}", "Student", None, (i * 7 % 11) / 20 + 0.4, "HIGH") for i in range(90)]
    chosen = outreach.candidates(predictions(spark, rows), frame(spark, "agent_intervention_log", []), AS_OF)
    backlog = outreach.Backlog(chosen.repartition(5), f"{workspace(spark, 'test-backlog')}/ranked")
    ranked = [r[0] for r in sorted(rows, key=lambda r: (-r[4], r[0]))]
    for start, stop in ((0, 7), (7, 40), (38, 90), (85, 200), (90, 95), (5, 5)):
        assert sorted(r["customer_id"] for r in backlog.slice(start, stop).collect()) == sorted(ranked[start:stop])


def test_a_drain_tries_failed_drafts_again_in_the_next_run(spark):
    """The made-up model refuses the riskiest customer at first, and another one always."""
    preds = predictions(spark, [(f"C{i}", f"N{i}", "Student", f"c{i}@x", 0.9 - i / 100, "HIGH") for i in range(7)])
    store = InterventionStore(spark, workspace(spark, "test-failed"), base=frame(spark, "agent_intervention_log", []))

    def moody(prompts):
        few = len(prompts) < 3 or not any("N3" in p for p in prompts)
        return [ValueError("made-up failure") if "N1," in p or ("N0," in p and few) else "Hi" for p in prompts]

    assert drain(spark, preds, store, AS_OF, cap=3, model=moody) == [(1, 1), (2, 2), (3, 2), (4, 1), (5, 0)]
    assert sorted(r["customer_id"] for r in store.read().collect()) == ["C0", "C2", "C3", "C4", "C5", "C6"]


def test_runs_of_a_drain_do_not_read_the_log_again(spark, monkeypatch):
    """Each run costs the same, however many came before it."""
    preds = predictions(spark, [(f"C{i}", f"N{i}", "Student", f"c{i}@x", 0.8, "HIGH") for i in range(5)])
    store = InterventionStore(spark, workspace(spark, "test-cost"), base=frame(spark, "agent_intervention_log", []))
    reads, finished = [], store._finished
    monkeypatch.setattr(store, "_finished", lambda: reads.append(1) or finished())
    assert drain(spark, preds, store, AS_OF, cap=1) == [(n, 1) for n in range(1, 6)] + [(6, 0)]
    assert len(reads) == 1
    assert [(r["run_id"], r["appended"], r["as_of"]) for r in store.runs().orderBy("run_id").collect()] == [
        (n, int(n < 6), AS_OF) for n in range(1, 7)]


def test_only_own_workspaces_are_removed(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "_workspaces", {})
    monkeypatch.setattr(session, "checkpoint_root", lambda _: f"file://{tmp_path}")
    spark.range(3).write.parquet(f"file://{tmp_path}/kept")
    spark.range(3).write.parquet(f"{workspace(spark, 'used')}/rows")
    workspace(spark, "unused")
    assert session.remove_workspaces(spark) == 1 and session.remove_workspaces(spark) == 0
    assert [p.name for p in tmp_path.iterdir()] == ["kept"]
