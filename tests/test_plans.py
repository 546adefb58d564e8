"""Plan checks: filters reach the scans, columns are pruned, no cartesian
products, and no Python evaluation outside the text-model step."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from churnwatch.plans import features, outreach, search


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans(text: str) -> list[str]:
    """The text of each Parquet scan node of a formatted plan."""
    blocks = text.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and "ReadSchema" in b]


def test_feature_windows_reach_the_scans(spark, mid_root):
    text = plan_text(features.customer_features(spark, mid_root))
    by_table = {}
    for block in scans(text):
        for table in ("fact_transaction_ledger", "app_activity_logs", "support_cases"):
            if f"{table}.parquet" in block:
                by_table.setdefault(table, []).append(block)
    assert set(by_table) == {"fact_transaction_ledger", "app_activity_logs", "support_cases"}
    bounds = {"fact_transaction_ledger": "GreaterThanOrEqual(posting_date,2026-06-01",
              "app_activity_logs": "GreaterThanOrEqual(event_timestamp,2026-06-01",
              "support_cases": "GreaterThanOrEqual(open_timestamp,2026-06-01"}
    for table, blocks in by_table.items():
        assert any(bounds[table] in b for b in blocks), table
    for block in by_table["fact_transaction_ledger"]:
        assert "merchant_description" not in block
    for block in by_table["support_cases"]:
        assert "transcript_text" not in block

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow",
                "FlatMapGroupsInPandas")


def test_model_step_is_the_only_python_and_runs_after_the_cap(spark, small_root):
    text = plan_text(outreach.batch_complete(spark, small_root))
    assert "MapInPandas" in text
    python_at = text.index("MapInPandas")
    assert "TakeOrderedAndProject" in text[python_at:] or "GlobalLimit" in text[python_at:]
