"""Event decoding and parsing against a plain-Python decoder, and round trips."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnwatch.operators import events
from churnwatch.plans import events as event_jobs
from churnwatch.sources.tables import read_table
from churnwatch.streaming.ingest import classify_messages
from conftest import data_dir

ROUTED = ("TXN", "LOG", "USER")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
DECIMAL = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


class Sent(float):
    """A number that remembers how the message spells it."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _strict_loads(text: str):
    return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)),
                      parse_float=Sent, parse_int=Sent)


def brute_decode(value: bytes | None):
    """(event_type, payload object, reason) by the message rules, in plain Python."""
    if value is None:
        return None, None, "bad_json"
    try:
        msg = _strict_loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None, None, "bad_json"
    if not isinstance(msg, dict):
        return None, None, "bad_json"
    etype = msg["event_type"] if "event_type" in msg else "TXN"
    if etype is not None and not isinstance(etype, str):
        etype = json.dumps(etype)
    payload = msg["payload"] if "payload" in msg else msg
    if etype not in ROUTED:
        return etype, payload, "unknown_type"
    if not isinstance(payload, dict):
        return etype, payload, "bad_payload"
    return etype, payload, None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (Sent, str)):
        return v.text if isinstance(v, Sent) else v
    return json.dumps(v)


def _time(v):
    s = _text(v)
    if s is None or not TIME.match(s):
        return None
    try:
        return dt.datetime.fromisoformat(s.replace(" ", "T"))
    except ValueError:
        return None


def _decimal(v):
    if isinstance(v, str) and DECIMAL.match(v):
        return float(v)
    return float(v) if isinstance(v, Sent) else None


def brute_transaction(p: dict):
    def blank(name, n):
        return (_text(p.get(name)) or "")[:n]

    return (_text(p.get("transaction_ref")), _text(p.get("account_id")),
            _time(p.get("posting_date")), blank("transaction_code", 50), _decimal(p.get("amount")),
            blank("merchant_description", 255), blank("merchant_category_code", 10),
            blank("channel_id", 20))


def brute_log(p: dict):
    return (_text(p.get("log_id")), _text(p.get("customer_id")), _text(p.get("event_type")),
            _time(p.get("event_timestamp")), _text(p.get("device_os")),
            _text(p.get("page_url")), _text(p.get("error_code")))


def _messages(scale: str):
    table = pq.read_table(os.path.join(data_dir(scale), "event_messages.parquet"))
    return table.to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_plain_python(spark, scale):
    want = {}
    for m in _messages(scale):
        etype, payload, reason = brute_decode(m["value"])
        want[(m["partition"], m["offset"])] = (
            etype if reason != "bad_json" else None, reason,
            payload if reason != "bad_json" else None)
    got = event_jobs.decode_events(spark, data_dir(scale)).collect()
    assert len(got) == len(want)
    for row in got:
        etype, reason, payload = want[(row["partition"], row["offset"])]
        assert (row["event_type"], row["reason"]) == (etype, reason), row
        parsed = None if row["payload"] is None else json.loads(row["payload"])
        assert parsed == payload, row


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_transactions_and_logs_match_plain_python(spark, scale):
    txn, logs = {}, {}
    for m in _messages(scale):
        etype, payload, reason = brute_decode(m["value"])
        key = (m["partition"], m["offset"])
        if reason is None and etype == "TXN":
            txn[key] = brute_transaction(payload)
        if reason is None and etype == "LOG":
            logs[key] = brute_log(payload)
    got_txn = event_jobs.parse_transactions(spark, data_dir(scale)).collect()
    assert len(got_txn) == len(txn)
    for r in got_txn:
        assert tuple(r)[2:] == txn[(r["partition"], r["offset"])], r
    got_logs = event_jobs.parse_logs(spark, data_dir(scale)).collect()
    assert len(got_logs) == len(logs)
    for r in got_logs:
        assert tuple(r)[2:] == logs[(r["partition"], r["offset"])], r


def test_route_counts_sum_to_messages(spark, mid_root):
    routes = {r["route"]: r["messages"] for r in event_jobs.route_events(spark, mid_root).collect()}
    assert set(routes) == {*events.ROUTES.values(), events.UNROUTED}
    assert sum(routes.values()) == len(_messages("sf0.01"))


def _with_position(df):
    return df.select(F.monotonically_increasing_id().alias("offset"),
                     F.lit(0).alias("partition"), "*")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encoded_logs_decode_back_to_the_same_rows(spark, scale):
    logs = read_table(spark, data_dir(scale), "app_activity_logs")
    encoded = _with_position(events.encode(logs, "LOG").withColumn(
        "value", F.col("value").cast("binary")))
    back = events.parse_logs(events.decode(encoded)).drop("offset", "partition")
    assert back.exceptAll(logs).isEmpty() and logs.exceptAll(back).isEmpty()


def test_encoded_ledger_round_trip_blanks_null_text(spark, small_root):
    ledger = read_table(spark, small_root, "fact_transaction_ledger")
    encoded = _with_position(events.encode(ledger, "TXN").withColumn(
        "value", F.col("value").cast("binary")))
    back = events.parse_transactions(events.decode(encoded)).drop("offset", "partition")
    expected = ledger.select(
        "transaction_ref", "account_id", "posting_date",
        F.coalesce("transaction_code", F.lit("")).alias("transaction_code"), "amount",
        F.coalesce("merchant_description", F.lit("")).alias("merchant_description"),
        F.coalesce("merchant_category_code", F.lit("")).alias("merchant_category_code"),
        F.coalesce("channel_id", F.lit("")).alias("channel_id"))
    assert back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()


# Messages made up for this test: envelope variants and defects.
HAND_MESSAGES = [
    (b'{"event_type": "TXN", "payload": {"transaction_ref": "T1", "account_id": "A1", '
     b'"posting_date": "2026-06-30T10:00:00", "amount": 12.5, "merchant_description": null}}',
     "TXN", None),
    (b'{"transaction_ref": "T2", "account_id": "A1", "posting_date": "2026-06-30 10:00:00.5", '
     b'"amount": "7.25"}', "TXN", None),
    (b'{"event_type": "LOG", "log_id": "L1", "customer_id": "C1", '
     b'"event_timestamp": "2026-06-30T10:00:00"}', "LOG", None),
    (b'{"event_type": "txn", "payload": {}}', "txn", "unknown_type"),
    (b'{"event_type": null, "payload": {}}', None, "unknown_type"),
    (b'{"event_type": "USER", "payload": null}', "USER", "bad_payload"),
    (b'{"event_type": "USER", "payload": "{}"}', "USER", "bad_payload"),
    (b'[1, 2]', None, "bad_json"),
    (b'{"event_type": "TXN", "pay', None, "bad_json"),
    (b'{"event_type": "TXN"} trailing', None, "bad_json"),
    (b'\xff\xfe{}', None, "bad_json"),
]


def test_hand_built_messages(spark):
    rows = [(i, 0, v) for i, (v, _, _) in enumerate(HAND_MESSAGES)]
    raw = spark.createDataFrame(rows, "offset long, partition int, value binary")
    got = {r["offset"]: r for r in events.decode(raw).collect()}
    for i, (_, etype, reason) in enumerate(HAND_MESSAGES):
        assert (got[i]["event_type"], got[i]["reason"]) == (etype, reason), i
    flat_log = events.parse_logs(events.decode(raw)).collect()
    assert [r["event_type"] for r in flat_log] == ["LOG"]
    txn = {r["transaction_ref"]: r for r in events.parse_transactions(events.decode(raw)).collect()}
    assert txn["T1"]["merchant_description"] == "" and txn["T1"]["amount"] == 12.5
    assert txn["T2"]["amount"] == 7.25
    assert txn["T2"]["posting_date"] == dt.datetime(2026, 6, 30, 10, 0, 0, 500000)


# Payloads made up for this test: numbers where the tables hold text, and text where they hold numbers.
SPELLINGS = [
    ('5411.50', "5411.50"), ('"5411.50"', "5411.50"), ("1E3", "1E3"), ("-0.0", "-0.0"),
    ("123456789012345678901234567890", "1234567890"), ('"a \\" 7.10, 8.20]"', 'a " 7.10, '),
    ('{"x": [1.50, "2.0"]}', '{"x":[1.50'), ("true", "true"), ("null", ""), ('"\\\\"', "\\"),
]


def test_text_fields_keep_the_spelling_of_numbers(spark):
    rows = [(i, 0, f'{{"event_type": "TXN", "payload": {{"amount": 7.10, "transaction_ref": {sent},'
                   f' "merchant_category_code" : {sent} }}}}'.encode())
            for i, (sent, _) in enumerate(SPELLINGS)]
    raw = spark.createDataFrame(rows, "offset long, partition int, value binary")
    decoded = events.decode(raw)
    got = {r["offset"]: r for r in events.parse_transactions(decoded).collect()}
    assert len(got) == len(SPELLINGS)
    for i, (_, want) in enumerate(SPELLINGS):
        assert (got[i]["merchant_category_code"], got[i]["amount"]) == (want, 7.1), i
    assert '"amount":7.10' in decoded.filter("offset = 0").first()["payload"]


@pytest.mark.parametrize("broken", [
    '{5: 1}', '{"a": 01}', '{"a": 1.}', '{"a": 1 2}', '{"a": -}', '{"a": .5}', '{"a": +5}',
    '{"a": 1, 5: 2}', '{"a" 5}', '{"a": 1e}', '{"a": 12"x"}'])
def test_numbers_that_json_does_not_allow_stay_bad(spark, broken):
    raw = spark.createDataFrame([(broken.encode(),)], "value binary")
    assert events.decode(raw).first()["reason"] == "bad_json"


def test_scores_given_as_text_are_read_and_land(spark):
    def user(score):
        return (f'{{"event_type": "USER", "payload": {{"customer_id": "C1", "full_name": "Ann Example",'
                f' "join_date": "2026-01-01", "risk_profile_score": {score}}}}}').encode()
    sent = {'"0.75"': 0.75, "0.75": 0.75, '" 1e-1 "': 0.1, '"high"': None, "true": None, "null": None,
            "1e999": None}
    raw = spark.createDataFrame(
        [(i, 0, user(score), dt.datetime(2026, 6, 30)) for i, score in enumerate(sent)],
        "offset long, partition int, value binary, timestamp timestamp")
    parsed = {r["offset"]: r["risk_profile_score"]
              for r in events.parse_users(events.decode(raw)).collect()}
    landed = {r["offset"]: r["usr"]["risk_profile_score"] for r in classify_messages(raw).collect()}
    assert parsed == landed == dict(enumerate(sent.values()))
