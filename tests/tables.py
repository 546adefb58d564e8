"""Small hand-built tables for boundary tests."""

from __future__ import annotations

import datetime as dt

from churnwatch.sources import schemas

AS_OF = dt.datetime(2026, 7, 1)
DAY = dt.timedelta(days=1)


def frame(spark, table: str, rows: list[dict]):
    schema = schemas.BASE_TABLES[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def customer(cid: str, name: str = "Ann Example", segment: str | None = "Student",
             email: str | None = None) -> dict:
    return {"customer_id": cid, "full_name": name, "segment": segment,
            "email": email if email is not None else f"{cid.lower()}@example.test",
            "join_date": dt.date(2020, 1, 1), "risk_profile_score": 0.5,
            "created_at": AS_OF - 400 * DAY}


def account(aid: str, cid: str) -> dict:
    return {"account_id": aid, "customer_id": cid, "product_code": "CHK",
            "available_balance": 100.0, "account_status": "ACTIVE",
            "opened_date": dt.date(2020, 1, 1)}


def txn(ref: str, aid: str, amount: float, code: str = "DEBIT_CARD_POS",
        when: dt.datetime | None = None) -> dict:
    return {"transaction_ref": ref, "account_id": aid, "posting_date": when or AS_OF - DAY,
            "transaction_code": code, "amount": amount}


def log(lid: str, cid: str, when: dt.datetime | None = None, error: str | None = None,
        event_type: str | None = "LOGIN") -> dict:
    return {"log_id": lid, "customer_id": cid, "event_type": event_type,
            "event_timestamp": when or AS_OF - DAY, "error_code": error}


def case(case_id: str, cid: str, sentiment: float | None,
         when: dt.datetime | None = None) -> dict:
    return {"case_id": case_id, "customer_id": cid, "open_timestamp": when or AS_OF - DAY,
            "sentiment_score": sentiment}


def contact(iid: str, cid: str, when: dt.datetime | None, score: float = 0.8) -> dict:
    return {"intervention_id": iid, "customer_id": cid, "churn_score": score,
            "generated_email": "Made-up message for a test.", "created_at": when}
