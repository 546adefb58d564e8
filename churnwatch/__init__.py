"""churnwatch: customer-retention analytics on Spark.

The library turns a bank's raw event and dimension tables into 30-day
activity features, rule-based churn scores and risk classes, picks whom to
contact under a cooldown and a per-run cap, drafts the messages through a
pluggable text model, and serves reports, named metrics, ad-hoc SQL and
error-log search. Every step is an ordinary DataFrame transformation so that
batch jobs and Structured Streaming micro-batches share the same code.

Layout:

* ``functions``  - column-level helpers (time windows, exact money, text).
* ``sources``    - table schemas, readers, appenders and the event topic.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - named jobs of (spark, root) that read the tables and
                   compose operators; these are what users schedule.
* ``streaming``  - Structured Streaming ingest, change feed and triggers.
"""

from churnwatch.session import build_session, workspace

__all__ = ["build_session", "workspace"]
