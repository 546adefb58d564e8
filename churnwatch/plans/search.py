"""Error-log search jobs and ad-hoc SQL over the tables and analyst view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.timewin import DEFAULT_AS_OF
from churnwatch.operators import adhoc, search
from churnwatch.plans.common import tables
from churnwatch.plans.reports import analyst_view_of
from churnwatch.session import workspace
from churnwatch.sources import schemas
from churnwatch.sources.snapshots import SnapshotStore
from churnwatch.sources.tables import read_table


def error_log_corpus(spark: SparkSession, root: str) -> DataFrame:
    """App-log rows that carry an error code: the search corpus."""
    return search.error_corpus(tables(spark, root).logs)


def build_index(spark: SparkSession, root: str, path: str,
                version: int | None = None) -> SnapshotStore:
    """Store the documents and postings as a new index version under ``path``.

    Readers always resolve the latest complete version, so a rebuild
    replaces the previous index atomically from their point of view.
    """
    store = SnapshotStore(spark, path)
    docs = search.documents(error_log_corpus(spark, root))
    store.publish({"documents": docs,
                   "postings": lambda written: search.postings(written("documents"))},
                  DEFAULT_AS_OF, version)
    return store


def log_search_index(spark: SparkSession, root: str) -> DataFrame:
    """The stored term postings: term, log_id, tf, doc_len."""
    store = build_index(spark, root, workspace(spark, "log-index"), version=1)
    return store.read("postings", 1).select("term", "log_id", "tf", "doc_len")


def log_search(spark: SparkSession, root: str, query: str = "ERR timeout 503",
               k: int = 10, where=None, index: SnapshotStore | None = None) -> DataFrame:
    """The top ``k`` error logs for a free-text question, ranked by BM25.

    ``index`` is what ``build_index`` stored; any number of questions can share
    it, and none of them reads the logs again. Without one, it is built first.
    """
    store = index or build_index(spark, root, workspace(spark, "log-index"), version=1)
    version = store.latest_id()
    return search.search(store.read("postings", version), store.read("documents", version),
                         query, k, where)


def case_error_match(spark: SparkSession, root: str, k: int = 5,
                     index: SnapshotStore | None = None) -> DataFrame:
    """Per support case, the customer's own earlier error logs that best match its transcript."""
    store = index or build_index(spark, root, workspace(spark, "log-index"), version=1)
    version = store.latest_id()
    docs, folder = store.read("documents", version), workspace(spark, "case-scores")
    case = ["case_id", "customer_id", "open_timestamp", "transcript_text"]
    cases = tables(spark, root).cases.select(*case).filter(F.col("transcript_text").isNotNull()).distinct()
    # The id says which case it was, so the answers need not be joined to the cases again.
    question = F.struct("case_id", "open_timestamp", F.unhex(F.sha2(F.to_json(F.struct(*case)), 256)).alias("content"))
    search.term_frequencies(store.read("postings", version)).write.parquet(f"{folder}/terms")
    search.score_own_texts(
        spark.read.parquet(f"{folder}/terms"), docs,
        cases.select(question.alias("question"), "customer_id", F.col("open_timestamp").alias("asked_at"),
                     F.col("transcript_text").alias("text"))).write.parquet(f"{folder}/scored")
    return search.match_own_errors(docs, spark.read.parquet(f"{folder}/scored"), k).select(
        "question.case_id", "customer_id", "question.open_timestamp", "rank", "log_id", "event_timestamp",
        "error_code", "score")


EXAMPLE_SQL = """
SELECT v.segment, v.risk_class, COUNT(*) AS customers,
       SUM(CASE WHEN v.email_sent_7d THEN 1 ELSE 0 END) AS emailed,
       MAX(v.churn_score) AS top_score
FROM analyst_churn_view v
WHERE v.churn_score >= :min_score
GROUP BY v.segment, v.risk_class
"""


def adhoc_sql(spark: SparkSession, root: str, sql: str = EXAMPLE_SQL,
              args: dict | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run analyst SQL over the base tables and ``analyst_churn_view``."""
    views = {name: read_table(spark, root, name) for name in schemas.BASE_TABLES}
    views["analyst_churn_view"] = analyst_view_of(spark, root, as_of)
    adhoc.register(views)
    return adhoc.run_query(spark, sql, args if args is not None else {"min_score": 0.4})
