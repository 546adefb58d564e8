"""Ranked search over error logs.

The corpus is the app-log rows that carry an error code; identical rows are
one document. The index is a postings table (term, document, term frequency,
document length) built with ``explode`` and a grouped count, so it is
distributed like any aggregation. A query reads only the postings of its own
terms, joins the per-term document frequencies (one row per query term, so
the broadcast side is bounded by the query length), sums BM25 contributions
per document and keeps the top k.

BM25 (Robertson and Zaragoza, 2009): for query term t in document d,
``idf(t) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * doc_len / avgdl))`` with
``idf(t) = ln(1 + (N - df + 0.5) / (df + 0.5))``, k1 = 1.2 and b = 0.75.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.operators.reports import top_k

CORPUS_COLUMNS = ["log_id", "customer_id", "event_type", "event_timestamp", "device_os",
                  "page_url", "error_code"]
TOKEN = "[a-z0-9]+"
K1 = 1.2
B = 0.75


def error_corpus(logs: DataFrame) -> DataFrame:
    """Log rows with an error code ('' counts), time as millisecond text."""
    return logs.filter(F.col("error_code").isNotNull()).select(
        "log_id", "customer_id", "event_type",
        F.date_format("event_timestamp", "yyyy-MM-dd HH:mm:ss.SSS").alias("event_timestamp"),
        "device_os", "page_url", "error_code")


def tokens(text: str | Column) -> Column:
    """Maximal runs of ASCII letters and digits of the lower-cased text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN), 0)


def query_terms(query: str) -> list[str]:
    """The distinct terms of a query, tokenised like the documents."""
    return sorted(set(re.findall(TOKEN, query.lower())))


def documents(corpus: DataFrame, text_col: str = "error_code") -> DataFrame:
    """Distinct corpus rows with a content-derived ``doc_id`` and ``doc_len``."""
    distinct = corpus.select(*CORPUS_COLUMNS).distinct()
    doc_id = F.md5(F.to_json(F.struct(*[F.col(c) for c in CORPUS_COLUMNS])))
    return distinct.select(doc_id.alias("doc_id"), *CORPUS_COLUMNS,
                           F.size(tokens(text_col)).cast("long").alias("doc_len"))


def postings(docs: DataFrame, text_col: str = "error_code") -> DataFrame:
    """One row per (document, distinct term): term, doc_id, log_id, tf, doc_len."""
    exploded = docs.select("doc_id", "log_id", "doc_len",
                           F.explode(tokens(text_col)).alias("term"))
    return exploded.groupBy("term", "doc_id", "log_id", "doc_len").agg(
        F.count(F.lit(1)).alias("tf")).select("term", "doc_id", "log_id", "tf", "doc_len")


def collection_stats(docs: DataFrame) -> tuple[int, float]:
    """(N, avgdl): one aggregate row."""
    row = docs.agg(F.count(F.lit(1)).alias("n"), F.avg("doc_len").alias("avgdl")).first()
    return int(row["n"]), float(row["avgdl"] or 0.0)


def _inverse_frequency(n_docs: int) -> Column:
    return F.log(1.0 + (F.lit(float(n_docs)) - F.col("df") + 0.5) / (F.col("df") + 0.5))


def _weight(avgdl: float) -> Column:
    """What one matching term adds to a document's score, but for its rarity."""
    norm = F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * F.col("doc_len") / F.lit(avgdl))
    return F.col("tf") * F.lit(K1 + 1.0) / (F.col("tf") + norm)


def search(index: DataFrame, docs: DataFrame, query: str, k: int = 10,
           where: Column | None = None) -> DataFrame:
    """The top ``k`` documents for ``query`` with their corpus columns and score.

    ``where`` filters documents by their attributes (customer, event type,
    OS, page, time) before ranking.
    """
    terms = query_terms(query)
    n_docs, avgdl = collection_stats(docs)
    if not terms or n_docs == 0:
        return docs.limit(0).select(F.lit(0).cast("int").alias("rank"), *CORPUS_COLUMNS,
                                    F.lit(0.0).alias("score"))
    hits = index.filter(F.col("term").isin(terms))
    freq = hits.groupBy("term").agg(F.count_distinct("doc_id").alias("df"))
    contribution = _inverse_frequency(n_docs) * _weight(avgdl)
    per_doc = hits.join(F.broadcast(freq), "term").groupBy("doc_id").agg(
        F.sum(contribution).alias("score"))
    candidates = docs.filter(where) if where is not None else docs
    ranked = candidates.join(per_doc, "doc_id")
    order = [F.round("score", 6).desc(), F.col("event_timestamp").desc_nulls_last(),
             F.col("log_id").asc_nulls_last()]
    return top_k(ranked, order, k, [*CORPUS_COLUMNS, "score"])


def _numbered_in_time(rows: DataFrame, keys: list[str], order: list[Column], counted: str) -> DataFrame:
    """Add ``place``: how many ``counted`` rows of the same keys come up to and including this one.

    Rows are numbered within each hour and the hours are summed up before, so no
    task has to sort the whole history of a busy customer.
    """
    hourly = rows.withColumn("hour", F.date_trunc("hour", "time").cast("timestamp_ntz"))
    so_far = Window.partitionBy(*keys, "hour").orderBy("time", *order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hourly.groupBy(*keys, "hour").agg(F.sum(counted).alias("held")).select(
        *keys, "hour", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("held_before"))
    return hourly.withColumn("place", F.sum(counted).over(so_far)).join(before, [*keys, "hour"]) \
        .withColumn("place", F.col("place") + F.col("held_before")).drop("hour", "held_before")


def term_frequencies(index: DataFrame) -> DataFrame:
    """How many documents hold each term: term, df."""
    return index.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def score_own_texts(frequencies: DataFrame, docs: DataFrame, questions: DataFrame) -> DataFrame:
    """For every question, the score of each text that the same customer's documents have.

    ``questions`` has ``question`` (its id), ``customer_id``, ``asked_at`` and
    ``text``. A question's score depends only on a document's text, and a
    customer's error logs share few texts, so each text is scored once per
    question. Transcripts are long and most of their words occur in no document:
    those are dropped first. Give ``frequencies`` (see ``term_frequencies``) as a
    stored table; its size then tells Spark that this needs no shuffle of all words.
    Returns ``question``, ``customer_id``, ``error_code``, ``asked_at`` and ``score``.
    """
    n_docs, avgdl = collection_stats(docs)
    own = ["customer_id", "error_code"]
    texts = docs.filter("customer_id IS NOT NULL AND doc_len > 0").select(*own, "doc_len").distinct() \
        .withColumn("term", F.explode(tokens("error_code"))) \
        .groupBy(*own, "doc_len", "term").agg(F.count(F.lit(1)).alias("tf"))
    asked = questions.select("question", "customer_id", "asked_at",
                             F.explode(F.array_distinct(tokens("text"))).alias("term"))
    return asked.join(frequencies, "term").join(texts, ["customer_id", "term"]).groupBy(
        "question", *own, "asked_at").agg(F.sum(_inverse_frequency(n_docs) * _weight(avgdl)).alias("score"))


def match_own_errors(docs: DataFrame, scored: DataFrame, k: int = 5) -> DataFrame:
    """For every question, the ``k`` best of the same customer's documents up to its time.

    ``scored`` is what ``score_own_texts`` gave; it is read twice, so store it
    first. Only the ``k`` latest documents of a text can be among the best: they
    are found by their place in time, not by pairing a question with every
    earlier log. Returns ``question``, ``rank``, the corpus columns and ``score``.
    """
    own = ["customer_id", "error_code"]
    dated = docs.withColumn("time", F.to_timestamp_ntz("event_timestamp")).filter(
        F.col("time").isNotNull() & F.col("customer_id").isNotNull() & (F.col("doc_len") > 0))

    # Documents in the order of their answers, last first, and behind them those who ask.
    doc = dated.select(*own, "time", F.lit(1).alias("is_doc"), "log_id", F.struct(*CORPUS_COLUMNS).alias("doc"),
                       F.lit(None).cast(scored.schema["question"].dataType).alias("question"),
                       F.lit(None).cast("double").alias("score"))
    ask = scored.select(*own, F.col("asked_at").alias("time"), F.lit(0).alias("is_doc"),
                        F.lit(None).cast("string").alias("log_id"),
                        F.lit(None).cast(doc.schema["doc"].dataType).alias("doc"), "question", "score")
    placed = _numbered_in_time(doc.unionByName(ask), own,
                               [F.col("is_doc").desc(), F.col("log_id").desc_nulls_last()], "is_doc")
    wanted = placed.filter("is_doc = 0 AND place > 0").select(*own, "question", "score", F.explode(
        F.expr(f"sequence(greatest(place - {k - 1}, 1), place)")).alias("place"))
    hits = wanted.join(placed.filter("is_doc = 1").select(*own, "place", "doc"), [*own, "place"]) \
        .select("question", "score", "doc.*")
    best = Window.partitionBy("question").orderBy(
        F.round("score", 6).desc(), F.col("event_timestamp").desc(), F.col("log_id").asc_nulls_last(),
        "error_code")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "question", F.col("rank").cast("int").alias("rank"), *CORPUS_COLUMNS, "score")


def new_documents(corpus: DataFrame, indexed: DataFrame | None) -> DataFrame:
    """The documents of ``corpus`` that the index does not hold yet.

    Logs already indexed are recognised by the id made of their content, before
    anything is split into terms.
    """
    fresh = documents(corpus)
    return fresh if indexed is None else fresh.join(indexed.select("doc_id"), "doc_id", "left_anti")


SEGMENT_TOTALS = ["segment", "documents", "total_len"]


def growing_statistics(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """Per segment and term known by then: the statistics of the index as it stood.

    ``terms`` holds (segment, term, new_df) and ``totals`` (segment, documents,
    total_len) of every segment, even an empty one, both for that segment
    alone. Segments add up, so no posting is read again. Returns segment, term,
    df, new_df, documents and avg_doc_len.
    """
    so_far = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    index = totals.select("segment", F.sum("documents").over(so_far).alias("documents"),
                          F.sum("total_len").over(so_far).alias("total_len"))
    known = terms.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("segment", "new_df")))
                                      .alias("added"))
    # One row per segment: a few hundred at most, as segments are refreshes.
    return known.join(F.broadcast(index), F.array_min(F.map_keys("added")) <= F.col("segment")).select(
        "segment", "term", F.expr("""aggregate(map_entries(added), 0L,
            (n, e) -> n + CASE WHEN e.key <= segment THEN e.value ELSE 0L END)""").alias("df"),
        F.coalesce(F.try_element_at("added", F.col("segment")), F.lit(0)).alias("new_df"), "documents",
        (F.col("total_len") / F.col("documents")).alias("avg_doc_len"))
