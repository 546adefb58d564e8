"""Jobs of (spark, root) that apply each corpus operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm import (byte_pairs, clusters, forest, languages, leaks, licenses, lines,
                            manifest, prefix_counts, private, secrets, simhash, warc)
from churnwatch.session import workspace


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and their decoding, as counts and digests."""
    return byte_pairs.token_digests(_read(spark, root, "documents"),
                                    _tokenizer("byte_bpe_multi_50k.tiktoken"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it is in."""
    found = simhash.near_duplicates(_read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place already has."""
    return lines.drop_repeated_lines(_read(spark, root, "documents")).select(
        "doc_id", "text", "lines_removed")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = _read(spark, root, "documents").withColumn(
        "held_out", languages.held_out(F.col("doc_id")))
    model = languages.fit_languages(docs.where("not held_out"))
    return languages.predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size in bytes and tokens of every document, and how much fits into 512 tokens."""
    counted = prefix_counts.prefix_counts(_read(spark, root, "documents"),
                                          _tokenizer("byte_bpe_50k.json"), limits=(512,))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > 512).alias("over_limit"),
                          F.col("fits")[512].alias("chars_within_limit"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth embedding."""
    return forest.nearest(_read(spark, root, "embeddings"), "vec_id % 20 = 0", k=20)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, and the places as text and digest."""
    docs = _read(spark, root, "documents")
    found = secrets.scan_versions(docs.select(
        F.col("doc_id").alias("path"), F.lit(1).alias("version"), F.col("text").alias("content")))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("path").alias("doc_id"), number("assign"), number("access"),
                        number("hex"), F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, read them back and index every capture.

    The pages carry no capture time; their number stands in for it.
    """
    folder = workspace(spark, "warc")
    warc.write_archives(_read(spark, root, "pages"), folder)
    index = warc.capture_histories(warc.read_captures(spark, folder))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "archive", "offset", "length")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or paraphrased."""
    return leaks.find_leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every line, paragraph or text that is a licence notice or licence text."""
    return licenses.find_licenses(_read(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, its distance to the centroid, and each cluster's spread."""
    found = clusters.cluster_vectors(_read(spark, root, "embeddings"))
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
        .alias("centroid_sha256"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One root for all documents, a proof for each, and which ones an altered copy breaks.

    In the copy, a third of the texts have lost their capital letters.
    """
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(altered, manifest.lower_ascii(F.col("text"))).otherwise(F.col("text"))
    proven = manifest.build_manifest(
        _read(spark, root, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
        tree="lang", order="doc_id", changed={"text": text})
    return proven.select("doc_id", "leaf", "subroot", "root",
                         F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the places as text and digest."""
    found = private.find_private(_read(spark, root, "documents"), keep=["doc_id"])
    named = ("email", "ip", "card", "phone")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*named))
    return found.select("doc_id", *[number(kind) for kind in named],
                        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"),
                        F.col("spans.score").alias("scores"))
