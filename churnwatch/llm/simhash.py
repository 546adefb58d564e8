"""Near-duplicate texts by SimHash fingerprints and covering hash tables.

Two texts are linked if their 64-bit fingerprints differ in at most ``radius``
bits. Candidates come from covering locality-sensitive hashing: every bit
position gets a non-zero vector of radius + 1 bits, and every non-zero vector of
that length defines a table whose key leaves out the positions orthogonal to it.
Any ``radius`` positions have some non-zero vector orthogonal to all of their
vectors, so the key of that table leaves out every bit in which a pair within
the radius differs: the pair meets there for certain, not by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.components import connected_components
from churnwatch.session import workspace

BITS = 64
#: Fingerprints that one task compares pair by pair; larger groups are split further,
#: which leaves at most 2**7 of them after three steps.
GROUP = 512
SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles; 0 if it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in
                       zip(starts[:last].tolist(), (ends[-last:] - 1).tolist())], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, last, 65_536):
        rows = hashes[part:part + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp) of every row; the fingerprint's bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(fps, np.uint64).view(np.int64))],
                names=["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Bit masks over ``positions``; some mask holds none of any ``radius`` of them."""
    vectors = (1 << (radius + 1)) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = 0
        for i, position in enumerate(positions):
            if (v & (i % vectors + 1)).bit_count() % 2:
                mask |= 1 << position
        masks.append(mask)
    return masks


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _links_within(radius: int):
    """Links that join what is connected within a group: one per member at most."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        fps = np.unique(group["fp"].to_numpy())
        bits = fps.view(np.uint64)
        near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius
        first, left = np.arange(len(fps)), np.ones(len(fps), bool)
        for i in range(len(fps)):
            if not left[i]:
                continue
            front = np.zeros(len(fps), bool)
            front[i] = True
            left[i] = False
            while front.any():
                front = near[front].any(axis=0) & left
                left &= ~front
                first[front] = i
        linked = first != np.arange(len(fps))
        return pd.DataFrame({"a": fps[linked], "b": fps[first[linked]]})

    return run


def links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs (a, b) of fingerprints that connect all pairs within ``radius`` bits.

    ``distinct`` holds each fingerprint once, in column ``fp``. Not every pair
    is listed, but two fingerprints within the radius are always connected. A
    group of more than ``GROUP`` fingerprints that share a key is dealt out
    again by a covering of the bits that its key leaves open. Each such step
    halves the open bits, so a group's size is bounded by two to their number
    and the work grows in proportion to its members, not to their pairs.
    """
    spark = distinct.sparkSession
    folder = workspace(spark, "simhash")
    level = distinct.select("fp", F.lit(0).alias("mask"), F.lit(0).cast("long").alias("key"))
    tables, found, depth = {0: (0, list(range(BITS)))}, None, 0
    while tables:
        # Each table of the step before is refined by masks over its open bits.
        refined, rows = {}, []
        for table, (kept, open_bits) in tables.items():
            for mask in covering_masks(open_bits, radius):
                number = len(refined)
                refined[number] = (kept | mask, [p for p in open_bits if not mask >> p & 1])
                rows.append((table, number, _signed(kept | mask)))
        cover = F.broadcast(spark.createDataFrame(rows, "mask int, next int, bits long"))
        dealt = level.join(cover, "mask").select(
            "fp", F.col("next").alias("mask"), F.expr("fp & bits").alias("key"))
        sizes = dealt.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        path = f"{folder}/{depth}"
        dealt.join(sizes, ["mask", "key"]).write.parquet(path)
        groups = spark.read.parquet(path)
        # A set number of partitions: by their few bytes, the groups would share one task.
        spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
        small = (groups.where(F.col("n") <= GROUP).repartition(spread, "mask", "key")
                 .groupBy("mask", "key").applyInPandas(_links_within(radius), "a long, b long"))
        found = small if found is None else found.unionAll(small)
        level = groups.where(F.col("n") > GROUP).select("fp", "mask", "key")
        again = [r["mask"] for r in level.select("mask").distinct().collect()]
        tables, depth = {m: refined[m] for m in again}, depth + 1
    return found


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Each document's fingerprint and its group: (doc_id, fp, component_id).

    Documents are linked if their fingerprints differ in at most ``radius``
    bits, and ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Documents of equal fingerprint count as one from the start, so
    thousands of copies add one row to the search.
    """
    path = f"{workspace(docs.sparkSession, 'fingerprints')}/all"
    fingerprints(docs, shingle).write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    groups = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    linked = connected_components(links(groups.select("fp"), radius))
    lead = groups.join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    least = lead.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(lead.join(least, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")
