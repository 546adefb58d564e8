"""Approximate nearest neighbours by inner product, with hash-prefix forests.

A tree is a sorted array of long hash strings, one per vector; each bit says on
which side of a random plane the vector lies. A query descends to its longest
matching prefix in every tree, then ascends in all trees together, one bit at a
time, until the trees bring up enough vectors. Each vector counts the bits it
shares with the query over all trees, and the small share of vectors with the
highest counts is compared exactly.

The table is cut into blocks, each with a forest of its own, and the stated
queries into blocks as well. Every pair of blocks is one task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 96
BITS = 32
#: Part of a block that a tree brings up on average before the ascent ends.
REACH = 0.1
#: Prefixes longer than the common one by more bits than this count no further.
DEPTHS = 4
FOUND = "query_id long, vec_id long, score double"


def planes(dimensions: int, trees: int = TREES, seed: int = 11) -> np.ndarray:
    """Random planes, the same in every task: (trees, bits, dimensions)."""
    return np.random.default_rng(seed).standard_normal((trees, BITS, dimensions))


def _strings(vectors: np.ndarray, tree: np.ndarray) -> np.ndarray:
    """The hash string of each vector in one tree, its first bit the highest."""
    sides = vectors @ tree.T > 0
    return np.packbits(sides, axis=1).view(">u4").ravel().astype(np.uint64)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                 queries: np.ndarray, k: int, longest: float, share: float) -> pd.DataFrame:
    """The ``k`` best of a block for each query, among the candidates of its forest.

    ``longest`` is the largest norm in the table: one more coordinate lifts all
    vectors to that length, so that the smallest angle is the largest product.
    """
    lift = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    lifted = np.column_stack([vectors, lift])
    forest = planes(lifted.shape[1])
    hashed = [_strings(lifted, tree) for tree in forest]
    orders = [np.argsort(strings, kind="stable") for strings in hashed]
    arrays = [strings[order] for strings, order in zip(hashed, orders)]
    out = []
    least = max(25 * k, int(share * len(ids)))
    for start in range(0, len(queries), 256):
        some = candidates(orders, arrays, forest, queries[start:start + 256], least)
        for q, near in enumerate(some, start):
            query = queries[q]
            at = near[ids[near] != query_ids[q]]
            rough = vectors[at] @ query
            if len(at) > k:
                last = np.partition(rough, len(at) - k)[len(at) - k]
                at = at[rough >= last - 1e-9 * (1 + abs(last))]
            # Summed row by row alike, so that equal vectors get equal scores.
            score = (vectors[at] * query).sum(axis=1)
            best = np.lexsort((ids[at], -score))[:k]
            out.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[at][best],
                                     "score": score[best]}))
    return pd.concat(out)


def candidates(orders: list[np.ndarray], arrays: list[np.ndarray], forest: np.ndarray,
               queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """For each query, the ``least`` or more places whose strings share most bits with its own.

    ``arrays`` holds every tree's sorted strings, ``orders`` the place of each.
    Vectors that tie with the last candidate are candidates too.
    """
    n = len(orders[0])
    flat = np.column_stack([queries, np.zeros(len(queries))])
    rest = (np.uint64(1) << (np.uint64(BITS) - np.arange(BITS + 1, dtype=np.uint64))) - np.uint64(1)
    asked = [_strings(flat, tree)[:, None] for tree in forest]
    low = np.array([np.searchsorted(a, s & ~rest) for a, s in zip(arrays, asked)])
    high = np.array([np.searchsorted(a, s | rest, "right") for a, s in zip(arrays, asked)])
    reached = (high - low).sum(axis=0) >= REACH * n * len(orders)      # query, prefix length
    for q, top in enumerate(BITS - reached[:, ::-1].argmax(axis=1)):
        if n <= least:
            yield np.arange(n)
            continue
        found = [order[low[t, q, length]:high[t, q, length]] for t, order in enumerate(orders)
                 for length in range(top, min(top + DEPTHS, BITS + 1))]
        shared = np.bincount(np.concatenate(found), minlength=n)
        yield np.flatnonzero(shared >= np.partition(shared, n - least)[n - least])


def nearest(table: DataFrame, is_query: str, k: int = 20, share: float = 0.2,
            block: int = 16_384) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    ``table`` has (vec_id, embedding); ``is_query`` is an SQL condition that
    picks the queries from it. A query is no neighbour of its own. Returns
    (query_id, rank, vec_id, score), ties going to the smaller ``vec_id``; a
    query gets fewer than ``k`` rows only if there are fewer vectors. Vectors that
    are null, all zero, hold a null or non-finite component, or differ in length
    from the longest ones take no part. ``share`` is the part of each block that is
    compared exactly, at least ``25 * k`` vectors: more finds more of the true
    neighbours.
    """
    spark = table.sparkSession
    sound = table.select(F.col("vec_id").cast("long").alias("vec_id"),
                         F.col("embedding").cast("array<double>").alias("v")).where(
        "v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(v, x -> x != 0)")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    facts = sound.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("size"),
                      F.max(norm).alias("longest")).first()
    sound = sound.where(F.size("v") == (facts["size"] or 0))
    longest = facts["longest"] or 0.0
    blocks = max(1, -(-facts["n"] // block))
    parts = max(1, -(-blocks // 8))                    # the queries' own blocks
    rows = sound.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("row"),
                        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asked = sound.where(is_query).select(
        "vec_id", "v", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("row"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int").alias("part"))

    def search(block_rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if block_rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(block_rows["vec_id"].to_numpy(), np.stack(block_rows["v"]),
                            queries["vec_id"].to_numpy(), np.stack(queries["v"]),
                            k, longest, share)

    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (rows.repartition(width, "row", "part").groupBy("row", "part")
             .cogroup(asked.repartition(width, "row", "part").groupBy("row", "part"))
             .applyInPandas(search, FOUND))
    order = F.row_number().over(_best_first())
    return found.withColumn("rank", order).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _best_first():
    from pyspark.sql import Window

    return Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
