"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.session import workspace


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, which cuts its lineage."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node's smallest reachable node: (node, component).

    ``links`` holds undirected pairs in its first two columns, of one ordered
    type; nodes without a link to another node do not appear. Every round links
    each node to the smallest node among its neighbours, first upwards and then
    downwards, until all components are stars around their smallest node. That
    takes a number of rounds that grows with the logarithm of the longest
    chain. A node's neighbours are only ever reduced to their minimum, which
    combines before the shuffle, so hubs do not gather in one task. Each
    round's pairs are written to shared storage: a lost executor costs one
    round at most, and plans do not grow.
    """
    spark = links.sparkSession
    a, b = links.columns[:2]
    folder = workspace(spark, "components")
    pairs = _stored(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where("hi > lo").distinct(), folder, "0")
    state, turn = None, 0
    while True:
        turn += 1
        both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(
            pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        up = (both.where("v > u").join(least, "u")
              .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        least = up.groupBy("hi").agg(F.min("lo").alias("m"))
        down = (up.join(least, "hi")
                .select(F.explode(F.array(F.struct(F.col("hi"), F.col("m").alias("lo")),
                                          F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo"))))
                        .alias("p")).select("p.hi", "p.lo").where("hi > lo").distinct())
        pairs = _stored(down, folder, str(turn))
        now = pairs.agg(F.count("*").alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(
        pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
