"""Groups of linked ids, found without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id in ``links`` (a, b): columns id, component.

    Alternates two steps until nothing changes: every id points its larger neighbours, then its
    smaller ones, to the smallest neighbour it knows. Chains shorten by half each time, and a
    hub's neighbours are separate rows all along.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")) \
            .select("e.a", "e.b").where("a <> b").distinct()
        edges = materialize(edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) \
                .union(edges.select(F.col("b"), F.col("b")).distinct())
        state = now
