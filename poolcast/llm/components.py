"""Connected components of a link table, computed by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolcast.llm.common import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked id the smallest id it can reach.

    `links` has the columns `a` and `b`, in either order; links of an id to
    itself and repeated links do no harm. Returns `id` and `component`, one row
    for each id that has a link to another.

    Alternates two steps until nothing changes: link each larger neighbour of
    an id, then each smaller one, to the smallest neighbour. The number of
    links never grows, and the rounds grow with the logarithm of the longest
    chain. Minima are combined before the shuffle, and an id with very many
    links is one side of a sort-merge join, which Spark can split. No join
    broadcasts a table of ids, which the driver would have to hold.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = materialize(edges, "links")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least.hint("merge"), "a")
        small = joined.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e"))
        edges = materialize(small.select("e.*").where("a <> b").distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
