"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.session import reliable_checkpoint


def _point_to_least(links: DataFrame, keep_self: bool) -> DataFrame:
    """Link every ``b`` of a node ``a`` to the least node of ``a``'s neighbourhood."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = links.join(least, "a")
    out = joined.where("b > a" if not keep_self else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if keep_self:
        out = out.union(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for links ``(a, b)``; the component is its least node.

    Alternates the two star steps of the large-star/small-star algorithm, which
    shortens every path by about half in each turn and never gathers a component
    in one place.  Nodes without links don't appear.  Each turn is checkpointed,
    so a lost executor costs one turn at most.
    """
    links = reliable_checkpoint(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point_to_least(both, keep_self=False)
        links = reliable_checkpoint(_point_to_least(large, keep_self=True))
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
