"""Ranking scored terms.

``top_k`` keeps the best k rows with a per-partition top-k followed by a merge
of at most k rows per partition (TakeOrderedAndProject), then numbers those k
rows.  ``rank_all`` numbers a whole table without funnelling it through one
task: a range-partitioned sort, a position inside each partition, and offsets
from the per-partition row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.functions.stats import rounded
from termsift.session import reliable_checkpoint

# Largest k for which the kept rows are numbered in one window partition.
MAX_TOP_K = 1_000_000
_ROW_BITS = 33


def score_order(score: str = "score", term: str = "term", ascending: bool = False) -> list[Column]:
    """Score rounded to 9 places (best first), then term by code points."""
    s = rounded(F.col(score))
    return [s.asc() if ascending else s.desc(), F.col(term).asc()]


def top_k(scored: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based ``rank``; k = 0 keeps all rows."""
    if k <= 0:
        return rank_all(scored, order, rank_col)
    if k > MAX_TOP_K:
        return rank_all(scored, order, rank_col).where(F.col(rank_col) <= k)
    kept = scored.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return kept.withColumn(rank_col, F.row_number().over(w).cast("int"))


def rank_all(scored: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of ``scored`` in ``order`` (1, 2, ... with no ties or gaps)."""
    tagged = scored.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    # The ids depend on the physical layout, so pin it before counting partitions.
    tagged = reliable_checkpoint(tagged)
    part = F.shiftright("_mid", _ROW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.withColumn(rank_col, (F.col("_off") + local + 1).cast("bigint")) \
        .drop("_mid", "_part", "_off")
