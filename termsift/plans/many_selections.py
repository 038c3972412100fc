"""Many feature selections from one count: of each group against the others, and without each fold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.stats import information_gain, rounded
from termsift.operators import contingency as C
from termsift.operators import ranking as R
from termsift.operators import scoring as S
from termsift.plans.selection import DEFAULT_K1, DEFAULT_K2
from termsift.plans.training import top_k_per_group
from termsift.plans.tuning import outside_folds
from termsift.session import reliable_checkpoint


def features_by_group(docs: DataFrame, group: str, k1: int = DEFAULT_K1, k2: int = DEFAULT_K2) -> DataFrame:
    """(group, rank, term, score): for each group, the k2 terms that best tell its documents from all others.

    Candidates are the k1 terms that occur most often in all groups together. They are
    looked for once and counted by group; the other groups' count is the total less the
    group's own. Documents without a group count as others.
    """
    sizes = reliable_checkpoint(docs.groupBy(group).agg(F.count("*").alias("size")))
    n = sizes.agg(F.sum("size")).first()[0] or 0
    candidates = reliable_checkpoint(R.top_k(S.cf_counts(docs), k1, [F.col("cf").desc(), F.col("term").asc()]).select("term"))
    found = reliable_checkpoint(C.presence_hits(docs, candidates, "substring", group)
                                .groupBy("term", F.col("_label").alias(group)).agg(F.count("*").alias("inside")))
    cells = (candidates.join(found.groupBy("term").agg(F.sum("inside").alias("everywhere")), "term", "left")
             .crossJoin(sizes.where(F.col(group).isNotNull()))  # k1 rows for each group
             .join(found, ["term", group], "left").fillna(0, ["inside", "everywhere"]))
    a, b, size = F.col("inside"), F.col("everywhere") - F.col("inside"), F.col("size")
    scored = cells.withColumn("score", rounded(information_gain(a, b, size - a, n - size - b, size, n - size, n)))
    return top_k_per_group(scored, [group], [F.col("score").desc(), F.col("term").asc()], k2).select(group, "rank", "term", "score")


def feature_selection_stability(docs: DataFrame, folds: int = 5, k1: int = DEFAULT_K1, k2: int = DEFAULT_K2) -> DataFrame:
    """(term, n_selected, best_rank, full_rank): how often the default selection without one fold picks each term.

    A document belongs to fold ``doc_id mod folds``, or to none without an id. Terms are
    counted once by fold. One fit more leaves nothing out and gives the ranks on all documents.
    """
    fold = F.coalesce(F.pmod("doc_id", F.lit(folds)), F.lit(-1)).cast("int")
    placed = reliable_checkpoint(docs.select(fold.alias("fold"), "terms", F.struct(
        fold.alias("fold"), F.col("label").eqNullSafe(C.POSITIVE).alias("relevant")).alias("key"), "label"))
    sums = placed.groupBy("fold").agg(F.count("*").alias("n"), F.count_if(F.col("label") == C.POSITIVE).alias("p"),
                                      F.count_if(F.col("label") == C.NEGATIVE).alias("m")).collect()
    fits = [C.ClassTotals(*[sum(r[k] for r in sums if r["fold"] != f) for k in ("n", "p", "m")]).check() for f in range(folds + 1)]
    n, n_pos, n_neg = (F.get(F.lit([getattr(fit, k) for fit in fits]).cast("array<long>"), F.col("fold")) for k in ("n_docs", "n_pos", "n_neg"))

    by_fold = placed.select("fold", F.explode("terms").alias("term")).groupBy("fold", "term").agg(F.count("*").alias("cf"))
    counted = outside_folds(by_fold, folds + 1, cf=F.col("cf")).where("cf > 0")
    candidates = reliable_checkpoint(
        top_k_per_group(counted, ["fold"], [F.col("cf").desc(), F.col("term").asc()], k1).select("fold", "term"))
    hits = (C.presence_hits(placed, candidates.select("term").distinct(), "substring", "key")
            .groupBy("term", "_label.fold").agg(F.count_if("_label.relevant").alias("a"), F.count_if(~F.col("_label.relevant")).alias("b")))
    cells = candidates.join(outside_folds(hits, folds + 1, a=F.col("a"), b=F.col("b")), ["fold", "term"], "left").fillna(0, ["a", "b"])
    a, b = F.col("a"), F.col("b")
    scored = cells.withColumn("score", rounded(information_gain(a, b, n_pos - a, n - n_pos - b, n_pos, n_neg, n)))
    picks = top_k_per_group(scored, ["fold"], [F.col("score").desc(), F.col("term").asc()], k2)
    without_one = F.col("fold") < folds
    return picks.groupBy("term").agg(
        F.count_if(without_one).cast("int").alias("n_selected"), F.min(F.when(without_one, F.col("rank"))).alias("best_rank"),
        F.min(F.when(~without_one, F.col("rank"))).alias("full_rank")).where("n_selected > 0")
