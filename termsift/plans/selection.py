"""Two-stage vocabulary selection.

Stage 1 ranks every distinct term cheaply (total occurrences, or mean TF-IDF)
and keeps k1 candidates.  Stage 2 scores only those candidates by information
gain of the p versus not-p split, with substring presence, and keeps k2.
Both vocabularies are small, bounded by k1 and k2, so they can be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.stats import rounded
from termsift.operators import contingency as C
from termsift.operators import ranking as R
from termsift.operators import scoring as S

METHODS = ("tf", "tfidf")
DEFAULT_K1 = 1000
DEFAULT_K2 = 200


@dataclass
class Selection:
    stage1: DataFrame   # rank, term, score (cf for 'tf' in column cf as well)
    stage2: DataFrame   # rank, term, score, a, b, stage1_rank
    totals: C.ClassTotals


def first_stage(docs: DataFrame, k1: int, method: str, n_docs: int) -> DataFrame:
    """(rank, term, score) of the k1 best terms by 'tf' (count) or 'tfidf' (mean TF-IDF).

    'tf' ranks by the integer count cf (descending) and reports the
    mean-normalised tf score; 'tfidf' ranks by the score rounded to 9 places.
    Ties go to the smaller term by code points.
    """
    if method == "tf":
        scored = S.tf_scores(S.cf_counts(docs))
        order = [F.col("cf").desc(), F.col("term").asc()]
        return R.top_k(scored, k1, order).select("rank", "term", "score", "cf")
    if method == "tfidf":
        scored = S.tfidf_scores(docs, n_docs)
        ranked = R.top_k(scored, k1, R.score_order())
        return ranked.select("rank", "term", rounded("score").alias("score"))
    raise ValueError(f"unknown ranking method {method!r}; use one of {METHODS}")


def second_stage(docs: DataFrame, stage1: DataFrame, k2: int, totals: C.ClassTotals,
                 match: str = "substring") -> DataFrame:
    """(rank, term, score, a, b, stage1_rank) of the k2 candidates with the highest gain."""
    cands = stage1.select("term", F.col("rank").alias("stage1_rank"))
    cells = C.term_contingency(docs, cands, totals, match)
    scored = C.with_information_gain(cells, totals)
    scored = scored.join(F.broadcast(cands), "term")
    ranked = R.top_k(scored, k2, R.score_order())
    return ranked.select("rank", "term", rounded("score").alias("score"), "a", "b",
                         F.col("stage1_rank").cast("int").alias("stage1_rank"))


def select_features(docs: DataFrame, k1: int = DEFAULT_K1, k2: int = DEFAULT_K2,
                    method: str = "tf", match: str = "substring") -> Selection:
    """Fit both vocabularies on ``docs`` (doc_id, label, terms)."""
    if method not in METHODS:
        raise ValueError(f"unknown ranking method {method!r}; use one of {METHODS}")
    totals = C.class_totals(docs).check()
    stage1 = first_stage(docs, k1, method, totals.n_docs).cache()
    stage2 = second_stage(docs, stage1, k2, totals, match).cache()
    return Selection(stage1, stage2, totals)
