"""Selections that share one count, against a selection of its own for each group and fold."""

from collections import defaultdict

from pyspark.sql import functions as F

from termsift import jobs
from termsift.plans.many_selections import feature_selection_stability, features_by_group
from termsift.plans.selection import select_features


def _ranks(docs, k1, k2):
    return {r["term"]: (r["rank"], r["score"]) for r in select_features(docs, k1, k2).stage2.collect()}


def test_stability_matches_separate_fits(spark, sf0001):
    folds, k1, k2 = 3, 150, 40
    docs = jobs.training_docs(spark, sf0001)
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") != 4, F.col("doc_id"))).cache()
    full, picked = _ranks(docs, k1, k2), defaultdict(list)
    for fold in range(folds):
        kept = docs.where(F.col("doc_id").isNull() | (F.col("doc_id") % folds != fold))
        for term, (rank, _) in _ranks(kept, k1, k2).items():
            picked[term].append(rank)
    found = {r["term"]: (r["n_selected"], r["best_rank"], r["full_rank"]) for r in feature_selection_stability(docs, folds, k1, k2).collect()}
    assert found == {term: (len(ranks), min(ranks), full.get(term, (None,))[0]) for term, ranks in picked.items()}


def test_each_group_matches_its_own_selection(spark, sf0001):
    k1, k2 = 150, 40
    docs = jobs.training_docs(spark, sf0001).select(
        "doc_id", "terms", F.when(F.col("doc_id") % 7 != 0, F.concat(F.lit("g"), F.col("doc_id") % 3)).alias("team")).cache()
    found = defaultdict(dict)
    for r in features_by_group(docs, "team", k1, k2).collect():
        found[r["team"]][r["term"]] = (r["rank"], r["score"])
    for team in ("g0", "g1", "g2"):
        label = F.when(F.col("team") == team, "p").otherwise("n")
        assert found.pop(team) == _ranks(docs.withColumn("label", label), k1, k2)
    assert not found


def test_no_documents_no_features(spark):
    none = spark.createDataFrame([], "team string, terms array<string>")
    assert features_by_group(none, "team").count() == 0
