"""Words that are used together: every set of terms that enough documents share.

Sets grow by one term at a time.  Only sets that reach the least count grow
further, since no larger set can be shared by more documents than its parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.operators.matrix import PRESENT, with_present_terms
from termsift.session import is_bounded, reliable_checkpoint

LEAST_DOCUMENTS = 5
LEAST_SHARE = 1 / 200
MAX_BROADCAST_SETS = 1_000_000
_SCHEMA = "terms string, n_terms int, n_docs bigint, n_relevant bigint"


def frequent_term_sets(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_share: float = LEAST_SHARE) -> DataFrame:
    """(terms, n_terms, n_docs, n_relevant) of every set of two or more terms that enough documents hold.

    ``terms`` lists the set by code points, joined by commas.  A document holds a set if it has
    all its terms, exactly and in any order; repeats count once.  ``n_relevant`` counts documents
    labelled 'p'.  Rows in work are (document, set) pairs of sets that qualified, so
    their number follows the result, not the number of possible sets.
    """
    n = docs.count()
    least = max(least_documents, -int(-n * least_share // 1))
    words = T.explode_values(docs, F.array_distinct("terms"), "term").groupBy("term").count().where(F.col("count") >= least)
    # Few: at most the mean number of different terms in a document, divided by the least share.
    common = sorted(r["term"] for r in words.select("term").collect())
    held = with_present_terms(docs, common).select(
        F.lit(None).cast("string").alias("terms"), F.array_sort(PRESENT).alias("rest"), F.col("label").eqNullSafe("p").alias("relevant"))
    pairs, levels, size = held, [], 0
    while True:
        size += 1
        grown = pairs.select("terms", "rest", "relevant", F.posexplode("rest").alias("at", "term")).select(
            F.concat_ws(",", "terms", "term").alias("terms"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "relevant")
        sets = reliable_checkpoint(grown.groupBy("terms").agg(
            F.lit(size).alias("n_terms"), F.count("*").alias("n_docs"), F.count_if("relevant").alias("n_relevant"))
            .where(F.col("n_docs") >= least))
        if sets.limit(1).count() == 0:
            break
        if size > 1:
            levels.append(sets)
        names = sets.select("terms")
        kept = grown.where(F.size("rest") > 0).join(F.broadcast(names) if is_bounded(names, MAX_BROADCAST_SETS) else names, "terms", "left_semi")
        pairs = reliable_checkpoint(kept)
    return reduce(DataFrame.unionByName, levels) if levels else docs.sparkSession.createDataFrame([], _SCHEMA)
