"""Learning a compound dictionary by repeatedly joining the most frequent pair.

Each round is one distributed job: count every adjacent token pair (each
position counts) with map-side partial aggregation, take the single best pair
(highest count, then x + y, then x, by code points), and rewrite every
document, joining each non-overlapping occurrence of x followed by y from the
left.  The rewrite is a regular-expression replacement over the tokens joined
by a control character that never occurs in a token, so it stays a narrow,
code-generated projection.  Lineage is cut by a reliable checkpoint every few
rounds so that planning time does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.session import reliable_checkpoint

SEP = "\u0001"
CHECKPOINT_EVERY = 5
SCHEMA = "merge_round int, first_part string, second_part string, compound string, pair_count bigint"


def _quote(s: str) -> str:
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _replacement(s: str) -> str:
    return s.replace("\\", "\\\\").replace("$", "\\$")


def pair_counts(docs: DataFrame, terms: str = "terms") -> DataFrame:
    """(x, y, pair_count) of every adjacent pair over all documents."""
    t = F.col(terms)
    m = F.size(t)
    pairs = F.when(m >= 2, F.arrays_zip(F.slice(t, 1, m - 1).alias("x"),
                                        F.slice(t, 2, F.greatest(m - 1, F.lit(1))).alias("y")))
    exploded = T.explode_values(docs.select(pairs.alias("_pairs")), "_pairs", "_p")
    return exploded.groupBy(F.col("_p.x").alias("x"), F.col("_p.y").alias("y")) \
        .agg(F.count(F.lit(1)).alias("pair_count"))


def join_pair(docs: DataFrame, x: str, y: str, terms: str = "terms") -> DataFrame:
    """Replace each non-overlapping x, y (scanning from the left) by the token x + y."""
    pattern = f"(?<=^|{SEP}){_quote(x)}{SEP}{_quote(y)}(?={SEP}|$)"
    joined = F.regexp_replace(F.array_join(terms, SEP), F.lit(pattern), F.lit(_replacement(x + y)))
    merged = F.when(F.size(terms) >= 2, F.split(joined, SEP, -1)).otherwise(F.col(terms))
    return docs.withColumn(terms, merged)


def learn_compounds(docs: DataFrame, rounds: int = 30, min_count: int = 5,
                    terms: str = "terms") -> DataFrame:
    """(merge_round, first_part, second_part, compound, pair_count) of each performed round."""
    spark = docs.sparkSession
    current = docs.select(terms).persist()
    learned = []
    for r in range(1, rounds + 1):
        best = (pair_counts(current, terms)
                .orderBy(F.col("pair_count").desc(), F.concat("x", "y").asc(), F.col("x").asc())
                .limit(1).collect())
        if not best or best[0]["pair_count"] < min_count:
            break
        x, y, count = best[0]["x"], best[0]["y"], int(best[0]["pair_count"])
        learned.append((r, x, y, x + y, count))
        following = join_pair(current, x, y, terms)
        if r % CHECKPOINT_EVERY == 0:
            following = reliable_checkpoint(following)
        else:
            following = following.persist()
        following.count()
        current.unpersist()
        current = following
    current.unpersist()
    return spark.createDataFrame(learned, SCHEMA)
