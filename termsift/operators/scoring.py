"""Term statistics and scores over a table of documents (one ``terms`` array each).

Notation: N = number of documents (empty ones too), tf(d, t) = occurrences of
t in d, cf(t) = sum of tf over documents, df(t) = documents containing t.

Per-document term frequencies are computed inside each document's array
(sort, then run lengths), so (document, term, tf) rows come out of a narrow
stage; every per-term statistic is then one hash aggregation with map-side
partial aggregation, which keeps a very common term from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.session import is_bounded, reliable_checkpoint

# Term tables up to this many rows are broadcast in joins; larger ones shuffle.
MAX_BROADCAST_TERMS = 2_000_000


def with_term_frequencies(docs: DataFrame, terms: str = "terms", out: str = "_tt") -> DataFrame:
    """Add ``out`` = array<struct<term, tf>>: each distinct term once, sorted by term.

    The sorted array and the run starts are separate columns so that the
    lambdas below only read column values (each read is O(1)); the whole
    computation is O(m log m) per document.
    """
    m = F.size("_sorted")
    with_sorted = docs.withColumn("_sorted", F.array_sort(terms))
    with_starts = with_sorted.withColumn("_starts", F.filter(
        F.sequence(F.lit(0), F.greatest(m - 1, F.lit(0))),
        lambda i: (i < m) & ((i == 0) | (F.get(F.col("_sorted"), i) != F.get(F.col("_sorted"), i - 1)))))
    n_starts = F.size("_starts")
    runs = F.transform(
        F.col("_starts"),
        lambda st, j: F.struct(
            F.get(F.col("_sorted"), st).alias("term"),
            (F.coalesce(F.get(F.col("_starts"), j + 1), m) - st).cast("bigint").alias("tf")))
    return with_starts.withColumn(out, runs).drop("_sorted", "_starts")


def doc_term_tf(docs: DataFrame, keys: list[str] | tuple[str, ...] = ("doc_id",),
                terms: str = "terms", extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct (document, term): keys, term, tf (no shuffle)."""
    exploded = T.explode_values(with_term_frequencies(docs.select(*keys, *extra, terms), terms),
                                "_tt", "_tt", *keys, *extra)
    return exploded.select(*keys, *extra, F.col("_tt.term").alias("term"),
                           F.col("_tt.tf").alias("tf"))


def term_stats(docs: DataFrame, terms: str = "terms") -> DataFrame:
    """Per term: cf, df, sum of tf squared, largest and smallest tf."""
    tt = T.explode_values(with_term_frequencies(docs.select(terms), terms), "_tt", "_tt") \
        .select("_tt.term", "_tt.tf")
    return tt.groupBy("term").agg(
        F.sum("tf").alias("cf"),
        F.count(F.lit(1)).alias("df"),
        F.sum(F.col("tf") * F.col("tf")).alias("sum_tf2"),
        F.max("tf").alias("max_tf"),
        F.min("tf").alias("min_tf"),
    )


def term_counts(docs: DataFrame, terms: str = "terms") -> DataFrame:
    """(term, cf, df) of every distinct term."""
    return term_stats(docs, terms).select("term", "cf", "df")


def cf_counts(docs: DataFrame, terms: str = "terms") -> DataFrame:
    """(term, cf): corpus-wide occurrences, the cheapest first-stage statistic."""
    return (T.explode_values(docs, terms, "term")
            .groupBy("term").agg(F.count(F.lit(1)).alias("cf")))


def corpus_size(docs: DataFrame) -> int:
    return docs.count()


def idf_of(df_col, n_docs: int) -> Column:
    """ln((N + 1) / (df + 1)); a term in every document scores 0."""
    d = F.col(df_col) if isinstance(df_col, str) else df_col
    return F.log((F.lit(float(n_docs)) + 1.0) / (d.cast("double") + 1.0))


def idf_table(docs: DataFrame, n_docs: int | None = None, terms: str = "terms") -> DataFrame:
    """(term, df, idf) with smoothed inverse document frequency."""
    n = corpus_size(docs) if n_docs is None else n_docs
    return term_counts(docs, terms).select("term", "df", idf_of("df", n).alias("idf"))


def tf_scores(counts: DataFrame) -> DataFrame:
    """(term, cf, score) with score = (cf - mean) / (max - min) over all terms."""
    stats = counts.agg(F.avg("cf").alias("mean"), F.max("cf").alias("hi"),
                       F.min("cf").alias("lo")).first()
    if stats["mean"] is None:
        return counts.select("term", "cf", F.lit(0.0).alias("score")).limit(0)
    span = float(stats["hi"] - stats["lo"])
    if span == 0:
        score = F.lit(0.0)
    else:
        score = (F.col("cf").cast("double") - F.lit(float(stats["mean"]))) / F.lit(span)
    return counts.select("term", "cf", score.alias("score"))


def tfidf_scores(docs: DataFrame, n_docs: int | None = None, terms: str = "terms") -> DataFrame:
    """(term, score): mean TF-IDF over occurrences = idf * sum(tf^2) / sum(tf)."""
    n = corpus_size(docs) if n_docs is None else n_docs
    stats = term_stats(docs, terms)
    score = idf_of("df", n) * F.col("sum_tf2").cast("double") / F.col("cf").cast("double")
    return stats.select("term", score.alias("score"))


def tfidf_weights(docs: DataFrame, n_docs: int | None = None, keys=("doc_id",),
                  terms: str = "terms", idf: DataFrame | None = None) -> DataFrame:
    """(keys..., term, tf, weight = tf * idf) for every distinct (document, term).

    The term table is stored first: it is broadcast while small, and beyond that
    the join can split the rows of a term that every document holds.
    """
    n = corpus_size(docs) if n_docs is None else n_docs
    idf = idf if idf is not None else idf_table(docs, n, terms)
    pairs = doc_term_tf(docs, keys, terms)
    idf = reliable_checkpoint(idf.select("term", "idf"))
    joined = pairs.join(F.broadcast(idf) if is_bounded(idf, MAX_BROADCAST_TERMS) else idf, "term")
    return joined.select(*keys, "term", "tf", (F.col("tf") * F.col("idf")).alias("weight"))


def weight_normalizer(docs: DataFrame, n_docs: int, terms: str = "terms") -> tuple[float, float, float]:
    """(mu, hi, lo) of all TF-IDF weights, from per-term statistics.

    mu = sum(tf * w) / sum(tf) = sum_t idf_t * sum(tf^2) / sum_t cf; since
    idf >= 0 the extreme weights of a term are idf times its extreme tf.
    """
    stats = term_stats(docs, terms)
    idf = idf_of("df", n_docs)
    row = stats.agg(
        F.sum(idf * F.col("sum_tf2")).alias("num"),
        F.sum("cf").alias("den"),
        F.max(idf * F.col("max_tf")).alias("hi"),
        F.min(idf * F.col("min_tf")).alias("lo"),
    ).first()
    if row["den"] is None:
        return 0.0, 0.0, 0.0
    return float(row["num"]) / float(row["den"]), float(row["hi"]), float(row["lo"])


def normalized(weight, mu: float, hi: float, lo: float) -> Column:
    """(w - mu) / (hi - lo) + 1, or 1 when every weight is equal."""
    w = F.col(weight) if isinstance(weight, str) else weight
    if hi == lo:
        return F.lit(1.0)
    return (w - F.lit(mu)) / F.lit(hi - lo) + F.lit(1.0)


def normalize_weights(docs: DataFrame, n_docs: int | None = None, keys=("doc_id",),
                      terms: str = "terms") -> DataFrame:
    """(keys..., term, tf, weight, norm) with norm the weight rescaled around its
    occurrence-weighted mean and shifted by one."""
    n = corpus_size(docs) if n_docs is None else n_docs
    mu, hi, lo = weight_normalizer(docs, n, terms)
    weights = tfidf_weights(docs, n, keys, terms)
    return weights.withColumn("norm", normalized("weight", mu, hi, lo))
