"""Document-by-term matrices over a fixed, bounded vocabulary.

Dense rows are computed inside each document row: the set of vocabulary terms
a document contains is found with a hash-based array intersection, then the
vocabulary is walked in rank order.  No shuffle is needed, and the same code
runs on a stream.  The long (sparse) form joins exploded document terms to the
vocabulary and suits vocabularies of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.operators import scoring as S
from termsift.session import collect_bounded, is_bounded

# Dense rows hold one value per vocabulary term; wider vocabularies use the long form.
MAX_DENSE_VOCABULARY = 100_000
PRESENT = "_present"


def vocabulary_terms(vocab: DataFrame, max_rows: int = MAX_DENSE_VOCABULARY) -> list[str]:
    """Terms of a (rank, term, ...) vocabulary table in rank order (bounded)."""
    return [r["term"] for r in collect_bounded(vocab.select("rank", "term").orderBy("rank"),
                                               max_rows, "vocabulary")]


def _vocab_array(terms: list[str]) -> Column:
    return F.array(*[F.lit(t) for t in terms]).cast("array<string>")


def with_present_terms(docs: DataFrame, vocab: list[str], terms: str = "terms") -> DataFrame:
    """Add the distinct vocabulary terms each document contains (exact match)."""
    if not vocab:
        return docs.withColumn(PRESENT, F.array().cast("array<string>"))
    return docs.withColumn(PRESENT, F.array_intersect(F.col(terms), _vocab_array(vocab)))


def binary_matrix(docs: DataFrame, vocab: list[str], terms: str = "terms",
                  out: str = "features") -> DataFrame:
    """Add ``out`` = array<int>, element i = 1 when the document has vocab[i] exactly."""
    staged = with_present_terms(docs, vocab, terms)
    present = F.col(PRESENT)
    row = F.transform(_vocab_array(vocab), lambda t: F.array_contains(present, t).cast("int")) \
        if vocab else F.array().cast("array<int>")
    return staged.withColumn(out, T.using_staged(PRESENT, row)).drop(PRESENT)


def binary_matrix_long(docs: DataFrame, vocab: DataFrame, keys=("doc_id",),
                       terms: str = "terms") -> DataFrame:
    """(keys..., rank, term): one row per present cell of the binary matrix."""
    v = vocab.select(F.col("rank").cast("int").alias("rank"), "term")
    if is_bounded(v, S.MAX_BROADCAST_TERMS):
        v = F.broadcast(v)
    cells = T.explode_values(docs, F.array_distinct(terms), "term", *keys)
    return cells.join(v, "term").select(*keys, "rank", "term")


def weighted_matrix(docs: DataFrame, vocab: list[str], idf: dict[str, float],
                    mu: float, hi: float, lo: float, terms: str = "terms",
                    out: str = "features") -> DataFrame:
    """Add ``out`` = array<double> of normalised TF-IDF weights, 0.0 where absent.

    Cell (d, t) = (tf(d, t) * idf(t) - mu) / (hi - lo) + 1 when d contains t;
    a present term contributes its weight once.
    """
    staged = with_present_terms(docs, vocab, terms)
    present = F.col(PRESENT)
    doc_terms = F.col(terms)
    idfs = F.array(*[F.lit(float(idf.get(t, 0.0))) for t in vocab]).cast("array<double>")

    def cell(t: Column, i: Column) -> Column:
        tf = F.size(F.filter(doc_terms, lambda x: x == t)).cast("double")
        norm = S.normalized(tf * F.get(idfs, i), mu, hi, lo)
        return F.when(F.array_contains(present, t), norm).otherwise(F.lit(0.0))

    row = F.transform(_vocab_array(vocab), cell) if vocab else F.array().cast("array<double>")
    return staged.withColumn(out, T.using_staged(PRESENT, row)).drop(PRESENT)


def idf_of_terms(docs: DataFrame, vocab: list[str], n_docs: int, terms: str = "terms") -> dict[str, float]:
    """idf of each vocabulary term (bounded) from document frequencies."""
    if not vocab:
        return {}
    counts = T.explode_values(docs.select(F.array_intersect(F.col(terms), _vocab_array(vocab)).alias("_v")),
                              "_v", "term").groupBy("term").count()
    rows = collect_bounded(counts.select("term", S.idf_of("count", n_docs).alias("idf")),
                           len(vocab), "vocabulary idf")
    return {r["term"]: float(r["idf"]) for r in rows}
