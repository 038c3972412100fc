"""Presence counts by class and information gain of candidate terms.

For a candidate t and a document d, presence is either a substring test (t
occurs inside d's terms joined by single spaces) or an exact test (t is one of
d's terms).  Counting documents by presence and label gives the cells

    a = present, label p      b = present, other label
    c = absent,  label p      d = absent,  other label

The substring test is turned into an equi-join: every document lists the
substrings of its distinct terms whose lengths occur among the candidates,
and those are joined to the candidates.  Its cost follows text length times
the number of distinct candidate lengths, not the number of candidates; the
join is a broadcast hash join while the candidate table is small, and only
the hits (document, candidate) are shuffled, once, to count documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.functions.stats import information_gain as ig_expr
from termsift.session import collect_bounded, is_bounded, reliable_checkpoint, spread

POSITIVE = "p"
NEGATIVE = "n"
MAX_BROADCAST_CANDIDATES = 2_000_000


@dataclass(frozen=True)
class ClassTotals:
    """N documents, P labelled exactly 'p', M labelled exactly 'n'."""

    n_docs: int
    n_pos: int
    n_neg: int

    def check(self) -> "ClassTotals":
        if self.n_pos + self.n_neg == 0:
            raise ValueError("no document is labelled 'p' or 'n'; information gain is undefined")
        return self


def class_totals(docs: DataFrame, label: str = "label") -> ClassTotals:
    row = docs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == POSITIVE).alias("p"),
        F.count_if(F.col(label) == NEGATIVE).alias("m"),
    ).first()
    return ClassTotals(int(row["n"]), int(row["p"] or 0), int(row["m"] or 0))


def _substring_rows(docs: DataFrame, lengths: list[int], across_terms: bool, label: str,
                    terms: str) -> DataFrame:
    """(_doc, _label, term) for every substring of the lengths in ``lengths``.

    Substrings come from each distinct term of a document, or from the terms
    joined by spaces when candidates may span terms.  Built with explodes and
    ``substring`` so the whole stage is code-generated.
    """
    src = F.array(F.array_join(terms, " ")) if across_terms else F.array_distinct(terms)
    base = docs.select(F.monotonically_increasing_id().alias("_doc"),
                       F.col(label).alias("_label"), src.alias("_src"))
    words = T.explode_values(base, "_src", "_w", "_doc", "_label")
    sized = words.select("_doc", "_label", "_w",
                         F.explode(F.lit([k for k in lengths if k > 0]).cast("array<int>")).alias("_k"))
    sized = sized.where(F.length("_w") >= F.col("_k"))
    starts = sized.select("_doc", "_label", "_w", "_k",
                          F.explode(F.sequence(F.lit(1), F.length("_w") - F.col("_k") + 1)).alias("_i"))
    return starts.select("_doc", "_label", F.expr("substring(_w, _i, _k)").alias("term"))


def presence_hits(docs: DataFrame, candidates: DataFrame, match: str = "substring",
                  label: str = "label", terms: str = "terms") -> DataFrame:
    """(term, _label) for each document and candidate present in it; ``label`` may be any column of the documents."""
    cands = candidates.select("term").distinct()
    if is_bounded(cands, MAX_BROADCAST_CANDIDATES):
        cands = F.broadcast(cands)
    if match == "exact":
        found = T.explode_values(docs.withColumn("_label", F.col(label)), F.array_distinct(terms),
                                 "term", "_label")
        hits = found.join(cands, "term")
    elif match == "substring":
        stats = candidates.agg(
            F.collect_set(F.length("term")).alias("lengths"),
            F.max(F.instr("term", " ") > 0).alias("spaces")).first()
        lengths = sorted(stats["lengths"] or [])
        if not lengths:
            return candidates.select("term").crossJoin(docs.select(F.col(label).alias("_label")).limit(0))
        found = _substring_rows(docs, lengths, bool(stats["spaces"]), label, terms)
        # A document counts once per candidate however often the substring occurs.
        hits = found.join(cands, "term").select("term", "_doc", "_label").distinct()
        if 0 in lengths:
            empty = docs.select(F.lit("").alias("term"), F.monotonically_increasing_id().alias("_doc"),
                                F.col(label).alias("_label"))
            hits = hits.unionByName(empty.join(cands, "term"))
    else:
        raise ValueError(f"unknown match rule {match!r}; use 'substring' or 'exact'")
    return hits.select("term", "_label")


def _by_class(hits: DataFrame) -> DataFrame:
    return hits.groupBy("term").agg(
        F.count_if(F.col("_label") == POSITIVE).cast("bigint").alias("a"),
        F.count_if(F.col("_label") != POSITIVE).cast("bigint").alias("b"))


def presence_counts(docs: DataFrame, candidates: DataFrame, match: str = "substring",
                    label: str = "label", terms: str = "terms") -> DataFrame:
    """(term, a, b) for candidates present in at least one document."""
    return _by_class(presence_hits(docs, candidates, match, label, terms))


def term_contingency(docs: DataFrame, candidates: DataFrame, totals: ClassTotals,
                     match: str = "substring", label: str = "label",
                     terms: str = "terms") -> DataFrame:
    """(term, a, b, c, d) for every candidate; a candidate found nowhere gets a = b = 0."""
    counts = presence_counts(docs, candidates, match, label, terms)
    cands = candidates.select("term").distinct()
    joined = cands.join(counts, "term", "left")
    a = F.coalesce(F.col("a"), F.lit(0).cast("bigint"))
    b = F.coalesce(F.col("b"), F.lit(0).cast("bigint"))
    return joined.select(
        "term", a.alias("a"), b.alias("b"),
        (F.lit(totals.n_pos) - a).cast("bigint").alias("c"),
        (F.lit(totals.n_docs - totals.n_pos) - b).cast("bigint").alias("d"))


def with_information_gain(cells: DataFrame, totals: ClassTotals, out: str = "score") -> DataFrame:
    """Add the information gain in bits of the p versus not-p split."""
    totals.check()
    return cells.withColumn(out, ig_expr("a", "b", "c", "d", totals.n_pos, totals.n_neg,
                                         totals.n_docs))


def exact_contingency_all_terms(docs: DataFrame, totals: ClassTotals, label: str = "label",
                                terms: str = "terms") -> DataFrame:
    """(term, a, b, c, d) of every distinct term with whole-term presence."""
    found = T.explode_values(docs.withColumn("_label", F.col(label)), F.array_distinct(terms),
                             "term", "_label")
    counts = found.groupBy("term").agg(
        F.count_if(F.col("_label") == POSITIVE).cast("bigint").alias("a"),
        F.count_if(F.col("_label") != POSITIVE).cast("bigint").alias("b"))
    return counts.select(
        "term", "a", "b",
        (F.lit(totals.n_pos) - F.col("a")).cast("bigint").alias("c"),
        (F.lit(totals.n_docs - totals.n_pos) - F.col("b")).cast("bigint").alias("d"))


def containments(words: DataFrame) -> DataFrame:
    """(container, term) for every two distinct words of which one holds the other, and each word with itself."""
    lengths = words.agg(F.sort_array(F.collect_set(F.length("term")))).first()[0]
    if not lengths:
        return words.select(F.col("term").alias("container"), "term")
    parts = _substring_rows(spread(words).select(F.array("term").alias("terms"), F.col("term").alias("label")),
                            lengths, False, "label", "terms")
    return parts.select(F.col("_label").alias("container"), "term").distinct().join(words, "term").select("container", "term")


def contingency_all_terms(docs: DataFrame, totals: ClassTotals, label: str = "label",
                          terms: str = "terms") -> DataFrame:
    """(term, a, b, c, d) of every distinct term, with substring presence.

    A document holds a term when one of its terms does, and which terms hold which is
    worked out once on the vocabulary. No text is searched, and terms must not contain spaces.
    """
    words = reliable_checkpoint(T.explode_values(docs, terms, "term").distinct())
    inside = reliable_checkpoint(containments(words))
    held = T.explode_values(docs.select(F.monotonically_increasing_id().alias("_doc"), F.col(label).alias("_label"),
                                        F.array_distinct(terms).alias("_t")), "_t", "container", "_doc", "_label")
    small = is_bounded(inside, MAX_BROADCAST_CANDIDATES)
    hits = held.join(F.broadcast(inside) if small else inside, "container").select("term", "_doc", "_label").distinct()
    return _by_class(hits).withColumns({
        "c": F.lit(totals.n_pos) - F.col("a"), "d": F.lit(totals.n_docs - totals.n_pos) - F.col("b")})


def candidate_terms(vocab: DataFrame, max_rows: int) -> list[str]:
    """Terms of a bounded vocabulary table, in rank order."""
    return [r["term"] for r in collect_bounded(vocab.orderBy("rank"), max_rows, "vocabulary")]
