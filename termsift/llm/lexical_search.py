"""Ranked search by words, over an index that groups documents of equal length normaliser.

Documents of one normaliser form a stratum, cut into parts of bounded size. Each part
lists, for every term and every number of occurrences, the documents that have it so
often. A term's impact on a score is then one number per such list, and the largest
impacts of a part bound what any of its documents can score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.arrow import runs
from termsift.llm.words import text_pieces
from termsift.session import reliable_checkpoint

#: Item terms that are searched in one pass over the documents; more take further passes.
TERMS_AT_ONCE = 1_000_000
#: Documents and postings of one part of a stratum.
PART_DOCUMENTS = 4_096
PART_POSTINGS = 1_000_000

_NO_ID = np.iinfo(np.int64).max


@dataclass
class SearchIndex:
    """Parts of all strata, with the terms they cover and each term's weight."""

    parts: DataFrame
    terms: dict[str, int]
    weights: np.ndarray


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(values, kind))


def _term_counts(docs: DataFrame, terms: list[str], id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, n_terms, terms, counts)``: a document's length and how often it has which of the given terms."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def counted(batches):
        vocabulary = pa.array(shared.value, pa.large_string())
        for batch in batches:
            for rows, words in text_pieces(batch, 1):
                term = words.numbered(vocabulary)
                found = term >= 0
                keys, counts = np.unique(words.text[found] * len(vocabulary) + term[found], return_counts=True)
                text, term = np.divmod(keys, max(len(vocabulary), 1))
                each = np.bincount(text, minlength=rows.num_rows)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(words.counts), _lists(term, each, pa.int32()), _lists(counts, each, pa.int32())],
                    ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        counted, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _build_part(key, rows):
    """Posting lists of one part: for each term and count, most often first, the documents' places in ``ids``."""
    rows = rows.combine_chunks()
    terms, counts = (rows[name].combine_chunks() for name in ("terms", "counts"))
    each = np.diff(terms.offsets.to_numpy())
    member = np.repeat(np.arange(len(each)), each)
    term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy()
    order = np.lexsort((member, -count, term))
    starts, ends = runs(term[order].astype(np.int64) << 32 | count[order])
    whole = lambda values, kind: pa.array([values], pa.list_(kind))
    return pa.Table.from_arrays([
        pa.array([key[0].as_py()], pa.int64()), whole(rows["doc_id"].fill_null(_NO_ID).to_numpy(), pa.int64()),
        whole(term[order][starts], pa.int32()), whole(count[order][starts], pa.int32()),
        whole(ends, pa.int32()), whole(member[order], pa.int32())], ["m", "ids", "terms", "counts", "ends", "members"])


def build_index(docs: DataFrame, terms: list[str], id_col: str = "doc_id", text_col: str = "text") -> SearchIndex:
    """Index all documents by the given distinct terms.

    A document's normaliser is ``10 + 90 * its terms * documents div all terms``. Texts
    without a term, null ones too, count nowhere. Rows that repeat an id are documents
    of their own. Only the documents' counts are shuffled, never their texts.
    """
    found = reliable_checkpoint(_term_counts(docs, terms, id_col, text_col).where("n_terms > 0"))
    n_docs, length = found.agg(F.count("*"), F.sum("n_terms")).first()
    frequency = np.zeros(len(terms), np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    hit = found.where(F.size("terms") > 0).select(
        "doc_id", "terms", "counts", F.monotonically_increasing_id().alias("row"),
        F.expr(f"10L + (90L * n_terms * {n_docs}L) div {length or 1}L").alias("m"))
    size = F.greatest(F.count("*") / PART_DOCUMENTS, F.sum(F.size("terms")) / PART_POSTINGS)
    # Few rows: one for each value of the normaliser that over PART_DOCUMENTS documents share.
    large = hit.groupBy("m").agg(F.ceil(size).alias("n_parts")).where("n_parts > 1")
    parts = hit.join(F.broadcast(large), "m", "left").withColumn("part", F.expr("row % coalesce(n_parts, 1)"))
    built = parts.select("m", "part", "doc_id", "terms", "counts").groupBy("m", "part").applyInArrow(
        _build_part, "m long, ids array<long>, terms array<int>, counts array<int>, ends array<int>, members array<int>")
    return SearchIndex(reliable_checkpoint(built), {term: k for k, term in enumerate(terms)}, weights)


class _Part:
    """One part of a stratum, with the impact of each posting list."""

    def __init__(self, row: dict, weights: np.ndarray):
        self.ids, self.terms, self.members = (row[k].values.to_numpy() for k in ("ids", "terms", "members"))
        counts, self.ends = (row[k].values.to_numpy().astype(np.int64) for k in ("counts", "ends"))
        self.starts = np.r_[0, self.ends[:-1]]
        self.impacts = weights[self.terms] * (1_000_000_000 * counts // (1000 * counts + 8 * row["m"].as_py()))

    def most(self, n_terms: int) -> np.ndarray:
        """Largest impact of each term in this part."""
        found = np.zeros(n_terms, np.int64)
        first = np.r_[True, self.terms[1:] != self.terms[:-1]]
        found[self.terms[first]] = self.impacts[first]
        return found

    def scores(self, wanted: np.ndarray) -> np.ndarray:
        """Every document's score for the terms marked in ``wanted``."""
        lists = np.flatnonzero(wanted[self.terms])
        sizes = self.ends[lists] - self.starts[lists]
        places = np.arange(sizes.sum()) + np.repeat(self.starts[lists] - np.cumsum(sizes) + sizes, sizes)
        scores = np.zeros(len(self.ids), np.int64)
        np.add.at(scores, self.members[places], np.repeat(self.impacts[lists], sizes))
        return scores


def search(index: SearchIndex, items: list[tuple[int, list[str]]], k: int = 10) -> DataFrame:
    """``(item, doc_id, score)``: for each item, a number and its terms, the ``k`` best documents of each task.

    Parts are visited in the order of their bounds for an item, and those that can't reach its
    ``k``-th score so far are skipped.
    """
    numbers = np.array([item for item, terms in items if terms], np.int64)
    chosen = [np.array([index.terms[t] for t in terms], np.int64) for _, terms in items if terms]
    shared = index.parts.sparkSession.sparkContext.broadcast((numbers, chosen, index.weights))

    def ranked(batches):
        numbers, chosen, weights = shared.value
        if not len(numbers):
            return
        flat, starts = np.concatenate(chosen), np.cumsum([0, *map(len, chosen[:-1])])
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(numbers)
        for batch in batches:
            parts = [_Part({name: batch.column(name)[r] for name in batch.schema.names}, weights) for r in range(batch.num_rows)]
            if not parts:
                continue
            bounds = np.stack([np.add.reduceat(part.most(len(weights))[flat], starts) for part in parts])
            for item, terms in enumerate(chosen):
                wanted = np.zeros(len(weights), bool)
                wanted[terms] = True
                scores, ids = best[item]
                for at in np.argsort(-bounds[:, item], kind="stable"):
                    least = scores[-1] if len(scores) == k else 1
                    if bounds[at, item] < least:
                        break
                    new = parts[at].scores(wanted)
                    able = np.flatnonzero(new >= least)
                    scores, ids = np.r_[scores, new[able]], np.r_[ids, parts[at].ids[able]]
                    order = np.lexsort((ids, -scores))[:k]
                    scores, ids = scores[order], ids[order]
                best[item] = scores, ids
        scores, ids = (np.concatenate(column) for column in zip(*best))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(numbers, [len(s) for s, _ in best])), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
            ["item", "doc_id", "score"])

    return index.parts.mapInArrow(ranked, "item long, doc_id long, score long")


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def listed(batches):
        for batch in batches:
            for rows, words in text_pieces(batch, 1):
                keys = np.unique(words.text * max(len(words.words), 1) + words.code)
                text, code = np.divmod(keys, max(len(words.words), 1))
                each = np.r_[0, np.cumsum(np.bincount(text, minlength=rows.num_rows))]
                terms = pa.ListArray.from_arrays(pa.array(each, pa.int32()), words.words.take(pa.array(code)).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([rows.column(0), terms], ["item_id", "terms"])

    return items.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        listed, "item_id long, terms array<string>")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, item_col: str = "item_id",
                   text_col: str = "text", terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents with the highest score for each item's text.

    The score sums the impacts of the item's distinct terms, and only scores above 0
    count. Equal scores rank by ascending id, null ids last. An item without terms,
    a null or empty text for one, finds nothing; items that repeat an id are ranked
    each by itself. Very many items are searched in several passes.
    """
    asked = reliable_checkpoint(_item_terms(items, item_col, text_col)).select("*", F.monotonically_increasing_id().alias("item"))
    passes = 1 + (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // terms_at_once
    found = []
    for number in range(passes):
        some = asked.where(F.col("item") % passes == number).select("item", "terms").collect()
        terms = sorted({term for _, terms in some for term in terms})
        found.append(search(build_index(docs, terms), [tuple(row) for row in some], k))
    results = found[0]
    for more in found[1:]:
        results = results.union(more)
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    top = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
