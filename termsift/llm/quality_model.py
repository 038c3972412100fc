"""Text quality scores from an additive model over simple text statistics."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm.additive import AdditiveModel, fit
from termsift.llm.arrow import binaries

#: Most labelled documents that a model is fitted on; those with the least hashed ids.
SAMPLE_DOCUMENTS = 20_000
GOOD_SCORE = 0.7
FEATURES = ["words", "word_bytes", "different_words", "commonest_word", "words_a_line", "repeated_lines",
            "upper", "digits", "symbols", "sentence_marks", "calls", "other_marks", "beyond_ascii", "lower"]
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b".,;:", b"!?", b"\"'()[]{}=+-_/\\@^~`",
            bytes(range(128, 256)), b"abcdefghijklmnopqrstuvwxyz"]
_CLASS_OF = np.array([[byte in members for members in _CLASSES] for byte in range(256)], np.float64)


def text_features(text: bytes) -> list[float]:
    """The numbers named in ``FEATURES`` for one whole text; zeros for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    size = sum(map(len, words))
    classes = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF / size
    return [np.log(len(words)), size / len(words), len(counts) / len(words), max(counts.values()) / len(words),
            len(words) / len(lines), 1 - len(set(lines)) / len(lines), *classes]


def _featured(batches):
    for batch in batches:
        rows = np.array([text_features(text) for text in binaries(batch.column(1))], np.float64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["doc_id", "features"])


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> AdditiveModel:
    """Fit a model on at most ``sample`` labelled documents outside the held-out quarter.

    Rows without id or label are passed over; of several rows with one id, the one with
    the greatest features and label counts.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
             .where(~is_held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .join(F.broadcast(known.select("doc_id")), "doc_id", "left_semi")
            .mapInArrow(_featured, "doc_id long, features array<double>")
            .groupBy("doc_id").agg(F.max("features").alias("features"))
            .join(F.broadcast(known), "doc_id").orderBy("doc_id").select("features", "quality").collect())
    features = np.array([row.features for row in rows], np.float64).reshape(-1, len(FEATURES))
    return fit(features, np.array([row.quality for row in rows], np.float64))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``(doc_id, score)`` of every document, null and empty texts included; higher is better."""

    def scored(batches):
        for batch in batches:
            rows = np.array([text_features(text) for text in binaries(batch.column(1))], np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(rows.reshape(-1, len(FEATURES))))], ["doc_id", "score"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(scored, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Fit on the labels and score all documents: ``(doc_id, held_out, score, predicted)``."""
    return score_quality(docs, fit_quality(docs, labels, sample)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
