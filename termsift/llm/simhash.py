"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.arrow import binaries, runs, whole_groups
from termsift.operators.components import connected_components
from termsift.session import reliable_checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Fingerprints of one bucket that a task compares with each other; larger buckets
#: are linked through shared neighbours instead.
BUCKET_ROWS = 20_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    Words are split at ASCII white space and A-Z is lower-cased. A text with fewer
    words than a shingle gives one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    hashed = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = [hashed(joined, HASH_SEED)]
    else:
        hashes = [hashed(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1:].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = np.add.reduce(bits, axis=0, dtype=np.uint32).astype(np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_hash, fp)`` for each row; ``text_hash`` tells apart rows that share an id."""

    def hashed(batches):
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in binaries(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.int64())], ["doc_id", "text_hash", "fp"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(hashed, "doc_id long, text_hash long, fp long")


def _masks(bits: range, most: int) -> list[int]:
    """All 64-bit patterns with at most ``most`` of the given bits set, as signed numbers."""
    found = [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(bits, n)]
    return [m - (1 << 64) if m >> 63 else m for m in found]


def _spanning_links(values: np.ndarray, distance: int) -> np.ndarray:
    """Pairs that form a spanning forest of the links between a bucket's fingerprints."""
    links, left = [np.empty((0, 2), np.uint64)], values
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                reached, left = left[near], left[~near]
                links.append(np.stack([reached, np.full_like(reached, at)], axis=1))
                frontier += list(reached)
    return np.concatenate(links)


def _bucket_links(distance: int, bucket_rows: int):
    """Task that links the fingerprints of each bucket; those of too large a bucket come with no partner."""

    def linked(batches):
        split = None
        for table in whole_groups(batches, "bucket", bucket_rows):
            keys, values = table["bucket"].to_numpy(), table["fp"].to_numpy().view(np.uint64)
            starts, ends = runs(keys)
            sizes = ends - starts
            large = (sizes > bucket_rows) | (keys[starts] == split)
            if large[-1]:
                split = keys[-1]
            pairs = starts[(sizes == 2) & ~large]
            near = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance
            found = [np.stack([values[pairs[near]], values[pairs[near] + 1]], axis=1)]
            for k in np.flatnonzero((sizes > 2) & ~large):
                found.append(_spanning_links(values[starts[k]:ends[k]], distance))
            links = np.concatenate(found).view(np.int64)
            crowded = np.concatenate([values[:0], *(values[starts[k]:ends[k]] for k in np.flatnonzero(large))]).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.r_[links[:, 0], crowded]),
                pa.concat_arrays([pa.array(links[:, 1]), pa.nulls(len(crowded), pa.int64())])], ["a", "b"])

    return linked


def fingerprint_links(fps: DataFrame, distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints ``fp`` within ``distance`` bits, directly or through others.

    Two 64-bit values that differ in at most ``distance`` bits differ in at most half
    as many within one 32-bit half, so the small Hamming balls around their halves
    meet. Every point of a ball is a table key; full distances are checked among the
    fingerprints that share one. A bucket over ``bucket_rows`` isn't compared: its
    members are keyed by the full-width balls of half the distance, where sharing a
    point proves the link and at most a ball's worth of fingerprints can meet.
    """
    if not 0 <= distance <= 4:
        raise ValueError("distance must be between 0 and 4 bits")
    radius = (distance // 2 + 1) // 2
    low = [F.shiftrightunsigned(F.shiftleft(F.col("fp").bitwiseXOR(F.lit(m)), 32), 32) for m in _masks(range(32), radius)]
    high = [F.shiftrightunsigned(F.col("fp").bitwiseXOR(F.lit(m)), 32).bitwiseOR(F.lit(1 << 32)) for m in _masks(range(32, 64), radius)]
    keyed = fps.select("fp").distinct().select("fp", F.explode(F.array(*low, *high)).alias("bucket"))
    found = reliable_checkpoint(
        keyed.repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_bucket_links(distance, bucket_rows), "a long, b long"))
    ball = F.array(*[F.lit(m) for m in _masks(range(64), (distance + 1) // 2)])
    point = Window.partitionBy("point")
    crowded = (
        found.where("b is null").select("a").distinct()
        .select("a", F.explode(ball).alias("mask")).select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("point"))
        .select("a", F.min("a").over(point).alias("b")))
    return found.where("b is not null").union(crowded).where("a <> b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_hash, fp, root, component_id)``, one row per document.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the least id reachable over such links, a document's own id
    included, and ``root`` the group's least fingerprint. Null and empty texts have fingerprint zero and link like any other. Rows
    that repeat an id stay separate; a component without any id has a null one.
    """
    marked = reliable_checkpoint(fingerprints(docs, shingle_words, id_col, text_col))
    groups = connected_components(fingerprint_links(marked, distance))
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    rooted = firsts.join(groups, firsts.fp == groups.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = reliable_checkpoint(rooted.join(least, "root").select("fp", "root", "component_id"))
    return marked.join(classes, "fp").select("doc_id", "text_hash", "fp", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the least id.

    Of rows that share this id the one with the least text hash stays, once.
    All columns are kept.
    """
    least = (near_duplicates(docs, shingle_words, distance, id_col, text_col)
             .groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("least"))
             .select(F.col("least.doc_id").alias("_kept_id"), F.col("least.text_hash").alias("_kept_hash")))
    keys = {"_row_id": F.col(id_col).cast("long"), "_row_hash": F.xxhash64(text_col)}
    stays = docs.withColumns(keys).join(
        least, F.col("_row_id").eqNullSafe(F.col("_kept_id")) & (F.col("_row_hash") == F.col("_kept_hash")), "left_semi")
    return stays.dropDuplicates(list(keys)).drop(*keys)


def document_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` with the fingerprint as 16 hexadecimal digits."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
