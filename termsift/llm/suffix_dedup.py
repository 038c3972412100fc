"""Repeated substrings of whole texts, found exactly with suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.arrow import binaries, runs, whole_groups
from termsift.llm.suffix_array import common_prefixes, suffix_array
from termsift.session import reliable_checkpoint

#: Bytes of the substrings that may occur once only.
LENGTH = 100
#: Bytes of the pieces whose least hash names the shard of a substring.
ANCHOR = 16
#: Segments of one shard key that a task sorts together; more are compared by digest.
SHARD_SEGMENTS = 12_000
#: Stands for a null id, which comes before all others.
_FIRST = -1 << 63
_PIECE = 1 << 23
_RANDOM = np.random.default_rng(0).integers(0, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 24) - 1)


def _segments(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last start of each row of neighbouring substrings with the same anchor.

    The anchor is the piece of a substring with the least hash, the first of equal
    ones, so equal substrings have equal keys wherever they stand.
    """
    keys, firsts, lasts = [], [], []
    for base in range(0, len(text) - LENGTH + 1, _PIECE):
        hashes, width = _RANDOM[text[base:base + _PIECE + LENGTH - 1]], 1
        while width < ANCHOR:
            hashes, width = hashes[:-width] * np.uint64(pow(int(_BASE), width, 1 << 64)) + hashes[width:], 2 * width
        hashes ^= hashes >> np.uint64(29)
        hashes *= _BASE
        least, width = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
        span = LENGTH - ANCHOR + 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:len(hashes) - span + 1], least[span - width:])
        starts, ends = runs(least)
        keys.append(hashes[(least[starts] & _PLACE).astype(np.int64)].view(np.int64))
        firsts.append(starts + base)
        lasts.append(ends - 1 + base)
    return tuple(map(np.concatenate, (keys, firsts, lasts)))


def _keyed(batches):
    """Segments of whole texts with digests of their bytes; ``at`` packs the first start and the number of further ones."""
    for batch in batches:
        texts = binaries(batch.column(2))
        for low in range(0, len(texts), 500):
            found = [(k, *_segments(np.frombuffer(text, np.uint8))) for k, text in enumerate(texts[low:low + 500], low) if len(text) >= LENGTH]
            if found:
                which = pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]))
                keys, firsts, lasts = (np.concatenate([f[k] for f in found]) for k in (1, 2, 3))
                digests = np.array([xxhash.xxh3_64_intdigest(texts[k][a:b + LENGTH]) for k, _, starts, ends in found
                                    for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(digests.view(np.int64)), batch.column(0).take(which), batch.column(1).take(which),
                     pa.array(firsts << 7 | lasts - firsts)], ["key", "digest", "doc_id", "text_hash", "at"])


def _cut(batches):
    """The bytes of each segment that a text shares a key with others for."""
    for batch in batches:
        for row in range(batch.num_rows):
            doc_id, text_hash, text, segments = (batch.column(k)[row] for k in range(4))
            text, segments = text.as_py().encode(), segments.values
            keys, at = segments.field("key"), segments.field("at").to_numpy()
            starts, more = at >> 7, at & 127
            yield pa.RecordBatch.from_arrays([
                keys, pa.repeat(doc_id, len(at)), pa.repeat(text_hash, len(at)), pa.array(starts),
                pa.array([text[a:a + n + LENGTH] for a, n in zip(starts.tolist(), more.tolist())], pa.binary())],
                ["key", "doc_id", "text_hash", "start", "content"])


def _later(contents: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(segment, offset)`` of the substrings that stand earlier in another of the segments.

    ``places`` are the segments' places in the order of the corpus: rank of the text, start.
    """
    lengths = np.array([len(content) for content in contents])
    text = np.frombuffer(b"\0".join([*contents, b""]), np.uint8).astype(np.uint16) + np.uint16(2)
    ends = np.cumsum(lengths + 1)
    text[ends - 1] = 1
    text = np.append(text, np.uint16(0))
    suffixes = suffix_array(text)
    shared = common_prefixes(text, suffixes, LENGTH)[suffixes] >= LENGTH
    segment = np.repeat(np.arange(len(contents)), lengths + 1)
    kept = suffixes < len(segment)
    kept[kept] = ends[segment[suffixes[kept]]] - 1 - suffixes[kept] >= LENGTH
    group, suffixes = np.cumsum(~shared)[kept], suffixes[kept]
    owner = segment[suffixes]
    offset = suffixes - (ends - lengths - 1)[owner]
    rank, start = places[owner, 0], places[owner, 1] + offset
    order = np.lexsort((start, rank, group))
    group, rank, start, owner, offset = (x[order] for x in (group, rank, start, owner, offset))
    firsts, lasts = runs(group)
    first = np.repeat(firsts, lasts - firsts)
    late = (rank != rank[first]) | (start != start[first])
    return owner[late], offset[late]


def _compare(batches, limit: int):
    """Byte ranges that repeat earlier ones of the shard; for a shard of over ``limit`` segments, a digest of each substring."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("digest", pa.int64())])
    split = None
    for table in whole_groups(batches, "key", limit):
        keys = table["key"].to_numpy()
        large = (keys == split) | (keys == keys[-1]) & (np.count_nonzero(keys == keys[-1]) > limit)
        if large[-1]:
            split = keys[-1]
        if large.any():  # The end of a divided group comes with the keys that follow it.
            for part in table.filter(pa.array(large)).to_batches(max_chunksize=2000):
                starts, contents = part["start"].to_pylist(), part["content"].to_pylist()
                counts = np.array([len(content) - LENGTH + 1 for content in contents])
                begins = np.concatenate([np.arange(a, a + n) for a, n in zip(starts, counts)])
                which = pa.array(np.repeat(np.arange(len(counts)), counts))
                digests = np.array([xxhash.xxh3_64_intdigest(c[k:k + LENGTH]) for c in contents for k in range(len(c) - LENGTH + 1)], np.uint64)
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(which), part["text_hash"].take(which), pa.array(begins),
                                                  pa.array(begins + LENGTH), pa.array(digests.view(np.int64))], schema=schema)
        table = table.filter(pa.array(~large))
        if not table.num_rows:
            continue
        doc_ids, hashes = (table[name].to_numpy() for name in ("doc_id", "text_hash"))
        starts, contents = table["start"].to_numpy(), table["content"].to_pylist()
        order = np.lexsort((starts, hashes, doc_ids))
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(np.r_[0, (np.diff(doc_ids[order]) != 0) | (np.diff(hashes[order]) != 0)])
        earliest: dict[bytes, int] = {}
        copies = []
        for k in order.tolist():
            first = earliest.setdefault(contents[k], k)
            if first != k and (ranks[k], starts[k]) != (ranks[first], starts[first]):
                copies.append(k)
        distinct = np.array(list(earliest.values()))
        owner, offset = _later([contents[k] for k in distinct], np.stack([ranks, starts], axis=1)[distinct])
        lengths = np.array([len(contents[k]) for k in copies], np.int64)
        rows = np.r_[np.array(copies, np.int64), distinct[owner]]
        begins = starts[rows] + np.r_[np.zeros(len(copies), np.int64), offset]
        ends = begins + np.r_[lengths, np.full(len(offset), LENGTH)]
        order = np.lexsort((begins, rows))
        rows, begins, ends = rows[order], begins[order], ends[order]
        if len(rows):
            new = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (begins[1:] > ends[:-1])])
            which = pa.array(rows[new])
            yield pa.RecordBatch.from_arrays([
                table["doc_id"].take(which).combine_chunks(), table["text_hash"].take(which).combine_chunks(), pa.array(begins[new]),
                pa.array(np.maximum.reduceat(ends, new)), pa.nulls(len(new), pa.int64())], schema=schema)


def _report(batches):
    """What is left of each text without its ranges, as bytes; a range packs start and end."""
    for batch in batches:
        rows = []
        for text, ranges in zip(binaries(batch.column(1)), batch.column(2)):
            packed = np.sort(ranges.values.to_numpy()) if ranges.is_valid else np.empty(0, np.int64)
            spans = np.stack([packed >> 32, packed & 0xFFFFFFFF], axis=1)
            if len(spans):
                reach = np.maximum.accumulate(spans[:, 1])
                new = np.flatnonzero(np.r_[True, spans[1:, 0] > reach[:-1]])
                spans = np.stack([spans[new, 0], reach[np.r_[new[1:], len(reach)] - 1]], axis=1)
            edges = [0, *spans.ravel().tolist(), len(text)]
            rows.append((b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), len(text), len(spans)))
        kept, sizes, spans = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, pa.int64())],
                                         ["doc_id", "kept", "n_bytes", "n_spans"])


def drop_repeated_substrings(docs: DataFrame) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_spans)``: each text's bytes without those that repeat earlier ones.

    A byte goes if a 100-byte string that covers it also starts earlier: in a document
    with a smaller id, or before it in the same one. Strings are judged on the input and
    don't cross documents. ``kept`` need not be valid UTF-8 where a character was cut.
    Null counts as empty and null ids come first; rows that share an id follow each
    other by text hash, and rows that repeat id and text count as one document.

    Strings are brought together by their piece with the least hash, in segments of
    neighbouring ones. A segment whose bytes all stand earlier goes as it is. Of the
    others, those whose key has different segments are cut from the texts, and a suffix
    array with its common prefixes compares them, a few thousand at a time. A key with more segments than a task may hold has
    its strings compared by digest, which spreads them over the cluster.

    The comparison runs whenever the result is used; store a result that is needed more than once.
    """
    given = F.col("doc_id").cast("long")
    ids = F.coalesce(given, F.lit(_FIRST)).alias("doc_id")
    # Only documents that share an id need their hashes to be told apart; zeros cost next to nothing in a shuffle.
    unique = docs.groupBy(ids).count().where("count > 1").isEmpty()
    document = ["doc_id"] if unique else ["doc_id", "text_hash"]
    # Both joins below take all of these columns by the same keys, in one query, so that Spark shuffles the texts once.
    texts = docs.select(ids, (F.lit(0).cast("long") if unique else F.xxhash64("text")).alias("text_hash"),
                        F.col("text").cast("string").alias("text"), given.alias("given_id"))

    at = F.struct("doc_id", "text_hash", "at")
    of_key = Window.partitionBy("key")
    shared = reliable_checkpoint(
        texts.mapInArrow(_keyed, "key long, digest long, doc_id long, text_hash long, at long")
        .withColumns({"mixed": F.min("digest").over(of_key) < F.max("digest").over(of_key),
                      "copy": F.min(at).over(Window.partitionBy("key", "digest")) < at})
        .where("mixed or copy").select("key", "doc_id", "text_hash", "at", "copy"))
    segments = shared.where("not copy").groupBy(document).agg(F.collect_set(F.struct("key", "at")).alias("segments"))
    start = F.shiftright("at", 7)
    copies = shared.where("copy").select(
        "doc_id", "text_hash", start.alias("start"), (start + F.col("at").bitwiseAND(127) + LENGTH).alias("end"))
    limit = SHARD_SEGMENTS
    found = (
        texts.join(segments, document).select("doc_id", "text_hash", "text", "segments", "given_id")
        .mapInArrow(_cut, "key long, doc_id long, text_hash long, start long, content binary")
        .repartition("key").sortWithinPartitions("key", "doc_id", "text_hash", "start")
        .mapInArrow(lambda batches: _compare(batches, limit), "doc_id long, text_hash long, start long, end long, digest long"))
    place = F.struct("doc_id", "text_hash", "start")
    # Ranges without a digest are settled; they pass through the same window, each by itself, so that nothing is compared twice.
    settled = F.col("digest").isNull()
    equal = Window.partitionBy(F.coalesce("digest", F.xxhash64("doc_id", "text_hash", "start")), settled)
    later = found.withColumn("first", F.min(place).over(equal)).where(settled | (F.col("first") < place))
    ranges = (later.select("doc_id", "text_hash", "start", "end").union(copies)
              .groupBy(document).agg(F.collect_set(F.shiftleft("start", 32).bitwiseOR(F.col("end"))).alias("ranges")))
    return texts.join(ranges, document, "left").select("given_id", "text", "ranges").mapInArrow(
        _report, "doc_id long, kept binary, n_bytes long, n_spans long")


def substring_report(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` of every document."""
    return drop_repeated_substrings(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
