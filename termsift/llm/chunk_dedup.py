"""Repeated passages by content-defined chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm.arrow import binaries
from termsift.llm.columns import let, total

#: Mean bytes of a chunk, and least bytes of a repeated run of chunks that is taken out.
CHUNK_BYTES = 32
LEAST_BYTES = 100
_GEAR = np.random.default_rng(0).integers(0, 1 << 16, 256, dtype=np.uint16)


def chunk_ends(text: np.ndarray, mean: int = CHUNK_BYTES) -> np.ndarray:
    """Where the chunks of a text's bytes end.

    A gear hash, which doubles and adds a random number for each byte, ends a chunk
    where it is small. Sixteen bits of it depend on the last sixteen bytes alone, so
    it is summed for all places at once, and an insertion moves no end but the nearest.
    """
    rolling = _GEAR[text]
    for step in (1, 2, 4, 8):
        before = rolling[:-step] << np.uint16(step)
        rolling = rolling.copy()
        rolling[step:] += before
    small = rolling < (1 << 16) // mean
    small[1:] &= ~small[:-1]
    ends = np.flatnonzero(small) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def _chunks(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, digest, start, size, again)`` of all chunks; ``again``: found earlier in the same text."""

    def cut(batches):
        for batch in batches:
            texts = binaries(batch.column(2))
            for at in range(0, len(texts), 500):
                rows, digests, starts, sizes, again = [], [], [], [], []
                for k, text in enumerate(texts[at:at + 500], at):
                    if not text:
                        continue
                    ends = chunk_ends(np.frombuffer(text, np.uint8))
                    begins = np.r_[0, ends[:-1]]
                    found = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(begins.tolist(), ends.tolist())], np.uint64)
                    repeated = np.ones(len(found), bool)
                    repeated[np.unique(found, return_index=True)[1]] = False
                    rows.append(np.full(len(found), k))
                    digests.append(found.view(np.int64))
                    starts.append(begins)
                    sizes.append(ends - begins)
                    again.append(repeated)
                if rows:
                    which = pa.array(np.concatenate(rows))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(which), batch.column(1).take(which), pa.array(np.concatenate(digests)),
                        pa.array(np.concatenate(starts)), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(again))],
                        ["doc_id", "text_hash", "digest", "start", "size", "again"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                         F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(cut, "doc_id long, text_hash long, digest long, start long, size long, again boolean")


def _spans(least: int) -> Column:
    """Runs of adjoining chunks of at least so many bytes, from a sorted array of ``(start, end)``."""
    def joined(chunks: Column) -> Column:
        first = F.filter(chunks, lambda c, i: ~F.get(chunks, i - 1)["end"].eqNullSafe(c["start"]))
        last = F.filter(chunks, lambda c, i: ~F.get(chunks, i + 1)["start"].eqNullSafe(c["end"]))
        return F.zip_with(first, last, lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")))

    return F.filter(let(F.col("chunks"), joined), lambda run: run["end"] - run["start"] >= least)


def repeated_passages(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``(doc_id, text_hash, spans)`` of the texts with passages found earlier, as byte ranges.

    A chunk is repeated if its digest occurs in a document with a smaller id or earlier
    in the same text; adjoining repeated chunks form a passage. Rows that share an id
    are not compared with each other, and those without id lose only what they repeat
    themselves. Null and empty texts have no chunks.
    """
    chunks = _chunks(docs)
    firsts = (chunks.where("not again").groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("digest", "first"))
    elsewhere = chunks.where("not again").join(firsts, "digest").where("doc_id > first")
    columns = ["doc_id", "text_hash", "start", "size"]
    found = (elsewhere.select(*columns).union(chunks.where("again").select(*columns))
             .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("chunks")))
    return found.select("doc_id", "text_hash", _spans(least_bytes).alias("spans")).where(F.size("spans") > 0)


def passage_report(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, spans)`` of every document."""
    narrow = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    spans = repeated_passages(docs, least_bytes)
    removed = total(F.transform("spans", lambda span: span["end"] - span["start"]))
    return (narrow.join(spans.withColumnRenamed("doc_id", "found"), F.col("doc_id").eqNullSafe(F.col("found"))
                        & (narrow.text_hash == spans.text_hash), "left")
            .select("doc_id", "n_bytes", F.coalesce(removed, F.lit(0)).alias("n_removed"),
                    F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), "spans"))


def kept_text(text: Column, spans: Column) -> Column:
    """A text without the byte ranges of its repeated passages."""
    content = text.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda span: span["end"]))
    parts = F.transform(starts, lambda start, i: F.substring(
        content, (start + 1).cast("int"), (F.coalesce(F.get(spans, i)["start"], F.octet_length(content)) - start).cast("int")))
    return F.when(F.size(spans) > 0, F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b)).cast("string")).otherwise(text)
