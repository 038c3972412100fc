"""Token ids in seekable binary files, in the order of document ids."""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.seekable import FrameReader, FrameWriter
from termsift.llm.tokens import encoder, tokenizer_spec
from termsift.session import reliable_checkpoint, scratch_path

END_ID = 1


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write each document's ids as one frame and return the files, ``(file, first_token, tokens, documents)``.

    Files cover consecutive ranges of ids. A file's last frame is its directory: the
    document ids as signed 64-bit integers, the least such integer for null. Null and
    empty texts hold the end id alone; rows that repeat an id follow each other. A file
    counts only if the returned table names it, so what a lost task left is never read.
    """
    spec = tokenizer_spec(tokenizer)

    def write(batches):
        name = f"{path}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tokens.zst"
        writer, ids, tokens = None, [], 0
        for batch in batches:
            writer = writer or FrameWriter(name)
            for content in encoder(spec).encode(batch.column(1), end_id):
                writer.add(content)
                tokens += len(content) // 4
            ids.append(batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy())
        if writer:
            documents = np.concatenate(ids)
            writer.add(documents.astype("<i8").tobytes())
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "part": [TaskContext.get().partitionId()], "file": [name], "tokens": [tokens], "documents": [len(documents)]})

    row = {"doc_id": F.col(id_col).cast("long"), "text": F.col(text_col).cast("string"),
           "text_hash": F.xxhash64(text_col), "row": F.monotonically_increasing_id()}
    order = ["doc_id", "text_hash", "row"]
    files = reliable_checkpoint(
        docs.select(*[column.alias(name) for name, column in row.items()])
        .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
        .mapInArrow(write, "part long, file string, tokens long, documents long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token"), "tokens", "documents")


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the files; ``start`` counts the ids before it."""

    def read(batches):
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                reader = FrameReader(name)
                documents = np.frombuffer(reader.frame(len(reader) - 1), "<i8")
                for at in range(0, len(documents), 500):
                    some = [reader.frame(k) for k in range(at, min(at + 500, len(documents)))]
                    ends = start + np.cumsum([len(ids) // 4 for ids in some])
                    known = documents[at:at + 500]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(known, mask=known == np.iinfo(np.int64).min),
                        pa.array(np.r_[start, ends[:-1]]), pa.array(some, pa.binary())], ["doc_id", "start", "ids"])
                    start = int(ends[-1])
                reader.close()

    spread = files.select("file", "first_token").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def document_places(files: DataFrame) -> DataFrame:
    """``(doc_id, file, frame, start, n_tokens)`` of every document, from directories and seek tables alone.

    Written as Parquet beside the files, it lets later sessions find single documents.
    """

    def places(batches):
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                reader = FrameReader(name)
                documents = np.frombuffer(reader.frame(len(reader) - 1), "<i8")
                reader.close()
                sizes = reader.entries[:-1, 1] // 4
                yield pa.RecordBatch.from_arrays([
                    pa.array(documents, mask=documents == np.iinfo(np.int64).min), pa.repeat(name, len(documents)),
                    pa.array(np.arange(len(documents))), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes)],
                    ["doc_id", "file", "frame", "start", "n_tokens"])

    return files.select("file", "first_token").mapInArrow(places, "doc_id long, file string, frame long, start long, n_tokens long")


def read_documents(places: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of the documents in rows of :func:`document_places`; no other frame is unpacked."""

    def read(batches):
        reader = opened = None
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part, found = batch.slice(low, 500), []
                for name, frame in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                    if name != opened:
                        if reader:
                            reader.close()
                        reader, opened = FrameReader(name), name
                    found.append(reader.frame(frame))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.binary())], ["doc_id", "start", "ids"])
        if reader:
            reader.close()

    # Ranges of places also divide a file that most of the wanted documents lie in.
    return (places.select("doc_id", "start", "file", "frame").repartitionByRange("file", "frame").sortWithinPartitions("file", "frame")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def token_file_round_trip(docs: DataFrame, path: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' ids, read the files back and give each document's place, length and checksum."""
    files = write_token_files(docs, path or scratch_path(docs.sparkSession, "tokens"), tokenizer)
    return read_token_files(files).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
