"""Training sequences without padding, by powers of two."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.tokens import encoder, tokenizer_spec

SEQUENCE_TOKENS = 2048
END_ID = 1


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two, longest first, that add up to ``tokens`` with none over ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer: str | None = None, longest: int = SEQUENCE_TOKENS, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)`` of all documents.

    Each document's ids, ``end_id`` last, are cut into pieces whose lengths are powers
    of two up to ``longest``. A piece is a sequence of its own: no sequence crosses
    documents or needs padding, and sequences of one ``length`` form the bucket from
    which equal batches are drawn. ``ids`` holds little-endian unsigned 32-bit ids.
    Null and empty texts give one piece with the end id; rows that repeat an id are
    packed separately. Nothing is shuffled; ``sequence_id`` follows the input's order.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    spec = tokenizer_spec(tokenizer)

    def cut(batches):
        for batch in batches:
            encoded = encoder(spec).encode(batch.column(1), end_id)
            for at in range(0, len(encoded), 1000):
                some = encoded[at:at + 1000]
                rows = [(k, start, length) for k, ids in enumerate(some)
                        for lengths in [piece_lengths(len(ids) // 4, longest)]
                        for start, length in zip(np.cumsum([0, *lengths]).tolist(), lengths)]
                which, starts, lengths = (np.array(x, np.int64) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(which + at)), pa.array(starts), pa.array(lengths),
                    pa.array([some[k][4 * a:4 * (a + n)] for k, a, n in rows], pa.binary()),
                    pa.array(np.array([len(ids) // 4 for ids in some], np.int64)[which]),
                ], ["doc_id", "start", "length", "ids", "doc_tokens"])

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    pieces = narrow.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The pieces of :func:`pack` with a checksum in place of the ids."""
    return pack(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
