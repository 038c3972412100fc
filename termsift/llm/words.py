"""Words of whole texts as small integers, for the tasks that look words up.

A word is a run of ASCII letters and digits and of all characters beyond ASCII;
A-Z is lower-cased and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes split into words at a time; a longer text is one piece of its own.
PIECE_BYTES = 8 << 20

_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Words:
    """Words of consecutive texts: distinct ``words``, one ``code`` and ``text`` number for each place.

    ``place`` counts a text's words from 0 and ``counts`` holds the words of each text.
    """

    def __init__(self, texts: pa.Array):
        _, offsets, data = texts.buffers()
        folded = pa.py_buffer((data.to_pybytes() if data else b"").translate(_BYTES))
        split = pc.split_pattern(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, folded],
                                                       offset=texts.offset), " ")
        coded = split.flatten().dictionary_encode()
        self.words = coded.dictionary
        codes = coded.indices.to_numpy().astype(np.int64)
        text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy().astype(np.int64)))
        blank = pc.index(self.words, "").as_py()
        if blank >= 0:
            kept = codes != blank
            codes, text = codes[kept], text[kept]
        self.code, self.text = codes, text
        self.counts = np.bincount(text, minlength=len(texts))
        self.place = np.arange(len(text)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)

    def numbered(self, vocabulary: pa.Array) -> np.ndarray:
        """Number in ``vocabulary`` of the word at each place, -1 for others."""
        known = pc.fill_null(pc.index_in(self.words, value_set=vocabulary), -1).to_numpy().astype(np.int64)
        return known[self.code] if len(known) else self.code


def text_pieces(batch: pa.RecordBatch, text: int, size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Slices of a batch with about ``size`` text bytes each, and their words; null counts as empty."""
    texts = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
    filled = np.cumsum(pc.binary_length(texts).to_numpy()) // size
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a), Words(texts.slice(a, b - a))
