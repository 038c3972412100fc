"""Token ids of whole texts, by the tokenizers library."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: New words after which a worker forgets those that it hasn't met since as many before, and text bytes that it encodes at a time.
KNOWN_WORDS = 500_000
SLICE_BYTES = 8 << 20


def tokenizer_spec(path: str | None = None) -> str:
    """Content of a tokenizer file; the word-level vocabulary in ``TOKENIZER_DIR`` by default.

    It travels to the executors with the task, so they need no copy of the file.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()


class Encoder:
    """Encodes string columns to little-endian unsigned 32-bit ids.

    Where a tokenizer drops white space and treats what lies between as separate
    words, each different word of a batch is encoded once and remembered; other
    tokenizers get the texts whole.  If the tokenizer also ignores case, or parts a comma or full
    stop from the letters before it, so does the store of known words, which then has fewer to learn.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        same = lambda text, *parts: self._ids(text) == [i for part in parts for i in self._ids(part)]
        self.by_word = same(" a", "a") and same("b\na  b", "b", "a", "b")
        self.folds_case = same("The CAT isn'T OK", "the cat isn't ok")
        self.parts_marks = all(same(f"{word}{mark}", word, mark) for word in ("a", "Theory", "isn't", "x1y", "éa", "U.S") for mark in ",.")
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self._encoded([text])[0].ids

    def _encoded(self, texts: list[str]):
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _lookup(self, words: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {"": b""}, self.known
        known, older = self.known, self.older
        missing = [word for word in words if word not in known]
        if older:
            known.update((word, older[word]) for word in missing if word in older)
            missing = [word for word in missing if word not in known]
        for at in range(0, len(missing), 20_000):
            part = missing[at:at + 20_000]
            known.update(zip(part, (np.array(e.ids, "<u4").tobytes() for e in self._encoded(part))))
        return [known[word] for word in words]

    def _by_word(self, texts: pa.Array, end_id: int) -> list[bytes]:
        texts = pc.replace_substring(texts, "\n", " ")
        if self.folds_case:
            texts = pc.ascii_lower(texts)
        if self.parts_marks:
            texts = pc.replace_substring_regex(texts, r"([A-Za-z])([,.]) ", r"\1 \2 ")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        ids = self._lookup(coded.dictionary.to_pylist())
        ids.append(np.array([end_id], "<u4").tobytes())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        pool = np.frombuffer(b"".join(ids), "<u4")
        cuts = words.offsets.to_numpy().astype(np.int64)
        codes = np.insert(coded.indices.to_numpy().astype(np.int64), cuts[1:] - cuts[0], len(ids) - 1)
        per_word = sizes[codes]
        ends = np.cumsum(per_word)
        flat = pool[np.arange(ends[-1]) + np.repeat(starts[codes] - ends + per_word, per_word)]
        last = ends[cuts[1:] - cuts[0] + np.arange(len(texts))]
        return [part.tobytes() for part in np.split(flat, last[:-1])]

    def encode(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """Ids of each text, with ``end_id`` after the last; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        end = np.array([end_id], "<u4").tobytes()
        if not self.by_word:
            return [np.array(e.ids, "<u4").tobytes() + end for e in self._encoded(texts.to_pylist())]
        filled = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
        return [ids for a, b in zip(cuts, cuts[1:]) if b > a for ids in self._by_word(texts.slice(a, b - a), end_id)]


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """The worker's encoder for a tokenizer file's content, kept between tasks."""
    return Encoder(spec)
