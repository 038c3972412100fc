"""Licences that texts carry, by a positional index of the notices' rarest words.

Only a notice's rarest words are indexed. Where a text has such words at the distances
they have in the notice, it may hold the notice, and the phrases that the notice can't
do without are then looked for at that place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.license_notices import NOTICES, PHRASES
from termsift.llm.words import Words, text_pieces

#: Indexed words of a notice; at least half of them, and two, must stand in place.
RARE_WORDS = 8
#: Words by which a mandatory phrase may lie outside the place of its notice.
SLACK = 3
_SPAN = 1 << 40


def _split(text: str) -> list[str]:
    words = Words(pa.array([text], pa.large_string()))
    return [words.words[code].as_py() for code in words.code]


@dataclass
class _Notice:
    label: str
    words: np.ndarray
    required: list[tuple[int, ...]]
    rare: np.ndarray


class NoticeIndex:
    """Postings ``word -> (notice, place)`` of the rarest words of each notice."""

    def __init__(self, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str, list[str]]] = NOTICES):
        texts = [phrase for phrase, _ in phrases] + [t for _, text, required in notices for t in (text, *required)]
        self.vocabulary = sorted({word for text in texts for word in _split(text)})
        number = {word: k for k, word in enumerate(self.vocabulary)}
        coded = lambda text: tuple(number[word] for word in _split(text))
        self.phrases = [(coded(phrase), label) for phrase, label in phrases]
        self.notices = [_Notice(label, np.array(coded(text)), [coded(r) for r in required], np.empty(0, np.int64))
                        for label, text, required in notices]

    def choose_rare(self, frequency: np.ndarray) -> None:
        """Index each notice by its words of highest inverse document frequency, given the documents of each word."""
        postings = []
        for k, notice in enumerate(self.notices):
            words, first = np.unique(notice.words, return_index=True)
            rarest = words[np.lexsort((first, frequency[words]))[:RARE_WORDS]]
            notice.rare = np.flatnonzero(np.isin(notice.words, rarest))
            postings += [(word, k, place) for word, place in zip(notice.words[notice.rare], notice.rare)]
        self.postings = np.array(sorted(postings), np.int64).reshape(-1, 3)


def _phrase_places(known: np.ndarray, words: Words, phrase: tuple[int, ...]) -> np.ndarray:
    """Places in the piece where a phrase's words stand consecutively in one text."""
    places = np.flatnonzero(known == phrase[0])
    for step, word in enumerate(phrase[1:], 1):
        places = places[places + step < len(known)]
        places = places[(known[places + step] == word) & (words.text[places + step] == words.text[places])]
    return places


def _aligned(index: NoticeIndex, known: np.ndarray, words: Words) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """For each notice, the texts that hold it and the share of its rare words in place."""
    at = np.flatnonzero(np.isin(known, index.postings[:, 0]))
    low, high = (np.searchsorted(index.postings[:, 0], known[at], side) for side in ("left", "right"))
    each = high - low
    rows = np.arange(each.sum()) + np.repeat(low - np.cumsum(each) + each, each)
    start = np.repeat(at, each) - index.postings[rows, 2]
    text = words.text[np.repeat(at, each)]
    for k, notice in enumerate(index.notices):
        mine = index.postings[rows, 1] == k
        # A place of the piece and a text tell apart notices that would begin before their text does.
        found, votes = np.unique(text[mine] * _SPAN + start[mine] + SLACK + len(notice.words), return_counts=True)
        found = found[enough := votes >= max(2, (len(notice.rare) + 1) // 2)]
        votes = votes[enough]
        for phrase in notice.required:
            places = _phrase_places(known, words, phrase)
            keys = words.text[places] * _SPAN + places + SLACK + len(notice.words)
            near = np.searchsorted(keys, found - SLACK) < np.searchsorted(keys, found + len(notice.words) + SLACK, "right")
            found, votes = found[near], votes[near]
        yield found // _SPAN, k, votes / len(notice.rare)


def _document_frequency(docs: DataFrame, vocabulary: list[str], text_col: str) -> np.ndarray:
    def counted(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, words in text_pieces(batch, 0):
                known = words.numbered(pa.array(vocabulary, pa.large_string()))
                held = np.unique(words.text[known >= 0] * len(vocabulary) + known[known >= 0])
                total += np.bincount(held % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    frequency = np.zeros(len(vocabulary), np.int64)
    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(counted, "word long, n long")
    for word, n in counts.groupBy("word").agg(F.sum("n")).collect():
        frequency[word] = n
    return frequency


def license_report(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                   notices: list[tuple[str, str, list[str]]] = NOTICES,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels of every text: those of the phrases it holds and those of the notices found in it.

    ``n_base``, ``first_word`` and ``last_word`` count and place the phrases, words from 0.
    ``score`` is 1 with a phrase, else the largest share of a notice's rare words that stand
    in place. Null and empty texts have no words and no labels; repeated rows are
    reported each. Word frequencies are those of all documents. Nothing is shuffled
    but one count for each word of the notices.
    """
    index = NoticeIndex(phrases, notices)
    index.choose_rare(_document_frequency(docs, index.vocabulary, text_col))

    def scanned(batches):
        vocabulary = pa.array(index.vocabulary, pa.large_string())
        for batch in batches:
            for rows, words in text_pieces(batch, 1):
                known, size = words.numbered(vocabulary), rows.num_rows
                base: list[set] = [set() for _ in range(size)]
                places, score = [], np.zeros(size)
                for phrase, label in index.phrases:
                    found = _phrase_places(known, words, phrase)
                    places.append(found)
                    for text in np.unique(words.text[found]).tolist():
                        base[text].add(label)
                places = np.sort(np.concatenate(places)) if places else np.empty(0, np.int64)
                texts = words.text[places]
                labels = [set(held) for held in base]
                score[texts] = 1
                for held, k, share in _aligned(index, known, words):
                    np.maximum.at(score, held, share)
                    for text in np.unique(held).tolist():
                        labels[text].add(index.notices[k].label)
                first, last = np.searchsorted(texts, np.arange(size)), np.searchsorted(texts, np.arange(size), "right")
                none = first == last
                inside = np.r_[words.place[places], 0]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(words.counts), pa.array(last - first),
                    pa.array(inside[np.where(none, -1, first)], mask=none), pa.array(inside[np.where(none, -1, last - 1)], mask=none),
                    pa.array([",".join(sorted(held)) for held in base]), pa.array([",".join(sorted(held)) for held in labels]),
                    pa.array(score)],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        scanned, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                 "base_labels string, labels string, score double")
