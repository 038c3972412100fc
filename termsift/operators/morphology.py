"""Splitting Korean word forms into the morphemes of a dictionary.

Korean attaches particles and endings to the word they follow ('급식에서' =
'급식' + '에서').  The morphemes that may stand at each place of a word form a
lattice; the cheapest path through it, by the morphemes' costs and the costs of
neighbours, is the word's segmentation.  A stretch that the dictionary
lacks, such as a new name, can be a morpheme as well, at a price that grows with its length,
so its particles are still split off.

Documents are not shuffled: the dictionary is broadcast and each different word
is segmented once in a worker.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.operators.text import MAX_BROADCAST_LEXICON
from termsift.session import collect_bounded

EDGE = 0
#: Price of a stretch that the dictionary lacks, and of each of its characters.
UNKNOWN_COST = 5_000
UNKNOWN_CHARACTER_COST = 1_500
#: Price of neighbours without a connection cost.
NO_CONNECTION_COST = 10_000
#: Different words whose segmentation a worker remembers.
KNOWN_WORDS = 500_000

_HANGUL = "ᄀ-ᇿㄱ-ㆎꥠ-꥿가-퟿"
_RUNS = re.compile(f"([{_HANGUL}]+)|[^{_HANGUL}]+")


class Segmenter:
    """Cheapest segmentation of words, from dictionary and connection rows."""

    def __init__(self, morphemes: list[tuple], connections: list[tuple]):
        self.entries = defaultdict(list)
        ids: dict[str, tuple[int, int]] = {}
        for surface, tag, left, right, cost in sorted(morphemes):
            self.entries[surface].append((tag, left, right, cost))
            ids.setdefault(tag, (left, right))
        self.lengths = sorted({len(surface) for surface in self.entries} - {0})
        self.costs = {(right, left): cost for right, left, cost in connections}
        self.noun, self.foreign = ids.get("NNG", (EDGE, EDGE)), ids.get("SL", (EDGE, EDGE))
        self.segment = lru_cache(maxsize=KNOWN_WORDS)(self._segment)

    def _reach(self, ends: dict, left: int) -> tuple[int, int]:
        """Least cost at which a morpheme with context ``left`` can follow, and what it then follows."""
        return min((cost + self.costs.get((right, left), NO_CONNECTION_COST), right) for right, (cost, *_) in ends.items())

    def path(self, word: str, before: int = EDGE) -> tuple[int, list[tuple[str, str]]]:
        """Cost and morphemes of the cheapest path through a Hangul word that follows context ``before``.

        ``ends[i]`` holds, for each context that a path to place ``i`` can end in, its cost, the start
        and tag of its last morpheme and the context before that. An unknown stretch is carried along and may end anywhere.
        """
        ends: list[dict] = [{} for _ in range(len(word) + 1)]
        ends[0][before] = (0, 0, "", before)
        unknown = None

        def offer(at: int, right: int, *entry) -> None:
            if right not in ends[at] or entry < ends[at][right]:
                ends[at][right] = entry

        for at in range(len(word)):
            if ends[at]:
                for length in self.lengths:
                    for tag, left, right, price in self.entries.get(word[at:at + length], ()) if at + length <= len(word) else ():
                        cost, former = self._reach(ends[at], left)
                        offer(at + length, right, cost + price, at, tag, former)
                cost, former = self._reach(ends[at], self.noun[0])
                begun = (cost + UNKNOWN_COST, at, former)
                unknown = min(unknown, begun) if unknown else begun
            unknown = (unknown[0] + UNKNOWN_CHARACTER_COST, *unknown[1:])
            offer(at + 1, self.noun[1], unknown[0], unknown[1], "NNG", unknown[2])
        total, right = self._reach(ends[-1], EDGE)
        found, at = [], len(word)
        while at:
            _, start, tag, right_before = ends[at][right]
            found.append((word[start:at], tag))
            at, right = start, right_before
        return total, found[::-1]

    def _segment(self, word: str) -> list[dict]:
        found, before = [], EDGE
        for run in _RUNS.finditer(word):
            if run[1]:
                found += self.path(run[1], before)[1]
            else:
                found.append((run[0], "SN" if run[0].isdecimal() else "SL"))
                before = self.foreign[1]
        return [{"surface": surface, "tag": tag} for surface, tag in found]


def morphemes(docs: DataFrame, dictionary: DataFrame, connections: DataFrame, lexicon: DataFrame | None = None,
              text_col: str = "clean", out: str = "morphemes") -> DataFrame:
    """Add ``out`` = array<struct<surface, tag>>: the morphemes of each word, in text order.

    A word that ``lexicon`` (surface, tag) lists stays whole with its tag there, and so do digits and
    words in other scripts.  Null and empty texts have no morphemes.
    """
    spark = docs.sparkSession
    rows = lambda df, columns, what: [tuple(r) for r in collect_bounded(df.select(*columns), MAX_BROADCAST_LEXICON, what)]
    shared = spark.sparkContext.broadcast((
        rows(dictionary, ("surface", "tag", "left_id", "right_id", "cost"), "morpheme dictionary"),
        rows(connections, ("right_id", "left_id", "cost"), "connection cost table"),
        dict(rows(lexicon, ("surface", "tag"), "tagger lexicon")) if lexicon is not None else {}))
    kept: dict = {}

    @F.arrow_udf("array<struct<surface:string,tag:string>>")
    def split(words: pa.Array) -> pa.Array:
        if not kept:
            kept["segmenter"], kept["whole"] = Segmenter(*shared.value[:2]), shared.value[2]
        segment, whole = kept["segmenter"].segment, kept["whole"]
        coded = words.flatten().dictionary_encode()
        each = pa.array([[{"surface": word, "tag": whole[word]}] if word in whole else segment(word)
                         for word in coded.dictionary.to_pylist()],
                        pa.list_(pa.struct([("surface", pa.string()), ("tag", pa.string())])))
        found = each.take(coded.indices)
        places = pa.array(words.offsets.to_numpy() - words.offsets[0].as_py())
        return pa.ListArray.from_arrays(found.offsets.take(places), found.flatten())

    return docs.withColumn("_words", T.token_surfaces(text_col)).withColumn(out, split("_words")).drop("_words")
