"""Benchmark passages in training documents, found through edit-distance embeddings."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of an item's words that may be inserted, deleted or replaced.
MAX_EDITS = 0.2
#: Items with fewer words stand in texts of all kinds and are not searched for.
LEAST_WORDS = 3
#: Independent embeddings, sampled tables of each, and sampled places per table.
WALKS, TABLES, PLACES = 4, 10, 3
#: Text bytes of the items that a task holds at once; more items are searched in turns.
BLOCK_BYTES = 16 << 20
SEED_WORDS = 3
SLICE_BYTES = 8 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(texts: pa.Array) -> pa.ListArray:
    """Lower-case words between ASCII white space; they may begin or end with an empty one."""
    return pc.ascii_split_whitespace(pc.utf8_lower(texts))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def embed(words: np.ndarray, walk: int) -> np.ndarray:
    """Random-walk embedding of each row of word ids, three times as long as the rows.

    Each step copies the word under the row's pointer; a random bit that depends on the
    step and the word alone moves the pointer on. Rows that differ by few edits soon
    copy the same words again, so they agree in most places. Ids of -1 end a row.
    """
    rows, width = words.shape
    padded = np.concatenate([words, np.full((rows, 1), -1, words.dtype)], axis=1).astype(np.uint64)
    at, lines = np.zeros(rows, np.int64), np.arange(rows)
    out = np.empty((rows, 3 * width), np.uint64)
    for step in range(3 * width):
        out[:, step] = padded[lines, at]
        salt = np.uint64((walk * 1_000_003 + step) * 2 + 1)
        at = np.minimum(at + (_mixed(out[:, step] * _MIX + salt) >> np.uint64(63)).astype(np.int64), width)
    return out


def edits_within(item: np.ndarray, region: np.ndarray) -> int:
    """Least word edits that turn the item into some part of the region."""
    row, steps = np.zeros(len(region) + 1, np.int64), np.arange(len(region) + 1)
    for word in item:
        replaced = row[:-1] + (region != word)
        row += 1
        np.minimum(row[1:], replaced, out=row[1:])
        row -= steps
        np.minimum.accumulate(row, out=row)
        row += steps
    return int(row.min())


class ItemIndex:
    """Hash tables of embedded items that windows of documents are looked up in."""

    def __init__(self, items: tuple[tuple[int, str], ...], max_edits: float):
        split = [[w for w in words if w] for words in _words(pa.array([text for _, text in items], pa.string())).to_pylist()]
        kept = [k for k, words in enumerate(split) if len(words) >= LEAST_WORDS]
        self.ids = [items[k][0] for k in kept]
        self.vocabulary = pa.array(sorted({w for k in kept for w in split[k]}), pa.string())
        number = {w: k for k, w in enumerate(self.vocabulary.to_pylist())}
        self.items = [np.array([number[w] for w in split[k]], np.int64) for k in kept]
        self.sizes = np.array([len(item) for item in self.items], np.int64)
        self.edits = (self.sizes * max_edits).astype(np.int64)
        width = int(self.sizes.max(initial=1))
        seeds = [(self._seeds(item), np.arange(len(item) - SEED_WORDS + 1), k) for k, item in enumerate(self.items)]
        keys = np.concatenate([s[0] for s in seeds] or [np.empty(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.seed_keys = keys[order]
        self.seed_places = np.concatenate([s[1] for s in seeds] or [np.empty(0, np.int64)])[order]
        self.seed_items = np.repeat(np.arange(len(self.items)), np.maximum(self.sizes - SEED_WORDS + 1, 0))[order]
        rows = np.full((len(self.items), width), -1, np.int64)
        for k, item in enumerate(self.items):
            rows[k, :len(item)] = item
        self.places = np.random.default_rng(0).random((WALKS, TABLES, PLACES))
        self.tables: dict[tuple[int, int, int], tuple[np.ndarray, np.ndarray]] = {}
        embedded = [embed(rows, walk) for walk in range(WALKS)]
        for size in np.unique(self.sizes).tolist():
            near = np.flatnonzero(np.abs(self.sizes - size) <= np.maximum(self.edits, int(size * max_edits)))
            for walk in range(WALKS):
                for table in range(TABLES):
                    found = self._sampled(embedded[walk][near], walk, table, size)
                    order = np.argsort(found, kind="stable")
                    self.tables[size, walk, table] = found[order], near[order]

    @staticmethod
    def _seeds(words: np.ndarray) -> np.ndarray:
        """Key of each run of three words."""
        x = words.astype(np.uint64)
        return (x[:-2] << np.uint64(42)) ^ (x[1:-1] << np.uint64(21)) ^ x[2:]

    def _sampled(self, embedded: np.ndarray, walk: int, table: int, size: int) -> np.ndarray:
        """Hash of the places that a table samples from embeddings of ``size`` words."""
        key = np.zeros(len(embedded), np.uint64)
        for place in (self.places[walk, table] * 2 * size).astype(np.int64):
            key = _mixed(key * _MIX + embedded[:, place] + np.uint64(1))
        return key

    def _windows(self, words: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """``(start, size)`` of the item-sized windows that could be within the bound.

        An item with k edits keeps a run of three words, and all but three k of its
        runs, so windows with fewer known runs are passed over without a loss.
        """
        if len(words) < SEED_WORDS or not len(self.items):
            return np.empty((0, 2), np.int64)
        whole = (words[:-2] >= 0) & (words[1:-1] >= 0) & (words[2:] >= 0)
        at = np.flatnonzero(whole)
        keys = self._seeds(words)[at]
        first, last = np.searchsorted(self.seed_keys, keys), np.searchsorted(self.seed_keys, keys, side="right")
        known = last > first
        at, first, hits = at[known], first[known], (last - first)[known]
        runs = np.zeros(len(words) + 1, np.int64)
        runs[at + 1] = 1
        runs = np.cumsum(runs)
        which = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        item, start = self.seed_items[which], np.repeat(at, hits) - self.seed_places[which]
        size, slack = self.sizes[item], self.edits[item]
        low, high = np.maximum(start - slack, 0), np.minimum(start + size + slack, len(words))
        enough = runs[high] - runs[low] >= np.maximum(1, size - SEED_WORDS + 1 - SEED_WORDS * slack)
        return np.unique(np.stack([start, size], axis=1)[enough], axis=0)

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """``(text, item, first word, edits)`` for each item found in a text, at its best place."""
        split = _words(texts)
        flat = pc.index_in(split.flatten(), value_set=self.vocabulary)
        ids = pc.fill_null(flat, -2).to_numpy().astype(np.int64)
        cuts = split.offsets.to_numpy().astype(np.int64)
        cuts = cuts - cuts[0]
        windows = self._windows(ids, cuts)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for size in np.unique(windows[:, 1]).tolist():
            starts = windows[windows[:, 1] == size, 0]
            for part in np.array_split(starts, len(starts) // 20_000 + 1):
                near = part[:, None] + np.arange(size)
                rows = np.where((near >= 0) & (near < len(ids)), ids[np.clip(near, 0, len(ids) - 1)], -2)
                pairs = []
                for walk in range(WALKS):
                    embedded = embed(rows, walk)
                    for table in range(TABLES):
                        keys, items = self.tables[size, walk, table]
                        found = self._sampled(embedded, walk, table, size)
                        a, b = np.searchsorted(keys, found), np.searchsorted(keys, found, side="right")
                        hits = b - a
                        which = np.repeat(a - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
                        pairs.append(np.stack([np.repeat(part, hits), items[which]], axis=1))
                for start, item in np.unique(np.concatenate(pairs), axis=0).tolist():
                    self._verify(ids, cuts, start, item, best)
        return [(text, self.ids[item], start, edits) for (text, item), (edits, start) in sorted(best.items())]

    def _verify(self, ids: np.ndarray, cuts: np.ndarray, start: int, item: int, best: dict) -> None:
        size, slack = int(self.sizes[item]), int(self.edits[item])
        text = int(np.searchsorted(cuts, min(max(start + size // 2, 0), len(ids) - 1), side="right")) - 1
        if best.get((text, item), (slack + 1, 0))[0] == 0:
            return
        low, high = max(start - slack, int(cuts[text])), min(start + size + slack, int(cuts[text + 1]))
        edits = edits_within(self.items[item], ids[low:high])
        if edits <= slack:
            best[text, item] = min(best.get((text, item), (edits + 1, 0)), (edits, max(start - int(cuts[text]), 0)))


@lru_cache(maxsize=1)
def _index(items: tuple[tuple[int, str], ...], max_edits: float) -> ItemIndex:
    return ItemIndex(items, max_edits)


def _found(texts: pa.Array, items: tuple, max_edits: float) -> list[tuple[int, int, int, int]]:
    """Items in a column of texts, a few megabytes at a time."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    filled = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
    return [(text + a, *rest) for a, b in zip(cuts, cuts[1:]) if b > a
            for text, *rest in _index(items, max_edits).find(texts.slice(a, b - a))]


def _item_blocks(benchmark: DataFrame) -> list[tuple[tuple[int, str], ...]]:
    """The items, dealt to blocks that a task can hold; their number follows the benchmark's size."""
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
             .where("item_id is not null and text is not null").distinct())
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    dealt = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) for k in range(blocks))
    return [tuple(sorted((row.item_id, row.text) for row in block.collect())) for block in dealt]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``(doc_id, item_id, first_word, edits)`` for each benchmark item that a document holds.

    An item is held if at most ``max_edits`` of its words must be inserted, deleted or
    replaced to find it in the text; case and white space don't count. Windows of an
    item's size are embedded so that edits become few differing places, looked up by
    sampled places in several tables, and checked by their exact distance. Null and
    empty texts hold nothing, nor do items without id or with fewer than three words
    match; items with three or four must stand in the text as they are. Documents that repeat an id are searched separately.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    out = None
    for items in _item_blocks(benchmark):

        def search(batches, items=items):
            for batch in batches:
                found = _found(batch.column(1), items, max_edits)
                text, item, word, edits = (pa.array(x, pa.int64()) for x in (zip(*found) if found else [[]] * 4))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(text), item, word, edits],
                                                 ["doc_id", "item_id", "first_word", "edits"])

        some = narrow.mapInArrow(search, "doc_id long, item_id long, first_word long, edits long")
        out = some if out is None else out.union(some)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``docs``, all columns, without the documents that hold a benchmark item."""
    at = docs.columns.index("text")
    for items in _item_blocks(benchmark):

        def keep(batches, items=items):
            for batch in batches:
                held = np.ones(batch.num_rows, bool)
                held[[text for text, *_ in _found(batch.column(at), items, max_edits)]] = False
                yield batch.filter(pa.array(held))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
