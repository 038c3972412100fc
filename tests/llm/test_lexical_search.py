"""Ranked search against scores worked out document by document."""

import math
import random
import re

import pytest

from termsift.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _expected(docs, items, k):
    lists = [(i, _terms(text)) for i, text in docs]
    lists = [(i, terms) for i, terms in lists if terms]
    length = sum(len(terms) for _, terms in lists)
    rows = []
    for item, text in items:
        scores = []
        for doc, terms in lists:
            m = 10 + 90 * len(terms) * len(lists) // length
            score = 0
            for term in set(_terms(text)):
                df = sum(term in others for _, others in lists)
                weight = math.floor(1000 * math.log((2 * len(lists) + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * terms.count(term) // (1000 * terms.count(term) + 8 * m))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, ties, a null id, repeated ids, odd characters, null and empty texts."""
    rng = random.Random(3)
    words = ["the", "Of", "über", "lo", "ka", "mi", "x1", "ru", "sen", "tas"] + [f"w{k}" for k in range(60)]
    docs = [(k, " ".join(rng.choices(words, [20] * 5 + [3] * 5 + [1] * 60, k=rng.choice([3, 9, 9, 30, 200])))) for k in range(150)]
    docs += [(200 + k, docs[7][1]) for k in range(30)] + [(None, docs[8][1]), (5, "the-the\tThe_w1"), (301, None), (302, ""), (303, " .,\n")]
    items = [(1, "the OF w1 w1 über"), (2, "w3 w4 w5"), (3, "unseen words"), (4, None), (5, ""), (2, "ka lo mi"), (None, docs[7][1])]
    return docs, items


@pytest.mark.parametrize(("k", "at_once", "part"), [(10, 1_000_000, 4_096), (3, 25, 7)])
def test_ranking_matches_scores_of_all_documents(spark, texts, monkeypatch, k, at_once, part):
    monkeypatch.setattr(lexical_search, "PART_DOCUMENTS", part)
    docs, items = texts
    frame = spark.createDataFrame([(i, text, 1, 2) for i, text in docs], "doc_id long, text string, m long, part long").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.best_documents(frame, asked, k, terms_at_once=at_once)
    assert sorted(map(tuple, found.collect()), key=repr) == _expected(docs, items, k)


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame(texts[0], "doc_id long, text string")
    items = spark.createDataFrame(texts[1], "item_id long, text string")
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0
