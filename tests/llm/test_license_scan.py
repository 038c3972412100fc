"""Licence labels against a search of each text word by word."""

import random
import re
from collections import Counter

import pytest

from termsift.llm import words
from termsift.llm.license_notices import NOTICES, PHRASES
from termsift.llm.license_scan import RARE_WORDS, SLACK, license_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _places(held, phrase):
    return [k for k in range(len(held) - len(phrase) + 1) if held[k:k + len(phrase)] == phrase]


def _expected(rows):
    held = [_words(text) for _, text in rows]
    frequency = Counter(word for some in held for word in set(some))
    found = []
    for (doc, _), some in zip(rows, held):
        places = sorted(k for phrase, _ in PHRASES for k in _places(some, phrase.split()))
        base = {label for phrase, label in PHRASES if _places(some, phrase.split())}
        labels, score = set(base), float(bool(base))
        for label, text, required in NOTICES:
            notice = _words(text)
            rarest = sorted(set(notice), key=lambda w: (frequency[w], notice.index(w)))[:RARE_WORDS]
            rare = [k for k, word in enumerate(notice) if word in rarest]
            for start in range(-len(notice), len(some)):
                votes = sum(0 <= start + k < len(some) and some[start + k] == notice[k] for k in rare)
                near = range(start - SLACK, start + len(notice) + SLACK + 1)
                if votes >= max(2, (len(rare) + 1) // 2) and all(
                        any(k in near for k in _places(some, phrase.split())) for phrase in required):
                    labels.add(label)
                    score = max(score, votes / len(rare))
        found.append((doc, len(some), len(places), places[0] if places else None, places[-1] if places else None,
                      ",".join(sorted(base)), ",".join(sorted(labels)), round(score, 9)))
    return Counter(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts around whole, edited and cut notices; ties, odd characters, null and empty texts, repeated rows."""
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["the", "of", "lo", "under", "is", "license", "public", "ka"]) for _ in range(n))
    texts = []
    for _, notice, _ in NOTICES:
        cut = notice.split()
        texts += [notice, prose(9) + "\n" + notice.upper() + " " + prose(9), " ".join(cut[:3] + ["really"] + cut[3:]),
                  " ".join(cut[2:]), prose(3) + " " + " ".join(rng.sample(cut, len(cut)))]
    texts += ["CC-BY", "all rights\nreserved, All Rights Reserved", "all rights", "cc", "by nc", None, "", " \n", "général public license",
              prose(4000) + " general public license " + prose(20)]
    found = list(enumerate(texts))
    return [*found, found[1], (None, "cc by"), (3, "same id")]


@pytest.mark.parametrize("piece", [60, 8 << 20])
def test_labels_match_a_search_word_by_word(spark, rows, monkeypatch, piece):
    monkeypatch.setattr(words.text_pieces, "__defaults__", (piece,))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_words long, labels string")
    found = Counter((*row[:-1], round(row[-1], 9)) for row in license_report(docs.repartition(3)).collect())
    assert found == _expected(rows)


def test_every_notice_is_found_in_its_own_text(spark):
    docs = spark.createDataFrame([(k, text) for k, (_, text, _) in enumerate(NOTICES)], "doc_id long, text string")
    for doc, labels in license_report(docs).select("doc_id", "labels").collect():
        assert NOTICES[doc][0] in labels.split(",")


def test_empty_table(spark):
    assert license_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
