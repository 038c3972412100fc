"""Segmentation of Korean words against a search over all paths."""

import random

from termsift.operators import morphology as M
from termsift.operators.morphology import Segmenter, morphemes

DICTIONARY = [
    ("급식", "NNG", 1, 1, 2000), ("학교", "NNG", 1, 1, 2100), ("고양이", "NNG", 1, 1, 2500), ("고양", "NNP", 4, 4, 2600),
    ("에서", "JKB", 7, 7, 400), ("에", "JKB", 7, 7, 300), ("이", "JKS", 7, 7, 450), ("이", "MM", 10, 10, 4900),
    ("서", "VV", 8, 8, 3000), ("어요", "EF", 9, 9, 900), ("ㅋㅋ", "IC", 11, 11, 700), ("sns", "SL", 2, 2, 1500),
]
LINKS = [(a, b, cost) for a, b, cost in [
    (0, 1, 600), (0, 4, 0), (0, 8, 0), (0, 10, 200), (1, 0, -60), (4, 0, 500), (7, 0, 430), (9, 0, 480), (1, 7, 280), (4, 7, 400),
    (1, 1, 2900), (8, 9, 130), (2, 7, 180), (0, 7, 6400), (7, 7, 6300), (11, 0, 500), (1, 11, 2700), (7, 11, 2500)]]


def _all_paths(word, at=0, before=0, cost=0, found=()):
    """Every way to divide a word into dictionary morphemes and unknown stretches."""
    links = {(a, b): c for a, b, c in LINKS}
    link = lambda left: links.get((before, left), M.NO_CONNECTION_COST)
    if at == len(word):
        yield cost + link(0), found
        return
    for end in range(at + 1, len(word) + 1):
        part = word[at:end]
        for surface, tag, left, right, price in DICTIONARY:
            if surface == part:
                yield from _all_paths(word, end, right, cost + link(left) + price, (*found, (part, tag)))
        price = M.UNKNOWN_COST + M.UNKNOWN_CHARACTER_COST * len(part)
        yield from _all_paths(word, end, 1, cost + link(1) + price, (*found, (part, "NNG")))


def test_cheapest_path_of_all():
    segmenter, rng = Segmenter(DICTIONARY, LINKS), random.Random(2)
    parts = [entry[0] for entry in DICTIONARY if entry[0] != "sns"] + ["뷁", "펴혀장"]
    words = ["고양이", "급식에서", "펴혀장에서"] + ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(150)]
    for word in words:
        cost, found = segmenter.path(word)
        paths = list(_all_paths(word))
        assert cost == min(paths)[0]
        assert (cost, tuple(found)) in paths


def test_texts_become_morphemes(spark):
    docs = spark.createDataFrame([(1, "고양이 급식에서 펴혀장에서ㅋㅋ sns에 12 우리"), (2, None), (3, ""), (4, "뷁" * 3000)], "doc_id int, clean string")
    dictionary = spark.createDataFrame(DICTIONARY, "surface string, tag string, left_id long, right_id long, cost long")
    links = spark.createDataFrame(LINKS, "right_id long, left_id long, cost long")
    lexicon = spark.createDataFrame([("우리", "NP")], "surface string, tag string")
    found = {r["doc_id"]: [tuple(m) for m in r["morphemes"]] for r in morphemes(docs, dictionary, links, lexicon).collect()}
    assert found[1] == [("고양이", "NNG"), ("급식", "NNG"), ("에서", "JKB"), ("펴혀장", "NNG"), ("에서", "JKB"), ("ㅋㅋ", "IC"),
                        ("sns", "SL"), ("에", "JKB"), ("12", "SN"), ("우리", "NP")]
    assert found[2] == found[3] == []
    assert found[4] == [("뷁" * 3000, "NNG")]
