"""Hot cells joined into incidents, against a search that visits one cell after another."""

import datetime
import random
from collections import Counter

from termsift.operators.classify import NaiveBayesModel
from termsift.plans import monitor as M

SCHEMA = "tweetid long, createdAt date, document string, latitude double, longitude double"
#: A post is relevant if it holds one of the two terms.
MODEL = NaiveBayesModel(["fever", "rash"], {"p": -1.0, "not_p": -0.5}, {"p": [-0.1, -0.1], "not_p": [-3.0, -3.0]},
                        {"p": [-1.0, -1.0], "not_p": [-1.0, -1.0]})
DAY = datetime.date(2015, 4, 28)


def _brute(hot, posts):
    """Incidents from sets of hot (day, y, x) and (day, y, x, terms) of every post."""
    left, found = set(hot), set()
    while left:
        group, open_cells = set(), [left.pop()]
        while open_cells:
            cell = open_cells.pop()
            group.add(cell)
            near = {c for c in left if abs((c[0] - cell[0]).days) <= 1 and abs(c[1] - cell[1]) <= 1 and abs(c[2] - cell[2]) <= 1}
            left -= near
            open_cells += near
        inside = [terms for day, y, x, terms in posts if (day, y, x) in group]
        terms = Counter(t for held in inside for t in set(held))
        top = min(terms, key=lambda t: (-terms[t], t)) if terms else None
        found.add((*min(group), max(c[0] for c in group), len(group), len(inside), sum(map(bool, inside)), top))
    return found


def test_incidents_are_whole(spark):
    rng = random.Random(4)
    rows, posts = [], []
    for k in range(3000):
        day, y, x = DAY + datetime.timedelta(days=rng.randrange(12)), rng.randrange(-12, 12), rng.randrange(-12, 12)
        sick = rng.random() < (0.9 if (y * x + day.day) % 17 == 0 else 0.05)
        terms = rng.sample(MODEL.vocab, rng.randint(1, 2)) if sick else []
        rows.append((k, day, "," + ",".join([*terms, "lunch"]) + ",", y / 4 + 0.1, x / 4 + 0.1))
        posts.append((day, y, x, terms))
    # A post without a date, one without a place, one beyond the map, and one without terms.
    rows += [(9001, None, ",fever,", 0.1, 0.1), (9002, DAY, ",fever,", None, None), (9003, DAY, ",fever,", 99.0, 0.1), (9004, DAY, None, 20.1, 0.1)]
    posts.append((DAY, 80, 0, []))
    table = spark.createDataFrame(rows, SCHEMA)
    hot = {(r["day"], r["cell_y"], r["cell_x"]) for r in M.outbreak_hotspots(table, MODEL).collect() if r["day"] and r["score"] >= 2}
    want = _brute(hot, posts)
    assert any(n_hot > 3 for *_, n_hot, _, _, _ in want) and len(want) > 5
    assert {tuple(r) for r in M.outbreak_incidents(table, MODEL).collect()} == want
    assert M.outbreak_incidents(table.limit(0), MODEL).count() == 0
