"""Hourly alarms from a stream, whatever the order in which posts arrive."""

import json
import random
from collections import Counter

from termsift.operators.classify import NaiveBayesModel
from termsift.plans.terms import TextRules
from termsift.session import scratch_path
from termsift.streaming import jobs as SJ

START = 1_428_940_800_000 // SJ.HOUR_MS * SJ.HOUR_MS


def test_alarms_do_not_depend_on_arrival(spark):
    """Made-up posts of ten days: a few relevant ones in most hours, many in two; copies come later."""
    rng = random.Random(6)
    model = NaiveBayesModel(["noro"], {"p": -1.0, "not_p": -1.0}, {"p": [-0.1], "not_p": [-3.0]}, {"p": [-3.0], "not_p": [-0.1]})
    posts = []
    for hour in range(0, 240, 2):
        for _ in range({100: 9, 200: 9}.get(hour, 1)):
            posts.append((len(posts) + 1, START + hour * SJ.HOUR_MS + rng.randrange(SJ.HOUR_MS), rng.choice(["noro"] * 5 + ["weather"]) if hour not in (100, 200) else "noro"))
    relevant, every = Counter(), Counter()
    for _, ms, text in posts:
        every[ms // SJ.HOUR_MS * SJ.HOUR_MS] += 1
        relevant[ms // SJ.HOUR_MS * SJ.HOUR_MS] += text == "noro"
    expected = []
    for hour in sorted(every):
        week = sum(n for other, n in relevant.items() if 0 < hour - other <= 168 * SJ.HOUR_MS)
        alarm = hour - min(every) >= 168 * SJ.HOUR_MS and relevant[hour] >= 5 and relevant[hour] >= 3 * week / 168
        expected.append((hour, every[hour], relevant[hour], week, alarm))
    assert [row[0] for row in expected if row[-1]] == [START + 200 * SJ.HOUR_MS]
    for turn in range(2):
        landing, out, ckpt = (scratch_path(spark, name) for name in ("landing", "hours", "checkpoint"))
        arriving = rng.sample(posts, len(posts))
        for part in range(3):
            some = arriving[part::3] + arriving[:5]
            lines = [(f"tw_{part}", k, json.dumps({"_id": str(i), "msg_create_at_forlong": ms, "text": text}))
                     for k, (i, ms, text) in enumerate(some)]
            spark.createDataFrame(lines, SJ.LINES_SCHEMA).write.parquet(f"{landing}/{part}")
            SJ.hourly_posts_stream(spark, f"{landing}/*", TextRules([]), model, out, ckpt)
            assert SJ.outbreak_alarms(spark, out).count() <= len(expected)
        assert sorted(map(tuple, SJ.outbreak_alarms(spark, out).collect())) == expected
