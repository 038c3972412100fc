"""Merging and streaming posts, those without a usable date among them."""

import datetime
import json

from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.operators.text import merge_compounds, remove_stopwords
from termsift.plans import ingest as IN
from termsift.plans.terms import TextRules
from termsift.session import scratch_path
from termsift.streaming import jobs as SJ

SCHEMA = "file_name string, line_no long, tweetid long, createdAt date, text string, document string, latitude double, longitude double"
DAY = datetime.date(2015, 4, 14)


def test_undated_posts_stay_in_merges(spark):
    target = scratch_path(spark, "merged")
    first = [("a", 1, 1, None, "x", ",x,", None, None), ("a", 2, 2, DAY, "y", ",y,", 1.0, 2.0)]
    second = [("b", 1, 1, None, "x", ",x,", None, None), ("b", 2, 3, DAY, "z", ",z,", None, None),
              ("b", 3, 4, None, "w", ",w,", None, None)]
    IN.upsert_posts(spark, spark.createDataFrame(first, SCHEMA), target)
    found = IN.upsert_posts(spark, spark.createDataFrame(second, SCHEMA), target)
    assert {(r["tweetid"], r["createdAt"], r["n_seen"]) for r in found.collect()} == {
        (1, None, 2), (2, DAY, 1), (3, DAY, 1), (4, None, 1)}
    again = IN.upsert_posts(spark, spark.createDataFrame(first + second, SCHEMA), target)
    assert again.count() == 4


def test_undated_posts_are_streamed_once(spark):
    """Made-up crawler lines; a time beyond the calendar leaves a post without a date."""
    landing, out, bad, ckpt = (scratch_path(spark, name) for name in ("landing", "posts", "rejects", "checkpoint"))
    for turn in range(2):
        lines = [(f"tw_{turn}", k, json.dumps({"_id": str(k), "msg_create_at_forlong": ms, "text": "noro"}))
                 for k, ms in ((1, 9 * 10 ** 18), (2, 1_428_940_800_000), (3 + turn, 9 * 10 ** 18))]
        spark.createDataFrame(lines, SJ.LINES_SCHEMA).write.parquet(f"{landing}/{turn}")
        SJ.ingest_json_stream(spark, f"{landing}/*", TextRules([]), out, bad, ckpt)
    found = sorted((r["tweetid"], r["createdAt"] is None) for r in SJ.read_stream_posts(spark, out).collect())
    assert found == [(1, True), (2, False), (3, True), (4, True)]


def test_a_small_merge_reads_few_buckets_of_ids(spark):
    target = scratch_path(spark, "merged")
    days = [DAY + datetime.timedelta(days=k % 5) for k in range(3000)]
    rows = [("a", k, k, day, "x", ",x,", None, None) for k, day in enumerate(days)]
    IN.upsert_posts(spark, spark.createDataFrame(rows, SCHEMA), target)
    ids = spark.createDataFrame([(7,), (99999,)], "tweetid long")
    found = IN.stored_days(spark, target, ids)
    assert [r["createdAt"] for r in found.collect()] == [days[7]]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bucket" in plan.split("PartitionFilters", 1)[1][:60]
    # The post moves to an earlier day, and later merges find it there.
    early = DAY - datetime.timedelta(days=9)
    merged = IN.upsert_posts(spark, spark.createDataFrame([("b", 1, 7, early, "x", ",x,", 1.0, 2.0)], SCHEMA), target)
    assert merged.count() == 3000
    assert [r["createdAt"] for r in IN.stored_days(spark, target, ids).collect()] == [early]


def test_term_lists_are_merged_into_the_stored_table(spark):
    target, schema = scratch_path(spark, "terms"), "tweetid long, keyword string"
    start = spark.createDataFrame([(1, ",old,"), (1, ",older,"), (2, ",b,"), (2, ",b,"), (3, None)], schema)
    fresh = spark.createDataFrame([(1, ",new,"), (1, ",new,"), (4, ",,")], schema)
    expected = [(1, ",new,"), (2, ",b,"), (2, ",b,"), (3, None), (4, ",,")]
    for _ in range(2):
        assert sorted(map(tuple, IN.upsert_terms(spark, fresh, target, start).collect())) == expected
    later = IN.upsert_terms(spark, spark.createDataFrame([(3, ",c,")], schema), target, start)
    assert sorted(map(tuple, later.collect())) == [*expected[:3], (3, ",c,"), expected[4]]


def test_long_word_lists(spark, monkeypatch):
    docs = spark.createDataFrame([(1, ["b", "a", "b", "c"]), (2, []), (3, None), (4, ["x", "y", "z"])], "doc_id int, terms array<string>")
    words = ["b", "ab", "xy", "yz", "bc"]
    steps = (lambda df: remove_stopwords(df, words), lambda df: merge_compounds(df, words))
    short = [sorted(map(tuple, step(docs).select("doc_id", F.concat_ws(",", "terms")).collect())) for step in steps]
    monkeypatch.setattr(T, "MAX_INLINE_WORDS", 2)
    assert short == [sorted(map(tuple, step(docs).select("doc_id", F.concat_ws(",", "terms")).collect())) for step in steps]
