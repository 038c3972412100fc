"""Odd lines, large lists, saved files and merges into tables that exist."""

import json

from termsift import jobs
from termsift.functions.dates import local_date_of_epoch_ms
from termsift.operators import ranking
from termsift.operators.text import tokenize_corpus
from termsift.sources import posts as P
from termsift.sources import sinks


def test_json_lines_hold_one_object_and_plain_numbers(spark):
    post = {"_id": "7", "msg_create_at_forlong": 1426604400000, "text": "made up"}
    line = json.dumps(post)
    lines = [line, line + "  ", line + " junk", line + line, line + "," + line, line + "] junk", "[" + line + "]",
             line.replace("1426604400000", "1.4266044E12"), line.replace("1426604400000", "9223372036854775807"),
             json.dumps(post | {"text": "a}] b"})]
    frame = spark.createDataFrame([("f", k, text) for k, text in enumerate(lines)], "file_name string, line_no long, line string")
    accepted = {row.line_no: row.createdAt for row in P.accepted_json_posts(frame).collect()}
    assert sorted(accepted) == [0, 1, 7, 8, 9]
    assert accepted[7] == accepted[0] and accepted[8] is None
    assert {row.line_no: row.reason for row in P.json_line_rejects(frame).collect()} == dict.fromkeys([2, 3, 4, 5, 6], "not_json")
    assert {row.epoch_ms for row in P.read_posts_json(frame).where("line_no in (0, 7)").collect()} == {"1426604400000"}


def test_dates_outside_the_calendar_are_null(spark):
    frame = spark.createDataFrame([(9223372036854775807,), (-9223372036854775808,), (0,)], "ms long")
    assert [row[0] is None for row in frame.select(local_date_of_epoch_ms("ms")).collect()] == [True, True, False]


def test_matrix_reads_back_from_several_files(spark, tmp_path):
    rows = [([float(k), 0.5], "p") for k in range(40)]
    matrix = spark.createDataFrame(rows, "features array<double>, label string").repartition(4)
    sinks.write_matrix_csv(matrix, ["a term", 'quo"te'], str(tmp_path / "m"))
    assert spark.read.csv(str(tmp_path / "m"), header=True).count() == 40
    heads = {path.read_text().splitlines()[0] for path in (tmp_path / "m").glob("part-*")}
    assert heads == {'a term,quo"te,class'}


def test_saved_scores_keep_their_value(spark, tmp_path):
    sinks.write_vocabulary(spark.createDataFrame([(1, "x", 1.25e-9)], "rank int, term string, score double"), str(tmp_path / "v"))
    assert float(spark.read.text(str(tmp_path / "v")).first()[0].split(",")[1]) == 1.25e-9


def test_a_rewritten_lexicon_gives_the_new_tags(spark, tmp_path):
    path, docs = str(tmp_path / "lexicon"), spark.createDataFrame([(1, "abc")], "doc_id long, clean string")
    for tag in ("MAG", "NNP"):
        spark.createDataFrame([("abc", tag)], "surface string, tag string").write.mode("overwrite").parquet(path)
        assert tokenize_corpus(docs, spark.read.parquet(path)).first().tokens[0].tag == tag


def test_long_rankings_equal_short_ones(spark, monkeypatch):
    scored = spark.createDataFrame([(f"t{k}", float(k % 7)) for k in range(50)], "term string, score double")
    short = {tuple(r) for r in ranking.top_k(scored, 20, ranking.score_order()).select("rank", "term").collect()}
    monkeypatch.setattr(ranking, "MAX_TOP_K", 5)
    assert {tuple(r) for r in ranking.top_k(scored, 20, ranking.score_order()).select("rank", "term").collect()} == short


def test_merging_again_changes_nothing(spark, sf0001, tmp_path):
    target = str(tmp_path / "posts")
    first = {tuple(row) for row in jobs.upsert_posts(spark, sf0001, target).collect()}
    assert first and {tuple(row) for row in jobs.upsert_posts(spark, sf0001, target).collect()} == first


def test_loading_into_stored_posts_accounts_for_every_post(spark, sf0001):
    def ids(posts):
        return {row.tweetid: row.createdAt for row in posts.select("tweetid", "createdAt").distinct().collect()}

    dumps = ids(P.accepted_dump_posts(spark.read.parquet(f"{sf0001}/dump_lines.parquet")))
    tweets = ids(P.accepted_json_posts(spark.read.parquet(f"{sf0001}/tweet_json_lines.parquet")))
    both = tweets | dumps
    expected = {(day, sum(dumps.get(i, 0) == day for i in both), sum(i not in dumps and both[i] == day for i in both),
                 sum(i in tweets and dumps[i] == day for i in dumps), sum(both[i] == day for i in both)) for day in set(both.values())}
    assert {tuple(row) for row in jobs.load_into_existing_posts(spark, sf0001).collect()} == expected
