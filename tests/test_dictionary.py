"""New nouns for the dictionary, and posts whose term lists follow it."""

import datetime

from termsift.plans import dictionary as D
from termsift.plans import ingest as IN
from termsift.session import scratch_path

DICTIONARY = [("가게", "NNG", 1, 1, 2000), ("이", "JKS", 7, 7, 400), ("은", "JX", 7, 7, 400), ("에서", "JKB", 7, 7, 400),
              ("에서는", "JKB+JX", 7, 7, 600), ("먹었다", "VV+EP+EF", 8, 9, 900), ("", "JX", 7, 7, 1)]
LINKS = [(0, 1, 100), (1, 7, 100), (7, 0, 100), (1, 0, 100), (0, 8, 100), (9, 0, 100)]
# Made-up posts about an invented food.
TEXTS = ["마라탕이 마라탕이 http://a.example/x 가게에서", "마라탕은 @마라탕에서 먹었다", "마라탕에서는", "마라탕", None, "", "가게이 가게은 가게에서",
         "비빔밥이 비빔밥은", "마라탕2이", "긴글 " * 5000]


def _tables(spark):
    return (spark.createDataFrame(DICTIONARY, "surface string, tag string, left_id long, right_id long, cost long"),
            spark.createDataFrame(LINKS, "right_id long, left_id long, cost long"))


def test_nouns_show_by_their_particles(spark):
    known, _ = _tables(spark)
    posts = spark.createDataFrame(list(enumerate(TEXTS)), "tweetid long, text string")
    assert [tuple(r) for r in D.propose_nouns(posts, known).collect()] == [("마라탕", 4, 4)]
    assert {r["surface"] for r in D.propose_nouns(posts, known, min_particles=2).collect()} == {"마라탕", "비빔밥"}
    assert D.propose_nouns(posts.limit(0), known).count() == 0


def test_only_posts_with_changed_terms_are_written(spark):
    known, links = _tables(spark)
    day = datetime.date(2015, 4, 14)
    texts = ["은마라탕이", "가게에서", None, "은마라탕은 가게은"]
    rows = [("a", k, k, None if k == 3 else day + datetime.timedelta(days=k), text, None, 1.0, 2.0) for k, text in enumerate(texts)]
    posts = spark.createDataFrame(rows, "file_name string, line_no long, tweetid long, createdAt date, text string, "
                                        "document string, latitude double, longitude double")
    target = scratch_path(spark, "retagged")
    before = IN.upsert_posts(spark, D.with_morpheme_terms(posts, known, links, []), target).toPandas().set_index("tweetid")
    assert before["document"].to_dict() == {0: ",은마라탕,", 1: ",가게,", 2: ",,", 3: ",은마라탕,가게,은마라탕가게,"}
    # Two nouns that are cheaper than the unknown stretch.
    more = D.with_nouns(known, spark.createDataFrame([("은마",), ("라탕",)], "surface string"))
    links = links.union(spark.createDataFrame([(1, 1, 100)], links.schema))
    changed = {r["tweetid"]: (r["before"], r["after"]) for r in D.retag_posts(spark, target, more, links, []).collect()}
    assert changed == {0: (",은마라탕,", ",은마,라탕,은마라탕,"),
                       3: (",은마라탕,가게,은마라탕가게,", ",은마,라탕,가게,은마라탕,라탕가게,")}
    after = IN.current_posts(spark, target).toPandas().set_index("tweetid")
    assert after["document"].to_dict() == before["document"].to_dict() | {k: new for k, (_, new) in changed.items()}
    same = [c for c in before.columns if c != "document"]
    assert after[same].sort_index().astype(str).equals(before[same].sort_index().astype(str))
    assert D.retag_posts(spark, target, more, links, []).count() == 0
    # A later merge still finds the posts.
    assert IN.upsert_posts(spark, posts.withColumn("document", posts.text), target).count() == 4
