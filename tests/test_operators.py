"""Operators on small hand-made rows, checked against hand values or brute force."""

import collections
import datetime
import math
import random

import pytest

from termsift.functions import text as T
from termsift.functions.dates import local_date_of_epoch_ms
from termsift.operators import contingency as C
from termsift.operators import matrix as MX
from termsift.operators import ranking as R
from termsift.operators import scoring as S
from termsift.operators.classify import classify, evaluate, train_naive_bayes
from termsift.operators.compounds import learn_compounds
from termsift.plans import ingest as IN
from termsift.plans import selection as SEL
from termsift.sources import posts as P

# A six-document corpus after term extraction (made up for the test).
GOLDEN = [
    (1, "p", ["noro", "virus", "alert", "norovirus", "virusalert"]),
    (2, "p", ["virus", "virus", "lunch", "virusvirus", "viruslunch"]),
    (3, "p", ["norovirus"]),
    (4, "n", ["lunch", "menu", "lunchmenu"]),
    (5, "n", ["antivirus", "menu", "antivirusmenu"]),
    (6, "n", []),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, "doc_id long, label string, terms array<string>")


def test_golden_term_statistics(golden):
    counts = {r.term: (r.cf, r.df) for r in S.term_counts(golden).collect()}
    assert counts["virus"] == (3, 2) and counts["noro"] == (1, 1) and len(counts) == 12
    tf = {r.term: r.score for r in S.tf_scores(S.cf_counts(golden)).collect()}
    assert tf["virus"] == pytest.approx(0.791667, abs=1e-6)
    assert tf["noro"] == pytest.approx(-0.208333, abs=1e-6)
    assert sum(tf.values()) == pytest.approx(0.0, abs=1e-9)
    idf = {r.term: r.idf for r in S.idf_table(golden).collect()}
    assert idf["virus"] == pytest.approx(0.847298, abs=1e-6)
    assert idf["noro"] == pytest.approx(1.252763, abs=1e-6)
    tfidf = {r.term: r.score for r in S.tfidf_scores(golden).collect()}
    assert tfidf["virus"] == pytest.approx(1.412163, abs=1e-6)
    assert tfidf["lunch"] == pytest.approx(0.847298, abs=1e-6)


def test_golden_information_gain(golden):
    totals = C.class_totals(golden)
    assert (totals.n_docs, totals.n_pos, totals.n_neg) == (6, 3, 3)
    cands = golden.sparkSession.createDataFrame([(t,) for t in ["virus", "lunch", "menu", "norovirus", "noro"]],
                                                "term string")
    sub = {r.term: r for r in C.with_information_gain(C.term_contingency(golden, cands, totals), totals).collect()}
    assert (sub["virus"].a, sub["virus"].b) == (3, 1)
    assert sub["virus"].score == pytest.approx(0.459148, abs=1e-6)
    assert sub["lunch"].score == pytest.approx(0.0, abs=1e-9)
    assert sub["noro"].score == pytest.approx(0.459148, abs=1e-6)
    assert all(r.a + r.b + r.c + r.d == 6 for r in sub.values())
    exact = {r.term: r.score for r in C.with_information_gain(
        C.term_contingency(golden, cands, totals, match="exact"), totals).collect()}
    assert exact["noro"] == pytest.approx(0.190875, abs=1e-6)


def test_golden_selection_and_matrices(golden):
    sel = SEL.select_features(golden, k1=4, k2=3, method="tf")
    assert [r.term for r in sel.stage1.orderBy("rank").collect()] == ["virus", "lunch", "menu", "norovirus"]
    vocab = MX.vocabulary_terms(sel.stage2)
    assert vocab == ["menu", "norovirus", "virus"]
    m1 = {r.doc_id: r.features for r in MX.binary_matrix(golden, vocab).collect()}
    assert m1 == {1: [0, 1, 1], 2: [0, 0, 1], 3: [0, 1, 0], 4: [1, 0, 0], 5: [1, 0, 0], 6: [0, 0, 0]}
    mu, hi, lo = S.weight_normalizer(golden, 6)
    assert (mu, hi, lo) == pytest.approx((1.137787, 1.694596, 0.847298), abs=1e-6)
    idf = MX.idf_of_terms(golden, vocab, 6)
    m2 = {r.doc_id: r.features for r in MX.weighted_matrix(golden, vocab, idf, mu, hi, lo).collect()}
    assert m2[1] == pytest.approx([0, 0.657158, 0.657158], abs=1e-6)
    assert m2[2] == pytest.approx([0, 0, 1.657158], abs=1e-6)
    assert m2[6] == [0.0, 0.0, 0.0]


def test_information_gain_third_label(spark):
    docs = spark.createDataFrame([(1, "p", ["t"]), (2, "x", ["t"])], "doc_id long, label string, terms array<string>")
    totals = C.class_totals(docs)
    cands = spark.createDataFrame([("t",)], "term string")
    row = C.with_information_gain(C.term_contingency(docs, cands, totals), totals).first()
    assert row.score == pytest.approx(-1.0)
    with pytest.raises(ValueError):
        C.class_totals(spark.createDataFrame([(1, "x", ["t"])], "doc_id long, label string, terms array<string>")).check()


def test_candidate_found_nowhere_keeps_row(golden):
    totals = C.class_totals(golden)
    cands = golden.sparkSession.createDataFrame([("zzz",)], "term string")
    row = C.with_information_gain(C.term_contingency(golden, cands, totals), totals).first()
    assert (row.a, row.b, row.score) == (0, 0, 0.0)


def test_term_frequencies_match_counter(spark):
    rnd = random.Random(7)
    docs = [(i, [rnd.choice("abcde") * rnd.randint(1, 2) for _ in range(rnd.randint(0, 30))]) for i in range(50)]
    df = spark.createDataFrame(docs, "doc_id long, terms array<string>")
    got = {(r.doc_id, r.term): r.tf for r in S.doc_term_tf(df).collect()}
    want = {(i, t): c for i, ts in docs for t, c in collections.Counter(ts).items()}
    assert got == want


def test_rank_all_matches_sorted(spark):
    rnd = random.Random(3)
    rows = [(f"t{i:03d}", float(rnd.randint(0, 20))) for i in range(300)]
    df = spark.createDataFrame(rows, "term string, score double").repartition(5)
    got = [(r.rank, r.term) for r in R.rank_all(df, R.score_order()).orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, t) for i, (t, _) in enumerate(want)]


def _brute_force_compounds(docs, rounds, min_count):
    docs = [list(d) for d in docs]
    out = []
    for r in range(1, rounds + 1):
        counts = collections.Counter((d[i], d[i + 1]) for d in docs for i in range(len(d) - 1))
        if not counts:
            break
        (x, y), c = min(counts.items(), key=lambda kv: (-kv[1], kv[0][0] + kv[0][1], kv[0][0]))
        if c < min_count:
            break
        out.append((r, x, y, x + y, c))
        new = []
        for d in docs:
            res, i = [], 0
            while i < len(d):
                if i + 1 < len(d) and d[i] == x and d[i + 1] == y:
                    res.append(x + y)
                    i += 2
                else:
                    res.append(d[i])
                    i += 1
            new.append(res)
        docs = new
    return out


def test_learn_compounds_matches_brute_force(spark):
    rnd = random.Random(11)
    docs = [[rnd.choice(["aa", "bb", "cc", "aabb", "dd"]) for _ in range(rnd.randint(0, 12))] for _ in range(60)]
    df = spark.createDataFrame([(d,) for d in docs], "terms array<string>")
    got = [tuple(r) for r in learn_compounds(df, rounds=6, min_count=3).collect()]
    assert got == _brute_force_compounds(docs, 6, 3)


def test_local_dates(spark):
    df = spark.createDataFrame([(1426604399999,), (1426604400000,)], "ms long")
    got = [r[0] for r in df.select(local_date_of_epoch_ms("ms")).collect()]
    assert got == [datetime.date(2015, 3, 17), datetime.date(2015, 3, 18)]


def test_json_lines_edge_cases(spark):
    # Made-up crawler lines for the test.
    lines = [
        ("f", 1, '{"_id": "9001", "msg_create_at_forlong": 1426604400000, "text": "a\\u0041"}'),
        ("f", 2, '{"_id": 9002, "msg_create_at_forlong": "1426604400000", "text": "b"}'),
        ("f", 3, '{"_id": 9003, "msg_create_at_forlong": 1426604400000'),
        ("f", 4, ""),
        ("f", 5, '{"_id": "x", "msg_create_at_forlong": 1, "text": "c"}'),
        ("f", 6, '{"_id": 9006, "text": "d"}'),
        ("f", 7, '{"_id": 9007, "msg_create_at_forlong": 1, "text": null}'),
        ("f", 8, '{"_id": 9008, "msg_create_at_forlong": 1, "text": 5}'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    raw = {r.line_no: r for r in P.read_posts_json(df).collect()}
    assert (raw[1].id, raw[1].text) == ("9001", "aA")
    assert (raw[2].id, raw[2].epoch_ms) == ("9002", "1426604400000")
    assert raw[3].id is None and raw[4].id is None
    reasons = {r.line_no: r.reason for r in P.json_line_rejects(df).collect()}
    assert reasons == {3: "not_json", 4: "not_json", 5: "no_id", 6: "no_time", 7: "no_text", 8: "no_text"}
    ok = P.accepted_json_posts(df).collect()
    assert sorted(r.tweetid for r in ok) == [9001, 9002]
    assert ok[0].createdAt == datetime.date(2015, 3, 18)


def test_dump_lines_accounting(spark, odd):
    from termsift.tables import table
    lines = table(spark, odd, "dump_lines")
    read = lines.where(P.dump_files_filter()).count()
    accepted = P.accepted_dump_posts(lines).count()
    refused = P.dump_line_rejects(lines).count()
    assert accepted + refused == read


def test_upsert_is_idempotent_and_order_free(spark, tmp_path):
    cols = "file_name string, line_no long, tweetid long, createdAt date, text string, document string, " \
           "latitude double, longitude double"
    d = datetime.date(2015, 3, 1)
    a = spark.createDataFrame([("f1", 1, 1, d, "t", ",t,", None, None),
                               ("f1", 2, 2, d, "u", ",u,", 1.0, 2.0)], cols)
    b = spark.createDataFrame([("f2", 1, 1, d, "t", ",t,", 3.0, 4.0),
                               ("f2", 2, 1, d, "t", ",t,", None, None)], cols)
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    IN.upsert_posts(spark, a, one)
    IN.upsert_posts(spark, b, one)
    IN.upsert_posts(spark, b, two)
    IN.upsert_posts(spark, a, two)
    IN.upsert_posts(spark, a.unionByName(b), two)
    first = sorted(tuple(r) for r in IN.current_posts(spark, one).collect())
    second = sorted(tuple(r) for r in IN.current_posts(spark, two).collect())
    assert first == second
    assert [(r[0], r[4], r[5], r[6]) for r in first] == [(1, 3.0, 4.0, 3), (2, 1.0, 2.0, 1)]


def test_naive_bayes_scores(golden):
    model = train_naive_bayes(golden, ["menu", "virus"])
    assert model.log_prior["p"] == pytest.approx(math.log(0.5))
    assert model.log_present["p"][1] == pytest.approx(math.log(3 / 5))
    assert model.log_present["not_p"][0] == pytest.approx(math.log(3 / 5))
    scored = {r.doc_id: r for r in classify(golden, model).collect()}
    assert scored[2].predicted == "p" and scored[5].predicted == "n"
    ev = evaluate(classify(golden, model)).first()
    assert ev.n == 6 and ev.tp + ev.fp + ev.fn + ev.tn == 6


def test_upsert_moves_post_when_dates_differ(spark, tmp_path):
    cols = "file_name string, line_no long, tweetid long, createdAt date, text string, document string, " \
           "latitude double, longitude double"
    late, early = datetime.date(2015, 3, 5), datetime.date(2015, 3, 1)
    a = spark.createDataFrame([("f1", 1, 7, late, "t", ",t,", None, None),
                               ("f1", 2, 8, late, "u", ",u,", None, None)], cols)
    b = spark.createDataFrame([("f2", 1, 7, early, "t", ",t,", None, None)], cols)
    target = str(tmp_path / "posts")
    IN.upsert_posts(spark, a, target)
    IN.upsert_posts(spark, b, target)
    rows = sorted((r.tweetid, r.createdAt, r.n_seen) for r in IN.current_posts(spark, target).collect())
    assert rows == [(7, early, 2), (8, late, 1)]


def test_equal_values_normalise_to_centre(spark):
    docs = spark.createDataFrame([(1, "p", ["a", "b"]), (2, "n", ["b", "a"])],
                                 "doc_id long, label string, terms array<string>")
    assert {r.score for r in S.tf_scores(S.cf_counts(docs)).collect()} == {0.0}
    assert {r.norm for r in S.normalize_weights(docs).collect()} == {1.0}
    empty = spark.createDataFrame([], "doc_id long, label string, terms array<string>")
    assert S.tf_scores(S.cf_counts(empty)).count() == 0
