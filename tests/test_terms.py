from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.operators import text as ops
from termsift.plans import sql_statement
from termsift.plans.terms import TextRules, extract_terms, extract_unigrams
from termsift.tables import table

from conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_extract_terms_matches_sql(spark, sf001):
    rules = TextRules.from_tables(table(spark, sf001, "word_lists"),
                                  table(spark, sf001, "tagger_lexicon"))
    got = rows_of_spark(extract_terms(table(spark, sf001, "corpus_lines"), rules))
    want = rows_of_sql(duck(sf001), sql_statement("extract_terms"))
    assert_same_rows(got, want)


def test_extract_terms_odd_rows(spark, odd):
    rules = TextRules.from_tables(table(spark, odd, "word_lists"), table(spark, odd, "tagger_lexicon"))
    got = rows_of_spark(extract_terms(table(spark, odd, "corpus_lines"), rules))
    want = rows_of_sql(duck(odd), sql_statement("extract_terms"))
    assert_same_rows(got, want)


def test_clean_edge_cases(spark):
    cases = [
        ("https://t.co/Ab1", "https://t.co/Ab1"),
        ("http://example.com", "http://example.com"),
        ("http://example.com:80/x", "http://example.com:80/x"),
        ("http://192.0.2.1/x", ""),
        ("http:///x", ""),
        ("http://example.com/a/b?c=1", "/b?c=1"),
        ("me@example.com", "me.com"),
        ("@한글", "한글"),
    ]
    df = spark.createDataFrame(cases, "text string, want string")
    out = df.select(T.clean("text").alias("got"), "want").collect()
    assert [(r.got, r.want) for r in out] == [(w, w) for _, w in cases]


def test_filter_tokens_by_tag(spark):
    toks = [("급식", "NNG"), ("쥐", "NNG"), ("마리", "NNBC"), ("내가", "NP+JKS"),
            ("빨리", "MAG"), ("2015", "SN"), ("GMO", "SL")]
    df = spark.createDataFrame([(1, toks)], "doc_id long, tokens array<struct<surface:string,tag:string>>")
    assert ops.filter_tokens(df).first().terms == ["급식", "마리", "내가", "GMO"]


def test_stopwords_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(1, ["RT", "rt", "menu", "menu"])], "doc_id long, terms array<string>")
    assert ops.remove_stopwords(df, ["RT", "http"]).first().terms == ["rt", "menu", "menu"]


def test_ngrams_edges(spark):
    df = spark.createDataFrame([(["aa", "bb"],), (["aa"],), ([],), (["a", "b", "c"],)], "terms array<string>")
    n3 = [r[0] for r in df.select(T.ngrams("terms", 3)).collect()]
    assert n3[:3] == [["aa", "bb", "aabb", "aabb"], ["aa"], []]
    n2 = [r[0] for r in df.select(T.ngrams("terms", 2)).collect()]
    assert n2[3] == ["a", "b", "c", "ab", "bc"]


def test_merge_compounds_examples(spark):
    rows = [(1, ["bb", "xx", "aa", "bb"]), (2, ["aa", "bb", "cc"]), (3, ["aa", "bb", "aa", "bb"]),
            (4, []), (5, ["나", "노로", "바이러스"])]
    df = spark.createDataFrame(rows, "doc_id long, terms array<string>")
    out = dict(ops.merge_compounds(df, ["aabb", "bbcc", "노로바이러스"]).select("doc_id", "terms").collect())
    assert out[1] == ["aabb", "xx", "bb"]
    assert out[2] == ["aabb", "bbcc"]
    assert out[3] == ["aabb", "aabb"]
    assert out[4] == []
    assert out[5] == ["노로바이러스", "나"]


def test_tokenizer_lexicon_overrides(spark):
    lex = spark.createDataFrame([("빨리", "MAG"), ("GMO", "NNP")], "surface string, tag string")
    df = spark.createDataFrame([(1, "빨리 GMO 7개 abc"), (2, None), (3, "")], "doc_id long, clean string")
    out = {r.doc_id: [(t.surface, t.tag) for t in r.tokens]
           for r in ops.tokenize_corpus(df, lex).collect()}
    assert out[1] == [("빨리", "MAG"), ("GMO", "NNP"), ("7", "SN"), ("개", "NNG"), ("abc", "SL")]
    assert out[2] == [] and out[3] == []


def test_extract_unigrams_encoding(spark, sf001):
    rules = TextRules.from_tables(table(spark, sf001, "word_lists"),
                                  table(spark, sf001, "tagger_lexicon"))
    df = extract_unigrams(table(spark, sf001, "corpus_lines"), rules)
    bad = df.where(F.col("encoded") != F.array_join(F.transform("terms", lambda t: F.concat(t, F.lit(","))), ""))
    assert bad.count() == 0
    assert df.count() == table(spark, sf001, "corpus_lines").where("file_name = 'train.txt'").count()
