"""Named jobs over a folder of raw Parquet tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs
that save files (term lines, vocabularies, matrices, loaded posts) write them
under the session's checkpoint folder and return the result.  The folder holds
the raw tables described in :mod:`termsift.tables`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.functions.stats import rounded
from termsift.operators import contingency as C
from termsift.operators import ranking as R
from termsift.operators import scoring as S
from termsift.operators import text as ops
from termsift.plans import selection as SEL
from termsift.plans.terms import HELDOUT_FILE, TRAIN_FILE, TextRules
from termsift.plans.terms import extract_terms as _extract_terms
from termsift.plans.terms import extract_unigrams as _extract_unigrams
from termsift.plans.terms import noun_terms
from termsift.sources import corpus as corpus_src
from termsift.sources import lists as L
from termsift.sources import posts as P
from termsift.session import reliable_checkpoint, scratch_path
from termsift.tables import table

DEFAULT_DOMAIN = 3


def rules_of(spark: SparkSession, d: str) -> TextRules:
    return TextRules.from_tables(table(spark, d, "word_lists"), table(spark, d, "tagger_lexicon"))


def training_docs(spark: SparkSession, d: str, file_name: str = TRAIN_FILE) -> DataFrame:
    """(doc_id, label, terms) of a corpus file, kept for reuse by later stages."""
    docs = _extract_terms(table(spark, d, "corpus_lines"), rules_of(spark, d), file_name)
    return docs.persist(StorageLevel.MEMORY_AND_DISK)


def _train_corpus(spark: SparkSession, d: str) -> DataFrame:
    return corpus_src.read_labeled_corpus(table(spark, d, "corpus_lines"), TRAIN_FILE) \
        .select("doc_id", "label", "text")


# ------------------------------------------------------------------ sources

def read_labeled_corpus(spark: SparkSession, d: str) -> DataFrame:
    """Documents of both corpus files: file_name, doc_id, label, text."""
    return corpus_src.read_labeled_corpus(table(spark, d, "corpus_lines"))


def corpus_line_rejects(spark: SparkSession, d: str) -> DataFrame:
    return corpus_src.corpus_line_rejects(table(spark, d, "corpus_lines"))


def read_posts_tsv(spark: SparkSession, d: str) -> DataFrame:
    return P.read_posts_tsv(table(spark, d, "dump_lines"))


def dump_line_rejects(spark: SparkSession, d: str) -> DataFrame:
    return P.dump_line_rejects(table(spark, d, "dump_lines"))


def normalize_posts(spark: SparkSession, d: str) -> DataFrame:
    return P.normalize_posts(P.read_posts_tsv(table(spark, d, "dump_lines")))


def read_posts_json(spark: SparkSession, d: str) -> DataFrame:
    return P.read_posts_json(table(spark, d, "tweet_json_lines"))


def json_line_rejects(spark: SparkSession, d: str) -> DataFrame:
    return P.json_line_rejects(table(spark, d, "tweet_json_lines"))


def read_domain_posts(spark: SparkSession, d: str, domain: int = DEFAULT_DOMAIN) -> DataFrame:
    return L.read_domain_posts(table(spark, d, "marked_posts"), domain)


def read_term_table(spark: SparkSession, d: str) -> DataFrame:
    return L.read_term_table(table(spark, d, "stored_terms"))


def read_vocabulary(spark: SparkSession, d: str, file_name: str = "vocab_ig_200.txt") -> DataFrame:
    return L.read_vocabulary(table(spark, d, "vocab_lines"), file_name)


def read_word_list(spark: SparkSession, d: str, list_name: str = L.COMPOUND_LIST) -> DataFrame:
    """A stop list or compound dictionary: distinct pieces of its first line."""
    return L.read_word_list(table(spark, d, "word_lists"), list_name)


def read_stop_list(spark: SparkSession, d: str) -> DataFrame:
    return L.read_word_list(table(spark, d, "word_lists"), L.STOPWORD_LIST)


def read_compound_dictionary(spark: SparkSession, d: str) -> DataFrame:
    return L.read_word_list(table(spark, d, "word_lists"), L.COMPOUND_LIST)


# ---------------------------------------------------------- text operators

def clean_text(spark: SparkSession, d: str) -> DataFrame:
    return ops.clean_text(_train_corpus(spark, d)).select("doc_id", "text", "clean")


def tokenize_corpus(spark: SparkSession, d: str) -> DataFrame:
    cleaned = ops.clean_text(_train_corpus(spark, d)).select("doc_id", "clean")
    return ops.tokenize_corpus(cleaned, table(spark, d, "tagger_lexicon")).select("doc_id", "tokens")


def filter_tokens(spark: SparkSession, d: str) -> DataFrame:
    return ops.filter_tokens(tokenize_corpus(spark, d)).select("doc_id", "terms")


def remove_stopwords(spark: SparkSession, d: str) -> DataFrame:
    rules = rules_of(spark, d)
    return noun_terms(_train_corpus(spark, d), rules).select("doc_id", "terms")


def expand_ngrams(spark: SparkSession, d: str) -> DataFrame:
    return ops.expand_ngrams(remove_stopwords(spark, d)).select("doc_id", "terms")


def extract_terms(spark: SparkSession, d: str) -> DataFrame:
    """Term lists of train.txt, also written as a folder of comma-separated term lines."""
    from termsift.sources.sinks import write_term_lines
    docs = training_docs(spark, d)
    write_term_lines(docs, scratch_path(spark, "term_lines"))
    return docs


def extract_unigrams(spark: SparkSession, d: str) -> DataFrame:
    """Raw-line unigrams of train.txt, also written with a comma after every term."""
    docs = _extract_unigrams(table(spark, d, "corpus_lines"), rules_of(spark, d)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    docs.select(F.col("encoded").alias("value")).write.mode("overwrite") \
        .text(scratch_path(spark, "unigram_lines"))
    return docs


def encode_terms(spark: SparkSession, d: str) -> DataFrame:
    return ops.encode_terms(extract_terms(spark, d)).select("doc_id", "document")


def merge_compounds(spark: SparkSession, d: str) -> DataFrame:
    words = L.word_list_values(table(spark, d, "word_lists"), L.COMPOUND_LIST)
    return ops.merge_compounds(remove_stopwords(spark, d), words).select("doc_id", "terms")


# ----------------------------------------------------------------- scoring

def term_counts(spark: SparkSession, d: str) -> DataFrame:
    return S.term_counts(extract_terms(spark, d))


def tf_scores(spark: SparkSession, d: str) -> DataFrame:
    return S.tf_scores(S.cf_counts(training_docs(spark, d)))


def idf_table(spark: SparkSession, d: str) -> DataFrame:
    return S.idf_table(training_docs(spark, d))


def tfidf_weights(spark: SparkSession, d: str) -> DataFrame:
    return S.tfidf_weights(training_docs(spark, d))


def tfidf_scores(spark: SparkSession, d: str) -> DataFrame:
    return S.tfidf_scores(training_docs(spark, d))


def normalize_weights(spark: SparkSession, d: str) -> DataFrame:
    return S.normalize_weights(training_docs(spark, d))


def top_terms(spark: SparkSession, d: str, k: int = 0) -> DataFrame:
    """Whole training vocabulary ranked by mean TF-IDF (k = 0 keeps every term)."""
    docs = training_docs(spark, d)
    ranked = R.top_k(S.tfidf_scores(docs), k, R.score_order())
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), "term",
                         rounded("score").alias("score"))


def _default_stage1(spark: SparkSession, d: str):
    docs = training_docs(spark, d)
    totals = C.class_totals(docs).check()
    stage1 = SEL.first_stage(docs, SEL.DEFAULT_K1, "tf", totals.n_docs).cache()
    return docs, totals, stage1


def term_contingency(spark: SparkSession, d: str) -> DataFrame:
    docs, totals, stage1 = _default_stage1(spark, d)
    return C.term_contingency(docs, stage1.select("term"), totals)


def information_gain(spark: SparkSession, d: str) -> DataFrame:
    docs, totals, stage1 = _default_stage1(spark, d)
    cells = C.term_contingency(docs, stage1.select("term"), totals)
    return C.with_information_gain(cells, totals).select("term", "score")


def information_gain_exact(spark: SparkSession, d: str) -> DataFrame:
    docs = training_docs(spark, d)
    totals = C.class_totals(docs).check()
    scored = C.with_information_gain(C.exact_contingency_all_terms(docs, totals), totals)
    ranked = R.top_k(scored, 0, R.score_order())
    return ranked.select("rank", "term", "a", "b", rounded("score").alias("score"))


def default_feature_selection(spark: SparkSession, d: str) -> DataFrame:
    """The 200 terms that best separate p posts: top 1,000 by count, then by gain."""
    sel = SEL.select_features(training_docs(spark, d), SEL.DEFAULT_K1, SEL.DEFAULT_K2, "tf")
    return sel.stage2.select("rank", "term", "score", "a", "b")


def select_features_tfidf(spark: SparkSession, d: str) -> DataFrame:
    sel = SEL.select_features(training_docs(spark, d), SEL.DEFAULT_K1, SEL.DEFAULT_K2, "tfidf")
    return sel.stage2.select("rank", "term", "score", "stage1_rank")


# ---------------------------------------------------------------- matrices

def _vocab_file_terms(spark: SparkSession, d: str, file_name: str) -> list[str]:
    from termsift.operators.matrix import vocabulary_terms
    return vocabulary_terms(L.read_vocabulary(table(spark, d, "vocab_lines"), file_name))


def training_matrix(spark: SparkSession, d: str, method: str = "tf") -> DataFrame:
    """Fit both vocabularies on train.txt, save them and the binary matrix CSV."""
    from termsift.plans.training import training_matrix as fit
    out = scratch_path(spark, f"training_matrix_{method}")
    return fit(training_docs(spark, d), method=method, out_dir=out).matrix


def training_matrix_tfidf(spark: SparkSession, d: str) -> DataFrame:
    return training_matrix(spark, d, method="tfidf")


def weighted_training_matrix(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.training import weighted_training_matrix as fit
    out = scratch_path(spark, "weighted_training_matrix")
    return fit(training_docs(spark, d), out_dir=out).matrix


def full_vocabulary_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Sparse matrix of train.txt over every term; the vocabulary and the matrix are written."""
    from termsift.plans.training import full_vocabulary_matrix as fit
    return fit(training_docs(spark, d), scratch_path(spark, "full_vocabulary_matrix"))


def tune_feature_selection(spark: SparkSession, d: str) -> DataFrame:
    """Quality of the classifier for each first-stage method and vocabulary size, by cross-validation."""
    from termsift.plans.tuning import tune_feature_selection as tune
    return tune(training_docs(spark, d))


def heldout_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Binary matrix of heldout.txt over the saved 200-term vocabulary."""
    from termsift.plans.training import apply_vocabulary
    vocab = _vocab_file_terms(spark, d, "vocab_ig_200.txt")
    docs = training_docs(spark, d, HELDOUT_FILE)
    return apply_vocabulary(docs, vocab, out_dir=scratch_path(spark, "heldout_matrix"))


def binary_matrix_sparse(spark: SparkSession, d: str) -> DataFrame:
    from termsift.operators.matrix import binary_matrix_long
    vocab = L.read_vocabulary(table(spark, d, "vocab_lines"), "vocab_tf_1000.txt")
    return binary_matrix_long(training_docs(spark, d), vocab)


def weighted_matrix(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.training import weighted_matrix_for_vocabulary
    vocab = _vocab_file_terms(spark, d, "vocab_ig_200.txt")
    return weighted_matrix_for_vocabulary(training_docs(spark, d), vocab)


def term_combinations(spark: SparkSession, d: str) -> DataFrame:
    from termsift.operators.matrix import vocabulary_terms
    from termsift.plans.training import term_combinations as pairs
    docs = training_docs(spark, d)
    sel = SEL.select_features(docs, SEL.DEFAULT_K1, SEL.DEFAULT_K2, "tf")
    return pairs(docs, vocabulary_terms(sel.stage2))


def frequent_term_sets(spark: SparkSession, d: str) -> DataFrame:
    """Sets of two or more words that at least five training documents and half a percent of them share."""
    from termsift.plans.term_sets import frequent_term_sets as sets
    corpus = noun_terms(_train_corpus(spark, d), rules_of(spark, d)).select("label", "terms")
    return sets(corpus.persist(StorageLevel.MEMORY_AND_DISK))


def read_term_lines(spark: SparkSession, d: str) -> DataFrame:
    """Write the training term lines, then read them back as documents."""
    from termsift.sources.sinks import write_term_lines
    path = scratch_path(spark, "term_lines")
    write_term_lines(training_docs(spark, d), path)
    return L.read_term_lines(spark, path)


def feature_selection_stability(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.many_selections import feature_selection_stability as stability
    return stability(training_docs(spark, d))


def vocabulary_drift(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.training import vocabulary_drift as drift
    old = L.read_vocabulary(table(spark, d, "vocab_lines"), "vocab_ig_200.txt")
    return drift(old, default_feature_selection(spark, d))


# -------------------------------------------------------------- classifier

def _naive_bayes(spark: SparkSession, d: str):
    from termsift.operators.classify import train_naive_bayes as train
    from termsift.operators.matrix import vocabulary_terms
    docs = training_docs(spark, d)
    sel = SEL.select_features(docs, SEL.DEFAULT_K1, SEL.DEFAULT_K2, "tf")
    return train(docs, vocabulary_terms(sel.stage2))


def train_naive_bayes(spark: SparkSession, d: str) -> DataFrame:
    """Bernoulli naive Bayes over the binary training matrix, saved as Parquet."""
    model = _naive_bayes(spark, d).to_frame(spark)
    model.write.mode("overwrite").parquet(scratch_path(spark, "naive_bayes_model"))
    return model


def classify_heldout(spark: SparkSession, d: str) -> DataFrame:
    from termsift.operators.classify import classify
    model = _naive_bayes(spark, d)
    docs = training_docs(spark, d, HELDOUT_FILE)
    return classify(docs, model).select("doc_id", "label", "score", "predicted")


def evaluate_classifier(spark: SparkSession, d: str) -> DataFrame:
    from termsift.operators.classify import evaluate
    return evaluate(classify_heldout(spark, d))


# ------------------------------------------------------------------ topics

def _marked_docs(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.terms import terms_of_texts
    marked = (table(spark, d, "marked_posts").where(F.col("domain").isin(1, 2, 3))
              .select("tweetid", F.col("domain").cast("int").alias("domain"), "text"))
    docs = terms_of_texts(marked, rules_of(spark, d), key=None)
    return docs.select("tweetid", "domain", "terms").persist(StorageLevel.MEMORY_AND_DISK)


def domain_top_terms(spark: SparkSession, d: str, k: int = 50) -> DataFrame:
    """The k most frequent terms of each topic (ties by term)."""
    from termsift.plans.training import top_k_per_group
    docs = _marked_docs(spark, d)
    counts = (T.explode_values(docs, "terms", "term", "domain")
              .groupBy("domain", "term").agg(F.count(F.lit(1)).alias("cf")))
    top = top_k_per_group(counts, ["domain"], [F.col("cf").desc(), F.col("term").asc()], k)
    return top.select("domain", "rank", "term", "cf")


def domain_feature_selection(spark: SparkSession, d: str, k: int = 50) -> DataFrame:
    """Per topic, the k terms that best separate its posts from the other topics."""
    from termsift.plans.many_selections import features_by_group
    return features_by_group(_marked_docs(spark, d), "domain", SEL.DEFAULT_K1, k)


# ------------------------------------------------------------------ ingest

def _posts_columns(df: DataFrame) -> DataFrame:
    return df.select("tweetid", "createdAt", "text", "document", "latitude", "longitude")


def ingest_tsv_dumps(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Append pre* dump files to the posts table at ``target``, by date, with rejects; return its posts.

    Without a target a new table is begun.
    """
    from termsift.plans import ingest as IN
    lines = table(spark, d, "dump_lines")
    target = target or scratch_path(spark, "posts_tsv")
    IN.save_posts(_posts_columns(IN.dump_posts(lines, rules_of(spark, d))),
                  P.dump_line_rejects(lines), target)
    return _posts_columns(IN.read_posts(spark, target))


def ingest_json_tweets(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Append crawler JSON lines to the posts table at ``target``, by date, with rejects; return its posts.

    Without a target a new table is begun.
    """
    from termsift.plans import ingest as IN
    lines = table(spark, d, "tweet_json_lines")
    target = target or scratch_path(spark, "posts_json")
    IN.save_posts(_posts_columns(IN.json_posts(lines, rules_of(spark, d))),
                  P.json_line_rejects(lines), target)
    return _posts_columns(IN.read_posts(spark, target))


def index_domain_terms(spark: SparkSession, d: str, domain: int = DEFAULT_DOMAIN,
                       target: str | None = None) -> DataFrame:
    """Append the encoded term list of every post of one topic to the term table at ``target``, or a new one."""
    from termsift.plans import ingest as IN
    rows = IN.domain_term_rows(table(spark, d, "marked_posts"), rules_of(spark, d), domain)
    target = target or scratch_path(spark, "stored_terms")
    rows.write.mode("append").parquet(target)
    return spark.read.parquet(target).select("tweetid", "keyword")


def reindex_domain_upsert(spark: SparkSession, d: str, domain: int = DEFAULT_DOMAIN,
                          target: str | None = None) -> DataFrame:
    """Merge the current term list of every post of the topic into the term table at ``target``.

    A new table begins with the stored term lists.
    """
    from termsift.plans import ingest as IN
    fresh = IN.domain_term_rows(table(spark, d, "marked_posts"), rules_of(spark, d), domain)
    stored = table(spark, d, "stored_terms").select("tweetid", "keyword")
    return IN.upsert_terms(spark, fresh, target or scratch_path(spark, "stored_terms_reindexed"), stored)


def _accepted_sources(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    """Accepted rows of the dumps and of the crawler lines, with source-qualified file names."""
    from termsift.plans import ingest as IN
    rules = rules_of(spark, d)
    dumps = IN.dump_posts(table(spark, d, "dump_lines"), rules)
    tweets = IN.json_posts(table(spark, d, "tweet_json_lines"), rules)
    return (dumps.withColumn("file_name", F.concat(F.lit("dump/"), "file_name")),
            tweets.withColumn("file_name", F.concat(F.lit("json/"), "file_name")))


def _accepted_rows(spark: SparkSession, d: str) -> DataFrame:
    dumps, tweets = _accepted_sources(spark, d)
    return dumps.unionByName(tweets)


def merged_posts(spark: SparkSession, d: str) -> DataFrame:
    """One row per post id from both sources (the result of upserting everything)."""
    from termsift.plans import ingest as IN
    return IN.merge_by_post(_accepted_rows(spark, d)).persist(StorageLevel.MEMORY_AND_DISK)


def upsert_posts(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Merge the accepted rows of dumps, then of crawler JSON, into the posts table at ``target`` by tweetid.

    Files that the table already holds are skipped and the order of merges doesn't
    matter, so the same call can run again as new files arrive.  Without a target a
    new table is begun.
    """
    from termsift.plans import ingest as IN
    target = target or scratch_path(spark, "posts_merged")
    dumps, tweets = _accepted_sources(spark, d)
    IN.upsert_posts(spark, dumps, target)
    return IN.upsert_posts(spark, tweets, target)


def load_into_existing_posts(spark: SparkSession, d: str) -> DataFrame:
    """Store the dumps' posts, load the crawler's posts into the same table, and count by day what that changed.

    A post id gets one row, from the first load that brings it; refused lines are kept beside the posts.
    """
    from termsift.plans import ingest as IN
    rules, target = rules_of(spark, d), scratch_path(spark, "posts_loaded")
    dumps, tweets = table(spark, d, "dump_lines"), table(spark, d, "tweet_json_lines")
    IN.save_posts(_posts_columns(IN.dump_posts(dumps, rules).dropDuplicates(["tweetid"])), P.dump_line_rejects(dumps), target)
    before = reliable_checkpoint(IN.read_posts(spark, target).select("tweetid", F.lit(True).alias("was")))
    fresh = IN.json_posts(tweets, rules).dropDuplicates(["tweetid"])
    IN.save_posts(_posts_columns(fresh.join(before, "tweetid", "left_anti")),
                  P.json_line_rejects(tweets).withColumn("n_fields", F.lit(None).cast("int")), target)
    came = P.accepted_json_posts(tweets).select("tweetid", F.lit(True).alias("came")).distinct()
    after = IN.read_posts(spark, target).join(before, "tweetid", "left").join(came, "tweetid", "left")
    return after.groupBy(F.col("createdAt").alias("day")).agg(
        F.count("was").alias("n_before"), F.count_if(F.col("was").isNull()).alias("n_added"),
        F.count_if(F.col("was") & F.col("came")).alias("n_again"), F.count("*").alias("n_after"))


def duplicate_post_report(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.monitor import duplicate_post_report as report
    rows = _accepted_rows(spark, d).withColumn("file_name", F.regexp_replace("file_name", "^[a-z]+/", ""))
    return report(rows)


# --------------------------------------------------------------- monitoring

def daily_term_trends(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.monitor import daily_term_trends as trends
    return trends(merged_posts(spark, d))


def term_spike_alerts(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.monitor import daily_term_trends as trends, term_spike_alerts as spikes
    posts = merged_posts(spark, d)
    span = posts.agg(F.min("createdAt").alias("lo"), F.max("createdAt").alias("hi")).first()
    if span["lo"] is None:
        return trends(posts).select("day", "term", "n_posts", F.lit(0.0).alias("avg")).limit(0)
    return spikes(trends(posts), span["lo"], span["hi"])


def compound_mentions_daily(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.monitor import compound_mentions_daily as mentions
    words = L.word_list_values(table(spark, d, "word_lists"), L.COMPOUND_LIST)
    return mentions(merged_posts(spark, d), words)


def relevant_posts_daily(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.monitor import relevant_posts_daily as daily
    return daily(merged_posts(spark, d), _naive_bayes(spark, d))


def outbreak_hotspots(spark: SparkSession, d: str) -> DataFrame:
    """Spatial scan of each day's posts for places with more relevant posts than expected."""
    from termsift.plans.monitor import outbreak_hotspots as hotspots
    return hotspots(merged_posts(spark, d), _naive_bayes(spark, d))


def outbreak_incidents(spark: SparkSession, d: str) -> DataFrame:
    """Local outbreaks, each once: hot places joined over neighbouring areas and days, with their leading term."""
    from termsift.plans.monitor import outbreak_incidents as incidents
    return incidents(merged_posts(spark, d), _naive_bayes(spark, d))


def approx_distinct_terms_per_day(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.monitor import approx_distinct_terms_per_day as est
    return est(merged_posts(spark, d))


def approx_top_terms(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.monitor import top_terms_by_count
    return top_terms_by_count(merged_posts(spark, d), 100)


def approx_df_quantiles(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.monitor import df_quantiles
    return df_quantiles(S.term_counts(training_docs(spark, d)))


def approx_distinct_posters_per_day(spark: SparkSession, d: str) -> DataFrame:
    from termsift.plans.monitor import distinct_posters_per_day
    posts = P.accepted_json_posts(table(spark, d, "tweet_json_lines"), with_user=True)
    return distinct_posters_per_day(posts.where(F.col("user_id").isNotNull()))


def learn_compound_dictionary(spark: SparkSession, d: str, rounds: int = 30,
                              min_count: int = 5) -> DataFrame:
    """Compounds learned from the training posts by joining the most frequent pairs."""
    from termsift.operators.compounds import learn_compounds
    return learn_compounds(remove_stopwords(spark, d), rounds, min_count)


def train_logistic_regression(spark: SparkSession, d: str, reg_param: float = 0.01) -> DataFrame:
    """Held-out quality of logistic regression on the binary and the weighted matrix.

    Both use the default two-stage vocabulary fitted on train.txt; held-out
    weights use the training idf and normaliser, so nothing is refitted on
    held-out data.
    """
    from termsift.operators import matrix as MX
    from termsift.operators.classify import logistic_regression_quality
    docs = training_docs(spark, d)
    heldout = training_docs(spark, d, HELDOUT_FILE)
    sel = SEL.select_features(docs, SEL.DEFAULT_K1, SEL.DEFAULT_K2, "tf")
    vocab = MX.vocabulary_terms(sel.stage2)
    n = sel.totals.n_docs
    mu, hi, lo = S.weight_normalizer(docs, n)
    idf = MX.idf_of_terms(docs, vocab, n)
    rows = []
    for name, build in (("binary", lambda x: MX.binary_matrix(x, vocab)),
                        ("weighted", lambda x: MX.weighted_matrix(x, vocab, idf, mu, hi, lo))):
        q = logistic_regression_quality(build(docs), build(heldout), reg_param=reg_param)
        rows.append((name, float(reg_param), q["n"], q["tp"], q["fp"], q["fn"], q["tn"],
                     q["accuracy"], q["precision"], q["recall"], q["f1"], q["auc"]))
    schema = ("matrix string, reg_param double, n bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
              "accuracy double, precision double, recall double, f1 double, auc double")
    return spark.createDataFrame(rows, schema)


def morphological_tokenize(spark: SparkSession, d: str) -> DataFrame:
    """Training posts split into the morphemes of the dictionary, particles and endings apart from nouns."""
    from termsift.operators.morphology import morphemes
    cleaned = ops.clean_text(_train_corpus(spark, d)).select("doc_id", "clean")
    return morphemes(cleaned, table(spark, d, "morpheme_dictionary"), table(spark, d, "connection_costs"),
                     table(spark, d, "tagger_lexicon")).select("doc_id", "morphemes")


def _accepted_texts(spark: SparkSession, d: str) -> DataFrame:
    """Accepted rows of dumps and crawler lines, without term lists."""
    dumps = P.accepted_dump_posts(table(spark, d, "dump_lines")).withColumn("file_name", F.concat(F.lit("dump/"), "file_name"))
    tweets = P.accepted_json_posts(table(spark, d, "tweet_json_lines")).withColumn("file_name", F.concat(F.lit("json/"), "file_name"))
    return dumps.unionByName(tweets)


def propose_dictionary_nouns(spark: SparkSession, d: str) -> DataFrame:
    """Nouns of the loaded posts that the morpheme dictionary lacks, found by the particles after them."""
    from termsift.plans.dictionary import propose_nouns
    from termsift.plans.ingest import merge_by_post
    posts = merge_by_post(_accepted_texts(spark, d).withColumn("document", F.lit(None).cast("string")))
    return propose_nouns(posts, table(spark, d, "morpheme_dictionary"))


def retag_posts(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Store the posts with the terms of the morpheme dictionary, add the proposed nouns to it, and renew the lists.

    Returns the posts whose term list changed in the table at ``target`` (a new one if not given), before and after.
    """
    from termsift.plans import dictionary as D
    from termsift.plans import ingest as IN
    known, links = table(spark, d, "morpheme_dictionary"), table(spark, d, "connection_costs")
    stopwords = L.word_list_values(table(spark, d, "word_lists"), L.STOPWORD_LIST)
    target = target or scratch_path(spark, "posts_retagged")
    stored = IN.upsert_posts(spark, D.with_morpheme_terms(_accepted_texts(spark, d), known, links, stopwords), target)
    nouns = reliable_checkpoint(D.propose_nouns(stored, known))
    return D.retag_posts(spark, target, D.with_nouns(known, nouns), links, stopwords)
