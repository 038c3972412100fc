"""Access to the raw tables a deployment keeps as Parquet files in one folder.

Each table is ``<folder>/<name>.parquet``.  Only the columns a job selects are
read (Parquet column pruning) and filters on them reach the scan.  A text
table stored in fewer files than the cluster has cores is spread on load, so
parsing and tokenising use every core.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsift.session import spread

# The raw tables the jobs read and their meaning.
RAW_TABLES = {
    "tweet_json_lines": "crawler output, one JSON object per line (file_name, line_no, line)",
    "dump_lines": "preprocessed tab-separated dump files (file_name, line_no, line)",
    "corpus_lines": "labelled training and held-out files (file_name, line_no, line)",
    "marked_posts": "topic-marked posts (tweetid, text, domain)",
    "stored_terms": "stored term lists (tweetid, keyword)",
    "word_lists": "stop list and compound dictionary files (list_name, line_no, line)",
    "tagger_lexicon": "part-of-speech overrides (surface, tag)",
    "vocab_lines": "saved vocabulary files (file_name, line_no, line)",
    "morpheme_dictionary": "morphemes with tag, context ids and cost (surface, tag, left_id, right_id, cost)",
    "connection_costs": "cost of two neighbouring morphemes by context id (right_id, left_id, cost)",
}


# Tables of posts and lines; a small one (few files) is spread over all cores on load.
TEXT_TABLES = {"tweet_json_lines", "dump_lines", "corpus_lines", "marked_posts", "stored_terms"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df) if name in TEXT_TABLES else df
