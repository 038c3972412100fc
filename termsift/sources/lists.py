"""Word lists, saved vocabularies, term-line files, stored term lists and
topic-marked posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.session import collect_bounded

STOPWORD_LIST = "stopword"
COMPOUND_LIST = "keywords"
# Words of one list that travel to every task.
MAX_LIST_WORDS = 5_000_000

DOMAINS = {1: "baseball", 2: "football", 3: "health"}


def read_word_list(word_lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct non-empty comma-separated pieces of line 1 of a list, as written."""
    first = word_lists.where((F.col("list_name") == list_name) & (F.col("line_no") == 1))
    words = first.select(F.explode(F.split("line", ",", -1)).alias("term"))
    return words.where(F.col("term") != "").distinct()


def word_list_values(word_lists: DataFrame, list_name: str) -> list[str]:
    """The words of a list as a sorted Python list."""
    rows = collect_bounded(read_word_list(word_lists, list_name), MAX_LIST_WORDS,
                           f"word list {list_name!r}")
    return sorted(r["term"] for r in rows)


def read_vocabulary(vocab_lines: DataFrame, file_name: str) -> DataFrame:
    """Ranked terms (rank, term) of a saved ``term,score`` file; empty lines skipped.

    Lines are numbered by a distributed ranking, so a saved vocabulary of any
    size (k = 0 keeps every term) is never numbered in one task.
    """
    from termsift.operators.ranking import rank_all
    lines = vocab_lines.where((F.col("file_name") == file_name) & (F.col("line") != "")) \
        .select("line_no", F.split("line", ",", 2).getItem(0).alias("term"))
    ranked = rank_all(lines, [F.col("line_no").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "term")


def read_term_lines(spark: SparkSession, path: str) -> DataFrame:
    """Documents (terms) of a folder of comma-separated term lines.

    An empty line is an empty document, not a document with one empty term.
    """
    return spark.read.text(path).select(T.decode("value").alias("terms"))


def read_term_table(stored_terms: DataFrame) -> DataFrame:
    """Stored term lists as documents: tweetid, keyword, terms in stored order."""
    return stored_terms.select(
        "tweetid", "keyword",
        F.coalesce(T.decode("keyword"), F.array().cast("array<string>")).alias("terms"))


def read_domain_posts(marked_posts: DataFrame, domain: int = 3) -> DataFrame:
    """Marked posts of one topic (1 baseball, 2 football, 3 health), repeats kept."""
    return (marked_posts.where(F.col("domain") == domain)
            .select(F.col("tweetid").cast("bigint"), "text", F.col("domain").cast("int")))


def read_word_list_file(spark: SparkSession, path: str) -> DataFrame:
    """Distinct non-empty comma-separated words of the first line of a word file."""
    from termsift.sources.corpus import lines_from_text_files
    lines = lines_from_text_files(spark, path).withColumn("list_name", F.lit("file"))
    return read_word_list(lines, "file")


def read_vocabulary_file(spark: SparkSession, path: str) -> DataFrame:
    """(rank, term) of a saved ``term,score`` vocabulary file; empty lines skipped."""
    from termsift.sources.corpus import lines_from_text_files
    return read_vocabulary(lines_from_text_files(spark, path).withColumn("file_name", F.lit("file")),
                           "file")


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                    num_partitions: int = 64) -> DataFrame:
    """A database table through Spark's JDBC reader, split into ranges of a numeric key.

    Filters and column selections on the result are pushed into the SQL the
    reader sends; ``partition_column`` and ``bounds`` spread the read over
    ``num_partitions`` connections instead of one.
    """
    props = dict(properties or {})
    if partition_column and bounds:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0],
                               upperBound=bounds[1], numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_domain_posts_jdbc(spark: SparkSession, url: str, table: str,
                           domain: int = 3, properties: dict | None = None,
                           bounds: tuple[int, int] | None = None) -> DataFrame:
    """Marked posts of one topic from the database; the topic filter is pushed down."""
    rows = read_jdbc_table(spark, url, table, properties, "tweetid" if bounds else None, bounds)
    return read_domain_posts(rows, domain)


def read_term_table_jdbc(spark: SparkSession, url: str, table: str,
                         properties: dict | None = None,
                         bounds: tuple[int, int] | None = None) -> DataFrame:
    """Stored term lists from the database as documents (tweetid, keyword, terms)."""
    rows = read_jdbc_table(spark, url, table, properties, "tweetid" if bounds else None, bounds)
    return read_term_table(rows.select("tweetid", "keyword"))

