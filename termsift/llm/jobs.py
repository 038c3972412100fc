"""Each operator applied to its whole table; every job takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsift.llm import (chunk_dedup, decontaminate, lexical_search, license_scan, line_dedup, packing, quality_model,
                          quality_rules, simhash, suffix_dedup, token_files, warc)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.document_groups(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    return quality_model.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that also start earlier."""
    return suffix_dedup.substring_report(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return packing.packed_pieces(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or with few edits."""
    return decontaminate.benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record describes it."""
    return warc.archive_round_trip(_table(spark, tables_dir, "pages"))


def token_files_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, size and checksum of every document's ids in the token files."""
    return token_files.token_file_round_trip(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of every document that are found earlier in the corpus."""
    return chunk_dedup.passage_report(_table(spark, tables_dir, "documents"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.quality_report(_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line equals or nearly equals."""
    return line_dedup.deduplicated_lines(_table(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document carries, by phrases and by whole notices."""
    return license_scan.license_report(_table(spark, tables_dir, "documents"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical_search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
