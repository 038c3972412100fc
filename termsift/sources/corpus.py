"""Labelled corpus files: ``label,anything<TAB>text`` lines.

The line tables carry ``file_name``, ``line_no`` and ``line``; a plain text
folder can be turned into the same shape with :func:`lines_from_text_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.functions import text as T

GOOD_LABELS = ("p", "n")


def lines_from_text_files(spark: SparkSession, path: str, name_glob: str | None = None) -> DataFrame:
    """Read text files as (file_name, line_no, line) rows, large files in several tasks.

    Spark cuts files into splits.  A line's number is its place in its split
    plus the lines of the splits before it in the file, which one small table counts.
    Lines end at a newline; an empty file has none.  ``name_glob`` keeps only
    files whose name matches it, without descending into subfolders.
    """
    reader = spark.read.option("recursiveFileLookup", "false").option("lineSep", "\n")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    sizes = lines.groupBy("path", "split").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("path", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    # Both sides cut the files alike; should they ever differ, the job must not go on with lines missing.
    shift = F.coalesce("shift", F.raise_error(F.lit("the splits of the text files changed during the job")).cast("long"))
    return lines.join(starts, ["path", "split"], "left").select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), (F.col("row") + shift).alias("line_no"), "line")


def read_labeled_corpus(lines: DataFrame, file_name: str | None = None) -> DataFrame:
    """Documents (file_name, doc_id, label, text) of the lines that have a tab.

    label = characters before the first comma or tab; text = second tab field.
    doc_id is the line number.  Lines with no tab are refused (see
    :func:`corpus_line_rejects`).
    """
    if file_name is not None:
        lines = lines.where(F.col("file_name") == file_name)
    parsed = lines.select(
        "file_name",
        F.col("line_no").cast("bigint").alias("doc_id"),
        T.label_of_line("line").alias("label"),
        T.text_of_line("line").alias("text"),
    )
    return parsed.where(F.col("text").isNotNull())


def corpus_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot become documents ('no_text') or carry a label other than p or n."""
    parsed = lines.select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        T.label_of_line("line").alias("label"),
        T.text_of_line("line").alias("text"),
    )
    reason = (F.when(F.col("text").isNull(), F.lit("no_text"))
              .when(~F.col("label").isin(*GOOD_LABELS), F.lit("odd_label")))
    return (parsed.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "label", "reason"))
