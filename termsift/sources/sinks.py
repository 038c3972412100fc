"""Writers: term-line folders, vocabulary files, matrix CSV, posts and term tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions import text as T


def write_term_lines(docs: DataFrame, path: str, terms: str = "terms",
                     trailing_comma: bool = False) -> None:
    """One line per document: terms joined by commas (an empty document is an empty line).

    With ``trailing_comma`` every term is followed by a comma instead.
    """
    if trailing_comma:
        line = F.array_join(F.transform(terms, lambda t: F.concat(t, F.lit(","))), "")
    else:
        line = F.array_join(terms, ",")
    docs.select(line.alias("value")).write.mode("overwrite").text(path)


def write_vocabulary(vocab: DataFrame, path: str, single_file: bool = True) -> None:
    """Headerless ``term,score`` lines, best first, as a single file.

    A vocabulary bounded by its k is written by one task in rank order.  One of all terms
    may be too large for that; without ``single_file`` its part files follow each other in that order.
    """
    lines = vocab.select("rank", F.concat_ws(",", "term", F.col("score").cast("double").cast("string")).alias("value"))
    ordered = lines.coalesce(1).sortWithinPartitions("rank") if single_file else lines.orderBy("rank")
    ordered.select("value").write.mode("overwrite").text(path)


def write_matrix_csv(matrix: DataFrame, vocab: list[str], path: str,
                     features: str = "features", label: str = "label") -> None:
    """CSV with a header of the vocabulary terms then 'class', one row per document.

    Rows are built as text because terms may repeat up to case or equal
    'class', which a typed CSV writer would reject as duplicate columns.  Every
    part file begins with the header, as CSV readers expect of a folder.
    """
    cells = F.transform(features, lambda x: x.cast("string"))
    rows = matrix.select(F.concat_ws(",", F.array_join(cells, ","), F.col(label)).alias("value")) \
        if vocab else matrix.select(F.col(label).alias("value"))
    # One column named by the whole header; no quotes, and a separator that no term holds.
    (rows.toDF(",".join([*vocab, "class"])).write.mode("overwrite")
     .options(header=True, sep="\x01", quote="", emptyValue="", nullValue="",
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "append",
                  partition_by: str | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10_000) -> None:
    """Append rows to a database table through Spark's JDBC writer (batched inserts)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)


def encoded_documents(docs: DataFrame, terms: str = "terms", out: str = "document") -> DataFrame:
    return docs.withColumn(out, T.encode(terms))
