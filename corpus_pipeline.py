"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it stored, and a run that is given a folder goes on
after the last stage finished there. ``documents.parquet`` and ``benchmark.parquet`` lie in the tables' folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm.decontaminate import drop_contaminated
from termsift.llm.line_dedup import drop_repeated_lines
from termsift.llm.packing import pack
from termsift.llm.quality_rules import drop_low_quality
from termsift.llm.simhash import drop_near_duplicates
from termsift.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the lines that earlier ones hold; ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(docs).drop("_removed_lines")
    if "n_chars" not in docs.columns:
        return cleaned
    kind = docs.schema["n_chars"].dataType
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with their token ids."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def _stored(spark: SparkSession, record: str) -> str | None:
    """Path of the whole result of a stage, or None if it hasn't finished."""
    try:
        found = spark.read.schema("path string").parquet(record).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found and found["path"]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents, each stored before the next begins.

    With the ``folder`` of a run that was stopped, the stages it finished are read and
    not run again. Without one, all of them run and are stored under the checkpoint folder.
    """
    folder = folder or scratch_path(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        place = f"{folder}/{name.replace(' ', '-')}"
        path = _stored(spark, f"{place}-finished")
        if path is None:
            path = f"{place}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(path)
            spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(f"{place}-finished")
        docs = spark.read.parquet(path)
    return docs
