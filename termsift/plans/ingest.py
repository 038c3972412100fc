"""Loading posts: dump files and crawler JSON into the posts table, topic posts
into the stored term table, incremental loads and merging by post id.

Accepted lines get their encoded term list (the standard extraction of their
text) and their Korean-time date; refused lines are kept with file name, line
number and reason.  Posts tables are Parquet partitioned by ``createdAt``.

Incremental loads keep a ledger of loaded files beside the table.  A batch is
written first and recorded in the ledger last, and readers only see batches
the ledger names, so a run stopped part-way leaves nothing visible and the
next run loads those files again: every accepted line lands exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.functions.dates import DEFAULT_TZ
from termsift.plans.terms import TextRules, terms_of_texts
from termsift.session import is_bounded, reliable_checkpoint
from termsift.sources import posts as P

POST_COLUMNS = ("tweetid", "createdAt", "text", "document", "latitude", "longitude")
MAX_BROADCAST_FILES = 1_000_000
# Parts of the index from post ids to days; a merge reads those of its posts. Fixed for the life of a table.
ID_BUCKETS = 64


def _with_document(posts: DataFrame, rules: TextRules) -> DataFrame:
    docs = terms_of_texts(posts, rules, key=("file_name", "line_no"))
    return docs.withColumn("document", T.encode("terms")).drop("terms")


def dump_posts(dump_lines: DataFrame, rules: TextRules, tz: str = DEFAULT_TZ) -> DataFrame:
    """Accepted dump lines as posts with file_name and line_no."""
    posts = _with_document(P.accepted_dump_posts(dump_lines, tz), rules)
    return posts.select("file_name", "line_no", *POST_COLUMNS)


def json_posts(json_lines: DataFrame, rules: TextRules, tz: str = DEFAULT_TZ) -> DataFrame:
    """Accepted crawler JSON lines as posts with file_name and line_no."""
    posts = _with_document(P.accepted_json_posts(json_lines, tz), rules)
    return posts.select("file_name", "line_no", *POST_COLUMNS)


def by_day(posts: DataFrame) -> DataFrame:
    """Group rows of each day into few files before a write partitioned by day.

    The rebalance is planned by adaptive execution: small days share a task
    and a very large day (an outbreak) is split over several tasks.
    """
    return posts.hint("rebalance", "createdAt")


def save_posts(posts: DataFrame, rejects: DataFrame | None, target: str) -> None:
    """Append posts (partitioned by createdAt) and the refused lines to ``target``."""
    by_day(posts).write.mode("append").partitionBy("createdAt").parquet(f"{target}/posts")
    if rejects is not None:
        rejects.write.mode("append").parquet(f"{target}/rejects")


def read_posts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/posts")


def domain_term_rows(marked_posts: DataFrame, rules: TextRules, domain: int) -> DataFrame:
    """(tweetid, keyword) of every marked post of one topic; no terms gives ',,'."""
    rows = marked_posts.where(F.col("domain") == domain).select(F.col("tweetid").cast("bigint"), "text")
    docs = terms_of_texts(rows, rules, key=None)
    return docs.select("tweetid", T.encode("terms").alias("keyword"))


def upsert_terms(spark: SparkSession, fresh: DataFrame, target: str, start: DataFrame | None = None) -> DataFrame:
    """Give every post of ``fresh`` (tweetid, keyword) one row in the term table at ``target``, its new list.

    All other rows stay, repeats included.  The first call begins the table with the rows of
    ``start``.  The new table lies beside the old one and counts once the ledger names it, so a stopped run
    changes nothing, and readers of the old table are not disturbed.
    """
    done = loaded_files(spark, target, with_version=True).orderBy(F.col("version").desc()).first()
    stored = spark.read.parquet(f"{target}/terms/batch_id={done['batch_id']}") if done else start
    one = fresh.groupBy("tweetid").agg(F.min("keyword").alias("keyword"))
    kept = stored.join(one.select("tweetid"), "tweetid", "left_anti") if stored is not None else one.limit(0)
    batch_id = uuid.uuid4().hex
    kept.select("tweetid", "keyword").unionByName(one).write.parquet(f"{target}/terms/batch_id={batch_id}")
    commit_batch(spark.createDataFrame([(f"terms of {batch_id}",)], "file_name string"), target, batch_id)
    return spark.read.parquet(f"{target}/terms/batch_id={batch_id}")


# ------------------------------------------------------------- incremental

def _ledger_path(target: str) -> str:
    return f"{target}/_ledger"


def loaded_files(spark: SparkSession, target: str, with_version: bool = False) -> DataFrame:
    """(file_name, batch_id[, version]) of every committed batch (empty before the first)."""
    cols = ["file_name", "batch_id"] + (["version"] if with_version else [])
    try:
        return spark.read.parquet(_ledger_path(target)).select(*cols)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], "file_name string, batch_id string, version bigint") \
                .select(*cols)
        raise


def pending_files(lines: DataFrame, target: str) -> DataFrame:
    """Distinct file names of ``lines`` that no committed batch has loaded."""
    done = loaded_files(lines.sparkSession, target).select("file_name")
    return lines.select("file_name").distinct().join(done, "file_name", "left_anti")


def stage_batch(lines: DataFrame, files: DataFrame, load, target: str) -> str:
    """Load the lines of ``files`` into a new, not yet visible batch; return its id."""
    batch_id = uuid.uuid4().hex
    if is_bounded(files, MAX_BROADCAST_FILES):
        files = F.broadcast(files)
    chosen = lines.join(files, "file_name", "left_semi")
    posts, rejects = load(chosen)
    by_day(posts).write.mode("overwrite").partitionBy("createdAt") \
        .parquet(f"{target}/posts/batch_id={batch_id}")
    if rejects is not None:
        rejects.write.mode("overwrite").parquet(f"{target}/rejects/batch_id={batch_id}")
    return batch_id


def next_version(spark: SparkSession, target: str) -> int:
    row = loaded_files(spark, target, with_version=True).agg(F.max("version")).first()
    return int(row[0] or 0) + 1


def commit_batch(files: DataFrame, target: str, batch_id: str) -> None:
    """Record the batch's files in the ledger, which makes the batch visible."""
    version = next_version(files.sparkSession, target)
    (files.select("file_name").withColumn("batch_id", F.lit(batch_id))
     .withColumn("version", F.lit(version).cast("bigint"))
     .write.mode("overwrite").parquet(f"{_ledger_path(target)}/batch={batch_id}"))


def load_new_files(lines: DataFrame, load, target: str) -> str | None:
    """One incremental run: load every file not loaded before as one batch."""
    files = pending_files(lines, target).cache()
    if files.limit(1).count() == 0:
        return None
    batch_id = stage_batch(lines, files, load, target)
    commit_batch(files, target, batch_id)
    files.unpersist()
    return batch_id


def committed(spark: SparkSession, target: str, what: str = "posts") -> DataFrame:
    """Rows of committed batches only (orphans of stopped runs are ignored)."""
    batches = loaded_files(spark, target).select("batch_id").distinct()
    try:
        rows = spark.read.parquet(f"{target}/{what}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return rows.join(F.broadcast(batches) if is_bounded(batches, MAX_BROADCAST_FILES) else batches,
                     "batch_id", "left_semi").drop("batch_id")


def dump_loader(rules: TextRules, tz: str = DEFAULT_TZ):
    def load(lines: DataFrame):
        return dump_posts(lines, rules, tz), P.dump_line_rejects(lines)
    return load


def json_loader(rules: TextRules, tz: str = DEFAULT_TZ):
    def load(lines: DataFrame):
        return json_posts(lines, rules, tz), P.json_line_rejects(lines)
    return load


# ------------------------------------------------------------------ upsert

def merge_by_post(rows: DataFrame) -> DataFrame:
    """One row per tweetid from accepted rows (or from earlier merged rows).

    createdAt, text and document come from the smallest (createdAt, text,
    document) among its rows, coordinates from the smallest non-null pair,
    and n_seen adds up; all three are order-independent, so merging batches
    in any order gives the same table.
    """
    seen = F.col("n_seen") if "n_seen" in rows.columns else F.lit(1).cast("bigint")
    content = F.struct("createdAt", "text", "document")
    coords = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                    F.struct("latitude", "longitude"))
    merged = rows.groupBy("tweetid").agg(F.min(content).alias("_c"), F.min(coords).alias("_g"),
                                         F.sum(seen).cast("bigint").alias("n_seen"))
    return merged.select("tweetid", "_c.createdAt", "_c.text", "_c.document",
                         F.col("_g.latitude").alias("latitude"),
                         F.col("_g.longitude").alias("longitude"), "n_seen")


def _days_path(target: str) -> str:
    return f"{target}/_days"


def _current_days(spark: SparkSession, target: str) -> DataFrame | None:
    """(createdAt, batch_id) of the version of every day that is current."""
    ledger = loaded_files(spark, target, with_version=True).select("batch_id", "version").distinct()
    try:
        days = spark.read.parquet(_days_path(target)).select("createdAt", "batch_id")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    committed_days = days.join(ledger, "batch_id")
    latest = committed_days.groupBy("createdAt").agg(F.max_by("batch_id", "version").alias("batch_id"))
    return latest


def current_posts(spark: SparkSession, target: str, only: DataFrame | None = None) -> DataFrame | None:
    """The merged posts table: for every day, the rows of its latest committed version.

    Posts without a date count as a day of their own.  ``only`` names the days to read, if not all.
    """
    days = _current_days(spark, target)
    if days is None or days.limit(1).count() == 0:
        return None
    if only is not None:
        days = days.join(only.select(F.col("createdAt").alias("_day")), F.col("createdAt").eqNullSafe(F.col("_day")), "left_semi")
    rows = spark.read.parquet(f"{target}/days")
    # Both keys are partition columns, so the joins prune the folders they read.
    dated = rows.join(F.broadcast(days) if is_bounded(days, MAX_BROADCAST_FILES) else days,
                      ["createdAt", "batch_id"], "left_semi")
    undated = rows.where("createdAt is null").join(
        F.broadcast(days.where("createdAt is null").select("batch_id")), "batch_id", "left_semi")
    picked = dated.select(*rows.columns).unionByName(undated)
    return picked.select("tweetid", "createdAt", "text", "document", "latitude", "longitude", "n_seen")


def _id_bucket() -> Column:
    return F.pmod(F.xxhash64("tweetid"), F.lit(ID_BUCKETS)).cast("int")


def stored_days(spark: SparkSession, target: str, ids: DataFrame) -> DataFrame:
    """Days under which the merged table holds any of the posts ``ids`` (tweetid).

    An index beside the table keeps every post's day in buckets of post ids. Only the buckets of
    ``ids`` are read, of which there are at most ID_BUCKETS.
    """
    buckets = [r[0] for r in ids.select(_id_bucket()).distinct().collect()]
    versions = loaded_files(spark, target, with_version=True).select("batch_id", "version").distinct()
    index = spark.read.schema("tweetid bigint, createdAt date, batch_id string, bucket int").parquet(f"{target}/_ids")
    known = index.where(F.col("bucket").isin(buckets)).join(ids, "tweetid", "left_semi").join(F.broadcast(versions), "batch_id")
    # The day of the latest merge counts, which may be null.
    latest = known.groupBy("tweetid").agg(F.max(F.struct("version", "createdAt")).alias("_last"))
    return latest.select("_last.createdAt").distinct()


def upsert_posts(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    """Merge accepted rows (with file_name) into the posts table at ``target`` by tweetid.

    The table is partitioned by posting day.  A merge rewrites only the days it
    touches: the days of its new rows and the days where any of its post ids
    already live (see :func:`stored_days`).  Files already merged
    are skipped, so merging the same input again changes nothing; the merged
    days become current when the merge's ledger entry is written.
    """
    files = pending_files(rows, target).cache()
    if files.limit(1).count() == 0:
        files.unpersist()
        return current_posts(spark, target)
    new = rows.join(F.broadcast(files) if is_bounded(files, MAX_BROADCAST_FILES) else files,
                    "file_name", "left_semi").select(*POST_COLUMNS).persist()
    parts = new.withColumn("n_seen", F.lit(1).cast("bigint"))
    ids = new.select("tweetid").distinct()
    touched = new.select("createdAt")
    if _current_days(spark, target) is not None:
        touched = reliable_checkpoint(touched.union(stored_days(spark, target, ids)).distinct())
        parts = parts.unionByName(current_posts(spark, target, touched))
    batch_id = uuid.uuid4().hex
    merged = merge_by_post(parts).persist()
    by_day(merged).write.mode("overwrite").partitionBy("createdAt") \
        .parquet(f"{target}/days/batch_id={batch_id}")
    places = merged.join(ids, "tweetid", "left_semi").select("tweetid", "createdAt", _id_bucket().alias("bucket"))
    places.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/_ids/batch_id={batch_id}")
    # Every day that held one of the merged posts gets the new version, even if it is now empty.
    rewritten = touched.distinct().withColumn("batch_id", F.lit(batch_id))
    rewritten.write.mode("overwrite").parquet(f"{_days_path(target)}/batch={batch_id}")
    commit_batch(files, target, batch_id)
    merged.unpersist()
    new.unpersist()
    files.unpersist()
    return current_posts(spark, target)


def replace_documents(spark: SparkSession, changed: DataFrame, target: str) -> None:
    """Give posts of the merged table at ``target`` new term lists: rows (tweetid, createdAt, document).

    ``createdAt`` is the day under which the table holds the post.  Only those days are written again, and
    they become current together when the ledger names them.  Everything else about the posts stays.
    """
    days = reliable_checkpoint(changed.select("createdAt").distinct())
    if days.isEmpty():
        return
    fresh = changed.select("tweetid", F.col("document").alias("_new"))
    rows = current_posts(spark, target, days).join(fresh, "tweetid", "left")
    batch_id = uuid.uuid4().hex
    by_day(rows.withColumn("document", F.coalesce("_new", "document")).drop("_new")) \
        .write.partitionBy("createdAt").parquet(f"{target}/days/batch_id={batch_id}")
    days.withColumn("batch_id", F.lit(batch_id)).write.parquet(f"{_days_path(target)}/batch={batch_id}")
    commit_batch(spark.createDataFrame([(f"term lists of {batch_id}",)], "file_name string"), target, batch_id)
