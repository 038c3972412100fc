"""Continuous versions of the jobs over files that land in a folder.

Each landed file holds raw lines (file_name, line_no, line) as Parquet.  The
queries use Spark's file source and checkpointed sinks, so a query stopped and
started again with the same checkpoint folder neither loses nor repeats rows.

* :func:`extract_terms_stream` and :func:`heldout_matrix_stream` are
  stateless: each line is handled on its own.
* :func:`ingest_json_stream` keeps one row per post id: each micro-batch
  keeps its first copy of a post and skips posts already stored, looking only
  in the date partitions of its posts.
* :func:`daily_term_counts_stream` counts distinct posts per day and term
  with a watermark, so state for closed days is dropped; each micro-batch
  writes the counts it changed and the last value per key is the result.
* :func:`classify_posts_stream` scores each accepted post with a fixed model.
* :func:`hourly_posts_stream` keeps which posts each hour had and which of them are relevant;
  :func:`outbreak_alarms` turns that into alarms at any time, also while the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.functions.dates import DEFAULT_TZ
from termsift.operators.classify import NaiveBayesModel, classify
from termsift.operators.matrix import binary_matrix
from termsift.plans.terms import TRAIN_FILE, TextRules, terms_of_texts
from termsift.sources import corpus as corpus_src
from termsift.sources import posts as P

LINES_SCHEMA = "file_name string, line_no bigint, line string"
# Copies of a post arrive up to 10 days after it was posted; keep a margin.
LATE_POSTS = "12 days"
HOUR_MS = 3_600_000
# An alarm compares an hour with the week before it.
WEEK_HOURS = 168
ALARM_FACTOR = 3
ALARM_POSTS = 5
CRAWL_HOUR_PATTERN = r"_([0-9]{10})_"


def crawl_time(file_name, fallback=None):
    """Crawl hour encoded in a crawler file name (``tw_<yyyyMMddHH>_...``), else ``fallback``.

    Arrival order follows crawl time, unlike post time: a re-crawled copy of
    a recent post can sit in an older file.  Watermarks therefore run on crawl
    time, so one early copy cannot make later posts look late.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    hour = F.regexp_extract(c, CRAWL_HOUR_PATTERN, 1)
    parsed = F.when(hour != "", F.try_to_timestamp(hour, F.lit("yyyyMMddHH")))
    return F.coalesce(parsed, fallback) if fallback is not None else parsed


def read_landed_lines(spark: SparkSession, landing: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of (file_name, line_no, line) rows from Parquet files landing in ``landing``."""
    return (spark.readStream.schema(LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run(query_writer, available_now: bool = True):
    if available_now:
        query_writer = query_writer.trigger(availableNow=True)
    query = query_writer.start()
    query.awaitTermination()
    return query


def extract_terms_stream(spark: SparkSession, landing: str, rules: TextRules, output: str,
                         checkpoint: str, file_name: str = TRAIN_FILE, available_now: bool = True):
    """Standard term extraction of labelled lines as they land (doc_id, label, terms)."""
    lines = read_landed_lines(spark, landing)
    corpus = corpus_src.read_labeled_corpus(lines, file_name).select("doc_id", "label", "text")
    docs = terms_of_texts(corpus, rules, key=None).select("doc_id", "label", "terms")
    writer = (docs.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def heldout_matrix_stream(spark: SparkSession, landing: str, rules: TextRules, vocab: list[str],
                          output: str, checkpoint: str, file_name: str = "heldout.txt",
                          available_now: bool = True):
    """Binary feature rows of landing labelled lines over a fixed vocabulary."""
    lines = read_landed_lines(spark, landing)
    corpus = corpus_src.read_labeled_corpus(lines, file_name).select("doc_id", "label", "text")
    docs = terms_of_texts(corpus, rules, key=None)
    rows = binary_matrix(docs, vocab).select("doc_id", "label", "features")
    writer = (rows.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def _stored_posts(spark: SparkSession, output: str):
    try:
        return spark.read.parquet(output)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _ids_of_days(stored: DataFrame, batch: DataFrame, day: str, batch_id: int) -> DataFrame:
    """Ids that earlier micro-batches stored on the days of ``batch``, or without a day.

    ``day`` and ``batch_id`` are partition columns, so only those folders are read.
    """
    earlier = stored.where(F.col("batch_id") != batch_id)
    same_day = earlier.join(batch.select(day).distinct(), day, "left_semi")
    return same_day.select("tweetid").union(earlier.where(F.col(day).isNull()).select("tweetid")).distinct()


def ingest_json_stream(spark: SparkSession, landing: str, rules: TextRules, output: str,
                       rejects: str, checkpoint: str, tz: str = DEFAULT_TZ,
                       available_now: bool = True):
    """One posts row per tweetid (first_file = the first file holding a copy).

    Each micro-batch keeps the first copy of each post it holds and drops
    posts the table already has.  That lookup reads only the date partitions
    of the batch's posts (all copies of a post share its date), so it stays
    bounded however late a copy arrives, and no streaming state is kept.
    Each batch writes under its own id, so a replayed batch overwrites
    itself instead of adding rows.
    """
    def save(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        P.json_line_rejects(batch).write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")
        accepted = P.accepted_json_posts(batch, tz)
        first = accepted.groupBy("tweetid").agg(
            F.min(F.struct("file_name", "line_no", "createdAt", "text")).alias("_f"))
        first = first.select("tweetid", F.col("_f.file_name").alias("first_file"),
                             "_f.createdAt", "_f.text").persist()
        stored = _stored_posts(spark, output)
        if stored is not None:
            first = first.join(_ids_of_days(stored, first, "createdAt", batch_id), "tweetid", "left_anti")
        docs = terms_of_texts(first, rules, key=None)
        out = docs.select("tweetid", "createdAt", "text", T.encode("terms").alias("document"),
                          "first_file")
        out.write.mode("overwrite").partitionBy("createdAt").parquet(f"{output}/batch_id={batch_id}")
        first.unpersist()
        batch.unpersist()

    lines = read_landed_lines(spark, landing)
    writer = lines.writeStream.foreachBatch(save).option("checkpointLocation", f"{checkpoint}/posts")
    return _run(writer, available_now)


def read_stream_posts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("tweetid", "createdAt", "text", "document", "first_file")


def daily_term_counts_stream(spark: SparkSession, posts_dir: str, output: str, checkpoint: str,
                             available_now: bool = True):
    """Distinct posts per (day, term) from a stream of deduplicated posts.

    Counts are kept per (posting day, term, watermark day), where the
    watermark day is the earlier of the posting day and the first crawl day,
    so state for a day is dropped once the watermark (LATE_POSTS behind) passes
    it and a post up to 10 days late still counts in its own day.  Each
    micro-batch appends the counts it changed under its id.
    """
    posts = (spark.readStream.schema("tweetid long, text string, document string, first_file string, "
                                     "batch_id long, createdAt date")
             .parquet(posts_dir))
    day_ts = F.col("createdAt").cast("timestamp")
    first_crawl = F.date_trunc("day", crawl_time("first_file", day_ts))
    with_terms = posts.select(day_ts.alias("day_ts"), F.least(day_ts, first_crawl).alias("wm_day"),
                              F.array_distinct(T.decode("document")).alias("terms"))
    counts = (T.explode_values(with_terms.withWatermark("wm_day", LATE_POSTS), "terms", "term",
                               "day_ts", "wm_day")
              .groupBy("day_ts", "wm_day", "term").agg(F.count(F.lit(1)).alias("n_posts")))

    def save(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(save)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_daily_term_counts(spark: SparkSession, output: str) -> DataFrame:
    """The final count per (day, term): the value of the latest micro-batch that changed it."""
    updates = spark.read.parquet(output)
    latest = updates.groupBy("day_ts", "wm_day", "term").agg(
        F.max_by("n_posts", "batch_id").alias("n_posts"))
    return latest.groupBy(F.to_date("day_ts").alias("day"), "term").agg(
        F.sum("n_posts").cast("bigint").alias("n_posts"))


def classify_posts_stream(spark: SparkSession, landing: str, rules: TextRules,
                          model: NaiveBayesModel, output: str, checkpoint: str,
                          tz: str = DEFAULT_TZ, available_now: bool = True):
    """Score each accepted crawler line with a fixed naive Bayes model."""
    lines = read_landed_lines(spark, landing)
    accepted = P.accepted_json_posts(lines, tz)
    docs = terms_of_texts(accepted, rules, key=None)
    scored = classify(docs, model).select("file_name", "line_no", "tweetid", "score", "predicted")
    writer = (scored.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def hourly_posts_stream(spark: SparkSession, landing: str, rules: TextRules, model: NaiveBayesModel,
                        output: str, checkpoint: str, tz: str = DEFAULT_TZ, available_now: bool = True):
    """Count each post once, in the hour it was posted, however late or often it arrives.

    The posts seen are stored by day with their hour and relevance, so a batch compares its
    posts with those days only.  Beside them each batch leaves its counts by hour. A
    replayed batch replaces what it wrote before.
    """
    def save(batch: DataFrame, batch_id: int) -> None:
        accepted = P.accepted_json_posts(batch, tz, with_user=True)
        first = accepted.groupBy("tweetid").agg(
            F.min(F.struct("file_name", "line_no", "createdAt", "epoch_ms", "text")).alias("_f"))
        first = first.select("tweetid", "_f.createdAt", "_f.epoch_ms", "_f.text").persist()
        stored = _stored_posts(spark, f"{output}/posts")
        new = first if stored is None else first.join(_ids_of_days(stored, first, "createdAt", batch_id), "tweetid", "left_anti")
        hour = F.floor(F.col("epoch_ms") / HOUR_MS).cast("long") * HOUR_MS
        posts = classify(terms_of_texts(new, rules, key=None), model).select(
            "tweetid", "createdAt", hour.alias("hour_ms"), (F.col("predicted") == "p").alias("relevant"))
        path = f"{output}/posts/batch_id={batch_id}"
        posts.write.mode("overwrite").partitionBy("createdAt").parquet(path)
        counts = spark.read.schema(posts.schema).parquet(path).groupBy("hour_ms").agg(
            F.count("*").alias("n_posts"), F.count_if("relevant").alias("n_relevant"))
        counts.write.mode("overwrite").parquet(f"{output}/hours/batch_id={batch_id}")
        first.unpersist()

    writer = read_landed_lines(spark, landing).writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def outbreak_alarms(spark: SparkSession, output: str) -> DataFrame:
    """(hour_ms, n_posts, n_relevant, week_before, alarm) of every hour with posts so far.

    An hour raises an alarm when it has at least ALARM_POSTS relevant posts and ALARM_FACTOR
    times the hourly mean of the week before.  The first week only serves for
    comparison.  A late post corrects its own hour and the week that follows.
    """
    hours = spark.read.parquet(f"{output}/hours").groupBy("hour_ms").agg(
        F.sum("n_posts").alias("n_posts"), F.sum("n_relevant").alias("n_relevant"))
    # One row an hour: few enough to be put in order by one task.
    order = Window.orderBy("hour_ms")
    before = F.coalesce(F.sum("n_relevant").over(order.rangeBetween(-WEEK_HOURS * HOUR_MS, -1)), F.lit(0))
    start = F.min("hour_ms").over(order)
    alarm = ((F.col("hour_ms") - start >= WEEK_HOURS * HOUR_MS) & (F.col("n_relevant") >= ALARM_POSTS)
             & (F.col("n_relevant") * WEEK_HOURS >= ALARM_FACTOR * F.col("week_before")))
    return hours.withColumn("week_before", before).withColumn("alarm", alarm)
