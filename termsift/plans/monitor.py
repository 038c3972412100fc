"""Monitoring views over loaded posts: daily term trends, spikes, compound
mentions, duplicate deliveries, relevant-post counts and sketch-based summaries.

Every view is a grouped aggregation keyed by day and/or term with map-side
partial aggregation; per-term windows only span that term's days, which are
bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.operators import scoring as S
from termsift.operators.classify import NaiveBayesModel, classify
from termsift.operators.components import connected_components
from termsift.operators.matrix import PRESENT, with_present_terms
from termsift.session import is_bounded, reliable_checkpoint

APPROX_RSD = 0.01
QUANTILE_ACCURACY = 100_000
# Grid cells of a day that are sent to every task.
MAX_BROADCAST_CELLS = 1_000_000


def post_terms(posts: DataFrame) -> DataFrame:
    """Posts with ``terms`` decoded from their stored term list."""
    return posts.withColumn("terms", T.decode("document"))


def daily_term_trends(posts: DataFrame) -> DataFrame:
    """(day, term, n_posts, mentions) from one row per post."""
    with_tf = S.with_term_frequencies(post_terms(posts).select("createdAt", "terms"))
    pairs = T.explode_values(with_tf, "_tt", "_tt", "createdAt")
    return (pairs.groupBy(F.col("createdAt").alias("day"), F.col("_tt.term").alias("term"))
            .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("_tt.tf").alias("mentions")))


def term_spike_alerts(trends: DataFrame, first_day, last_day, min_posts: int = 20,
                      factor: float = 5.0) -> DataFrame:
    """Days where a term's post count is >= min_posts and >= factor x its daily mean.

    The mean is over every day from first_day to last_day, zero days included.
    """
    n_days = (last_day - first_day).days + 1
    per_term = Window.partitionBy("term")
    avg = F.sum("n_posts").over(per_term).cast("double") / F.lit(float(n_days))
    scored = trends.withColumn("avg", avg)
    return (scored.where((F.col("n_posts") >= min_posts) & (F.col("n_posts") >= F.lit(factor) * F.col("avg")))
            .select("day", "term", "n_posts", "avg"))


def compound_mentions_daily(posts: DataFrame, compounds: list[str]) -> DataFrame:
    """(day, compound, n_posts): posts whose terms include a dictionary compound."""
    if not compounds:
        return posts.select(F.col("createdAt").alias("day"), F.lit(None).cast("string").alias("compound"),
                            F.lit(0).cast("bigint").alias("n_posts")).limit(0)
    dictionary = F.array(*[F.lit(w) for w in compounds])
    found = post_terms(posts).select("createdAt", F.array_intersect("terms", dictionary).alias("_hit"))
    hits = T.explode_values(found, "_hit", "compound", "createdAt")
    return hits.groupBy(F.col("createdAt").alias("day"), "compound") \
        .agg(F.count(F.lit(1)).alias("n_posts"))


def relevant_posts_daily(posts: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """(day, n_posts, n_relevant, share) with the naive Bayes prediction per post."""
    scored = classify(post_terms(posts), model)
    daily = scored.groupBy(F.col("createdAt").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("predicted") == "p").alias("n_relevant"))
    return daily.withColumn("share", F.col("n_relevant") / F.col("n_posts"))


def _log_likelihood(c: Column, n: Column) -> Column:
    """c ln(c/n) + (n-c) ln((n-c)/n), with 0 ln 0 = 0."""
    part = lambda k: F.when(k > 0, k * F.log(k / n)).otherwise(0.0)
    return part(c) + part(n - c)


def _located(posts: DataFrame, cells_per_degree: int) -> DataFrame:
    """(day, cell_y, cell_x, terms) of the posts with valid coordinates."""
    placed = posts.where("latitude between -90 and 90 and longitude between -180 and 180")
    cell_y, cell_x = (F.floor(F.col(c) * cells_per_degree).cast("int") for c in ("latitude", "longitude"))
    return post_terms(placed).select(F.col("createdAt").alias("day"), cell_y.alias("cell_y"), cell_x.alias("cell_x"), "terms")


def outbreak_hotspots(posts: DataFrame, model: NaiveBayesModel, cells_per_degree: int = 4) -> DataFrame:
    """(day, cell_y, cell_x, n_posts, n_relevant, score) of every grid cell with posts on a day.

    Counts are those of the cell and the eight around it.  The score is the
    log-likelihood ratio of a higher share of relevant posts there than
    elsewhere on that day, 0 if the share isn't higher.  Posts without valid
    coordinates are left out; undated posts form a day of their own.  Posts are
    counted by cell first, so only cells are shuffled again.
    """
    scored = classify(_located(posts, cells_per_degree), model)
    cells = scored.groupBy("day", F.col("cell_y").alias("y"), F.col("cell_x").alias("x")).agg(
        F.count("*").alias("n"), F.count_if(F.col("predicted") == "p").alias("c"))
    day = Window.partitionBy("day")
    totals = cells.withColumns({"all_n": F.sum("n").over(day), "all_c": F.sum("c").over(day)})
    steps = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    around = totals.withColumn("step", F.explode(steps)).groupBy(
        "day", (F.col("y") + F.col("step.y")).alias("cell_y"), (F.col("x") + F.col("step.x")).alias("cell_x"), "all_n", "all_c").agg(
        F.sum("n").alias("n_posts"), F.sum("c").alias("n_relevant"),
        F.max((F.col("step.y") == 0) & (F.col("step.x") == 0)).alias("has_posts"))
    n, c, all_n, all_c = (F.col(k) for k in ("n_posts", "n_relevant", "all_n", "all_c"))
    ratio = _log_likelihood(c, n) + _log_likelihood(all_c - c, all_n - n) - _log_likelihood(all_c, all_n)
    score = F.when(c * all_n > all_c * n, F.round(ratio, 6)).otherwise(0.0)
    return around.where("has_posts").select("day", "cell_y", "cell_x", "n_posts", "n_relevant", score.alias("score"))


def _linked_cells(hot: DataFrame) -> DataFrame:
    """(day, cell_y, cell_x, incident) of hot cells; linked ones share the least cell of their incident."""
    steps = [(t, y, x) for t in (0, 1) for y in (-1, 0, 1) for x in (-1, 0, 1) if (t, y, x) > (0, 0, 0)]
    cell = F.struct("day", "cell_y", "cell_x")
    near = F.array(*[F.struct(F.date_add("day", t).alias("day"), (F.col("cell_y") + y).alias("cell_y"),
                              (F.col("cell_x") + x).alias("cell_x")) for t, y, x in steps])
    pairs = hot.select(cell.alias("a"), F.explode(near).alias("b"))
    links = pairs.select("a", "b.*").join(hot, ["day", "cell_y", "cell_x"], "left_semi").select("a", cell.alias("b"))
    groups = connected_components(links).select("node.*", "component")
    return hot.join(groups, ["day", "cell_y", "cell_x"], "left").select(
        "day", "cell_y", "cell_x", F.coalesce("component", cell).alias("incident"))


def outbreak_incidents(posts: DataFrame, model: NaiveBayesModel, least_score: float = 2.0,
                       cells_per_degree: int = 4) -> DataFrame:
    """(first_day, cell_y, cell_x, last_day, n_hot, n_posts, n_relevant, top_term) of every local outbreak.

    Hot cells are those that :func:`outbreak_hotspots` scores ``least_score`` or more on a known day.  Cells that
    touch in place and lie at most a day apart belong to one incident, also through others.  An incident is named by
    its least cell on its first day, and counts the posts located in its own cells.  ``top_term``
    is the model term that most of its relevant posts contain, the least one of equals, or null if there is none.
    """
    scored = outbreak_hotspots(posts, model, cells_per_degree)
    hot = reliable_checkpoint(scored.where(F.col("day").isNotNull() & (F.col("score") >= least_score)).select("day", "cell_y", "cell_x"))
    cells = reliable_checkpoint(_linked_cells(hot))
    courses = cells.groupBy("incident").agg(F.max("day").alias("last_day"), F.count("*").alias("n_hot"))
    inside = _located(posts, cells_per_degree).join(
        F.broadcast(cells) if is_bounded(cells, MAX_BROADCAST_CELLS) else cells, ["day", "cell_y", "cell_x"])
    judged = with_present_terms(classify(inside, model), model.vocab)
    # One entry per post without a term counts the posts; those with a term count the relevant posts that hold it.
    relevant = F.col("predicted") == "p"
    held = F.when(relevant, F.col(PRESENT)).otherwise(F.array().cast("array<string>"))
    entries = judged.select("incident", relevant.alias("relevant"), F.explode(
        F.concat(F.array(F.lit(None).cast("string")), held)).alias("term"))
    counts = entries.groupBy("incident", "term").agg(F.count("*").alias("n"), F.count_if("relevant").alias("c"))
    whole = F.col("term").isNull()
    found = counts.groupBy("incident").agg(
        F.max(F.when(whole, F.col("n"))).alias("n_posts"), F.max(F.when(whole, F.col("c"))).alias("n_relevant"),
        F.min(F.when(~whole, F.struct((-F.col("n")).alias("n"), "term"))).alias("top"))
    return courses.join(found, "incident").select(
        F.col("incident.day").alias("first_day"), "incident.cell_y", "incident.cell_x", "last_day", "n_hot",
        "n_posts", "n_relevant", F.col("top.term").alias("top_term"))


def duplicate_post_report(rows: DataFrame) -> DataFrame:
    """(tweetid, n_rows, n_files, n_texts) for posts accepted more than once."""
    report = rows.groupBy("tweetid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct("text").alias("n_texts"))
    return report.where(F.col("n_rows") > 1)


def approx_distinct_terms_per_day(posts: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """(day, n_posts, est_terms): HyperLogLog++ estimate of distinct terms per day."""
    with_terms = post_terms(posts)
    counts = with_terms.groupBy(F.col("createdAt").alias("day")).agg(F.count(F.lit(1)).alias("n_posts"))
    terms = T.explode_values(with_terms, F.array_distinct("terms"), "term", "createdAt")
    est = terms.groupBy(F.col("createdAt").alias("day")).agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("est_terms"))
    return counts.join(est, "day", "left").select(
        "day", "n_posts", F.coalesce("est_terms", F.lit(0.0)).alias("est_terms"))


def top_terms_by_count(posts: DataFrame, k: int = 100) -> DataFrame:
    """(term, est_cf) of the k most frequent terms (exact counts; zero error)."""
    occ = T.explode_values(post_terms(posts), "terms", "term")
    counts = occ.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("est_cf"))
    return counts.orderBy(F.col("est_cf").desc(), F.col("term").asc()).limit(k)


def df_quantiles(counts: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999),
                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(q, est_df, n_terms): approximate quantiles of document frequency."""
    row = counts.agg(F.percentile_approx("df", list(probabilities), accuracy).alias("qs"),
                     F.count(F.lit(1)).alias("n_terms"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in probabilities]).alias("q"),
                         F.col("qs").alias("est"))
    return row.select(F.explode(pairs).alias("p"), "n_terms").select(
        F.col("p.q").alias("q"), F.col("p.est").cast("bigint").alias("est_df"), "n_terms")


def distinct_posters_per_day(posts: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """(day, n_posts, est_users): exact distinct posts and estimated distinct accounts."""
    return posts.groupBy(F.col("createdAt").alias("day")).agg(
        F.count_distinct("tweetid").alias("n_posts"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users"))
