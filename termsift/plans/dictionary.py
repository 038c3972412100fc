"""Keeping the morpheme dictionary and the stored posts in step with the language.

New foods, brands and places appear in posts before any dictionary knows them.
They show by the particles that follow them, can be proposed as nouns, and the
stored posts that hold them then get new term lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.operators.morphology import morphemes
from termsift.plans import ingest as IN
from termsift.session import collect_bounded, reliable_checkpoint

#: Letters and digits that belong to one written word, and words wholly in Hangul syllables.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"
SYLLABLES_PATTERN = "^[가-힣]+$"
#: Tags of the particles that follow nouns: case markers and auxiliary particles.
PARTICLE_TAG_PATTERN = "^J[KX]"
MAX_PARTICLES = 20_000
MIN_NOUN_LENGTH = 2
#: Context and cost under which a new noun enters the dictionary: that of a common noun.
NOUN_CONTEXT, NOUN_COST = 1, 3_000


def _readings(word: Column, particles: list[str]) -> Column:
    """Ways to read a word as a noun alone (empty particle) or with one particle after it."""
    lengths = F.array(*[F.lit(n) for n in sorted({0, *map(len, particles)})])
    size = F.length(word)
    cut = F.transform(lengths, lambda n: F.struct(
        F.substring(word, F.lit(1), size - n).alias("surface"), F.substring(word, size - n + 1, n).alias("particle")))
    return F.filter(cut, lambda r: (F.length(r["surface"]) >= MIN_NOUN_LENGTH) & r["particle"].isin("", *particles))


def propose_nouns(posts: DataFrame, dictionary: DataFrame, min_particles: int = 3) -> DataFrame:
    """(surface, n_particles, n_posts) of strings that behave like nouns but aren't in the dictionary.

    ``posts`` has one row per post with its ``text``.  A string of two or more Hangul syllables is
    proposed if words made of it and one particle occur with at least ``min_particles`` different
    particles.  ``n_posts`` counts the posts that have it alone or with a particle, each once.  Null and
    empty texts hold no words.  Readings are made distinct within their post, so one
    aggregation, combined before its shuffle, counts everything.
    """
    tagged = dictionary.where(F.col("tag").rlike(PARTICLE_TAG_PATTERN) & (F.col("surface") != ""))
    particles = [r[0] for r in collect_bounded(tagged.select("surface").distinct(), MAX_PARTICLES, "list of particles")]
    words = F.array_distinct(F.regexp_extract_all(T.clean("text"), F.lit(WORD_PATTERN), 0))
    hangul = posts.select(F.filter(words, lambda w: w.rlike(SYLLABLES_PATTERN)).alias("words"))
    read = hangul.select(F.flatten(F.transform("words", lambda w: _readings(w, particles))).alias("readings"))
    # One more entry per string, without a particle, stands for the post itself.
    after = F.filter("readings", lambda r: r["particle"] != "")
    posts_of = F.transform(F.array_distinct(F.transform("readings", lambda r: r["surface"])), lambda s: F.struct(
        s.alias("surface"), F.lit(None).cast("string").alias("particle")))
    entries = T.explode_values(read, F.concat(F.array_distinct(after), posts_of), "r")
    counts = entries.groupBy("r.surface", "r.particle").count()
    found = counts.groupBy("surface").agg(
        F.count("particle").alias("n_particles"), F.max(F.when(F.col("particle").isNull(), F.col("count"))).alias("n_posts"))
    return found.where(F.col("n_particles") >= min_particles).join(dictionary.select("surface").distinct(), "surface", "left_anti")


def with_nouns(dictionary: DataFrame, nouns: DataFrame) -> DataFrame:
    """The dictionary with each ``surface`` of ``nouns`` added as a common noun."""
    context = F.lit(NOUN_CONTEXT).cast("bigint")
    added = nouns.select("surface", F.lit("NNG").alias("tag"), context.alias("left_id"), context.alias("right_id"),
                         F.lit(NOUN_COST).cast("bigint").alias("cost"))
    return dictionary.select(*added.columns).unionByName(added)


def with_morpheme_terms(posts: DataFrame, dictionary: DataFrame, connections: DataFrame, stopwords: list[str],
                        out: str = "document") -> DataFrame:
    """Add ``out`` = the encoded term list of each ``text``, from nouns that the dictionary cuts out of its words."""
    cut = morphemes(posts.withColumn("_clean", T.clean("text")), dictionary, connections, text_col="_clean", out="_morphemes")
    nouns = cut.withColumn("_nouns", T.drop_words(T.keep_nouns("_morphemes"), stopwords))
    return nouns.withColumn(out, T.encode(T.bigrams("_nouns"))).drop("_clean", "_morphemes", "_nouns")


def retag_posts(spark: SparkSession, target: str, dictionary: DataFrame, connections: DataFrame,
                stopwords: list[str]) -> DataFrame:
    """Bring the term lists of the merged posts table at ``target`` up to date with a dictionary.

    Returns (tweetid, before, after) of the posts whose list changed.  Only the days of those posts are
    written again, and a second call with the same dictionary changes nothing.
    """
    stored = IN.current_posts(spark, target).select("tweetid", "createdAt", "text", "document")
    tagged = with_morpheme_terms(stored, dictionary, connections, stopwords, out="after")
    # A plain filter would be pushed below the tagging and cut every text again for each of its terms.
    change = F.when(~F.col("document").eqNullSafe(F.col("after")), F.struct(F.col("document").alias("before"), "after"))
    changed = reliable_checkpoint(
        T.explode_values(tagged, F.array(change), "change", "tweetid", "createdAt").select("tweetid", "createdAt", "change.*"))
    IN.replace_documents(spark, changed.select("tweetid", "createdAt", F.col("after").alias("document")), target)
    return changed.select("tweetid", "before", "after")
