"""Per-document text operators: clean, tokenize and tag, filter, stop words,
n-grams, compound merging and term-list encoding.

Documents are rows; each operator adds or replaces one array column and never
shuffles, except tokenisation with a tagger lexicon (a broadcast join that
finds overridden tokens, regrouped on the document key with no further
exchange because the documents are first hash-partitioned on that key).
A lexicon small enough to broadcast is looked up in place instead.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.session import shuffle_partitions

# A tagger lexicon up to this many entries is broadcast to every executor.
MAX_BROADCAST_LEXICON = 2_000_000
ROW_KEY = "_row"


def clean_text(docs: DataFrame, text_col: str = "text", out: str = "clean") -> DataFrame:
    """Add ``out`` = text with http links and then @mentions deleted."""
    return docs.withColumn(out, T.clean(text_col))


def with_row_key(docs: DataFrame, key: list[str] | tuple[str, ...] | None) -> tuple[DataFrame, list[str]]:
    """Use ``key`` as the document key, or number the rows when there is none."""
    if key:
        return docs, list(key)
    return docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), [ROW_KEY]


def _lexicon_udf(spark, lexicon_rows: list):
    """A scalar Arrow UDF mapping an array of surfaces to their lexicon tags (or null).

    The lexicon travels as a broadcast variable; each Python worker builds its
    Arrow key and tag arrays once and looks tokens up with a vectorised hash
    lookup over the flattened batch, so no row-at-a-time Python runs.
    """
    shared = spark.sparkContext.broadcast(
        ([r[0] for r in lexicon_rows], [r[1] for r in lexicon_rows]))
    cache: dict = {}

    @F.arrow_udf("array<string>")
    def lexicon_tags(surfaces: pa.Array) -> pa.Array:
        if "keys" not in cache:
            keys, tags = shared.value
            cache["keys"] = pa.array(keys, pa.string())
            cache["tags"] = pa.array(tags, pa.string())
        flat = surfaces.flatten()
        found = pc.take(cache["tags"], pc.index_in(flat, value_set=cache["keys"]))
        offsets = pc.subtract(surfaces.offsets, surfaces.offsets[0])
        return pa.ListArray.from_arrays(offsets, found, mask=surfaces.is_null())

    return lexicon_tags


_LEXICONS: dict = {}


def _shared_lexicon(spark, lex: DataFrame):
    """The lookup UDF of a lexicon, kept while the lexicon's rows stay the same.

    Returns None when the lexicon is too large to broadcast.
    """
    rows = sorted(lex.limit(MAX_BROADCAST_LEXICON + 1).collect(), key=str)
    key = (spark.sparkContext.applicationId, hashlib.sha256(repr(rows).encode()).digest())
    if key not in _LEXICONS:
        _LEXICONS.clear()
        _LEXICONS[key] = _lexicon_udf(spark, rows) if len(rows) <= MAX_BROADCAST_LEXICON else None
    return _LEXICONS[key]


def _tagged(surfaces: Column, lexicon_tags: Column | None) -> Column:
    if lexicon_tags is None:
        return F.transform(surfaces, lambda s: F.struct(
            s.alias("surface"), T.default_tag(s).alias("tag")))
    return F.zip_with(surfaces, lexicon_tags, lambda s, t: F.struct(
        s.alias("surface"), F.coalesce(t, T.default_tag(s)).alias("tag")))


def tokenize_corpus(docs: DataFrame, lexicon: DataFrame | None = None, text_col: str = "clean",
                    key: list[str] | tuple[str, ...] | None = ("doc_id",),
                    out: str = "tokens") -> DataFrame:
    """Add ``out`` = ordered array<struct<surface, tag>> of letter and digit runs.

    A token's tag is the lexicon tag of the identical surface, else NNG when it
    holds Hangul, SN when it is digits, else SL.  This stands in for a
    morphological tagger: particles are not split from nouns.

    A lexicon of up to MAX_BROADCAST_LEXICON entries is looked up in place
    (no shuffle); a larger one is joined on the exploded tokens instead.
    """
    surfaces = T.token_surfaces(text_col)
    if lexicon is None:
        return docs.withColumn(out, _tagged(surfaces, None))
    lex = lexicon.select("surface", "tag")
    lookup = _shared_lexicon(docs.sparkSession, lex)
    if lookup is not None:
        with_surfaces = docs.withColumn("_surfaces", surfaces)
        return (with_surfaces
                .withColumn(out, _tagged(F.col("_surfaces"), lookup(F.col("_surfaces"))))
                .drop("_surfaces"))
    return _tokenize_by_join(docs, lex, surfaces, key, out)


def _tokenize_by_join(docs: DataFrame, lex: DataFrame, surfaces: Column,
                      key, out: str) -> DataFrame:
    """Lexicon lookup for a lexicon too large to broadcast: explode, join, regroup."""
    spark = docs.sparkSession
    given_key = list(key) if key else None
    docs, keys = with_row_key(docs, given_key)
    base = docs.repartition(shuffle_partitions(spark), *keys).withColumn("_surfaces", surfaces)
    lex = lex.select(F.col("surface").alias("_surface"), F.col("tag").alias("_tag"))
    hits = (base.select(*keys, F.posexplode("_surfaces").alias("_pos", "_surface"))
            .join(lex, "_surface")
            .groupBy(*keys)
            .agg(F.map_from_entries(F.collect_list(F.struct("_pos", "_tag"))).alias("_over")))
    tagged = base.join(hits.hint("shuffle_hash"), keys, "left")
    over = F.col("_over")
    tokens = F.transform(
        F.col("_surfaces"),
        lambda s, i: F.struct(
            s.alias("surface"),
            F.coalesce(F.when(over.isNotNull(), F.try_element_at(over, i)),
                       T.default_tag(s)).alias("tag")))
    result = tagged.withColumn(out, tokens).drop("_over", "_surfaces")
    return result if given_key else result.drop(ROW_KEY)


def filter_tokens(docs: DataFrame, tokens_col: str = "tokens", out: str = "terms") -> DataFrame:
    """Add ``out`` = surfaces of noun-like tokens of two or more characters."""
    return docs.withColumn(out, T.keep_nouns(tokens_col))


def remove_stopwords(docs: DataFrame, stopwords: list[str], terms_col: str = "terms",
                     out: str = "terms") -> DataFrame:
    """Drop terms exactly equal to a stop word (case-sensitive); order and repeats stay."""
    return docs.withColumn(out, T.drop_words(terms_col, stopwords))


def expand_ngrams(docs: DataFrame, n: int = 2, terms_col: str = "terms",
                  out: str = "terms") -> DataFrame:
    """Unigrams followed by joined k-grams, k = 2..n."""
    return docs.withColumn(out, T.ngrams(terms_col, n))


def encode_terms(docs: DataFrame, terms_col: str = "terms", out: str = "document") -> DataFrame:
    """Add ``out`` = ',t1,t2,...,' (',,' for no terms)."""
    return docs.withColumn(out, T.encode(terms_col))


def merge_compounds(docs: DataFrame, words: list[str], n: int = 2, terms_col: str = "terms",
                    out: str = "terms") -> DataFrame:
    """Replace dictionary compounds found among adjacent tokens.

    Each n-wide window of the original tokens (a shorter non-empty list is one
    window) whose concatenation is in the dictionary emits that compound,
    overlaps included, and consumes the first remaining occurrence, by value,
    of each of its parts.  After all matches an occurrence survives exactly
    when its rank among equal tokens exceeds the number of times its value was
    consumed, which is what the last step tests.  Result: compounds in window
    order, then the surviving tokens in their original order.

    Intermediate arrays are separate columns so that lambdas read them in O(1).
    """
    if not words:
        return docs.withColumn(out, F.col(terms_col))
    t = F.col("_toks")
    m = F.size(t)
    staged = docs.withColumn("_toks", F.col(terms_col))
    windows = (F.when(m >= n, F.transform(F.sequence(F.lit(1), F.greatest(m - n + 1, F.lit(1))),
                                          lambda i: F.slice(t, i, n)))
               .when(m > 0, F.array(t))
               .otherwise(F.array().cast("array<array<string>>")))
    if len(words) > T.MAX_INLINE_WORDS:
        staged = staged.withColumn("_windows", windows).withColumn("_joined", F.transform("_windows", lambda w: F.array_join(w, "")))
        staged = staged.withColumn("_matched", T.only_listed("_windows", "_joined", words)).drop("_windows", "_joined")
    else:
        staged = staged.withColumn("_matched", F.filter(windows, lambda w: F.array_join(w, "").isin(words)))
    staged = staged.withColumn("_parts", F.flatten("_matched"))
    parts = F.col("_parts")
    survivors = F.filter(
        t,
        lambda x, i: ~F.array_contains(parts, x)
        | (F.size(F.filter(F.slice(t, 1, i + 1), lambda y: y == x))
           > F.size(F.filter(parts, lambda p: p == x))))
    merged = F.when(F.size("_matched") == 0, t).otherwise(
        F.concat(F.transform("_matched", lambda w: F.array_join(w, "")), survivors))
    return staged.withColumn(out, merged).drop("_toks", "_matched", "_parts")
