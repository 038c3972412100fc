"""Column expressions for text: cleaning, tokens, tags, n-grams and encodings.

All of them are built-in Spark SQL expressions (Java regular expressions and
higher-order array functions), so they run inside whole-stage code generation
on the executors with no Python in the row path.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# An http link: a host of one to four dot-separated labels, or an empty host, or
# an IPv4 address, then a required slash and one run of ASCII letters and digits.
# Alternatives are tried in the order written (the middle one is empty).
LINK_PATTERN = r"http://(([a-zA-Z][-a-zA-Z0-9]*([.][a-zA-Z][-a-zA-Z0-9]*){0,3})||([0-9]{1,3}([.][0-9]{1,3}){3}))/[a-zA-Z0-9]*"
# A mention: '@' and any run of ASCII letters, digits, '_' or ':'.
MENTION_PATTERN = r"@[a-zA-Z0-9_:]*"
# A token is a maximal run of Unicode letters or a maximal run of decimal digits.
TOKEN_PATTERN = r"\p{L}+|\p{Nd}+"
HANGUL_PATTERN = r"\p{IsHangul}"
DIGITS_PATTERN = r"^\p{Nd}+$"
# Part-of-speech tags that mark a noun-like token (tested as substrings, so
# NNBC and NP+JKS qualify): common, proper and bound nouns, numerals, pronouns
# and foreign words.
NOUN_TAGS = ("NNG", "NNP", "NNB", "NR", "NP", "SL")
NOUN_TAG_PATTERN = "|".join(NOUN_TAGS)
MIN_TERM_LENGTH = 2
# Longer word lists are broadcast instead of written into the expression.
MAX_INLINE_WORDS = 20_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(text) -> Column:
    """Delete http links first, then @mentions; everything else is unchanged."""
    no_links = F.regexp_replace(_col(text), F.lit(LINK_PATTERN), F.lit(""))
    return F.regexp_replace(no_links, F.lit(MENTION_PATTERN), F.lit(""))


def token_surfaces(text) -> Column:
    """Ordered letter and digit runs of a text; null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def default_tag(surface: Column) -> Column:
    """Tag by script: Hangul -> NNG, digits -> SN, other letters -> SL."""
    return (F.when(surface.rlike(HANGUL_PATTERN), F.lit("NNG"))
            .when(surface.rlike(DIGITS_PATTERN), F.lit("SN"))
            .otherwise(F.lit("SL")))


def is_noun_like(surface: Column, tag: Column) -> Column:
    return (F.length(surface) >= MIN_TERM_LENGTH) & tag.rlike(NOUN_TAG_PATTERN)


def keep_nouns(tokens) -> Column:
    """Surfaces, in order, of tokens of two or more characters with a noun-like tag."""
    kept = F.filter(_col(tokens), lambda t: is_noun_like(t["surface"], t["tag"]))
    return F.transform(kept, lambda t: t["surface"])


def _listed_udf(words: list[str]):
    """An Arrow UDF that tells which strings of an array are among ``words``, which are broadcast."""
    shared = SparkSession.active().sparkContext.broadcast(words)
    kept: dict = {}

    @F.arrow_udf("array<boolean>")
    def listed(strings: pa.Array) -> pa.Array:
        if not kept:
            kept["words"] = pa.array(shared.value, pa.string())
        found = pc.is_in(strings.flatten(), value_set=kept["words"])
        return pa.ListArray.from_arrays(pc.subtract(strings.offsets, strings.offsets[0]), found, mask=strings.is_null())

    return listed


def only_listed(items, strings, words: list[str], listed: bool = True) -> Column:
    """Elements of ``items`` whose string at the same place of ``strings`` is among ``words``, or isn't; for long lists."""
    return F.filter(F.zip_with(_col(items), _listed_udf(words)(_col(strings)), lambda x, found: F.when(found == listed, x)),
                    lambda x: x.isNotNull())


def drop_words(terms, words: list[str]) -> Column:
    """Drop elements exactly equal to any of ``words``; order and repeats stay."""
    if not words:
        return _col(terms)
    if len(words) > MAX_INLINE_WORDS:
        return only_listed(terms, terms, words, listed=False)
    return F.filter(_col(terms), lambda t: ~t.isin(words))


def ngrams(terms, n: int = 2) -> Column:
    """Unigrams, then joined (no separator) k-grams for k = 2..n, in order.

    m = 0 gives nothing and m = 1 gives the single term.  For 1 < m < k a
    k-gram window is the whole list, emitted once, as a sliding window that
    is longer than the list yields one short window.
    """
    t = _col(terms)
    m = F.size(t)
    parts = [t]
    for k in range(2, n + 1):
        full = F.transform(F.sequence(F.lit(1), m - k + 1), _window_joiner(t, k))
        grams = (F.when(m >= k, full)
                 .when(m > 1, F.array(F.array_join(t, "")))
                 .otherwise(F.array().cast("array<string>")))
        parts.append(grams)
    out = F.concat(*parts) if len(parts) > 1 else t
    return F.when(m <= 1, t).otherwise(out)


def _window_joiner(t: Column, k: int):
    def join_window(start: Column) -> Column:
        return F.array_join(F.slice(t, start, k), "")
    return join_window


def bigrams(terms) -> Column:
    """Unigrams followed by each adjacent pair joined with no separator."""
    return ngrams(terms, 2)


def encode(terms) -> Column:
    """',' + terms joined by ',' + ','; no terms gives ',,'."""
    return F.concat(F.lit(","), F.array_join(_col(terms), ","), F.lit(","))


def decode(document) -> Column:
    """Split an encoded or comma-separated term list, dropping empty pieces."""
    pieces = F.split(_col(document), ",", -1)
    return F.coalesce(F.filter(pieces, lambda x: x != ""), F.array().cast("array<string>"))


def label_of_line(line) -> Column:
    """Characters before the first comma or the first tab (the whole line if neither)."""
    return F.regexp_extract(_col(line), r"^[^,\t]*", 0)


def text_of_line(line) -> Column:
    """The second tab-separated field, or null when the line has no tab."""
    return F.get(F.split(_col(line), "\t", -1), 1)


def explode_values(df, array_col, out: str, *keep):
    """One row per non-null element of ``array_col`` (empty arrays give none).

    Uses an outer explode plus a null filter: a plain explode makes the
    optimizer add ``size(array) > 0`` below earlier projections, which would
    evaluate an expensive array expression twice (and inside lambdas that read
    it, once per element).
    """
    src = F.col(array_col) if isinstance(array_col, str) else array_col
    exploded = df.select(*keep, F.explode_outer(src).alias(out))
    return exploded.where(F.col(out).isNotNull())


def using_staged(staged, expr: Column) -> Column:
    """``expr`` evaluated on rows where the staged column ``staged`` is not null.

    A staged column read only inside a lambda would be inlined back into the
    lambda by the optimizer and then recomputed for every element; reading it
    once more outside the lambda keeps it computed once per row.
    """
    c = F.col(staged) if isinstance(staged, str) else staged
    return F.when(c.isNotNull(), expr)

