"""Quality rules on whole texts, by built-in SQL functions alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.columns import let, total
from termsift.session import is_bounded, reliable_checkpoint

SPACE, WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent
#: Character classes outside white space; bytes beyond ASCII and all other characters are two more.
CLASSES = ["[A-Z]", "[0-9]", "[#*$%&|<>]", "[.,:;]", "[!?]"]
SYMBOLS = 2
#: Frequent short words of English, German, French and Spanish.
COMMON_WORDS = ("the of and to in is that was der die und den von zu das mit "
                "le la les et du une que est el los las un por con para de").split()
#: All texts are compared with a language that has this share of all words, so there are at most
#: a hundred; those of a smaller language are compared with their own one besides.
LEAST_LANGUAGE_SHARE = 0.01
#: Documents and words that a language needs, beside the judged document, to be compared with.
LEAST_REFERENCE = {"docs": 2, "words": 200}
#: Smaller languages that are sent to all tasks; more are joined by a shuffle.
BROADCAST_LANGUAGES = 10_000
#: Greatest Jensen-Shannon distances from the nearest language, for characters and for words,
#: each with the fewest words of a text whose histogram is large enough to judge by.
MOST_DISTANT = {"classes": (0.29, 40), "common": (0.24, 100)}


def _repeated_words(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once."""
    def places(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return total(F.transform(at, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))).cast("long")))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        let(let(ordered, places), covered))


def with_text_counts(docs: DataFrame, histograms_only: bool = False, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``_counts`` of what the rules look at; a null text counts as empty.

    ``classes`` and ``common`` are histograms of characters and of words; the last
    bin holds those outside all classes and the list of common words.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.col("_words")
    hashes = F.col("_hashes")
    split = docs.withColumn("_text", text).withColumn(
        "_words", F.array_remove(F.split("_text", SPACE + "+"), "")).withColumns({
            "_hashes": F.transform(words, lambda word: F.xxhash64(word)),
            "_common": F.concat(F.lit(" "), F.array_join(F.filter(words, lambda word: word.isin(COMMON_WORDS)), "  "), F.lit(" ")),
            "_chars": F.length(F.replace("_text", F.lit(" "), F.lit(""))).cast("long") - F.regexp_count("_text", F.lit(r"[\x09-\x0D]")),
            "_classes": F.array(*[F.regexp_count("_text", F.lit(pattern)).cast("long") for pattern in CLASSES],
                                (F.octet_length("_text") - F.length("_text")).cast("long")),
            "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD)),
        })
    measured = split.withColumns({
        "_windows": F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0))),
                                lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)])),
        "_bins": F.array(*[((F.octet_length("_common") - F.octet_length(F.replace("_common", F.lit(f" {word} "), F.lit(""))))
                            / F.lit(len(word) + 2)).cast("long") for word in COMMON_WORDS]),
    })
    histograms = [
        F.size(words).cast("long").alias("n_words"),
        F.concat("_classes", F.array(F.greatest(F.col("_chars") - total(F.col("_classes")), F.lit(0)))).alias("classes"),
        F.concat("_bins", F.array(F.size(words) - total(F.col("_bins")))).alias("common")]
    numbers = [
        F.col("_chars").alias("word_chars"), F.col("_classes")[SYMBOLS].alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_windows")).alias("n_repeat_words")]
    counts = F.struct(*histograms, *([] if histograms_only else numbers))
    # Generated, since the fields of a plain struct would be computed again at each later mention.
    return measured.withColumn("_counts", F.explode(F.array(counts))).drop(
        "_text", "_words", "_hashes", "_common", "_chars", "_classes", "_lines", "_windows", "_bins")


def language_references(counted: DataFrame, lang_col: str = "lang") -> tuple[list[dict[str, list[float]]], DataFrame]:
    """Histograms of all texts of each language: a list of the large languages', as fractions, and ``(_lang, _own)`` of the others, as sums.

    Languages with too few documents or words to speak for any text have neither.
    """
    sizes = {"classes": len(CLASSES) + 2, "common": len(COMMON_WORDS) + 1}
    counts = F.col("_counts")
    summed = [F.sum(counts[kind][k].cast("double")).alias(f"{kind}{k}") for kind, n in sizes.items() for k in range(n)]
    own = F.struct(F.col("_docs").alias("docs"), F.col("_n").alias("words"),
                   *[F.array(*[F.col(f"{kind}{k}") for k in range(n)]).alias(kind) for kind, n in sizes.items()])
    stored = reliable_checkpoint(
        counted.groupBy(F.col(lang_col).alias("_lang")).agg(F.sum(counts["n_words"]).alias("_n"), F.count("*").alias("_docs"), *summed)
        .withColumn("_all", F.sum("_n").over(Window.partitionBy(F.lit(0))))
        .where((F.col("_docs") > LEAST_REFERENCE["docs"]) & (F.col("_n") > LEAST_REFERENCE["words"]) & F.col("_lang").isNotNull())
        .select("_lang", (F.col("_n") >= F.col("_all") * LEAST_LANGUAGE_SHARE).alias("_large"), own.alias("_own")))
    others = stored.where(~F.col("_large")).select("_lang", "_own")
    if is_bounded(others, BROADCAST_LANGUAGES):
        others = F.broadcast(others)
    large = [row["_own"] for row in stored.where("_large").orderBy("_lang").collect()]
    return [{kind: [n / max(sum(own[kind]), 1.0) for n in own[kind]] for kind in sizes} for own in large], others


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of a histogram from a reference."""
    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        term = lambda x: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
        return term(p) + term(q)

    def distance(size: Column) -> Column:
        parts = F.zip_with(counts, reference, lambda n, q: part(n / size, q))
        return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))

    return let(F.greatest(total(counts), F.lit(1)).cast("double"), distance)


def _others_shares(all_texts: Column, one_text: Column) -> Column:
    """Histogram of a language without one of its texts, as fractions."""
    def shares(left: Column) -> Column:
        size = F.greatest(F.aggregate(left, F.lit(0.0), lambda a, b: a + b), F.lit(1.0))
        return let(size, lambda n: F.transform(left, lambda x: x / n))

    return let(F.zip_with(all_texts, one_text, lambda a, b: a - b), shares)


def verdict(references: list[dict[str, list[float]]]) -> tuple[Column, Column]:
    """Whether a text with ``_counts`` and ``_own`` fails the basic rules, and whether it stays.

    It fails with fewer than ten words or with over a fifth of them in repeated
    five-word windows. It stays if it doesn't fail and its histograms of characters and
    of words are both near those of a large language, or of the other texts in its own
    one if these are enough. A histogram of too short a text counts as near, and so does
    every one if no language of the corpus is large enough to be compared with.
    """
    counts, own = F.col("_counts"), F.col("_own")
    failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])

    def near(reference: dict[str, Column]) -> Column:
        return reduce(Column.__and__, [(counts["n_words"] < least) | (divergence(counts[kind], reference[kind]) <= most)
                                       for kind, (most, least) in MOST_DISTANT.items()])

    large = [near({kind: F.array(*map(F.lit, shares)) for kind, shares in reference.items()}) for reference in references]
    enough = (own["docs"] > LEAST_REFERENCE["docs"]) & (own["words"] - counts["n_words"] >= LEAST_REFERENCE["words"])
    of_own = F.when(enough, near({kind: _others_shares(own[kind], counts[kind]) for kind in MOST_DISTANT})).otherwise(F.lit(not references))
    return failed, ~failed & reduce(Column.__or__, [*large, of_own])


def _with_own(counted: DataFrame, others: DataFrame) -> DataFrame:
    """``counted`` with the histograms of each text's language in ``_own``, null for large languages."""
    return counted.join(others, counted["lang"] == others["_lang"], "left").drop("_lang")


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``."""
    counted = reliable_checkpoint(with_text_counts(docs.select("doc_id", "text", "lang")).drop("text"))
    references, others = language_references(counted)
    failed, kept = verdict(references)
    return _with_own(counted, others).select("doc_id", *[F.col("_counts")[name].alias(name) for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], failed.alias("base_failed"), kept.alias("kept"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, without the texts that the rules reject."""
    references, others = language_references(with_text_counts(docs.select("text", "lang"), histograms_only=True))
    _, kept = verdict(references)
    packed = docs.select(F.struct("*").alias("_row"), "text", "lang")
    return _with_own(with_text_counts(packed), others).where(kept).select("_row.*")
