"""Text to terms: the standard extraction job and its raw-line variant.

``extract_terms`` cleans each text, splits and tags it, keeps noun-like tokens,
drops stop words and appends joined bigrams.  Everything is one narrow pass per
document after a single hash partitioning on the document key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.operators import text as ops
from termsift.sources.corpus import read_labeled_corpus
from termsift.sources.lists import STOPWORD_LIST, word_list_values

TRAIN_FILE = "train.txt"
HELDOUT_FILE = "heldout.txt"


@dataclass
class TextRules:
    """What term extraction needs besides the text: stop words and a tagger lexicon."""

    stopwords: list[str]
    lexicon: DataFrame | None = None
    ngram: int = 2

    @classmethod
    def from_tables(cls, word_lists: DataFrame, lexicon: DataFrame | None) -> "TextRules":
        return cls(stopwords=word_list_values(word_lists, STOPWORD_LIST), lexicon=lexicon)


def noun_terms(docs: DataFrame, rules: TextRules, text_col: str = "text",
               key: tuple[str, ...] | list[str] | None = ("doc_id",),
               clean: bool = True, out: str = "terms") -> DataFrame:
    """Add ``out`` = noun-like tokens minus stop words, before n-grams."""
    if clean:
        docs = docs.withColumn("_clean", T.clean(text_col))
        src = "_clean"
    else:
        src = text_col
    tokens = ops.tokenize_corpus(docs, rules.lexicon, text_col=src, key=key, out="_tokens")
    terms = T.drop_words(T.keep_nouns("_tokens"), rules.stopwords)
    return tokens.withColumn(out, terms).drop("_tokens", "_clean")


def terms_of_texts(docs: DataFrame, rules: TextRules, text_col: str = "text",
                   key: tuple[str, ...] | list[str] | None = ("doc_id",),
                   out: str = "terms") -> DataFrame:
    """Add ``out`` = the standard term list of each text (null text: no terms)."""
    with_nouns = noun_terms(docs, rules, text_col=text_col, key=key, out="_nouns")
    return with_nouns.withColumn(out, T.ngrams("_nouns", rules.ngram)).drop("_nouns")


def extract_terms(corpus_lines: DataFrame, rules: TextRules,
                  file_name: str = TRAIN_FILE) -> DataFrame:
    """Documents (doc_id, label, terms) of one labelled corpus file."""
    corpus = read_labeled_corpus(corpus_lines, file_name).select("doc_id", "label", "text")
    return terms_of_texts(corpus, rules).select("doc_id", "label", "terms")


def extract_unigrams(corpus_lines: DataFrame, rules: TextRules,
                     file_name: str = TRAIN_FILE) -> DataFrame:
    """Whole raw lines tokenised with no cleaning and no bigrams.

    ``encoded`` is each term followed by a comma; no terms gives ''.
    """
    lines = (corpus_lines.where(F.col("file_name") == file_name)
             .select(F.col("line_no").cast("bigint").alias("doc_id"), "line"))
    terms = noun_terms(lines, rules, text_col="line", clean=False)
    encoded = F.array_join(F.transform("terms", lambda t: F.concat(t, F.lit(","))), "")
    return terms.select("doc_id", "terms", encoded.alias("encoded"))
