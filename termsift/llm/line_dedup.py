"""Repeated and nearly repeated lines across documents, by built-in SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.columns import let
from termsift.llm.quality_rules import WORD
from termsift.session import reliable_checkpoint

#: Shorter lines go for exact copies only, since one word is too large a part of them.
LEAST_WORDS = 5
#: Scripts that don't set words apart, and the characters a line of them needs to have near copies.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
LEAST_CHARACTERS = 10
#: Bits that stand for a set of lines in every task: 16 MB at most, however many lines there are.
FILTER_BITS = 1 << 27


def _spaced() -> Column:
    """A line's words with single spaces between them; its characters, if its script sets no words apart."""
    line = F.col("line")
    uneven = line.startswith(" ") | line.endswith(" ")
    for blank in ("  ", "\t", "\x0b", "\f", "\r"):
        uneven = uneven | line.contains(blank)
    even = F.when(uneven, F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " "))).otherwise(line)
    whole = ~line.contains(" ") & (F.length("line") >= LEAST_CHARACTERS) & line.rlike(UNSPACED)
    return F.when(whole, F.trim(F.regexp_replace(line, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*", "$1 "))).otherwise(even)


def _lines(docs: DataFrame) -> DataFrame:
    """``(h, place, line)`` of all lines that aren't blank: hash, struct of ``doc_id, text_hash, line_no``, and text."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                        F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(WORD)).select(F.xxhash64("line").alias("h"), F.struct("doc_id", "text_hash", "line_no").alias("place"), "line"))


def _counted(lines: DataFrame) -> DataFrame:
    """``lines`` with their words, ``spaced``, and how many they are, ``n``."""
    spaces = F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.lit(" "), F.lit("")))
    return lines.withColumn("spaced", _spaced()).withColumn("n", spaces + 1)


def _perhaps_among(rows: DataFrame, others: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` that have a partner in ``others``, and few more, so that little is shuffled for the join that follows."""
    bit = F.xxhash64(*on).bitwiseAND(FILTER_BITS - 1)
    bits = (others.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("at")).repartition("bucket")
            .groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bits), (F.bitmap_bucket_number(bit) == F.col("bucket")) & (F.getbit(byte, (at % 8).cast("int")) == 1), "left_semi")


def _half(n: Column) -> Column:
    """Words in a half of a line of ``n`` words, in steps: most lines have as many as lines with a word less."""
    return (F.floor(n / 4) * 2).cast("int")


def _half_keys() -> Column:
    """Hashes of a line's start, its end and, where they differ, those of a line with a word less; null otherwise.

    An edit in the first half of the shorter of two lines leaves the end of both as it is,
    and the other way round; a line may be the shorter one or the one with a word more.
    """
    part = lambda words: F.call_function("substring_index", F.col("spaced"), F.lit(" "), words)
    keys = lambda half: [F.xxhash64(F.lit("start"), part(half)), F.xxhash64(F.lit("end"), part(-half))]
    half, less = _half(F.col("n")), _half(F.col("n") - 1)
    return F.array(*keys(half), *[F.when(less != half, key) for key in keys(less)])


def _variants(codes: Column, begin: Column, end: Column) -> Column:
    """Hash of an array, then those of it without its element ``begin``, ... ``end``, each as the shorter array's own hash."""
    return F.concat(F.array(F.xxhash64(codes)), F.transform(F.sequence(begin, end), lambda i: F.xxhash64(
        F.slice(codes, F.lit(1), i), F.slice(codes, i + 2, F.size(codes)))))


def _one_edit(a: Column, b: Column) -> Column:
    """True if two arrays of words differ by at most one inserted, deleted or replaced word."""
    longest = F.greatest(F.size(a), F.size(b))

    def alike(x: Column, y: Column) -> Column:
        first = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(first == 0, longest).otherwise(first - 1)

    return alike(a, b) + alike(F.reverse(a), F.reverse(b)) >= longest - 1


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places ``(doc_id, text_hash, line_no)`` of lines that an earlier line equals or nearly equals.

    Blank lines stay. Lines of five or more words are near if one word inserted, deleted or
    replaced turns one into the other, whatever white space stands between the words. In scripts
    without spaces, characters take the place of words in lines of ten or more.

    Lines that share neither half with another line can't be near one. The others emit a hash of
    all their words and of each variant with one word left out of the half that isn't shared:
    lines that share a variant from the same place differ by a replaced word, and a variant that
    is itself a line differs by an inserted one. Each line is held against the earliest of these
    only, so no group is paired out, and the word-by-word check of the pairs follows.

    Earlier means a smaller id, then an earlier line; null ids come first. Lines are
    judged on the input, whether or not the earlier one stays. Rows that repeat id and
    text count as one document.
    """
    lines = _lines(docs)
    keys = [f"k{k}" for k in range(4)]
    found = reliable_checkpoint(
        _counted(lines).select("h", "place", F.when(F.col("n") >= LEAST_WORDS, _half_keys()).alias("keys"))
        .select("h", "place", *[F.col("keys")[k].alias(key) for k, key in enumerate(keys)])
        .groupBy("h").agg(F.min("place").alias("first"), F.max("place").alias("last"), *[F.first(key).alias(key) for key in keys])
        .select("h", "first", (F.col("first") < F.col("last")).alias("repeated"), *keys))
    keyed = found.where("k0 is not null").select("h", F.posexplode(F.array(*keys)).alias("k", "key")).where("key is not null")
    shared = keyed.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1").select("key")
    partners = reliable_checkpoint(keyed.join(shared, "key").groupBy("h").agg(
        F.bool_or(F.col("k") % 2 == 0).alias("same_start"), F.bool_or(F.col("k") % 2 == 1).alias("same_end")))
    likely = reliable_checkpoint(_perhaps_among(found.select("h", "first"), partners, ["h"]).join(partners, "h"))

    codes = F.transform(F.split("spaced", " "), lambda word: F.xxhash64(word))
    half = _half(F.col("n") - 1)
    words = reliable_checkpoint(
        _counted(_perhaps_among(lines.withColumnRenamed("place", "first"), likely, ["h", "first"]).join(likely, ["h", "first"])
                 .groupBy("h", "first", "same_start", "same_end").agg(F.first("line").alias("line")))
        .select("h", "first", "spaced", F.when(F.col("same_end"), 0).otherwise(half).alias("begin"),
                F.when(F.col("same_start"), F.col("n") - 1).otherwise(F.col("n") - half - 1).alias("end"))
        .select("h", "first", "spaced", "begin", let(codes, lambda codes: _variants(codes, F.col("begin"), F.col("end"))).alias("variants")))
    # The word left out is number i; -1 stands for the whole line.
    variants = words.select("h", "begin", F.posexplode("variants").alias("k", "variant")).select(
        "h", "variant", F.when(F.col("k") == 0, -1).otherwise(F.col("begin") + F.col("k") - 1).alias("i"))
    several = variants.groupBy("variant").agg(F.count("*").alias("lines")).where("lines > 1").select("variant")
    members = reliable_checkpoint(variants.join(several, "variant").join(words.select("h", "first"), "h")
                                  .select("variant", "i", F.struct("first", "h").alias("member")))
    alike = Window.partitionBy("variant")
    whole = F.min(F.when(F.col("i") == -1, F.col("least"))).over(alike)
    earliest = members.groupBy("variant", "i").agg(F.min("member").alias("least")).select(
        "variant", "i", F.when(F.col("i") == -1, F.min("least").over(alike)).otherwise(F.least("least", whole)).alias("earlier"))
    pairs = (members.join(earliest, ["variant", "i"]).groupBy(F.col("member.h").alias("later")).agg(F.min("earlier").alias("earlier"))
             .select("later", F.col("earlier.h").alias("other")).where("later <> other"))
    texts = words.select("h", "spaced")
    near = (pairs.join(texts.alias("a"), F.col("later") == F.col("a.h")).join(texts.alias("b"), F.col("other") == F.col("b.h"))
            .where(_one_edit(F.split("a.spaced", " "), F.split("b.spaced", " "))).select(F.col("later").alias("h"), F.lit(True).alias("near")))
    gone = found.where("repeated").select("h", "first").join(near, "h", "full")
    return (lines.select("h", "place").join(gone, "h")
            .where(F.coalesce("near", F.lit(False)) | (F.col("first") < F.col("place"))).select("place.*"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs``, all rows and columns, with the lines of :func:`repeated_lines` taken out of ``text``.

    A long column ``_removed_lines`` counts them. Null texts stay null; a text whose
    every line is repeated becomes empty.
    """
    gone = (repeated_lines(docs).groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("_lines"))
            .select(F.col("doc_id").alias("_gone_id"), F.col("text_hash").alias("_gone_hash"), "_lines"))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_lines", i))
    joined = docs.join(gone, F.col("doc_id").cast("long").eqNullSafe(F.col("_gone_id")) & (F.xxhash64("text") == F.col("_gone_hash")), "left")
    return joined.select(*[
        F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text") if name == "text" else docs[name]
        for name in docs.columns], F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("_removed_lines"))


def deduplicated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_removed, text)`` of every document without its repeated lines."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", F.col("_removed_lines").alias("n_removed"), "text")
