"""Raw post sources: tab-separated dump files and crawler JSON lines.

Both readers keep every line's file name and line number, split each line
into raw string fields, and decide acceptance with a reason, so that the
loaders can quarantine bad lines instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.functions.dates import DEFAULT_TZ, local_date_of_epoch_ms, parse_long

DUMP_FIELDS = ("id", "lat", "lon", "time", "epoch_ms", "text")
DUMP_PREFIX = "pre"


def dump_files_filter() -> Column:
    """Files the dump loader reads: named ``pre*`` and not inside a subfolder."""
    name = F.col("file_name")
    return name.startswith(DUMP_PREFIX) & ~name.contains("/")


def split_dump_lines(dump_lines: DataFrame) -> DataFrame:
    """Dump lines of loader files with their tab fields (trailing empties kept)."""
    return (dump_lines.where(dump_files_filter())
            .select("file_name", F.col("line_no").cast("bigint").alias("line_no"),
                    F.split("line", "\t", -1).alias("fields")))


def _dump_reason() -> Column:
    fields = F.col("fields")
    return (F.when(F.size(fields) != 6, F.lit("field_count"))
            .when(parse_long(F.get(fields, 0)).isNull(), F.lit("bad_id"))
            .when(parse_long(F.get(fields, 4)).isNull(), F.lit("bad_epoch")))


def read_posts_tsv(dump_lines: DataFrame) -> DataFrame:
    """The six raw string fields of every six-field line of ``pre*`` files."""
    split = split_dump_lines(dump_lines).where(F.size("fields") == 6)
    return split.select("file_name", "line_no",
                        *[F.col("fields")[i].alias(name) for i, name in enumerate(DUMP_FIELDS)])


def dump_line_rejects(dump_lines: DataFrame) -> DataFrame:
    """Every refused dump line with its field count and the first failing test."""
    split = split_dump_lines(dump_lines).withColumn("reason", _dump_reason())
    return (split.where(F.col("reason").isNotNull())
              .select("file_name", "line_no", F.size("fields").cast("int").alias("n_fields"),
                      "reason"))


def _coordinates(lat: Column, lon: Column) -> tuple[Column, Column]:
    lat_d = lat.try_cast("double")
    lon_d = lon.try_cast("double")
    ok = (lat != "None") & lat_d.isNotNull() & lon_d.isNotNull()
    return F.when(ok, lat_d), F.when(ok, lon_d)


def normalize_posts(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Typed posts from raw dump fields: long id, local date, double coordinates."""
    lat, lon = _coordinates(F.col("lat"), F.col("lon"))
    return raw.select(
        "file_name", "line_no",
        parse_long("id").alias("tweetid"),
        local_date_of_epoch_ms(parse_long("epoch_ms"), tz).alias("createdAt"),
        "text",
        lat.alias("latitude"), lon.alias("longitude"),
    )


def accepted_dump_posts(dump_lines: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Accepted dump lines as typed posts (file_name, line_no, tweetid, createdAt,
    text, latitude, longitude)."""
    split = split_dump_lines(dump_lines).where(_dump_reason().isNull())
    f = F.col("fields")
    lat, lon = _coordinates(f[1], f[2])
    return split.select(
        "file_name", "line_no",
        parse_long(f[0]).alias("tweetid"),
        local_date_of_epoch_ms(parse_long(f[4]), tz).alias("createdAt"),
        f[5].alias("text"),
        lat.alias("latitude"), lon.alias("longitude"),
    )


# ---------------------------------------------------------------- JSON lines

def _json_fields(json_lines: DataFrame) -> DataFrame:
    """Parse each line once into a variant and pull the fields the loaders use.

    The parser ignores what follows a complete value, so the line is parsed inside
    brackets, where only one object and blanks leave exactly one element.  A line
    that closes the brackets itself must also parse inside braces.
    """
    v = F.expr("""CASE WHEN line NOT RLIKE '[}]\\\\s*\\\\]' OR try_parse_json(concat('{"v":', line, '}')) IS NOT NULL
                  THEN try_parse_json(concat('[', line, ']')) END""")
    parsed = json_lines.select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"),
        v.alias("v"), F.col("line").rlike(r"^\s*\{").alias("is_object_text"))

    def get(path: str, typ: str = "string") -> Column:
        return F.expr(f"try_variant_get(v, '{path}', '{typ}')")

    def plain(path: str) -> Column:
        """A string as it is and a number in decimal digits, without exponent."""
        digits = F.regexp_replace(get(path, "double").cast("decimal(38,6)").cast("string"), r"\.?0+$", "")
        return F.when(kind(path) == "DOUBLE", digits).otherwise(get(path))

    def kind(path: str) -> Column:
        return F.expr(f"schema_of_variant(try_variant_get(v, '{path}', 'variant'))")

    one = F.col("v").isNotNull() & F.expr("try_variant_get(v, '$[1]', 'variant')").isNull()
    fields = F.struct(
        "file_name", "line_no",
        (one & F.col("is_object_text")).alias("is_object"),
        plain("$[0]._id").alias("id"),
        get("$[0].created_at").alias("time"),
        plain("$[0].msg_create_at_forlong").alias("epoch_ms"),
        get("$[0].text").alias("text"),
        kind("$[0].text").alias("text_kind"),
        plain("$[0].user.id").alias("user_id"),
    )
    # Generated, so that a later filter on the fields doesn't parse the line again.
    return parsed.select(F.inline(F.array(fields)))


def read_posts_json(json_lines: DataFrame) -> DataFrame:
    """id, created_at, epoch milliseconds and decoded text of each line as strings.

    Numbers come back as their decimal text; a missing or null field is null,
    and a line that is not one complete JSON object gives four nulls.
    """
    f = _json_fields(json_lines)
    ok = F.col("is_object")
    return f.select("file_name", "line_no",
                    *[F.when(ok, F.col(c)).alias(c) for c in ("id", "time", "epoch_ms", "text")])


def _json_reason() -> Column:
    return (F.when(~F.col("is_object"), F.lit("not_json"))
            .when(parse_long("id").isNull(), F.lit("no_id"))
            .when(parse_long("epoch_ms").isNull(), F.lit("no_time"))
            .when(F.col("text").isNull() | (F.col("text_kind") != "STRING"), F.lit("no_text")))


def json_line_rejects(json_lines: DataFrame) -> DataFrame:
    """Every refused JSON line with the first failing test."""
    f = _json_fields(json_lines).withColumn("reason", _json_reason())
    return f.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def accepted_json_posts(json_lines: DataFrame, tz: str = DEFAULT_TZ,
                        with_user: bool = False) -> DataFrame:
    """Accepted JSON lines as typed posts with null coordinates."""
    f = _json_fields(json_lines).where(_json_reason().isNull())
    cols = [
        "file_name", "line_no",
        parse_long("id").alias("tweetid"),
        local_date_of_epoch_ms(parse_long("epoch_ms"), tz).alias("createdAt"),
        "text",
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
    ]
    if with_user:
        cols += [parse_long("epoch_ms").alias("epoch_ms"), parse_long("user_id").alias("user_id")]
    return f.select(*cols)


def read_dump_folder(spark, path: str) -> DataFrame:
    """(file_name, line_no, line) of the ``pre*`` files directly inside a dump folder."""
    from termsift.sources.corpus import lines_from_text_files
    return lines_from_text_files(spark, path, name_glob=DUMP_PREFIX + "*")



def read_json_folder(spark, path: str) -> DataFrame:
    """(file_name, line_no, line) of the crawler JSON files in a folder."""
    from termsift.sources.corpus import lines_from_text_files
    return lines_from_text_files(spark, path)
