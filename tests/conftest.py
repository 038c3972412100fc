import math
import os
import tempfile

import duckdb
import pytest

from termsift.session import local_session

TABLES = ("corpus_lines", "dump_lines", "tweet_json_lines", "marked_posts", "stored_terms",
          "word_lists", "tagger_lexicon", "vocab_lines", "morpheme_dictionary")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app_name="termsift-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termsift-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_sql(con, sql):
    return con.execute(sql).fetchall()


def assert_same_rows(got, want, digits=6):
    g = sorted((_norm(r, digits) for r in got), key=repr)
    w = sorted((_norm(r, digits) for r in want), key=repr)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
