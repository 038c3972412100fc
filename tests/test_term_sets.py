"""Shared term sets against every possible set, and text files read in splits."""

import random
from itertools import combinations

from termsift.plans.term_sets import frequent_term_sets
from termsift.sources.corpus import lines_from_text_files


def test_sets_of_any_size(spark):
    rng = random.Random(9)
    docs = [(rng.choice(["p", "n", None]), rng.choices(["b", "a", "A", "가", "c", "d", "e"], k=rng.randint(0, 9))) for _ in range(60)]
    docs += [("p", ["x1", "x2", "x3", "x4", "x5", "x6"])] * 6
    expected = {}
    words = sorted({w for _, terms in docs for w in terms})
    for size in range(2, len(words) + 1):
        for some in combinations(words, size):
            labels = [label for label, terms in docs if set(some) <= set(terms)]
            if len(labels) >= 6:
                expected[",".join(some)] = (size, len(labels), labels.count("p"))
    frame = spark.createDataFrame(docs, "label string, terms array<string>")
    found = {r["terms"]: tuple(r)[1:] for r in frequent_term_sets(frame, least_documents=6).collect()}
    assert found == expected and "x1,x2,x3,x4,x5,x6" in found
    assert frequent_term_sets(frame.limit(0)).count() == 0


def test_text_files_are_read_in_splits(spark, tmp_path):
    contents = {"pre_a": [f"line {k} " + "é" * (k % 50) for k in range(5000)], "pre_b": ["", "one\r", ""], "pre_c": [], "other": ["x"]}
    for name, lines in contents.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines), newline="")
    (tmp_path / "pre_d").write_text("no newline at the end")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = lines_from_text_files(spark, str(tmp_path), "pre*")
        rows = sorted(map(tuple, found.collect()))
        splits = spark.read.text(str(tmp_path / "pre_a")).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert splits > 5
    assert rows == sorted([(name, k, line) for name, lines in contents.items() if name != "other" for k, line in enumerate(lines, 1)]
                          + [("pre_d", 1, "no newline at the end")])
