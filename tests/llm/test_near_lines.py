"""Near copies of lines, against every pair of them."""

import random
import re
import subprocess
import sys
from pathlib import Path

from termsift.llm import line_dedup


def _units(line):
    if " " not in line and len(line) >= line_dedup.LEAST_CHARACTERS and re.search("[一-鿿ぁ-ヿ]", line):
        return [c for c in line if not c.isspace()]
    return re.findall(r"[^\x20\x09-\x0D]+", line)


def _near(a, b):
    """At most one unit inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len)
    if len(a) < line_dedup.LEAST_WORDS or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def test_every_near_copy_goes(spark):
    rng = random.Random(8)
    lines = []
    for _ in range(400):
        if lines and rng.random() < 0.5:
            units = _units(rng.choice(lines)) or ["x"]
            for _ in range(rng.choice((0, 1, 1, 2))):
                at = rng.randrange(len(units))
                units[at:at + rng.randrange(2)] = rng.sample(["new", "a", "b"], rng.randrange(2))
                units = units or ["x"]
        else:
            units = rng.choices(["a", "b", "c", "d", "é", "字"], k=rng.randint(1, 12))
        lines.append(rng.choice((" ", " ", "\t", "  ", " \r")).join(units) + rng.choice(("", "", " ", "\r")))
    # Made-up lines of a script without spaces: whole, with one character replaced, with one more, and too short for near copies.
    lines += ["今日は市場で魚を買いました", "今日は市場で肉を買いました", "今日は市場で肉を買いましたよ", "魚を買う", "肉を買う", "v1.2.3-alpha", "v1.2.4-alpha"]
    docs = spark.createDataFrame([(k // 5, k) for k in range(len(lines))], "doc_id long, k int").toPandas()
    texts = {doc: "\n".join(lines[k] for k in rows) for doc, rows in docs.groupby("doc_id")["k"]}
    found = line_dedup.repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    units = [_units(line) for line in lines]
    gone = {k for k, line in enumerate(lines) if units[k] and any(lines[j] == line or _near(units[j], units[k]) for j in range(k))}
    assert {r["doc_id"] * 5 + r["line_no"] for r in found.collect()} == gone
    assert 100 < len(gone) < 400


_MEASURED = """
import json, random, sys
from pathlib import Path
from pyspark.sql import SparkSession
from termsift.llm import line_dedup

folder = Path(sys.argv[1])
spark = SparkSession.builder.config(map={
    "spark.master": "local[2]", "spark.ui.enabled": "false", "spark.driver.host": "127.0.0.1", "spark.sql.shuffle.partitions": "4",
    "spark.checkpoint.dir": f"file://{folder}/shared", "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{folder}/events",
    "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false"}).getOrCreate()
rng = random.Random(4)
lines = [[f"{rng.randrange(10**6):x}" for _ in range(40)] for _ in range(6000)]
for k in range(0, 6000, 3):
    lines[k + 1] = [*lines[k][:30], "new", *lines[k][31:]]
texts = ["\\n".join(" ".join(line) for line in lines[k:k + 3]) for k in range(0, 6000, 3)]
spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/docs")
found = line_dedup.repeated_lines(spark.read.parquet(f"{folder}/docs")).count()
spark.stop()
events = [json.loads(line) for log in (folder / "events").iterdir() if log.suffix != ".crc" for line in log.open()]
shuffled = sum(e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"] for e in events if e["Event"] == "SparkListenerTaskEnd")
print(found, shuffled / sum(map(len, texts)))
"""


def test_near_copies_are_found_without_shuffling_many_times_the_text(tmp_path):
    """Two of three made-up lines are near copies of each other, so most lines emit their variants."""
    (tmp_path / "events").mkdir()
    run = subprocess.run([sys.executable, "-c", _MEASURED, str(tmp_path)], cwd=Path(__file__).parents[2], capture_output=True, text=True, check=True)
    found, ratio = run.stdout.split()[-2:]
    assert int(found) == 2000
    assert float(ratio) < 6
