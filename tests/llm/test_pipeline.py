"""The whole corpus pipeline on texts that each stage has to act on, made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n):
    return ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def _store(spark, folder, docs, items):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect_and_a_stopped_run_goes_on(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    footer, item, long = _words(rng, 12), _words(rng, 30), _words(rng, 3000)
    texts = {k: " ".join(_words(rng, 80)) for k in range(30)}
    texts[5] += "\n" + " ".join(footer)
    texts[9] += "\n" + " ".join(footer)
    texts[30] = " ".join(long)
    texts[31] = " ".join([*long[:500], "other", *long[501:900], "words", *long[901:]])
    texts |= {32: "too short", 33: None, 34: " ".join(_words(rng, 40) + item + _words(rng, 40))}
    folder = tmp_path.as_uri()
    _store(spark, folder, [(k, text, "en", "made up", len(text or "")) for k, text in texts.items()], [(1, " ".join(item)), (2, None)])

    begun = []

    def counted(name, stage):
        def call(*arguments):
            begun.append(name)
            if begun.count(name) == 1 and name == "decontamination":
                raise RuntimeError("stopped")
            return stage(*arguments)
        return name, call

    names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*stage) for stage in corpus_pipeline.STAGES])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, folder, f"{folder}/run")
    pieces = corpus_pipeline.run(spark, folder, f"{folder}/run").collect()
    assert begun == [*names[:4], *names[3:]]

    assert {p.doc_id for p in pieces} == set(range(31))
    lengths = {p.doc_id: p.doc_tokens for p in pieces}
    assert all(sum(p.length for p in pieces if p.doc_id == k) == n for k, n in lengths.items())
    stored = corpus_pipeline._stored(spark, f"{folder}/run/line-dedup-finished")
    left = {r.doc_id: (r.text, r.n_chars) for r in spark.read.parquet(stored).where("doc_id in (5, 9)").collect()}
    assert left[5] == (texts[5], len(texts[5]))
    assert left[9] == (texts[9].split("\n")[0], len(texts[9].split("\n")[0]))


def test_no_documents(spark, tmp_path):
    _store(spark, tmp_path.as_uri(), [], [])
    assert corpus_pipeline.run(spark, tmp_path.as_uri()).count() == 0
