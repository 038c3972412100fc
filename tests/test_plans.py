"""Physical plans have the shape the library relies on at scale."""

import contextlib
import io

from termsift.operators import contingency as C
from termsift.operators import matrix as MX
from termsift.operators import scoring as S
from termsift.plans.terms import TextRules, extract_terms
from termsift.tables import table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _docs(spark, folder):
    rules = TextRules.from_tables(table(spark, folder, "word_lists"), table(spark, folder, "tagger_lexicon"))
    return extract_terms(table(spark, folder, "corpus_lines"), rules)


def test_extraction_is_narrow_and_vectorised(spark, sf001):
    plan = plan_of(_docs(spark, sf001))
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(file_name), IsNotNull(line), EqualTo(file_name,train.txt)]" in plan
    # Only the spread of a one-file input may shuffle; no aggregation or join is needed.
    assert "HashAggregate" not in plan and "Join" not in plan


def test_term_statistics_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_of(S.term_stats(_docs(spark, sf001)))
    tree = plan.split("\n\n")[0]
    # Top-down: final HashAggregate, then the Exchange on term, then the partial HashAggregate.
    final = tree.index("HashAggregate")
    exchange = tree.index("Exchange", final)
    partial = tree.index("HashAggregate", exchange)
    assert final < exchange < partial
    assert "partial_sum" in plan


def test_substring_presence_is_a_broadcast_equi_join(spark, sf001):
    docs = _docs(spark, sf001)
    cands = spark.createDataFrame([("lnk",), ("example",)], "term string")
    plan = plan_of(C.presence_counts(docs, cands))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_dense_matrix_rows_need_no_exchange(spark, sf001):
    docs = _docs(spark, sf001).select("doc_id", "label", "terms")
    plan = plan_of(MX.binary_matrix(docs, ["lnk", "example"]))
    body = plan.split("\n\n")[0]
    assert body.count("Exchange") <= 1
    assert "Join" not in body and "Aggregate" not in body
