"""Properties of the array operators on generated term lists, checked in one Spark job each."""

from hypothesis import given, settings
from hypothesis import strategies as st

from termsift.functions import text as T
from termsift.operators.text import merge_compounds

WORDS = st.lists(st.sampled_from(["aa", "bb", "cc", "a", "aabb", "bbcc"]), max_size=12)


def _python_ngrams(ts, n):
    out = list(ts)
    if len(ts) <= 1:
        return out
    for k in range(2, n + 1):
        if len(ts) >= k:
            out += ["".join(ts[i:i + k]) for i in range(len(ts) - k + 1)]
        else:
            out.append("".join(ts))
    return out


def _python_merge(ts, words, n=2):
    windows = [ts[i:i + n] for i in range(len(ts) - n + 1)] if len(ts) >= n else ([ts] if ts else [])
    left, found = list(ts), []
    for w in windows:
        if "".join(w) in words:
            found.append("".join(w))
            for part in w:
                if part in left:
                    left.remove(part)
    return found + left if found else list(ts)


@settings(max_examples=1, deadline=None)
@given(st.lists(WORDS, min_size=40, max_size=40))
def test_ngrams_and_merges_match_python(spark, docs):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "doc_id long, terms array<string>")
    words = ["aabb", "bbcc"]
    rows = (merge_compounds(df, words, out="merged")
            .select("doc_id", "terms", "merged", T.ngrams("terms", 2).alias("n2"), T.ngrams("terms", 3).alias("n3"))
            .collect())
    for r in rows:
        assert r.n2 == _python_ngrams(r.terms, 2)
        assert len(r.n2) == (2 * len(r.terms) - 1 if r.terms else 0)
        assert r.n3 == _python_ngrams(r.terms, 3)
        assert r.merged == _python_merge(r.terms, set(words))
