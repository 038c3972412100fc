"""Column expressions for scores: binary entropy, information gain, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def _lit(x) -> Column:
    """A column name, a Column, or a Python constant as a Column."""
    if isinstance(x, Column):
        return x
    return F.col(x) if isinstance(x, str) else F.lit(x)


def _plogp(part: Column, total: Column) -> Column:
    p = part / total
    return F.when(part > 0, -p * F.log2(p)).otherwise(F.lit(0.0))


def entropy2(x, y) -> Column:
    """Entropy in bits of the split x : y, with 0 log 0 = 0 and H(0, 0) = 0."""
    x = _lit(x).cast("double")
    y = _lit(y).cast("double")
    total = x + y
    return F.when(total > 0, _plogp(x, total) + _plogp(y, total)).otherwise(F.lit(0.0))


def information_gain(a, b, c, d, n_pos, n_neg, n_docs) -> Column:
    """H(P, M) - (a+b)/N H(a, b) - (c+d)/N H(c, d).

    P and M count the two known labels; N counts every document, so a third
    label only enters the conditional terms (and the gain can go negative).
    """
    a, b, c, d = (_lit(v).cast("double") for v in (a, b, c, d))
    n = _lit(n_docs).cast("double")
    return (entropy2(n_pos, n_neg)
            - (a + b) / n * entropy2(a, b)
            - (c + d) / n * entropy2(c, d))


def rounded(score, decimals: int = SCORE_DECIMALS) -> Column:
    """Round half-up to ``decimals`` places and turn -0.0 into 0.0."""
    c = F.col(score) if isinstance(score, str) else score
    return F.round(c, decimals) + F.lit(0.0)
