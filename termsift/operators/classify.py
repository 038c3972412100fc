"""Relevance classifiers over the binary feature matrix.

The Bernoulli naive Bayes model is a closed form of counts: per class, the
number of documents and, per vocabulary term, how many of them contain it.
Counting is one small aggregation (classes x vocabulary keys); the model is a
bounded table that scoring inlines into each row, so scoring never shuffles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.operators.matrix import PRESENT, with_present_terms
from termsift.session import collect_bounded

POSITIVE_CLASS = "p"
NEGATIVE_CLASS = "not_p"
CLASSES = (POSITIVE_CLASS, NEGATIVE_CLASS)
MODEL_SCHEMA = ("label_class string, rank int, term string, log_prior double, "
                "log_present double, log_absent double")


@dataclass
class NaiveBayesModel:
    vocab: list[str]
    log_prior: dict[str, float]
    log_present: dict[str, list[float]]
    log_absent: dict[str, list[float]]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, i + 1, t, self.log_prior[c], self.log_present[c][i], self.log_absent[c][i])
                for c in CLASSES for i, t in enumerate(self.vocab)]
        return spark.createDataFrame(rows, MODEL_SCHEMA)

    @classmethod
    def from_frame(cls, model: DataFrame) -> "NaiveBayesModel":
        rows = collect_bounded(model.orderBy("label_class", "rank"), 2 * 1_000_000, "model")
        vocab = [r["term"] for r in rows if r["label_class"] == POSITIVE_CLASS]
        out = cls(vocab, {}, {c: [] for c in CLASSES}, {c: [] for c in CLASSES})
        for r in rows:
            out.log_prior[r["label_class"]] = r["log_prior"]
            out.log_present[r["label_class"]].append(r["log_present"])
            out.log_absent[r["label_class"]].append(r["log_absent"])
        return out


def _class_of(label: Column) -> Column:
    return F.when(label == "p", F.lit(POSITIVE_CLASS)).otherwise(F.lit(NEGATIVE_CLASS))


def train_naive_bayes(docs: DataFrame, vocab: list[str], terms: str = "terms",
                      label: str = "label") -> NaiveBayesModel:
    """Bernoulli naive Bayes with Laplace smoothing: p = (n_ci + 1) / (N_c + 2)."""
    staged = with_present_terms(docs, vocab, terms).withColumn("_class", _class_of(F.col(label)))
    sizes = {r["_class"]: int(r["count"]) for r in staged.groupBy("_class").count().collect()}
    present = (T.explode_values(staged, PRESENT, "term", "_class")
               .groupBy("_class", "term").count())
    counts = {(r["_class"], r["term"]): int(r["count"])
              for r in collect_bounded(present, 2 * max(len(vocab), 1), "class-term counts")}
    n = sum(sizes.values())
    model = NaiveBayesModel(vocab, {}, {}, {})
    for c in CLASSES:
        n_c = sizes.get(c, 0)
        model.log_prior[c] = math.log(n_c / n) if n_c > 0 else float("-inf")
        ps = [(counts.get((c, t), 0) + 1) / (n_c + 2) for t in vocab]
        model.log_present[c] = [math.log(p) for p in ps]
        model.log_absent[c] = [math.log(1 - p) for p in ps]
    return model


def _score(model: NaiveBayesModel) -> Column:
    """L_p - L_not_p: the score of a document without any term, and what each term present adds to it."""
    def total(c: str) -> float:
        return model.log_prior[c] + sum(model.log_absent[c])

    empty = F.lit(total(POSITIVE_CLASS) - total(NEGATIVE_CLASS))
    if not model.vocab:
        return empty
    (lp, la), (np, na) = ((model.log_present[c], model.log_absent[c]) for c in CLASSES)
    gains = F.create_map(*[F.lit(x) for i, t in enumerate(model.vocab) for x in (t, (lp[i] - la[i]) - (np[i] - na[i]))])
    return T.using_staged(PRESENT, F.aggregate(PRESENT, empty, lambda score, t: score + F.element_at(gains, t)))


def classify(docs: DataFrame, model: NaiveBayesModel, terms: str = "terms") -> DataFrame:
    """Add score = L_p - L_not_p and predicted = 'p' when score > 0 else 'n'."""
    return (with_present_terms(docs, model.vocab, terms).withColumn("score", _score(model))
            .withColumn("predicted", F.when(F.col("score") > 0, F.lit("p")).otherwise(F.lit("n"))).drop(PRESENT))


def evaluate(predictions: DataFrame, label: str = "label") -> DataFrame:
    """One row: n, tp, fp, fn, tn, accuracy, precision, recall, f1 (null on 0/0)."""
    truth = F.col(label) == "p"
    said = F.col("predicted") == "p"
    counts = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(truth & said).alias("tp"),
        F.count_if(~truth & said).alias("fp"),
        F.count_if(truth & ~said).alias("fn"),
        F.count_if(~truth & ~said).alias("tn"))
    tp, fp, fn, tn, n = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn", "n"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return counts.select(
        "n", "tp", "fp", "fn", "tn",
        F.try_divide(tp + tn, n).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"))


def logistic_regression_quality(train: DataFrame, test: DataFrame, reg_param: float = 0.01,
                                elastic_net: float = 0.0, max_iter: int = 100,
                                label: str = "label", features: str = "features") -> dict:
    """Fit a regularised logistic regression on array features; score held-out rows.

    Training is Spark ML's distributed optimiser (tree aggregation of
    gradients), so the matrix is never collected.  Returns held-out counts,
    accuracy, precision, recall, F1 and area under the ROC curve.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import array_to_vector

    def prepared(df: DataFrame) -> DataFrame:
        return df.select(array_to_vector(F.col(features).cast("array<double>")).alias("features"),
                         (F.col(label) == "p").cast("double").alias("truth"),
                         F.col(label).alias("label_text"))

    # The optimiser passes over the training rows once per iteration.
    rows = prepared(train).persist()
    model = LogisticRegression(featuresCol="features", labelCol="truth", regParam=reg_param,
                               elasticNetParam=elastic_net, maxIter=max_iter).fit(rows)
    rows.unpersist()
    scored = model.transform(prepared(test))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="truth",
                                        metricName="areaUnderROC").evaluate(scored)
    quality = evaluate(scored.select(F.col("label_text").alias("label"),
                                     F.when(F.col("prediction") == 1.0, "p").otherwise("n").alias("predicted")))
    row = quality.first().asDict()
    row["auc"] = float(auc)
    return row
