"""Binary classification with Spark ML: modelling table, reproducible
split, logistic regression, scoring and exact ROC AUC.

The split hashes each row's content with the seed, so the assignment does
not depend on how the data is partitioned, and re-running any stage after
an executor loss reproduces it exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.operators.cleaning import drop_null_rows

# Resolution of the hash-based split: shares are exact to one in a million.
SPLIT_RESOLUTION = 1_000_000
COPY_RUN = 10_000


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value, sorted by label."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("count")).orderBy(label)


def hash_split(df: DataFrame, weights: Sequence[float], seed: int,
               names: Sequence[str] = ("train", "test"), col: str = "split") -> DataFrame:
    """Assign every row to a named part with probability proportional to
    ``weights``, from a hash of the row's values, ``seed`` and the number of the copy.

    Equal rows are counted and numbered, so they are shared out like any others and the
    result is the same however the data is partitioned or ordered. Copies are
    made in runs of ``COPY_RUN``, dealt over all tasks, so a row that fills a third of the table is no hot spot.
    """
    n = F.col("__copies")
    runs = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
            .withColumn("__run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / COPY_RUN)))))
    runs = runs.repartition(F.xxhash64(*df.columns, "__run"))
    first = F.col("__run") * COPY_RUN
    rows = runs.withColumn("__copy", F.explode(F.sequence(first, F.least(first + COPY_RUN, n) - 1)))
    u = F.pmod(F.xxhash64(*df.columns, F.lit(seed), "__copy"),
               F.lit(SPLIT_RESOLUTION)) / F.lit(float(SPLIT_RESOLUTION))
    total, bound, part = float(sum(weights)), 1.0, F.lit(names[-1])
    for name, weight in zip(reversed(names[:-1]), reversed(weights[1:]), strict=True):
        bound -= weight / total
        part = F.when(u < F.lit(bound), F.lit(name)).otherwise(part)
    return rows.withColumn(col, part).select(*df.columns, col)


def assemble_features(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Pack unscaled feature columns, in order, into one vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def logistic_pipeline(features: Sequence[str], label: str, max_iter: int = 10,
                      reg_param: float = 0.0) -> Pipeline:
    """Assemble unscaled features in order, then a binary logistic
    regression with an intercept (no penalty by default)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                            regParam=reg_param, fitIntercept=True)
    return Pipeline(stages=[assembler, lr])


def fit_classifier(train: DataFrame, features: Sequence[str], label: str,
                   max_iter: int = 10) -> PipelineModel:
    return logistic_pipeline(features, label, max_iter).fit(
        train.select(*features, F.col(label).cast("double").alias(label)))


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``probability`` of the positive class and the
    0/1 ``prediction`` at threshold 0.5.

    The score is a plain expression over the coefficients, so it runs inside
    generated code and needs nothing of the fitted model on the executors.
    """
    terms = coefficients(model, model.stages[0].getInputCols())
    odds = F.lit(terms.pop()[1])
    for feature, weight in terms:
        odds = odds + F.col(feature) * F.lit(weight)
    scored = df.select(*keep, (1 / (1 + F.exp(-odds))).alias("probability"))
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(term, log-odds weight) per feature, then the intercept."""
    lr = model.stages[-1]
    terms = [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]
    return terms + [("intercept", float(lr.intercept))]


def roc_auc(scored: DataFrame, label: str, score: str = "probability") -> float | None:
    """Area under the ROC curve: the chance that a random positive row
    scores above a random negative one, ties counting one half.

    It is exact, over all distinct scores. Computed by Spark ML with a distributed sort; None if either label is
    absent.
    """
    counts = {r[0]: r[1] for r in scored.groupBy(label).count().collect()}
    if not counts.get(1) or not counts.get(0):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                                  F.col(label).cast("double").alias(label))))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return drop_null_rows(df, cols)
