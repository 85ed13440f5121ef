"""Will a card trip be tipped?  Modelling table, split, logistic regression,
held-out scores and AUC.

Features are known when the trip starts: distance, fare, passengers and the
clock hour of pick-up.  Cash tips are not recorded, so only card trips are
modelled.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.timeslots import hour_of_day
from tripscope.operators.ml import (
    class_balance, coefficients, drop_incomplete, fit_classifier, hash_split, predict, roc_auc,
)
from tripscope.session import checkpoint_root
from tripscope.sources.tables import TAXI_TRIPS, read_table

FEATURES = ["trip_distance", "fare_amount", "passenger_count", "hour"]
LABEL = "tipped"
SPLIT_WEIGHTS = (0.8, 0.2)
SPLIT_SEED = 42
CARD = 1

log = logging.getLogger("tripscope.tip_model")


def model_table(raw: DataFrame) -> DataFrame:
    """Card trips with a positive fare and distance, their features and the
    ``tipped`` label; rows missing any of them are dropped."""
    rows = (raw.where((F.col("payment_type") == CARD) & (F.col("fare_amount") > 0)
                      & (F.col("trip_distance") > 0))
            .select("trip_distance", "fare_amount", "passenger_count",
                    hour_of_day("tpep_pickup_datetime").alias("hour"),
                    (F.col("tip_amount") > 0).cast("int").alias(LABEL)))
    return drop_incomplete(rows, FEATURES + [LABEL])


def train_test_split(table: DataFrame, weights=SPLIT_WEIGHTS, seed: int = SPLIT_SEED) -> DataFrame:
    """Every modelling row once, tagged ``train`` or ``test``."""
    return hash_split(table, list(weights), seed)


@dataclass
class TipModel:
    model: PipelineModel
    scored: DataFrame
    auc: float | None
    terms: list[tuple[str, float]]


def train_tip_model(table: DataFrame, max_iter: int = 10, evaluate: bool = True) -> TipModel:
    """Split, fit on the train rows, score the test rows and measure AUC
    (skipped with ``evaluate`` False, leaving ``auc`` None).

    Raises if the train rows lack either label, since a one-class fit is
    meaningless.
    """
    # Materialise the modelling rows once in the shared checkpoint folder:
    # the label check, the optimizer's passes, scoring and the AUC then read
    # five narrow columns instead of filtering the raw trips again, and a
    # lost executor recomputes nothing upstream.
    checkpoint_root(table.sparkSession)
    split = train_test_split(table).checkpoint(eager=True)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    labels = {r[0] for r in class_balance(train, LABEL).select(LABEL).collect()}
    if labels != {0, 1}:
        raise ValueError(f"training rows need both labels, found {sorted(labels)}")
    model = fit_classifier(train, FEATURES, LABEL, max_iter)
    scored = predict(model, test, FEATURES + [LABEL])
    auc = roc_auc(scored, LABEL) if evaluate else None
    return TipModel(model, scored, auc, coefficients(model, FEATURES))


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_table(read_table(spark, data_dir, TAXI_TRIPS))


def run_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir)


def run_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_balance(_table(spark, data_dir), LABEL)


def run_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_split(_table(spark, data_dir))


def run_train_tip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted coefficients; the held-out AUC is logged at INFO level."""
    fitted = train_tip_model(_table(spark, data_dir))
    log.info("tip model: held-out AUC %s", fitted.auc)
    return spark.createDataFrame(fitted.terms, "term string, coefficient double")


def run_predict_tipped(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_tip_model(_table(spark, data_dir), evaluate=False).scored


def run_tip_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = train_tip_model(_table(spark, data_dir))
    return (fitted.scored.agg(F.count(F.lit(1)).alias("n_test"))
            .withColumn("auc", F.lit(fitted.auc).cast("double")))
