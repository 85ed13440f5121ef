"""The tip classifier: modelling table and class balance against their
SQL; the split's determinism and share; the fit against an independent
NumPy maximum-likelihood fit; scores against the coefficients; and AUC
against a brute-force rank count."""

import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import check_against_sql
from tripscope.plans import tip_model
from tripscope.plans.sql import query_sql


@pytest.mark.parametrize("name,fn", [("model_table", tip_model.run_model_table),
                                     ("class_balance", tip_model.run_class_balance)])
def test_matches_query_sql(spark, sf_dir, duck, name, fn):
    check_against_sql(fn(spark, sf_dir), duck, query_sql(name))


def test_split_is_complete_and_partition_independent(spark, sf_dir):
    table = tip_model.run_model_table(spark, sf_dir)
    a = tip_model.train_test_split(table)
    b = tip_model.train_test_split(table.repartition(7))
    assert a.drop("split").exceptAll(table).count() == 0
    assert table.exceptAll(a.drop("split")).count() == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = a.count()
    share = a.where(F.col("split") == "train").count() / n
    assert n >= 1000 and abs(share - 0.8) <= 0.02


def _log_loss(X, y, w):
    z = X @ w
    return float(np.mean(np.logaddexp(0.0, z) - y * z))


def _newton_fit(X, y, iters=50):
    w = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(X @ w)))
        g = X.T @ (p - y)
        h = X.T @ (X * (p * (1 - p))[:, None]) + 1e-9 * np.eye(X.shape[1])
        w -= np.linalg.solve(h, g)
    return w


@pytest.fixture(scope="module")
def fitted(spark, sf_dir):
    table = tip_model.run_model_table(spark, sf_dir)
    return table, tip_model.train_tip_model(table)


def test_fit_is_near_maximum_likelihood(fitted):
    table, model = fitted
    train = (tip_model.train_test_split(table).where(F.col("split") == "train")
             .select(*tip_model.FEATURES, "tipped").toPandas())
    X = np.column_stack([train[tip_model.FEATURES].to_numpy(float), np.ones(len(train))])
    y = train["tipped"].to_numpy(float)
    terms = dict(model.terms)
    assert list(terms) == tip_model.FEATURES + ["intercept"]
    w_model = np.array([terms[f] for f in tip_model.FEATURES] + [terms["intercept"]])
    w_best = _newton_fit(X, y)
    base = np.log(y.mean() / (1 - y.mean()))
    w_const = np.array([0.0] * len(tip_model.FEATURES) + [base])
    assert _log_loss(X, y, w_model) <= 1.02 * _log_loss(X, y, w_best)
    assert _log_loss(X, y, w_model) <= _log_loss(X, y, w_const) + 1e-12


def test_scores_follow_coefficients_and_auc_is_exact(fitted):
    _, model = fitted
    scored = model.scored.toPandas()
    terms = dict(model.terms)
    z = sum(terms[f] * scored[f].astype(float) for f in tip_model.FEATURES) + terms["intercept"]
    expected = 1.0 / (1.0 + np.exp(-z))
    assert np.allclose(scored["probability"], expected, atol=1e-9)
    assert ((scored["probability"] > 0.5) == (scored["prediction"] == 1.0)).all()
    pos = scored.loc[scored["tipped"] == 1, "probability"].to_numpy()
    neg = scored.loc[scored["tipped"] == 0, "probability"].to_numpy()
    greater = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert model.auc == pytest.approx(greater / (len(pos) * len(neg)), abs=1e-9)


def test_classifier_job_logs_its_held_out_auc(spark, sf_dir, caplog):
    with caplog.at_level(logging.INFO, logger="tripscope.tip_model"):
        terms = tip_model.run_train_tip_classifier(spark, sf_dir)
    assert [r["term"] for r in terms.collect()] == tip_model.FEATURES + ["intercept"]
    logged = [r.getMessage() for r in caplog.records if "held-out AUC" in r.getMessage()]
    assert len(logged) == 1
    assert 0.0 <= float(logged[0].rsplit(" ", 1)[1]) <= 1.0
