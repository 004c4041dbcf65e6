"""Model fits against dense NumPy solutions, and hand-computed evaluation cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gymcast.functions.stats import auc_from_counts, student_t_two_sided, weighted_logistic
from gymcast.operators import models


def _feature_frame(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    events = np.array(["VT", "UB", "BB", "FX"])
    ev = events[rng.integers(0, 4, n)]
    week = rng.integers(1, 12, n)
    prior_mean = 9.6 + 0.2 * rng.random(n)
    prior_high = prior_mean + 0.1 * rng.random(n)
    prior_low = prior_mean - 0.1 * rng.random(n)
    lags = [prior_mean + 0.05 * rng.standard_normal(n) for _ in range(3)]
    y = 0.5 * prior_mean + 0.4 * prior_high + 0.01 * week + 0.05 * (ev == "FX") + 0.02 * rng.standard_normal(n) + 0.9
    rows = []
    for i in range(n):
        rows.append((
            i, str(ev[i]), int(week[i]), f"m{i}", float(y[i]), float(prior_high[i]), float(prior_low[i]),
            float(prior_mean[i]), float(lags[0][i]), float(lags[1][i]), float(lags[2][i]),
            float((4 * lags[0][i] + 2 * lags[1][i] + lags[2][i]) / 7),
            *[int(ev[i] == e) for e in ("VT", "UB", "BB", "FX")], int(i % 3 == 0),
        ))
    schema = (
        "athlete_id long, event string, week int, meet_id string, score_adj double, prior_high double, "
        "prior_low double, prior_mean double, lag_1 double, lag_2 double, lag_3 double, weighted double, "
        "ev_vt int, ev_ub int, ev_bb int, ev_fx int, is_home int"
    )
    return spark.createDataFrame(rows, schema)


def test_score_model_is_minimum_norm_least_squares(spark):
    df = _feature_frame(spark)
    coefs, n = models.fit_score_model(df)
    pdf = df.toPandas()
    x = pdf[list(models.SCORE_TERMS)].to_numpy(dtype=float)
    y = pdf["score_adj"].to_numpy()
    xc, yc = x - x.mean(axis=0), y - y.mean()
    beta = np.linalg.lstsq(xc, yc, rcond=None)[0]
    assert n == len(pdf)
    for t, b in zip(models.SCORE_TERMS, beta):
        assert coefs[t] == pytest.approx(b, abs=1e-8)
    assert coefs["intercept"] == pytest.approx(y.mean() - x.mean(axis=0) @ beta, abs=1e-8)
    assert sum(coefs[f"ev_{e}"] for e in ("vt", "ub", "bb", "fx")) == pytest.approx(0.0, abs=1e-9)


def test_backtest_uses_only_earlier_weeks(spark):
    df = _feature_frame(spark)
    weeks, folds = models.backtest_folds(df)
    for k, (coefs, n) in folds.items():
        direct, n_direct = models.fit_score_model(df, k)
        assert n == n_direct
        assert coefs["prior_mean"] == pytest.approx(direct["prior_mean"], abs=1e-9)
    assert min(folds) == weeks[2]


def test_ols_summary_matches_normal_equations(spark):
    df = _feature_frame(spark)
    out = {r.term: r for r in models.ols_summary(df).collect()}
    pdf = df.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[list(models.OLS_TERMS)].to_numpy(dtype=float)])
    y = pdf["score_adj"].to_numpy()
    # AA is the baseline, and this frame has no AA rows: the four dummies and the intercept
    # are collinear, so compare only the well-determined slopes.
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    for i, t in enumerate(("intercept",) + models.OLS_TERMS):
        if t in ("week", "prior_high", "prior_low", "prior_mean", "lag_1", "lag_2", "lag_3", "is_home"):
            assert out[t].coef == pytest.approx(beta[i], abs=1e-8)
    rss = float(((y - x @ beta) ** 2).sum())
    assert out["week"].r2 == pytest.approx(1 - rss / float(((y - y.mean()) ** 2).sum()), abs=1e-9)


def test_student_t_p_values():
    # Two-sided p of t = 2.0 with 10 degrees of freedom, and of t = 0.
    assert student_t_two_sided(2.0, 10) == pytest.approx(0.07338803477074, abs=1e-10)
    assert student_t_two_sided(0.0, 5) == pytest.approx(1.0)
    assert student_t_two_sided(1.96, 1e6) == pytest.approx(0.04999579, abs=1e-6)


def test_logistic_matches_unreduced_newton():
    rng = np.random.default_rng(0)
    n = 300
    x = np.column_stack([np.ones(n), rng.integers(1, 10, n), rng.random(n), rng.integers(0, 2, n)])
    y = (rng.random(n) < 1 / (1 + np.exp(-(x @ np.array([-1.0, 0.1, 2.0, 0.5]))))).astype(float)
    full = weighted_logistic(x, y, np.ones(n))
    # Folding repeated rows into weights gives the same fit.
    doubled = weighted_logistic(np.vstack([x, x]), np.concatenate([y, y]), np.full(2 * n, 0.5))
    assert np.allclose(full, doubled, atol=1e-10)
    grad = x.T @ (1 / (1 + np.exp(-(x @ full))) - y) + np.r_[0.0, full[1:]]
    assert np.max(np.abs(grad)) < 1e-8


def test_auc_with_ties():
    score = np.array([0.1, 0.5, 0.9])
    pos = np.array([0.0, 1.0, 1.0])
    neg = np.array([1.0, 1.0, 0.0])
    assert auc_from_counts(score, pos, neg) == pytest.approx(0.875)
    assert auc_from_counts(score, pos, np.zeros(3)) is None


def test_participation_fit_uses_reduced_panel(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(500):
        week = int(rng.integers(1, 8))
        rate = float(rng.integers(0, 5)) / 4
        last = int(rng.integers(0, 2))
        p = 1 / (1 + math.exp(-(-1 + 0.1 * week + 2 * rate + 0.3 * last)))
        rows.append((week, rate, last, int(rng.random() < p)))
    panel = spark.createDataFrame(rows, "week int, prior_rate double, competed_last int, competed int")
    coefs = models.coefficients_of(models.participation_model_table(panel))
    x = np.array([[1.0, r[0], r[1], r[2]] for r in rows])
    y = np.array([r[3] for r in rows], dtype=float)
    direct = weighted_logistic(x, y, np.ones(len(rows)))
    assert [coefs[t] for t in ("intercept", "week", "prior_rate", "competed_last")] == pytest.approx(list(direct), abs=1e-8)


def _dense_reml(y, x, groups, lam):
    """REML criterion with each group's covariance block built and inverted explicitly."""
    n, p = x.shape
    xtvx, xtvy, logdet_v, blocks = np.zeros((p, p)), np.zeros(p), 0.0, []
    for g in np.unique(groups):
        idx = np.flatnonzero(groups == g)
        vg = np.eye(len(idx)) + lam * np.ones((len(idx), len(idx)))
        vi = np.linalg.inv(vg)
        xtvx += x[idx].T @ vi @ x[idx]
        xtvy += x[idx].T @ vi @ y[idx]
        logdet_v += np.linalg.slogdet(vg)[1]
        blocks.append((idx, vi))
    beta = np.linalg.solve(xtvx, xtvy)
    r = y - x @ beta
    sigma2 = sum(float(r[idx] @ vi @ r[idx]) for idx, vi in blocks) / (n - p)
    crit = (n - p) * math.log(sigma2) + logdet_v + np.linalg.slogdet(xtvx)[1]
    return crit, beta, sigma2


def test_moments_of_each_week(spark):
    """Moments gathered over several tasks equal those of all rows; rows with a null don't count."""
    x = np.random.default_rng(3).normal(1000.0, 0.01, (60, 2))
    rows = [(i % 3, *map(float, v)) for i, v in enumerate(x)]
    df = spark.createDataFrame([*rows, (1, None, 1.0)], "week int, a double, b double").repartition(5)
    found = models.collect_moments(df, ("a", "b"), "week")
    assert sorted(found) == [0, 1, 2]
    for group, m in [*found.items(), (None, models.collect_moments(df, ("a", "b"))[None])]:
        part = x if group is None else x[group::3]
        assert m.n == len(part) and m.mean == pytest.approx(part.mean(axis=0))
        assert m.comoment == pytest.approx(np.cov(part.T, bias=True) * len(part), rel=1e-6)
