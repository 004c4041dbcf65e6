"""Small numeric helpers run on model-sized results: moment algebra, least squares, p-values.

Spark computes the sufficient statistics (counts, means and co-moments per group) in one
distributed aggregate; these helpers combine them and solve the few-parameter problems.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Moments:
    """Count, mean vector and centred cross-product matrix of a set of rows."""

    n: float
    mean: np.ndarray
    comoment: np.ndarray

    def merge(self, other: Moments) -> Moments:
        """Moments of the union of two disjoint row sets (pairwise update)."""
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        d = other.mean - self.mean
        mean = self.mean + d * (other.n / n)
        comoment = self.comoment + other.comoment + np.outer(d, d) * (self.n * other.n / n)
        return Moments(n, mean, comoment)

    @staticmethod
    def of_rows(x: np.ndarray) -> Moments:
        """Moments of the rows of a matrix."""
        if not len(x):
            return Moments.empty(x.shape[1])
        mean = x.mean(axis=0)
        return Moments(float(len(x)), mean, (x - mean).T @ (x - mean))

    @staticmethod
    def empty(k: int) -> Moments:
        return Moments(0.0, np.zeros(k), np.zeros((k, k)))


def min_norm_ols(m: Moments) -> tuple[float, np.ndarray]:
    """Intercept and minimum-norm slopes of the last column on the others.

    Slopes are the pseudo-inverse solution on centred data, so collinear regressors (such as
    dummies that sum to one) share their effect and the dummy coefficients sum to zero.
    """
    p = len(m.mean) - 1
    sxx = m.comoment[:p, :p]
    sxy = m.comoment[:p, p]
    beta = np.linalg.pinv(sxx, rcond=1e-10, hermitian=True) @ sxy
    intercept = float(m.mean[p] - m.mean[:p] @ beta)
    return intercept, beta


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b), by its continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if not math.isfinite(t):
        return 0.0 if math.isinf(t) else float("nan")
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def weighted_logistic(
    x: np.ndarray, y: np.ndarray, w: np.ndarray, penalty: float = 1.0, tol: float = 1e-12, max_iter: int = 100
) -> np.ndarray:
    """Minimise 0.5 * penalty * |coef[1:]|^2 + sum_i w_i * logloss_i by Newton's method.

    ``x`` carries a leading column of ones; the intercept is not penalised. Rows are distinct
    feature tuples with their multiplicities folded into ``w``.
    """
    k = x.shape[1]
    reg = np.eye(k) * penalty
    reg[0, 0] = 0.0
    beta = np.zeros(k)
    for _ in range(max_iter):
        z = x @ beta
        p = 0.5 * (1.0 + np.tanh(0.5 * z))
        grad = x.T @ (w * (p - y)) + reg @ beta
        hess = (x * (w * p * (1.0 - p))[:, None]).T @ x + reg
        step = np.linalg.solve(hess, grad)
        beta = beta - step
        if np.max(np.abs(step)) < tol:
            break
    return beta


def auc_from_counts(score: np.ndarray, positives: np.ndarray, negatives: np.ndarray) -> float | None:
    """Area under the ROC curve from counts per distinct score; ties count one half."""
    total_p, total_n = positives.sum(), negatives.sum()
    if total_p == 0 or total_n == 0:
        return None
    order = np.argsort(score, kind="stable")
    s, pos, neg = score[order], positives[order], negatives[order]
    wins = 0.0
    below = 0.0
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        p_here, n_here = pos[i : j + 1].sum(), neg[i : j + 1].sum()
        wins += p_here * (below + 0.5 * n_here)
        below += n_here
        i = j + 1
    return float(wins / (total_p * total_n))
