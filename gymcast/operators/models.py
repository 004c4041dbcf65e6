"""Score and participation models: fits, forecasts, backtests and evaluation tables.

Linear fits never move rows to the driver. One pass computes, per group (all rows, a week or a
fold), the count, the means and the centred cross-products of the regressors and the response,
batch by batch in the tasks; folds are formed by merging the per-week moments. The solved
coefficients (a dozen numbers per fold) go back into Spark as literals or as a small broadcast
table keyed by fold, and predictions and error metrics are computed there.

The participation model has three regressors whose values repeat heavily: week, a rate that
is a ratio of two week counts, and a 0/1 flag. The panel is first reduced to distinct
(week, rate, flag, label) tuples with their counts; their number is bounded by the season
length, not by the number of athletes, so Newton's method runs on that reduced table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.config import APPARATUS, COMPOSITE
from gymcast.functions.stats import (
    Moments, auc_from_counts, min_norm_ols, student_t_two_sided, weighted_logistic,
)
from gymcast.functions.ranking import sums_before
from gymcast.operators.features import TREE_FEATURES

SCORE_TERMS = ("week", "prior_high", "prior_mean", "lag_1", "lag_2", "ev_vt", "ev_ub", "ev_bb", "ev_fx")
PARTICIPATION_TERMS = ("week", "prior_rate", "competed_last")
OLS_TERMS = (
    "week", "prior_high", "prior_low", "prior_mean", "lag_1", "lag_2", "lag_3", "ev_vt", "ev_ub",
    "ev_bb", "ev_fx", "is_home",
)


# Moments.


def partial_moments(rows: DataFrame, k: int) -> DataFrame:
    """Count, means and centred cross-products of the columns ``_x0`` to ``_x<k-1>``, per task and value of ``_group``.

    A batch of rows is one matrix product, where an aggregate would update each pair of columns row by row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int | None, Moments] = {}
        for batch in batches:
            x = np.column_stack([batch.column(f"_x{i}").to_numpy(zero_copy_only=False) for i in range(k)])
            groups = batch.column("_group").dictionary_encode(null_encoding="encode")
            at = groups.indices.to_numpy(zero_copy_only=False)
            for i, group in enumerate(groups.dictionary.to_pylist()):
                found[group] = found.get(group, Moments.empty(k)).merge(Moments.of_rows(x[at == i]))
        values = [[m.n, *m.mean, *m.comoment.ravel()] for m in found.values()]
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(values, pa.list_(pa.float64()))], names=["_group", "moments"])

    return rows.mapInArrow(run, "_group long, moments array<double>")


def collect_moments(df: DataFrame, cols: tuple[str, ...], by: str | None = None) -> dict[int | None, Moments]:
    """Moments of ``cols`` per value of the whole-number column ``by`` (rows with a null in ``cols`` are skipped).

    Without ``by``, all rows are the group ``None``.
    """
    k = len(cols)
    group = (F.col(by) if by else F.lit(None)).cast("long").alias("_group")
    rows = df.dropna(subset=list(cols)).select(group, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)])

    def merged(key: tuple, parts: pa.Table) -> pa.Table:
        total = Moments.empty(k)
        for n, *values in parts.column("moments").to_pylist():
            total = total.merge(Moments(n, np.array(values[:k]), np.array(values[k:]).reshape(k, k)))
        return pa.table({"_group": parts.column("_group")[:1], "moments": [[total.n, *total.mean, *total.comoment.ravel()]]})

    whole = partial_moments(rows, k).groupBy("_group").applyInArrow(merged, "_group long, moments array<double>")
    return {r[0]: Moments(r[1][0], np.array(r[1][1 : k + 1]), np.array(r[1][k + 1 :]).reshape(k, k)) for r in whole.collect()}


def linear_prediction(coefs: dict[str, float], terms: tuple[str, ...]) -> Column:
    """intercept + sum of coefficient x column over ``terms``."""
    expr = F.lit(float(coefs["intercept"]))
    for t in terms:
        expr = expr + F.lit(float(coefs[t])) * F.col(t).cast("double")
    return expr


def coefficient_table(spark: SparkSession, coefs: dict[str, float], terms: tuple[str, ...], n_rows: int) -> DataFrame:
    """A fitted model as a (term, coef, n_rows) table."""
    rows = [("intercept", float(coefs["intercept"]), int(n_rows))] + [(t, float(coefs[t]), int(n_rows)) for t in terms]
    return spark.createDataFrame(rows, "term string, coef double, n_rows bigint")


def coefficients_of(table: DataFrame) -> dict[str, float]:
    """Coefficients of a saved or fitted term table (a dozen rows)."""
    return {r["term"]: float(r["coef"]) for r in table.select("term", "coef").collect()}


# The linear score model.


def score_training_rows(features: DataFrame, target_week: int | None = None) -> DataFrame:
    """Apparatus feature rows with two earlier scores (optionally before week T)."""
    rows = features.filter(F.col("event").isin(*APPARATUS) & F.col("lag_2").isNotNull())
    if target_week is not None:
        rows = rows.filter(F.col("week") < int(target_week))
    return rows


def solve_linear(m: Moments, terms: tuple[str, ...]) -> dict[str, float]:
    """Least-squares coefficients of the last column of the moments on the others."""
    intercept, beta = min_norm_ols(m)
    return {"intercept": intercept, **{t: float(b) for t, b in zip(terms, beta)}}


def fit_score_model(features: DataFrame, target_week: int | None = None) -> tuple[dict[str, float], int]:
    """Minimum-norm OLS of the next adjusted score; returns coefficients and row count."""
    cols = SCORE_TERMS + ("score_adj",)
    m = collect_moments(score_training_rows(features, target_week), cols).get(None, Moments.empty(len(cols)))
    if m.n == 0:
        raise ValueError("no training rows for the score model")
    return solve_linear(m, SCORE_TERMS), int(m.n)


def score_model_table(features: DataFrame, target_week: int | None = None) -> DataFrame:
    """The fitted score model as a term table."""
    coefs, n = fit_score_model(features, target_week)
    return coefficient_table(features.sparkSession, coefs, SCORE_TERMS, n)


def forecast_scores(serving: DataFrame, coefs: dict[str, float], target_week: int) -> DataFrame:
    """Apparatus predictions for the target week plus one summed AA row per athlete."""
    rows = serving.withColumn("week", F.lit(int(target_week))).select(
        "athlete_id", "event", "week", "prior_high", "prior_mean", "lag_1", "lag_2",
        *[(F.col("event") == e).cast("int").alias(f"ev_{e.lower()}") for e in APPARATUS],
    )
    events = rows.select("athlete_id", "event", F.col("week").cast("int"), linear_prediction(coefs, SCORE_TERMS).alias("pred_score"))
    composite = events.groupBy("athlete_id").agg(F.sum("pred_score").alias("pred_score")).select(
        "athlete_id", F.lit(COMPOSITE).alias("event"), F.lit(int(target_week)).alias("week"), "pred_score"
    )
    return events.unionByName(composite)


def backtest_folds(features: DataFrame, start_index: int = 2) -> tuple[list[int], dict[int, tuple[dict[str, float], int]]]:
    """Rolling-origin folds: for each distinct week from the third, the fit on earlier weeks."""
    cols = SCORE_TERMS + ("score_adj",)
    per_week = collect_moments(score_training_rows(features), cols, "week")
    weeks = sorted(per_week)
    folds = {}
    acc = Moments.empty(len(cols))
    for i, w in enumerate(weeks):
        if i >= start_index and acc.n > 0:
            folds[w] = (solve_linear(acc, SCORE_TERMS), int(acc.n))
        acc = acc.merge(per_week[w])
    return weeks, folds


def fold_coefficients(spark: SparkSession, folds: dict[int, tuple[dict[str, float], int]]) -> DataFrame:
    """One row per fold week with n_train and one ``c_<term>`` column per coefficient."""
    names = ("intercept",) + SCORE_TERMS
    rows = [(int(w), int(n), *[float(c[t]) for t in names]) for w, (c, n) in sorted(folds.items())]
    schema = "week int, n_train bigint, " + ", ".join(f"c_{t} double" for t in names)
    return spark.createDataFrame(rows, schema)


def backtest_predictions(features: DataFrame, folds: dict[int, tuple[dict[str, float], int]]) -> DataFrame:
    """Out-of-sample predictions: each fold week's rows scored by the fit on earlier weeks."""
    table = F.broadcast(fold_coefficients(features.sparkSession, folds))
    pred = F.col("c_intercept")
    for t in SCORE_TERMS:
        pred = pred + F.col(f"c_{t}") * F.col(t).cast("double")
    return score_training_rows(features).join(table, "week").select(
        "athlete_id", "event", "week", F.col("score_adj").alias("actual"), pred.alias("pred"), "n_train"
    )


def backtest_scores(features: DataFrame) -> DataFrame:
    """Per fold week: training and test sizes, MAE, MSE and RMSE of the score model."""
    _, folds = backtest_folds(features)
    preds = backtest_predictions(features, folds)
    err = F.col("actual") - F.col("pred")
    return preds.groupBy("week").agg(
        F.first("n_train").alias("n_train"), F.count("*").alias("n_test"),
        F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
    ).select("week", "n_train", "n_test", "mae", "mse", F.sqrt("mse").alias("rmse"))


def error_metrics(linear: DataFrame, mixed: DataFrame) -> DataFrame:
    """Errors of two models on the scores that both predict, per week and overall, from one pass.

    Both tables have ``athlete_id``, ``event``, ``week``, ``actual`` and ``pred``; null predictions don't count and
    repeated rows count each. ``period`` is the week as text, or ``all`` for single rows of all weeks together.
    """
    key = ["athlete_id", "event", "week"]
    tables = {name: rows.filter("pred IS NOT NULL").select(*key, "actual", "pred") for name, rows in (("linear", linear), ("mixed", mixed))}
    common = tables["linear"].join(tables["mixed"], key, "left_semi").withColumn("model", F.lit("linear")).unionByName(
        tables["mixed"].join(tables["linear"], key, "left_semi").withColumn("model", F.lit("mixed"))
    )
    off = F.col("actual") - F.col("pred")
    errors = common.groupingSets([["model", "week"], ["model"]], "model", "week").agg(
        F.count("*").alias("n"), F.avg(F.abs(off)).alias("mae"), F.avg(off * off).alias("mse")
    )
    return errors.select("model", F.coalesce(F.col("week").cast("string"), F.lit("all")).alias("period"), "n", "mae", "mse", F.sqrt("mse").alias("rmse"))


def roc_auc(rows: DataFrame, score: str, positive: str, by: tuple[str, ...] = ()) -> DataFrame:
    """The area under the ROC curve of a score, exactly, for each group of ``by``.

    ``positive`` is a boolean column. Equal scores count one half. Rows without a score or an outcome don't
    count; ``auc`` is null if all outcomes are alike. Nothing but the result reaches the driver.
    """
    counts = rows.filter(F.col(score).isNotNull() & F.col(positive).isNotNull()).groupBy(*by, F.col(score).alias("_score")).agg(
        F.count_if(F.col(positive)).alias("positives"), F.count_if(~F.col(positive)).alias("negatives")
    )
    ranked = sums_before(counts, list(by), "_score", ["negatives"])
    wins = F.sum(F.col("positives") * (F.col("before_negatives") + F.col("negatives") / 2))
    sums = ranked.groupBy(*by).agg(wins.alias("wins"), F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return sums.select(*by, "positives", "negatives", F.try_divide("wins", pairs).alias("auc"))


def ols_summary(features: DataFrame) -> DataFrame:
    """OLS on the tree feature rows with standard errors, t statistics, p-values and R squared."""
    rows = features.filter(F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull() & F.col("lag_3").isNotNull())
    cols = OLS_TERMS + ("score_adj",)
    m = collect_moments(rows, cols)[None]
    p = len(OLS_TERMS)
    sxx, sxy, syy = m.comoment[:p, :p], m.comoment[:p, p], m.comoment[p, p]
    inv = np.linalg.pinv(sxx, rcond=1e-10, hermitian=True)
    beta = inv @ sxy
    intercept = float(m.mean[p] - m.mean[:p] @ beta)
    rss = float(syy - beta @ sxy)
    df = m.n - (p + 1)
    sigma2 = rss / df if df > 0 else float("nan")
    xbar = m.mean[:p]
    se = [float(np.sqrt(sigma2 * (1.0 / m.n + xbar @ inv @ xbar)))] + [float(np.sqrt(sigma2 * inv[i, i])) for i in range(p)]
    coef = [intercept] + [float(b) for b in beta]
    r2 = float(1.0 - rss / syy) if syy > 0 else float("nan")
    out = []
    for term, c, s in zip(("intercept",) + OLS_TERMS, coef, se):
        t = c / s if s > 0 else float("nan")
        pval = student_t_two_sided(t, df) if s > 0 else float("nan")
        out.append((term, float(c), float(s), float(t), float(pval), r2, int(m.n)))
    return features.sparkSession.createDataFrame(
        out, "term string, coef double, std_err double, t double, p double, r2 double, n bigint"
    )


def kfold_linear(features: DataFrame, k: int = 5, seed: int = 1001) -> DataFrame:
    """Cross-validated RMSE of OLS on the tree features, folds from a seeded hash of each row.

    Training moments of a fold are the merge of the other folds' moments; predictions and
    errors are computed in Spark with the fold's coefficients.
    """
    terms = tuple(c for c in TREE_FEATURES)
    rows = features.filter(F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull() & F.col("lag_3").isNotNull())
    fold = F.pmod(F.xxhash64(F.lit(seed), "athlete_id", "event", "meet_id", "week", "score_adj"), F.lit(k)).cast("int")
    rows = rows.withColumn("fold", fold)
    cols = terms + ("score_adj",)
    per_fold = collect_moments(rows, cols, "fold")
    table_rows = []
    for f in range(k):
        train = Moments.empty(len(cols))
        for g, m in per_fold.items():
            if g != f:
                train = train.merge(m)
        if train.n == 0:
            continue
        coefs = solve_linear(train, terms)
        table_rows.append((f, int(train.n), coefs["intercept"], *[coefs[t] for t in terms]))
    spark = features.sparkSession
    schema = "fold int, n_train bigint, c_intercept double, " + ", ".join(f"c_{t} double" for t in terms)
    table = F.broadcast(spark.createDataFrame(table_rows, schema))
    pred = F.col("c_intercept")
    for t in terms:
        pred = pred + F.col(f"c_{t}") * F.col(t).cast("double")
    err = F.col("score_adj") - pred
    per = rows.join(table, "fold").groupBy("fold").agg(
        F.first("n_train").alias("n_train"), F.count("*").alias("n_test"), F.sqrt(F.avg(err * err)).alias("rmse")
    )
    return per.crossJoin(per.agg(F.avg("rmse").alias("mean_rmse"))).select("fold", "n_train", "n_test", "rmse", "mean_rmse")


# The participation model.


def compressed_panel(panel: DataFrame) -> list[tuple[int, float, int, int, int]]:
    """Distinct (week, prior_rate, competed_last, competed) with counts; bounded by season length.

    A panel with a column ``n`` stands for that many rows each.
    """
    n = F.sum("n") if "n" in panel.columns else F.count("*")
    rows = panel.groupBy("week", "prior_rate", "competed_last", "competed").agg(n.alias("n"))
    return [(int(r[0]), float(r[1]), int(r[2]), int(r[3]), int(r[4])) for r in rows.collect()]


def _design(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    a = np.array(rows, dtype=float).reshape(-1, 5)
    x = np.column_stack([np.ones(len(a)), a[:, 0], a[:, 1], a[:, 2]])
    return x, a[:, 3], a[:, 4], a[:, 0]


def fit_participation(rows: list[tuple], balanced: bool = False) -> dict[str, float]:
    """L2 logistic fit on distinct feature tuples with counts, optionally class-balanced."""
    x, y, n, _ = _design(rows)
    w = n.copy()
    if balanced:
        total, pos = n.sum(), n[y == 1].sum()
        neg = total - pos
        w = np.where(y == 1, n * total / (2.0 * pos) if pos else 0.0, n * total / (2.0 * neg) if neg else 0.0)
    beta = weighted_logistic(x, y, w)
    return dict(zip(("intercept",) + PARTICIPATION_TERMS, map(float, beta)))


def participation_model_table(panel: DataFrame, target_week: int | None = None) -> DataFrame:
    """The fitted participation model as a term table (optionally before week T)."""
    rows = panel if target_week is None else panel.filter(F.col("week") < int(target_week))
    comp = compressed_panel(rows)
    if not comp:
        raise ValueError("no training rows for the participation model")
    coefs = fit_participation(comp)
    return coefficient_table(panel.sparkSession, coefs, PARTICIPATION_TERMS, sum(r[4] for r in comp))


def participation_probability(coefs: dict[str, float]) -> Column:
    """The logistic probability of competing from fitted coefficients."""
    z = linear_prediction(coefs, PARTICIPATION_TERMS)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def forecast_participation(serving: DataFrame, coefs: dict[str, float], target_week: int) -> DataFrame:
    """Probability of competing in ``target_week`` for each serving row."""
    rows = serving.withColumn("week", F.lit(int(target_week)))
    return rows.select("athlete_id", "event", F.col("week").cast("int"), participation_probability(coefs).alias("pred_prob"))


def backtest_participation(panel: DataFrame) -> DataFrame:
    """Per fold week: class-balanced fit on earlier weeks, AUC on that week."""
    comp = compressed_panel(panel)
    weeks = sorted({r[0] for r in comp})
    out = []
    for i, k in enumerate(weeks):
        if i < 2:
            continue
        train = [r for r in comp if r[0] < k]
        test = [r for r in comp if r[0] == k]
        coefs = fit_participation(train, balanced=True)
        x, y, n, _ = _design(test)
        beta = np.array([coefs[t] for t in ("intercept",) + PARTICIPATION_TERMS])
        score = x @ beta
        auc = auc_from_counts(score, np.where(y == 1, n, 0.0), np.where(y == 0, n, 0.0))
        out.append((int(k), int(sum(r[4] for r in train)), int(n.sum()), auc))
    return panel.sparkSession.createDataFrame(out, "week int, n_train bigint, n_test bigint, auc double")


# Evaluation tables over out-of-sample predictions (columns actual, pred).


def residual_histogram(preds: DataFrame, bins: int = 30) -> DataFrame:
    """Residuals (actual - pred) in ``bins`` equal-width bins; empty bins kept."""
    r = F.col("actual") - F.col("pred")
    rows = preds.select(r.alias("r"))
    span = rows.agg(F.min("r").alias("lo"), F.max("r").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(width > 0, F.least(F.floor((F.col("r") - F.col("lo")) / width) + 1, F.lit(bins))).otherwise(F.lit(bins))
    counts = rows.crossJoin(F.broadcast(span)).groupBy(b.cast("int").alias("bin")).agg(F.count("*").alias("n"))
    spark = preds.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(span))
    left = F.col("lo") + (F.col("bin") - 1) * width
    return grid.join(counts, "bin", "left").select(
        "bin", left.alias("left"), (left + width).alias("right"), F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


BAND_LOW, BAND_WIDTH, BANDS = 9.525, 0.05, 9


def residual_by_bucket(preds: DataFrame) -> DataFrame:
    """Count and mean residual in nine 0.05-wide bands of prediction from 9.525."""
    edges = [round(BAND_LOW + BAND_WIDTH * i, 3) for i in range(BANDS + 1)]
    mids = [round(BAND_LOW + BAND_WIDTH * (i + 0.5), 3) for i in range(BANDS)]
    p = F.col("pred")
    band = F.when(p < edges[0], F.lit(None))
    for i in range(BANDS):
        band = band.when(p <= edges[i + 1], F.lit(mids[i]))
    rows = preds.select(band.alias("midpoint"), (F.col("actual") - F.col("pred")).alias("r")).filter(
        F.col("midpoint").isNotNull()
    )
    stats = rows.groupBy("midpoint").agg(F.count("*").alias("n"), F.avg("r").alias("mean_residual"))
    spark = preds.sparkSession
    labels = spark.createDataFrame([(m,) for m in mids], "midpoint double")
    return labels.join(stats, "midpoint", "left").select(
        "midpoint", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_residual"
    )


def series_calibration(preds: DataFrame, min_rows: int = 8) -> DataFrame:
    """Mean actual and mean predicted score per series with ``min_rows`` or more rows."""
    return (
        preds.groupBy("athlete_id", "event")
        .agg(F.count("*").alias("n"), F.avg("actual").alias("mean_actual"), F.avg("pred").alias("mean_pred"))
        .filter(F.col("n") >= min_rows)
    )
