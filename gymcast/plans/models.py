"""Model jobs over a table folder: fits, forecasts, backtests and their evaluation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.config import DEFAULT_TARGET_WEEK
from gymcast.operators import features as feature_ops
from gymcast.operators import mixed, models, past_weeks, trees
from gymcast.operators import participation as participation_ops
from gymcast.plans import scores
from gymcast.plans.staging import staged
from gymcast.session import written

SCORE_INPUTS = ("meet_scores", "home_factors")


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training features of every adjusted score, staged once per run."""
    return staged(spark, root, "score_features", SCORE_INPUTS, lambda: scores.score_features(spark, root))


def panel_counts(spark: SparkSession, root: str) -> DataFrame:
    """The participation panel as counts of equal rows, which is all that the fits need, staged once per run."""
    return staged(
        spark, root, "participation_counts", SCORE_INPUTS,
        lambda: participation_ops.panel_counts(participation_ops.attendance(scores.clean_rows(spark, root))),
    )


def fit_score_model(spark: SparkSession, root: str, target_week: int | None = None) -> DataFrame:
    """Coefficient table of the next-score model (optionally on weeks before T)."""
    return models.score_model_table(feature_rows(spark, root), target_week)


def forecast_scores(spark: SparkSession, root: str, target_week: int = DEFAULT_TARGET_WEEK) -> DataFrame:
    """Score predictions for a target week, with summed all-around rows."""
    coefs, _ = models.fit_score_model(feature_rows(spark, root), target_week)
    serving = feature_ops.next_week_features(scores.clean_rows_by_athlete(spark, root), target_week)
    return models.forecast_scores(serving, coefs, target_week)


def fit_participation_model(spark: SparkSession, root: str, target_week: int | None = None) -> DataFrame:
    """Coefficient table of the participation model (optionally before T)."""
    return models.participation_model_table(panel_counts(spark, root), target_week)


def forecast_participation(spark: SparkSession, root: str, target_week: int = DEFAULT_TARGET_WEEK) -> DataFrame:
    """Probability of competing for each athlete and event in a target week."""
    coefs = models.coefficients_of(models.participation_model_table(panel_counts(spark, root), target_week))
    serving = participation_ops.next_participation_features(scores.clean_rows(spark, root), target_week)
    return models.forecast_participation(serving, coefs, target_week)


def backtest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-origin error metrics of the score model per fold week."""
    return models.backtest_scores(feature_rows(spark, root))


def backtest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-sample predictions of every score-backtest fold."""
    feats = feature_rows(spark, root)
    _, folds = models.backtest_folds(feats)
    return models.backtest_predictions(feats, folds)


def backtest_participation(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-origin AUC of the class-balanced participation model."""
    return models.backtest_participation(panel_counts(spark, root))


def error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Backtest errors of the linear and the mixed model on the same scores, by week and overall."""
    backtest = mixed.backtest_nested(mixed.design_rows(scores.stored_clean_rows(spark, root)))
    return models.error_metrics(backtest_predictions(spark, root), backtest)


def participation_auc(spark: SparkSession, root: str) -> DataFrame:
    """How well each week's forecasts of who competes ranked the athletes, per event.

    Every week from the third is forecast from the weeks before it; athletes seen before count. An event
    on which all or none of them competed has no area under the curve.
    """
    clean = scores.clean_rows(spark, root)
    weeks = sorted(r.week for r in clean.filter("week >= 1").select("week").distinct().collect())[2:]
    attendance = written(past_weeks.attendance_before(clean, weeks, outcome=True), "attendance")
    return models.roc_auc(past_weeks.participation_forecasts(clean, attendance, weeks), "pred_prob", "competed", ("week", "event"))


def ols_summary(spark: SparkSession, root: str) -> DataFrame:
    """OLS coefficients with standard errors, t, p and R squared on the tree features."""
    return models.ols_summary(feature_rows(spark, root))


def kfold_linear(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold cross-validated RMSE of OLS on the tree features."""
    return models.kfold_linear(feature_rows(spark, root))


def residual_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-bin histogram of out-of-sample residuals."""
    return models.residual_histogram(backtest_predictions(spark, root))


def residual_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Mean residual per band of predicted score."""
    return models.residual_by_bucket(backtest_predictions(spark, root))


def series_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Mean actual against mean predicted score per series with eight or more rows."""
    return models.series_calibration(backtest_predictions(spark, root))


_TREE_FITS: dict[tuple, tuple] = {}


def _tree_fit(spark: SparkSession, root: str, k: int) -> tuple:
    """The boosted trees fitted on weeks before ``k`` and their week-``k`` predictions, fitted
    once per staged feature table (forecasts and attributions share the model)."""
    feats = feature_rows(spark, root)
    key = (spark.sparkContext.applicationId, tuple(sorted(feats.inputFiles())), int(k))
    if key not in _TREE_FITS:
        model, test = trees.boosted_trees(feats, k)
        _TREE_FITS[key] = (model, test)
    return _TREE_FITS[key]


def boosted_trees(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Boosted-tree predictions of week ``k`` from a fit on earlier weeks."""
    return _tree_fit(spark, root, k)[1]


def random_search(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated RMSE of sampled boosted-tree settings, best first."""
    return trees.random_search(feature_rows(spark, root))


def feature_attribution(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Shapley attribution of every feature of every tree feature row, with the feature's mean absolute one."""
    model, _ = _tree_fit(spark, root, k)
    rows = staged(
        spark, root, f"attributions-{k}", ("meet_scores", "home_factors"),
        lambda: trees.row_attributions(model, trees.tree_rows(feature_rows(spark, root))),
    )
    return trees.long_attributions(rows).join(F.broadcast(trees.mean_abs_attribution(rows)), "feature")
