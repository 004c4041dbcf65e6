"""Forecast, model-store, mixed-model and streaming jobs over a table folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.config import DEFAULT_TARGET_WEEK
from gymcast.operators import features as feature_ops
from gymcast.operators import mixed, models
from gymcast.operators import participation as participation_ops
from gymcast.plans import models as model_jobs
from gymcast.plans import pricing as pricing_jobs
from gymcast.plans import scores
from gymcast.session import shared_dir
from gymcast.sources.tables import table_path
from gymcast.streaming.collections import ingest_available


def forecast_week(spark: SparkSession, root: str, target_week: int = DEFAULT_TARGET_WEEK) -> DataFrame:
    """Predicted score, probability and price of every priced athlete and event for week T."""
    preds = model_jobs.forecast_scores(spark, root, target_week).select("athlete_id", "event", "pred_score")
    probs = model_jobs.forecast_participation(spark, root, target_week).select("athlete_id", "event", "pred_prob")
    priced = pricing_jobs.link_prices(spark, root).filter(F.col("athlete_id").isNotNull()).select(
        "athlete_id", "event", "name", "team", "price", "league"
    )
    return preds.join(probs, ["athlete_id", "event"]).join(priced, ["athlete_id", "event"]).select(
        "athlete_id", "event", "pred_score", "pred_prob", "name", "team", "price", "league"
    )


def collapse_candidates(spark: SparkSession, root: str, target_week: int = DEFAULT_TARGET_WEEK) -> DataFrame:
    """One row per (athlete, event): mean forecasts; price, name, team, league of the smallest row."""
    return collapse_rows(forecast_week(spark, root, target_week))


def collapse_rows(rows: DataFrame) -> DataFrame:
    """Collapse forecast rows to one per (athlete, event), as :func:`collapse_candidates` does."""
    key = F.struct("price", "name", "team")
    pick = F.struct("price", "name", "team", "league")
    out = rows.groupBy("athlete_id", "event").agg(
        F.avg("pred_score").alias("pred_score"), F.avg("pred_prob").alias("pred_prob"),
        F.min_by(pick, key).alias("_p"),
    )
    return out.select(
        "athlete_id", "event", "pred_score", "pred_prob", F.col("_p.price").alias("price"),
        F.col("_p.name").alias("name"), F.col("_p.team").alias("team"), F.col("_p.league").alias("league"),
    )


def write_week_partition(df: DataFrame, path: str) -> None:
    """Write rows partitioned by ``week``, replacing only the weeks present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(path)


def save_models(spark: SparkSession, root: str, folder: str, target_week: int | None = None) -> None:
    """Fit both models on weeks before ``target_week`` and save their term tables as Parquet."""
    model_jobs.fit_score_model(spark, root, target_week).write.mode("overwrite").parquet(f"{folder}/score_model")
    model_jobs.fit_participation_model(spark, root, target_week).write.mode("overwrite").parquet(
        f"{folder}/participation_model"
    )


def load_model(spark: SparkSession, folder: str, name: str) -> dict[str, float]:
    """Coefficients of a saved term table."""
    return models.coefficients_of(spark.read.parquet(f"{folder}/{name}"))


def model_store(spark: SparkSession, root: str, target_week: int = DEFAULT_TARGET_WEEK) -> DataFrame:
    """Fit and save both models, reload them and score the serving features of ``target_week``."""
    folder = f"{shared_dir(spark)}/models/{uuid.uuid4().hex[:12]}"
    save_models(spark, root, folder, target_week)
    clean = scores.clean_rows(spark, root)
    score_coefs = load_model(spark, folder, "score_model")
    prob_coefs = load_model(spark, folder, "participation_model")
    preds = models.forecast_scores(feature_ops.next_week_features(scores.clean_rows_by_athlete(spark, root), target_week), score_coefs, target_week)
    probs = models.forecast_participation(
        participation_ops.next_participation_features(clean, target_week), prob_coefs, target_week
    )
    return preds.join(probs, ["athlete_id", "event", "week"], "full").select(
        "athlete_id", "event", "week", "pred_score", "pred_prob"
    )


def mixed_intercept(spark: SparkSession, root: str, before_week: int | None = None) -> DataFrame:
    """REML random-intercept estimates (optionally on weeks before ``before_week``)."""
    rows = mixed.design_rows(scores.stored_clean_rows(spark, root), before_week=before_week)
    return mixed.estimates_table(spark, mixed.fit_random_intercept(rows))


def predict_mixed(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Fixed-effect predictions of week ``k`` from the random-intercept fit on earlier weeks."""
    clean = scores.clean_rows(spark, root)
    est = mixed.fit_random_intercept(mixed.design_rows(clean, before_week=k))
    return mixed.predict_mixed(clean, est, k)


def athlete_effects(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's expected gain over an average one, drawn towards zero where scores are few."""
    clean = scores.clean_rows(spark, root)
    return mixed.athlete_effects(clean, mixed.fit_random_intercept(mixed.design_rows(clean)))


def team_effects(spark: SparkSession, root: str) -> DataFrame:
    """Each team's difference from the average score, beside its athletes' own levels and the meet days."""
    return mixed.team_effects(scores.stored_clean_rows(spark, root), meets=True)[1]


def compare_models(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Linear and mixed predictions of week ``k`` (both fitted on earlier weeks), side by side."""
    feats = model_jobs.feature_rows(spark, root)
    coefs, _ = models.fit_score_model(feats, k)
    linear = (
        models.score_training_rows(feats)
        .filter(F.col("week") == k)
        .select("athlete_id", "week", "event", F.col("score_adj").alias("actual"),
                models.linear_prediction(coefs, models.SCORE_TERMS).alias("pred"))
        .groupBy("athlete_id", "week", "event")
        .agg(F.avg("actual").alias("actual"), F.avg("pred").alias("linear_pred"))
    )
    mix = (
        predict_mixed(spark, root, k)
        .groupBy("athlete_id", "week", "event")
        .agg(F.avg("pred").alias("mixed_pred"))
    )
    return linear.join(mix, ["athlete_id", "week", "event"]).select(
        "athlete_id", "week", "event", "actual", "linear_pred",
        (F.col("actual") - F.col("linear_pred")).alias("linear_residual"), "mixed_pred",
        (F.col("actual") - F.col("mixed_pred")).alias("mixed_residual"),
    )


def stream_score_collections(spark: SparkSession, root: str) -> DataFrame:
    """Stream the score collections into a fresh store and return the current table."""
    folder = f"{shared_dir(spark)}/streams/{uuid.uuid4().hex[:12]}"
    return ingest_available(spark, table_path(root, "meet_scores"), f"{folder}/store", f"{folder}/checkpoint")


def mixed_nested(spark: SparkSession, root: str, grouping: str = "athlete") -> DataFrame:
    """Nested mixed model: a per-athlete (or per-series) intercept with meets nested inside."""
    group = ("athlete_id",) if grouping == "athlete" else ("athlete_id", "event")
    rows = mixed.design_rows(scores.stored_clean_rows(spark, root), group)
    return mixed.nested_table(spark, mixed.nested_model(rows, group), grouping)


def backtest_mixed(spark: SparkSession, root: str) -> DataFrame:
    """Rolling backtest of the nested model (maximum likelihood) from the fourth week."""
    rows = mixed.design_rows(scores.stored_clean_rows(spark, root))
    return mixed.backtest_nested(rows)
