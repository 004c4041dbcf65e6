"""Score dispersion per series: moments, the variance curve, robust variance and beta shapes.

Everything is a grouped aggregate per (athlete_id, event) followed by column arithmetic. The
per-event curve is a second aggregate over the per-series rows; its five coefficients form a
table that is broadcast into later joins (it never grows beyond one row per event).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymcast.config import (
    APPARATUS, CEILING, COMPETITIVE_MEAN, COMPOSITE, COMPOSITE_CEILING, CURVE_COEF_FLOOR,
    DEFAULT_VARIANCE_COEF, MAD_TO_SIGMA, MIN_SERIES_SCORES, UNKNOWN_EVENT_VARIANCE_COEF,
    VARIANCE_FLOOR,
)
from gymcast.functions.beta import beta_shapes, curve_variance
from gymcast.operators.cleaning import CLEAN_CTE

SERIES = ("athlete_id", "event")


def _scored(clean: DataFrame, target_week: int | None = None) -> DataFrame:
    rows = clean.filter(F.col("score_adj").isNotNull())
    if target_week is not None:
        rows = rows.filter(F.col("week") < int(target_week))
    return rows


def series_moments(clean: DataFrame) -> DataFrame:
    """Mean, sample variance and count per apparatus series with n >= 3 and mean > 9.5."""
    out = (
        _scored(clean)
        .filter(F.col("event").isin(*APPARATUS))
        .groupBy(*SERIES)
        .agg(
            F.avg("score_adj").alias("mean"),
            F.var_samp("score_adj").alias("var"),
            F.count("*").alias("n"),
        )
    )
    # The mean is rounded to nine decimals before the threshold test, so that a mean landing
    # exactly on 9.5 is judged alike whatever the summation order.
    return out.filter((F.col("n") >= MIN_SERIES_SCORES) & (F.round("mean", 9) > COMPETITIVE_MEAN))


def curve_slope() -> F.Column:
    """The slope from the sums ``sxv`` and ``sxx``, floored; ``default_coef`` without usable series."""
    usable = F.col("sxx").isNotNull() & (F.col("sxx") != 0)
    return F.when(usable, F.greatest(F.col("sxv") / F.col("sxx"), F.lit(CURVE_COEF_FLOOR))).otherwise(F.col("default_coef"))


def variance_curve(moments: DataFrame) -> DataFrame:
    """Per apparatus the through-origin slope of variance on (mean - 10)^2, plus an AA sum.

    Always five rows: an apparatus without usable series gets its default coefficient.
    """
    spark = moments.sparkSession
    x = F.pow(F.col("mean") - F.lit(CEILING), F.lit(2.0))
    fitted = moments.groupBy("event").agg(
        F.sum(x * F.col("var")).alias("sxv"), F.sum(x * x).alias("sxx")
    )
    defaults = spark.createDataFrame(
        [(e, float(DEFAULT_VARIANCE_COEF[e])) for e in APPARATUS], "event string, default_coef double"
    )
    per_event = F.broadcast(defaults).join(fitted, "event", "left").select("event", curve_slope().alias("coef"))
    composite = per_event.agg(F.sum("coef").alias("coef")).select(
        F.lit(COMPOSITE).alias("event"), "coef"
    )
    return per_event.unionByName(composite)


def median_of(values: str, n: str) -> F.Column:
    """The median of a sorted array of ``n`` numbers."""
    return (F.get(values, F.floor((F.col(n) - 1) / 2).cast("int")) + F.get(values, F.floor(F.col(n) / 2).cast("int"))) / 2


def robust_variance(clean: DataFrame, target_week: int | None = None) -> DataFrame:
    """(MAD / 0.6745)^2 per series with at least three scores, floored at 0.0001.

    Medians are exact. The scores of a series, a season's at most, are gathered once, and both medians are
    taken from them.
    """
    series = _scored(clean, target_week).groupBy(*SERIES).agg(F.array_sort(F.collect_list("score_adj")).alias("scores"))
    known = series.withColumn("n", F.size("scores").cast("long")).filter(F.col("n") >= MIN_SERIES_SCORES)
    centred = known.withColumn("_median", median_of("scores", "n"))
    off = centred.withColumn("_off", F.array_sort(F.transform("scores", lambda x: F.abs(x - F.col("_median")))))
    variance = F.greatest(F.pow(median_of("_off", "n") / F.lit(MAD_TO_SIGMA), F.lit(2.0)), F.lit(VARIANCE_FLOOR))
    return off.select(*SERIES, "n", variance.alias("variance"))


def series_max(clean: DataFrame, target_week: int | None = None) -> DataFrame:
    """Best adjusted score per series, from weeks before ``target_week`` when given."""
    return _scored(clean, target_week).groupBy(*SERIES).agg(F.max("score_adj").alias("best"))


def event_ceiling(event: F.Column) -> F.Column:
    """Highest possible score of the event: 40 for the all-around, else 10."""
    return F.when(event == COMPOSITE, F.lit(COMPOSITE_CEILING)).otherwise(F.lit(CEILING))


def with_curve(rows: DataFrame, curve: DataFrame) -> DataFrame:
    """Adds ``coef`` by event from a curve table (broadcast: one row per event)."""
    c = F.broadcast(curve.select("event", F.col("coef").alias("_coef")))
    return rows.join(c, "event", "left").withColumn(
        "coef", F.coalesce(F.col("_coef"), F.lit(UNKNOWN_EVENT_VARIANCE_COEF))
    ).drop("_coef")


def model_variance(clean: DataFrame, curve: DataFrame) -> DataFrame:
    """Curve variance of each series' mean adjusted score."""
    means = _scored(clean).groupBy(*SERIES).agg(F.avg("score_adj").alias("mean"))
    out = with_curve(means, curve)
    variance = curve_variance(F.col("mean"), F.col("coef"), event_ceiling(F.col("event")))
    return out.select(*SERIES, "mean", "coef", variance.alias("variance"))


def beta_parameters(variances: DataFrame) -> DataFrame:
    """Moment-matched beta shapes for rows with mean and variance."""
    a, b = beta_shapes(F.col("mean"), F.col("variance"), event_ceiling(F.col("event")))
    return variances.select(*SERIES, "mean", "variance", a.alias("a"), b.alias("b"))


# Reference SQL (DuckDB) for the dispersion tables.
CURVE_CTE = """
scored AS (SELECT * FROM clean WHERE score_adj IS NOT NULL),
moments AS (
  SELECT athlete_id, event, avg(score_adj) AS mean, var_samp(score_adj) AS var, count(*) AS n
  FROM scored WHERE event IN ('VT', 'UB', 'BB', 'FX') GROUP BY athlete_id, event
  HAVING count(*) >= 3 AND round(avg(score_adj), 9) > 9.5
),
dflt AS (SELECT * FROM (VALUES ('VT', 0.5), ('UB', 1.0), ('BB', 0.8), ('FX', 0.6)) AS t(event, default_coef)),
fit AS (
  SELECT event, sum(pow(mean - 10, 2) * var) AS sxv, sum(pow(mean - 10, 2) * pow(mean - 10, 2)) AS sxx
  FROM moments GROUP BY event
),
pe AS (
  SELECT d.event, CASE WHEN f.sxx IS NOT NULL AND f.sxx <> 0 THEN greatest(f.sxv / f.sxx, 0.001)
                       ELSE d.default_coef END AS coef
  FROM dflt d LEFT JOIN fit f USING (event)
),
curve AS (SELECT event, coef FROM pe UNION ALL SELECT 'AA', sum(coef) FROM pe),
mv AS (
  SELECT m.athlete_id, m.event, m.mean, coalesce(c.coef, 0.5) AS coef,
         greatest(coalesce(c.coef, 0.5) * pow(m.mean - CASE WHEN m.event = 'AA' THEN 40 ELSE 10 END, 2), 0.0001) AS variance
  FROM (SELECT athlete_id, event, avg(score_adj) AS mean FROM scored GROUP BY athlete_id, event) m
  LEFT JOIN curve c USING (event)
)"""

_SCORED_CTE = CLEAN_CTE + "," + CURVE_CTE

SERIES_MOMENTS_SQL = "WITH " + _SCORED_CTE + "\nSELECT * FROM moments"

VARIANCE_CURVE_SQL = "WITH " + _SCORED_CTE + "\nSELECT * FROM curve"

MODEL_VARIANCE_SQL = "WITH " + _SCORED_CTE + "\nSELECT * FROM mv"

BETA_PARAMETERS_SQL = "WITH " + _SCORED_CTE + """,
uv AS (
  SELECT *, mean / (CASE WHEN event = 'AA' THEN 40 ELSE 10 END) AS u,
         greatest(variance / pow(CASE WHEN event = 'AA' THEN 40 ELSE 10 END, 2), 1e-10) AS v
  FROM mv
),
ab AS (SELECT *, u * u * (1 - u) / v - u AS a0 FROM uv)
SELECT athlete_id, event, mean, variance, greatest(a0, 0.1) AS a,
       greatest(CASE WHEN u <= 0 THEN 1.0 ELSE a0 / u - a0 END, 0.1) AS b
FROM ab"""


def robust_variance_sql(target_week: int | None = None) -> str:
    cut = f" AND week < {int(target_week)}" if target_week is not None else ""
    return "WITH " + CLEAN_CTE + f""",
r AS (SELECT athlete_id, event, score_adj FROM clean WHERE score_adj IS NOT NULL{cut}),
med AS (SELECT athlete_id, event, median(score_adj) AS med, count(*) AS n FROM r
        GROUP BY athlete_id, event HAVING count(*) >= 3)
SELECT r.athlete_id, r.event, any_value(m.n) AS n,
       greatest(pow(median(abs(r.score_adj - m.med)) / 0.6745, 2), 0.0001) AS variance
FROM r JOIN med m USING (athlete_id, event) GROUP BY r.athlete_id, r.event"""


def series_max_sql(target_week: int | None = None) -> str:
    cut = f" AND week < {int(target_week)}" if target_week is not None else ""
    return "WITH " + CLEAN_CTE + f"""
SELECT athlete_id, event, max(score_adj) AS best FROM clean
WHERE score_adj IS NOT NULL{cut} GROUP BY athlete_id, event"""


ROBUST_VARIANCE_SQL = robust_variance_sql()
SERIES_MAX_SQL = series_max_sql()
