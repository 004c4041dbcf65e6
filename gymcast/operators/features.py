"""Form features of each (athlete, event) series: expanding statistics and recent lags.

Training features use one window per series ordered by meet day, meet id and score, so
Catalyst plans max, min, mean and the three lags as a single Window node over one sort.
Serving features for the next week come from the last row of the same window over the past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gymcast.config import APPARATUS, COMPOSITE, DEFAULT_TARGET_WEEK, LOGIT_EPS, LOGIT_HIGH, LOGIT_LOW
from gymcast.operators.cleaning import CLEAN_CTE

SERIES = ("athlete_id", "event")
SERIES_ORDER = ("meet_day", "meet_id", "score_adj")
LAG_COLUMNS = ("lag_1", "lag_2", "lag_3")
EVENT_INDICATORS = tuple(f"ev_{e.lower()}" for e in APPARATUS)
TREE_FEATURES = (
    "week", "prior_high", "prior_low", "prior_mean", "lag_1", "lag_2", "lag_3", "weighted",
    *EVENT_INDICATORS, "is_home",
)


def scored(clean: DataFrame) -> DataFrame:
    """Clean rows that have an adjusted score."""
    return clean.filter(F.col("score_adj").isNotNull())


def event_indicators() -> list[F.Column]:
    """0/1 columns for the four apparatus (the all-around has none)."""
    return [(F.col("event") == e).cast("int").alias(f"ev_{e.lower()}") for e in APPARATUS]


def score_features(clean: DataFrame) -> DataFrame:
    """Training features for every adjusted score, using strictly earlier scores of its series."""
    w = Window.partitionBy(*SERIES).orderBy(*SERIES_ORDER)
    past = w.rowsBetween(Window.unboundedPreceding, -1)
    s = F.col("score_adj")
    lags = [F.lag(s, k).over(w).alias(f"lag_{k}") for k in (1, 2, 3)]
    feats = scored(clean).select(
        "athlete_id", "event", "week", "meet_day", "meet_id", "score_adj",
        F.max(s).over(past).alias("prior_high"),
        F.min(s).over(past).alias("prior_low"),
        F.avg(s).over(past).alias("prior_mean"),
        *lags,
        *event_indicators(),
        (F.col("home_away") == "H").cast("int").alias("is_home"),
    )
    weighted = (4 * F.col("lag_1") + 2 * F.col("lag_2") + F.col("lag_3")) / 7
    return feats.select(
        "athlete_id", "event", "week", "meet_day", "meet_id", "score_adj", "prior_high",
        "prior_low", "prior_mean", *LAG_COLUMNS, weighted.alias("weighted"), *EVENT_INDICATORS,
        "is_home",
    )


def default_target_week(clean: DataFrame) -> int:
    """Latest week with an adjusted score, plus one (a single scalar reaches the driver)."""
    latest = clean.agg(F.max("week")).first()[0]
    return int(latest) + 1 if latest is not None else 1


def next_week_features(clean: DataFrame, target_week: int | None = None) -> DataFrame:
    """Serving features for ``target_week`` from scores of earlier weeks only.

    One row per apparatus series with at least two earlier scores. One window carries the running
    statistics along each series, and its last row holds the result.
    """
    if target_week is None:
        target_week = default_target_week(clean)
    w = Window.partitionBy(*SERIES).orderBy(*SERIES_ORDER)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = F.col("score_adj")
    past = scored(clean).filter(F.col("athlete_id").isNotNull() & F.col("event").isin(*APPARATUS) & (F.col("week") < int(target_week)))
    running = past.select(
        *SERIES, F.lit(int(target_week)).alias("week"), F.max(s).over(so_far).alias("prior_high"), F.min(s).over(so_far).alias("prior_low"),
        F.avg(s).over(so_far).alias("prior_mean"), s.alias("lag_1"), F.lag(s).over(w).alias("lag_2"), F.lead(s).over(w).alias("_next"),
    )
    return running.filter(F.col("_next").isNull() & F.col("lag_2").isNotNull()).drop("_next")


def athlete_league(clean: DataFrame) -> DataFrame:
    """Each athlete's league: the smallest league of their rows."""
    return clean.groupBy("athlete_id").agg(F.min("league").alias("league"))


def top_by_event(
    features: DataFrame, leagues: DataFrame, k: int = 5
) -> DataFrame:
    """Top ``k`` series per (league, event) by prior mean, ties by athlete id.

    Means are compared at nine decimals, so sums taken in a different order rank alike.
    """
    w = Window.partitionBy("league", "event").orderBy(
        F.round("prior_mean", 9).desc(), F.col("athlete_id").asc()
    )
    return (
        features.join(leagues, "athlete_id")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("league", "event", "rank", "athlete_id", "prior_mean", "lag_1")
    )


def top_five_by_event(clean: DataFrame, target_week: int = DEFAULT_TARGET_WEEK) -> DataFrame:
    """Top five series per league and event by prior mean going into ``target_week``."""
    return top_by_event(next_week_features(clean, target_week), athlete_league(clean), 5)


def series_size_filter(clean: DataFrame, min_scores: int = 3) -> DataFrame:
    """Rows of series with at least ``min_scores`` adjusted scores, kept whole."""
    rows = clean.select("athlete_id", "event", "week", "meet_id", "score_adj")
    sizes = rows.groupBy(*SERIES).agg(F.count("score_adj").alias("n")).filter(F.col("n") >= min_scores)
    return rows.join(sizes.select(*SERIES), list(SERIES), "left_semi")


def carry_forward_features(features: DataFrame, week: int) -> DataFrame:
    """Week ``week``'s complete tree features relabelled as forecast inputs of the next week."""
    cols = [c for c in TREE_FEATURES if c != "week"]
    present = set(features.columns)
    rows = features.filter(
        (F.col("week") == week) & F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull()
        & F.col("lag_3").isNotNull()
    )
    return rows.select(
        "athlete_id", "event", F.lit(week + 1).cast("int").alias("week"),
        *[F.col(c) if c in present else F.lit(0).alias(c) for c in cols],
    )


def zscore(clean: DataFrame, stats_from: DataFrame | None = None) -> DataFrame:
    """Standardise adjusted scores by the mean and sample deviation, and map them back.

    The two statistics are one global aggregate whose two numbers are passed as literals.
    ``stats_from`` may supply another frame (such as a training split) for the statistics.
    """
    rows = scored(clean).select("athlete_id", "event", "week", "score_adj")
    base = scored(stats_from) if stats_from is not None else rows
    m, s = base.agg(F.avg("score_adj"), F.stddev_samp("score_adj")).first()
    m, s = F.lit(m).cast("double"), F.lit(s).cast("double")
    z = F.try_divide(F.col("score_adj") - m, s)
    return rows.withColumn("z", z).withColumn("back", F.col("z") * s + m)


def logit_forward(score: F.Column) -> F.Column:
    """ln((c - 9) / (10 - c)) of the score clipped to the open 9-10 band."""
    c = F.least(F.greatest(score, F.lit(LOGIT_LOW + LOGIT_EPS)), F.lit(LOGIT_HIGH - LOGIT_EPS))
    return F.log((c - LOGIT_LOW) / (F.lit(LOGIT_HIGH) - c))


def logit_inverse(x: F.Column) -> F.Column:
    """Back from the logit scale to the 9-10 band."""
    return (LOGIT_HIGH * F.exp(x) + LOGIT_LOW) / (1 + F.exp(x))


def bounded_logit(clean: DataFrame) -> DataFrame:
    """Apparatus scores of at least 9 on the logit scale of the 9-10 band, and back."""
    rows = scored(clean).filter((F.col("event") != COMPOSITE) & (F.col("score_adj") >= LOGIT_LOW))
    return rows.select(
        "athlete_id", "event", "week", "score_adj", logit_forward(F.col("score_adj")).alias("logit")
    ).withColumn("back", logit_inverse(F.col("logit")))


def seen_series(clean: DataFrame, k: int) -> DataFrame:
    """Rows of week ``k`` whose series already has a row in an earlier week."""
    rows = clean.select("athlete_id", "event", "week", "meet_id", "score_adj")
    train = rows.filter(F.col("week") < k).select(*SERIES)
    return rows.filter(F.col("week") == k).join(train, list(SERIES), "left_semi")


def holdout_split(features: DataFrame, k: int) -> DataFrame:
    """Feature rows before week ``k`` as 'train' and of week ``k`` as 'test'."""
    split = F.when(F.col("week") < k, F.lit("train")).when(F.col("week") == k, F.lit("test"))
    return features.select("athlete_id", "event", "week", "meet_id", "score_adj", split.alias("split")).filter(
        F.col("split").isNotNull()
    )


def random_split(features: DataFrame, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """Repeatable random 80/20 split: a seeded hash of each row's key decides its side."""
    u = (F.abs(F.xxhash64(F.lit(seed), "athlete_id", "event", "meet_id", "week")) % 1_000_000) / 1_000_000.0
    split = F.when(u < train_share, F.lit("train")).otherwise(F.lit("test"))
    return features.select("athlete_id", "event", "week", "meet_id", "score_adj", split.alias("split"))


# Reference SQL (DuckDB) for the feature reports, built on the cleaning chain's SQL.
_SCORED_CTE = CLEAN_CTE + """,
scored AS (SELECT * FROM clean WHERE score_adj IS NOT NULL)"""

_FEATURES_CTE = _SCORED_CTE + """,
feats AS (
  SELECT athlete_id, event, week, meet_day, meet_id, score_adj,
    max(score_adj) OVER past AS prior_high,
    min(score_adj) OVER past AS prior_low,
    avg(score_adj) OVER past AS prior_mean,
    lag(score_adj, 1) OVER w AS lag_1,
    lag(score_adj, 2) OVER w AS lag_2,
    lag(score_adj, 3) OVER w AS lag_3,
    (4 * lag(score_adj, 1) OVER w + 2 * lag(score_adj, 2) OVER w + lag(score_adj, 3) OVER w) / 7 AS weighted,
    CAST(event = 'VT' AS INTEGER) AS ev_vt, CAST(event = 'UB' AS INTEGER) AS ev_ub,
    CAST(event = 'BB' AS INTEGER) AS ev_bb, CAST(event = 'FX' AS INTEGER) AS ev_fx,
    CAST(home_away = 'H' AS INTEGER) AS is_home
  FROM scored
  WINDOW w AS (PARTITION BY athlete_id, event ORDER BY meet_day, meet_id, score_adj),
         past AS (PARTITION BY athlete_id, event ORDER BY meet_day, meet_id, score_adj
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

SCORE_FEATURES_SQL = "WITH " + _FEATURES_CTE + "\nSELECT * FROM feats"


def next_week_features_sql(target_week: int | str) -> str:
    """Reference SQL of the serving features; ``target_week`` may be a number or a SQL expression."""
    return "WITH " + _SCORED_CTE + f""",
hist AS (SELECT * FROM scored WHERE week < {target_week} AND event IN ('VT', 'UB', 'BB', 'FX')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id, event
                               ORDER BY meet_day DESC, meet_id DESC, score_adj DESC) AS rn
  FROM hist
),
nwf AS (
  SELECT athlete_id, event, CAST({target_week} AS INTEGER) AS week, max(score_adj) AS prior_high,
         min(score_adj) AS prior_low, avg(score_adj) AS prior_mean,
         max(CASE WHEN rn = 1 THEN score_adj END) AS lag_1,
         max(CASE WHEN rn = 2 THEN score_adj END) AS lag_2
  FROM ranked GROUP BY athlete_id, event HAVING count(*) >= 2
)"""


NEXT_WEEK_FEATURES_SQL = next_week_features_sql("(SELECT max(week) + 1 FROM clean)") + "\nSELECT * FROM nwf"

TOP_FIVE_BY_EVENT_SQL = next_week_features_sql(DEFAULT_TARGET_WEEK) + """,
leagues AS (SELECT athlete_id, min(league) AS league FROM clean GROUP BY athlete_id),
ranked_top AS (
  SELECT l.league, n.event, CAST(row_number() OVER (PARTITION BY l.league, n.event
           ORDER BY round(n.prior_mean, 9) DESC, n.athlete_id) AS INTEGER) AS rank,
         n.athlete_id, n.prior_mean, n.lag_1
  FROM nwf n JOIN leagues l USING (athlete_id)
)
SELECT * FROM ranked_top WHERE rank <= 5"""

SERIES_SIZE_FILTER_SQL = "WITH " + _SCORED_CTE + """
SELECT athlete_id, event, week, meet_id, score_adj FROM clean
WHERE (athlete_id, event) IN (SELECT athlete_id, event FROM scored GROUP BY ALL HAVING count(*) >= 3)"""

CARRY_FORWARD_FEATURES_SQL = "WITH " + _FEATURES_CTE + """
SELECT athlete_id, event, CAST(9 AS INTEGER) AS week, prior_high, prior_low, prior_mean, lag_1, lag_2, lag_3,
       weighted, ev_vt, ev_ub, ev_bb, ev_fx, is_home
FROM feats WHERE week = 8 AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL"""

ZSCORE_SQL = "WITH " + _SCORED_CTE + """,
st AS (SELECT avg(score_adj) AS m, stddev_samp(score_adj) AS s FROM scored)
SELECT athlete_id, event, week, score_adj, (score_adj - m) / s AS z, ((score_adj - m) / s) * s + m AS back
FROM scored, st"""

BOUNDED_LOGIT_SQL = "WITH " + _SCORED_CTE + """,
c AS (SELECT athlete_id, event, week, score_adj, least(greatest(score_adj, 9.0001), 9.9999) AS c
      FROM scored WHERE event <> 'AA' AND score_adj >= 9)
SELECT athlete_id, event, week, score_adj, ln((c - 9) / (10 - c)) AS logit,
       (10 * exp(ln((c - 9) / (10 - c))) + 9) / (1 + exp(ln((c - 9) / (10 - c)))) AS back
FROM c"""

SEEN_SERIES_SQL = "WITH " + CLEAN_CTE + """
SELECT athlete_id, event, week, meet_id, score_adj FROM clean
WHERE week = 8 AND (athlete_id, event) IN (SELECT athlete_id, event FROM clean WHERE week < 8)"""

HOLDOUT_SPLIT_SQL = "WITH " + _FEATURES_CTE + """
SELECT athlete_id, event, week, meet_id, score_adj, CASE WHEN week < 8 THEN 'train' ELSE 'test' END AS split
FROM feats WHERE week <= 8"""


def approx_distinct_athletes(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (league, week): approximate distinct athletes with an adjusted score (HyperLogLog++).

    Sketches merge map-side, so the cost per group is constant however many rows it holds.
    """
    who = F.when(F.col("score_adj").isNotNull(), F.col("athlete_id"))
    return clean.groupBy("league", "week").agg(F.approx_count_distinct(who, rsd).alias("athletes"))


def approx_score_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (event, week): exact count and approximate 10th, 50th and 90th percentiles."""
    q = F.percentile_approx("score_adj", [0.1, 0.5, 0.9], accuracy)
    out = scored(clean).groupBy("event", "week").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select(
        "event", "week", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )
