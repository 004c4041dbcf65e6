"""What was known before each of several target weeks, for replaying past weeks as they were.

The season is grouped once. The scores of a series are kept in order, and every target week reads the
part that precedes it. Participation is kept as one bit per week, so that counts before any week are
counts of bits, and the rows of the participation model are found from the few different patterns of
weeks instead of one row per athlete, event and week. No result for a week depends on scores of that
week or later. Both hold a season of up to 62 weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymcast.config import APPARATUS, COMPETITIVE_MEAN, COMPOSITE, DEFAULT_VARIANCE_COEF, EVENTS, MAD_TO_SIGMA, MIN_SERIES_SCORES, VARIANCE_FLOOR
from gymcast.functions.stats import Moments
from gymcast.operators import models
from gymcast.operators.features import SERIES, SERIES_ORDER, event_indicators, scored
from gymcast.operators.uncertainty import curve_slope


def _later(weeks: Sequence[int]) -> Column:
    """The target weeks after a row's week."""
    return F.filter(F.array(*[F.lit(int(w)) for w in weeks]).cast("array<int>"), lambda w: w > F.col("week"))


def _median(values: Column, n: Column) -> Column:
    """The median of a sorted array of ``n`` numbers."""
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def series_before(clean: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Per target week and series with earlier scores, the all-around included: their statistics and the latest two.

    ``spread`` is their sample variance, ``variance`` the robust one, floored; null below three scores.
    """
    history = F.sort_array(F.collect_list(F.struct(*SERIES_ORDER, "week"))).alias("history")
    series = scored(clean).groupBy(*SERIES).agg(history, F.min("week").alias("week"))
    past = series.select(*SERIES, "history", F.explode(_later(weeks)).alias("target_week")).select(
        "target_week", *SERIES, F.filter("history", lambda s: s["week"] < F.col("target_week"))["score_adj"].alias("scores")
    )
    total = F.aggregate("scores", F.lit(0.0), lambda a, x: a + x)
    past = past.withColumns({"n": F.size("scores").cast("long"), "prior_mean": total / F.size("scores")})
    past = past.withColumn("_median", _median(F.sort_array("scores"), F.col("n")))
    off = F.sort_array(F.transform("scores", lambda x: F.abs(x - F.col("_median"))))
    squares = F.aggregate("scores", F.lit(0.0), lambda a, x: a + (x - F.col("prior_mean")) * (x - F.col("prior_mean")))
    robust = F.greatest(F.pow(_median(off, F.col("n")) / MAD_TO_SIGMA, F.lit(2.0)), F.lit(VARIANCE_FLOOR))
    return past.select(
        "target_week", *SERIES, "n", F.array_max("scores").alias("prior_high"), F.array_min("scores").alias("prior_low"), "prior_mean",
        F.try_element_at("scores", F.lit(-1)).alias("lag_1"), F.try_element_at("scores", F.lit(-2)).alias("lag_2"),
        F.when(F.col("n") > 1, squares / (F.col("n") - 1)).alias("spread"), F.when(F.col("n") >= MIN_SERIES_SCORES, robust).alias("variance"),
    )


def curves_before(series: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """The variance curve of each target week: ``week``, ``event`` and ``coef``, from the result of ``series_before``."""
    competitive = series.filter(F.col("event").isin(*APPARATUS) & (F.col("n") >= MIN_SERIES_SCORES) & (F.round("prior_mean", 9) > COMPETITIVE_MEAN))
    x = F.pow(F.col("prior_mean") - 10, F.lit(2.0))
    fitted = competitive.groupBy(F.col("target_week").alias("week"), "event").agg(F.sum(x * F.col("spread")).alias("sxv"), F.sum(x * x).alias("sxx"))
    defaults = [(int(w), e, float(DEFAULT_VARIANCE_COEF[e])) for w in weeks for e in APPARATUS]
    every = series.sparkSession.createDataFrame(defaults, "week int, event string, default_coef double")
    curves = every.join(fitted, ["week", "event"], "left").select("week", "event", curve_slope().alias("coef"))
    composite = curves.groupBy("week").agg(F.sum("coef").alias("coef")).withColumn("event", F.lit(COMPOSITE))
    return curves.unionByName(composite)


def _with_fits(rows: DataFrame, fits: dict[int, dict[str, float]], terms: Sequence[str]) -> tuple[DataFrame, Column]:
    """Rows of the fitted target weeks, and the linear prediction of each by its own week's coefficients."""
    names = ("intercept", *terms)
    table = rows.sparkSession.createDataFrame(
        [(int(w), *[float(fit[t]) for t in names]) for w, fit in fits.items()], "target_week int, " + ", ".join(f"c_{t} double" for t in names)
    )
    return rows.join(F.broadcast(table), "target_week"), sum((F.col(f"c_{t}") * F.col(t) for t in terms), F.col("c_intercept"))


def score_forecasts(features: DataFrame, series: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Predicted scores of each target week by the linear model fitted on the weeks before it.

    One row per target week and series with two earlier scores, and one per athlete for the all-around.
    A week without earlier training rows has none. All fits come from one aggregate of ``features``.
    """
    columns = (*models.SCORE_TERMS, "score_adj")
    per_week = models.collect_moments(models.score_training_rows(features), columns, "week")
    fits = {}
    for target in weeks:
        past = Moments.empty(len(columns))
        for week, moments in sorted(per_week.items()):
            past = past.merge(moments) if week < target else past
        if past.n:
            fits[target] = models.solve_linear(past, models.SCORE_TERMS)
    rows = series.filter(F.col("event").isin(*APPARATUS) & (F.col("n") >= 2)).select("*", F.col("target_week").alias("week"), *event_indicators())
    rows, prediction = _with_fits(rows, fits, models.SCORE_TERMS)
    events = rows.select("week", *SERIES, prediction.alias("pred_score"))
    composite = events.groupBy("week", "athlete_id").agg(F.sum("pred_score").alias("pred_score"))
    return events.unionByName(composite.withColumn("event", F.lit(COMPOSITE)))


def _weeks_of(mask: str, before: str) -> Column:
    """How many of the weeks in a bit mask precede a week."""
    return F.bit_count(F.expr(f"{mask} & (shiftleft(1L, {before} - 1) - 1)"))


def attendance_before(clean: DataFrame, weeks: Sequence[int], outcome: bool = False) -> DataFrame:
    """Per target week and athlete seen before it: the weeks competed on each event, and those of their team, as bit masks.

    The scores are shuffled once, by athlete, and every target week reads the part of an athlete's season before it.
    ``outcome`` adds whether they ``competed`` in the target week itself, by which forecasts can be judged.
    """
    rows = clean.select("athlete_id", "team", "event", "week").repartition("athlete_id")
    bits = [F.bit_or(F.expr(f"if(event = '{e}' and week between 1 and 64, shiftleft(1L, week - 1), 0L)")).alias(e) for e in EVENTS]
    seasons = rows.groupBy("athlete_id").agg(F.collect_set(F.struct("week", "team")).alias("seen"), F.min("week").alias("week"), *bits)
    team = F.array_min(F.filter("seen", lambda s: s["week"] < F.col("target_week"))["team"])
    athletes = seasons.select("*", F.explode(_later(weeks)).alias("target_week")).select("target_week", "athlete_id", team.alias("team"), *EVENTS)
    before = "if(target_week > 64, -1L, shiftleft(1L, greatest(target_week, 1) - 1) - 1)"
    teams = athletes.groupBy("target_week", "team").agg(F.bit_or(F.expr(f"({' | '.join(EVENTS)}) & {before}")).alias("team_weeks"))
    same = (F.col("a.target_week") == F.col("t.target_week")) & F.col("a.team").eqNullSafe(F.col("t.team"))
    events = F.inline(F.array(*[F.struct(F.lit(e).alias("event"), F.col(f"a.{e}").alias("season")) for e in EVENTS]))
    cells = athletes.alias("a").join(teams.alias("t"), same).select("a.target_week", "a.athlete_id", "t.team_weeks", events)
    competed = [F.expr("shiftright(season, target_week - 1) & 1 = 1").alias("competed")] if outcome else []
    return cells.select("target_week", "athlete_id", "team_weeks", "event", F.expr(f"season & {before}").alias("weeks"), *competed)


def participation_forecasts(clean: DataFrame, attendance: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """The chance of each athlete to compete on each event of the target weeks, by the model fitted on the weeks before.

    The outcome is kept if ``attendance`` has it.
    """
    seen = sorted(r.week for r in clean.select("week").distinct().collect())
    last = {w: max([s for s in seen if 1 <= s < w], default=0) for w in weeks}
    latest = F.broadcast(clean.sparkSession.createDataFrame([(int(w), int(v)) for w, v in last.items()], "target_week int, last_week int"))
    known = attendance.join(latest, "target_week")

    patterns = known.filter("last_week > 0").groupBy("target_week", "last_week", "weeks", "team_weeks").count()
    panel = patterns.withColumn("week", F.explode(F.sequence(F.lit(1), F.col("last_week"))))
    rate = F.coalesce(F.try_divide(_weeks_of("weeks", "week"), _weeks_of("team_weeks", "week")), F.lit(0.0))
    cells = panel.groupBy(
        "target_week", "week", rate.alias("rate"), F.expr("cast(shiftright(weeks, week - 2) & 1 as int) * int(week > 1)").alias("before"),
        F.expr("cast(shiftright(weeks, week - 1) & 1 as int)").alias("competed"),
    ).agg(F.sum("count").alias("n"))
    rows: dict[int, list] = {}
    for target, *cell in cells.collect():
        rows.setdefault(target, []).append(cell)
    fits = {target: models.fit_participation(sorted(found)) for target, found in rows.items()}

    outcome = [c for c in ("competed",) if c in attendance.columns]
    serving = known.select(
        "target_week", "athlete_id", "event", *outcome, F.col("target_week").alias("week"),
        F.when(F.col("target_week") > 1, F.bit_count("weeks") / (F.col("target_week") - 1)).otherwise(0.0).alias("prior_rate"),
        F.expr("if(last_week > 0, cast(shiftright(weeks, last_week - 1) & 1 as int), 0)").alias("competed_last"),
    )
    serving, z = _with_fits(serving, fits, models.PARTICIPATION_TERMS)
    return serving.select("week", *SERIES, (1 / (1 + F.exp(-z))).alias("pred_prob"), *outcome)


def priced_candidates(scores: DataFrame, chances: DataFrame, prices: DataFrame, dated: DataFrame) -> DataFrame:
    """One row per target week, athlete and event with a forecast and a price.

    Prices are linked by the names under which athletes had appeared before the week. Of several prices,
    names and teams the smallest stands.
    """
    roster = dated.groupBy("league", "name", "athlete_id", "team").agg(F.min("week").alias("since"))
    priced = prices.select("league", "name", "event", "price").join(roster, ["league", "name"])
    rows = scores.join(chances, ["week", *SERIES]).join(priced, list(SERIES)).filter(F.col("since") < F.col("week"))
    best = rows.groupBy("week", *SERIES).agg(
        F.max("pred_score").alias("pred_score"), F.max("pred_prob").alias("pred_prob"), F.min(F.struct("price", "name", "team", "league")).alias("_p")
    )
    return best.select("_p.league", "week", *SERIES, "_p.name", "_p.team", "pred_score", "pred_prob", "_p.price")
