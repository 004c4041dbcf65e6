"""Lineups: candidate boards and budgeted lineup selection for a table of scenarios.

A scenario (league, week, budget, probability gate, slots, bench price) selects from the
board of its league and week. Every step is keyed by ``scenario_id`` so scenarios run in
parallel. Seeding, the weakest member, the best upgrade and bench picks are window and join
expressions. The repeated upgrade search is sequential by nature, so it runs per scenario in
``applyInPandas`` over a pool cut down beforehand: for each (event, price) only the best
``slots + 1`` candidates can ever be seeded, swapped in or benched, because at most ``slots``
of them are members at any time. That cut keeps every scenario's group bounded by
events x distinct prices x (slots + 1) rows, and it changes no lineup.

Ties in every ranking break by event, then by athlete_id ascending.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gymcast.config import APPARATUS, CEILING, PERSONAL_VARIANCE_FROM_WEEK, UNKNOWN_EVENT_VARIANCE_COEF
from gymcast.functions.beta import beta_shapes, best_of_two_gain, curve_variance
from gymcast.functions.ranking import row_positions
from gymcast.operators.uncertainty import event_ceiling

KEY = ("league", "week", "athlete_id", "event")
POOL_COLUMNS = ("scenario_id", "event", "athlete_id", "price", "adjusted_score")
LINEUP_SCHEMA = (
    "scenario_id long, event string, athlete_id long, role string, price double, "
    "adjusted_score double, over_budget boolean"
)


def roster_identity(roster: DataFrame) -> DataFrame:
    """One row per (league, athlete_id): the smallest name and the smallest team."""
    return roster.groupBy("league", "athlete_id").agg(F.min("name").alias("name"), F.min("team").alias("team"))


def cheapest_prices(linked: DataFrame) -> DataFrame:
    """Smallest linked price per (league, athlete_id, event)."""
    return (
        linked.filter(F.col("athlete_id").isNotNull())
        .groupBy("league", "athlete_id", "event")
        .agg(F.min("price").alias("price"))
    )


def stand_in_candidates(
    targets: DataFrame, roster: DataFrame, form: DataFrame, participation: DataFrame, prices: DataFrame
) -> DataFrame:
    """Candidates per (league, week) from past form, participation and the cheapest price.

    ``targets`` holds distinct (league, week); ``form`` and ``participation`` are serving
    features keyed by (target_week, athlete_id, event). Rows missing any input are absent.
    Athletes meet their prices before they are spread over the weeks, so that only priced ones are.
    """
    priced = roster_identity(roster).join(prices.filter(F.col("event").isin(*APPARATUS)), ["league", "athlete_id"])
    f = form.select(
        F.col("target_week").alias("week"), "athlete_id", "event", F.col("prior_mean").alias("pred_score")
    )
    p = participation.select(
        F.col("target_week").alias("week"), "athlete_id", "event", F.col("prior_rate").alias("pred_prob")
    )
    return (
        priced.join(targets, "league")
        .join(f, ["week", "athlete_id", "event"])
        .join(p, ["week", "athlete_id", "event"])
        .select(*KEY, "name", "team", "pred_score", "pred_prob", "price")
    )


def canonical_team(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Adds ``canonical``: the alias target of ``team`` when it is an alias, else the team."""
    # The alias table grows with the number of teams: adaptive execution broadcasts it by size.
    a = aliases.select(F.col("alias").alias("_alias"), F.col("team").alias("_target"))
    return df.join(a, df["team"] == a["_alias"], "left").withColumn(
        "canonical", F.coalesce("_target", "team")
    ).drop("_alias", "_target")


def _status_by_canonical(status: DataFrame) -> DataFrame:
    return status.select(
        "league", "week", F.col("team").alias("canonical"), "meets", "home_meets", "is_home",
        "is_double", "is_bye",
    )


def exclude_byes(candidates: DataFrame, status: DataFrame, aliases: DataFrame) -> DataFrame:
    """Candidates minus those whose (canonical) team has a bye that league and week."""
    byes = _status_by_canonical(status).filter(F.col("is_bye")).select("league", "week", "canonical")
    return (
        canonical_team(candidates, aliases)
        .join(byes, ["league", "week", "canonical"], "left_anti")
        .drop("canonical")
    )


def home_boost(kept: DataFrame, status: DataFrame, factors: DataFrame, aliases: DataFrame) -> DataFrame:
    """Adds ``home_boost``: the expected venue gain of each candidate that week."""
    f = F.broadcast(factors.select("event", F.col("venue_factor").alias("_f")))
    rows = canonical_team(kept, aliases).join(_status_by_canonical(status), ["league", "week", "canonical"], "left")
    factor = F.coalesce(F.col("_f"), F.lit(0.0))
    boost = (
        F.when(F.col("meets").isNull(), F.lit(0.0))
        .when(
            F.col("is_double"),
            F.when(F.col("home_meets") >= 2, factor)
            .when(F.col("home_meets") == 1, factor / 2)
            .otherwise(F.lit(0.0)),
        )
        .when(F.col("is_home"), factor)
        .otherwise(F.lit(0.0))
    )
    return rows.join(f, "event", "left").withColumn("home_boost", boost).select(
        *kept.columns, "home_boost", F.coalesce(F.col("is_double"), F.lit(False)).alias("_double")
    )


def _coef(rows: DataFrame, curve: DataFrame) -> DataFrame:
    """Adds the curve's coefficient of the event, and of the week if the curve has weeks."""
    keys = [c for c in ("week", "event") if c in curve.columns]
    c = F.broadcast(curve.select(*keys, F.col("coef").alias("_coef")))
    return rows.join(c, keys, "left").withColumn(
        "_coef", F.coalesce(F.col("_coef"), F.lit(UNKNOWN_EVENT_VARIANCE_COEF))
    )


def best_of_two_boost(candidates: DataFrame, curve: DataFrame) -> DataFrame:
    """Beta shapes and the uncapped best-of-two gain for every candidate."""
    ceiling = F.lit(CEILING)
    m = F.col("pred_score")
    rows = _coef(candidates, curve)
    variance = curve_variance(m, F.col("_coef"), ceiling)
    a, b = beta_shapes(m, variance, ceiling)
    out = rows.select(*KEY, m.alias("_m"), a.alias("a"), b.alias("b"))
    return out.select(*KEY, "a", "b", best_of_two_gain(F.col("_m"), F.col("a"), F.col("b"), ceiling).alias("boost"))


def double_header_boost(boosted: DataFrame, curve: DataFrame, series: DataFrame) -> DataFrame:
    """Adds ``double_header_boost`` to rows of :func:`home_boost` (which carry ``pred_score``).

    ``series`` holds the robust ``variance`` (null below three scores) and best score ``prior_high``
    of each series before each ``target_week``.

    Only teams with two or more meets gain. From week 7 the athlete's robust variance of
    earlier weeks is used (no gain without one); earlier weeks use the variance curve. The
    gain is capped by max(0, best earlier score - mean).
    """
    known = series.select(
        F.col("target_week").alias("week"), "athlete_id", "event", F.col("variance").alias("_pv"), F.col("prior_high").alias("_best")
    )
    rows = _coef(boosted.join(known, ["week", "athlete_id", "event"], "left"), curve)
    ceiling = event_ceiling(F.col("event"))
    late = F.col("week") >= PERSONAL_VARIANCE_FROM_WEEK
    # Intermediate columns are materialised step by step: the shapes feed six log-gamma terms,
    # and inlining them would give one expression too large for code generation.
    rows = rows.withColumn("_m", F.col("pred_score") + F.col("home_boost"))
    m = F.col("_m")
    rows = rows.withColumn(
        "_var", F.when(late, F.col("_pv")).otherwise(curve_variance(m, F.col("_coef"), ceiling))
    )
    a, b = beta_shapes(m, F.col("_var"), ceiling)
    rows = rows.withColumn("_a", a).withColumn("_b", b)
    rows = rows.withColumn("_gain", best_of_two_gain(m, F.col("_a"), F.col("_b"), ceiling))
    gain = F.col("_gain")
    capped = F.when(
        F.col("_best").isNotNull(), F.least(gain, F.greatest(F.lit(0.0), F.col("_best") - m))
    ).otherwise(gain)
    boost = (
        F.when(~F.col("_double"), F.lit(0.0))
        .when(late & F.col("_pv").isNull(), F.lit(0.0))
        .otherwise(capped)
    )
    return rows.select(*boosted.columns, boost.alias("double_header_boost"))


def candidate_board(with_boosts: DataFrame, candidates: DataFrame) -> DataFrame:
    """The ranked board: prediction plus both boosts, ranked per (league, week, event).

    ``adjusted_score`` is rounded to nine decimals, far below score resolution.
    """
    c = candidates.select(*KEY, "name", "price", "pred_score", "pred_prob")
    rows = with_boosts.select(*KEY, "home_boost", "double_header_boost").join(c, list(KEY))
    # Rounded to nine decimals so that sums taken in another order rank and tie alike.
    adjusted = F.round(F.col("pred_score") + F.col("home_boost") + F.col("double_header_boost"), 9)
    # Positions are computed without gathering a league's whole board in one task.
    ranked = row_positions(
        rows.withColumn("adjusted_score", adjusted), ["league", "week", "event"],
        [F.col("adjusted_score").desc(), F.col("athlete_id")], "board_rank",
    )
    return ranked.select(
        *KEY, "name", "price", "pred_score", "pred_prob", "home_boost", "double_header_boost",
        "adjusted_score", "board_rank",
    )


def scenario_pool(board: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Board rows of each scenario's league and week that pass its probability gate."""
    s = scenarios.select("scenario_id", "league", "week", "budget", "min_prob", "slots", "bench_price")
    return (
        board.join(s, ["league", "week"])
        .filter(F.col("pred_prob") >= F.col("min_prob"))
        .select(*POOL_COLUMNS, "budget", "slots", "bench_price")
    )


def _most_slots(pool: DataFrame) -> int:
    """The largest slot count of any scenario (one scalar), used as a literal rank bound so that
    Spark limits each group before the shuffle instead of sorting whole groups."""
    value = pool.agg(F.max("slots")).first()[0]
    return int(value) if value is not None else 0


def seed_lineup(pool: DataFrame) -> DataFrame:
    """The ``slots`` cheapest per scenario and event, better scores first among equal prices."""
    w = Window.partitionBy("scenario_id", "event").orderBy(
        F.col("price"), F.col("adjusted_score").desc(), F.col("athlete_id")
    )
    ranked = pool.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= _most_slots(pool))
    return ranked.filter(F.col("_rn") <= F.col("slots")).select(*POOL_COLUMNS)


def weakest_member(lineup: DataFrame) -> DataFrame:
    """Per scenario and event, the member with the lowest score (ties: smallest athlete_id)."""
    w = Window.partitionBy("scenario_id", "event").orderBy(F.col("adjusted_score"), F.col("athlete_id"))
    return lineup.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*POOL_COLUMNS)


def best_upgrade(pool: DataFrame, lineup: DataFrame) -> DataFrame:
    """Per scenario and event, the best-value replacement of the weakest member, if any."""
    weak = weakest_member(lineup).select(
        "scenario_id", "event", F.col("athlete_id").alias("out_athlete_id"),
        F.col("price").alias("_wp"), F.col("adjusted_score").alias("_ws"),
    )
    outside = pool.select(*POOL_COLUMNS).join(
        lineup.select("scenario_id", "event", "athlete_id"), ["scenario_id", "event", "athlete_id"], "left_anti"
    )
    cand = (
        outside.join(weak, ["scenario_id", "event"])
        .filter((F.col("price") > F.col("_wp")) & (F.col("adjusted_score") > F.col("_ws")))
        .select(
            "scenario_id", "event", "out_athlete_id", F.col("athlete_id").alias("in_athlete_id"),
            (F.col("price") - F.col("_wp")).alias("price_delta"),
            (F.col("adjusted_score") - F.col("_ws")).alias("score_delta"),
        )
        .withColumn("value", F.lit(1000.0) * F.col("score_delta") / F.col("price_delta"))
    )
    w = Window.partitionBy("scenario_id", "event").orderBy(F.col("value").desc(), F.col("in_athlete_id"))
    return cand.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _budgets(pool: DataFrame) -> DataFrame:
    return pool.select("scenario_id", "budget").distinct()


def swap_step(pool: DataFrame, seed: DataFrame) -> DataFrame:
    """The seed with the single best affordable upgrade applied (or unchanged)."""
    total = seed.groupBy("scenario_id").agg(F.sum("price").alias("_total"))
    state = total.join(_budgets(pool), "scenario_id")
    ups = best_upgrade(pool, seed).join(state, "scenario_id").filter(
        (F.col("_total") < F.col("budget")) & (F.col("price_delta") <= F.col("budget") - F.col("_total"))
    )
    w = Window.partitionBy("scenario_id").orderBy(F.col("value").desc(), F.col("event"), F.col("in_athlete_id"))
    chosen = ups.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(
        "scenario_id", "event", "out_athlete_id", "in_athlete_id"
    )
    kept = seed.join(
        chosen.select("scenario_id", "event", F.col("out_athlete_id").alias("athlete_id")),
        ["scenario_id", "event", "athlete_id"], "left_anti",
    )
    added = chosen.join(
        pool.select(*POOL_COLUMNS).withColumnRenamed("athlete_id", "in_athlete_id"),
        ["scenario_id", "event", "in_athlete_id"],
    ).select("scenario_id", "event", F.col("in_athlete_id").alias("athlete_id"), "price", "adjusted_score")
    return kept.select(*POOL_COLUMNS).unionByName(added)


def prune_pool(pool: DataFrame) -> DataFrame:
    """Keep the best ``slots + 1`` per (scenario, event, price); see the module notes."""
    w = Window.partitionBy("scenario_id", "event", "price").orderBy(
        F.col("adjusted_score").desc(), F.col("athlete_id")
    )
    ranked = pool.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= _most_slots(pool) + 1)
    return ranked.filter(F.col("_rn") <= F.col("slots") + 1).drop("_rn")


class _EventPool:
    """One event's candidates of a scenario as arrays, ordered for seeding."""

    def __init__(self, ids: np.ndarray, price: np.ndarray, score: np.ndarray, slots: int):
        order = np.lexsort((ids, -score, price))
        self.ids, self.price, self.score = ids[order], price[order], score[order]
        self.member = np.zeros(len(ids), dtype=bool)
        self.member[: min(slots, len(ids))] = True

    def cost(self) -> float:
        return float(self.price[self.member].sum())

    def best_upgrade(self) -> tuple[float, int, int, float] | None:
        """(value, index in, index out, price delta) of the best swap for the weakest member."""
        members = np.flatnonzero(self.member)
        if not len(members):
            return None
        weakest = members[np.lexsort((self.ids[members], self.score[members]))[0]]
        wp, ws = self.price[weakest], self.score[weakest]
        ok = ~self.member & (self.price > wp) & (self.score > ws)
        if not ok.any():
            return None
        idx = np.flatnonzero(ok)
        value = 1000.0 * (self.score[idx] - ws) / (self.price[idx] - wp)
        pick = idx[np.lexsort((self.ids[idx], -value))[0]]
        return float(1000.0 * (self.score[pick] - ws) / (self.price[pick] - wp)), int(pick), int(weakest), float(
            self.price[pick] - wp
        )


def greedy_lineup(pool: pd.DataFrame) -> pd.DataFrame:
    """Seed and upgrade one scenario's lineup in memory (its pool is small and bounded)."""
    budget = float(pool["budget"].iloc[0])
    slots = int(pool["slots"].iloc[0])
    events = {
        e: _EventPool(
            g["athlete_id"].to_numpy(dtype=np.int64), g["price"].to_numpy(dtype=float),
            g["adjusted_score"].to_numpy(dtype=float), slots,
        )
        for e, g in pool.groupby("event", sort=True)
    }
    seed_total = sum(ev.cost() for ev in events.values())
    total = seed_total
    while total < budget:
        best = None
        for name in sorted(events):
            up = events[name].best_upgrade()
            if up is None or up[3] > budget - total:
                continue
            if best is None or up[0] > best[0]:
                best = (up[0], name, up[1], up[2], up[3])
        if best is None:
            break
        _, name, pick, out, delta = best
        events[name].member[out] = False
        events[name].member[pick] = True
        total += delta
    sid = int(pool["scenario_id"].iloc[0])
    rows = []
    for name in sorted(events):
        ev = events[name]
        for i in np.flatnonzero(ev.member)[np.argsort(ev.ids[ev.member], kind="stable")]:
            rows.append((sid, name, int(ev.ids[i]), "starter", float(ev.price[i]), float(ev.score[i]), seed_total > budget))
    return pd.DataFrame(
        rows, columns=["scenario_id", "event", "athlete_id", "role", "price", "adjusted_score", "over_budget"]
    )


def select_starters(pool: DataFrame) -> DataFrame:
    """Starters per scenario from the seed by repeated best-value upgrades within budget."""
    pruned = prune_pool(pool).select(*POOL_COLUMNS, "budget", "slots")
    return pruned.groupBy("scenario_id").applyInPandas(greedy_lineup, LINEUP_SCHEMA)


def bench_fill(pool: DataFrame, starters: DataFrame) -> DataFrame:
    """Per scenario and starter event, the best non-starter priced exactly at the bench price."""
    events = starters.select("scenario_id", "event").distinct()
    cand = (
        pool.filter(F.col("price") == F.col("bench_price"))
        .join(events, ["scenario_id", "event"])
        .join(starters.select("scenario_id", "event", "athlete_id"), ["scenario_id", "event", "athlete_id"], "left_anti")
    )
    w = Window.partitionBy("scenario_id", "event").orderBy(F.col("adjusted_score").desc(), F.col("athlete_id"))
    return cand.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*POOL_COLUMNS)


def select_lineups(pool: DataFrame, starters: DataFrame | None = None) -> DataFrame:
    """Starters and bench picks of every scenario.

    ``starters`` may be passed when already materialised, so the search is not run twice.
    """
    starters = select_starters(pool) if starters is None else starters
    over = starters.select("scenario_id", "over_budget").distinct()
    bench = bench_fill(pool, starters).join(over, "scenario_id").select(
        "scenario_id", "event", "athlete_id", F.lit("bench").alias("role"), "price", "adjusted_score",
        "over_budget",
    )
    return starters.unionByName(bench)


def lineup_totals(lineups: DataFrame) -> DataFrame:
    """Cost of all rows; projected = per event the five best scores, summed over events."""
    w = Window.partitionBy("scenario_id", "event").orderBy(F.col("adjusted_score").desc(), F.col("athlete_id"))
    ranked = lineups.withColumn("_rn", F.row_number().over(w))
    return ranked.groupBy("scenario_id").agg(
        F.sum("price").alias("total_cost"),
        F.sum(F.when(F.col("_rn") <= 5, F.col("adjusted_score")).otherwise(F.lit(0.0))).alias("projected"),
        F.count("*").alias("members"),
    )


def lineup_actuals(lineups: DataFrame, scenarios: DataFrame, clean: DataFrame) -> DataFrame:
    """Lineup rows beside the best adjusted score achieved that scenario week."""
    best = (
        clean.filter(F.col("score_adj").isNotNull())
        .groupBy("athlete_id", "event", "week")
        .agg(F.max("score_adj").alias("actual"))
    )
    weeks = scenarios.select("scenario_id", "week")
    return (
        lineups.join(weeks, "scenario_id")
        .join(best, ["athlete_id", "event", "week"])
        .select("scenario_id", "event", "athlete_id", "adjusted_score", "actual")
    )


def lineup_results(lineups: DataFrame, scenarios: DataFrame, clean: DataFrame, counted: int = 5) -> DataFrame:
    """Per lineup: members that ``competed`` in the scenario week, and the ``actual`` points of the best ones.

    Each member counts with the best score of the week on the event; an event counts its ``counted`` highest.
    """
    achieved = lineup_actuals(lineups, scenarios, clean)
    best = Window.partitionBy("scenario_id", "event").orderBy(F.desc("actual"), "athlete_id")
    points = F.when(F.row_number().over(best) <= counted, F.col("actual"))
    sums = achieved.withColumn("points", points).groupBy("scenario_id").agg(F.count("*").alias("competed"), F.sum("points").alias("actual"))
    return lineups.select("scenario_id").distinct().join(sums, "scenario_id", "left").fillna({"competed": 0, "actual": 0.0})


def stage_counts(
    targets: DataFrame, clean: DataFrame, unpriced: DataFrame, candidates: DataFrame, kept: DataFrame,
    board: DataFrame,
) -> DataFrame:
    """Row counts of the weekly run per (league, week) and metric; zero counts are kept."""
    t = targets.select("league", F.col("week").alias("target_week")).distinct()
    cut = (
        clean.groupBy("league", "week").agg(F.count("*").alias("n")).join(t, "league")
        .filter(F.col("week") >= F.col("target_week"))
        .groupBy("league", F.col("target_week").alias("week")).agg(F.sum("n").alias("cut_off"))
    )
    unp = unpriced.groupBy("league").agg(F.count("*").alias("unpriced"))
    bye = (
        candidates.join(kept.select(*KEY), list(KEY), "left_anti")
        .groupBy("league", "week").agg(F.count("*").alias("on_bye"))
    )
    brd = board.groupBy("league", "week").agg(
        F.count_if(F.col("home_boost") > 0).alias("home_adjusted"),
        F.count_if(F.col("double_header_boost") != 0).alias("boosted"),
    )
    base = targets.select("league", "week").distinct()
    wide = (
        base.join(cut, ["league", "week"], "left")
        .join(unp, "league", "left")
        .join(bye, ["league", "week"], "left")
        .join(brd, ["league", "week"], "left")
    )
    metrics = ("cut_off", "unpriced", "on_bye", "home_adjusted", "boosted")
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("long").alias("n")) for m in metrics])
    return wide.select("league", "week", F.inline(cells))


# Reference SQL (DuckDB) for the candidate and lineup steps, built on the cleaning, price
# list, schedule and dispersion SQL of the other operator modules.
def _lineup_cte() -> str:
    from gymcast.operators.cleaning import CLEAN_CTE
    from gymcast.operators.pricing import LISTINGS_CTE
    from gymcast.operators.schedule import SCHEDULE_CTE
    from gymcast.operators.uncertainty import CURVE_CTE

    g = "(lgamma({x} + 0.5) - lgamma({x}))"
    emax = (
        "(a / (a + b) + exp(" + g.format(x="a") + " + " + g.format(x="b") + " - " + g.format(x="(a + b)")
        + ") / (sqrt(pi()) * (a + b)))"
    )
    return (
        CLEAN_CTE + "," + LISTINGS_CTE + "," + SCHEDULE_CTE + "," + CURVE_CTE + """,
tw AS (SELECT DISTINCT league, week FROM lineup_scenarios),
tgt AS (SELECT DISTINCT week AS t FROM tw),
hist AS (SELECT c.*, tgt.t FROM clean c JOIN tgt ON c.week < tgt.t
         WHERE c.score_adj IS NOT NULL AND c.event IN ('VT', 'UB', 'BB', 'FX')),
nwf AS (SELECT t, athlete_id, event, avg(score_adj) AS prior_mean FROM hist GROUP BY ALL HAVING count(*) >= 2),
ph AS (SELECT c.athlete_id, c.event, c.week, tgt.t FROM clean c JOIN tgt ON c.week < tgt.t),
pm AS (SELECT t, max(week) AS m FROM ph GROUP BY t),
pa AS (SELECT DISTINCT t, athlete_id FROM ph),
ps AS (SELECT ph.t, ph.athlete_id, ph.event, count(DISTINCT ph.week) AS n,
              max(CASE WHEN ph.week = pm.m THEN 1 ELSE 0 END) AS last
       FROM ph JOIN pm USING (t) WHERE ph.week >= 1 GROUP BY ALL),
npf AS (
  SELECT pa.t, pa.athlete_id, e.event,
         CASE WHEN pa.t > 1 THEN coalesce(ps.n, 0) / (pa.t - 1) ELSE 0.0 END AS prior_rate
  FROM pa CROSS JOIN (SELECT unnest(['VT', 'UB', 'BB', 'FX', 'AA']) AS event) e
  LEFT JOIN ps ON ps.t = pa.t AND ps.athlete_id = pa.athlete_id AND ps.event = e.event
),
rid AS (SELECT league, athlete_id, min(name) AS name, min(team) AS team FROM roster GROUP BY ALL),
cp AS (SELECT p.league, r.athlete_id, p.event, min(p.price) AS price
       FROM prices p JOIN roster r ON r.league = p.league AND r.name = p.name GROUP BY ALL),
cand AS (
  SELECT tw.league, tw.week, rid.athlete_id, e.event, rid.name, rid.team,
         nwf.prior_mean AS pred_score, npf.prior_rate AS pred_prob, cp.price
  FROM tw JOIN rid USING (league) CROSS JOIN (SELECT unnest(['VT', 'UB', 'BB', 'FX']) AS event) e
  JOIN nwf ON nwf.t = tw.week AND nwf.athlete_id = rid.athlete_id AND nwf.event = e.event
  JOIN npf ON npf.t = tw.week AND npf.athlete_id = rid.athlete_id AND npf.event = e.event
  JOIN cp ON cp.league = tw.league AND cp.athlete_id = rid.athlete_id AND cp.event = e.event
),
canon AS (SELECT cand.*, coalesce(a.team, cand.team) AS canonical FROM cand LEFT JOIN team_aliases a ON a.alias = cand.team),
kept AS (
  SELECT * FROM canon k WHERE NOT EXISTS (
    SELECT 1 FROM status s WHERE s.league = k.league AND s.week = k.week AND s.team = k.canonical AND s.is_bye)
),
hb AS (
  SELECT k.*, CASE WHEN s.meets IS NULL THEN 0.0
                   WHEN s.is_double THEN CASE WHEN s.home_meets >= 2 THEN coalesce(hf.venue_factor, 0.0)
                                              WHEN s.home_meets = 1 THEN coalesce(hf.venue_factor, 0.0) / 2
                                              ELSE 0.0 END
                   WHEN s.is_home THEN coalesce(hf.venue_factor, 0.0) ELSE 0.0 END AS home_boost,
         coalesce(s.is_double, false) AS dbl
  FROM kept k LEFT JOIN status s ON s.league = k.league AND s.week = k.week AND s.team = k.canonical
  LEFT JOIN home_factors hf ON hf.event = k.event
),
rvr AS (SELECT c.athlete_id, c.event, c.score_adj, tgt.t FROM clean c JOIN tgt ON c.week < tgt.t WHERE c.score_adj IS NOT NULL),
rvm AS (SELECT t, athlete_id, event, median(score_adj) AS med FROM rvr GROUP BY ALL HAVING count(*) >= 3),
rv AS (SELECT r.t, r.athlete_id, r.event, greatest(pow(median(abs(r.score_adj - m.med)) / 0.6745, 2), 0.0001) AS pv
       FROM rvr r JOIN rvm m USING (t, athlete_id, event) GROUP BY ALL),
bs AS (SELECT t, athlete_id, event, max(score_adj) AS best FROM rvr GROUP BY ALL),
dh_in AS (
  SELECT hb.*, hb.pred_score + hb.home_boost AS m, coalesce(cu.coef, 0.5) AS coef, rv.pv, bs.best
  FROM hb LEFT JOIN curve cu ON cu.event = hb.event
  LEFT JOIN rv ON rv.t = hb.week AND rv.athlete_id = hb.athlete_id AND rv.event = hb.event
  LEFT JOIN bs ON bs.t = hb.week AND bs.athlete_id = hb.athlete_id AND bs.event = hb.event
),
dh_v AS (
  SELECT *, CASE WHEN week >= 7 THEN pv ELSE greatest(coef * pow(m - 10, 2), 0.0001) END AS var FROM dh_in
),
dh_uv AS (SELECT *, m / 10 AS u, greatest(var / 100, 1e-10) AS v FROM dh_v),
dh_a AS (SELECT *, u * u * (1 - u) / v - u AS a0 FROM dh_uv),
dh_ab AS (SELECT *, greatest(a0, 0.1) AS a, greatest(CASE WHEN u <= 0 THEN 1.0 ELSE a0 / u - a0 END, 0.1) AS b FROM dh_a),
dh AS (
  SELECT *, CASE WHEN NOT dbl THEN 0.0 WHEN week >= 7 AND pv IS NULL THEN 0.0
                 WHEN best IS NOT NULL THEN least(10 * """ + emax + """ - m, greatest(0.0, best - m))
                 ELSE 10 * """ + emax + """ - m END AS double_header_boost
  FROM dh_ab
),
board AS (
  SELECT league, week, athlete_id, event, name, price, pred_score, pred_prob, home_boost, double_header_boost,
         round(pred_score + home_boost + double_header_boost, 9) AS adjusted_score,
         CAST(row_number() OVER (PARTITION BY league, week, event
              ORDER BY round(pred_score + home_boost + double_header_boost, 9) DESC, athlete_id) AS INTEGER) AS board_rank
  FROM dh
),
b2_uv AS (
  SELECT c.league, c.week, c.athlete_id, c.event, c.pred_score AS m, c.pred_score / 10 AS u,
         greatest(greatest(coalesce(cu.coef, 0.5) * pow(c.pred_score - 10, 2), 0.0001) / 100, 1e-10) AS v
  FROM cand c LEFT JOIN curve cu ON cu.event = c.event
),
b2_a AS (SELECT *, u * u * (1 - u) / v - u AS a0 FROM b2_uv),
b2 AS (SELECT *, greatest(a0, 0.1) AS a, greatest(CASE WHEN u <= 0 THEN 1.0 ELSE a0 / u - a0 END, 0.1) AS b FROM b2_a),
pool AS (
  SELECT s.scenario_id, b.event, b.athlete_id, b.price, b.adjusted_score, s.budget, s.slots, s.bench_price
  FROM board b JOIN lineup_scenarios s ON s.league = b.league AND s.week = b.week WHERE b.pred_prob >= s.min_prob
),
seed AS (
  SELECT scenario_id, event, athlete_id, price, adjusted_score FROM (
    SELECT *, row_number() OVER (PARTITION BY scenario_id, event ORDER BY price, adjusted_score DESC, athlete_id) AS rn
    FROM pool) WHERE rn <= slots
),
weak AS (
  SELECT scenario_id, event, athlete_id, price, adjusted_score FROM (
    SELECT *, row_number() OVER (PARTITION BY scenario_id, event ORDER BY adjusted_score, athlete_id) AS rn
    FROM seed) WHERE rn = 1
),
upg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.scenario_id, p.event, w.athlete_id AS out_athlete_id, p.athlete_id AS in_athlete_id,
           p.price - w.price AS price_delta, p.adjusted_score - w.adjusted_score AS score_delta,
           1000.0 * (p.adjusted_score - w.adjusted_score) / (p.price - w.price) AS value,
           row_number() OVER (PARTITION BY p.scenario_id, p.event
                              ORDER BY 1000.0 * (p.adjusted_score - w.adjusted_score) / (p.price - w.price) DESC,
                                       p.athlete_id) AS rn
    FROM pool p JOIN weak w ON w.scenario_id = p.scenario_id AND w.event = p.event
    WHERE p.price > w.price AND p.adjusted_score > w.adjusted_score
      AND NOT EXISTS (SELECT 1 FROM seed s WHERE s.scenario_id = p.scenario_id AND s.event = p.event
                      AND s.athlete_id = p.athlete_id)
  ) WHERE rn = 1
)"""
    )


STAND_IN_CANDIDATES_SQL = "WITH " + _lineup_cte() + "\nSELECT * FROM cand"
EXCLUDE_BYES_SQL = "WITH " + _lineup_cte() + "\nSELECT league, week, athlete_id, event, team FROM kept"
HOME_BOOST_SQL = "WITH " + _lineup_cte() + "\nSELECT league, week, athlete_id, event, home_boost FROM hb"
DOUBLE_HEADER_BOOST_SQL = "WITH " + _lineup_cte() + "\nSELECT league, week, athlete_id, event, double_header_boost FROM dh"
BEST_OF_TWO_BOOST_SQL = "WITH " + _lineup_cte() + """
SELECT league, week, athlete_id, event, a, b,
       10 * (a / (a + b) + exp((lgamma(a + 0.5) - lgamma(a)) + (lgamma(b + 0.5) - lgamma(b))
             - (lgamma(a + b + 0.5) - lgamma(a + b))) / (sqrt(pi()) * (a + b))) - m AS boost
FROM b2"""
CANDIDATE_BOARD_SQL = "WITH " + _lineup_cte() + "\nSELECT * FROM board"
SEED_LINEUP_SQL = "WITH " + _lineup_cte() + "\nSELECT * FROM seed"
WEAKEST_MEMBER_SQL = "WITH " + _lineup_cte() + "\nSELECT * FROM weak"
BEST_UPGRADE_SQL = "WITH " + _lineup_cte() + "\nSELECT * FROM upg"
SWAP_STEP_SQL = "WITH " + _lineup_cte() + """,
tot AS (SELECT scenario_id, sum(price) AS total FROM seed GROUP BY scenario_id),
bud AS (SELECT DISTINCT scenario_id, budget FROM pool),
pick AS (
  SELECT * FROM (
    SELECT u.*, row_number() OVER (PARTITION BY u.scenario_id ORDER BY u.value DESC, u.event, u.in_athlete_id) AS rn
    FROM upg u JOIN tot USING (scenario_id) JOIN bud USING (scenario_id)
    WHERE tot.total < bud.budget AND u.price_delta <= bud.budget - tot.total
  ) WHERE rn = 1
)
SELECT s.* FROM seed s
WHERE NOT EXISTS (SELECT 1 FROM pick k WHERE k.scenario_id = s.scenario_id AND k.event = s.event
                  AND k.out_athlete_id = s.athlete_id)
UNION ALL
SELECT p.scenario_id, p.event, p.athlete_id, p.price, p.adjusted_score
FROM pick k JOIN pool p ON p.scenario_id = k.scenario_id AND p.event = k.event AND p.athlete_id = k.in_athlete_id"""
STAGE_COUNTS_SQL = "WITH " + _lineup_cte() + """,
base AS (SELECT DISTINCT league, week FROM lineup_scenarios),
m_cut AS (SELECT b.league, b.week, count(c.league) AS n FROM base b
          LEFT JOIN clean c ON c.league = b.league AND c.week >= b.week GROUP BY b.league, b.week),
m_unp AS (SELECT b.league, b.week, count(p.page_id) AS n FROM base b
          LEFT JOIN parsed_listings p ON p.league = b.league AND p.price IS NULL GROUP BY b.league, b.week),
m_bye AS (SELECT b.league, b.week, count(c.athlete_id) AS n FROM base b
          LEFT JOIN cand c ON c.league = b.league AND c.week = b.week
           AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.league = c.league AND k.week = c.week
                           AND k.athlete_id = c.athlete_id AND k.event = c.event)
          GROUP BY b.league, b.week),
m_home AS (SELECT b.league, b.week, count(d.athlete_id) AS n FROM base b
           LEFT JOIN board d ON d.league = b.league AND d.week = b.week AND d.home_boost > 0 GROUP BY b.league, b.week),
m_boost AS (SELECT b.league, b.week, count(d.athlete_id) AS n FROM base b
            LEFT JOIN board d ON d.league = b.league AND d.week = b.week AND d.double_header_boost <> 0
            GROUP BY b.league, b.week)
SELECT league, week, 'cut_off' AS metric, CAST(n AS BIGINT) AS n FROM m_cut
UNION ALL SELECT league, week, 'unpriced', CAST(n AS BIGINT) FROM m_unp
UNION ALL SELECT league, week, 'on_bye', CAST(n AS BIGINT) FROM m_bye
UNION ALL SELECT league, week, 'home_adjusted', CAST(n AS BIGINT) FROM m_home
UNION ALL SELECT league, week, 'boosted', CAST(n AS BIGINT) FROM m_boost"""
