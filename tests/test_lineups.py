"""Lineup steps: beta gains, boosts and the budgeted search, on small hand-made tables."""

from __future__ import annotations

import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gymcast.functions.beta import beta_shapes, best_of_two_gain, curve_variance
from gymcast.operators import lineups


def test_best_of_two_examples(spark):
    df = spark.createDataFrame([(9.85,), (10.0,)], "m double")
    ceiling = F.lit(10.0)
    var = curve_variance(F.col("m"), F.lit(0.5), ceiling)
    a, b = beta_shapes(F.col("m"), var, ceiling)
    out = df.select("m", var.alias("v"), a.alias("a"), b.alias("b")).select(
        "m", "v", "a", "b", best_of_two_gain(F.col("m"), F.col("a"), F.col("b"), ceiling).alias("g")
    ).collect()
    got = {r.m: r for r in out}
    assert got[9.85].v == pytest.approx(0.01125)
    assert got[9.85].a == pytest.approx(128.378333, abs=1e-6)
    assert got[9.85].b == pytest.approx(1.955, abs=1e-9)
    assert got[9.85].g == pytest.approx(0.056386, abs=1e-6)
    assert got[10.0].a == pytest.approx(0.1) and got[10.0].b == pytest.approx(0.1)
    assert got[10.0].g == pytest.approx(-2.555362, abs=1e-6)


def test_home_boost_rules(spark):
    # Made-up teams: one candidate per (meets, home meets) combination, factor 0.04 on VT.
    combos = [(2, 2), (2, 1), (2, 0), (1, 1), (1, 0)]
    cands = spark.createDataFrame(
        [("L", 5, i, "VT", f"T{i}") for i in range(len(combos))] + [("L", 5, 99, "VT", "Nobody")],
        "league string, week int, athlete_id long, event string, team string",
    )
    status = spark.createDataFrame(
        [("L", 5, f"T{i}", m, h, h > 0, m >= 2, m == 0) for i, (m, h) in enumerate(combos)],
        "league string, week int, team string, meets long, home_meets long, is_home boolean, "
        "is_double boolean, is_bye boolean",
    )
    factors = spark.createDataFrame([("VT", 0.04)], "event string, venue_factor double")
    aliases = spark.createDataFrame([], "alias string, team string")
    got = {r.athlete_id: r.home_boost for r in lineups.home_boost(cands, status, factors, aliases).collect()}
    assert [got[i] for i in range(5)] == pytest.approx([0.04, 0.02, 0.0, 0.04, 0.0])
    assert got[99] == 0.0


def _pool(spark, rows, budget, slots=1, bench=1500.0):
    return spark.createDataFrame(
        [(1, e, a, float(p), float(s), float(budget), slots, bench) for e, a, p, s in rows],
        "scenario_id long, event string, athlete_id long, price double, adjusted_score double, "
        "budget double, slots int, bench_price double",
    )


def test_budget_checked_after_each_event_winner(spark):
    # A (1000, 9.0), B (2000, 9.2), C (3000, 9.8): C has the best value from A.
    rows = [("VT", 1, 1000, 9.0), ("VT", 2, 2000, 9.2), ("VT", 3, 3000, 9.8)]
    rich = lineups.select_starters(_pool(spark, rows, 3000)).collect()
    assert [r.athlete_id for r in rich] == [3]
    # With 2500 the best-value swap (C) is unaffordable, so B is never tried: A stays.
    poor = lineups.select_starters(_pool(spark, rows, 2500)).collect()
    assert [r.athlete_id for r in poor] == [1]


def _search(pool: pd.DataFrame, budget: float, slots: int) -> set[tuple[str, int]]:
    """The upgrade search written out plainly over the whole pool, for comparison."""
    members = {}
    for e, g in pool.groupby("event"):
        g = g.sort_values(["price", "adjusted_score", "athlete_id"], ascending=[True, False, True])
        members[e] = list(g["athlete_id"][:slots])
    info = {(r.event, r.athlete_id): (r.price, r.adjusted_score) for r in pool.itertuples()}
    total = sum(info[(e, a)][0] for e, ms in members.items() for a in ms)
    while total < budget:
        options = []
        for e in sorted(members):
            w = min(members[e], key=lambda a: (info[(e, a)][1], a))
            wp, ws = info[(e, w)]
            cands = [
                (1000.0 * (s - ws) / (p - wp), -a, a, p - wp)
                for (ev, a), (p, s) in info.items()
                if ev == e and a not in members[e] and p > wp and s > ws
            ]
            if not cands:
                continue
            value, _, a, dp = max(cands)
            if dp <= budget - total:
                options.append((value, e, a, w, dp))
        if not options:
            break
        best = max(options, key=lambda o: (o[0], [-ord(c) for c in o[1]]))
        _, e, a, w, dp = best
        members[e] = [x for x in members[e] if x != w] + [a]
        total += dp
    return {(e, a) for e, ms in members.items() for a in ms}


@pytest.mark.parametrize("seed", range(6))
def test_search_matches_plain_version_and_pruning_changes_nothing(spark, seed):
    rng = random.Random(seed)
    tiers = [1000, 1500, 2000, 3000, 4000, 6250]
    rows = []
    for e, a in itertools.product(["BB", "FX", "UB", "VT"], range(1, 16)):
        # Scores on a coarse grid so that ties in score and in value occur.
        rows.append((e, a, rng.choice(tiers), round(9.0 + 0.05 * rng.randint(0, 20), 3)))
    budget, slots = rng.choice([20000, 40000, 60000]), 3
    pool = _pool(spark, rows, budget, slots)
    got = {(r.event, r.athlete_id) for r in lineups.select_starters(pool).collect()}
    unpruned = lineups.greedy_lineup(pool.toPandas())
    assert got == set(zip(unpruned["event"], unpruned["athlete_id"]))
    want = _search(pool.toPandas(), budget, slots)
    assert got == want


def test_one_swap_step_equals_first_search_step(spark):
    rows = [("VT", 1, 1000, 9.0), ("VT", 2, 2000, 9.5), ("VT", 3, 1000, 9.1), ("UB", 4, 1000, 9.2),
            ("UB", 5, 3000, 9.9)]
    pool = _pool(spark, rows, 10000, slots=1)
    seed = lineups.seed_lineup(pool)
    step = {(r.event, r.athlete_id) for r in lineups.swap_step(pool, seed).collect()}
    # Seed: VT 3 (cheapest, better score), UB 4. Values: VT 1000*0.4/1000 = 0.4; UB 0.7/2000*1000 = 0.35.
    assert step == {("VT", 2), ("UB", 4)}


def test_bench_takes_best_non_starter_at_bench_price(spark):
    rows = [("VT", 1, 1000, 9.0), ("VT", 2, 1500, 9.5), ("VT", 3, 1500, 9.6), ("UB", 4, 1000, 9.2)]
    pool = _pool(spark, rows, 2500, slots=1)
    out = lineups.select_lineups(pool).collect()
    bench = {(r.event, r.athlete_id) for r in out if r.role == "bench"}
    starters = {(r.event, r.athlete_id) for r in out if r.role == "starter"}
    assert ("UB", 4) in starters
    vt_starter = [a for e, a in starters if e == "VT"][0]
    assert ("VT", 3 if vt_starter != 3 else 2) in bench
    assert all(not r.over_budget for r in out)
