"""Constants shared by the jobs: event codes, the season calendar and model defaults."""

from __future__ import annotations

import datetime as _dt

# Apparatus codes in their display order, and the all-around composite.
APPARATUS = ("VT", "UB", "BB", "FX")
COMPOSITE = "AA"
EVENTS = APPARATUS + (COMPOSITE,)

# Score columns of the wide collection rows, one per event.
SCORE_COLUMNS = {"VT": "vt", "UB": "ub", "BB": "bb", "FX": "fx", "AA": "aa"}

# Week 1 of the season starts on this day; earlier days get week 0 or less.
SEASON_START = _dt.date(2025, 12, 30)

# Highest possible score of an apparatus and of the all-around.
CEILING = 10.0
COMPOSITE_CEILING = 40.0

# Per-event coefficients of the variance curve used when a curve cannot be fitted.
DEFAULT_VARIANCE_COEF = {"VT": 0.5, "UB": 1.0, "BB": 0.8, "FX": 0.6}
# Coefficient for an event code the curve does not know.
UNKNOWN_EVENT_VARIANCE_COEF = 0.5

# Floors of the variance estimates and of the beta shape parameters.
VARIANCE_FLOOR = 0.0001
CURVE_COEF_FLOOR = 0.001
BETA_SHAPE_FLOOR = 0.1
SCALED_VARIANCE_FLOOR = 1e-10

# Median absolute deviation divided by this constant estimates a normal standard deviation.
MAD_TO_SIGMA = 0.6745

# From this week on, double-header gains use each athlete's own robust variance.
PERSONAL_VARIANCE_FROM_WEEK = 7

# Lineup defaults: starters per event, probability gate and price of a bench pick.
DEFAULT_SLOTS = 5
DEFAULT_MIN_PROB = 0.7
DEFAULT_BENCH_PRICE = 1500.0
DEFAULT_BUDGET = 92500.0

# Series need this many scores before dispersion statistics are trusted.
MIN_SERIES_SCORES = 3
# Competitive series for the variance curve have a mean above this.
COMPETITIVE_MEAN = 9.5

# Bounds of the logit scale used by score models on 9-10 scores.
LOGIT_LOW = 9.0
LOGIT_HIGH = 10.0
LOGIT_EPS = 0.0001

# Target week used by the weekly reports when none is given.
DEFAULT_TARGET_WEEK = 10
