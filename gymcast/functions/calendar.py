"""Date parsing and season week numbering."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gymcast.config import SEASON_START


def parse_meet_day(col: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` or ``MM/DD/YYYY`` text naming a real calendar day; anything else is null."""
    c = F.col(col) if isinstance(col, str) else col
    iso = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    us = c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    return (
        F.when(iso, F.try_to_date(c, "yyyy-MM-dd"))
        .when(us, F.try_to_date(c, "MM/dd/yyyy"))
    )


def season_week(day: Column | str, start: _dt.date = SEASON_START) -> Column:
    """Week number: floor(days since start / 7) + 1; days before the start give 0 or less."""
    d = F.col(day) if isinstance(day, str) else day
    days = F.datediff(d, F.lit(start))
    return (F.floor(days / F.lit(7)) + 1).cast("int")


def iso_day(day: Column | str) -> Column:
    """The day as ``YYYY-MM-DD`` text."""
    d = F.col(day) if isinstance(day, str) else day
    return F.date_format(d, "yyyy-MM-dd")
