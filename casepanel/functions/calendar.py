"""Calendar fields of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekend_flag(date) -> Column:
    """1 on Saturday and Sunday, else 0 (``weekday`` counts Monday as 0)."""
    return F.when(F.weekday(_col(date)).isin(5, 6), F.lit(1)).otherwise(F.lit(0))


def season(date) -> Column:
    """Calendar quarter minus one: January to March 0, ..., October to December 3."""
    return (F.quarter(_col(date)) - F.lit(1)).cast("int")


def month_start(date) -> Column:
    return F.trunc(_col(date), "month")


def week_start(date) -> Column:
    """The Monday on or before the date."""
    return F.date_sub(_col(date), F.weekday(_col(date)))
