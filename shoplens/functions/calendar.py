"""Calendar flags of a purchase date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months counted as the holiday season: November and December.
HOLIDAY_MONTHS = (11, 12)


def weekend_flag(date: Column | str) -> Column:
    """1 on Saturday or Sunday (``dayofweek`` 7 or 1), else 0."""
    d = F.col(date) if isinstance(date, str) else date
    return F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0)


def holiday_season_flag(date: Column | str, months: Sequence[int] = HOLIDAY_MONTHS) -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return F.when(F.month(d).isin(*months), 1).otherwise(0)
