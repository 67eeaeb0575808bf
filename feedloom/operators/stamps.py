"""Run-date stamps for curated tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAMP_COLUMNS = ("insert_date", "day", "month", "year")
PART_COLUMNS = ("year", "month", "day")
# The run date of jobs that are given none.
RUN_DATE = "2024-04-01"


def as_date(run_date: str | dt.date) -> dt.date:
    return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)


def stamp_run_date(df: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Append ``insert_date`` (yyyyMMdd), ``day``, ``month``, ``year`` as text.

    One ``run_date`` feeds every stamp and every archive path of a run, so
    they cannot disagree across midnight.
    """
    d = as_date(run_date)
    return df.withColumns(
        {
            "insert_date": F.lit(d.strftime("%Y%m%d")),
            "day": F.lit(d.strftime("%d")),
            "month": F.lit(d.strftime("%m")),
            "year": F.lit(d.strftime("%Y")),
        }
    )
