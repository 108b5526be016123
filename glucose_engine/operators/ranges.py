"""Time-in-range statistics as aggregate expressions (partial-aggregation friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glucose_engine.settings import HIGH_MG_DL, LOW_MG_DL


def range_aggs(glucose: Column | str = "glucose", prefix: str = "") -> list[Column]:
    """Count, mean and percent below / in / above range of the non-null values.

    Shares are weighted by reading.  With no value the count is 0 and the rest null.
    """
    g = F.col(glucose) if isinstance(glucose, str) else glucose
    n = F.count(g)
    return [
        n.alias(f"{prefix}n"),
        F.avg(g).alias(f"{prefix}mean_glucose"),
        F.try_divide(F.count_if(g < LOW_MG_DL) * F.lit(100.0), n).alias(f"{prefix}below_pct"),
        F.try_divide(F.count_if((g >= LOW_MG_DL) & (g <= HIGH_MG_DL)) * F.lit(100.0), n).alias(f"{prefix}in_pct"),
        F.try_divide(F.count_if(g > HIGH_MG_DL) * F.lit(100.0), n).alias(f"{prefix}above_pct"),
    ]
