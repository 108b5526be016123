"""Runs of a time series: unbroken stretches of rows in one state, also of series that no single task can hold.

Rows are handled by series and day.  Only each day's first and last row, and one row for each run of a day, are
looked at by whole series, so a very long record is spread over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(rows: DataFrame, series: str, time: str, columns: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Add ``before`` and ``after``: ``time`` and ``columns`` of the series' rows next to each, null at its ends.

    Times must not repeat within a series.  ``tasks`` sets how many tasks share the rows; by default Spark decides.
    """
    kept = F.struct(time, *columns)
    dated = rows.withColumn("__day", F.to_date(time))
    ends = dated.groupBy(series, "__day").agg(F.min_by(kept, time).alias("__first"), F.max_by(kept, time).alias("__last"))
    days = Window.partitionBy(series).orderBy("__day")
    ends = ends.select(series, "__day", F.lag("__last").over(days).alias("__earlier"), F.lead("__first").over(days).alias("__later"))
    within = Window.partitionBy(series, "__day").orderBy(time)
    dealt = dated if tasks is None else dated.repartition(tasks, series, "__day")
    near = dealt.select("*", F.lag(kept).over(within).alias("before"), F.lead(kept).over(within).alias("after"))
    return near.join(ends, [series, "__day"]).select(
        *rows.columns, F.coalesce("before", "__earlier").alias("before"), F.coalesce("after", "__later").alias("after")
    )


def runs(rows: DataFrame, series: str, time: str, begins: Column, aggregates: dict[str, tuple[object, Column]]) -> DataFrame:
    """One row per run: ``series``, ``start_ts``, ``end_ts`` and ``aggregates``.

    ``begins`` tells where a run starts; all rows up to the next such row belong to it.  Each aggregate
    is (function, column); the function is applied to a run's days and then to their results, as sum, min and max allow.
    """
    within = Window.partitionBy(series, "__day").orderBy(time)
    marked = rows.withColumns({"__day": F.to_date(time), "__new": begins.cast("int")})
    parts = marked.withColumn("__part", F.sum("__new").over(within)).groupBy(series, "__day", "__part").agg(
        F.min(time).alias("start_ts"), F.max(time).alias("end_ts"), F.max("__new").alias("__new"), *[fn(c).alias(name) for name, (fn, c) in aggregates.items()]
    )
    number = F.sum("__new").over(Window.partitionBy(series).orderBy("start_ts"))
    whole = parts.withColumn("__run", number).groupBy(series, "__run")
    return whole.agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), *[fn(F.col(name)).alias(name) for name, (fn, _) in aggregates.items()]).drop("__run")
