"""Top-n and ordered numbering within groups that may be very large.

``latest_n`` relies on Spark's window group limit: each map task keeps only its
top ``n`` rows per group before the shuffle, so a hot group never moves more
than ``n`` rows per task.

``number_rows`` numbers every row of a group in a total order without putting
the whole group into one task: rows are first split by a coarse bucket that is
monotone in the order (a day, a patient), numbered inside each (group, bucket),
and shifted by the row count of the buckets that come before.  Only the small
(group, bucket) count table is windowed over whole groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` with their 1-based rank."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def _rows_before(counts: DataFrame, keys: Sequence[str], bucket: str, order: Column) -> DataFrame:
    """For each bucket, the rows in earlier buckets of its group, and those of the whole group."""
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("__cnt").over(Window.partitionBy(*keys))
    return counts.select(*keys, bucket, F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__offset"), total.alias("__total"))


def _rows_before_in_levels(counts: DataFrame, keys: Sequence[str], bucket: str, order: Column, coarse: Callable[[Column], Column]) -> DataFrame:
    marked = counts.withColumn("__coarse", coarse(F.col(bucket)))
    first = marked.groupBy(*keys, "__coarse").agg(F.sum("__cnt").alias("__cnt"), F.min(bucket).alias(bucket))
    first = _rows_before(first, [*keys], bucket, order).select(*keys, coarse(F.col(bucket)).alias("__coarse"), F.col("__offset").alias("__earlier"), "__total")
    within = _rows_before(marked, [*keys, "__coarse"], bucket, order).drop("__total")
    return within.join(first, [*keys, "__coarse"]).select(*keys, bucket, (F.col("__earlier") + F.col("__offset")).alias("__offset"), "__total")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    bucket_descending: bool,
    out_col: str = "row_no",
    coarse: Callable[[Column], Column] | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Number each group's rows 1.. in ``order`` (a total order within the group); ``total_col`` gets their number.

    ``bucket`` must be monotone in ``order``: every row of an earlier bucket comes
    before every row of a later one (descending buckets when ``bucket_descending``).
    A group with very many buckets needs ``coarse``, which maps them to fewer ones in the same order;
    their counts are then summed within each of these and over these.
    """
    b = "__bucket"
    with_b = df.withColumn(b, bucket)
    counts = with_b.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__cnt"))
    border = F.col(b).desc() if bucket_descending else F.col(b).asc()
    offsets = _rows_before(counts, keys, b, border) if coarse is None else _rows_before_in_levels(counts, keys, b, border, coarse)
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    numbered = with_b.withColumn("__inner_rn", F.row_number().over(inner))
    # Rows already lie by bucket.  Without the hint Spark may take rows with long arrays for small ones and broadcast them.
    joined = numbered.join(offsets.hint("merge"), [*keys, b]).withColumn(out_col, (F.col("__offset") + F.col("__inner_rn")).cast("long"))
    if total_col is not None:
        joined = joined.withColumn(total_col, F.col("__total"))
    return joined.drop(b, "__inner_rn", "__offset", "__total")
