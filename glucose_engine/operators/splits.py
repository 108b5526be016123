"""Train/test splits that number rows without a global window over rows.

Both splits number rows with :func:`~glucose_engine.operators.numbering.number_rows`:
rows are numbered inside coarse buckets that are monotone in the order and
shifted by the counts of earlier buckets, so no task ever holds a whole
dataset or a whole class.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucose_engine.operators.numbering import number_rows


def ordered_split(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    test_fraction: float = 0.2,
    group: str = "dataset",
    coarse: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Tag rows 'train' or 'test': per ``group``, the last ``ceil(test_fraction * n)`` rows in ``order`` are test.

    ``bucket`` and ``coarse`` cut the order into pieces as in :func:`number_rows`.  The
    fraction is applied in double precision, as the split has always done.
    """
    numbered = number_rows(
        df, [group], [F.col(c).asc() for c in order], bucket=bucket, bucket_descending=False, out_col="__rn", coarse=coarse
    )
    totals = df.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    n_test = F.ceil(F.col("__n") * F.lit(test_fraction))
    # one row per group: a handful of rows, safe to broadcast
    return (
        numbered.join(F.broadcast(totals), group)
        .withColumn("split", F.when(F.col("__rn") > F.col("__n") - n_test, F.lit("test")).otherwise(F.lit("train")))
        .drop("__rn", "__n")
    )


def stratified_split(
    df: DataFrame, label: str, key: Sequence[str], test_fraction: float = 0.2, seed: int = 42, ties: Sequence[str] = ()
) -> DataFrame:
    """Seeded stratified split: ``ceil(test_fraction * n)`` test rows, each class giving floor or ceil of its share.

    Rows of a class are ordered by a seeded hash of ``key``, equal ones by ``ties``, so the choice does
    not depend on input order or partitioning; the first ``k_c`` of each class
    are test.  The per-class counts are a tiny table read on the driver.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    quota = allocate_test_counts(counts, test_fraction, n)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    numbered = number_rows(
        df.withColumn("__h", h),
        [label],
        [F.col("__h").asc(), *[F.col(c).asc() for c in [*key, *ties]]],
        bucket=F.shiftright(F.col("__h"), 48),
        bucket_descending=False,
        out_col="__rn",
    )
    limit = F.lit(0)
    for cls, k in quota.items():
        limit = F.when(F.col(label) == cls, F.lit(k)).otherwise(limit) if cls is not None else limit
    return numbered.withColumn(
        "split", F.when(F.col("__rn") <= limit, F.lit("test")).otherwise(F.lit("train"))
    ).drop("__h", "__rn")


def allocate_test_counts(counts: dict, test_fraction: float, n: int) -> dict:
    """Per-class test counts: floor of each share, plus one for the largest remainders until the total is reached."""
    target = math.ceil(test_fraction * n)
    base = {c: math.floor(test_fraction * k) for c, k in counts.items()}
    rest = target - sum(base.values())
    by_remainder = sorted(counts, key=lambda c: (-(test_fraction * counts[c] - base[c]), str(c)))
    for c in by_remainder[:rest]:
        base[c] += 1
    return base
