"""Reproducible shuffle of a corpus into shards.

Rows get gapless global numbers, a Feistel network with cycle walking permutes
these numbers, and the permuted number p gives shard ``p % shards`` and slot
``p // shards``.  So shard sizes differ by one row at most, slots have no gaps,
and the place of any row number can be computed without the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucose_engine.llm.staging import fresh_name, stage, table

#: Pieces in which rows are numbered; each is sorted by itself.
PIECES = 4096
FEISTEL_ROUNDS = 4
WALK = 64


def number_rows(rows: DataFrame, number: str) -> tuple[DataFrame, int]:
    """Rows with gapless numbers from 0, in an order that only their values decide, and how many there are.

    Equal rows are interchangeable.  They are counted where they are read, so a
    row that repeats without end becomes one counted row per input partition.
    """
    columns = rows.columns
    part, count, piece, before, base = (fresh_name(rows, x) for x in ("part", "count", "piece", "before", "base"))
    counted = stage(
        rows.withColumn(part, F.spark_partition_id())
        .groupBy(*columns, part)
        .agg(F.count(F.lit(1)).alias(count))
        .withColumn(piece, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in columns]), F.lit(PIECES)).cast("int")),
        "row-numbers",
    )
    # One row per piece, so a single task may add up the counts.
    totals = counted.groupBy(piece).agg(F.sum(count).alias(base))
    running = Window.orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(piece, F.coalesce(F.sum(base).over(running), F.lit(0)).alias(base))
    within = Window.partitionBy(piece).orderBy(*columns, part).rowsBetween(Window.unboundedPreceding, -1)
    total = counted.agg(F.sum(count)).first()[0] or 0
    numbered = (
        counted.withColumn(before, F.coalesce(F.sum(count).over(within), F.lit(0)))
        .join(F.broadcast(totals), piece)
        .select(*columns, F.explode(F.sequence(F.col(base) + F.col(before), F.col(base) + F.col(before) + F.col(count) - 1)).alias(number))
    )
    return numbered, total


def feistel(number: Column, wide: int, seed: int) -> Column:
    """A permutation of the numbers below ``wide * wide``: the halves take turns, each moved on by a hash of the other."""
    side = F.lit(wide).cast("long")
    right = F.pmod(number, side)
    left = ((number - right) / side).cast("long")
    for k in range(FEISTEL_ROUNDS):
        left, right = right, F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), F.lit(k), right), side), side)
    return left * side + right


def place(number: Column, total: int, seed: int) -> Column:
    """The place of row ``number`` in the shuffle of ``total`` rows.

    A result beyond the table is permuted again until it lies within (cycle
    walking).  Fewer than ``2 * wide`` results lie beyond: up to 1,024 rows the
    walk always ends within WALK steps, and above that each step fails with
    a chance below 1 in 16, so one that doesn't end is an error not met in practice.
    """
    wide = math.isqrt(max(total - 1, 0)) + 1
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)), number, lambda x, i: F.when((i > 1) & (x < total), x).otherwise(feistel(x, wide, seed))
    )
    return F.when(walked < total, walked).otherwise(F.raise_error(F.lit("the walk left the table")))


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row of ``rows`` with its ``row_no``, ``shard`` and ``slot`` added.

    Takes any columns, with nulls and repeats; an empty table stays empty.  The
    result depends on the rows' values and the seed alone, not on how the
    table is stored or how many machines read it.  Columns already called
    row_no, shard or slot are replaced.
    """
    rows = rows.drop("row_no", "shard", "slot")
    numbered, total = number_rows(rows, "row_no")
    return (
        numbered.withColumn("slot", place(F.col("row_no"), total, seed))
        .withColumn("shard", F.pmod("slot", F.lit(shards)).cast("int"))
        .withColumn("slot", ((F.col("slot") - F.col("shard")) / shards).cast("long"))
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40, seed: int = 0) -> DataFrame:
    """Shard and slot of every document, under the law that row counts differ by one at most.

    ``size`` is the text's UTF-8 length plus 16 bytes of framing, ``text_crc32``
    lets a shard's reader verify what it got; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(rows, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
