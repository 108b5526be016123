"""Exact duplicates, with very frequent texts split off.

Texts are compared by the SHA-256 of their form with A-Z lower-cased.  A
Misra-Gries summary names the digests that may be frequent; their exact groups
are few by construction, so these are broadcast and their rows never move.
All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucose_engine.llm.staging import fresh_name, stage, table

#: A digest on a larger share of rows is handled as frequent; at most 1 / SHARE digests are.
SHARE = 0.001


def normalised(text: Column) -> Column:
    """The form in which texts are compared; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def digest_groups(rows: DataFrame, digest: str, order: str, row: str) -> DataFrame:
    """Add ``winner`` (struct of order and row) and ``group_size`` of each row's digest group.

    The winner has the largest ``order``; among equal ones, the largest ``row``.
    ``rows`` must be a stored table, since it is read three times.
    """
    group = (F.max(F.struct(order, row)).alias("winner"), F.count(F.lit(1)).alias("group_size"))
    # freqItems is the Misra-Gries summary: it misses no digest above the share, but may name others.
    candidates = rows.freqItems([digest], SHARE).select(F.explode(f"{digest}_freqItems").alias(digest))
    seen = rows.join(F.broadcast(candidates), digest, "left_semi").groupBy(digest).agg(*group)
    share = rows.agg((F.count(F.lit(1)) * SHARE).alias("least"))
    frequent = seen.join(F.broadcast(share), F.col("group_size") > F.col("least")).drop("least")
    split = rows.join(F.broadcast(frequent), digest, "left")
    everyone = Window.partitionBy(digest)
    rest = split.where("winner is null").drop("winner", "group_size")
    rest = rest.withColumns({"winner": F.max(F.struct(order, row)).over(everyone), "group_size": F.count(F.lit(1)).over(everyone)})
    return split.where("winner is not null").unionByName(rest)


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    ``documents`` needs doc_id and text; other columns are ignored.  The row
    with the largest doc_id stays; a null doc_id is smaller than any other, and of
    rows that repeat with the same doc_id exactly one stays.
    """
    rows = stage(
        documents.select("doc_id", F.sha2(normalised(F.col("text")).cast("binary"), 256).alias("text_sha256"))
        .withColumn("row", F.monotonically_increasing_id()),
        "text-digests",
    )
    return digest_groups(rows, "text_sha256", "doc_id", "row").select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size", (F.col("winner.row") == F.col("row")).alias("kept"), "text_sha256"
    )


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns kept.

    The rows that stay are those of ``duplicate_groups``.  Texts move once, and
    repeats of one row collapse where they are read.
    """
    key = fresh_name(documents, "row_key")
    identity = lambda digest: F.concat_ws(":", F.col("doc_id").cast("string"), digest)
    stay = duplicate_groups(documents).where("kept").select(identity(F.col("text_sha256")).alias(key))
    keyed = documents.withColumn(key, identity(F.sha2(normalised(F.col("text")).cast("binary"), 256)))
    return keyed.join(stay, key, "left_semi").dropDuplicates([key]).drop(key)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups of the table ``documents``."""
    return duplicate_groups(table(spark, folder, "documents"))
