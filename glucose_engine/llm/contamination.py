"""Benchmark passages inside training documents.

A window is ten consecutive words of a benchmark item, or all words of a
shorter item.  Finding windows in documents is a prefix-filtered set join: a
document can hold a window only if it holds the window's rarest word, so only
such words open a comparison.  The word's place in the window fixes where the
window would begin and end, which must lie inside the document.  What is left is
joined with the windows and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucose_engine.llm.staging import fresh_name, stage, table
from glucose_engine.llm.words import grams, word_slices

WINDOW = 10

#: Sizes of the tables sent to every task.  They are fixed, whatever the benchmark's
#: size: more windows fill them more, and more candidates reach the exact join.
RARITY_SLOTS = 1 << 16
PREFIX_SLOTS = 1 << 18
SIGNATURE_SLOTS = 1 << 22


def _slot(code: np.ndarray, slots: int) -> np.ndarray:
    return (code & np.uint64(slots - 1)).astype(np.int64)


def _digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


def word_frequencies(documents: DataFrame) -> np.ndarray:
    """How often words occur in all documents, by slot of their hash (a sum over the slot's words)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_SLOTS, dtype=np.int64)
        for batch in batches:
            for part in word_slices(batch.column(0)):
                total += np.bincount(_slot(part.code, RARITY_SLOTS), minlength=RARITY_SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    found = documents.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(RARITY_SLOTS, dtype=np.int64)
    out[found["slot"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return out


def item_windows(items: DataFrame, frequency: np.ndarray) -> DataFrame:
    """Distinct windows: length, hash, words, slot and place of the rarest word, and the items that hold them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(1)):
                rows: list[tuple] = []
                for i, (low, high) in enumerate(zip(part.bound[:-1], part.bound[1:])):
                    n = min(WINDOW, high - low)
                    if not n:
                        continue
                    item = batch.column(0)[part.first + i].as_py()
                    at = np.arange(low, high - n + 1)
                    rarity = frequency[_slot(part.code[at[:, None] + np.arange(n)], RARITY_SLOTS)]
                    place = rarity.argmin(axis=1)
                    slot = _slot(part.code[at + place], PREFIX_SLOTS)
                    code = grams(part.code, at, n).view(np.int64)
                    rows += [(item, int(n), int(code[j]), part.text(a, n), int(slot[j]), int(place[j])) for j, a in enumerate(at)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int32()))],
                        names=["item_id", "length", "code", "words", "slot", "place"],
                    )

    rows = items.select(F.col("item_id").cast("long"), "text").mapInArrow(
        cut, "item_id long, length int, code long, words string, slot long, place int"
    )
    return rows.groupBy("length", "code", "words", "slot", "place").agg(F.collect_set("item_id").alias("items"))


def candidates(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document its number of words and the places where a window may occur."""
    prefix: dict[int, np.ndarray] = {}
    for length, slot, places in windows.groupBy("length", "slot").agg(F.bit_or(F.expr("shiftleft(1, place)"))).toPandas().itertuples(index=False):
        prefix.setdefault(length, np.zeros(PREFIX_SLOTS, dtype=np.uint16))[slot] = places
    signature = np.zeros(SIGNATURE_SLOTS, dtype=bool)
    signature[windows.select(F.expr(f"code & {SIGNATURE_SLOTS - 1}").alias("s")).distinct().toPandas()["s"].to_numpy(dtype=np.int64)] = True
    signature = np.packbits(signature, bitorder="little")

    place = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("code", pa.int64()), ("words", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(2)):
                found: list[list[dict]] = [[] for _ in part.counts]
                for length, table_ in prefix.items():
                    places = table_[_slot(part.code, PREFIX_SLOTS)]
                    words = np.flatnonzero(places)
                    for k in range(length):
                        start = words[(places[words] >> k) & 1 == 1] - k
                        start = start[start >= 0]
                        row = np.searchsorted(part.bound, start + k, side="right") - 1
                        fits = (start >= part.bound[row]) & (start + length <= part.bound[row + 1])
                        start, row = start[fits], row[fits]
                        code = grams(part.code, start, length)
                        slot = _slot(code, SIGNATURE_SLOTS)
                        likely = (signature[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                        for a, r, c in zip(start[likely], row[likely], code[likely].view(np.int64)):
                            found[r].append({"start": int(a - part.bound[r]), "length": length, "code": int(c), "words": part.text(a, length)})
                ids = batch.slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays(
                    [ids.column(0), ids.column(1), ids.column(3), pa.array(part.counts, pa.int64()), pa.array(found, pa.list_(place))],
                    names=["row", "doc_id", "text_sha256", "n_words", "places"],
                )

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text", _digest().alias("text_sha256"))
    return rows.mapInArrow(
        search, "row long, doc_id long, text_sha256 string, n_words long, places array<struct<start: int, length: int, code: long, words: string>>"
    )


def benchmark_hits(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document with its words inside benchmark windows and the items these come from.

    ``documents`` needs doc_id and text, ``items`` item_id and text; other
    columns are ignored.  Null and empty texts have no words and match nothing.
    Rows that repeat are each reported; items that share an id count once.
    """
    windows = stage(item_windows(items, word_frequencies(documents)), "benchmark-windows")
    rows = stage(candidates(documents, windows), "benchmark-places")
    places = rows.select("row", F.explode("places").alias("place")).select("row", "place.*")
    hits = (
        places.join(windows, ["length", "code", "words"])
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    hits = hits.select(
        "row",
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items")).cast("array<string>")).alias("items"),
    )
    items_or_none = F.coalesce("items", F.array().cast("array<string>"))
    return rows.drop("places").join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_or_none).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_or_none, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        "text_sha256",
    )


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark window, all columns kept."""
    digest = fresh_name(documents, "text_digest")
    found = benchmark_hits(documents, items).where("contaminated").select(F.col("text_sha256").alias(digest)).distinct()
    return documents.withColumn(digest, _digest()).join(found, digest, "left_anti").drop(digest)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the table ``documents``."""
    return benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
