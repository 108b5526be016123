"""Passages that occur more than once in a corpus, found to the byte.

Whether a 400-byte string repeats is a question about neighbours in the corpus's suffix
array.  Sorting every suffix would move many times the corpus, so only some suffixes are
sorted: of any 400-byte string the one that begins with its least 200-byte gram, by
hash.  Equal strings pick the same suffix, wherever they lie.

Suffixes with the same gram share a bucket.  A bucket is refined by an identifier of all that
its strings cover beyond the gram.  Where these agree, every string repeats.  Buckets that still mix
different texts are refined by cells of a few neighbouring strings in the same way, and only cells
that agree in what all their strings share, but not in the rest, string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucose_engine.llm.staging import stage, table
from glucose_engine.llm.words import byte_slices, mix, prefix_sums, span_hash

LENGTH = 400
GRAM = 200
#: Strings that are refined together before single ones are.
CELL = 16
_PLACE_BITS = np.uint64(28)


def least_grams(codes: np.ndarray) -> np.ndarray:
    """For each position the place of the least of the LENGTH - GRAM + 1 codes from there on, the first of equal ones."""
    width = LENGTH - GRAM + 1
    least = (codes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(codes), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    return (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def chosen_suffixes(texts: DataFrame) -> DataFrame:
    """Per text the runs of strings that picked the same suffix: first start, number, bytes from there to the gram, gram and identifier of all they cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, last, data, offsets in byte_slices(batch.column(1)):
                if len(data) < LENGTH:
                    continue
                sums = prefix_sums(data)
                codes = span_hash(sums, np.arange(len(data) - GRAM + 1), GRAM)
                place = least_grams(codes)
                row = np.repeat(np.arange(last - first), np.diff(offsets))[: len(place)]
                start = np.flatnonzero(np.arange(len(place)) + LENGTH <= offsets[row + 1])
                if not len(start):
                    continue
                new = np.concatenate([[True], (np.diff(place[start]) != 0) | (np.diff(start) != 1) | (np.diff(row[start]) != 0)])
                begin = np.flatnonzero(new)
                n = np.diff(np.append(begin, len(start)))
                low = start[begin]
                covered = mix(span_hash(sums, low, n - 1 + LENGTH) + n.astype(np.uint64))
                columns = [ids[first:last][row[low]], (low - offsets[row[low]]).astype(np.int32), n.astype(np.int32), (place[low] - low).astype(np.int32), codes[place[low]].view(np.int64), covered.view(np.int64)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["text_id", "low", "n", "ahead", "gram", "covered"])

    return texts.mapInArrow(run, "text_id long, low int, n int, ahead int, gram long, covered long")


def string_cells(texts: DataFrame) -> DataFrame:
    """The strings of each text's ``runs`` in cells of up to CELL neighbours.

    Strings share a cell if the distances from their starts to the gram do when divided by CELL.
    ``core`` identifies the bytes that all of them cover.  ``edge`` holds the CELL - 1 bytes
    before the core and as many after it; string i of a cell is the core with bytes
    ``shift + i`` to ``shift + i + CELL - 1`` of its edge.
    """
    side, fields = CELL - 1, "text_id long, low int, n int, gram long, core long, shift int, edge binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, last, data, offsets in byte_slices(batch.column(1)):
                own = batch.column(2).slice(first, last - first)
                row = np.repeat(np.arange(last - first), own.value_lengths().to_numpy())
                low, n, ahead, gram = (x.to_numpy() for x in own.flatten().flatten())
                n_cells = ahead // CELL - (ahead - n + 1) // CELL + 1
                r = np.repeat(np.arange(len(low)), n_cells)
                nearest = (ahead[r] // CELL - (np.arange(len(r)) - np.repeat(np.cumsum(n_cells) - n_cells, n_cells))) * CELL
                gram_at = offsets[row[r]] + low[r] + ahead[r]
                start = gram_at - np.minimum(ahead[r], nearest + side)
                end = gram_at - np.maximum(ahead[r] - n[r] + 1, nearest) + LENGTH
                core = gram_at - nearest
                edge = np.zeros((len(r), 2 * side), dtype=np.uint8)
                for j in range(2 * side):
                    at = core - side + j + (LENGTH - side if j >= side else 0)
                    used = (at >= start) & (at < end)
                    edge[used, j] = data[at[used]]
                bounds = np.arange(len(r) + 1, dtype=np.int32) * np.int32(2 * side)
                columns = [
                    ids[first:last][row[r]],
                    (start - offsets[row[r]]).astype(np.int32),
                    (end - LENGTH - start + 1).astype(np.int32),
                    gram[r],
                    span_hash(prefix_sums(data), core, LENGTH - side).view(np.int64),
                    (side - (core - start)).astype(np.int32),
                ]
                edges = pa.Array.from_buffers(pa.binary(), len(r), [None, pa.py_buffer(bounds), pa.py_buffer(edge)])
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), edges], names=["text_id", "low", "n", "gram", "core", "shift", "edge"])

    return texts.mapInArrow(run, fields)


def refine(rows: DataFrame, bucket: list[str], content: list[str], place: list[str], label: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose content occurs again in their bucket, and one row of each content of buckets that mix several."""
    kinds = rows.groupBy(*bucket, *content).agg(F.count(F.lit(1)).alias("same"), F.min(F.struct(*place)).alias("one"))
    kinds = stage(kinds, label)
    again = rows.join(kinds.where("same > 1").select(*bucket, *content), [*bucket, *content], "left_semi")
    mixed = kinds.groupBy(*bucket).agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select(*bucket)
    return again, kinds.join(mixed, bucket, "left_semi").select(*bucket, *content, "one.*")


def repeated_strings(texts: DataFrame) -> DataFrame:
    """Rows (text_id, low, n): runs of n string starts in texts, all of which occur elsewhere too.

    ``texts`` has text_id (equal for equal texts only) and text, with a row per document.
    """
    found = ["text_id", "low", "n"]
    runs = stage(chosen_suffixes(texts), "suffixes")
    whole_runs, open_runs = refine(runs, ["gram"], ["covered"], [*found, "ahead"], "run-kinds")
    open_runs = open_runs.groupBy("text_id").agg(F.collect_list(F.struct("low", "n", "ahead", "gram")).alias("runs"))
    long_texts = texts.where(F.octet_length("text") >= LENGTH).dropDuplicates(["text_id"])
    cells = stage(string_cells(long_texts.join(open_runs, "text_id").select("text_id", "text", "runs")), "cells")
    whole_cells, open_cells = refine(cells, ["gram", "core"], ["shift", "n", "edge"], ["text_id", "low"], "cell-kinds")
    strings = open_cells.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).select(
        "text_id",
        (F.col("low") + F.col("i")).alias("low"),
        F.lit(1).alias("n"),
        "gram",
        "core",
        (F.col("shift") + F.col("i")).alias("shift"),
        F.expr(f"substring(edge, shift + i + 1, {CELL - 1})").alias("edge"),
    )
    strings = stage(strings, "strings")
    key = ["gram", "core", "shift", "edge"]
    again = strings.groupBy(*key).agg(F.count(F.lit(1)).alias("same")).where("same > 1").select(*key)
    single = strings.join(again, key, "left_semi").select(*found)
    return whole_runs.select(*found).distinct().unionByName(whole_cells.select(*found)).unionByName(single)


def without_repeats(documents: DataFrame) -> DataFrame:
    """One row per document with what is left of its text as ``kept`` (bytes), and counts of what was removed.

    A byte goes if it lies in a 400-byte string that also starts anywhere else, in the same
    document or another.  ``documents`` needs doc_id and text; other columns are
    ignored.  Null counts as empty; texts under 400 bytes stay as they are.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_strings(texts.select("text_id", "text")).groupBy("text_id").agg(F.collect_list(F.struct("low", "n")).alias("runs"))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in byte_slices(batch.column(1)):
                removed, spans_, kept = [], [], []
                for i in range(first, last):
                    own = data[offsets[i - first] : offsets[i - first + 1]]
                    runs = batch.column(2)[i].values
                    if runs is None or not len(runs):
                        removed.append(0), spans_.append(0), kept.append(own.tobytes())
                        continue
                    low, n = (runs.field(k).to_numpy() for k in (0, 1))
                    change = np.zeros(len(own) + 1, dtype=np.int32)
                    np.add.at(change, low, 1)
                    np.add.at(change, low + n - 1 + LENGTH, -1)
                    gone = np.cumsum(change)[:-1] > 0
                    removed.append(int(gone.sum()))
                    spans_.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                    kept.append(own[~gone].tobytes())
                size = np.diff(offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(size), pa.array(removed, pa.int64()), pa.array(spans_, pa.int64()), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    joined = texts.join(spans, "text_id", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages in the table ``documents``: what was removed, and the digest of what is left."""
    return without_repeats(table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
