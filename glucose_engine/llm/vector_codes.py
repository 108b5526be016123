"""Vectors as short codes: each part of a vector becomes the number of the nearest entry in that part's codebook.

Codebooks are refined by Lloyd's rounds.  After the first, a part whose entry did not move keeps
its exact distance and is compared with the moved entries only; all entries that stayed
lost against its own before and lose again.  Other parts are compared with every entry.
All of this is integer arithmetic, so results don't depend on how rows are dealt to machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucose_engine.llm.staging import stage, table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Components beyond this count as this, so that sums of squares fit 64 bits.
LARGEST = 65536.0


def whole_numbers(vector: str) -> Column:
    """Components as floor(SCALE * x)."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * SCALE).cast("int"))


def usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def nearest(part: np.ndarray, book: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distance to the nearest entry of ``among`` (ascending), and its number; of equal ones the first."""
    distance = sum((part[:, j, None] - book[None, among, j]) ** 2 for j in range(part.shape[1]))
    at = distance.argmin(axis=1)
    return distance[np.arange(len(part)), at], among[at]


def reassign(part: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray) -> None:
    """Bring ``code`` and ``distance`` of one part of many vectors up to date, in place."""
    lost = moved[code]
    rows, active = np.flatnonzero(lost), np.flatnonzero(moved)
    if len(rows):
        distance[rows], code[rows] = nearest(part[rows], book, np.arange(len(book)))
    rows = np.flatnonzero(~lost)
    if len(rows) and len(active):
        near, entry = nearest(part[rows], book, active)
        closer = (near < distance[rows]) | ((near == distance[rows]) & (entry < code[rows]))
        distance[rows[closer]], code[rows[closer]] = near[closer], entry[closer]


def assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` (id, label, x, code, distance) after ``moved`` entries of the codebooks took their new places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, (parts, _, width) = len(batch), books.shape
            x = batch.column(2).flatten().to_numpy().reshape(n, parts, width).astype(np.int64)
            code, distance = (batch.column(i).flatten().to_numpy().reshape(n, parts).astype(np.int64) for i in (3, 4))
            for p in range(parts if n else 0):
                reassign(x[:, p], books[p], moved[p], code[:, p], distance[:, p])
            ends = pa.array(np.arange(n + 1, dtype=np.int32) * np.int32(parts))
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.ravel())) for v in (code.astype(np.int32), distance)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], names=batch.schema.names)

    return state.mapInArrow(run, state.schema)


def refined(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its parts, rounded down; entries without parts stay.  Every task adds up its own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(len(batch), books.shape[0], -1)
            code = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            for p in range(books.shape[0] if len(batch) else 0):
                np.add.at(total[p, :, :-1], code[:, p], x[:, p])
                total[p, :, -1] += np.bincount(code[:, p], minlength=books.shape[1])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["place", "total"])

    rows = state.select("x", "code").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), dtype=np.int64)
    for place, value in rows:  # as many rows as the codebooks have components
        total[place] = value
    total = total.reshape(*books.shape[:2], -1)
    return np.where(total[..., -1:] > 0, total[..., :-1] // np.maximum(total[..., -1:], 1), books)


def compress(vectors: DataFrame, key: str, vector: str, label: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and position.

    The result has ``key``, ``label``, ``code`` (an entry's number for each part) and ``distance``
    (squared, for each part).  Rows are left out if the vector is null, holds null or
    non-finite components, or differs in length from the vector with the smallest key.  Codebooks begin as the
    parts of the vectors with the smallest keys; with fewer vectors than ``entries`` they are shorter.
    """
    kept = vectors.where(usable(vector)).select(key, label, whole_numbers(vector).alias("x"))
    first = kept.orderBy(key, "x").limit(entries).collect()
    width = len(first[0].x) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    books = np.array([r.x for r in first if len(r.x) == width], dtype=np.int64).reshape(-1, parts, width // parts).transpose(1, 0, 2)
    none = F.array_repeat(F.lit(0), parts)
    state = kept.where(F.size("x") == width).select(key, label, "x", none.alias("code"), none.cast("array<long>").alias("distance"))
    state = stage(assigned(state, books, np.ones(books.shape[:2], dtype=bool)), "codes")
    for _ in range(rounds if first else 0):
        new = refined(state, books)
        books, moved = new, (new != books).any(axis=2)
        state = stage(assigned(state, books, moved), "codes")
    return state.drop("x"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of the table ``embeddings``, the errors added up by label, and the digest of the codebooks."""
    codes, books = compress(table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    digits = F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    add = lambda total, x: total + x
    rows = codes.select("vec_id", "label", F.array_join(digits, "").alias("code"), F.aggregate("distance", F.lit(0).cast("long"), add).alias("error"))
    by_label = rows.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
