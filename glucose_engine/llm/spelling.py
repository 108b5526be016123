"""Spelling variants: words that one inserted, deleted or replaced letter turns into another.

Such an edit changes the letter counts of a word by a squared distance of one (lengths differ) or two
(same length).  These distances are matrix products of the words' letter counts, worked
out in blocks for words of the same or the next length; only pairs that pass are compared letter by letter.

An edit touches two letters at most.  With the letters in four classes, two classes at least keep
their counts, so only words that agree in the counts of two classes need to meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucose_engine.llm.near_duplicates import in_blocks, large_groups, whole_groups
from glucose_engine.llm.staging import stage
from glucose_engine.llm.words import mix

#: A word: letters of the Latin-1 range.
WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form is at least so many times as frequent as its variants.
MORE_FREQUENT = 10
CLASSES = 4
PAIRS = list(combinations(range(CLASSES), 2))
#: Words of one bucket that a task takes at once; larger buckets are dealt in blocks.
BUCKET = 20_000
TILE = 64
STRIP = 4096

_CLASS = np.arange(256) % CLASSES
_WEIGHT = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))


def vocabulary(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of all texts with A-Z lower-cased, and how often they occur (n)."""
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = documents.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).where(F.length("word") >= least_letters)
    return words.groupBy(lower.alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All letters one after another, a byte each, and where every word begins."""
    text = words.to_pylist()
    return np.frombuffer("".join(text).encode("latin-1"), dtype=np.uint8), np.cumsum([0, *map(len, text)])


def letter_counts(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    return np.bincount(owner * 256 + data, minlength=256 * (len(begin) - 1)).reshape(-1, 256)


def meetings(words: DataFrame) -> DataFrame:
    """Every word once for each pair of letter classes, in the bucket of the two classes' counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(*letters(batch.column(0))).astype(np.uint64)
            own = [mix(counts[:, _CLASS == c] @ _WEIGHT[_CLASS == c] + np.uint64(c)) for c in range(CLASSES)]
            for share, (c, d) in enumerate(PAIRS):
                bucket = mix(own[c] * np.uint64(3) + own[d]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(bucket), *batch.columns, pa.array(np.full(len(batch), share, dtype=np.int32))], names=["bucket", "word", "n", "share"])

    return words.select("word", "n").mapInArrow(run, "bucket long, word string, n long, share int")


def equal_letters(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many letters from places ``a`` and ``b`` on are equal, up to ``most``, forwards or backwards."""
    found, open_ = np.zeros(len(a), dtype=np.int64), np.flatnonzero(most > 0)
    while len(open_):
        at = found[open_]
        open_ = open_[data[a[open_] + step * at] == data[b[open_] + step * at]]
        found[open_] += 1
        open_ = open_[found[open_] < most[open_]]
    return found


def one_edit(data: np.ndarray, begin: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit turns word ``a`` into ``b``; they differ, and ``b`` is at most one letter longer."""
    short, long = begin[a + 1] - begin[a], begin[b + 1] - begin[b]
    head = equal_letters(data, begin[a], begin[b], short, 1)
    return head + equal_letters(data, begin[a + 1] - 1, begin[b + 1] - 1, short - head, -1) >= short - (short == long)


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: their number, and the most frequent of them (the first in code-point order of equal ones)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            bucket, n, block, share = (group.column(c).to_numpy() for c in ("bucket", "n", "block", "share"))
            alone, text = group.column("alone").to_numpy(zero_copy_only=False), group.column("word").combine_chunks()
            data, begin = letters(text)
            size, every = np.diff(begin), np.arange(len(n))
            changes = np.flatnonzero(np.append(True, (np.diff(bucket) != 0)))
            number = np.searchsorted(changes, every, side="right")  # of the bucket, in order
            order = number * (size.max(initial=0) + 2) + size
            reach = np.searchsorted(order, order + 1, side="right")  # up to the end of the next length's block
            used = np.unique(data)
            counts = letter_counts(data, begin)[:, used].astype(np.float32)
            square, pairs = (counts**2).sum(axis=1), []
            for low in range(0, len(n), TILE):
                high = min(low + TILE, len(n))
                for left in range(low, reach[high - 1], STRIP):
                    right = min(left + STRIP, reach[high - 1])
                    distance = square[low:high, None] + square[None, left:right] - 2 * counts[low:high] @ counts[left:right].T
                    a, b = np.divmod(np.flatnonzero(distance <= 2), right - left)
                    a, b = a + low, b + left
                    # The strip reaches as far as the tile's last word does, which is too far for shorter ones.
                    fits = (a < b) & (b < reach[a]) & (bucket[a] == bucket[b]) & (alone[a] | (block[a] != block[b]))
                    pairs.append(np.stack([a[fits], b[fits]]))
            a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), dtype=np.int64)
            right = one_edit(data, begin, a, b)
            a, b = a[right], b[right]
            # Words may meet for several pairs of classes; they count for the first two classes that agree.
            same = np.stack([(counts[a][:, _CLASS[used] == c] == counts[b][:, _CLASS[used] == c]).all(axis=1) for c in range(CLASSES)], axis=1)
            first = np.argmax(np.stack([same[:, c] & same[:, d] for c, d in PAIRS], axis=1), axis=1) if len(a) else a
            a, b = a[first == share[a]], b[first == share[a]]
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            place = np.empty(len(n), dtype=np.int64)
            place[pc.sort_indices(text).to_numpy()] = every
            best = np.lexsort((place[b], -n[b], a))
            a, b = a[best], b[best]
            own, top, found = np.unique(a, return_index=True, return_counts=True)
            columns = [text.take(pa.array(own)), pa.array(found), pa.array(n[b[top]]), text.take(pa.array(b[top]))]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "top_n", "top"])

    met = stage(meetings(words), "word-buckets")
    dealt = in_blocks(met.join(large_groups(met, "bucket", BUCKET), "bucket", "left"), "bucket", "word", BUCKET)
    found = dealt.repartition("bucket").sortWithinPartitions("bucket", F.length("word")).mapInArrow(run, "word string, n_near long, top_n long, top string")
    best = F.min(F.struct((-F.col("top_n")).alias("n"), "top"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.top").alias("top"), (-F.col("best.n")).alias("top_n"))


def roots(forms: DataFrame) -> DataFrame:
    """For rows (word, form): where following the forms ends, as ``root``.  Every step doubles the distance looked ahead."""
    links = stage(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stage(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        links = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return links


def spelling_variants(documents: DataFrame) -> DataFrame:
    """One row per word of at least 7 letters that occurs twice or more: its count, near words, form and root.

    ``documents`` needs text; other columns are ignored, and null counts as empty.  A word's ``form`` is its
    most frequent near word, if that is ten times as frequent as the word; ``root`` is where following the forms ends.
    """
    words = stage(vocabulary(documents), "vocabulary")
    near = near_words(words)
    is_form = F.col("top_n") >= MORE_FREQUENT * F.col("n")
    known = stage(
        words.join(near, "word", "left").select(
            "word", F.when(is_form, F.col("top")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("top_n")).alias("form_n")
        ),
        "variants",
    )
    found = roots(known.where("form is not null"))
    return known.join(found, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
