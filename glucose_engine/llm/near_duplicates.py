"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join follows chosen paths.  Every text samples some of its shingles, and texts
that sampled the same one meet in a bucket.  A bucket that is too large is split
again in the same way, by a sample that depends on the path so far.  Small buckets
are searched pair by pair.  Similar texts part at any split with some chance, so
the whole is repeated until they meet at least once with the wanted probability.

What meets in buckets is not the sets but a size and a sketch of 128 bits, which tell almost all
other pairs apart.  Texts that hang together by their sketches form candidate groups,
and each set then moves once, to its group, where all pairs are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucose_engine.llm.components import components
from glucose_engine.llm.staging import fresh_name, stage, table
from glucose_engine.llm.words import grams, mix, word_slices

WORDS = 5
SIMILARITY = 0.8
#: The chance that two texts of exactly that similarity meet; more similar ones meet more surely.
RECALL = 0.999
#: Shingles that a text samples at each split, on average.
SAMPLED = 2.0
#: Buckets up to this size are searched pair by pair.
SMALL = 10_000
#: Splits after which a bucket that is still large is searched in blocks instead: its texts are
#: so alike that they stay together, while the paths of each double at every split.
DEPTH = 3
#: Sets that are compared at once; larger candidate groups are compared in blocks.
COMPARED = 1000
SKETCH_BITS = 128
#: Sketches of similar texts differ in fewer bits: the expected number and five standard deviations more.
DIFFERENT_BITS = SKETCH_BITS * (1 - SIMILARITY) / 2 + 5 * math.sqrt(SKETCH_BITS * (1 - SIMILARITY**2) / 4)

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Repetitions that reach the recall at any depth.

    Shared samples of a pair branch like a family tree with SAMPLED * similarity children
    on average; ``alive`` is the chance that such a family never dies out.
    """
    alive = 1.0
    for _ in range(200):
        alive = 1 - math.exp(-SAMPLED * similarity * alive)
    return math.ceil(math.log(1 - recall) / math.log(1 - alive))


def sample_paths(shingles: np.ndarray, path: np.ndarray, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles sampled at ``path`` (one, or one for each) by sets of ``size``, as places, and the paths that they lead to."""
    limit = np.minimum(SAMPLED / np.maximum(size, 1), 1.0) * (2**64 - 2048)
    drawn = mix((shingles + np.uint64(1)) * _SPREAD ^ path.view(np.uint64))
    at = np.flatnonzero(drawn < limit.astype(np.uint64))
    return at, drawn[at].view(np.int64)


def sketches(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Two 64-bit halves per set: one bit of each of SKETCH_BITS least shingles, every time in another order."""
    short, bits = (shingles >> np.uint64(32)).astype(np.uint32), np.zeros((2, len(begin)), dtype=np.uint64)
    for i, order in enumerate(mix(np.arange(SKETCH_BITS, dtype=np.uint64) + np.uint64(1)).astype(np.uint32)):
        drawn = (short ^ order) * np.uint32(0x9E3779B1)
        drawn = (drawn ^ drawn >> np.uint32(15)) * np.uint32(0x85EBCA77)
        least = np.minimum.reduceat(drawn ^ drawn >> np.uint32(13), begin)
        bits[i % 2] = bits[i % 2] << np.uint64(1) | least & np.uint32(1)
    return bits.view(np.int64)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """(first row, last row, the sorted set of shingles of each row) for runs of rows of a column of texts.

    A text of fewer than five words has one shingle, of all its words; one without words has none.
    """
    for part in word_slices(column):
        every = grams(part.code, np.arange(max(len(part.code) - WORDS + 1, 0)), WORDS)
        sets = []
        for low, high in zip(part.bound, part.bound[1:]):
            short = 0 < high - low < WORDS
            sets.append(np.unique(grams(part.code, np.array([low]), high - low) if short else every[low : max(high - WORDS + 1, low)]))
        yield part.first, part.last, sets


def row_key(digest: Column) -> Column:
    """Tells rows apart that differ in doc_id or text."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), digest)


def text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


def in_lists(values: np.ndarray, owner: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Values in order of their owner, and where the list of each owner begins and ends."""
    order = np.argsort(owner, kind="stable")
    return values[order], np.searchsorted(owner[order], np.arange(owners + 1)).astype(np.int32)


def signatures(documents: DataFrame, runs: int) -> DataFrame:
    """Per document a key of its set of shingles, the set's size and sketch, the first paths of every run, and the next ones of each.

    Texts without words have no key.
    """
    fields = "doc_id long, text_sha256 string, key long, size int, sketch_a long, sketch_b long, paths array<long>, further array<array<long>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, sets in shingle_sets(batch.column(2)):
                size = np.array([len(s) for s in sets])
                full, shingles = np.flatnonzero(size), np.concatenate(sets)
                begin, owner = (np.cumsum(size) - size)[full], np.repeat(np.arange(len(sets)), size)
                known = np.zeros((3, len(sets)), dtype=np.int64)
                if len(full):
                    known[0, full] = mix(np.add.reduceat(mix(shingles + np.uint64(7)), begin)).view(np.int64)
                    known[1:, full] = sketches(shingles, begin)
                found = [sample_paths(shingles, np.array(r + 1), size[owner]) for r in range(runs)]
                at, path = (np.concatenate(x) for x in zip(*found))
                path, ends = in_lists(path, owner[at], len(sets))
                nth, further, parent = np.diff(ends), [path[:0]], [path[:0]]
                for i in range(nth.max(initial=0)):  # the next samples of the i-th path of every text
                    own = np.flatnonzero((nth > i)[owner])
                    at, more = sample_paths(shingles[own], path[ends[owner[own]] + i], size[owner[own]])
                    further.append(more)
                    parent.append(ends[owner[own[at]]] + i)
                lists = pa.ListArray.from_arrays(*map(pa.array, in_lists(np.concatenate(further), np.concatenate(parent), len(path))[::-1]))
                rows = batch.slice(first, last - first)
                columns = [rows.column(0), rows.column(1), pa.array(known[0], mask=size == 0), pa.array(size.astype(np.int32)), pa.array(known[1]), pa.array(known[2])]
                columns += [pa.ListArray.from_arrays(pa.array(ends), x) for x in (pa.array(path), lists)]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in fields.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), text_digest(), "text").mapInArrow(run, fields)


def large_groups(rows: DataFrame, group: str, limit: int) -> DataFrame:
    """The groups of more than ``limit`` rows, with their ``members``: few, as all rows together bound them."""
    return stage(rows.groupBy(group).agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > limit), "large-groups")


def in_blocks(rows: DataFrame, group: str, key: str, limit: int) -> DataFrame:
    """Deal rows of groups with ``members`` to one group for every two blocks of them; others stay whole.

    Two rows are to be compared where both are ``alone`` (their block has met itself) or their blocks differ.
    """
    blocks = F.ceil(F.coalesce("members", F.lit(1)) / limit)
    own = F.pmod(F.xxhash64(key), blocks)
    name = lambda other: F.when(F.col("members").isNull(), F.col(group)).otherwise(F.xxhash64(group, F.least(own, other), F.greatest(own, other)))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(name(other).alias(group), own.alias("block"), (other == own).alias("alone")))
    return rows.select(F.explode(meetings).alias("met"), *[c for c in rows.columns if c not in (group, "members")]).select("met.*", *[c for c in rows.columns if c not in (group, "members")])


def split_further(large: DataFrame, keys: DataFrame, documents: DataFrame) -> DataFrame:
    """The rows of large buckets in the buckets that their texts' next samples lead to."""
    fields = "bucket long, key long, size int, sketch_a long, sketch_b long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, sets in shingle_sets(batch.column(0)):
                paths = [np.concatenate([sample_paths(s, np.array(p), len(s))[1] for p in own]) for s, own in zip(sets, batch.column(1).slice(first, last - first).to_pylist())]
                again = np.repeat(np.arange(first, last), [len(p) for p in paths])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(paths)), *(batch.column(i).take(pa.array(again)) for i in range(2, 6))], names=["bucket", "key", "size", "sketch_a", "sketch_b"])

    sampled = large.groupBy("key").agg(F.collect_set("bucket").alias("own")).join(keys.drop("paths", "further", "copies"), "key")
    texts = documents.select(row_key(text_digest()).alias("row_key"), "text")
    return texts.join(sampled, "row_key").select("text", "own", "key", "size", "sketch_a", "sketch_b").mapInArrow(run, fields)


def buckets(keys: DataFrame, documents: DataFrame) -> DataFrame:
    """Rows (bucket, key, size, sketch) of all buckets to search; none has many more than 2 * SMALL rows."""
    columns = ["bucket", "key", "size", "sketch_a", "sketch_b"]
    rows = keys.select(F.explode(F.arrays_zip("paths", "further")).alias("path"), *columns[1:]).select(F.col("path.paths").alias("bucket"), *columns[1:], "path.further")
    out = None
    for depth in range(DEPTH + 1):
        large = large_groups(rows, "bucket", SMALL)
        last = large.isEmpty()
        known = rows if last else rows.join(large, "bucket", "left")
        if not last and depth == DEPTH:
            known, last = in_blocks(known, "bucket", "key", SMALL), True
        done = known if last else known.where("members is null")
        out = done.select(*columns) if out is None else out.unionByName(done.select(*columns))
        if last:
            break
        large = known.where("members is not null")
        # The first two samples were drawn while the texts were in hand; very few buckets need more.
        rows = large.select(F.explode("further").alias("bucket"), *columns[1:]) if depth == 0 else split_further(large, keys, documents)
        rows = stage(rows, "paths")
    return out


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut batches that are sorted by their first column so that each of its values is in one table."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        value = batch.column(0).to_numpy()
        if kept and len(value) and value[0] != kept[-1].column(0)[-1].as_py():
            yield pa.Table.from_batches(kept)
            kept = []
        last = int(np.searchsorted(value, value[-1])) if len(value) else 0
        if last:
            yield pa.Table.from_batches([*kept, batch.slice(0, last)])
            kept = []
        if len(value):
            kept.append(batch.slice(last))
    if kept:
        yield pa.Table.from_batches(kept)


def roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while not np.array_equal(at, up := parent[at]):
        at = up
    return at


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Make the trees that hold ``a[i]`` and ``b[i]`` one, under the smallest root."""
    while len(a):
        a, b = roots(parent, a), roots(parent, b)
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(parent, a, b)


def candidate_links(rows: DataFrame) -> DataFrame:
    """Links (a, b) of keys that hold together what is similar by size and sketch within a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            bucket, size, key, *halves = (group.column(c).to_numpy() for c in ("bucket", "size", "key", "sketch_a", "sketch_b"))
            parent, at, step = np.arange(len(key)), np.arange(len(key) - 1), 1
            while len(at):  # rows are in order of size, so whoever has no partner at this distance has none farther on
                at = at[(bucket[at] == bucket[at + step]) & (size[at] >= SIMILARITY * size[at + step])]
                different = sum(np.bitwise_count((h[at] ^ h[at + step]).view(np.uint64)) for h in halves)
                near = at[different <= DIFFERENT_BITS]
                unite(parent, near, near + step)
                step += 1
                at = at[at + step < len(key)]
            parent = roots(parent, parent)
            used = np.flatnonzero(key != key[parent])
            yield pa.RecordBatch.from_arrays([pa.array(key[used]), pa.array(key[parent[used]])], names=["a", "b"])

    dealt = rows.select("bucket", "size", "key", "sketch_a", "sketch_b").repartition("bucket").sortWithinPartitions("bucket", "size")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def similar(sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """For each set the later ones that are similar enough."""
    size = np.array([len(s) for s in sets])
    begin = np.concatenate([[0], np.cumsum(size)])
    values, every = np.unique(np.concatenate(sets), return_inverse=True)
    for i in range(len(sets) - 1):
        own = np.zeros(len(values), dtype=np.int32)
        own[every[begin[i] : begin[i + 1]]] = 1
        shared = np.add.reduceat(own[every[begin[i + 1] :]], begin[i + 1 : -1] - begin[i + 1])
        yield i, i + 1 + np.flatnonzero(shared >= SIMILARITY * (size[i] + size[i + 1 :] - shared) - 1e-9)


def compare(members: DataFrame) -> DataFrame:
    """Links within candidate groups: per key how many texts it is linked to, and the smallest key it hangs together with.

    ``members`` has component, block, alone, key, copies (texts with that set) and text.
    """
    fields = "component long, block long, alone boolean, key long, copies long, shingles array<long>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, sets in shingle_sets(batch.column(5)):
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns[:5], lists], names=[f.split()[0] for f in fields.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            component, block, key, copies = (group.column(c).to_numpy() for c in ("component", "block", "key", "copies"))
            alone = group.column("alone").to_numpy(zero_copy_only=False)
            new = np.append(True, (np.diff(component) != 0) | (np.diff(key) != 0))  # a row that the table repeats counts once
            n_links, parent = np.zeros(len(key), dtype=np.int64), np.arange(len(key))
            cuts = [*np.flatnonzero(np.append(True, np.diff(component) != 0)), len(key)]
            for a, b in zip(cuts, cuts[1:]):
                at = a + np.flatnonzero(new[a:b])
                for i, others in similar([group.column("shingles")[int(j)].values.to_numpy() for j in at]):
                    own, met = at[i], at[others]
                    met = met[alone[own] | (block[met] != block[own])]
                    n_links[own] += copies[met].sum()
                    n_links[met] += copies[own]
                    unite(parent, np.full(len(met), own), met)
            parent = roots(parent, parent)  # rows are in order of key
            used = np.flatnonzero(n_links)
            yield pa.RecordBatch.from_arrays([pa.array(x[used]) for x in (key, n_links, key[parent])], names=["key", "n_links", "least"])

    sets = members.select("component", "block", "alone", "key", "copies", "text").mapInArrow(read, fields)
    return sets.repartition("component").sortWithinPartitions("component", "key").mapInArrow(run, "key long, n_links long, least long")


def similar_texts(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, text_sha256, component, n_links): documents of one group of near duplicates share a component; it is null without words."""
    rows = stage(signatures(documents, runs_needed()), "signatures")
    of_key = [F.first(c).alias(c) for c in ("size", "sketch_a", "sketch_b", "paths", "further")]
    counted = rows.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min(row_key(F.col("text_sha256"))).alias("row_key"), *of_key)
    keys = stage(counted, "shingle-sets")
    groups = stage(components(candidate_links(buckets(keys, documents))).withColumnRenamed("node", "key"), "candidates")
    members = groups.join(large_groups(groups, "component", COMPARED), "component", "left").join(keys.select("key", "copies", "row_key"), "key")
    texts = documents.select(row_key(text_digest()).alias("row_key"), "text")
    found = stage(compare(in_blocks(texts.join(members, "row_key").drop("row_key"), "component", "key", COMPARED)), "near-links")
    joined = components(found.select(F.col("key").alias("a"), F.col("least").alias("b")))
    linked = found.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    named = (
        keys.select("key", "copies")
        .join(linked, "key", "left")
        .join(joined.withColumnRenamed("node", "key"), "key", "left")
        .select("key", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component"))
    )
    return rows.select("doc_id", "text_sha256", "key").join(named, "key", "left").select("doc_id", "text_sha256", "component", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document: its group, the number of documents it is linked to, and its text's digest.

    ``documents`` needs doc_id and text; other columns are ignored.  ``class_id`` is the
    smallest doc_id of the group that links hold together.  Texts with equal shingles are
    linked.  A text without words is linked to nothing and forms its own group.
    """
    placed = similar_texts(documents)
    least = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return placed.join(least, "component", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_links", "text_sha256")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, all columns kept: that with the smallest doc_id.

    Texts without words all stay; rows that repeat both doc_id and text count as one.
    """
    key = fresh_name(documents, "row_key")
    own = row_key(F.col("text_sha256")).alias(key)
    found = similar_texts(documents)
    first = found.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "text_sha256")).alias("first"))
    stay = first.select("first.*").select(own).unionByName(found.where("component is null").select(own))
    return documents.withColumn(key, row_key(text_digest())).join(stay, key, "left_semi").dropDuplicates([key]).drop(key)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``."""
    return near_duplicate_groups(table(spark, folder, "documents"))
