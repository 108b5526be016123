r"""Conversations as a tree: turns that begin several conversations are written once.

Conversations in order of their turns are a depth-first walk of that tree.  Each one adds the turns that
it doesn't share with the one before it to a stream of tokens.  A turn's position ids go on
where its ancestors' end, and it attends to the stretches of the stream that hold them.

A turn is written as ``<|role|>text</s>``.  Control strings within texts get a backslash after
their first character, and one more if they had some, so reading back restores any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucose_engine.llm.staging import stage
from glucose_engine.llm.token_counts import count_tokens
from glucose_engine.llm.vocabulary import Vocabulary

OPEN, HEAD, CLOSE = "<|", "|>", "</s>"
#: The role whose texts are learned.
LEARNED = "assistant"
#: What follows the first character of a control string: of <| |> <s> </s> [INST] [/INST].
_REST = r"(?=\||>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[|])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[|])\\(\\*)" + _REST, "$1$2")


def written(role: Column, text: Column) -> Column:
    """A turn as it stands in the stream; null counts as empty."""
    return F.concat(F.lit(OPEN), escape(F.coalesce(role, F.lit(""))), F.lit(HEAD), escape(F.coalesce(text, F.lit(""))), F.lit(CLOSE))


def common(a: list, b: list) -> int:
    """How many first items are equal."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def laid_out(paths: DataFrame, edges: dict[int, tuple[list, list, list, int]]) -> DataFrame:
    """Where the turns of every path begin in the stream.

    ``paths`` has part, conv_id, digests and sizes.  ``edges`` has for each part the path before it, the places of that path's turns,
    the path after it, and the place where the part begins.  ``shared`` turns stand with an earlier path; those from there to ``lent``
    are new and shared with the next one.
    """
    fields = "part int, conv_id long, digests array<binary>, sizes array<long>, starts array<long>, shared int, lent int, added long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, starts, place, held = None, [], [], 0, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["part"] != part:
                    if held:
                        rows.append(held | {"lent": common(held["digests"], edges[part][2])})
                    part, held = row["part"], None
                    before, starts, _, place = edges[part]
                shared = common(before, row["digests"])
                if held:
                    rows.append(held | {"lent": shared})
                before, starts, begin = row["digests"], starts[:shared], place
                for size in row["sizes"][shared:]:
                    starts.append(place)
                    place += size
                held = row | {"starts": list(starts), "shared": shared, "added": place - begin}
            yield from pa.Table.from_pylist(rows, schema=schema).to_batches()
        if held:
            yield from pa.Table.from_pylist([held | {"lent": common(held["digests"], edges[part][2])}], schema=schema).to_batches()

    longs, ints = pa.list_(pa.int64()), pa.int32()
    schema = pa.schema(dict(part=ints, conv_id=pa.int64(), digests=pa.list_(pa.binary()), sizes=longs, starts=longs, shared=ints, lent=ints, added=pa.int64()))
    ordered = paths.select("part", "conv_id", "digests", "sizes").repartition("part").sortWithinPartitions("part", "digests")
    return ordered.mapInArrow(run, fields)


def walked(paths: DataFrame) -> DataFrame:
    """The layout of all ``paths`` (conv_id, digests, sizes), which differ from each other.

    Paths are sorted in parts.  One row per part goes through the driver: its first and last path and its size.
    """
    sorted_ = paths.repartitionByRange("digests").sortWithinPartitions("digests").withColumn("part", F.spark_partition_id())
    sorted_ = stage(sorted_, "paths")
    ends = sorted_.groupBy("part").agg(F.min("digests").alias("first"), F.max("digests").alias("last")).orderBy("part").collect()
    after = [list(map(bytes, e["first"])) for e in ends[1:]] + [[]]
    last = [[]] + [list(map(bytes, e["last"])) for e in ends]
    # Places count from the part's own begin at first; places of turns from earlier parts are below zero.
    edges = {e.part: (last[i], [-1] * len(last[i]), after[i], 0) for i, e in enumerate(ends)}
    totals = laid_out(sorted_, edges).groupBy("part").agg(F.sum("added").alias("added"), F.max_by("starts", "digests").alias("starts")).orderBy("part").collect()
    starts, place = [], 0
    for i, total in enumerate(totals):
        edges[total.part] = (last[i], starts, after[i], place)
        starts = [s + place if s >= 0 else starts[j] for j, s in enumerate(total.starts)]
        place += total.added
    return stage(laid_out(sorted_, edges), "layout")


def turn_order() -> Window:
    return Window.partitionBy("conv_id").orderBy("turn", "digest")


def chat_tree(turns: DataFrame, vocabulary: Vocabulary | None = None) -> tuple[DataFrame, DataFrame]:
    """All conversations as one stream: (its nodes, the conversations' paths).

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns of a conversation go by ``turn``;
    rows that repeat it are all kept, in an order that their contents decide.  Tokens are UTF-8 bytes, or those of ``vocabulary``.

    A node is a turn that one or more conversations share: ``text`` as written, ``start`` in the stream and ``size`` in tokens,
    ``position`` of its first token, ``attends`` (the stretches of the stream, from and to, that hold its ancestors; within
    itself a token attends to those before it), and ``loss_from`` and ``loss_size``, the characters to learn.  ``conv_id``, ``depth`` and
    ``lent`` tell which conversation wrote it, after how many turns, and whether others go on from it.
    Each conversation's path names by ``writer`` the conversation whose turns are equal to its own; that one's ``starts`` lead to the
    nodes, of which the first ``shared`` were written by others.
    """
    text = turns.select("conv_id", "turn", F.coalesce(F.col("role") == LEARNED, F.lit(False)).alias("learned"), written(F.col("role"), F.col("text")).alias("text"))
    text = text.withColumn("digest", F.unhex(F.md5("text")))
    sized = text.withColumn("size", F.octet_length("text").cast("long")) if vocabulary is None else count_tokens(text, vocabulary).withColumnRenamed("n_tokens", "size")
    own = sized.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "digest", "size"))).alias("own"))
    own = stage(own.select("conv_id", F.col("own.digest").alias("digests"), F.col("own.size").alias("sizes")), "conversations")
    whole = F.sha2(F.array_join(F.transform("digests", F.hex), "").cast("binary"), 256).alias("whole")
    writers = own.groupBy(whole).agg(F.min("conv_id").alias("writer"), F.first("digests").alias("digests"), F.first("sizes").alias("sizes"))
    writers = stage(writers, "writers")
    layout = walked(writers.select(F.col("writer").alias("conv_id"), "digests", "sizes"))
    members = own.select("conv_id", whole).join(writers.select("whole", "writer"), "whole").select("conv_id", "writer")

    placed = text.join(layout.select("conv_id", "starts", "sizes", "shared", "lent"), "conv_id").withColumn("depth", F.row_number().over(turn_order()) - 1)
    above = lambda column: F.slice(column, F.lit(1), F.col("depth"))
    add = lambda total, x: total + x
    stretches = F.zip_with(above("starts"), above("sizes"), lambda start, size: F.struct(start.alias("from"), (start + size).alias("to")))
    head = F.locate(HEAD, F.col("text")) + F.lit(len(HEAD) - 1)
    nodes = placed.where("depth >= shared").select(
        "conv_id",
        "depth",
        F.element_at("starts", F.col("depth") + 1).alias("start"),
        F.element_at("sizes", F.col("depth") + 1).alias("size"),
        F.aggregate(above("sizes"), F.lit(0).cast("long"), add).alias("position"),
        stretches.alias("attends"),
        "text",
        F.when(F.col("learned"), head).otherwise(0).alias("loss_from"),
        F.when(F.col("learned"), F.length("text") - head - len(CLOSE)).otherwise(0).alias("loss_size"),
        (F.col("depth") < F.col("lent")).alias("lent"),
    )
    return nodes, members.join(layout.select(F.col("conv_id").alias("writer"), "starts", "shared"), "writer")


def read_back(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Every conversation as the tree holds it: ``turns`` in order, each with role, text, learned text (null if none) and written length."""
    head = F.locate(HEAD, F.col("text"))
    first, close = len(OPEN) + 1, len(CLOSE)
    turn = F.struct(
        "depth",
        unescape(F.substring("text", F.lit(first), head - first)).alias("role"),
        unescape(F.substring("text", head + len(HEAD), F.length("text") - head - len(HEAD) + 1 - close)).alias("text"),
        F.when(F.col("loss_from") > 0, unescape(F.substring("text", F.col("loss_from") + 1, F.col("loss_size")))).alias("learned"),
        F.length("text").alias("length"),
    )
    own = nodes.groupBy("conv_id").agg(F.collect_list(turn).alias("own"))
    writers = paths.where("conv_id = writer")
    borrowed = writers.where("shared > 0").select("writer", F.explode(F.slice("starts", F.lit(1), F.col("shared"))).alias("start"))
    borrowed = borrowed.join(nodes.where("lent").select("start", turn.alias("turn")), "start").groupBy("writer").agg(F.collect_list("turn").alias("borrowed"))
    # A conversation that is the beginning of the one before it has no turns of its own in the stream.
    both = writers.select("writer").join(own.withColumnRenamed("conv_id", "writer"), "writer", "left").join(borrowed, "writer", "left")
    none = F.array().cast(own.schema["own"].dataType)
    turns = F.array_sort(F.concat(F.coalesce("own", none), F.coalesce("borrowed", none)))
    return paths.select("conv_id", "writer").join(both.select("writer", turns.alias("turns")), "writer").drop("writer")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the tree gives back of each conversation: turns, learned text and written length, as counts and digests."""
    digest = lambda parts: F.sha2(F.array_join(parts, "").cast("binary"), 256)
    learned = F.filter(F.col("turns.learned"), lambda x: x.isNotNull())
    return read_back(*chat_tree(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("turns_sha256"),
        F.length(F.array_join(learned, "")).cast("long").alias("loss_chars"),
        digest(learned).alias("loss_sha256"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t["length"]).alias("formatted_chars"),
    )
