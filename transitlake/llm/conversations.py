"""What conversations begin with: a tree of shared first turns, with its counts.

Identical conversations collapse into one weighted sequence first. A sequence that another
one goes on from is no leaf. Every sequence then adds its weight to all of its beginnings.
No step holds more than one conversation's turns, as short digests, at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.plans.workspace import fresh_root

FAMILY = 100
MOST_SHARED = 5

#: Ids joined into one text before they are digested, as a power of two.
_ID_BITS = 12
_TURNS = "array<struct<mark:string,size:long>>"
_PATH = "array<struct<node:string,parent:string,rest:long>>"


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: the turns of each conversation in order, as digest and length.

    A missing turn number comes first; equal ones go by role and text, and repeated rows
    count as turns of their own. A null role or text is empty. Rows without a ``conv_id``
    belong to no conversation and are left out.
    """
    role, text = (F.coalesce(conversations[c], F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"))
    mark = F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"))
    listed = turns.select("conv_id", F.struct(F.row_number().over(order).alias("at"), mark.alias("mark"),
                                              F.length("text").cast("long").alias("size")).alias("turn"))
    return (listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["mark"], t["size"]))
                    .cast(_TURNS).alias("turns")))


def with_family_start(lists: DataFrame, family: int = FAMILY, most: int = MOST_SHARED) -> DataFrame:
    """Give conversations the first turns of their family's first conversation.

    How many turns, from none to ``most``, follows from the id's checksum. They take the
    place of as many turns of the conversation itself.
    """
    shared = F.crc32(F.col("conv_id").cast("string")) % (most + 1)
    first = lists.where(F.col("conv_id") % family == 0).select(
        F.col("conv_id").alias("family"), F.slice("turns", 1, most).alias("start"))
    none = F.array().cast(_TURNS)
    own = F.slice("turns", (shared + 1).cast("int"), F.greatest(F.size("turns"), F.lit(1)))
    return (lists.withColumn("family", F.col("conv_id") - F.col("conv_id") % family)
            .join(first, "family", "left")
            .select("conv_id", F.concat(F.slice(F.coalesce("start", none), F.lit(1), shared.cast("int")),
                                        own).alias("turns")))


def _beginnings(turns: pa.Array) -> pa.Array:
    """Every beginning of a list of turns, the empty one first.

    ``parent`` is the beginning one turn shorter, ``rest`` the length from its last turn on.
    """
    sizes = turns.flatten().field("size").to_numpy(zero_copy_only=False)
    marks = turns.flatten().field("mark").to_pylist()
    nodes, parents, rests, ends, at = [], [], [], [0], 0
    for n in turns.value_lengths().to_pylist():
        digest = hashlib.md5()
        nodes.append(digest.hexdigest())
        parents.append(None)
        for mark in marks[at:at + n]:
            parents.append(nodes[-1])
            digest.update(mark.encode())
            nodes.append(digest.hexdigest())
        rest = np.cumsum(sizes[at:at + n][::-1])[::-1]
        rests += [rest[:1], rest]
        if not n:
            rests.append(np.zeros(1, np.int64))
        at += n
        ends.append(len(nodes))
    rows = pa.StructArray.from_arrays(
        [pa.array(nodes, pa.string()), pa.array(parents, pa.string()),
         pa.array(np.concatenate([np.zeros(0, np.int64), *rests]), pa.int64())], ["node", "parent", "rest"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for the texts of each sequence; rows come sorted by sequence and chunk."""
    current, digest = None, None
    for batch in batches:
        done = []
        for whole, ids in zip(batch["whole"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if whole == current:
                digest.update(b",")
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = whole, hashlib.sha256()
            digest.update(ids.encode())
        yield _pairs(done)
    if current is not None:
        yield _pairs([(current, digest.hexdigest())])


def _pairs(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)],
                                      ["whole", "ends_sha256"])


def _ends(lists: DataFrame) -> DataFrame:
    """``whole, ends_sha256``: digest of the ids of the conversations that are this sequence.

    The ids are joined in chunks of bounded size first, so that a sequence that very many
    conversations share reaches its task as few rows.
    """
    chunks = (lists.groupBy("whole", F.shiftright("conv_id", _ID_BITS).alias("chunk"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
                   .alias("ids")))
    return (chunks.repartition("whole").sortWithinPartitions("whole", "chunk").select("whole", "ids")
            .mapInArrow(_joined_digests, "whole string, ends_sha256 string"))


def prefix_tree(lists: DataFrame) -> DataFrame:
    """One row per distinct beginning of the lists in ``conv_id, turns``, the empty one included.

    A node is named by its smallest member: ``conv_id, depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens, ends_sha256``. ``saved_tokens`` is the length of text
    that needs no second reading if conversations below the node share their beginnings. A list
    without turns belongs to the root alone. No lists give no rows.
    """
    spark = lists.sparkSession
    folder = fresh_root(spark, "conversations")
    marks = F.transform("turns", lambda t: t["mark"])
    lists.withColumn("whole", F.md5(F.array_join(marks, ""))).write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")

    (lists.groupBy("whole").agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id"),
                                F.first("turns").alias("turns"))
     .select("whole", "weight", "conv_id", F.arrow_udf(_beginnings, _PATH)("turns").alias("path"))
     .write.parquet(f"{folder}/sequences"))
    sequences = spark.read.parquet(f"{folder}/sequences")

    def beginnings(some: DataFrame) -> DataFrame:
        return some.select("whole", "weight", "conv_id", (F.size("path") - 1).alias("length"),
                           F.posexplode("path").alias("depth", "at")).select("*", "at.*")

    (beginnings(sequences).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").cast("long").alias("depth"),
        F.min("parent").alias("parent"), F.sum("weight").alias("n_convs"),
        F.sum(F.col("weight") * F.col("rest")).alias("read"))
     .write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")

    longer = beginnings(sequences).where("depth < length").select(F.col("node").alias("whole")).distinct()
    leaves = sequences.join(longer, "whole", "left_anti")
    # Each node's text counts once, for one leaf below it: that leaf owns the end of its path.
    owned = (beginnings(leaves).groupBy("node").agg(F.min(F.struct("whole", "rest")).alias("owner"))
             .groupBy("owner.whole").agg(F.max("owner.rest").alias("owned")))
    below = (beginnings(leaves).join(owned, "whole").groupBy("node").agg(
        F.count(F.lit(1)).alias("n_leaves"), F.sum(F.least("rest", "owned")).alias("once")))

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _ends(lists.select("whole", "conv_id")).withColumnRenamed("whole", "node")
    nothing = hashlib.sha256().hexdigest()
    return (nodes.join(below, "node").join(children, "node", "left").join(ends, "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
                    (F.col("read") - F.col("once")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))


def conversation_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tree of beginnings that conversations share once each has its family's start."""
    lists = turn_lists(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
    path = f"{fresh_root(spark, 'turns')}/lists"
    lists.write.parquet(path)
    return prefix_tree(with_family_start(spark.read.parquet(path)))
