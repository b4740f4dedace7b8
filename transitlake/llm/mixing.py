"""Mixes of sources by target weights, dealt to output shards in whole blocks.

The documents of a source are scattered over blocks of near-equal size. A source's
target decides how many of its blocks the mix takes, some of them again. A splitting
tree then deals these block quotas to the shards: each node halves its shards, and the
left half's share of every source is a multivariate hypergeometric draw, as if all
blocks had been shuffled. Only counts pass through the tree.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from transitlake.llm import text as T
from transitlake.plans.workspace import shared_dir

#: Weights of the sources in code-point order, null last, repeating.
WEIGHTS = (3, 1, 2)
#: The mix takes this many times the words of all documents, and no source more than
#: MOST times its own.
TOTAL = 1.5
MOST = 2
#: Words of an output shard, and the blocks that an average shard gets.
SHARD_WORDS = 32_000_000
SHARD_BLOCKS = 32
#: A block holds at least this many average documents, so that a cut block can end close
#: to its target.
BLOCK_DOCS = 64
#: Times that a cut block is searched for rows that still fit.
FILLS = 6
#: Longest texts for which the random part of a cut block leaves room.
ROOM = 3
SEED = 7
MAX_BROADCAST_ROWS = 1_000_000


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   total: float = TOTAL, most: float = MOST) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources share ``total`` times all sizes by weight. One that would exceed ``most``
    times its own size stops there, and the others share the excess. That leaves
    ``min(limit, level * weight)`` for one common level, which is the highest of the
    levels found when the sources that fill first are set aside one after another.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row a source from here on.
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(in_order) - 1) % len(weights) + 1
    weighed = sources.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), place.cast("int")).alias("weight"))
    limit, everyone = F.col("source_size") * most, Window.partitionBy()
    fills_first = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    later = fills_first.rowsBetween(0, Window.unboundedFollowing)
    full = F.sum(limit).over(fills_first.rowsBetween(Window.unboundedPreceding, 0)) - limit
    level = (F.sum("source_size").over(everyone) * total - full) / F.sum("weight").over(later)
    return (weighed.withColumn("level", level)
            .select("source", "source_size", F.least(
                limit.cast("double"), F.max("level").over(everyone) * F.col("weight")).alias("target")))


def _chance(*parts: Column) -> Column:
    """A number from 0 to below 1 that only depends on the given values."""
    return F.xxhash64(F.lit(SEED), *parts).bitwiseAND((1 << 52) - 1) / float(1 << 52)


def _left_share(node: Column, quotas: Column, wanted: Column) -> Column:
    """How many blocks of each source go left, when ``wanted`` of all blocks do.

    Blocks are passed one by one, and each goes left with the chance that the places
    still open give it: together that is a multivariate hypergeometric draw.
    """
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda n, q: n + q["blocks"])
    start = F.struct(wanted.cast("long").alias("open"), total.alias("rest"),
                     F.array().cast("array<long>").alias("left"))

    def source(state: Column, quota: Column) -> Column:
        def block(s: Column, i: Column) -> Column:
            goes = (_chance(node, quota["source"], i) * s["rest"] < s["open"]).cast("long")
            return F.struct((s["open"] - goes).alias("open"), (s["rest"] - 1).alias("rest"))

        after = F.aggregate(F.sequence(F.lit(1).cast("long"), quota["blocks"]),
                            F.struct(state["open"].alias("open"), state["rest"].alias("rest")), block)
        return F.struct(after["open"].alias("open"), after["rest"].alias("rest"),
                        F.concat(state["left"], F.array(state["open"] - after["open"])).alias("left"))

    return F.aggregate(quotas, start, source)["left"]


def _blocks(quotas: Column) -> Column:
    return F.aggregate(quotas, F.lit(0).cast("long"), lambda n, q: n + q["blocks"])


def _side(first: Column, shards: Column, take: Column) -> Column:
    """A child node: its shards, and its blocks of each source that has any."""
    pairs = F.transform(F.arrays_zip("quotas", take.alias("take")), lambda z: F.struct(
        z["quotas"]["source"].alias("source"), z["take"].alias("blocks")))
    return F.struct(first.alias("first"), shards.cast("int").alias("shards"),
                    F.filter(pairs, lambda q: q["blocks"] > 0).alias("quotas"))


def shard_quotas(quotas: DataFrame, n_shards: int) -> DataFrame:
    """Deal ``source, blocks`` to shards: ``source, shard, blocks``, each above 0.

    Shards get equal numbers of blocks, up to one block a level of the tree.
    """
    quota = F.struct("source", F.col("blocks").cast("long").alias("blocks"))
    tree = quotas.where("blocks > 0").agg(F.sort_array(F.collect_list(quota)).alias("quotas")).select(
        F.lit(0).alias("first"), F.lit(n_shards).alias("shards"), "quotas")
    first, shards = F.col("first"), F.col("shards")
    for _ in range(ceil(log2(n_shards))):
        half = F.floor(shards / 2).cast("int")
        wanted = F.round(_blocks(F.col("quotas")) * half / shards)
        tree = tree.withColumn("left", _left_share(F.struct(first, shards), F.col("quotas"), wanted))
        rest = F.zip_with("quotas", "left", lambda q, left: q["blocks"] - left)
        tree = tree.select(F.explode(F.array(
            _side(first, half, F.col("left")), _side(first + half, shards - half, rest))).alias("node"))
        tree = tree.select("node.*").where("shards > 0")
    return (tree.select(first.alias("shard"), F.explode("quotas").alias("quota"))
            .select("quota.source", "shard", "quota.blocks"))


def _planned(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Blocks of each source in random order, and how often the mix takes them whole.

    The last pass over a source may end inside a block, which is then ``cut`` at ``gap``.
    """
    upto = F.sum("words").over(Window.partitionBy("source").orderBy(F.xxhash64("block"), "block"))
    gap = F.col("rest") - (F.col("upto") - F.col("words"))
    return (sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
            .withColumn("upto", upto)
            .join(sources.select(F.col("source").alias("of"), "passes", "rest"),
                  F.col("source").eqNullSafe(F.col("of")))
            .select("source", "block", "passes", gap.alias("gap"),
                    (gap >= F.col("words")).alias("whole"),
                    ((gap > 0) & (gap < F.col("words"))).alias("cut")))


def _by_size() -> Column:
    """Puts longer texts first."""
    return F.struct((-F.col("size")).alias("size"), F.col("place").alias("place"))


def _cut_at(sized: DataFrame, planned: DataFrame) -> DataFrame:
    """What the mix takes of the cut blocks: rows up to ``last``, ``fills`` and ``extra``.

    Rows are taken in random order while there is room for ROOM of the longest one besides,
    so that short rows are left for the end. Each fill then takes the longest rows that
    still fit, which at least halves what is missing while such rows are left. A
    fill is a range in the order by size. ``extra`` is a last row that overshoots the target
    by less than would be missing without it. Only one block of each source is ordered here.
    """
    cut = planned.where("cut").select(F.col("source").alias("of"), F.col("block").alias("at"),
                                      F.col("gap").alias("missing"))
    rows = sized.join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("of"))
                      & (F.col("block") == F.col("at")))
    rows = rows.select("source", "size", "place", "missing", F.lit(None).cast("int").alias("step"))
    source = Window.partitionBy("source")
    for step in range(FILLS + 1):
        open_row = F.col("step").isNull() & ((F.col("size") <= F.col("missing")) | F.lit(step == 0))
        order = source.orderBy(_by_size() if step else F.col("place"))
        rows = rows.withColumn("upto", F.sum(F.when(open_row, F.col("size"))).over(order))
        room = F.lit(0) if step else F.max("size").over(source) * ROOM
        rows = rows.withColumn("fits", open_row & (F.col("upto") + room <= F.col("missing")))
        taken = F.max(F.when(F.col("fits"), F.col("upto"))).over(source)
        rows = rows.select("source", "size", "place",
                           (F.col("missing") - F.coalesce(taken, F.lit(0))).alias("missing"),
                           F.when(F.col("fits"), step).otherwise(F.col("step")).alias("step"))
    better = F.col("step").isNull() & (F.col("size") < 2 * F.col("missing"))

    def fill(step: int) -> Column:
        own = F.when(F.col("step") == step, _by_size())
        return F.struct(F.min(own).alias("first"), F.max(own).alias("last"))

    return rows.groupBy("source").agg(
        F.max(F.when(F.col("step") == 0, F.col("place"))).alias("last"),
        F.array(*[fill(step) for step in range(1, FILLS + 1)]).alias("fills"),
        F.min_by(F.when(better, F.col("place")),
                 F.when(better, F.abs(F.col("size") - F.col("missing")))).alias("extra"))


def mix_sources(docs: DataFrame, n_shards: int | None = None, carry: list[str] | None = None,
                weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL,
                most: int = MOST) -> DataFrame:
    """Each row with its ``draws``: the shards that take it, one entry a copy.

    ``row`` holds the input row, or only its ``carry`` columns; ``size`` is its number of
    words, ``source_size`` and ``target`` belong to its source. Documents are taken whole,
    at most ``most`` times. ``n_shards`` follows ``SHARD_WORDS`` if not given. The same rows
    and settings give the same mix. Null texts have no words; a null source is a source of
    its own; an empty table stays empty.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    row = F.struct(*[docs[c] for c in carry or docs.columns]).alias("row")
    keyed = docs.select(row, docs["source"].alias("source"), T.word_count(docs["text"]).alias("size"),
                        F.xxhash64(F.lit(SEED), docs["doc_id"], docs["text"]).alias("place"))
    sized = keyed.select("source", "size", "place").checkpoint()

    words, n_rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    n_shards = n_shards or ceil(words * total / SHARD_WORDS) or 1
    block_words = max(1.0, words * total / (n_shards * SHARD_BLOCKS),
                      BLOCK_DOCS * words / max(1, n_rows))
    passes = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    sources = (source_targets(sized, weights, total, most)
               .withColumn("passes", passes.cast("long"))
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
               .withColumn("n_blocks", F.greatest(
                   F.lit(1), F.ceil(F.col("source_size") / block_words)).cast("long"))
               .checkpoint())
    n_sources = sources.count()
    of_source = T.broadcast_if_small(
        sources.select(F.col("source").alias("of"), "n_blocks"), n_sources, MAX_BROADCAST_ROWS)

    def in_blocks(df: DataFrame) -> DataFrame:
        return (df.join(of_source, df["source"].eqNullSafe(of_source["of"]))
                .withColumn("block", F.pmod(F.xxhash64("place"), "n_blocks")).drop("of", "n_blocks"))

    planned = _planned(in_blocks(sized), sources).checkpoint()
    ends = _cut_at(in_blocks(sized), planned)

    copies = F.col("passes") + (F.col("whole") | F.col("cut")).cast("long")
    shuffled = Window.partitionBy("source").orderBy("copy", F.xxhash64("block", "copy"), "block")
    tickets = (planned.where(copies > 0)
               .select("*", F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("copy"))
               .select("source", "block", (F.col("cut") & (F.col("copy") > F.col("passes"))).alias("cut"),
                       F.row_number().over(shuffled).cast("long").alias("ticket")))
    dealt = shard_quotas(tickets.groupBy("source").agg(F.count("*").alias("blocks")), n_shards)
    upto = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    drawn = (dealt.withColumn("upto", upto)
             .select(F.col("source").alias("of"), "shard", F.explode(F.sequence(
                 F.col("upto") - F.col("blocks") + 1, F.col("upto"))).alias("draw")))
    draws = (tickets.join(drawn, tickets["source"].eqNullSafe(drawn["of"])
                          & (tickets["ticket"] == drawn["draw"]))
             .groupBy("source", "block").agg(F.sort_array(F.collect_list(
                 F.struct("shard", "cut"))).alias("draws")))
    draws = (draws.join(ends.withColumnRenamed("source", "of"),
                        F.col("source").eqNullSafe(F.col("of")), "left")
             .select(F.col("source").alias("drawn_source"), F.col("block").alias("drawn_block"),
                     "draws", "last", "fills", "extra").checkpoint())
    draws = T.broadcast_if_small(draws, n_shards * SHARD_BLOCKS + n_sources, MAX_BROADCAST_ROWS)

    def takes(draw: Column) -> Column:
        filled = F.exists("fills", lambda fill: _by_size().between(fill["first"], fill["last"]))
        inside = [F.col("place") <= F.col("last"), F.col("place") == F.col("extra"), filled]
        return ~draw["cut"] | F.greatest(*[F.coalesce(c, F.lit(False)) for c in inside])

    totals = T.broadcast_if_small(
        sources.select(F.col("source").alias("total_of"), "source_size", "target"),
        n_sources, MAX_BROADCAST_ROWS)
    mine = F.transform(F.filter("draws", takes), lambda draw: draw["shard"])
    return (in_blocks(keyed)
            .join(draws, F.col("source").eqNullSafe(F.col("drawn_source"))
                  & (F.col("block") == F.col("drawn_block")), "left")
            .join(totals, F.col("source").eqNullSafe(F.col("total_of")))
            .select("row", "size", "source_size", "target",
                    F.coalesce(mine, F.array().cast("array<int>")).alias("draws")))


def mixed_rows(docs: DataFrame, n_shards: int | None = None) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each copy taken, shuffled in shards."""
    rows = mix_sources(docs, n_shards).select("row", F.explode("draws").alias("shard"))
    return (rows.repartition("shard")
            .sortWithinPartitions("shard", F.xxhash64(F.lit(SEED), "shard", "row.doc_id", "row.text"))
            .select("row.*"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs, carry=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("size") * F.size("draws")).alias("taken"), "draws")
