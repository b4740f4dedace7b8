"""Documents in shards of near-equal bytes by histogram sort.

Every row has a 64-bit sort key: copies of a text lie side by side, and rows of one
text are spread by their id, so even a text that holds a third of all bytes can be
split. Copies that take little of a shard stay together. Exact byte counts below candidate keys narrow each boundary down; then the
rows are exchanged once, straight to their place.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from transitlake.llm import text as T
from transitlake.plans.workspace import shared_dir

N_SHARDS = 24
#: Bytes that a row takes besides its text.
ROW_BYTES = 8
#: A boundary may miss its place by this share of a shard's bytes.
TOLERANCE = 0.001
#: Copies of a text are never cut apart if together they take at most this share of a shard.
WHOLE_GROUP = 0.02
#: Bits by which each round narrows the key range of a boundary.
PROBE_BITS = 8
#: Rows of a shard are sorted and numbered in parts of about this size, at least MIN_PARTS.
PART_BYTES = 128 << 20
MIN_PARTS = 8
MAX_BROADCAST_PARTS = 1_000_000

#: The rounds narrow a range to exactly _ID_BITS at one point: the rows of one text.
_KEY_BITS, _ID_BITS = 63, 63 % PROBE_BITS + 2 * PROBE_BITS


def _sort_key(doc_id: Column, text: Column) -> Column:
    """Non-negative: the text's hash in front, the id's hash in the last bits."""
    spread = (1 << _ID_BITS) - 1
    whole = F.xxhash64(text).bitwiseAND((1 << _KEY_BITS) - 1 - spread)
    return whole.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(spread))


def boundaries(sized: DataFrame, total: int, n: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that cut the rows ``key, size`` into ``n`` ranges of near-equal bytes.

    Each round counts exact bytes in slices of the key ranges where a boundary is still
    open. The driver sees at most ``n * 2**PROBE_BITS`` counts, whatever the table holds.
    A boundary is settled when its slice is within the tolerance, is one text of at most
    WHOLE_GROUP of a shard, or holds a single key.
    """
    found: dict[int, int] = {}
    width = _KEY_BITS
    open_ranges = {0: (0, list(range(1, n)))} if total else {}  # first key: bytes below, boundaries
    while open_ranges:
        before, width = width, max(0, width - PROBE_BITS)
        inside = F.shiftright("key", before).isin([first >> before for first in open_ranges])
        counts = dict(sized.where(inside).groupBy(F.shiftright("key", width).alias("slice"))
                      .agg(F.sum("size")).collect())
        fine = max(tolerance, WHOLE_GROUP if width == _ID_BITS else 0) * total / n
        narrower: dict[int, tuple[int, list[int]]] = {}
        for first, (below, cuts) in open_ranges.items():
            start = first >> width
            filled = [s for s in range(start, start + (1 << before - width)) if s in counts]
            sums = list(accumulate((counts[s] for s in filled), initial=below))
            for i in cuts:
                goal = total * i / n
                at = max(1, bisect_left(sums, goal))
                low, high, here = sums[at - 1], sums[at], filled[at - 1]
                if width == 0 or high - low <= fine:
                    found[i] = (here if goal - low < high - goal else here + 1) << width
                else:
                    narrower.setdefault(here << width, (low, []))[1].append(i)
        open_ranges = narrower
    return [found[i] for i in sorted(found)]


def shard_documents(docs: DataFrame, n_shards: int = N_SHARDS,
                    carry: list[str] | None = None) -> DataFrame:
    """Each row with its ``size``, its ``shard`` and its gapless ``slot`` there, from 0.

    ``row`` holds the input row, or only its ``carry`` columns. A row's size is the UTF-8
    bytes of ``text`` plus ``ROW_BYTES``; a null text has none. Shards hold consecutive
    key ranges, so copies of a text share a shard unless they take over WHOLE_GROUP of it.
    An empty table stays empty.
    """
    shared_dir(docs.sparkSession)
    keyed = docs.select(F.struct(*[docs[c] for c in carry or docs.columns]).alias("row"),
                        (T.byte_count(docs["text"]) + ROW_BYTES).alias("size"),
                        _sort_key(docs["doc_id"], docs["text"]).alias("key"))
    sized = keyed.select("key", "size").checkpoint()
    total = sized.agg(F.sum("size")).first()[0] or 0
    cuts = F.array(*[F.lit(cut).cast("long") for cut in boundaries(sized, total, n_shards)])
    parts = MIN_PARTS + total // (n_shards * PART_BYTES)

    def placed(df: DataFrame) -> DataFrame:
        return df.select("*", F.size(F.filter(cuts, lambda cut: cut <= F.col("key"))).alias("shard"),
                         F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"))

    before = Window.partitionBy("shard").orderBy("part")
    starts = (placed(sized).groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", (F.sum("n").over(before) - F.col("n")).alias("start")))
    starts = T.broadcast_if_small(starts, n_shards * parts, MAX_BROADCAST_PARTS)
    inside = Window.partitionBy("shard", "part").orderBy("key", "size")
    return (placed(keyed).withColumn("within", F.row_number().over(inside) - 1)
            .join(starts, ["shard", "part"])
            .select("row", "size", "shard", (F.col("start") + F.col("within")).alias("slot")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, with a checksum of its text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    checked = docs.select("doc_id", "text",
                          F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_documents(checked, carry=["doc_id", "text_crc32"]).select(
        "row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
