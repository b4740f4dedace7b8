"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints meet at anchors: the words of a covering code over their lowest 46
bits, two blocks of the perfect 23-bit Golay code, in which every block lies within
three bits of exactly one code word. Two fingerprints that differ in ``t`` bits have
a midpoint within half of ``t`` of both, so both lie within the covering radius plus
half the threshold of the midpoint's anchor. Each is copied to all anchors that
near, and only fingerprints at one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import text as T
from transitlake.llm.graph import components
from transitlake.plans.workspace import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Most fingerprints of one anchor that are compared pairwise in one task.
CROWDED = 10_000

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code.
_GENERATOR, _BLOCK, _RADIUS = 0b101011100011, 23, 3


def _fingerprints(texts: pa.Array, size: int) -> pa.Array:
    words = T.split_words(pc.ascii_lower(texts))
    n = len(words.doc)
    result = np.zeros(len(texts), np.uint64)
    if n:
        joined = pc.binary_join(pa.ListArray.from_arrays([0, n], words.word.cast(pa.string())), " ")[0]
        joined = joined.as_buffer().to_pybytes()
        lengths = pc.binary_length(words.word).to_numpy()
        begin = np.cumsum(lengths) - lengths + np.arange(n)
        end = begin + lengths
        last = np.searchsorted(words.doc, words.doc, side="right") - 1
        first = np.searchsorted(words.doc, words.doc, side="left")
        starts = np.flatnonzero((np.arange(n) + size - 1 <= last) | (np.arange(n) == first))
        stops = end[np.minimum(starts + size - 1, last[starts])]
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(
            begin[starts].tolist(), stops.tolist(), strict=True)), np.uint64, len(starts))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own, at = np.unique(words.doc[starts], return_index=True)
        ones = np.add.reduceat(bits, at, axis=0, dtype=np.int64)
        majority = 2 * ones > np.diff(at, append=len(starts))[:, None]
        result[own] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()
    return pa.array(result.view(np.int64))


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text's word shingles, repeats included, as a signed long.

    A-Z count as a-z. A text of fewer words is one shingle; one without words, or a
    null, has fingerprint 0.
    """
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return T.in_slices(texts, lambda part: _fingerprints(part, size), pa.int64())

    return of(text)


def _syndrome(blocks: np.ndarray) -> np.ndarray:
    """Remainder of each block by the generator; code words leave 0."""
    rest = blocks.astype(np.int64)
    for bit in range(_BLOCK - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (_GENERATOR << (bit - 11)), rest)
    return rest


@lru_cache(maxsize=4)
def _ways_to_code(reach: int) -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the flips that lead to a code word, and the bits each takes
    beyond the covering radius. Unused places take more than any reach."""
    flips = np.array([sum(1 << i for i in chosen) for k in range(_RADIUS + reach + 1)
                      for chosen in combinations(range(_BLOCK), k)], np.int64)
    syndromes = _syndrome(flips)
    order = np.argsort(syndromes, kind="stable")
    flips, syndromes = flips[order], syndromes[order]
    place = np.arange(len(flips)) - np.searchsorted(syndromes, syndromes)
    table = np.zeros((1 << 11, place.max() + 1), np.int64)
    beyond = np.full(table.shape, reach + 1)
    table[syndromes, place] = flips
    beyond[syndromes, place] = np.maximum(np.bitwise_count(flips).astype(np.int64) - _RADIUS, 0)
    return table, beyond


def anchors_near(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the fingerprints, and the anchors that each is copied to."""
    reach = (max_bits + 1) // 2
    flips, beyond = _ways_to_code(reach)
    mask = (1 << _BLOCK) - 1
    low, high = prints.view(np.int64) & mask, prints.view(np.int64) >> _BLOCK & mask
    s_low, s_high = _syndrome(low), _syndrome(high)
    owners, anchors = [], []
    for i in range(flips.shape[1]):
        for j in range(flips.shape[1]):
            near = np.flatnonzero(beyond[s_low, i] + beyond[s_high, j] <= reach)
            owners.append(near)
            anchors.append((low[near] ^ flips[s_low[near], i])
                           | (high[near] ^ flips[s_high[near], j]) << _BLOCK)
    return np.concatenate(owners), np.concatenate(anchors)


class _Forest:
    """Groups of linked fingerprints within a batch, kept as one root for each."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            differ = x != y
            if not differ.any():
                return
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (jumped := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = jumped


def links_at_anchors(anchors: np.ndarray, prints: np.ndarray, max_bits: int
                     ) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of links between fingerprints at the same (sorted) anchor."""
    forest = _Forest(len(prints))
    begins = np.flatnonzero(np.diff(anchors, prepend=anchors[:1] - 1))
    sizes = np.diff(begins, append=len(anchors))
    end = np.repeat(begins + sizes, sizes)
    left = np.flatnonzero(np.repeat(sizes > 1, sizes))
    step = 1
    while len(left := left[left + step < end[left]]):
        close = np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits
        forest.link(left[close], left[close] + step)
        step += 1
    linked = np.flatnonzero(forest.root != np.arange(len(prints)))
    return prints[linked], prints[forest.root[linked]]


def _compare(max_bits: int, most: int | None):
    """Compare fingerprints anchor by anchor over batches sorted by anchor.

    Anchors with more than ``most`` fingerprints are passed on as they come, in ``crowded``.
    """
    def links(anchors: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = links_at_anchors(anchors, prints.view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                                           pa.nulls(len(a), pa.int64())], ["a", "b", "crowded"])

    def set_aside(anchors: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(prints), pa.nulls(len(prints), pa.int64()),
                                           pa.array(anchors)], ["a", "b", "crowded"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = prints = np.zeros(0, np.int64)
        full = None
        for batch in batches:
            new, of_new = batch["anchor"].to_numpy(), batch["print"].to_numpy()
            if full is not None:
                more = np.searchsorted(new, full, side="right")
                yield set_aside(new[:more], of_new[:more])
                new, of_new = new[more:], of_new[more:]
            if not len(new):
                continue
            full = None
            anchors, prints = np.concatenate([anchors, new]), np.concatenate([prints, of_new])
            # The last anchor may go on in the next batch.
            done = np.searchsorted(anchors, anchors[-1])
            if done:
                yield links(anchors[:done], prints[:done])
                anchors, prints = anchors[done:], prints[done:]
            if most is not None and len(anchors) > most:
                yield set_aside(anchors, prints)
                full = anchors[0]
                anchors = prints = np.zeros(0, np.int64)
        yield links(anchors, prints)

    return of


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits``.

    ``prints`` has a column ``print``. Links that follow from others at the same
    anchor are left out; every chain of near fingerprints stays connected. Fingerprints at
    an anchor with over ``CROWDED`` of them are spread over tasks by their equal pieces.
    """
    @F.arrow_udf("array<long>")
    def anchors(part: pa.Array) -> pa.Array:
        at, near = anchors_near(part.to_numpy(), max_bits)
        order = np.argsort(at, kind="stable")
        offsets = np.searchsorted(at[order], np.arange(len(part) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(near[order]))

    def compared(copies: DataFrame, most: int | None) -> DataFrame:
        return (copies.repartition("anchor").sortWithinPartitions("anchor", "print")
                .mapInArrow(_compare(max_bits, most), "a long, b long, crowded long"))

    found = compared(prints.select("print", F.explode(anchors("print")).alias("anchor")), CROWDED).checkpoint()
    # Of max_bits + 1 pieces of two near fingerprints, at least one is equal.
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    pieces = F.array(*[F.xxhash64("crowded", F.lit(a), F.shiftrightunsigned(F.shiftleft("a", 64 - b), 64 - b + a))
                       for a, b in pairwise(cuts)])
    crowded = found.where("crowded IS NOT NULL").select(F.col("a").alias("print"), F.explode(pieces).alias("anchor"))
    return (found.where("crowded IS NULL").unionByName(compared(crowded, None))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Each row's fingerprint and the smallest ``doc_id`` of its group.

    Returns ``doc_id, text_hash, print, group, component_id``, one row per input row;
    ``group`` tells groups apart even where ids repeat. Equal fingerprints form one group before any comparison, so copies cost nothing more.
    Null ids count only where a group has no other; then its ``component_id`` is null.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       fingerprint(docs["text"], size).alias("print")).checkpoint()
    first = rows.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    roots = components(near_links(rows.select("print").distinct(), max_bits))
    linked = first.join(roots, first["print"] == roots["node"]).select("print", "first", "root")
    lowest = linked.groupBy("root").agg(F.min("first").alias("lowest"))
    linked = linked.join(lowest, "root").select("print", "root", "lowest")
    group = (first.join(linked, "print", "left")
             .select("print", "copies", F.coalesce("root", "print").alias("group"),
                     F.when(F.col("root").isNull(), F.col("first")).otherwise(
                         F.col("lowest")).alias("component_id")).checkpoint())
    return T.look_up(rows, group, "print").select(
        "doc_id", "text_hash", "print", "group", "component_id")


def keep_one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest ``doc_id``.

    Ties between different texts go to the smaller text hash; of wholly repeated
    ids and texts one row stays. Rows keep all their columns.
    """
    groups = near_duplicates(docs, size, max_bits)
    chosen = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("group", "component_id")
              .agg(F.min("text_hash").alias("text_hash"))
              .select(F.col("component_id").alias("_id"), F.col("text_hash").alias("_hash")))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"),
                        docs["doc_id"].alias("_id"), F.xxhash64(docs["text"]).alias("_hash"))
    same = keyed["_id"].eqNullSafe(chosen["_id"]) & (keyed["_hash"] == chosen["_hash"])
    return (keyed.join(chosen, same, "left_semi").dropDuplicates(["_id", "_hash"])
            .select("_row.*"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
