"""Counts of very many keys over a corpus, looked up by the blocks that ask for them.

A block of documents names each of its keys once, with its own count. The keys travel
sorted and packed, cut by key range into parts. A part adds up its keys over all blocks
and sends every block the totals in the order in which it asked. A key thus reaches a
part at most once a block, however often it occurs.

Blocks times parts would grow with the square of the corpus. Beyond ``MAX_PARTS`` parts, blocks
therefore ask in teams: a team merges its blocks' keys of one wide part, asks the finer parts
within it, and hands the totals on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys are below 2 ** KEY_BITS.
KEY_BITS = 57
PART_TEXT_BYTES = 12 << 20
MAX_PARTS = 2048
_ASKED = "block long, part int, keys binary, counts binary"
_ANSWER = "block long, part int, totals binary"


def pack(values: np.ndarray) -> bytes:
    """Non-negative whole numbers as compressed bytes, equal places side by side."""
    top = int(values.max(initial=0))
    kind = next(np.dtype(k) for k in ("u1", "<u2", "<u4", "<u8") if top <= np.iinfo(k).max)
    planes = np.ascontiguousarray(values.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T)
    return bytes([kind.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    size = data[0]
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{size}").ravel().astype(np.int64)


def pack_keys(keys: np.ndarray) -> bytes:
    """Keys by their differences, which are small where the keys ascend."""
    return pack(np.diff(keys, prepend=0) & (1 << KEY_BITS) - 1)


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data)) & (1 << KEY_BITS) - 1


def mix(keys: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly over all 64 bits; distinct values stay distinct."""
    keys = keys.astype(np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        keys = (keys ^ keys >> np.uint64(30)) * np.uint64(factor)
    return keys ^ keys >> np.uint64(31)


@dataclass(frozen=True)
class Parts:
    """Equal key ranges that blocks ask, each cut into ``deep`` finer ones that do the counting."""

    wide: int
    deep: int = 1


def parts_for(text_bytes: int) -> Parts:
    """Parts that hold about as many keys each, whatever the corpus."""
    wanted = 8 + text_bytes // PART_TEXT_BYTES
    deep = -(-wanted // MAX_PARTS)
    return Parts(-(-wanted // deep), deep)


def _cut(keys: np.ndarray, counts: np.ndarray, first: int, last: int,
         parts: int) -> Iterator[tuple[int, bytes, bytes]]:
    """``part, keys, counts`` of sorted distinct keys that lie in parts ``first`` to ``last - 1``."""
    at = np.searchsorted(keys, np.array([(i << KEY_BITS) // parts for i in range(first, last + 1)], np.int64))
    for i in np.flatnonzero(np.diff(at)):
        some = slice(at[i], at[i + 1])
        yield first + int(i), pack_keys(keys[some]), pack(counts[some])


def ask(keys: np.ndarray, counts: np.ndarray, parts: Parts) -> Iterator[tuple[int, bytes, bytes]]:
    """``part, keys, counts`` of a block's sorted distinct keys."""
    return _cut(keys, counts, 0, parts.wide, parts.wide)


def _add_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys of all rows, their counts, and each row's places among them."""
    keys = [unpack_keys(k) for k in table["keys"].to_pylist()]
    whole, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpack(c) for c in table["counts"].to_pylist()])
    total = np.bincount(at, counts, minlength=len(whole)).astype(np.int64)
    return whole, total, np.split(at, np.cumsum([len(k) for k in keys])[:-1])


def _totals(asked: DataFrame) -> DataFrame:
    def count(table: pa.Table) -> pa.Table:
        whole, total, places = _add_up(table)
        answers = [pack(total[at]) for at in places]
        even = int(((whole % 2 == 0) & (total > 0)).sum())
        part = table["part"][0].as_py()
        return pa.table({"block": pa.array([*table["block"].to_pylist(), None], pa.int64()),
                         "part": pa.array([part] * (len(places) + 1), pa.int32()),
                         "totals": pa.array([*answers, pack(np.array([even]))], pa.binary())})

    return asked.groupBy("part").applyInArrow(count, _ANSWER)


def totals(asked: DataFrame, parts: Parts) -> DataFrame:
    """``block, part, totals`` for rows of ``block, part, keys, counts``.

    A row with a null block tells, for each part, how many of its even keys have a total.
    """
    asked = asked.select("block", F.col("part").cast("int").alias("part"), "keys", "counts")
    if parts.deep == 1:
        return _totals(asked)
    team = F.col("part").cast("long") * parts.deep + F.pmod(F.xxhash64("block"), F.lit(parts.deep))
    asked = asked.withColumn("team", team).checkpoint()

    def merge(table: pa.Table) -> pa.Table:
        whole, total, _ = _add_up(table)
        first = table["part"][0].as_py() * parts.deep
        cut = list(_cut(whole, total, first, first + parts.deep, parts.wide * parts.deep))
        return pa.table({"block": pa.array([table["team"][0].as_py()] * len(cut), pa.int64()),
                         "part": pa.array([c[0] for c in cut], pa.int32()),
                         "keys": pa.array([c[1] for c in cut], pa.binary()),
                         "counts": pa.array([c[2] for c in cut], pa.binary())})

    def hand_on(table: pa.Table) -> pa.Table:
        own = table.filter(pc.is_valid(table["keys"]))
        whole, _, places = _add_up(own)
        total = answer(table.filter(pc.is_valid(table["totals"])))
        if len(total) != len(whole):
            raise ValueError("a team's counts don't fit its keys")
        return pa.table({"block": own["block"], "part": own["part"],
                         "totals": pa.array([pack(total[at]) for at in places], pa.binary())})

    found = _totals(asked.groupBy("team").applyInArrow(merge, _ASKED)).checkpoint()
    of_teams = found.where("block IS NOT NULL").withColumnRenamed("block", "team")
    return (asked.unionByName(of_teams, allowMissingColumns=True).groupBy("team").applyInArrow(hand_on, _ANSWER)
            .unionByName(found.where("block IS NULL")))


def answer(table: pa.Table) -> np.ndarray:
    """All totals of one block, in the order of its keys."""
    rows = sorted(zip(table["part"].to_pylist(), table["totals"].to_pylist(), strict=True))
    return np.concatenate([np.zeros(0, np.int64), *(unpack(data) for _, data in rows)])
