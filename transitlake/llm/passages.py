"""Removal of long passages that occur more than once in a corpus, byte by byte exact.

Every window of ``LENGTH`` bytes has an anchor: the piece of half that length in it whose
hash is lowest. Equal windows have equal anchors at equal places, so a window can only
repeat where its anchor does. Anchors are few and are counted first. Neighbouring windows
with one anchor form a run; where all runs at an anchor are equal, their windows are
settled at once, and only the windows of the other runs are counted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from transitlake.llm import keycounts as K
from transitlake.llm import text as T
from transitlake.plans.workspace import shared_dir

LENGTH = 400
BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15

#: Compression of the texts, which travel twice.
_ZSTD_LEVEL = 6

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", _SPANS),
                     ("kept_sha256", pa.string())])
#: A row holds a block's texts, or keys that it asks for, or results that are final.
_ROW = pa.schema([("block", pa.int64()), ("texts", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                  ("sizes", pa.list_(pa.int64())), ("settled", pa.binary()), ("asked", pa.binary()),
                  ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
                  ("done", pa.list_(pa.struct(list(_RESULT))))])


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return K.mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for factor in (_BASE, inverse):
        powers = np.full(n, factor, np.uint64)
        powers[:1] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


class _Hashes:
    """Hashes of any pieces of the data, from sums over its start."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(21, (len(data) + 1).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return K.mix((self.sums[start + length] - self.sums[start]) * self.inverse[start])


def _keys(hashes: np.ndarray, kind: int = 0) -> np.ndarray:
    return (hashes >> np.uint64(65 - K.KEY_BITS)).astype(np.int64) * 2 + kind


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest value of each ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class _Runs:
    """Runs of windows that share an anchor, in texts that lie end to end."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray, length: int) -> None:
        self.hashes, self.length = _Hashes(data), length
        none = np.zeros(0, np.int64)
        self.start = self.end = self.anchor = self.whole = none
        if len(data) < length:
            return
        piece = length // 2
        at = np.arange(len(data) - piece + 1)
        pieces = self.hashes.of(at, piece)
        low = np.uint64(0xFFFFFFFF)
        where = (_lowest(pieces & ~low | at.astype(np.uint64), length - piece + 1) & low).astype(np.int64)
        text = np.repeat(np.arange(len(sizes)), sizes)
        inside = text[:len(where)] == text[length - 1:]
        begins = np.ones(len(where), bool)
        begins[1:] = (where[1:] != where[:-1]) | ~inside[:-1]
        self.start = np.flatnonzero(begins & inside)
        # A run ends where the next one begins, or where windows would leave the text.
        stops = np.flatnonzero(np.append(begins[1:] | ~inside[1:], True) & inside) + 1
        self.end = stops
        found = where[self.start]
        self.anchor = _keys(pieces[found])
        union = self.hashes.of(self.start, self.end - self.start + length - 1)
        shape = (found - self.start) * (length + 1) + self.end - self.start
        self.whole = _keys(K.mix(union + shape.astype(np.uint64)), 1)

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys, the place of each run's keys among them, and their counts."""
        keys, where = np.unique(np.concatenate([self.anchor, self.whole]), return_inverse=True)
        return keys, where, np.bincount(where, minlength=len(keys))

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of all windows of the chosen runs."""
        lengths = (self.end - self.start)[chosen]
        first = np.repeat(self.start[chosen] - np.cumsum(lengths) + lengths, lengths)
        return first + np.arange(lengths.sum())


def _results(ids: list, data: np.ndarray, sizes: np.ndarray, repeated: np.ndarray,
             length: int) -> list[dict]:
    """What is left of each text when the windows at ``repeated`` are taken out."""
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, repeated, 1)
    np.add.at(edge, repeated + length, -1)
    gone = np.cumsum(edge[:-1]) > 0
    rows, at = [], 0
    for doc_id, size in zip(ids, sizes.tolist(), strict=True):
        own, text = gone[at:at + size], data[at:at + size]
        change = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
        spans = [{"start": a, "end": b} for a, b in zip(change[::2], change[1::2], strict=True)]
        rows.append({"doc_id": doc_id, "n_bytes": size, "spans": spans,
                     "kept_sha256": hashlib.sha256(text[~own] if spans else text).hexdigest()})
        at += size
    return rows


def _block_row(block: int, data: np.ndarray, ids: list, sizes: np.ndarray, **more: object) -> dict:
    texts = zstandard.compress(np.ascontiguousarray(data), _ZSTD_LEVEL)
    return {"block": block, "texts": texts, "doc_ids": ids, "sizes": sizes.tolist()} | more


def _asked(block: int, keys: np.ndarray, counts: np.ndarray, parts: K.Parts) -> list[dict]:
    return [{"block": block, "part": part, "keys": some, "counts": n}
            for part, some, n in K.ask(keys, counts, parts)]


def _data(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(zstandard.decompress(row["texts"]), np.uint8), np.array(row["sizes"], np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in blocks, end to end."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        at = 0
        for texts in T.slices(T.texts_of(batch["text"]), BLOCK_BYTES):
            data, offsets = T.byte_view(texts)
            ids = batch["doc_id"].slice(at, len(texts)).to_pylist()
            yield pa.RecordBatch.from_pylist([_block_row(block, data, ids, np.diff(offsets))], _ROW)
            at += len(texts)
            block += 1


def _ask_anchors(parts: K.Parts, length: int):
    """The keys of each block's anchors and runs."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                keys, _, counts = _Runs(*_data(row), length).keys()
                yield pa.RecordBatch.from_pylist(_asked(row["block"], keys, counts, parts), _ROW)

    return of


def _split(table: pa.Table) -> tuple[dict, np.ndarray]:
    """A block's own row, and the totals for its keys."""
    own = table.filter(pc.is_valid(table["texts"])).to_pylist()[0]
    return own, K.answer(table.filter(pc.is_valid(table["totals"])))


def _settle(parts: K.Parts, length: int):
    """Settle the runs that are equal at their anchor, and ask for the other windows.

    Texts without other windows are done; only the rest go on.
    """
    def of(table: pa.Table) -> pa.Table:
        row, total = _split(table)
        data, sizes = _data(row)
        runs = _Runs(data, sizes, length)
        keys, where, _ = runs.keys()
        if len(total) != len(keys):
            raise ValueError("a block's counts don't fit its keys")
        anchor, whole = total[where[:len(runs.start)]], total[where[len(runs.start):]]
        settled = runs.windows((anchor > 1) & (anchor == whole))
        asked = runs.windows(anchor != whole)
        keys, counts = np.unique(_keys(runs.hashes.of(asked, length)), return_counts=True)
        rows = _asked(row["block"], keys, counts, parts)

        text = np.repeat(np.arange(len(sizes)), sizes)
        goes_on = np.bincount(text[asked], minlength=len(sizes)) > 0
        ids = np.array([*row["doc_ids"], None], object)[:-1]
        for stays in (True, False):
            chosen = goes_on != stays
            kept = np.repeat(chosen, sizes)
            moved = np.cumsum(kept) - 1
            repeated = moved[settled[kept[settled]]]
            part = data[kept], ids[chosen].tolist(), sizes[chosen]
            if stays:
                rows.append({"done": _results(part[1], part[0], part[2], repeated, length)})
            elif len(asked):
                rows.append(_block_row(row["block"], *part, settled=K.pack_keys(repeated),
                                       asked=K.pack_keys(moved[asked])))
        return pa.Table.from_pylist(rows, _ROW)

    return of


def _remove(length: int):
    def of(table: pa.Table) -> pa.Table:
        row, total = _split(table)
        data, sizes = _data(row)
        settled, asked = K.unpack_keys(row["settled"]), K.unpack_keys(row["asked"])
        keys, where = np.unique(_keys(_Hashes(data).of(asked, length)), return_inverse=True)
        if len(total) != len(keys):
            raise ValueError("a block's counts don't fit its keys")
        repeated = np.concatenate([settled, asked[total[where] > 1]])
        return pa.Table.from_pylist(_results(row["doc_ids"], data, sizes, repeated, length), _RESULT)

    return of


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, spans, kept_sha256`` for every row of ``docs``.

    ``spans`` are the byte ranges of ``text`` (UTF-8) that some string of ``length`` bytes
    covers which also starts elsewhere in the corpus, in the same text included. All
    copies go, the first one too; ``kept_sha256`` is the digest of what remains. A null text
    is empty, and texts shorter than ``length`` stay whole.
    """
    shared_dir(docs.sparkSession)
    size = docs.agg(F.sum(T.byte_count(docs["text"]))).first()[0] or 0
    parts = K.parts_for(size)
    row, result = from_arrow_schema(_ROW), from_arrow_schema(_RESULT)

    def with_totals(blocks: DataFrame, asked: DataFrame) -> DataFrame:
        totals = K.totals(asked, parts).where("block IS NOT NULL")
        return blocks.unionByName(totals, allowMissingColumns=True).groupBy("block")

    blocks = docs.select("doc_id", "text").mapInArrow(_blocks, row).checkpoint()
    anchors = blocks.mapInArrow(_ask_anchors(parts, length), row)
    settled = with_totals(blocks.select("block", "texts", "doc_ids", "sizes"), anchors).applyInArrow(
        _settle(parts, length), row).checkpoint()
    going = settled.where("texts IS NOT NULL").select(
        "block", "texts", "doc_ids", "sizes", "settled", "asked")
    rest = with_totals(going, settled.where("part IS NOT NULL")).applyInArrow(_remove(length), result)
    return settled.where("done IS NOT NULL").select(F.inline("done")).unionByName(rest)


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is left without passages that occur elsewhere."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeated_passages(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
