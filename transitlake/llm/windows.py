"""Removal of word sequences that occur more than once in a corpus, counted exactly.

Each window of ``length`` words has a minimiser: the piece of a few words in it whose hash is
lowest. Neighbouring windows with one minimiser travel as one string to the bucket that the
minimiser names, and equal windows always meet there. The bucket sorts them by their words.
A minimiser that very many places share would fill its bucket, so its windows are dealt out
one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import packing as P
from transitlake.llm import text as T
from transitlake.plans.workspace import fresh_root

LENGTH = 35
PIECE = 5

#: Windows that travel in one string at most.
MOST_WINDOWS = 256
#: Text that a bucket holds, copied words included.
BUCKET_BYTES = 8 << 20
#: Places that share a minimiser before its windows are dealt out one by one: as many fill a
#: bucket, at some 50 words each.
CROWD = 20_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(0xFFFFFFFF)
_RUN = "minimiser long, again boolean, text_id binary, first long, words "


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest value of each ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _word_hashes(words: pa.Array) -> np.ndarray:
    coded = words.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    return hashes[coded.indices.to_numpy()]


def _runs(length: int, finish: Callable[[pa.Array], pa.Array] | None = None):
    """Runs of windows with one minimiser: the text, its first word in it, and the words.

    ``finish`` puts the words in the form in which they travel. Without it only the
    minimisers come out.
    """
    def of(texts: pa.Array, ids: pa.Array) -> pa.RecordBatch:
        words = T.split_words(texts)
        n = len(words.doc) - length + 1
        low, where = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if n > 0:
            hashes = _word_hashes(words.word)
            pieces = hashes[:len(hashes) - PIECE + 1]
            for i in range(1, PIECE):
                pieces = pieces * _FACTOR + hashes[i:len(hashes) - PIECE + 1 + i]
            pieces = (pieces ^ pieces >> np.uint64(32)) * _FACTOR
            # Of the pieces whose first half is lowest, the leftmost counts.
            placed = pieces & ~_PLACE | np.arange(len(pieces), dtype=np.uint64)
            where = (_lowest(placed, length - PIECE + 1) & _PLACE).astype(np.int64)
            low = pieces[where]
        inside = words.doc[:len(low)] == words.doc[len(words.doc) - len(low):]
        change = np.ones(len(low), bool)
        change[1:] = (low[1:] != low[:-1]) | (inside[1:] != inside[:-1]) | (
            words.doc[1:len(low)] != words.doc[:len(low) - 1])
        start = np.flatnonzero(change)
        since = np.arange(len(low)) - np.repeat(start, np.diff(start, append=len(low)))
        start = np.flatnonzero((since % MOST_WINDOWS == 0) & inside)
        ends = np.flatnonzero(np.append((since[1:] % MOST_WINDOWS == 0), True)[:len(low)] & inside) + 1
        minimiser = pa.array(low[start].view(np.int64), pa.int64())
        if finish is None:
            return pa.RecordBatch.from_arrays([minimiser], ["minimiser"])
        sizes = ends - start + length - 1
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], sizes)
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                         words.word.cast(pa.string()).take(pa.array(at)))
        own = words.doc[start]
        first = start - np.searchsorted(words.doc, own)
        return pa.RecordBatch.from_arrays(
            [minimiser, pa.array(where[start] != where[ends - 1]), ids.take(pa.array(own)),
             pa.array(first, pa.int64()), finish(pc.binary_join(lists, " "))],
            ["minimiser", "again", "text_id", "first", "words"])

    def per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in T.slices(T.texts_of(batch["text"])):
                yield of(texts, batch["text_id"].slice(at, len(texts)))
                at += len(texts)

    return per_slice


def _sorted_ranks(codes: np.ndarray, length: int) -> np.ndarray:
    """One number per window, equal for equal windows: sorted by ever longer beginnings."""
    rank, reach = codes, 1
    while reach < length:
        step = min(reach, length - reach)
        pairs = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
        rank = np.unique(pairs, return_inverse=True)[1]
        reach += step
    return rank


def _count_bucket(length: int, learnt: bytes):
    """Spans of the windows that a bucket holds more than once."""
    def of(table: pa.Table) -> pa.Table:
        minimiser = table["minimiser"].to_numpy()
        _, where, times = np.unique(minimiser, return_inverse=True, return_counts=True)
        # Equal windows have their minimiser in two places, of one run or of two.
        table = table.filter(pa.array((times[where] > 1) | table["again"].to_numpy()))
        if not len(table):
            return _spans(table["text_id"], *[np.zeros(0, np.int64)] * 3)
        words = T.split_words(P.unpack(table["words"], learnt))
        rank = _sorted_ranks(words.word.dictionary_encode().indices.to_numpy().astype(np.int64), length)
        window = np.flatnonzero(words.doc[:len(rank)] == words.doc[length - 1:])
        rank = rank[window]
        window = window[np.bincount(rank)[rank] > 1]
        own = words.doc[window]
        begins = (np.diff(window, prepend=-2) != 1) | (np.diff(own, prepend=-1) != 0)
        last = np.append(begins[1:], True)[:len(window)]
        shift = table["first"].to_numpy()[own] - np.searchsorted(words.doc, own)
        return _spans(table["text_id"], own[begins], (window + shift)[begins], (window + shift)[last] + length)

    return of


def _spans(ids: pa.ChunkedArray, own: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.Table:
    return pa.table({"text_id": ids.take(pa.array(own)), "first": pa.array(first, pa.int64()),
                     "end": pa.array(end, pa.int64())})


def _dealt_out(runs: DataFrame, length: int, folder: str) -> DataFrame:
    """Spans of repeated windows, each counted under its own digest."""
    words = F.split("words", " ")
    each = F.transform(F.sequence(F.lit(1), F.size("all") - length + 1),
                       lambda i: F.unhex(F.md5(F.array_join(F.slice("all", i, length), " "))))
    (runs.select("text_id", "first", words.alias("all"))
     .select("text_id", "first", F.posexplode(each).alias("at", "window"))
     .groupBy("text_id", (F.col("first") + F.col("at")).alias("first"), "window")
     .agg(F.count(F.lit(1)).alias("times")).write.parquet(f"{folder}/windows"))
    windows = runs.sparkSession.read.parquet(f"{folder}/windows")
    repeated = windows.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1").select("window")
    return windows.join(repeated, "window", "left_semi").select(
        "text_id", "first", (F.col("first") + length).alias("end"))


def repeated_spans(docs: DataFrame, learnt: bytes, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``text_id, spans``: the words of each text that a repeated window covers.

    ``docs`` has columns ``text_id`` and ``text``; equal texts share an id, and each row counts as
    a place of its own. ``learnt`` is a packing dictionary. Spans may overlap. Texts without repeated windows have no row.
    """
    spark = docs.sparkSession
    folder = fresh_root(spark, "windows")
    size = docs.agg(F.sum(T.byte_count(docs["text"]))).first()[0] or 0
    buckets = 1 + 3 * size // BUCKET_BYTES
    docs = docs.select("text_id", "text")
    (docs.mapInArrow(_runs(length), "minimiser long").groupBy("minimiser").count()
     .where(F.col("count") > crowd).select("minimiser").write.parquet(f"{folder}/crowded"))
    crowded = spark.read.parquet(f"{folder}/crowded")
    packed = docs.mapInArrow(_runs(length, lambda words: P.pack(words, learnt)), _RUN + "binary")
    plain = docs.mapInArrow(_runs(length, lambda words: words), _RUN + "string")
    quiet = (packed.join(crowded, "minimiser", "left_anti")
             .groupBy(F.pmod("minimiser", F.lit(buckets)).alias("bucket"))
             .applyInArrow(_count_bucket(length, learnt), "text_id binary, first long, end long"))
    busy = _dealt_out(plain.join(crowded, "minimiser", "left_semi"), length, folder)
    return quiet.union(busy).groupBy("text_id").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def _left_over(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        words = text.encode().split()
        edge = np.zeros(len(words) + 1, np.int64)
        for span in own or ():
            edge[span["first"]] += 1
            edge[span["end"]] -= 1
        stays = (np.cumsum(edge[:-1]) == 0).tolist()
        kept = [w for w, s in zip(words, stays, strict=True) if s]
        rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def without_repeated_windows(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    Every copy of a repeated window goes, the first one too, also within one text. Repeated
    rows are copies of each other. A null text has no words, a text shorter than a window stays
    whole, and no documents give no rows.
    """
    learnt = P.dictionary(docs)
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("text_id"))
    packed = F.arrow_udf(lambda texts: P.pack(texts, learnt), "binary")("text")
    rest = F.arrow_udf(lambda texts, spans: _left_over(P.unpack(texts, learnt), spans),
                       "n_words long, n_removed long, kept string")("packed", "spans")
    return (rows.select("doc_id", "text_id", packed.alias("packed"))
            .join(repeated_spans(rows, learnt, length, crowd), "text_id", "left")
            .select("doc_id", rest.alias("rest")).select("doc_id", "rest.*"))


def document_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document are left without sequences that occur elsewhere."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_repeated_windows(docs).select("doc_id", "n_words", "n_removed",
                                                 F.sha2("kept", 256).alias("kept_sha256"))
