"""How two tokenizers cut the same texts, and which of their tokens go together.

Tokens of both sides that share bytes are linked. A block of documents keeps, for each pair
of token ids, compressed bitmaps of the documents that link it: one plane for each binary
digit of the number of links. The planes give a pair's document and link counts, which are
added up over all blocks. The same bitmaps then carry the scores back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import text as T
from transitlake.llm.tokens import _byte_characters
from transitlake.plans.workspace import fresh_root

BLOCK_BYTES = 8 << 20

#: How the byte-level vocabulary cuts a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SEPARATORS = (",", "|", ";", "")

_DOC = pa.struct([("at", pa.int32()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                  ("n_links", pa.int64()), ("groups_sha256", pa.string())])
_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64()), ("links", pa.int64()),
                   ("planes", pa.binary())])
_BLOCKS = ("block long, ids array<{id}>, "
           "docs array<struct<at:int,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>, "
           "pairs array<struct<a:int,b:int,docs:long,links:long,planes:binary>>")

#: A piece of a bitmap: the plane, the place of eight documents, and their bits.
_PIECE = np.dtype([("plane", "u1"), ("eight", "<u4"), ("bits", "u1")])


class Tokens:
    """One side's tokens of several texts, end to end."""

    def __init__(self, ids: list, entries: pa.Array) -> None:
        self.counts = np.array([len(i) for i in ids], np.int64)
        self.ids = np.concatenate([np.zeros(0, np.int64), *(np.asarray(i, np.int64) for i in ids)])
        self.bytes, offsets = T.byte_view(entries.take(pa.array(self.ids)))
        self.ends = offsets[1:]
        self.text_ends = offsets[np.cumsum(self.counts)]


class Tokenizers:
    """A byte-level vocabulary (A, a JSON file) and a piece model (B), with the bytes of their entries."""

    def __init__(self, a_path: str, b_path: str) -> None:
        with open(a_path, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of = {c: b for b, c in enumerate(_byte_characters())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items()
                 if t not in special}
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        entries = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            entries[i] = entry
        self.a_entries = pa.array(entries, pa.large_binary())
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.b_entries = pa.array([self._piece(i) for i in range(self.b.get_piece_size())], pa.large_binary())
        most = max(len(self.a_entries), len(self.b_entries))
        self.decimals = pa.array([f"{i}{s}" for i in range(most) for s in _SEPARATORS], pa.large_string())

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, Tokens, Tokens]:
        """Which texts both sides spell out in full, and the tokens of these."""
        spaced = [f" {t}" for t in texts]
        a = Tokens([self.a.encode_ordinary(t) if len(t) > 1 else [] for t in spaced], self.a_entries)
        b = Tokens([i if t else [] for i, t in zip(self.b.encode(texts, num_threads=1), texts, strict=True)],
                   self.b_entries)
        exact = np.array([bool(t) for t in texts], bool)
        for side in (a, b):
            start = 0
            for i, end in enumerate(side.text_ends.tolist()):
                exact[i] &= side.bytes[start:end].tobytes() == spaced[i].encode()
                start = end
        return exact, _only(a, exact, self.a_entries), _only(b, exact, self.b_entries)


def _only(tokens: Tokens, chosen: np.ndarray, entries: pa.Array) -> Tokens:
    if chosen.all():
        return tokens
    parts = np.split(tokens.ids, np.cumsum(tokens.counts)[:-1])
    return Tokens([p for p, c in zip(parts, chosen.tolist(), strict=True) if c], entries)


@lru_cache(maxsize=1)
def _tokenizers(a_path: str, b_path: str) -> Tokenizers:
    """One pair of tokenizers per Python worker."""
    return Tokenizers(a_path, b_path)


def _group_digests(a: Tokens, b: Tokens, common: np.ndarray, decimals: pa.Array) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    codes = np.zeros(len(a.ids) + len(b.ids), np.int64)
    # A group's A tokens stand after all tokens of earlier groups, its B tokens after them.
    for own, other, earlier, last in ((a, b, True, 1), (b, a, False, 2)):
        group = np.searchsorted(common, own.ends)
        before = np.concatenate([[0], np.searchsorted(other.ends, common, side="right")])
        place = np.arange(len(own.ids)) + before[group + (not earlier)]
        separator = np.where(common[group] == own.ends, last, 0)
        if own is b:
            separator[np.cumsum(b.counts) - 1] = 3
        codes[place] = own.ids * len(_SEPARATORS) + separator
    data, offsets = T.byte_view(decimals.take(pa.array(codes)))
    ends = offsets[np.cumsum(a.counts + b.counts)].tolist()
    return [hashlib.sha256(data[i:j]).hexdigest() for i, j in zip([0, *ends], ends, strict=False)]


def _planes(pair: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct pairs, and for each its documents, links and bitmaps.

    ``pair`` and ``doc`` name one link each.
    """
    width = int(doc.max(initial=0)) + 1
    linked, times = np.unique(pair * width + doc, return_counts=True)
    pair, doc = linked // width, linked % width
    pairs, first = np.unique(pair, return_index=True)
    docs, links = np.diff(first, append=len(pair)), np.add.reduceat(times, first) if len(first) else first
    pieces, owners = [], []
    for plane in range(int(times.max(initial=0)).bit_length()):
        here = (times >> plane & 1).astype(bool)
        own, eight, bit = np.searchsorted(pairs, pair[here]), doc[here] >> 3, 1 << (doc[here] & 7)
        starts = np.flatnonzero((np.diff(own, prepend=-1) != 0) | (np.diff(eight, prepend=-1) != 0))
        piece = np.zeros(len(starts), _PIECE)
        piece["plane"], piece["eight"] = plane, eight[starts]
        piece["bits"] = np.bitwise_or.reduceat(bit, starts)
        pieces.append(piece)
        owners.append(own[starts])
    owner = np.concatenate([np.zeros(0, np.int64), *owners])
    piece = np.concatenate([np.zeros(0, _PIECE), *pieces])[np.argsort(owner, kind="stable")]
    ends = np.cumsum(np.bincount(owner, minlength=len(pairs))) * _PIECE.itemsize
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    planes = pa.Array.from_buffers(pa.binary(), len(pairs),
                                   [None, pa.py_buffer(offsets), pa.py_buffer(piece.tobytes())])
    return pairs, [docs, links, planes]


def _aligned_block(texts: pa.Array, tools: Tokenizers) -> tuple[pa.Array, pa.Array]:
    """Figures of each text, and the bitmaps of all pairs linked in them."""
    exact, a, b = tools.encode(texts.to_pylist())
    where = np.flatnonzero(exact)
    cuts = np.union1d(a.ends, b.ends)
    common = np.intersect1d(a.ends, b.ends, assume_unique=True)
    # Bytes between two neighbouring cuts belong to one token of each side: that's a link.
    pair = a.ids[np.searchsorted(a.ends, cuts)] * len(tools.b_entries) + b.ids[np.searchsorted(b.ends, cuts)]
    doc = np.searchsorted(a.text_ends, cuts)
    groups = np.bincount(np.searchsorted(a.text_ends, common), minlength=len(where))
    figures = [np.zeros(len(texts), np.int64) for _ in range(4)]
    for figure, value in zip(figures, (a.counts, b.counts, groups, a.counts + b.counts - groups), strict=True):
        figure[where] = value
    digests = np.full(len(texts), "", object)
    digests[where] = _group_digests(a, b, common, tools.decimals) if len(where) else []
    at = pa.array(np.arange(len(texts), dtype=np.int32))
    docs = pa.StructArray.from_arrays([at, *map(pa.array, figures), pa.array(digests, pa.string())],
                                      fields=list(_DOC))
    pairs, (n_docs, links, planes) = _planes(pair, where[doc])
    sides = [pa.array((pairs // len(tools.b_entries)).astype(np.int32)),
             pa.array((pairs % len(tools.b_entries)).astype(np.int32))]
    return docs, pa.StructArray.from_arrays(
        [*sides, pa.array(n_docs, pa.int64()), pa.array(links, pa.int64()), planes], fields=list(_PAIR))


def _blocks(a_path: str, b_path: str, block_bytes: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in T.slices(T.texts_of(batch["text"]), block_bytes):
                docs, pairs = _aligned_block(texts, _tokenizers(a_path, b_path))
                whole = [pa.array([block], pa.int64())]
                whole += [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part)
                          for part in (batch["doc_id"].slice(at, len(texts)), docs, pairs)]
                yield pa.RecordBatch.from_arrays(whole, ["block", "ids", "docs", "pairs"])
                at += len(texts)
                block += 1

    return of


def _scores_per_document(table: pa.Table) -> pa.Table:
    """Scores of one block's documents: each pair's score for every link that its bitmaps hold."""
    planes = table["planes"].combine_chunks()
    lengths = np.diff(np.frombuffer(planes.buffers()[1], np.int32)[planes.offset:planes.offset + len(planes) + 1])
    piece = np.frombuffer(b"".join(planes.to_pylist()), _PIECE)
    own = np.repeat(np.arange(len(planes)), lengths // _PIECE.itemsize)
    width = 8 * (int(piece["eight"].max(initial=0)) + 1)
    sums = np.zeros((2, width), np.int64)
    values = [table[c].to_numpy().astype(np.int64)[own] << piece["plane"] for c in ("best", "links")]
    for bit in range(8):
        has = (piece["bits"] >> bit & 1).astype(bool)
        doc = piece["eight"][has].astype(np.int64) * 8 + bit
        for total, value in zip(sums, values, strict=True):
            np.add.at(total, doc, value[has])
    at = np.flatnonzero(sums[1])
    return pa.table({"block": pa.array(np.full(len(at), table["block"][0].as_py()), pa.int64()),
                     "at": pa.array(at, pa.int32()), "n_best": sums[0][at], "count_sum": sums[1][at]})


def alignment_blocks(docs: DataFrame, a_path: str, b_path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of documents with their figures and their pairs' bitmaps, stored in the shared folder."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    path = f"{fresh_root(docs.sparkSession, 'alignment')}/blocks"
    (docs.select("doc_id", "text").mapInArrow(_blocks(a_path, b_path, block_bytes), _BLOCKS.format(id=kind))
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``a, b, docs, links, best``: how often each pair is linked, and if no A token has more with ``b``."""
    counts = (blocks.select(F.inline("pairs")).groupBy("a", "b")
              .agg(F.sum("docs").alias("docs"), F.sum("links").alias("links")))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("a", "b", "docs", "links", (F.col("links") == F.col("most")).alias("best"))


def aligned(blocks: DataFrame) -> DataFrame:
    """One row per document: tokens of both sides, groups, links and how common the links are.

    Null and empty texts, and texts that either side does not spell out byte by byte, have no
    tokens. Repeated rows count as documents of their own; no documents give no rows.
    """
    asked = blocks.select("block", F.inline("pairs")).select("block", "a", "b", "planes")
    scores = (asked.join(pair_counts(blocks).select("a", "b", "links", "best"), ["a", "b"])
              .select("block", "planes", "links", "best").groupBy("block")
              .applyInArrow(_scores_per_document, "block long, at int, n_best long, count_sum long"))
    docs = blocks.select("block", F.inline(F.arrays_zip(F.col("ids").alias("doc_id"), F.col("docs").alias("own"))))
    return (docs.select("block", "doc_id", "own.*").join(scores, ["block", "at"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")],
                    "groups_sha256"))


def document_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how usual its links are."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return aligned(alignment_blocks(docs, os.path.join(folder, "byte_bpe_50k.json"),
                                    os.path.join(folder, "piece_bpe_32k.model")))
