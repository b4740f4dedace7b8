"""Log probabilities of texts under an interpolated bigram model of the corpus.

A word's chance mixes three estimates: how often it followed the word before it, how
often it occurs, and an even share. The mixture depends on how often the word before
it was seen. Its weights are learned by expectation-maximisation on deleted counts: each
training token is scored as if it had been left out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import keycounts as K
from transitlake.llm import text as T
from transitlake.plans.workspace import shared_dir

BLOCK_BYTES = 8 << 20
#: Contexts are grouped by the binary logarithm of their count.
BUCKETS = 24
#: For learning the weights, estimates are rounded to quarters of a binary digit.
_STEPS, _LEVELS = 4, 160
_ROUNDS = 60
_END = 1

_BLOCK = ("block long, words binary, tokens binary, doc_ids array<long>, "
          "held_out array<boolean>, sizes array<long>")
_ASKED = "block long, part int, keys binary, counts binary"


def _pair_keys(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A key for every token and the one before it; a text begins after an end."""
    before = np.roll(words, 1)
    before[(np.cumsum(sizes) - sizes)] = _word_key(_END)
    mixed = K.mix(before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + words.astype(np.uint64))
    return (mixed >> np.uint64(65 - K.KEY_BITS)).astype(np.int64) * 2 + 1


def _word_key(digest: int) -> int:
    return digest >> (65 - K.KEY_BITS) << 1


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The key of each token, ends included, and the tokens of each text."""
    words = T.split_words(pc.ascii_lower(texts))
    coded = words.word.dictionary_encode()
    digest = xxhash.xxh64_intdigest
    known = np.array([_word_key(digest(w)) for w in coded.dictionary.to_pylist()], np.int64)
    sizes = np.bincount(words.doc, minlength=len(texts)) + 1
    keys = np.full(sizes.sum(), _word_key(_END), np.int64)
    ends = np.zeros(len(keys), bool)
    ends[np.cumsum(sizes) - 1] = True
    if len(known):
        keys[~ends] = known[coded.indices.to_numpy()]
    return keys, sizes


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each block of texts, as places among its words.

    Frequent words come first, so that most places are small and pack well.
    """
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        at = 0
        for texts in T.slices(T.texts_of(batch["text"]), BLOCK_BYTES):
            words, sizes = _tokens(texts)
            distinct, index, counts = np.unique(words, return_inverse=True, return_counts=True)
            order = np.lexsort((distinct, -counts))
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            yield pa.RecordBatch.from_arrays([
                pa.array([block], pa.int64()), pa.array([K.pack_keys(distinct[order])], pa.binary()),
                pa.array([K.pack(place[index])], pa.binary()),
                pa.array([batch["doc_id"].slice(at, len(texts)).to_pylist()], pa.list_(pa.int64())),
                pa.array([batch["held_out"].slice(at, len(texts)).to_pylist()], pa.list_(pa.bool_())),
                pa.array([sizes.tolist()], pa.list_(pa.int64()))],
                ["block", "words", "tokens", "doc_ids", "held_out", "sizes"])
            at += len(texts)
            block += 1


class _Block:
    """A block's tokens, and its distinct keys of words and pairs."""

    def __init__(self, row: dict) -> None:
        self.doc_ids, self.sizes = row["doc_ids"], np.array(row["sizes"], np.int64)
        self.held_out = np.array(row["held_out"], bool)
        self.words = K.unpack_keys(row["words"])[K.unpack(row["tokens"])]
        pairs = _pair_keys(self.words, self.sizes)
        self.keys, self.where = np.unique(np.concatenate([self.words, pairs]), return_inverse=True)


def _ask(parts: K.Parts):
    """Each block's keys, with their counts in its training texts."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = _Block(row)
                train = np.tile(np.repeat(~block.held_out, block.sizes), 2)
                counts = np.bincount(block.where, train, minlength=len(block.keys)).astype(np.int64)
                asked = list(K.ask(block.keys, counts, parts))
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]] * len(asked), pa.int64()),
                    pa.array([a[0] for a in asked], pa.int32()), pa.array([a[1] for a in asked], pa.binary()),
                    pa.array([a[2] for a in asked], pa.binary())], ["block", "part", "keys", "counts"])

    return of


class _Counted(_Block):
    """A block with the corpus counts behind the estimates of its tokens."""

    def __init__(self, table: pa.Table) -> None:
        super().__init__(table.filter(pc.is_valid(table["words"])).to_pylist()[0])
        total = K.answer(table.filter(pc.is_valid(table["totals"])))
        if len(total) != len(self.keys):
            raise ValueError("a block's counts don't fit its keys")
        n = len(self.words)
        self.word, self.pair = total[self.where[:n]], total[self.where[n:]]
        self.before = np.roll(self.word, 1)
        end = np.searchsorted(self.keys, _word_key(_END))
        self.before[np.cumsum(self.sizes) - self.sizes] = total[end]


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(before + 1)), BUCKETS - 1).astype(np.int64)


def _level(chance: np.ndarray) -> np.ndarray:
    """0 for no chance, else a step on a logarithmic scale from 1 up."""
    with np.errstate(divide="ignore"):
        steps = np.round(-np.log2(chance) * _STEPS)
    return np.where(chance > 0, np.clip(steps, 0, _LEVELS - 2) + 1, 0).astype(np.int64)


def learn_weights(codes: np.ndarray, counts: np.ndarray, even: float) -> np.ndarray:
    """Weights of the pair, word and even estimates for each bucket of contexts."""
    weights = np.tile([0.0, 0.5, 0.5], (BUCKETS, 1))
    bucket, levels = codes // _LEVELS ** 2, codes % _LEVELS ** 2
    for b in np.unique(bucket):
        own = bucket == b
        level = np.stack([levels[own] // _LEVELS, levels[own] % _LEVELS], 1)
        chance = np.where(level > 0, 2.0 ** (-(level - 1) / _STEPS), 0)
        chance = np.concatenate([chance, np.full((len(chance), 1), even)], 1)
        mixture = np.full(3, 1 / 3)
        for _ in range(_ROUNDS):
            share = chance * mixture
            share *= (counts[own] / share.sum(1))[:, None]
            mixture = share.sum(0) / share.sum()
        weights[b] = mixture
    return weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every text under a model of those that aren't held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, the
    scores as base-10 logarithms. A null text is empty and has only its end. Words compare
    without ASCII case. Without training texts every score is 0.
    """
    shared_dir(docs.sparkSession)
    size = docs.agg(F.sum(T.byte_count(docs["text"]))).first()[0] or 0
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    blocks = rows.mapInArrow(_blocks, _BLOCK).checkpoint()
    parts = K.parts_for(size)
    totals = K.totals(blocks.mapInArrow(_ask(parts), _ASKED), parts).checkpoint()
    each = blocks.select(F.explode(F.arrays_zip("held_out", "sizes")).alias("text"))
    n_train = each.where("NOT text.held_out").agg(F.sum("text.sizes")).first()[0] or 0
    n_words = sum(int(K.unpack(r[0])[0]) for r in
                  totals.where("block IS NULL").select("totals").collect())
    even = 1 / (n_words + 1)
    counted = blocks.unionByName(totals.where("block IS NOT NULL"),
                                 allowMissingColumns=True).groupBy("block")

    def deleted(table: pa.Table) -> pa.Table:
        block = _Counted(table)
        train = np.repeat(~block.held_out, block.sizes)
        before, pair, word = (x[train] - 1 for x in (block.before, block.pair, block.word))
        code = (_bucket(before) * _LEVELS + _level(pair / np.maximum(before, 1))) * _LEVELS
        codes, counts = np.unique(code + _level(word / max(1, n_train - 1)), return_counts=True)
        return pa.table({"code": codes, "n": counts})

    seen = (counted.applyInArrow(deleted, "code long, n long").groupBy("code")
            .agg(F.sum("n").alias("n")).toArrow())
    weights = learn_weights(seen["code"].to_numpy(), seen["n"].to_numpy(), even)

    def score(table: pa.Table) -> pa.Table:
        block = _Counted(table)
        starts = np.cumsum(block.sizes) - block.sizes
        mixture = weights[_bucket(block.before)]
        chance = (mixture[:, 0] * block.pair / np.maximum(block.before, 1)
                  + mixture[:, 1] * block.word / max(1, n_train) + mixture[:, 2] * even)
        base = (block.word + 0.5) / (n_train + 0.5 * (n_words + 1))
        if not n_train:
            chance = base = np.ones(len(chance))
        return pa.table({
            "doc_id": pa.array(block.doc_ids, pa.int64()), "held_out": block.held_out,
            "n_tokens": block.sizes, "n_known": np.add.reduceat((block.word > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(starts), n_train, np.int64),
            "base_score": np.add.reduceat(np.log10(base), starts),
            "score": np.add.reduceat(np.log10(chance), starts)})

    return counted.applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                       "train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's score; a fifth of them, chosen by id, is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit(""))) % 5 == 1
    return score_texts(docs, held_out)
