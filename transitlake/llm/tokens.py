"""Token counts of whole texts under a byte-level BPE vocabulary.

The distinct words of a batch are cut into pre-tokens once. Their symbols lie in
one flat array, and in each pass every pre-token applies its own lowest-ranked
merge, so the number of passes follows the longest merge chain and not the text.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitlake.llm import text as T

MAX_TOKENS = 2048

#: Words of printable ASCII and Latin-1 letters: each character lower-cases to one
#: character, and no accents need composing.
_PLAIN = "^[!-~À-ÿ]*$"
_BATCH_BYTES = 32 << 20
_NEVER = np.int64(1 << 40)


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others follow from code point 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    code = {b: b for b in printable} | {b: 256 + i for i, b in enumerate(rest)}
    return [chr(code[b]) for b in range(256)]


class MergeTable:
    """Merges of a vocabulary file, and the count of symbols they leave of a text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        chars = _byte_characters()
        self.byte_of = {c: b for b, c in enumerate(chars)}
        self.first = np.array([vocab[c] for c in chars], np.int64)
        self.last = np.array([vocab[c + suffix] for c in chars], np.int64)
        self.n = len(vocab) + len(spec["added_tokens"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = f"({split['pattern']['Regex']})"
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.n + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.rank = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.n + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], _NEVER)

    def symbols_left(self, pieces: pa.Array) -> np.ndarray:
        """Symbols that remain of each pre-token when no merge applies any more."""
        data, offsets = T.byte_view(pieces)
        lengths = np.diff(offsets)
        counts = lengths.copy()
        own = np.repeat(np.arange(len(lengths)), lengths)
        symbols = self.first[data]
        ends = offsets[1:][lengths > 0] - 1
        symbols[ends] = self.last[data[ends]]
        ranks = np.full(len(symbols), _NEVER)
        ranks[:-1] = self._ranks(symbols[:-1], symbols[1:])
        ranks[ends] = _NEVER
        while len(symbols):
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            lengths = np.diff(starts, append=len(own))
            best = np.minimum.reduceat(ranks, starts)
            counts[own[starts]] = lengths
            going = np.repeat(best < _NEVER, lengths)
            best = np.repeat(best, lengths)[going]
            symbols, own, ranks = symbols[going], own[going], ranks[going]
            at = np.flatnonzero(ranks == best)
            # In a run such as "aaa" every second pair overlaps the merge before it.
            begins = np.diff(at, prepend=-2) != 1
            at = at[(at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            at = np.cumsum(stays)[at] - 1
            symbols, own, ranks = symbols[stays], own[stays], ranks[stays]
            for pair in (at - 1, at):
                pair = pair[(pair >= 0) & (pair < len(symbols) - 1)]
                same = own[pair] == own[pair + 1]
                ranks[pair[same]] = self._ranks(symbols[pair[same]], symbols[pair[same] + 1])
            at = at[(at == len(symbols) - 1) | (own[np.minimum(at + 1, len(own) - 1)] != own[at])]
            ranks[at] = _NEVER
        return counts

    def _pieces_by_library(self, word: str) -> tuple[list[bytes], int]:
        """Pre-tokens of one unusual word, and the special tokens in it."""
        parts, specials = [word], 0
        for token in self.special:
            parts = [piece for part in parts for piece in part.split(token)]
            specials += word.count(token)
        pieces = [p for part in parts if part for p, _ in self.library.pre_tokenizer.pre_tokenize_str(
            self.library.normalizer.normalize_str(part))]
        return [bytes(self.byte_of[c] for c in p) for p in pieces], specials

    def tokens_per_word(self, words: pa.Array) -> np.ndarray:
        """Tokens of each of the given distinct words."""
        counts = np.zeros(len(words), np.int64)
        plain = pc.match_substring_regex(words, _PLAIN).to_numpy(zero_copy_only=False)
        for token in self.special:
            plain &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        where = np.flatnonzero(plain)
        lowered = pc.utf8_lower(words.take(pa.array(where)))
        lists = pc.split_pattern(pc.replace_substring_regex(lowered, self.pattern, r"\1 "), " ")
        owner, pieces = where[pc.list_parent_indices(lists).to_numpy()], lists.flatten()
        odd_owner, odd_pieces = [], []
        for i in np.flatnonzero(~plain):
            found, specials = self._pieces_by_library(words[int(i)].as_py())
            counts[i] += specials
            odd_pieces += found
            odd_owner += [i] * len(found)
        pieces = pa.concat_arrays([pieces.cast(pa.large_binary()),
                                   pa.array(odd_pieces, pa.large_binary())]).dictionary_encode()
        owner = np.concatenate([owner, np.array(odd_owner, np.int64)])
        left = self.symbols_left(pieces.dictionary)[pieces.indices.to_numpy()]
        return counts + np.bincount(owner, left, minlength=len(words)).astype(np.int64)

    def count(self, texts: pa.Array) -> pa.Array:
        """Tokens of each text."""
        words = T.split_words(texts)
        if not len(words.doc):
            return pa.array(np.zeros(len(texts), np.int64))
        coded = words.word.dictionary_encode()
        per_word = self.tokens_per_word(coded.dictionary)[coded.indices.to_numpy()]
        return pa.array(np.bincount(words.doc, per_word, minlength=len(texts)).astype(np.int64))


@lru_cache(maxsize=2)
def merge_table(path: str) -> MergeTable:
    """One table per Python worker and file."""
    return MergeTable(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of a text without begin and end tokens; a null text counts as empty.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file that every node can
    open. Special tokens written out in a text count as one token each, as the
    library reads them.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        table = merge_table(vocabulary)
        parts = [table.count(part) for part in T.slices(T.texts_of(texts), _BATCH_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.int64())

    return count(text)


def document_tokens(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return (docs.select("doc_id", T.byte_count(docs["text"]).alias("n_bytes"),
                        token_count(docs["text"], vocabulary).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS))
