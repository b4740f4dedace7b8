"""Quality rules for documents: length, repeated windows and suffix-array repetition.

``repetition_rules`` judges every text on its own, inside the task that reads it,
so the rows are never shuffled. A suffix array over the words of the texts gives
the longest repeat that starts at each word; the union of those repeats and the
longest of them decide the verdict.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import text as T

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
WINDOW = 8
MAX_WINDOW_PERCENT = 30

#: Repeats shorter than this many words are ordinary phrases.
MIN_REPEAT = 4
#: Repeats of at least this many words are copied passages, which may cover less.
LONG_REPEAT = 16
#: Largest share of the words that repeats and long repeats may cover, and the longest repeat allowed.
MAX_COVERED = 0.3
MAX_LONG_COVERED = 0.25
MAX_REPEAT = 400

_KIND = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
    ("n_covered_words", pa.int64()), ("n_long_covered_words", pa.int64()),
    ("longest_repeat", pa.int64())])

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
#: Bytes that begin a character and aren't white space.
_CHARACTER = ((np.arange(256) & 0xC0) != 0x80) & ~np.isin(np.arange(256), list(T.SPACE))


def _dense(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order-preserving ranks from 0, and how often each occurs."""
    _, ranks, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return ranks, counts


def _spans_to_mask(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """True where at least one span covers the position."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    return np.cumsum(edge[:-1]) > 0


def repeated_windows(doc: np.ndarray, word: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """True for words inside a window of ``size`` (a power of two) that its text holds twice."""
    n = len(word)
    n_words = int(word.max()) + 1 if n else 1
    where = np.arange(n)
    ranks = doc.astype(np.int64) * n_words + word
    width = 1
    while width < size and len(where):
        # Both halves of a repeated window are repeated: only their starts go on.
        ahead = np.full(n, -1, np.int64)
        ahead[where] = ranks
        fits = where + 2 * width <= n
        where, ranks = where[fits], ranks[fits]
        second = ahead[where + width]
        both = (second >= 0) & (doc[where] == doc[where + 2 * width - 1])
        where, ranks, second = where[both], ranks[both], second[both]
        if width == 1:
            second = word[where + 1]
            ranks, counts = _dense(ranks * n_words + second)
        else:
            ranks, counts = _dense(ranks * (int(second.max(initial=0)) + 1) + second)
        again = counts[ranks] > 1
        where, ranks = where[again], ranks[again]
        width *= 2
    return _spans_to_mask(where, np.full(len(where), size), n)


def longest_repeats(doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Words of the longest repeat that starts at each word, within its own text.

    Suffixes are ranked by doubling; the ranks of all widths then give the common
    prefix of neighbours in suffix order. Its larger side at a suffix is the depth
    of the deepest prefix interval that holds it, which is the longest repeat there.
    """
    n = len(word)
    if n < 2:
        return np.zeros(n, np.int64)
    end = np.searchsorted(doc, doc, side="right")
    ranks, counts = _dense(doc.astype(np.int64) * (int(word.max()) + 1) + word)
    levels, width = [ranks], 1
    while len(counts) < n:
        follows = np.arange(n) + width
        inside = follows < end
        second = np.where(inside, ranks[np.minimum(follows, n - 1)] + 1, 0)
        ranks, counts = _dense(ranks * (n + 1) + second)
        levels.append(ranks)
        width *= 2
    order = np.argsort(ranks)
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        x, y = a + common, b + common
        same = (x < end[a]) & (y < end[b])
        same &= ranks[np.minimum(x, n - 1)] == ranks[np.minimum(y, n - 1)]
        common += same * (1 << level)
    longest = np.zeros(n, np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def _duplicate_lines(texts: pa.Array) -> np.ndarray:
    lists = pc.split_pattern(texts, "\n")
    doc, lines = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    doc = doc[filled.to_numpy(zero_copy_only=False)]
    ids = lines.filter(filled).dictionary_encode().indices.to_numpy().astype(np.int64)
    distinct = np.unique(doc * (len(lines) + 1) + ids) // (len(lines) + 1)
    return np.bincount(doc, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _measure(texts: pa.Array, min_repeat: int) -> pa.Array:
    n = len(texts)
    words = T.split_words(texts)
    doc, ids = words.doc, words.word.dictionary_encode().indices.to_numpy().astype(np.int64)
    data, offsets = T.byte_view(texts)
    windows = repeated_windows(doc, ids)

    repeats = longest_repeats(doc, ids)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, doc, repeats)

    def covered(least: int) -> np.ndarray:
        starts = np.flatnonzero(repeats >= least)
        return np.bincount(doc[_spans_to_mask(starts, repeats[starts], len(doc))], minlength=n)

    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (
        np.bincount(doc, minlength=n),
        T.sums_per_text(_CHARACTER[data], offsets),
        T.sums_per_text(_SYMBOL[data], offsets),
        _duplicate_lines(texts),
        np.bincount(doc[windows], minlength=n),
        covered(min_repeat), covered(LONG_REPEAT), longest)], fields=list(_KIND))


def repetition_measures(text: Column, min_repeat: int = MIN_REPEAT) -> Column:
    """Counts behind the rules, as a struct; a null text counts as empty."""
    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_repeat_words long, n_covered_words long, n_long_covered_words long, "
                 "longest_repeat long")
    def measure(texts: pa.Array) -> pa.Array:
        return T.in_slices(texts, lambda part: _measure(part, min_repeat), _KIND)

    return measure(text)


def base_failed(m: Column) -> Column:
    """Too short, or too many words in windows that occur twice."""
    return ((m["n_words"] < MIN_WORDS)
            | (100 * m["n_repeat_words"] > MAX_WINDOW_PERCENT * m["n_words"]))


def kept(m: Column, max_covered: float = MAX_COVERED, max_repeat: int = MAX_REPEAT) -> Column:
    """Passes the base rule, and its repeats cover little and are short."""
    return (~base_failed(m) & (m["n_covered_words"] <= max_covered * m["n_words"])
            & (m["n_long_covered_words"] <= MAX_LONG_COVERED * m["n_words"])
            & (m["longest_repeat"] <= max_repeat))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes the rules, with all their columns.

    Null and empty texts go. Rows are judged one by one: repeated rows share a verdict.
    """
    return docs.where(kept(repetition_measures(docs["text"])))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    m = F.col("m")
    return (docs.select("doc_id", repetition_measures(docs["text"]).alias("m"))
            .select("doc_id", "m.*", base_failed(m).alias("base_failed"), kept(m).alias("kept")))
