"""Shared text handling: words, byte counts and work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = b" \t\n\x0b\x0c\r"

#: Bytes of text that a task turns into arrays at once.
SLICE_BYTES = 1 << 20

#: Tables of up to this many narrow rows are broadcast whole.
MAX_LOOKUP_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000


class Words(NamedTuple):
    """The words of several texts, in order, and the text that each belongs to."""

    doc: np.ndarray
    word: pa.Array


def word_count(text: Column) -> Column:
    """Words in a text; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def byte_count(text: Column) -> Column:
    """UTF-8 bytes of a text; a null has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def broadcast_if_small(df: DataFrame, rows: int, limit: int) -> DataFrame:
    """Hint a broadcast only when the counted rows stay within the limit.

    Beyond it the join is left to the planner, which shuffles both sides.
    """
    return F.broadcast(df) if rows <= limit else df


def look_up(rows: DataFrame, table: DataFrame, key: str, limit: int = MAX_LOOKUP_ROWS,
            hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Left join of ``rows`` to a stored ``table`` of one row a key, however uneven the keys.

    The table's column ``copies`` counts the rows with the key and is left out of the
    result. A table beyond ``limit`` rows is joined by a shuffle, but for keys that hold over
    one in ``hot_keys`` of all copies: there can't be more than ``hot_keys`` of those, so they
    are broadcast and their rows stay where they are.
    """
    n_keys, copies = table.agg(F.count("*"), F.sum("copies")).first()
    if n_keys <= limit:
        return rows.join(F.broadcast(table.drop("copies")), key, "left")
    is_hot = F.col("copies") * hot_keys > copies
    hot, rest = table.where(is_hot).drop("copies"), table.where(~is_hot).drop("copies")
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(others.join(rest, key, "left"))


def texts_of(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One plain string array with 64-bit offsets, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of about ``size`` bytes; a longer text is a part of its own."""
    lengths = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = lengths[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(lengths, before + size, side="right")))
        yield texts.slice(start, end - start)
        start = end


def in_slices(texts: pa.Array, work: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> pa.Array:
    """Apply ``work`` part by part, so that memory follows the slice and not the batch."""
    parts = [work(part) for part in slices(texts_of(texts))]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def split_words(texts: pa.Array) -> Words:
    """All words of the texts."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    doc = pc.list_parent_indices(lists).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)
    return Words(doc[real.to_numpy(zero_copy_only=False)], words.filter(real))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and the offset at which each text starts and ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a value per byte over each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]
