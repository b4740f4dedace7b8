"""Short texts packed for travel with a dictionary of what is common in the corpus."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts, and characters of each, from which the dictionary learns. Only sizes depend on them.
SAMPLE_TEXTS = 400
SAMPLE_CHARACTERS = 6000
_PIECE = 300
_DICTIONARY_BYTES = 64 << 10
_LEVEL = 3


def dictionary(docs: DataFrame) -> bytes:
    """A compression dictionary for texts like those in ``text``; empty if there are too few."""
    some = (docs.where("text IS NOT NULL").select(F.substring("text", 1, SAMPLE_CHARACTERS))
            .limit(SAMPLE_TEXTS).collect())
    pieces = [t[i:i + _PIECE].encode() for t, in some for i in range(0, len(t), _PIECE)]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b""


@lru_cache(maxsize=2)
def _tools(learnt: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    form = zstandard.ZstdCompressionParameters.from_level(_LEVEL, write_content_size=1, write_dict_id=0)
    known = zstandard.ZstdCompressionDict(learnt) if learnt else None
    return (zstandard.ZstdCompressor(dict_data=known, compression_params=form),
            zstandard.ZstdDecompressor(dict_data=known))


def pack(texts: pa.Array, learnt: bytes) -> pa.Array:
    compress = _tools(learnt)[0].compress
    return pa.array([compress(t) for t in texts.cast(pa.large_binary()).to_pylist()], pa.binary())


def unpack(packed: pa.Array | pa.ChunkedArray, learnt: bytes) -> pa.Array:
    expand = _tools(learnt)[1].decompress
    return pa.array([expand(t) for t in packed.to_pylist()], pa.large_binary()).cast(pa.large_string())
