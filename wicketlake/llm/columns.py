"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wicketlake.sources.tables import shared_root

#: Bytes of text that array code looks at together; a longer text is taken alone.
CHUNK_BYTES = 2 << 20


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def utf8(column: str) -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


@F.arrow_udf(T.LongType())
def _count_words(text: pa.Array) -> pa.Array:
    return pa.array([len(t.split()) for t in text.to_pylist()], pa.int64())


def word_count(column: str) -> Column:
    """Number of words, split at ASCII white space (space and 0x09 to 0x0D)."""
    return _count_words(utf8(column))


def join_small(big: DataFrame, small: DataFrame, keys: str | list[str], size: int, how: str = "inner",
               most: int = 64 << 20) -> DataFrame:
    """Join light rows to wide ones.  ``small``, of ``size`` bytes, is sent to every
    executor up to ``most`` bytes; beyond, Spark shuffles both sides."""
    return big.join(F.broadcast(small) if size <= most else small, keys, how)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as one byte array: (index of the first, bytes, offsets)."""
    texts = texts.cast(pa.large_binary())
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
