"""Words of texts as numbers into a vocabulary, for array code."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wicketlake.llm.columns import text_chunks


@dataclass
class Words:
    """All words of some texts, one text after another: text t has the words ``starts[t]`` up to ``starts[t + 1]``."""

    number: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's words marked in ``kept``, joined by one space."""
        offsets = np.concatenate([[0], np.cumsum(kept)])[self.starts]
        words = self.vocabulary.take(pa.array(self.number[kept]))
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), words), pa.scalar(b" ", pa.large_binary()))


def read_words(texts: pa.Array) -> Words:
    """The words of ``texts`` (bytes), split at ASCII white space (space and 0x09 to 0x0D)."""
    parts = pc.ascii_split_whitespace(pc.cast(texts, options=pc.CastOptions(pa.large_string(), allow_invalid_utf8=True)))
    words = parts.flatten()
    filled = np.diff(np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)) > 0
    starts = np.concatenate([[0], np.cumsum(filled)])[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
    coded = words.filter(pa.array(filled)).dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), starts, coded.dictionary.cast(pa.large_binary()))


def split_words(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """(number of the first text, words) of consecutive texts, a few megabytes at a time."""
    for first, _, offsets in text_chunks(texts):
        yield first, read_words(texts.slice(first, len(offsets) - 1))
