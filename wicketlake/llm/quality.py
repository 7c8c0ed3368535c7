"""Score the quality of documents with a model learned from labelled ones.

The model sees statistics of the whole text only: lengths, kinds of characters,
repetition of words and lines.  It is fitted on a bounded sample of labelled
documents; scoring is one pass over all texts without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wicketlake.llm.columns import utf8
from wicketlake.llm.boosting import Trees, fit_trees

#: Labelled documents that a model is fitted on, at most.
SAMPLE = 20_000
#: Documents below this score are rejected.
ACCEPT = 0.3

_KINDS = [bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b".,;:?'\"()-", b"!", b"|", b"#$%&*@^~<>{}[]\\=+_/`",
          bytes(range(128, 256)), b"\n"]


def text_statistics(text: bytes) -> list[float]:
    """Features of one text; shares are of its bytes, words or lines."""
    n, words, lines = len(text) or 1, text.split(), text.split(b"\n")
    kinds, count = set(words), len(words) or 1
    shares = [(len(text) - len(text.translate(None, kind))) / n for kind in _KINDS]
    pairs = len(set(zip(words, words[1:], strict=False)))
    bare = sum(map(len, kinds)) / (len(kinds) or 1)
    return [np.log1p(len(text)), np.log1p(len(words)), n / count, bare, len(kinds) / count, pairs / count,
            len(set(lines)) / len(lines), np.log1p(max(map(len, lines))), *shares]


def _statistics(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts.to_pylist()], np.float64).reshape(len(texts), -1)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _features(text: pa.Array) -> pa.Array:
    return pa.array(list(_statistics(text)), pa.list_(pa.float64()))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of documents in ``docs``.

    Where more than ``sample`` rows are labelled, those with the smallest hash of
    their doc_id are used.  Rows without a label are left out.
    """
    chosen = (labels.filter(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` pairs of numbers are sent to the executors.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = rows.select("doc_id", _features(utf8("text")).alias("x"), "quality").toPandas().sort_values("doc_id", kind="stable")
    x = np.array(found.x.tolist(), np.float64) if len(found) else np.zeros((0, 1))
    return fit_trees(x, found.quality.to_numpy(np.float64))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """The rows of ``docs`` with ``score`` (0 to 1, higher is better); null counts as an empty text."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.score(_statistics(text)) if len(text) else [], pa.float64())

    return docs.select(*[c for c in docs.columns if c.lower() != "score"], score(utf8("text")).alias("score"))
