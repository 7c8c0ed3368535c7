"""Small document tables for the corpus tests.  All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "s", len(t) if t is not None else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def with_odd_columns(df):
    """Adds columns whose names operators use for their own results."""
    from pyspark.sql import functions as F

    names = ["digest", "size", "bucket", "start", "mix", "placed", "found", "score", "key", "range", "part", "component_id"]
    return df.select("*", *[F.lit("x").alias(n) for n in names])
