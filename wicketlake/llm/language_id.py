"""Tell the language of web pages from several kinds of evidence.

The text votes by its letter sequences.  The language that the page declares, the
suffix of its address and the other pages of its host vote as well.  How far each
can be trusted is counted over all pages: how often a declaration or suffix goes
with a language by the text, and how a host's pages divide.  Hosts with few
pages lean on their domain, and domains on the whole table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketlake.llm.columns import settle, text_chunks, utf8

#: Documents of each language that letter sequences are learned from, about; all of a rarer one.
SAMPLE = 4000
GRAMS = 1 << 13
#: Neighbouring letter sequences say much the same, so each counts for a part only.
TEXT_WEIGHT = 0.2

_TAG = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)


def _grams(data: np.ndarray) -> np.ndarray:
    """Numbers of all runs of three bytes; A-Z count as a-z, other ASCII signs as blanks."""
    x = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
    x = np.where((x < 97) | ((x > 122) & (x < 128)), 32, x)
    return (x[:-2] * 7919 + x[1:-1] * 271 + x[2:]) % GRAMS


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = np.array(batch.column(0).to_pylist(), object)
        counts: dict[str, np.ndarray] = {}
        for first, data, offsets in text_chunks(batch.column(1)):
            for n, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                own = counts.setdefault(lang[first + n], np.zeros(GRAMS, np.int64))
                own += np.bincount(_grams(data[a:b]), minlength=GRAMS) if b - a > 2 else 0
        for key, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([key] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["lang", "gram", "n"])


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages of all ``docs`` (doc_id, lang, text) and the log probability of each letter sequence in them.

    Sequences are counted in about ``sample`` documents of each language, chosen by the
    hash of doc_id, and in all documents of a language with fewer.
    """
    known = docs.filter("lang is not null")
    # One row per language is sent to the executors; texts stay where they are.
    sizes = known.groupBy("lang").agg(F.count("*").alias("documents"))
    chosen = known.join(F.broadcast(sizes), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("documents") < sample * (1 << 30))
    rows = (chosen.select("lang", utf8("text").alias("text")).mapInArrow(_counted, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows.lang.unique())
    counts = np.full((len(langs), GRAMS), 0.5)
    counts[[langs.index(x) for x in rows.lang], rows.gram.to_numpy(int)] += rows.n.to_numpy(float)
    return langs, np.log(counts / counts.sum(1, keepdims=True)) if langs else counts


def _trust(pages: DataFrame, column: str, langs: int) -> DataFrame:
    """Log probability of each value of ``column`` in each language, by the votes of the text."""
    votes = pages.groupBy(column).agg(*[F.sum(F.col("vote")[k]).alias(f"v{k}") for k in range(langs)])
    totals = votes.agg(*[F.sum(f"v{k}").alias(f"t{k}") for k in range(langs)], F.count("*").alias("values"))
    # ``totals`` is one row.
    return votes.join(F.broadcast(totals)).select(
        F.col(column).alias("of"), F.array(*[F.log((F.col(f"v{k}") + 0.5) / (F.col(f"t{k}") + 0.5 * F.col("values"))) for k in range(langs)]).alias("says"))


def _priors(pages: DataFrame, langs: int, strength: float = 5.0) -> DataFrame:
    """Log share of each language on each host, smoothed by its domain, and that by all pages."""
    def share(level: str, above: str | None) -> Column:
        base = F.col(above) if above else None
        return F.array(*[(F.col(level)[k] + strength * (base[k] if above else F.lit(1 / langs)))
                         / (F.aggregate(level, F.lit(0.0), lambda a, b: a + b) + strength) for k in range(langs)])

    def votes(column: str) -> Column:
        return F.array(*[F.sum(F.col(column)[k]) for k in range(langs)])

    hosts = pages.groupBy("domain", "host").agg(votes("vote").alias("on_host"))
    domains = hosts.groupBy("domain").agg(votes("on_host").alias("on_domain"))
    everywhere = domains.agg(votes("on_domain").alias("anywhere")).select(share("anywhere", None).alias("base"))
    domains = domains.join(F.broadcast(everywhere)).select(F.col("domain").alias("of_domain"), share("on_domain", "base").alias("base"))
    return (hosts.join(domains, F.col("domain").eqNullSafe(F.col("of_domain")))
            .select(F.col("host").alias("of"), F.transform(share("on_host", "base"), lambda s: F.log(s)).alias("says")))


def identify_languages(pages: DataFrame, docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Language of each page: page_id, url, declared, lang, probability, by_text (what the text alone says).

    Languages are those of ``docs``.  A missing text, declaration or address says
    nothing by itself; such pages follow the others.  Without any known language,
    lang is null.
    """
    langs, table = learn_languages(docs, sample)
    if not langs:
        return pages.select("page_id", "url", *[F.lit(None).cast(t).alias(c) for c, t in
                                                (("declared", "string"), ("lang", "string"), ("probability", "double"), ("by_text", "string"))])

    @F.arrow_udf("array<double>")
    def by_text(html: pa.Array) -> pa.Array:
        out = []
        for page in html.to_pylist():
            data = np.frombuffer(_TAG.sub(b" ", page), np.uint8)
            score = table[:, _grams(data)].sum(1) * TEXT_WEIGHT if len(data) > 2 else np.zeros(len(langs))
            out.append(score - score.max())
        return pa.array(out, pa.list_(pa.float64()))

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    read = pages.select("page_id", "url", declared.alias("declared"), host.alias("host"), by_text(utf8("html")).alias("text"))
    weight = F.transform("text", lambda s: F.exp(s))
    read = settle(read.select("*", F.substring_index("host", ".", -2).alias("domain"), F.substring_index("host", ".", -1).alias("suffix"),
                              F.transform(weight, lambda w: w / F.aggregate(weight, F.lit(0.0), lambda a, b: a + b)).alias("vote")))
    total = F.col("text")
    joined = read
    for column, says in (("declared", _trust(read, "declared", len(langs))), ("suffix", _trust(read, "suffix", len(langs))),
                         ("host", _priors(read, len(langs)))):
        says = says.toDF(f"of_{column}", f"by_{column}")
        joined = joined.join(says, F.col(column) == F.col(f"of_{column}"))
        total = F.zip_with(total, F.col(f"by_{column}"), lambda a, b: a + b)
    names = F.array(*map(F.lit, langs))
    best = joined.withColumn("total", total).withColumn("top", F.array_max("total"))
    return best.select("page_id", "url", "declared", names[F.array_position("total", F.col("top")).cast("int") - 1].alias("lang"),
                       (1 / F.aggregate("total", F.lit(0.0), lambda a, b: a + F.exp(b - F.col("top")))).alias("probability"),
                       names[F.array_position("text", F.array_max("text")).cast("int") - 1].alias("by_text"))
