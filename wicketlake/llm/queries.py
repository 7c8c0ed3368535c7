"""Ready-made corpus jobs of ``(spark, data_dir)`` over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketlake.llm.clustering import cluster_vectors
from wicketlake.llm.decontamination import find_benchmark
from wicketlake.llm.exact_dedup import exact_duplicates
from wicketlake.llm.html_text import main_text
from wicketlake.llm.language_id import identify_languages
from wicketlake.llm.mixing import mix_sources
from wicketlake.llm.ngram_join import similar_documents
from wicketlake.llm.passage_dedup import remove_earlier_passages
from wicketlake.llm.quality import ACCEPT, fit_quality, score_quality
from wicketlake.llm.sharding import shard_documents
from wicketlake.llm.suffix_dedup import remove_repeated_passages


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _held_out() -> F.Column:
    """A fifth of the documents, chosen by their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fixed fifth of the labels is kept for evaluation."""
    docs = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").filter(~_held_out())
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of 1.5 times the corpus."""
    mixed = mix_sources(_read(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in sixteen shuffled shards whose row counts differ by one at most."""
    placed = shard_documents(_read(spark, data_dir, "documents"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "placed.shard", F.col("placed.slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of the benchmark, and the items they come from."""
    found = find_benchmark(_read(spark, data_dir, "documents").select("doc_id", "text"), _read(spark, data_dir, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts and the document that stays of each."""
    return exact_duplicates(_read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats documents with a smaller id, and a digest of the rest."""
    left = remove_repeated_passages(_read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their word shingles."""
    return similar_documents(_read(spark, data_dir, "documents"), words=4, percent=85)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page."""
    return identify_languages(_read(spark, data_dir, "pages"), _read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    found = main_text(_read(spark, data_dir, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of forty centroids of every vector."""
    return cluster_vectors(_read(spark, data_dir, "embeddings"))


def earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages that start earlier, and a digest of the rest."""
    left = remove_earlier_passages(_read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
