"""Jobs of (spark, source_dir) that apply the corpus operators to whole tables.

Each reads ``documents``, ``embeddings``, ``labels`` or ``benchmark`` from
``source_dir`` and returns one compact row per document or match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barline.llm import (
    byte_bpe,
    cap_filters,
    decontamination,
    lm_scoring,
    near_dedup,
    personal_data,
    phrases,
    ring_sharding,
    substring_dedup,
    token_files,
    toxicity,
    vector_search,
    whitening,
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with a byte-level vocabulary."""
    return byte_bpe.encoding_digests(table(spark, source_dir, "documents"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of e-mail addresses, IPs, cards, phones, IBANs and the like per document."""
    return personal_data.span_digests(table(spark, source_dir, "documents"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie inside passages of benchmark items."""
    return decontamination.match_digests(
        table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark")
    )


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of near-equal bytes."""
    return ring_sharding.balanced_shards(table(spark, source_dir, "documents"))


def token_files_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as binary token files in id order and return what reading them gives."""
    return token_files.token_file_digests(table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages that occur twice anywhere are gone."""
    return substring_dedup.passage_digests(table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more every document resembles the ones labelled good than the corpus as a whole."""
    return lm_scoring.quality_scores(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned from the labelled ones."""
    return toxicity.toxicity_scores(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return vector_search.every_hundredth(table(spark, source_dir, "embeddings"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, by pairs of words."""
    return near_dedup.near_duplicates(table(spark, source_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that each embedding belongs to, by cosine."""
    return cap_filters.near_duplicate_vectors(table(spark, source_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the first eight principal components, each scaled to variance one."""
    return whitening.whiten(table(spark, source_dir, "embeddings"))


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words that belong together most, for each language."""
    return phrases.collocations(table(spark, source_dir, "documents"))
