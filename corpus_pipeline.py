"""Cleaning and encoding of a document corpus, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, source_dir) and
returns what the next one receives as its documents: first toxic documents go,
then near copies, then documents with benchmark passages; personal data are
masked in the rest, which is encoded at last.

Stages pass each row along as a whole, so repeated and missing ids keep their
rows, and of near copies one row stays, whatever their ids are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm import byte_bpe, decontamination, near_dedup, personal_data, toxicity
from barline.session import work_dir

#: Words of a benchmark passage, and the share of a document that shorter matches must make up to count.
PASSAGE_WORDS, SHORT_SHARE = 10, 0.5


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row in one column, ``row``, beside its text."""
    return docs.select(F.struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the model learned from ``labels`` doesn't call toxic."""
    model = toxicity.fit_on_labels(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return toxicity.score(_whole_rows(docs), model, id_col="row").where("score < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, the first, of each group linked by runs of five words.

    Rows are numbered in the order of their files, which are the same each time.
    """
    numbered = _whole_rows(docs).withColumn("number", F.monotonically_increasing_id())
    groups = near_dedup.near_duplicates(numbered, length=5, percent=80, id_col="number")
    copies = groups.where("not kept").select("number")
    return numbered.join(copies, "number", "left_anti").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item.

    Items too short for a passage, such as a single word, are found in many texts.
    They and whatever else is found count only if they make up a share of the document.
    """
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = decontamination.find_matches(_whole_rows(docs), benchmark, id_col="row")
    passage = F.exists("matches", lambda m: m["end"] - m["start"] >= PASSAGE_WORDS)
    most = decontamination.words_hit(F.col("matches")) >= SHORT_SHARE * F.col("n_words")
    return found.where((F.size("matches") == 0) | ~(passage | most)).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, personal data replaced by their kind, lengths adjusted."""
    found = personal_data.find_spans(_whole_rows(docs), id_col="row")
    masked = found.select("row", personal_data.redacted(F.col("text"), F.col("spans")).alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document that is left, and the offset of each token."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("byte-level encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stage's result kept as a table in the session's shared folder."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
