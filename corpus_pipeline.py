"""Prepare a corpus for training: five stages from raw documents to sampled pieces.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is written as Parquet
and read again as the next stage's ``docs``. All but the last return the columns of the
documents table. Rows with nulls in any column pass through unless a stage says
otherwise; an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import contamination, language, sampled_pieces, secrets, similar_texts
from tidemark.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and name the language of those that have none given."""
    found = language.identify(docs, language.train_on_documents(docs), with_spans=False)
    # Without usable labels nothing is learned and no text gets a language; those with letters stay.
    known = F.nullif("lang_pred", F.lit(language.UNDETERMINED))
    kept = found.where(known.isNotNull() | F.col("text").rlike(r"\p{L}"))
    return kept.withColumn("lang", F.coalesce("lang", known)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of wholly equal rows."""
    # Ids may repeat, so a row is known by its id and text.
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = similar_texts.similar_texts(keyed, id_col="_row")
    kept = groups.where(F.col("component_id") == F.col("_row")).select("_row").distinct()
    return keyed.join(kept.hint("shuffle_hash"), "_row").dropDuplicates(["_row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    marked = contamination.mark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where(F.size("leaks") == 0).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by their kind; no document is dropped."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of each document for training with varied pieces."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sampled_pieces.sample_pieces(docs, model).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
