"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept. ``run`` writes every stage's
result and reads it back, so that a stage starts from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm import leaks, neardup, packing, repeats, toxicity
from coinlake.llm.storage import written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a model trained on the labels doesn't find toxic."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train_on_labels(docs, labels.where(~held_out))
    return docs.where(toxicity.toxicity_column(model)("text") < 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages that an earlier one has.

    A document goes if four fifths of it were such passages: the rest is what a
    near copy changed, no text of its own.
    """
    cut = repeats.remove_repeats(docs.withColumn("whole_length", F.length("text")))
    left = F.col("text").rlike(r"\S") & (5 * F.length("text") > F.col("whole_length"))
    return cut.where((F.col("cut_lines") == 0) | left).select(
        *[F.length("text").cast(dict(docs.dtypes)[c]).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    gone = neardup.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    found = leaks.find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_passages", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name)
    return docs
