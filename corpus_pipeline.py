"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` stores what a stage
returns in the shared folder and gives it to the next. All stages but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duskfall.llm import mixing, near_duplicates, packing, quality_classifier, quality_rules
from duskfall.llm.storage import new_folder


def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the classifier, trained on the folder's labels, rejects."""
    return quality_classifier.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_rule_failures(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that fail a rule of the current policy."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them; plain prose is preferred."""
    return mixing.mixture(docs, preference=mixing.plainness(docs["text"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", drop_bad_quality),
    ("quality rules", drop_rule_failures),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
