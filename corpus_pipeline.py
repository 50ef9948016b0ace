"""From raw documents to packed training sequences.

Documents of low quality go first, then toxic ones; of each group of near-duplicates
one stays; what is left is packed. Every stage is written to the shared folder and read
again, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripsmith.llm.packing import pack_documents
from tripsmith.llm.quality import keep_good
from tripsmith.llm.simhash import keep_one
from tripsmith.llm.storage import materialize
from tripsmith.llm.toxicity import drop_toxic, is_held_out


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the folder's labels doesn't call toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out()))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are close."""
    return keep_one(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near-duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *stages, (_, last) = STAGES
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last(spark, docs, sf_dir)
