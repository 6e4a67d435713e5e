"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on every document that the
stage before it kept. ``run`` writes what a stage returns to the shared folder and
reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyflow.llm.mixing import mixed_documents
from tallyflow.llm.packing import pack_documents
from tallyflow.llm.quality import fit_quality, with_quality
from tallyflow.llm.scratch import aside, stored
from tallyflow.llm.secrets import redact_secrets
from tallyflow.llm.simhash import one_of_each_group


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the table of labels.

    All documents stay when none of them has a label, as there is nothing to learn from.
    """
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    if model is None:
        return docs
    rows, restore = aside(docs, ("doc_id", "text"))
    return restore(with_quality(rows, model, "_quality").where(F.col("_quality") >= 0.5))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by the secrets' kinds."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_copy),
    ("secret removal", remove_secrets),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
