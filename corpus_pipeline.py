"""From raw documents to packed training sequences, in stages that each hand a table of documents to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.mixing import mixed_documents
from quayside.llm.near_duplicates import one_of_each_group
from quayside.llm.packing import pack_documents
from quayside.llm.quality_model import good_documents
from quayside.llm.quality_rules import passing_documents
from quayside.llm.storage import stored
from quayside.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the rules reject."""
    return passing_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier predicts to be of low quality.

    It learns from the whole ``documents`` table: the rules leave few bad examples.
    """
    labels, examples = (spark.read.parquet(table_path(sf_dir, name)) for name in ("labels", "documents"))
    return good_documents(docs, labels, examples)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their target weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of the documents into training sequences, with little memory beside the earlier stages' workers."""
    return pack_documents(docs, remembered_words=60_000)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
