"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables, and returns
what it keeps. ``run`` writes each stage's result to the shared work folder and hands
it to the next one, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendlake.llm import jaccard_join, line_dedup, mixing, packing, quality
from lendlake.sources.tables import stored, table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = quality.usable_labels(spark.read.parquet(table_path(folder, "labels")))
    return quality.judge_documents(docs, labels).where("keep").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return line_dedup.drop_repeated_lines(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = jaccard_join.near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 2,048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
