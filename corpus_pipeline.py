"""Prepare a document corpus for training, from language filter to token shards.

Each stage takes the documents its predecessor kept, as written to the shared
folder, so a failed run can be looked into stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.llm.language_id import identified
from changeloom.llm.phrase_index import without_contaminated
from changeloom.llm.simhash_near import keep_one_of_each
from changeloom.llm.source_mix import mixed_documents
from changeloom.llm.tables import stage
from changeloom.llm.token_shards import read_vocabulary, write_training_order
from changeloom.session import shared_work_dir

TRAINING_KEY = 20_260_302


def drop_unidentified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    return without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's target share asks for."""
    return mixed_documents(docs)


def write_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token shards in training order; returns their manifest."""
    return write_training_order(docs, "doc_id", read_vocabulary(), shared_work_dir(spark, "shards"), TRAINING_KEY)


STAGES = [
    ("language ID", drop_unidentified),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token shards", write_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; returns the shards' manifest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-').lower()}")
    return docs
