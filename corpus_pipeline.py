"""Raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) that works on everything the stage
before it kept. ``run`` writes every stage's result as Parquet before the next one reads it,
so a later failure costs one stage, not the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.llm.decontaminate import remove_contaminated
from lakeward.llm.packing import TOKENIZER, pack_documents
from lakeward.llm.quality import keep_good_documents
from lakeward.llm.repeats import without_repeats
from lakeward.llm.simhash import one_of_each_group
from lakeward.llm.tokens import tokenizer_text
from lakeward.session import read_table, work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and page furniture from the others."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that also stand elsewhere out of the texts."""
    return without_repeats(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are contaminated with benchmark items."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place what is left in training sequences."""
    return pack_documents(docs, tokenizer_text(TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_passages", benchmark_passages),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
