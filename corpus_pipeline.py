"""From raw documents to a training mix of tokens, stage by stage.

Each stage takes the documents that the one before kept, as written to Parquet,
so that a run that breaks off has lost no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connwatch.llm import bpe, jobs, language, mixing, near_text, quality
from connwatch.workspace import new_root


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out bad lines, and documents that are bad or lose too much."""
    return quality.keep_clean_documents(docs)


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set every document's language, and drop those without one."""
    return language.keep_identified_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_text.group_documents(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of a mix of their sources to target weights.

    ``position`` stays, as files may be read back in another order.
    """
    mixed = mixing.mix(docs, jobs.MIX)
    return mixed.repartitionByRange("position").sortWithinPartitions("position")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into tokens, and check that they decode to it; ``position`` is the order of the mix."""
    return bpe.tokenize_documents(docs, jobs.tokenizer())


STAGES = [
    ("quality rules", clean),
    ("language identification", identify),
    ("near-duplicate removal", deduplicate),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result stays under one new folder."""
    root = new_root(spark, "corpus")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{stage.__name__}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
