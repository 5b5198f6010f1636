"""Corpus jobs over the tables of a folder, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch.llm import (
    bpe,
    divergence,
    html_text,
    language,
    mixing,
    near_text,
    near_vectors,
    packing,
    quality,
    toxicity,
)

#: Target weights of a mix: the first sources count more, all others once.
MIX = {"src0": 6, "src1": 3, "src2": 2}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the byte-level one in ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_pages(table(spark, folder, "pages"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text they decode to."""
    return bpe.encode_documents(table(spark, folder, "documents"), tokenizer())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_text.group_documents(table(spark, folder, "documents"), words=2, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.identify_documents(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.clean_documents(table(spark, folder, "documents")).drop("clean_text")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of cosine 0.9 or more."""
    return near_vectors.group_vectors(table(spark, folder, "embeddings"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of the sources to target weights."""
    return mixing.mix(table(spark, folder, "documents").select("doc_id", "source"), MIX)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences, with a checksum of each piece."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ from each other, and by which terms."""
    return divergence.audit_sources(table(spark, folder, "documents"))
