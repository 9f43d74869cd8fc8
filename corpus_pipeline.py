"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept. It is written to
the shared folder and read again, so a lost executor never repeats a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.decontamination import benchmark_hits, is_contaminated
from syncframe.llm.language import identify, train
from syncframe.llm.near_duplicates import near_duplicate_groups
from syncframe.llm.packing import packed_sequences
from syncframe.llm.repeated_lines import without_repeated_lines
from syncframe.llm.storage import stored


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Take documents out. Their ids are stored first, so Spark knows their size when it chooses the join."""
    return docs.join(stored(gone.select("doc_id"), "removed"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no labelled language."""
    return _without(docs, identify(docs, train(docs)).where("not accepted"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each line in the first document that has it, and drop documents that only repeat."""
    return without_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    return _without(docs, benchmark_hits(docs, benchmark).where(is_contaminated()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens into sequences of 1,024."""
    return packed_sequences(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
