"""Clean a folder's ``documents`` in stages and encode what remains as token ids.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns their tokens. ``run`` writes the
result of each stage and reads it again for the next one, so a stage depends on
nothing before its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlane.llm.byte_pairs import encode, read_ranks
from cartlane.llm.contamination import without_contaminated
from cartlane.llm.near_duplicates import without_near_duplicates
from cartlane.llm.repeats import cut_repeats
from cartlane.llm.storage import saved
from cartlane.llm.toxicity import train_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    return without_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return without_near_duplicates(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without strings of 100 bytes that an earlier place holds."""
    return cut_repeats(docs, length=100)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    return without_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"), window=10)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode(docs, read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_contaminated),
    ("byte_pairs", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir))
    return docs
