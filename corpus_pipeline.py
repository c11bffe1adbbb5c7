"""The corpus pipeline: documents in, token ids of clean, distinct documents out.

Each stage takes (spark, docs, folder) and returns a table, which is written and read again as
the next stage's documents; ``folder`` holds the snapshot's other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm import byte_pairs
from shelfsync.llm.decontaminate import mark_benchmark_text
from shelfsync.llm.line_dedup import drop_repeated_lines
from shelfsync.llm.near_dedup import drop_near_duplicates
from shelfsync.llm.quality import judge_quality
from shelfsync.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that ten documents have, from all texts; n_chars follows."""
    return (drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return mark_benchmark_text(docs, benchmark).where("n_hit = 0").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with token ids in place of their texts."""
    return byte_pairs.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_common_lines),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_documents),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
