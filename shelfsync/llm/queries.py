"""The operators applied to a snapshot folder's whole tables, as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os
import string
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.byte_pairs import decode, encode
from shelfsync.llm.decontaminate import mark_benchmark_text
from shelfsync.llm.filter_audit import audit_filters
from shelfsync.llm.language_model import score_texts
from shelfsync.llm.line_dedup import drop_repeated_lines
from shelfsync.llm.mixing import plan_mix
from shelfsync.llm.near_dedup import near_duplicate_groups
from shelfsync.llm.personal_data import BASE_KINDS, find_personal_data
from shelfsync.llm.quality import judge_quality
from shelfsync.llm.secret_scan import BASE_RULES, scan_secrets
from shelfsync.llm.spans import let, listed
from shelfsync.llm.text import words
from shelfsync.llm.toxicity import score_toxicity


def _documents(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", *more)


def _fold(folds: int) -> Column:
    """True for the part of the documents, by their ids, that models do not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 1


def _span_columns(spans: str, kinds: list[str]) -> list[Column]:
    """Counts of the kinds, a hash of their spans, and the list of all spans."""
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return [*(F.size(F.filter(spans, partial(_is_kind, kind))).cast("long").alias(f"n_{kind}") for kind in kinds),
            F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col(spans)).alias("spans")]


def _is_kind(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines, those dropped because ten documents have them, and a hash of the rest."""
    return drop_repeated_lines(_documents(spark, folder), min_docs=10, min_chars=1).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, by shingles of two words."""
    return near_duplicate_groups(_documents(spark, folder), shingle_words=2, percent=80)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count, and hashes of its token ids and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode(encode(_documents(spark, folder), ranks), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned credentials, access keys, hexadecimal keys and issued tokens in each document."""
    return scan_secrets(_documents(spark, folder)).select(
        "doc_id", *_span_columns("secrets", [rule.kind for rule in BASE_RULES]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality counts, its distances to its language, and whether to keep it."""
    return judge_quality(_documents(spark, folder, "lang")).drop("text", "lang")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers, and identifiers known by context."""
    return find_personal_data(_documents(spark, folder)).select(
        "doc_id", *_span_columns("personal", list(BASE_KINDS)))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learnt from two thirds of the labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(_fold(3), F.lit(False))
    return score_toxicity(_documents(spark, folder), labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that stand in ten-word passages of the benchmark, and its items."""
    marked = mark_benchmark_text(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability, by a model of four fifths of the documents."""
    return score_texts(_documents(spark, folder), _fold(5))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove, by source, at each step of all their orders: short texts (A), few
    distinct words (B), many capitals (C), symbols (D) and repeated texts (E)."""
    found = words(F.col("text"))
    counts = let(found, lambda own: F.struct(
        F.size(own).alias("n"), F.size(F.array_distinct(F.transform(own, lambda word: F.xxhash64(word)))).alias("distinct")))
    capitals = F.char_length("text") - F.char_length(F.translate("text", string.ascii_uppercase, ""))
    conditions = {"A": F.size(found) < 200, "B": let(counts, lambda own: 100 * own["distinct"] < 50 * own["n"]),
                  "C": 100 * capitals > 2 * F.char_length("text"), "D": F.col("text").rlike("[#$%&*|]")}
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic")
    return audit_filters(_documents(spark, folder, "source"), labels, conditions, repeated="E")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words, its source's words and target, and the words that the mix takes of it."""
    return plan_mix(_documents(spark, folder, "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
