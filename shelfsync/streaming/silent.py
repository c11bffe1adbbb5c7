"""Accepted submissions that no import callback answered in time, from two growing tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync import schema as S
from shelfsync.operators.monitor import callback_keys, submission_key
from shelfsync.plans import params as P
from shelfsync.streaming.merged_table import MergedTable
from shelfsync.streaming.sources import run_available, state_folder, table_changes

SUBMISSION = ["source", "record_type", "record_id", "export_id", "export_start", "time"]
# An accepted submission, or (with ``answer``) the first callback that offers a key. Of callbacks the
# earliest counts, so they are ordered by the time left until a far date.
FACTS = ("source string, record_type string, record_id long, export_id string, export_start timestamp, time timestamp, "
         "answer string, answered timestamp, earliness long")


def submission_facts(spark: SparkSession, folder: str) -> DataFrame:
    """New accepted log rows and new callbacks as one stream of FACTS."""
    names = [field.split(" ") for field in FACTS.split(", ")]

    def facts(rows: DataFrame) -> DataFrame:
        return rows.select(*((F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in names))

    log = table_changes(spark, folder, "export_log", S.EXPORT_LOG).filter(
        "response_code = 200 AND record_id IS NOT NULL AND time IS NOT NULL").select(*SUBMISSION)
    callbacks = table_changes(spark, folder, "import_callbacks", S.CALLBACK).filter("nonce IS NOT NULL").select(
        "record_type", "record_id", F.explode(callback_keys()).alias("answer"), F.col("time").alias("answered"),
        (-F.unix_micros("time")).alias("earliness"))
    return facts(log).union(facts(callbacks))


def silent(facts: DataFrame, as_of: str, patience: int) -> DataFrame:
    """Submissions whose ``deadline``, ``patience`` seconds after their time, passed by ``as_of``
    without a callback."""
    deadline = F.timestamp_micros(F.unix_micros("time") + patience * 1_000_000)
    due = (facts.filter("answer IS NULL").select(*SUBMISSION, deadline.alias("deadline"), submission_key().alias("answer"))
           .filter(F.col("deadline") <= F.to_timestamp(F.lit(as_of))))
    answers = facts.filter("answer IS NOT NULL").select("record_type", "record_id", "answer", "answered")
    met = due.join(answers, ["record_type", "record_id", "answer"], "left")
    return met.filter("answered IS NULL OR answered > deadline").select(*SUBMISSION, "deadline")


def silent_submissions_stream(spark: SparkSession, folder: str, state: str | None = None, as_of: str = P.AS_OF,
                              patience: int = 86_400) -> DataFrame:
    """Take in new log rows and callbacks, and return each accepted submission that stayed silent.

    A callback that arrives late but was sent in time takes its submission off the list. ``state``
    holds the stream's checkpoint and facts; by default it lies in the shared folder.
    """
    state = state or state_folder(spark, "silent_submissions", folder)
    facts = MergedTable(spark, os.path.join(state, "facts"), FACTS, [*SUBMISSION, "answer"], ["earliness"])
    run_available(submission_facts(spark, folder), facts.add, state)
    return silent(facts.read(), as_of, patience)
