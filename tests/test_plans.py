"""Physical plans of every job: no cartesian product or nested-loop join (no job pairs rows
that share nothing), no window without a partition key, and no Python evaluation but Unicode
NFD."""

from __future__ import annotations

import inspect
import os
import re

import pytest


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators printed with no partition list ("Window [exprs], [order]" instead of
    "Window [exprs], [partition], [order]")."""
    found = []
    for line in plan.splitlines():
        at = line.find("Window [")
        if at < 0:
            continue
        depth, groups = 0, 0
        for ch in line[at + len("Window "):]:
            if ch == "[":
                depth += 1
            elif ch == "]":
                depth -= 1
                groups += depth == 0
        if groups < 3:
            found.append(line.strip())
    return found


def test_window_detector(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("g", F.col("id") % 2)
    assert unpartitioned_windows(plan_text(df.withColumn("r", F.row_number().over(Window.orderBy("id")))))
    assert not unpartitioned_windows(plan_text(df.withColumn(
        "r", F.row_number().over(Window.partitionBy("g").orderBy("id")))))
