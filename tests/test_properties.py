"""Properties of the execution helpers: a salted lookup returns what a plain join returns,
and a job's result does not depend on how many partitions its shuffles use."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfsync.plans import public_copy, sync
from shelfsync.session import salted_lookup


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_equals_plain_join(spark, how):
    # One hot key holding most rows, a key the lookup lacks, and a null key (made-up rows).
    rows = spark.createDataFrame([(i, "hot" if i % 4 else f"k{i % 7}") for i in range(400)] + [(999, None)],
                                 "id bigint, key string")
    lookup = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "key string, value int")
    plain = Counter(tuple(r) for r in rows.join(lookup, ["key"], how).collect())
    salted = Counter(tuple(r) for r in salted_lookup(rows, lookup, ["key"], ["id"], how).collect())
    assert salted == plain


def test_salted_lookup_sends_its_lookup_once(spark):
    rows, lookup = (spark.createDataFrame([(1, f"k{i}") for i in range(n)], "id bigint, key string") for n in (3, 5))
    assert salted_lookup(rows, lookup.withColumnRenamed("id", "value"), ["key"], ["id"], "right").count() == 5


def test_a_hot_key_is_split_though_its_lookup_is_grouped(spark, capsys):
    conf = {"autoBroadcastJoinThreshold": "-1", "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "adaptive.skewJoin.skewedPartitionFactor": "2", "adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {name: spark.conf.get(f"spark.sql.{name}") for name in conf}
    rows = spark.range(0, 40000, 1, 8).selectExpr("id", "if(id % 10 > 0, 7, id) AS key")
    lookup = spark.range(0, 40000, 1, 8).groupBy(F.col("id").alias("key")).agg(F.max("id").alias("value"))
    try:
        for name, value in conf.items():
            spark.conf.set(f"spark.sql.{name}", value)
        found = salted_lookup(rows, lookup, ["key"], ["id"], "inner")
        assert len(found.collect()) == 40000
        found.explain()
    finally:
        for name, value in before.items():
            spark.conf.set(f"spark.sql.{name}", value)
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = (Counter(map(tuple, public_copy.classify_presence(spark, folder).collect())),
               Counter(map(tuple, sync.reconcile(spark, folder).select("record_type", "id", "action").collect())))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = (Counter(map(tuple, public_copy.classify_presence(spark, folder).collect())),
                Counter(map(tuple, sync.reconcile(spark, folder).select("record_type", "id", "action").collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
