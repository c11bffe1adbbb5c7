"""Column helpers: file names, URLs, percent-decoding and 005 stamps in US Eastern time."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from shelfsync.functions.names import (clean_filename, link_host, percent_decode, rebuild_file_url,
                                       symbol_file_name)
from shelfsync.functions.times import wall_time_to_utc


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first().o


def test_clean_filename(spark):
    assert one(spark, clean_filename, "test 1") == ".test_1"
    assert one(spark, clean_filename, "a.b.c.pdf") == "a-b-c.pdf"
    assert one(spark, clean_filename, "x [1];y.PDF") == "x_^1^!y.PDF"
    assert one(spark, clean_filename, "noext.") == "noext."


def test_symbol_file_name(spark):
    df = spark.createDataFrame([(["A/1", "B 2:3"], "EN"), (["a", "b", "c", "d"], "FR")], "s array<string>, l string")
    got = [r.n for r in df.select(symbol_file_name(F.col("s"), F.col("l")).alias("n")).collect()]
    assert got == ["A_1--B_2#3-EN.pdf", "a-FR.pdf"]


def test_link_host(spark):
    assert one(spark, link_host, "https://docs.example.org:8080/a/b?q") == "docs.example.org:8080"
    assert one(spark, link_host, "no scheme here") == ""


def test_percent_decode_keeps_plus_and_stray_percent(spark):
    assert one(spark, percent_decode, "a%20b+c%zz%") == "a b+c%zz%"


def test_rebuilt_url_encodes_only_unescaped_paths(spark):
    assert one(spark, rebuild_file_url, "https://h.org/a b/c.pdf ?x=1") == "https://h.org/a%20b/c.pdf"
    assert one(spark, rebuild_file_url, "https://h.org/a%20b/c.pdf") == "https://h.org/a%20b/c.pdf"


def stamp(spark, value):
    return one(spark, lambda c: wall_time_to_utc(c, "America/New_York"), value)


def test_eastern_stamps(spark):
    assert stamp(spark, "20250115120000.0") == dt.datetime(2025, 1, 15, 17, 0)
    assert stamp(spark, "20250715120000") == dt.datetime(2025, 7, 15, 16, 0)
    # The repeated autumn hour takes the later instant.
    assert stamp(spark, "20251102013000.0") == dt.datetime(2025, 11, 2, 6, 30)
    # A time in the spring gap is shifted forward.
    assert stamp(spark, "20250309023000.0") == dt.datetime(2025, 3, 9, 7, 30)
    assert stamp(spark, "2025") is None
    assert stamp(spark, None) is None
