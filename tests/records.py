"""Builders of small catalogue rows for the tests."""

from __future__ import annotations

import datetime as dt

from shelfsync import schema as S

UTC = dt.timezone.utc


def sub(code, value=None, xref=None):
    return (code, value, xref)


def field(tag, *subs, ind1=" ", ind2=" "):
    return (tag, ind1, ind2, list(subs))


def record(spark, rows, record_type=None):
    """rows: (id, updated, user, controlfields, datafields)."""
    df = spark.createDataFrame(rows, S.STORED_RECORD)
    if record_type:
        from pyspark.sql import functions as F
        df = df.select(F.lit(record_type).alias("record_type"), *df.columns)
    return df


def ts(*args):
    return dt.datetime(*args)


def fields_of(row):
    """[(tag, ind1, ind2, [(code, value), ...]), ...] in record order."""
    return [(f.tag, f.ind1, f.ind2, [(s.code, s.value) for s in f.subfields]) for f in row.datafields]
