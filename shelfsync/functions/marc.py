"""Accessors for MARC fields held as ordered arrays of structs.

These build Spark ``Column`` expressions (higher-order array functions), so record-level
logic runs inside the JVM without exploding records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(tag: str | Iterable[str], datafields: str | Column = "datafields") -> Column:
    """All data fields with the tag (or any of the tags), in record order."""
    tags = [tag] if isinstance(tag, str) else list(tag)
    if len(tags) == 1:
        return F.filter(_col(datafields), lambda f: f["tag"] == F.lit(tags[0]))
    return F.filter(_col(datafields), lambda f: f["tag"].isin(tags))


def first_field(tag: str, datafields: str | Column = "datafields") -> Column:
    """First field with the tag, or null."""
    return F.get(fields(tag, datafields), 0)


def field_values(field: Column, code: str | Iterable[str]) -> Column:
    """Values of the subfields of one field with the code(s), in order (nulls kept)."""
    codes = [code] if isinstance(code, str) else list(code)
    subs = F.filter(field["subfields"], lambda s: s["code"].isin(codes))
    return F.transform(subs, lambda s: s["value"])


def values(tag: str, code: str, datafields: str | Column = "datafields") -> Column:
    """Every ``tag$code`` value in record order, like the catalogue's get_values."""
    return F.flatten(F.transform(fields(tag, datafields), lambda f: field_values(f, code)))


def values_multi(tag: str, codes: Iterable[str], datafields: str | Column = "datafields") -> Column:
    """All ``tag$c1`` values, then all ``tag$c2`` values, and so on."""
    parts = [values(tag, c, datafields) for c in codes]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def first_value(tag: str, code: str, datafields: str | Column = "datafields") -> Column:
    """First non-null ``tag$code`` of the first field with the tag, or ''."""
    first = first_field(tag, datafields)
    vals = F.filter(field_values(first, code), lambda v: v.isNotNull())
    return F.coalesce(F.get(vals, 0), F.lit(""))


def any_value_in(tag: str, code: str | None, allowed: Column, datafields: str | Column = "datafields") -> Column:
    """True if some subfield value of a ``tag`` field (any code when ``code`` is None) is in ``allowed``."""
    def field_hit(f):
        subs = f["subfields"] if code is None else F.filter(f["subfields"], lambda s: s["code"] == F.lit(code))
        return F.exists(subs, lambda s: F.array_contains(allowed, s["value"]))
    return F.exists(fields(tag, datafields), field_hit)


def controlfield_value(tag: str, controlfields: str | Column = "controlfields") -> Column:
    """Value of the first control field with the tag, or null."""
    hit = F.filter(_col(controlfields), lambda c: c["tag"] == F.lit(tag))
    return F.get(hit, 0)["value"]


def subfield(code: str | Column, value: str | Column, xref: Column | None = None) -> Column:
    return F.struct(
        (F.lit(code) if isinstance(code, str) else code).alias("code"),
        (F.lit(value) if isinstance(value, str) else value).alias("value"),
        (xref if xref is not None else F.lit(None).cast("bigint")).alias("xref"),
    )


def datafield(tag: str | Column, subfields: Column, ind1: str | Column = " ", ind2: str | Column = " ") -> Column:
    def lit(x):
        return F.lit(x) if isinstance(x, str) else x
    return F.struct(lit(tag).alias("tag"), lit(ind1).alias("ind1"), lit(ind2).alias("ind2"),
                    subfields.alias("subfields"))



def field_links(field: Column) -> Column:
    """Authority ids a field links, in order, each once: a field written out carries one $0 per
    authority, however many of its subfields take their value from it."""
    return F.array_distinct(F.transform(F.filter(field["subfields"], lambda s: s["xref"].isNotNull()),
                                        lambda s: s["xref"]))


def field_text(field: Column, link_prefix: str | None = None) -> Column:
    """Unambiguous text key of a field: tag, indicators and ordered (code, value) pairs.

    Each authority the field links contributes a trailing ``$0`` (prefixed with
    ``link_prefix`` if given). Used to compare fields between the catalogue and its copy.
    """
    pairs = F.transform(field["subfields"], lambda s: F.array(s["code"], s["value"]))
    link = F.transform(
        field_links(field),
        lambda x: F.array(F.lit("0"), F.concat(F.lit(link_prefix or ""), x.cast("string"))),
    )
    return F.to_json(F.struct(field["tag"].alias("t"), field["ind1"].alias("i1"),
                              field["ind2"].alias("i2"), F.concat(pairs, link).alias("s")))
