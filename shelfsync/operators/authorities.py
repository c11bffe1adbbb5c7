"""Resolving authority links of bibs and deferring records whose links cannot be resolved.

A linked subfield holds an authority id (``xref``) and no value; its value is the same
code's value in the authority's heading. Resolution runs on narrow link rows, never on
whole records: links are exploded, joined to heading values on (xref, code), and the
resolved values are folded back into each record in one join on the record key.
Hot authorities (one corporate body is linked from a tenth of all bibs) are looked up through
``salted_lookup``, so the links of one authority are split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.config import DEFAULT, SiteConfig
from shelfsync.functions.unicode import nfd_keys
from shelfsync.session import salted_lookup

KEY = ["record_type", "id"]


def heading_values(auths: DataFrame) -> DataFrame:
    """(auth_id, code, value, found): per authority, the first value of each code in its heading
    (the first field whose tag starts with '1'). Authorities without a heading give no rows.

    Computed inside each authority row, so building the lookup needs no shuffle.
    """
    subs = F.get(F.filter("datafields", lambda f: f["tag"].startswith("1")), 0)["subfields"]
    heading = auths.select(F.col("id").alias("auth_id"), subs.alias("subs")).filter(F.col("subs").isNotNull())
    codes = F.filter(F.array_distinct(F.transform("subs", lambda s: s["code"])), lambda c: c.isNotNull())
    firsts = F.transform(codes, lambda c: F.struct(
        c.alias("code"), F.get(F.filter("subs", lambda s: s["code"] == c), 0)["value"].alias("value")))
    return (heading.select("auth_id", F.explode(firsts).alias("p"))
            .select("auth_id", F.col("p.code").alias("code"), F.col("p.value").alias("value"))
            .withColumn("found", F.lit(True)))


def linked_subfields(records: DataFrame) -> DataFrame:
    """Long form of the linked subfields: record_type, id, field_pos, sub_pos, tag, code, xref."""
    f = records.select(*KEY, F.posexplode("datafields").alias("field_pos", "f"))
    f = f.filter(F.exists("f.subfields", lambda s: s["xref"].isNotNull()))
    s = f.select(*KEY, "field_pos", F.col("f.tag").alias("tag"), F.posexplode("f.subfields").alias("sub_pos", "s"))
    return s.filter(F.col("s.xref").isNotNull()).select(
        *KEY, "field_pos", "sub_pos", "tag", F.col("s.code").alias("code"), F.col("s.xref").alias("xref"))


def resolve_links(records: DataFrame, auths: DataFrame) -> DataFrame:
    """Each linked subfield with its resolved value (null if the authority, its heading or
    the code is missing) and ``found`` (false when it cannot be resolved)."""
    hv = heading_values(auths).withColumnRenamed("auth_id", "xref")
    links = linked_subfields(records)
    return (salted_lookup(links, hv, ["xref", "code"], KEY + ["field_pos", "sub_pos"])
            .withColumn("found", F.coalesce(F.col("found"), F.lit(False))))


def unresolved_counts(records: DataFrame, auths: DataFrame) -> DataFrame:
    """Per record with links: the number of linked subfields that cannot be resolved."""
    return resolve_links(records, auths).groupBy(*KEY).agg(
        F.count_if(~F.col("found")).cast("int").alias("n_unresolved"))


def stale_headings(copies: DataFrame, auths: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Links of published records that no longer show their authority's heading.

    ``copies`` has record_type, id and t_datafields. Returns record_type, id, auth_id and status:
    'missing' if the authority or its heading is gone, 'stale' if a subfield differs, under
    Unicode NFD, from the heading's first value of the same code. Fields are compared in their
    own row, so only the headings are joined.
    """
    prefix = config.auth_prefix
    zero = F.get(F.filter("f.subfields", lambda s: s["code"] == "0"), 0)["value"]
    linked = F.when(zero.startswith(prefix), F.substring(zero, len(prefix) + 1, 1 << 30))
    fields = (copies.select(*KEY, F.explode("t_datafields").alias("f"))
              .withColumn("auth_id", F.when(linked.rlike(r"^[+-]?[0-9]+$"), linked.try_cast("bigint")))
              .filter(F.col("auth_id").isNotNull())
              .select(*KEY, "auth_id", *_codes_and_values(F.col("f.subfields"), "codes", "shown")))
    heading = F.get(F.filter("datafields", lambda f: f["tag"].startswith("1")), 0)["subfields"]
    headings = (auths.select(F.col("id").alias("auth_id"), heading.alias("subs")).filter(F.col("subs").isNotNull())
                .select("auth_id", *_codes_and_values(F.col("subs"), "heading_codes", "heading_values"),
                        F.lit(True).alias("found")))
    joined = salted_lookup(fields, headings, ["auth_id"], KEY)
    differs = F.zip_with("codes", "shown", lambda code, value: F.coalesce(
        F.get("heading_values", (F.array_position("heading_codes", code) - 1).cast("int")) != value, F.lit(False)))
    return (joined.groupBy(*KEY, "auth_id")
            .agg(F.bool_or(F.coalesce("found", F.lit(False))).alias("found"),
                 F.bool_or(F.coalesce(F.array_contains(differs, True), F.lit(False))).alias("differs"))
            .filter("NOT found OR differs")
            .select(*KEY, "auth_id", F.when(F.col("found"), "stale").otherwise("missing").alias("status")))


def _codes_and_values(subfields: Column, codes: str, values: str) -> list[Column]:
    return [F.transform(subfields, lambda s: s["code"]).alias(codes),
            nfd_keys(F.transform(subfields, lambda s: s["value"])).alias(values)]


def _slot(field_pos: Column, sub_pos: Column) -> Column:
    """One integer per (field position, subfield position) of a record."""
    return field_pos.cast("bigint") * F.lit(1 << 24) + sub_pos.cast("bigint")


def link_values_by_record(resolved: DataFrame) -> DataFrame:
    """Per record: map slot -> value (see ``_slot``), and the number of unresolved links."""
    return resolved.groupBy(*KEY).agg(
        F.map_from_entries(F.collect_list(F.struct(_slot(F.col("field_pos"), F.col("sub_pos")),
                                                   F.col("value")))).alias("link_values"),
        F.count_if(~F.col("found")).cast("int").alias("n_unresolved"))


def fill_links(records: DataFrame, auths: DataFrame) -> DataFrame:
    """Records with every linked subfield's value filled from its authority heading.

    Adds ``n_unresolved`` (0 when every link resolved). Unresolved links keep a null value.
    """
    per_record = link_values_by_record(resolve_links(records, auths))
    joined = records.join(per_record, KEY, "left")

    def fill(f, fp):
        return F.when(F.exists(f["subfields"], lambda s: s["xref"].isNotNull()), f.withField("subfields", F.transform(
            f["subfields"],
            lambda s, sp: F.when(s["xref"].isNotNull(), s.withField(
                "value", F.element_at(F.col("link_values"), _slot(fp, sp))))
            .otherwise(s)))).otherwise(f)

    filled = F.when(F.col("link_values").isNull(), F.col("datafields")).otherwise(
        F.transform("datafields", lambda f, fp: fill(f, fp)))
    return (joined.withColumn("datafields", filled)
            .withColumn("n_unresolved", F.coalesce(F.col("n_unresolved"), F.lit(0)))
            .drop("link_values"))


def defer_unresolved(filled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split link-filled records into (ready, deferred); deferred ones go to the backlog
    instead of being submitted. Whole-file exports keep them."""
    return filled.filter(F.col("n_unresolved") == 0), filled.filter(F.col("n_unresolved") > 0)
