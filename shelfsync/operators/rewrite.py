"""Record rewrites for export: control fields, identifiers, classification and value cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.config import DEFAULT, SiteConfig
from shelfsync.functions.marc import datafield, fields, subfield, values

BLANK = r"(?U)^\s*$"


def strip_control_fields(records: DataFrame) -> DataFrame:
    """Remove control fields 001 and 005 (others, such as 008, stay)."""
    return records.withColumn("controlfields",
                              F.filter("controlfields", lambda c: ~c["tag"].isin("001", "005")))


def rekeyed_datafields(datafields: Column, id_col: Column, prefix: Column) -> Column:
    """035s rewritten for export, then one 035 with $a = prefix + id appended.

    In each 035 that has a $a, its first $a value v moves to a new $z and $a becomes
    L + id + 'X', L being v's first character if it is an upper-case letter A-Z.
    An 035 without $a stays as it is.
    """
    def rewrite(f):
        subs = f["subfields"]
        a_pos = F.array_position(F.transform(subs, lambda s: s["code"]), F.lit("a"))
        v = F.get(subs, (a_pos - 1).cast("int"))["value"]
        lead = F.when(F.substring(v, 1, 1).rlike("^[A-Z]$"), F.substring(v, 1, 1)).otherwise(F.lit(""))
        new_a = F.concat(lead, id_col.cast("string"), F.lit("X"))
        replaced = F.transform(subs, lambda s, i: F.when(i == a_pos - 1, s.withField("value", new_a)).otherwise(s))
        moved = F.concat(replaced, F.array(subfield("z", v)))
        return F.when((f["tag"] == "035") & (a_pos > 0), f.withField("subfields", moved)).otherwise(f)

    own = datafield("035", F.array(subfield("a", F.concat(prefix, id_col.cast("string")))))
    return F.concat(F.transform(datafields, rewrite), F.array(own))


def rekey_identifiers(records: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    prefix = F.when(F.col("record_type") == "bib", F.lit(config.bib_prefix)).otherwise(F.lit(config.auth_prefix))
    return records.withColumn("datafields", rekeyed_datafields(F.col("datafields"), F.col("id"), prefix))


def heading_types_map(config: SiteConfig = DEFAULT) -> Column:
    return F.create_map(*[F.lit(x) for pair in config.heading_types for x in pair])


def classification(record_type: Column, datafields: Column, config: SiteConfig = DEFAULT) -> Column:
    """The 980$a values a record gets, in order.

    Bibs: BIB. Authorities: AUTHORITY, then the heading's type (first field with a heading
    tag). A 150 is GEOGRAPHIC if its ind1 is '9' or no 035$a starts with the thesaurus
    prefix. A 110 with a $9 equal to 'ms' also gets MEMBER. No heading: AUTHORITY only.
    """
    tags = [t for t, _ in config.heading_types]
    heading = F.get(fields(tags, datafields), 0)
    htag = heading["tag"]
    thesaurus = F.exists(values("035", "a", datafields),
                         lambda v: F.coalesce(v.startswith(config.thesaurus_prefix), F.lit(False)))
    geo150 = (heading["ind1"] == "9") | ~thesaurus
    htype = F.when((htag == "150") & geo150, F.lit("GEOGRAPHIC")).otherwise(F.element_at(heading_types_map(config), htag))
    member = (htag == "110") & F.exists(heading["subfields"], lambda s: F.coalesce(
        (s["code"] == "9") & (s["value"] == "ms"), F.lit(False)))
    auth = F.concat(F.array(F.lit("AUTHORITY")),
                    F.when(heading.isNotNull(), F.array(htype)).otherwise(F.array().cast("array<string>")),
                    F.when(member, F.array(F.lit("MEMBER"))).otherwise(F.array().cast("array<string>")))
    return F.when(record_type == "bib", F.array(F.lit("BIB"))).otherwise(auth)


def classified_datafields(datafields: Column, labels: Column) -> Column:
    """Write the 980 labels: the first goes into the first 980's $a (added if there is no 980),
    the others are appended as new 980 fields."""
    tags = F.transform(datafields, lambda f: f["tag"])
    pos = F.array_position(tags, F.lit("980"))
    first = F.get(labels, 0)

    def set_a(f):
        subs = f["subfields"]
        a_pos = F.array_position(F.transform(subs, lambda s: s["code"]), F.lit("a"))
        replaced = F.transform(subs, lambda s, i: F.when(i == a_pos - 1, s.withField("value", first)).otherwise(s))
        return f.withField("subfields", F.when(a_pos > 0, replaced).otherwise(F.concat(subs, F.array(subfield("a", first)))))

    updated = F.transform(datafields, lambda f, i: F.when(i == pos - 1, set_a(f)).otherwise(f))
    head = F.when(pos > 0, updated).otherwise(F.concat(datafields, F.array(datafield("980", F.array(subfield("a", first))))))
    rest = F.transform(F.slice(labels, 2, F.size(labels)), lambda v: datafield("980", F.array(subfield("a", v))))
    return F.concat(head, rest)


def classify_records(records: DataFrame, config: SiteConfig = DEFAULT,
                     classify_on: str = "datafields") -> DataFrame:
    """Add the 980 classification fields. ``classify_on`` names the column holding the fields
    the test looks at (the original 035s, before rekeying)."""
    labels = classification(F.col("record_type"), F.col(classify_on), config)
    return records.withColumn("datafields", classified_datafields(F.col("datafields"), labels))


def is_tombstone(datafields: Column | None = None) -> Column:
    datafields = F.col("datafields") if datafields is None else datafields
    """A tombstone carries 980$a = DELETED in its first 980."""
    from shelfsync.functions.marc import first_value
    return first_value("980", "a", datafields) == "DELETED"


def cleaned_datafields(datafields: Column, for_diff: bool = False) -> Column:
    """Drop blank unlinked subfields (null, empty or Unicode white space), then fields left
    empty; indicator '_' becomes ' '. Values such as '---' stay. ``for_diff`` also drops
    subfields without a value (unresolved links)."""
    def keep(s):
        # Most values start with a visible ASCII character, which settles it without the pattern.
        visible = (s["value"] >= "!") & (s["value"] < "\u007f")
        blank = s["value"].isNull() | (~visible & s["value"].rlike(BLANK))
        k = s["xref"].isNotNull() | ~blank
        if for_diff:
            k = k & s["value"].isNotNull()
        return k

    def fix_ind(x):
        return F.when(x == "_", F.lit(" ")).otherwise(x)

    cleaned = F.transform(datafields, lambda f: f.withField("subfields", F.filter(f["subfields"], keep))
                          .withField("ind1", fix_ind(f["ind1"])).withField("ind2", fix_ind(f["ind2"])))
    return F.filter(cleaned, lambda f: F.size(f["subfields"]) > 0)


def clean_values(records: DataFrame, for_diff: bool = False) -> DataFrame:
    return records.withColumn("datafields", cleaned_datafields(F.col("datafields"), for_diff))


def transform_auths(auths: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Export rewrite of authorities: strip 001/005, rekey 035s, classify (not tombstones).

    Classification looks at the original 035s."""
    out = strip_control_fields(auths).withColumn("_orig", F.col("datafields"))
    out = rekey_identifiers(out, config)
    labels = classification(F.col("record_type"), F.col("_orig"), config)
    out = out.withColumn("datafields", F.when(is_tombstone(F.col("_orig")), F.col("datafields"))
                         .otherwise(classified_datafields(F.col("datafields"), labels)))
    return out.drop("_orig")
