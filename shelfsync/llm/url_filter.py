"""URL filters: rules by host and path, and a block list behind a Bloom filter."""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.joins import blocked_filter, spread_join, with_possible
from shelfsync.session import materialize

# (verdict, host, path): a rule holds for its host, all subdomains, and paths that begin with its own.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to each row of ``pages``.

    ``pages`` has url and any other columns, ``blocked`` a column url with the listed pages. The
    longest rule that fits a url decides. Where none fits, a url is blocked if the list has the
    same canonical url: without scheme, leading www., port, fragment, tracking parameters and
    closing slash. A url that is null or has no ``://`` has an empty host and path and is
    allowed. Repeated rows are judged alike. Columns named like the added ones are replaced.

    The Bloom filter lets all listed urls pass, and few others; only these are shuffled, to be
    joined with the list.
    """
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col("url"))
    judged = pages.select(*names, host.alias("host"), path.alias("path"))
    judged = judged.withColumn("_rule", _longest(list(rules))).withColumn("_canonical", canonical_url(F.col("url")))
    listed = materialize(blocked.select(canonical_url(F.col("url")).alias("_canonical")).dropna().distinct())
    marked = with_possible(judged, F.xxhash64("_canonical"), blocked_filter(listed, F.xxhash64("_canonical")), "_possible")
    open_ = marked["_possible"] & F.col("_rule").isNull() & F.col("_canonical").isNotNull()
    asked = marked.where(open_).drop("_possible")
    hits = materialize(asked.groupBy("_canonical").agg(F.count("*").alias("pages"))
                       .join(listed, "_canonical", "left_semi"))
    joined = spread_join(asked, hits.withColumn("_hit", F.lit(True)), ["_canonical"], "pages", names, "left")
    others = marked.where(~open_).drop("_possible").withColumn("_hit", F.lit(None).cast("boolean"))
    verdict = F.coalesce("_rule.verdict", F.when(F.col("_hit"), "block").otherwise("allow"))
    return others.unionByName(joined).select(*names, "host", "path", F.col("_rule.rule").alias("rule"),
                                             verdict.alias("verdict"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to the path, A-Z lower-cased, and the path up to ? or #."""
    begins = F.instr(url, "://")
    rest = F.coalesce(F.when(begins > 0, F.substring(url, begins + 3, F.char_length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def canonical_url(url: Column) -> Column:
    """One spelling for all urls of a page; null for what is no url."""
    host, path = host_and_path(url)
    host = F.regexp_replace(host, r"^www\.|:[0-9]*$|\.$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda part: ~part.rlike(r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)") & (part != ""))
    return F.when(host != "", F.concat(host, F.regexp_replace(path, "/+$", ""), F.when(
        F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise("")))


def _longest(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits the row's host and path, as (rule, verdict)."""
    fits = [F.when(((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
                   F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return reduce(lambda first, then: F.coalesce(first, then), fits, F.lit(None).cast("struct<rule:string,verdict:string>"))
