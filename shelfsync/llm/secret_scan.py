"""Secret scans: a trigram index picks the documents that each rule's pattern can match."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import product
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.joins import blocked_filter, with_possible
from shelfsync.llm.spans import find_spans, in_order, no_spans, only
from shelfsync.session import materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``valid`` is a pattern that a match must also fit as a whole, or is dropped."""

    kind: str
    pattern: str
    valid: str = ""


# Assigned credentials, access key ids and long hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
         r"""(?is)^[a-z_]+["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Keys and tokens that common services issue with a fixed beginning.
ISSUED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def scan_secrets(docs: DataFrame, rules: Iterable[Rule] = BASE_RULES + ISSUED_RULES) -> DataFrame:
    """Add ``secrets``: the spans of all rules' matches, by start and then by the rules' order.

    ``docs`` has doc_id, text and any other columns; the whole text is read, null as empty. The
    index holds, per document, which of the trigrams that any rule needs occur in it in either
    case. A rule is tried on the documents that satisfy its trigram query; a rule that needs no
    trigram is tried on all. Repeated ids may only add documents to try. An existing column
    called secrets is replaced.
    """
    rules = list(rules)
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for clause in query for every in clause for t in every})
    names = [c for c in docs.columns if c != "secrets"]
    docs = docs.select(*names)
    if trigrams:
        candidates = materialize(_candidates(trigram_postings(docs, trigrams), queries))
        marked = with_possible(docs, F.xxhash64("doc_id"), blocked_filter(candidates, F.col("_doc")), "_possible")
        met = (marked.where("_possible").withColumn("_doc", F.xxhash64("doc_id")).join(candidates, "_doc", "left")
               .select(*names, "_kinds"))
        docs = marked.where("NOT _possible").select(*names, F.array().cast("array<string>").alias("_kinds")).union(met)
    text = F.coalesce("text", F.lit(""))
    found = []
    for rank, rule in enumerate(rules):
        spans = find_spans(text, rule.pattern, rule.kind, rank)
        if rule.valid:
            spans = only(spans, partial(Column.rlike, other=rule.valid))
        if queries[rule.kind]:
            spans = F.when(F.array_contains("_kinds", rule.kind), spans).otherwise(no_spans())
        found.append(spans)
    return docs.select(*names, in_order(*found).alias("secrets"))


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of the given trigrams: (trigram, _doc), _doc being the hash of doc_id."""
    lowered = docs.select(F.xxhash64("doc_id").alias("_doc"), F.lower("text").alias("lowered"))
    present = F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams))
    return lowered.select("_doc", F.explode(F.array_compact(present)).alias("trigram"))


def _candidates(postings: DataFrame, queries: dict[str, list]) -> DataFrame:
    """Intersect the postings: the kinds of rules whose query each document satisfies."""
    present = postings.groupBy("_doc").agg(F.collect_set("trigram").alias("present"))
    kinds = F.array_compact(F.array(*(
        F.when(_holds(query), F.lit(kind)) for kind, query in queries.items() if query)))
    return present.select("_doc", kinds.alias("_kinds")).where(F.size("_kinds") > 0)


def _holds(query: list) -> Column:
    holds = F.lit(True)
    for clause in query:
        any_of = F.lit(False)
        for every in clause:
            any_of |= F.size(F.array_except(F.array(*map(F.lit, sorted(every))), "present")) == 0
        holds &= any_of
    return holds


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Lower-case trigrams that a text must hold to match: all clauses, in each any set, of it all.

    An empty list says that the pattern needs none.
    """
    clauses, runs = [], {""}

    def close() -> None:
        if runs and all(len(run) >= 3 for run in runs):
            clauses.append([frozenset(run[i:i + 3] for i in range(len(run) - 2)) for run in sorted(runs)])

    for part in parser.parse(pattern):
        strings = _strings([part])
        if strings and len(runs) * len(strings) <= 64:
            runs = {a + b for a, b in product(runs, strings)}
        else:
            close()
            runs = strings or {""}
    close()
    return clauses


def _strings(parts: Iterable) -> set[str]:
    """All strings that the parsed parts can match, in lower case; none if they are many."""
    found = {""}
    for kind, value in parts:
        if kind is parser.LITERAL:
            more = {chr(value).lower()}
        elif kind is parser.SUBPATTERN:
            more = _strings(value[-1])
        elif kind is parser.BRANCH:
            each = [_strings(branch) for branch in value[1]]
            more = set().union(*each) if all(each) else set()
        elif kind is parser.IN and all(k is parser.LITERAL for k, _ in value):
            more = {chr(v).lower() for _, v in value}
        elif kind is parser.MAX_REPEAT and value[:2] == (0, 1):
            more = _strings(value[2])
            more = more and more | {""}
        else:
            more = set()
        if not more or len(found) * len(more) > 64:
            return set()
        found = {a + b for a, b in product(found, more)}
    return found
