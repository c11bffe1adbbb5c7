"""Quality rules: plain counts, and how far a text's characters and words are from its language."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.spans import let
from shelfsync.llm.text import WHITE_SPACE

# Frequent words of each language whose shares are compared.
COMMON_WORDS = {
    "en": "the of and to in is that it for was on with as be by this are from or at".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au plus pas".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
# Lower and upper case letters, digits, symbols, sentence marks; whatever is left comes last.
_CLASSES = (r"\p{Ll}+", r"\p{Lu}+", r"\p{Nd}+", r"[#*$%&|<>]+", r"[.,;:!?'\"()-]+")
_SPACES = "[" + "".join(f"\\x{ord(c):02x}" for c in WHITE_SPACE) + "]+"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_ADDED = [*_COUNTS, "base_failed", "class_distance", "word_distance", "kept"]


def judge_quality(docs: DataFrame, common_words: Mapping[str, list[str]] = COMMON_WORDS, min_words: int = 50,
                  max_class_distance: float = 0.2, max_word_distance: float = 0.3,
                  min_chars: int = 200, min_compared_words: int = 100) -> DataFrame:
    """Add counts, distances and the verdict ``kept`` to each document.

    ``docs`` has text, lang and any other columns; a null text has no words. Words are split at
    ASCII white space. Added are n_words, word_chars (characters in words), n_symbols (of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words inside runs of three words that occur again in the text) and base_failed: fewer than
    ``min_words`` words, or more than half of them repeated.

    A language's reference is the mean, over all its documents of ``min_words`` words, of their
    shares of character classes and of common words. class_distance and word_distance are the
    Jensen-Shannon distances (0 to 1) to it. Chance moves the shares of short texts, so the class
    distance may exceed its limit by 1 / sqrt(word_chars). Distances are null, and don't count, in texts of fewer
    than ``min_chars`` characters or ``min_compared_words`` words, and in languages without
    common words or such documents. Columns named like the added ones are replaced.
    """
    names = [c for c in docs.columns if c not in _ADDED]
    common = sorted({word for words in common_words.values() for word in words})
    measured = docs.select(*names, _measures(common, min_words).alias("_own"))
    references = _references(docs.where(F.col("lang").isin(*common_words))
                             .select("lang", _measures(common, min_words, repeats=False).alias("_own")))

    def distance(shares: Column, name: str, enough: Column) -> Column:
        chosen = F.lit(None).cast("double")
        for lang, reference in references.items():
            chosen = F.when(F.col("lang") == lang, _distance(shares, reference[name])).otherwise(chosen)
        return F.when(enough, chosen)

    def compared(own: Column) -> Column:
        return F.struct(
            *(own[name].alias(name) for name in [*_COUNTS, "base_failed"]),
            distance(own["classes"], "classes", own["word_chars"] >= min_chars).alias("class_distance"),
            distance(own["common"], "common", own["n_words"] >= min_compared_words).alias("word_distance"))

    def judged(row: Column) -> Column:
        by_chance = 1 / F.sqrt(F.greatest(row["word_chars"], F.lit(1)))
        close = ((F.coalesce(row["class_distance"], F.lit(0.0)) <= max_class_distance + by_chance)
                 & (F.coalesce(row["word_distance"], F.lit(0.0)) <= max_word_distance))
        return F.struct(*(row[name].alias(name) for name in _ADDED[:-1]), (~row["base_failed"] & close).alias("kept"))

    # One expression holds the whole verdict, so that a filter on it costs one evaluation.
    return (measured.withColumn("_verdict", let(let(F.col("_own"), compared), judged))
            .select(*names, *(F.col("_verdict")[name].alias(name) for name in _ADDED)))


def _measures(common: list[str], min_words: int, repeats: bool = True) -> Column:
    """The counts of the column ``text``, its shares of character classes and of common words.

    Without ``repeats`` the costliest count is left out, and taken as 0.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACES, -1))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "")

    def counts(found: Column) -> Column:
        return F.array(*((F.octet_length(found) - F.octet_length(F.replace(found, F.lit(f" {word} "), F.lit(""))))
                         / len(f" {word} ".encode()) for word in common))

    def raw(own: Column) -> Column:
        marked = F.filter(own, lambda word: word.isin(*common))
        return F.struct(F.size(own).cast("long").alias("words"), (_repeated(own) if repeats else F.lit(0)).cast("long").alias("repeated"),
                        let(F.array_join(own, ""), _left_lengths).alias("left"),
                        let(F.concat(F.lit(" "), F.array_join(marked, "  "), F.lit(" ")), counts).alias("common"))

    def named(own: Column) -> Column:
        left = [own["left"][at] for at in range(len(_CLASSES) + 1)]
        return F.struct(
            own["words"].alias("n_words"), left[0].cast("long").alias("word_chars"),
            (left[3] - left[4]).cast("long").alias("n_symbols"),
            let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
            own["repeated"].alias("n_repeat_words"),
            ((own["words"] < min_words) | (100 * own["repeated"] > 50 * own["words"])).alias("base_failed"),
            F.array(*(F.try_divide(a - b, left[0]) for a, b in zip(left, [*left[1:], F.lit(0)]))).alias("classes"),
            F.transform(own["common"], lambda count: F.try_divide(count, own["words"])).alias("common"))
    return let(let(words, raw), named)


def _left_lengths(characters: Column) -> Column:
    """How many characters are left at first, and after taking away each class in turn."""
    def take(state: Column, kind: Column) -> Column:
        return let(F.regexp_replace(state["left"], kind, F.lit("")), lambda left: F.struct(
            left.alias("left"), F.concat(state["lengths"], F.array(F.char_length(left))).alias("lengths")))
    first = F.struct(characters.alias("left"), F.array(F.char_length(characters)).alias("lengths"))
    return F.aggregate(F.array(*map(F.lit, _CLASSES)), first, take, lambda state: state["lengths"])


def _repeated(words: Column) -> Column:
    """How many words lie in runs of three that occur twice or more, by sorted hashes of the runs."""
    def runs(hashes: Column) -> Column:
        count = F.size(hashes) - 2
        pairs = F.zip_with(F.slice(hashes, 2, count), F.slice(hashes, 3, count), lambda b, c: F.xxhash64(b, c))
        return F.zip_with(F.slice(hashes, 1, count), pairs, lambda a, rest: F.xxhash64(a, rest))

    def places(found: Column) -> Column:
        # A run's hash and place share one number, which sorts faster than a pair; the hash gives
        # up as many bits as the place needs, and equal neighbours are compared in full.
        width = F.ceil(F.log2(F.size(found) + 1)).cast("int")
        keys = F.transform(found, lambda run, at: F.call_function("shiftleft", run, width).bitwiseOR(at.cast("long")))

        def same(a: Column, b: Column) -> Column:
            at = [x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1).cast("int") for x in (a, b)]
            return F.when(F.get(found, at[0]) == F.get(found, at[1]), F.array(*(x + k for x in at for k in range(3))))
        return let(F.sort_array(keys), lambda o: F.flatten(F.array_compact(F.zip_with(
            F.slice(o, 1, F.size(o) - 1), F.slice(o, 2, F.size(o) - 1), same))))

    def counted(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            F.size(F.array_distinct(places(found))))

    return let(F.transform(words, lambda w: F.xxhash64(w)),
               lambda hashes: F.when(F.size(hashes) < 4, 0).otherwise(let(runs(hashes), counted)))


def _references(measured: DataFrame) -> dict[str, dict[str, list[float]]]:
    """Mean shares by language; as many rows as there are languages with common words."""
    shares = F.concat("_own.classes", "_own.common")
    means = (measured.select("lang", F.posexplode(F.when(~F.col("_own.base_failed"), shares)).alias("at", "share"))
             .groupBy("lang", "at").agg(F.avg("share").alias("share")).sort("lang", "at"))
    found: dict[str, list[float]] = {}
    for lang, _, share in means.collect():
        found.setdefault(lang, []).append(share)
    cut = len(_CLASSES) + 1
    return {lang: {"classes": means[:cut], "common": means[cut:]} for lang, means in found.items()}


def _distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance in base 2 between two lists of shares, each with its rest to 1."""
    def gain(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def both(p: Column, q: Column) -> Column:
        return gain(p, q) + gain(q, p)

    rest = F.greatest(1 - F.aggregate(shares, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))
    terms = F.zip_with(F.concat(shares, F.array(rest)),
                       F.array(*map(F.lit, [*reference, max(1 - sum(reference), 0.0)])), both)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))
