"""The corpus operators on small tables, against plain statements of what they find.

All texts, keys, numbers and addresses are made up for these tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from shelfsync.llm import byte_pairs, near_dedup
from shelfsync.llm.components import components
from shelfsync.llm.decontaminate import mark_benchmark_text
from shelfsync.llm.language_model import score_texts
from shelfsync.llm.line_dedup import drop_repeated_lines
from shelfsync.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from shelfsync.llm.personal_data import find_personal_data
from shelfsync.llm.quality import COMMON_WORDS, judge_quality
from shelfsync.llm.secret_scan import scan_secrets, trigram_query
from shelfsync.llm.toxicity import score_toxicity
from shelfsync.llm.url_filter import judge_urls

WORDS = [f"{a}{b}" for a in ("ka", "mo", "Ti", "ré", "zu") for b in ("n", "ll", "st", "va", "ö", "ch", "pp")]
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = [None, "", " \n\t", "x", "x", "é" * 3000, "word " * 30_000, "\x00\n\n7"]


def table(spark, texts):
    """Documents with ids from 0; the last one is there twice, and one more has no id."""
    rows = [(i, text, "en") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None)] if rows else [],
                                 "doc_id long, text string, lang string")


def prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def test_lines_of_many_documents_go(spark):
    texts = [f"Own {i}\n  Shared Line\t\n\nshared line" if i < 3 else f"own {i}\nShared É line" for i in range(5)]
    got = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "n_lines long, text string"), min_docs=3)
    assert sorted((r.text, r.n_lines, r.n_dropped) for r in got.collect()) == sorted(
        [(f"Own {i}\n", 4, 2) for i in range(3)] + [(texts[i], 2, 0) for i in (3, 4)])


def test_token_ids_equal_the_vocabularys_own_tokenizer(spark):
    own = tiktoken.Encoding("own", pat_str=byte_pairs.PRE_TOKENS, special_tokens={},
                            mergeable_ranks={t: i for i, t in enumerate(byte_pairs.read_ranks(RANKS))})
    texts = [*ODD, "it's WE'LL 12345 日本語 😀\r\n  end ", "<|endoftext|>", prose(1, 500)]
    for row in byte_pairs.decode(byte_pairs.encode(table(spark, texts), RANKS), RANKS).collect():
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.token_ids == own.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_trigram_queries_follow_from_patterns():
    assert trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]
    assert trigram_query("[0-9a-f]+") == []
    assert trigram_query("(abc|xyz)+d?") == []
    assert trigram_query("(?:abc|xyz)[0-9]") == [[frozenset({"abc"}), frozenset({"xyz"})]]


def test_secrets_and_their_places(spark):
    texts = ["é token = 'abcdef' password:abc", "secret=token:abcdefgh", "AKIA" + "A" * 16 + " AKIA7", "f" * 24 + " " + "f" * 23,
             "g" + "0" * 30, *ODD]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in scan_secrets(table(spark, texts)).collect()}
    assert got == {None: [], 0: [("assign", 2, 17)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 0, 24)],
                   4: [("hex", 1, 31)], **{i: [] for i in range(5, len(texts))}}


def test_personal_data_and_its_places(spark):
    texts = ["a@b.co.x@d.com_foo@x.org", "1.2.3.4.5 300.1.2.3 1.2.3.256", "4111 1111-11111111 4111111111111112",
             "é +1 (988) 555-1234. +12", "10.0.0.1 0.0.0.0 010.00.256.1", "a" * 50_000, "9" * 50_000, *ODD]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal] for r in find_personal_data(table(spark, texts)).collect()}
    assert got == {None: [], 0: [("email", 0, 8), ("email", 9, 24)], 1: [("ip", 0, 7)], 2: [], 3: [("phone", 2, 19)],
                   4: [("ip", 0, 8), ("ip", 9, 16)], **{i: [] for i in range(5, len(texts))}}


def test_context_shows_further_identifiers(spark):
    # Valid card numbers follow "card no" in ten texts; the last one there has a mistyped digit.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "4222222222222220", "5105105105105100",
             "5555555555554444", "4000056655665556", "4242424242424242", "5200828282828210", "4000002500003155"]
    texts = [f"paid by card no {card} today" for card in [*cards, "4111111111111110"]] + ["room no 4111111111111110"]
    got = {r.doc_id: [s.kind for s in r.personal] for r in find_personal_data(table(spark, texts)).collect()}
    assert got[10] == ["context"] and got[11] == []


def test_context_shows_addresses_without_digits(spark):
    # Made-up addresses; the last one's domain has a letter that the known format lacks.
    names = ["ann", "bob", "cleo", "dan", "eve", "finn", "gus", "jane"]
    texts = [f"please write to {name}@{'mäil' if name == 'jane' else 'mail'}.example today" for name in names]
    got = {r.doc_id: [s.kind for s in r.personal] for r in find_personal_data(table(spark, texts)).collect()}
    assert got == {None: [], **{i: ["email"] for i in range(7)}, 7: ["context"]}


def test_quality_counts(spark):
    texts = [*ODD, prose(2, 80), "a b c d a b c\n# $x\na b c d a b c", prose(3, 300) + "\nsame line\nsame line"]
    for row in judge_quality(table(spark, texts)).collect():
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(words, words[1:], words[2:]))
        often = {run for run in set(runs) if runs.count(run) > 1} if len(runs) < 2000 else set(runs)
        covered = {at + k for at, run in enumerate(runs) if run in often for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.kept and row.base_failed)


def test_texts_unlike_their_language_are_rejected(spark):
    chosen = random.Random(6)

    def english(count, often=0.4):
        return " ".join(chosen.choice(COMMON_WORDS["en"]) if chosen.random() < often else "".join(
            chosen.choices("abcdefghij", k=5)) for _ in range(count))
    good = [english(400) for _ in range(40)] + [english(60) for _ in range(40)]
    bad = [english(200).upper(), " ".join(f"{n}" for n in range(300)), english(300, often=0.0)]
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(table(spark, good + bad)).collect()}
    assert [got[at] for at in range(len(good + bad))] == [(False, True)] * len(good) + [(False, False)] * len(bad)


def test_url_rules_and_block_list(spark):
    cases = {"http://A.Example.ORG/en/12?x": "block", "https://example.org/fr/": "allow", "http://x.com/de/1": "block",
             "https://www.listed.net/a/?utm_source=f#top": "block", "http://listed.net/b": "allow", "listed.net/a": "allow",
             "http://myexample.org/es/": "allow"}
    pages = spark.createDataFrame([(url, "kept") for url in [*cases, None]], "url string, page string")
    listed = spark.createDataFrame([("http://listed.net/a",), (None,)], "url string")
    got = {r.url: r.verdict for r in judge_urls(pages, listed).collect()}
    assert got == {**cases, None: "allow"}


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults mark the toxic texts; identity terms stand in both kinds, oftener in toxic ones.
    texts = [prose(i, 40) + (" blorb snarg" if i % 4 == 0 else "") + (" muslims" if i % 4 == 0 or i % 7 == 0 else "")
             for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 300)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(table(spark, [*texts, "muslims", "christians", None]), labels).collect()}
    assert all((got[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert got[400] == pytest.approx(got[401], abs=0.05)
    assert 0 <= got[402] <= 1


def test_benchmark_passages(spark):
    item = " ".join(WORDS[:14])
    texts = [f"before {item.upper().replace('É', 'é').replace('Ö', 'ö')}, after", "x " + " ".join(WORDS[:9]), "... Short item!",
             " ".join(WORDS[2:12]) + " " + prose(5, 20), *ODD]
    benchmark = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (None, "...")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in mark_benchmark_text(table(spark, texts), benchmark).collect()}
    assert got == {None: (0, []), 0: (14, ["1"]), 1: (0, []), 2: (2, ["2"]), 3: (10, ["1"]),
                   **{i: (0, []) for i in range(4, len(texts))}}


def test_passages_equal_a_search_word_by_word(spark):
    chosen = random.Random(9)
    items = [" ".join(chosen.choices(["the", "of", *WORDS[:6]], k=chosen.choice([3, 12, 25]))) for _ in range(12)]
    texts = [" ".join(chosen.choice([prose(at, 5), " ".join(chosen.choice(items).split()[:chosen.choice([9, 10, 25])]), "the of the"])
                      for _ in range(6)) for at in range(60)] + ["the " * 500, *ODD]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = {}
    for at, own in enumerate(map(words, texts)):
        hit, found = set(), set()
        for number, item in enumerate(map(words, items)):
            length = min(10, len(item))
            windows = {tuple(item[k:k + length]) for k in range(len(item) - length + 1)}
            places = [k for k in range(len(own) - length + 1) if tuple(own[k:k + length]) in windows]
            hit |= {k + more for k in places for more in range(length)}
            found |= {str(number)} if places else set()
        expected[at] = (len(own), len(hit), sorted(found))
    docs = table(spark, texts).selectExpr("*", "lang AS doc", "lang AS places", "lang AS near", "lang AS word")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = mark_benchmark_text(docs, benchmark).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected
    assert {(r.doc, r.places, r.near, r.word) for r in got} == {("en",) * 4}


def test_likelihood_of_known_and_new_texts(spark):
    texts = ["a b a b a b a b c", "A b", "new words a", *ODD]
    docs = table(spark, texts)
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id").isin(1, 2)).collect()}
    trained = [t for i, t in enumerate(texts) if i not in (1, 2)] + [texts[-1], "no id"]
    tokens = [w for text in trained for w in [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "\n"]]
    scale = len(tokens) + 0.5 * (len(set(tokens)) + 1)
    assert got[1].train_tokens == len(tokens) and (got[2].n_tokens, got[2].n_known) == (4, 2)
    assert got[1].base_score == pytest.approx(sum(math.log10((tokens.count(w) + 0.5) / scale) for w in ("a", "b", "\n")))
    assert got[1].score > got[1].base_score  # "a b" is a frequent pair


def test_likelihood_counts_every_pair(spark):
    texts = [prose(i, 30) + f" own{i % 9} own{i % 7}" for i in range(60)] + [*ODD, "never seen", "kan never kan"]
    docs = table(spark, texts)
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("T", "t")), "\n"] for t in texts]
    trained = [tokens[i] for i in range(len(texts) - 1) if i % 5] + [["no", "id", "\n"]]
    words = Counter(w for text in trained for w in text)
    pairs = Counter(pair for text in trained for pair in zip(text, text[1:]))
    chance = {w: (words[w] + 0.5) / (words.total() + 0.5 * (len(words) + 1)) for text in [*tokens, *trained] for w in text}

    def after(a, b):
        if pairs[a, b]:
            return (pairs[a, b] - 0.75) / words[a]
        followers = [w for first, w in pairs if first == a]
        return chance[b] * (0.75 * len(followers) / words[a] / (1 - sum(chance[w] for w in followers)) if followers else 1)

    held_out = (F.col("doc_id") % 5 == 0) | (F.col("doc_id") == len(texts) - 1)
    for row in score_texts(docs, held_out).where("doc_id IS NOT NULL").collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(words[w] > 0 for w in own))
        assert row.score == pytest.approx(math.log10(chance[own[0]]) + sum(math.log10(after(*p)) for p in zip(own, own[1:])))


@pytest.mark.parametrize("block_docs", [near_dedup.BLOCK_DOCS, 2])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block_docs):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block_docs)  # small blocks make most buckets large ones
    chosen, texts = random.Random(7), []
    for group in range(12):
        words = prose(group, 60).split()
        for _ in range(6):
            copy = list(words)
            for at in chosen.sample(range(60), chosen.randrange(0, 8)):
                copy[at] = chosen.choice(WORDS)
            texts.append(" ".join(copy))
    texts += ODD
    sets = [set(zip(w, w[1:])) if len(w) > 1 else set(w) for w in (
        re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts)]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    docs = table(spark, texts)
    got = near_duplicate_groups(docs, shingle_words=2).where("doc_id IS NOT NULL").collect()
    assert {(r.doc_id, r.component_id, r.n_shingles) for r in got} == {(i, r, len(sets[i])) for i, r in enumerate(root)}
    kept = drop_near_duplicates(docs, shingle_words=2).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(set(root))


def test_texts_with_the_same_id_are_judged_apart(spark):
    rows = [(1, prose(1, 60)), (2, prose(1, 60)), (2, prose(2, 60)), (3, prose(2, 60)), (3, prose(3, 60))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [rows[0], rows[2], rows[4]]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 130)}


@pytest.mark.parametrize("operator", [
    drop_repeated_lines, near_duplicate_groups, drop_near_duplicates, scan_secrets, find_personal_data, judge_quality,
    lambda docs: score_texts(docs, F.lit(False)), lambda docs: byte_pairs.encode(docs, RANKS),
    lambda docs: score_toxicity(docs, docs.select("doc_id", F.lit(1).alias("toxic"))),
    lambda docs: mark_benchmark_text(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables_give_empty_tables(spark, operator):
    assert operator(table(spark, [])).collect() == []
