"""Source mixing, the filter audit and conversation repair, against plain statements of them.

All texts and conversations are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfsync.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report
from shelfsync.llm.filter_audit import audit_filters
from shelfsync.llm.mixing import mix_documents, plan_mix

_CONV = "conv_id long, turn long, role string, text string, edit string"


def plain_targets(sizes, weights=(1, 2, 3)):
    """Fill the sources step by step; keys in code point order, None last."""
    order = sorted(sizes, key=lambda source: (source is None, (source or "").encode()))
    weight = {source: weights[at % len(weights)] for at, source in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        open_ = [source for source in order if source not in full]
        left = total - sum(3 * sizes[source] for source in full)
        share = left / sum(weight[source] for source in open_) if open_ else 0
        above = {source for source in open_ if weight[source] * share > 3 * sizes[source]}
        if not above:
            return {source: 3 * sizes[source] if source in full else weight[source] * share for source in order}
        full |= above


def test_sources_come_near_their_targets(spark):
    chosen = random.Random(3)
    count = {"big": 900, "é": 300, "a": 250, "": 20, None: 60, "none": 5, "B": 200}
    rows = [(at, source, "w " * (0 if source == "none" else chosen.randrange(1, 40)), "own")
            for at, source in enumerate(source for source, n in count.items() for _ in range(n))]
    rows += [(None, "a", None, "own"), (None, "a", " \n", "own"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    got = plan_mix(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, plan_mix(docs.repartition(7)).collect()))
    sizes, taken = Counter(), Counter()
    for row in got:
        assert row.size == (row.text or "").count("w")
        sizes[row.source] += row.size
        taken[row.source] += row.size * row.copies
    targets = plain_targets(sizes)
    for row in got:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
        rate = targets[row.source] / (sizes[row.source] or math.inf)
        assert row.copies in (math.floor(rate), math.ceil(rate)) and row.copies <= 3
    assert all(taken[source] == pytest.approx(targets[source], rel=0.15) for source in ("big", "é", "a", "B"))
    mixed = Counter(row.doc_id for row in mix_documents(docs).collect())
    assert mixed == Counter({key: n for key, n in sum((Counter({r.doc_id: r.copies}) for r in got), Counter()).items() if n})


def test_filter_audit_equals_running_every_order(spark):
    chosen = random.Random(5)
    rows = [(at, chosen.choice(["x", "y", None]), chosen.choice(["", "p", "q", "pq", "pqr", "r", None, f"own {at}", f"q{at}"]))
            for at in range(150)]
    rows += [rows[3], (None, "x", "only here"), (None, "y", "p")]
    labels = [(at, chosen.randrange(2), chosen.choice([0, 1, None])) for at in range(0, 150, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    known = spark.createDataFrame([*labels, labels[0]], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in audit_filters(
        docs, known, {name.upper(): F.contains("text", F.lit(name)) for name in "pqr"}, repeated="E").collect()}

    def fails(doc_id, text):
        smaller = any(other is not None and (doc_id is None or other < doc_id) and (same or "") == (text or "") for other, _, same in rows)
        return {name.upper() for name in "pqr" if name in (text or "")} | ({"E"} if smaller else set())

    failed = [fails(doc_id, text) for doc_id, _, text in rows]
    good, toxic = ({label[0] for label in labels if label[at] == 1} for at in (1, 2))
    orders = ["".join(order) for order in itertools.permutations("EPQR")]
    removed_by = defaultdict(int)
    expected = {}
    for part, order in itertools.product(["x", "y", ""], orders):
        left = [at for at, row in enumerate(rows) if (row[1] or "") == part]
        everyone = list(left)
        for step, name in enumerate(order, 1):
            gone = [at for at in left if name in failed[at]]
            left = [at for at in left if name not in failed[at]]
            removed_by[part, name] += len(gone)
            expected[part, order, step] = (
                len(left), len(gone), sum(name in failed[at] for at in everyone) - len(gone),
                sum(failed[at] == {name} for at in everyone), sum(rows[at][0] in good for at in gone), sum(rows[at][0] in toxic for at in gone))
    assert set(got) == set(expected)
    for (part, order, step), counts in expected.items():
        row = got[part, order, step]
        assert (row.kept, row.removed, row.redundant, row.unique_fails, row.good_lost, row.toxic_lost) == counts
        assert row.shapley == removed_by[part, order[step - 1]]
    assert audit_filters(docs.limit(0), known, {"P": F.lit(True)}, repeated="E").collect() == []


def plain_repair(kinds, start="", ends=("", "a")):
    """The least (cost, initials) over all edits, by going through the lattice row by row."""
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {start: (0, "")}
    for kind in [*kinds, None]:
        for _ in range(3):  # insertions before the row
            for role, (cost, initials) in list(best.items()):
                new = (cost + 3, initials + "I")
                best[following[role]] = min(best.get(following[role], new), new)
        if kind is None:
            return min(best[end] for end in ends if end in best)
        after = {}
        for role, (cost, initials) in best.items():
            extra = 3 * kind.isupper()
            edits = [("D", 4, role)]
            if kind != "x":
                edits.append(("R", 3 + extra, following[role]))
                if kind.lower() == following[role] or (kind.lower() == "s" and role == ""):
                    edits.append(("K", extra, kind.lower()))
            for initial, price, to in edits:
                new = (cost + price, initials + initial)
                after[to] = min(after.get(to, new), new)
        best = after


def test_cheapest_edits_equal_all_paths():
    for size in range(4):
        for kinds in itertools.product("suaxoUA", repeat=size):
            assert cheapest_edits("".join(kinds), "", ("", "a")) == plain_repair(kinds), kinds
    chosen = random.Random(1)
    for _ in range(300):
        kinds = "".join(chosen.choices("suaxoSUAO", [1, 8, 8, 2, 1, 1, 2, 2, 1], k=chosen.randrange(5, 40)))
        assert cheapest_edits(kinds, "", ("", "a")) == plain_repair(kinds), kinds


def conversation(conv_id, kinds, chosen):
    """Rows of the given kinds (as in plain_repair), with made-up texts."""
    roles = {"s": "system", "u": "user", "a": "assistant", "o": None, "x": "user"}
    return [(conv_id, at, roles[kind.lower()], chosen.choice([None, "", " \n"]) if kind == "x"
             else f"say {at} {'é' * (at % 3)}{'' if kind.isupper() else chosen.choice('.!?')} ", "clash") for at, kind in enumerate(kinds)]


def test_conversations_of_any_length_are_repaired(spark):
    chosen = random.Random(2)
    kinds = {at: "".join(chosen.choices("suaxoUA", [1, 6, 6, 1, 1, 1, 1], k=chosen.randrange(1, 9))) for at in range(60)}
    kinds[60] = "".join(chosen.choice(["ua" * 9, "u", "a", "x", "U", "s"]) for _ in range(700))  # decided piece by piece
    kinds[61] = "ua" * 1000
    rows = [row for conv_id, own in kinds.items() for row in conversation(conv_id, own, chosen)]
    edits = repair_conversations(spark.createDataFrame(rows, _CONV))
    report = {r.conv_id: r for r in repair_report(edits).collect()}
    assert set(report) == set(kinds)
    texts = defaultdict(list)
    for row in edits.collect():
        if row.edit != "D":
            texts[row.conv_id].append(f"{row.new_role}:{row.text or ''}")
    for conv_id, own in kinds.items():
        row = report[conv_id]
        assert (row.cost, row.audit) == plain_repair(own)
        assert (row.gaps, row.duplicate, row.blank, row.truncated) == (0, 0, own.count("x"), sum(map(str.isupper, own)))
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(own.lower().replace("x", "u")))
        assert row.repaired_sha256 == hashlib.sha256("\n".join(texts[conv_id]).encode()).hexdigest()
        roles = "".join(line[0] for line in texts[conv_id])
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"


def test_gaps_repeats_and_missing_turns(spark):
    rows = [(1, None, "system", "Be kind.", ""), (1, 2, "user", "Hi.", ""), (1, 5, "user", "Hi.", ""), (1, 5, "assistant", "Hi.", ""),
            (2, None, "user", "Why?", ""), (None, 1, "assistant", "No", "")]
    got = {r.conv_id: (r.gaps, r.duplicate, r.illegal, r.cost, r.audit) for r in repair_report(
        repair_conversations(spark.createDataFrame(rows, _CONV))).collect()}
    # Turn 5 has two rows, read by role: the repeated question comes last there.
    assert got == {1: (2, 1, 0, 4, "KKKD"), 2: (0, 0, 0, 3, "KI"), None: (0, 0, 0, 4, "D")}
    assert repair_report(repair_conversations(spark.createDataFrame([], _CONV))).collect() == []
    never_null = spark.createDataFrame([(1, 1, "Hm.")], "conv_id long, turn long, text string").withColumn("role", F.lit("user"))
    assert [tuple(r)[-3:-1] for r in repair_conversations(never_null).collect()] == [("K", "user"), ("I", "assistant")]
