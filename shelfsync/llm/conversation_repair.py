"""Conversation repair: the cheapest edits that make a conversation's roles alternate again.

A conversation is a path through a lattice of (rows read, last role written), and its cheapest
repair a shortest path, found by a search from both ends.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfsync.llm.text import WHITE_SPACE, fingerprint

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_ROLES = {"s": "system", "u": "user", "a": "assistant"}
# The last role written, and which one must follow. A conversation starts with "" and may end
# with "" or "a".
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
# Among this many sound rows in turn, the middle ones are kept in every cheapest repair: changing
# all of any four of them costs more than entering and leaving them with an insertion and a deletion.
_SOUND = ("ua" * 5, "au" * 5)
_PENDING = 256  # rows that wait before such a place is looked for
_BATCH_CHARS = 1 << 22
_ADDED = "fault string, edit string, new_role string, cost long"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """List the edits that turn each conversation into system? (user assistant)+, or into nothing.

    ``turns`` has conv_id, turn, role and text; other columns are left out. A conversation's rows
    are read by turn, nulls first, then by role and text. A row is blank (null, or ASCII white
    space alone), or duplicate (role and text stand in an earlier row), or truncated (the last
    visible character is none of ``.!?``), or has no fault. A role counts by its first letter.

    Blank and duplicate rows are deleted. Others are kept (0), given the role user or assistant
    (3) or deleted (4); a truncated row that stays costs 3 more, and a missing user or assistant
    is inserted without text (3). Of equally cheap repairs the one is taken whose edits' initials,
    written in order, come first in ASCII.

    Returns one row for each edit, in order and side by side in one partition: conv_id, turn, role
    and text as given (null where inserted), fault, edit (K, R, D or I), new_role (null where
    deleted) and cost. Memory follows the rows that wait for a decision, not the conversation.
    """
    last = F.substring(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), -1, 1)
    blank = F.coalesce(F.trim(F.col("text"), F.lit(WHITE_SPACE)), F.lit("")) == ""
    same = Window.partitionBy("conv_id", *fingerprint("role", "text")).orderBy(F.asc_nulls_first("turn"))
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .withColumn("fault", F.when(blank, "blank").when(F.row_number().over(same) > 1, "duplicate")
                           .when(~last.isin(*".!?"), "truncated"))
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))
    given = [StructField(field.name, field.dataType) for field in ordered.schema if field.name != "fault"]  # null if inserted
    return ordered.mapInArrow(_repair, StructType([*given, *StructType.fromDDL(_ADDED)]))


def repair_report(edits: DataFrame) -> DataFrame:
    """Sum up the edits of each conversation, as ``repair_conversations`` returns them.

    Returns conv_id, gaps (turns missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbours, as given, whose roles don't follow each other), cost, audit (the
    edits' initials) and repaired_sha256, of the repaired role:text lines.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = StructType([edits.schema["conv_id"], *StructType.fromDDL(", ".join(f"{name} long" for name in names)),
                         StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    return edits.mapInArrow(_report, schema)


def _moves() -> dict[str, list[tuple[str, str, int, str]]]:
    """For each kind of row the edits (role before, initial, cost, role after); '' is no row.

    A kind is the role's initial, in upper case for a truncated row, or x for one that must go.
    """
    found: dict[str, list[tuple[str, str, int, str]]] = {"": [(a, "I", INSERT, b) for a, b in _NEXT.items()]}
    for kind in "suaxo" "SUAO":
        extra = TRUNCATED if kind.isupper() else 0
        edits = [(a, "D", DELETE, a) for a in _NEXT]
        if kind != "x":
            edits += [(a, "R", REROLE + extra, b) for a, b in _NEXT.items()]
            edits += [(a, "K", extra, b) for a, b in [*_NEXT.items(), ("", "s")] if b == kind.lower()]
        found[kind] = edits
    return found


_MOVES = _moves()


@lru_cache(1 << 14)
def cheapest_edits(kinds: str, start: str, ends: tuple[str, ...]) -> tuple[int, str]:
    """The cost and the initials of the cheapest edits for rows of these kinds.

    ``start`` is the role written before them, ``ends`` are those allowed after them. Two searches,
    from the start and from the ends, go on until no path as cheap as the best one can be missing.
    """
    reached: list[dict[tuple[int, str], int]] = [{(0, start): 0}, {(len(kinds), end): 0 for end in ends}]
    heaps = [[(0, node) for node in side] for side in reached]
    ways: list[dict] = [defaultdict(list), defaultdict(list)]  # equally cheap steps to a node, by side
    best = float("inf")
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heapq.heappop(heaps[back])
        if cost > reached[back][node]:
            continue
        best = min(best, cost + reached[1 - back].get(node, float("inf")))
        for initial, price, following in _steps(kinds, node, back):
            known = reached[back].get(following, float("inf"))
            if cost + price < known:
                reached[back][following] = cost + price
                ways[back][following] = [(initial, node)]
                heapq.heappush(heaps[back], (cost + price, following))
                best = min(best, cost + price + reached[1 - back].get(following, float("inf")))
            elif cost + price == known:
                ways[back][following].append((initial, node))
    met = [node for node, cost in reached[0].items() if cost + reached[1].get(node, float("inf")) == best]
    return int(best), _least_path(met, ways, (0, start))


def _steps(kinds: str, node: tuple[int, str], back: int) -> Iterator[tuple[str, int, tuple[int, str]]]:
    at, role = node
    row = at - back
    for moved, edits in ((0, _MOVES[""]), (1, _MOVES[kinds[row]] if 0 <= row < len(kinds) else [])):
        for before, initial, price, after in edits:
            if (after if back else before) == role:
                yield initial, price, (at - moved if back else at + moved, before if back else after)


def _least_path(met: list, ways: list[dict], node: tuple[int, str]) -> str:
    """The least initials among all cheapest paths, which lead through the nodes where searches met."""
    onward: dict = defaultdict(set)
    for back in (0, 1):
        seen, open_ = set(met), list(met)
        while open_:
            here = open_.pop()
            for initial, other in ways[back][here]:
                onward[here if back else other].add((initial, other if back else here))
                if other not in seen:
                    seen.add(other)
                    open_.append(other)
    initials = []
    while onward.get(node):
        initial, node = min(onward[node])
        initials.append(initial)
    return "".join(initials)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, role, rows, kinds, out, chars, schema = None, "", [], [], [], 0, None

    def decided(count: int, ends: tuple[str, ...]) -> str:
        """Write the edits of the first rows; returns the last role written."""
        written, at = role, 0
        for initial in cheapest_edits("".join(kinds[:count]), role, ends)[1]:
            if initial == "I":
                written = _NEXT[written]
                out.append((conv, None, None, None, None, "I", _ROLES[written], INSERT))
                continue
            row, kind = rows[at], kinds[at]
            at += 1
            extra = TRUNCATED if kind.isupper() else 0
            if initial == "D":
                out.append((*row, "D", None, DELETE))
            elif initial == "K":
                written = kind.lower()
                out.append((*row, "K", row[2], extra))
            else:
                written = _NEXT[written]
                out.append((*row, "R", _ROLES[written], REROLE + extra))
        del rows[:count], kinds[:count]
        return written

    def written_out() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*out), schema)],
                                           schema=schema)
        out.clear()
        return batch

    for batch in batches:
        schema = schema or pa.schema([*batch.schema, ("edit", pa.string()), ("new_role", pa.string()), ("cost", pa.int64())])
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and row[0] != conv:
                decided(len(rows), ("", "a"))
                role = ""
            conv = row[0]
            rows.append(row)
            kinds.append(_kind(row[2], row[4]))
            chars += len(row[3] or "")
            if len(rows) % _PENDING == 0:
                waiting = "".join(kinds)
                place = max(map(waiting.rfind, _SOUND))
                if place >= 0:
                    role = decided(place + 5, (waiting[place + 4],))
            if chars > _BATCH_CHARS and out:
                yield written_out()
                chars = 0
    if rows:
        decided(len(rows), ("", "a"))
    if out:
        yield written_out()


def _kind(role: str | None, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "x"
    initial = role[0] if role and role[0] in _ROLES else "o"
    return initial.upper() if fault == "truncated" else initial


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, report = [], None
    for batch in batches:
        for conv, *edit in zip(*(column.to_pylist() for column in batch.columns)):
            if report is None or report.conv != conv:
                if report:
                    found.append(report.row())
                report = _Report(conv)
            report.add(*edit)
        if len(found) > 10_000:
            yield _reports(found, batch.schema.field("conv_id").type)
            found = []
        kind = batch.schema.field("conv_id").type
    if report:
        yield _reports([*found, report.row()], kind)


def _reports(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = {"conv_id": kind, **dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], pa.int64()),
             "audit": pa.string(), "repaired_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*found), types.values())], list(types))


class _Report:
    """Running sums over one conversation's edits."""

    def __init__(self, conv: object) -> None:
        self.conv, self.audit, self.sha, self.written = conv, [], hashlib.sha256(), False
        self.faults, self.illegal, self.cost = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.first = self.last = self.before = None
        self.turns = 0

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edit: str,
            new_role: str | None, cost: int) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            initial = (role or " ")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if edit != "D":
            self.sha.update(f"{chr(10) if self.written else ''}{new_role}:{text or ''}".encode())
            self.written = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.sha.hexdigest())
