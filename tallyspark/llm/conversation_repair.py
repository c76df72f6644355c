"""Repair the structure of conversations with the cheapest edits.

A well-formed conversation has no turn at all, or an optional system turn and
then user and assistant turns in strict alternation, the assistant's last.
Turns that are blank, repeat an earlier one or break off are faults.  The
edits are: keep a turn (free), give it the role that fits (1), delete it (2),
and insert an empty turn (5).  Keeping a turn that breaks off costs 5 more;
blank and repeated turns must go.

The edits of a conversation are arcs of a lattice whose nodes are the number
of turns read so far and the kind of turn written last.  An auction finds the
shortest path: a path grows from its origin along the best arc, and steps back
and raises the node's price when the node has become too cheap.  The final
prices leave tight exactly the arcs that shortest paths may use, and the
answer is the alphabetically least walk along them.

Spark finds the faults and sorts the turns.  A task first reads the fault codes
of a conversation, one letter a turn, and then its texts, so it never holds
more than a few texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPACES = " \t\n\x0b\f\r"
RETITLE_COST, DELETE_COST, INSERT_COST, BROKEN_COST = 1, 2, 5, 5
FAULTS = {"b": "blank", "d": "duplicate"}

# What was written last: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
COMPLETE = (NOTHING, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Turns between two rows of nodes whose prices are final.
WINDOW_TURNS = 8
_ROWS, _OUT_BYTES = 256, 1 << 20

_REPAIRED = ("conv_id long, place long, edit string, fault string, turn long, stated_role string, role string, text string")
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _after_keeping(code: str, last: int) -> int | None:
    """What is written last once a turn with this code is kept, or None where it doesn't fit."""
    kind = code.lower()
    if kind == "s":
        return SYSTEM if last == NOTHING else None
    return FOLLOWS[last] if kind == ("a" if last == USER else "u") else None


@lru_cache(maxsize=4096)
def _turn_arcs(code: str, last: int) -> tuple[tuple[str, int, int], ...]:
    """Edits that read a turn with this code: letter, cost, and what is written last afterwards."""
    arcs = [("D", DELETE_COST, last)]
    if code not in FAULTS:
        broken = BROKEN_COST if code.isupper() else 0
        kept = _after_keeping(code, last)
        if kept is not None:
            arcs.append(("K", broken, kept))
        arcs.append(("R", RETITLE_COST + broken, FOLLOWS[last]))
    return tuple(arcs)


def _arcs(codes: str, node: int) -> list[tuple[str, int, int]]:
    """Arcs leaving a node, by letter; a node is 4 x turns read + what was written last."""
    read, last = divmod(node, 4)
    arcs = [("I", INSERT_COST, 4 * read + FOLLOWS[last])]
    if read < len(codes):
        arcs += [(letter, cost, 4 * (read + 1) + kind) for letter, cost, kind in _turn_arcs(codes[read], last)]
    return sorted(arcs)


def _auction(codes: str, origin: int, price: list[int], final: int) -> None:
    """Raise prices until a path of tight arcs leads from the origin to a node from ``final`` on, or to the end.

    The end lies behind every complete node of the last row, whose price is 0
    from the start, so such a node counts as final.
    """
    path = [origin]
    while path[-1] < final:
        node = path[-1]
        best, onward = min((cost + price[to], to) for _, cost, to in _arcs(codes, node))
        if price[node] < best:
            price[node] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(onward)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(codes: str) -> str:
    """The letters of the cheapest edits, the alphabetically least of equally cheap ones.

    ``codes`` has a letter per turn: ``b`` blank, ``d`` duplicate, else the role's
    initial (``x`` for any but s, u and a), in upper case if the turn breaks off.
    Windows are settled from the last to the first.  In each, paths start at
    all nodes of its first row and end at the settled row behind it.
    """
    n = len(codes)
    price = [0] * (4 * n + 4)
    # Behind the last turn only inserts are left.
    for last in range(4):
        price[4 * n + last] = 0 if last in COMPLETE else INSERT_COST * (1 if last == USER else 2)
    stop = n
    while stop > 0:
        start = max(0, stop - WINDOW_TURNS)
        floor = min(price[4 * stop:4 * stop + 4])
        price[4 * start:4 * stop] = [floor] * (4 * (stop - start))
        for last in range(4):
            _auction(codes, 4 * start + last, price, 4 * stop)
        stop = start
    return _least_walk(codes, price)


def _least_walk(codes: str, price: list[int]) -> str:
    """The alphabetically least walk from the first node to the end along tight arcs."""
    n = len(codes)
    leads_on = bytearray(4 * n + 4)
    for last in COMPLETE:
        leads_on[4 * n + last] = 1
    for read in range(n, -1, -1):
        for _ in range(3):  # inserts stay in the row: at most three in a line are tight
            for node in range(4 * read, 4 * read + 4):
                leads_on[node] |= any(leads_on[to] and price[node] == cost + price[to] for _, cost, to in _arcs(codes, node))
    node, letters = 0, []
    while node < 4 * n or node % 4 not in COMPLETE:
        letter, _, node = next(arc for arc in _arcs(codes, node) if leads_on[arc[2]] and price[node] == arc[1] + price[arc[2]])
        letters.append(letter)
    return "".join(letters)


class _Rows:
    """Collects output rows and hands them on as record batches of about 1 MB."""

    def __init__(self, schema: list[tuple[str, pa.DataType]]):
        self.schema, self.rows, self.size = pa.schema(schema), [], 0

    def add(self, *row) -> None:
        self.rows.append(row)
        self.size += 64 + len(row[-1] or "")

    def batches(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        if self.rows and (last or self.size >= _OUT_BYTES):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*self.rows), self.schema)], schema=self.schema)
            self.rows, self.size = [], 0


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, _ROWS).columns))


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after repair, from the codes of each conversation followed by its texts."""
    out = _Rows([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("fault", pa.string()),
                 ("turn", pa.int64()), ("stated_role", pa.string()), ("role", pa.string()), ("text", pa.string())])
    codes, edits, at, row, last = [], "", 0, 0, NOTHING
    for conv_id, code, turn, role, text in _records(batches):
        if code is not None:
            if edits:
                codes, edits = [], ""
            codes.append(code)
            continue
        if not edits:
            codes = "".join(codes)
            edits, at, row, last = cheapest_edits(codes), 0, 0, NOTHING
        while edits[at] == "I":
            last = FOLLOWS[last]
            out.add(conv_id, at, "I", None, None, None, ROLES[last], "")
            at += 1
        edit, code = edits[at], codes[row]
        fault = FAULTS.get(code) or ("truncated" if code.isupper() else None)
        if edit == "D":
            out.add(conv_id, at, edit, fault, turn, role, None, None)
        else:
            last = _after_keeping(code, last) if edit == "K" else FOLLOWS[last]
            out.add(conv_id, at, edit, fault, turn, role, role if edit == "K" else ROLES[last], text)
        at, row = at + 1, row + 1
        while row == len(codes) and at < len(edits):
            last = FOLLOWS[last]
            out.add(conv_id, at, "I", None, None, None, ROLES[last], "")
            at += 1
        yield from out.batches()
    yield from out.batches(last=True)


class _Report:
    """Figures of one conversation, taken from its repaired turns in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.audit, self.cost, self.digest, self.written = conv_id, [], 0, hashlib.sha256(), False
        self.first = self.turn = self.role = None
        self.turns = self.illegal = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

    def add(self, edit: str, fault: str | None, turn: int | None, stated: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": RETITLE_COST, "D": DELETE_COST, "I": INSERT_COST}[edit]
        if edit != "D":
            self.cost += BROKEN_COST if fault == "truncated" else 0
            self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
            self.written = True
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.turn:
            self.first, self.turn, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if self.role is not None and self.role[:1] + stated[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = stated

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; its repaired turns lie together and in order."""
    out = _Rows([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                 ("audit", pa.string()), ("repaired_sha256", pa.string())])
    report = None
    for conv_id, place, *rest in _records(batches):
        if place == 0:
            if report:
                out.add(*report.row())
            yield from out.batches()
            report = _Report(conv_id)
        report.add(*rest)
    if report:
        out.add(*report.row())
    yield from out.batches(last=True)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every conversation after the cheapest repair, a row per edit.

    ``turns`` has conv_id, turn, role and text; other columns are not used.
    Turns are taken in order of ``turn``, nulls first, equal ones by role and
    a digest of the text.  A null role or text counts as one space: no role,
    and a blank turn.  Repeated rows are duplicates of the first.  Rows without
    conv_id form one conversation.

    Returns conv_id, place (from 0), edit (K keep, R new role, D delete, I
    insert), fault (blank, duplicate, truncated or null), turn and stated_role
    as they were, and role and text as repaired, null for deleted turns.
    An empty table gives an empty result.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    ends = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    # The text leaves before the window shuffles the rows; only two facts about it stay.
    codes = (rows.select("conv_id", "turn", "role", "digest", (ends == "").alias("blank"),
                         F.right(ends, F.lit(1)).isin(".", "!", "?").alias("ended"), code.alias("code"))
             .withColumn("repeated", repeated)
             .select("conv_id", "turn", "role", "digest", "repeated",
                     F.when(F.col("blank"), "b").when(F.col("repeated"), "d").when(F.col("ended"), F.col("code"))
                     .otherwise(F.upper("code")).alias("code"), F.lit(None).cast("string").alias("text")))
    texts = rows.select("conv_id", "turn", "role", "digest", F.lit(False).alias("repeated"),
                        F.lit(None).cast("string").alias("code"), "text")
    ordered = codes.unionByName(texts).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("code").isNull(), F.asc_nulls_first("turn"), "role", "digest", "repeated")
    return ordered.select("conv_id", "code", "turn", "role", "text").mapInArrow(_apply_edits, _REPAIRED)


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the edits that repair it, and a digest of the result.

    Takes what ``repaired_turns`` takes.  Returns conv_id; gaps (numbers missing
    between the first and last turn, nulls ignored); blank, duplicate and
    truncated (turns by their first fault); illegal (neighbours whose roles may
    not follow each other); cost and audit (the edits' letters); and
    repaired_sha256, over the repaired ``role:text`` joined by newlines.
    """
    return repaired_turns(turns).select("conv_id", "place", "edit", "fault", "turn", "stated_role", "role", "text").mapInArrow(
        _describe, _REPORT)
