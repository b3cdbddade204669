"""Repair of conversations whose turns were lost, emptied, cut off, repeated or given the wrong role.

A good conversation is empty, or has an optional system turn and then user and
assistant in turn, the assistant last. The cheapest edits that make one good are
found by depth-first branch-and-bound: an explicit stack of prefixes, a lower
bound for what the rest of the rows costs from each point, the best whole repair
so far, and for each point the best prefix that reached it, which rules out any
worse one. Equally cheap repairs are told apart by their edits' initials, the
least in ASCII order winning.

Rows reach a task sorted by conversation and stream through it. A conversation
longer than WINDOW_ROWS is settled window by window: each window keeps the
cheapest way to every role it can end on, and edits that all of them share are
final, so their rows leave memory.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.text import arrow_rows

WINDOW_ROWS = 1000
BATCH_ROWS = 4096

#: Cost of each edit; a truncated row that stays costs TRUNCATED more.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: A role's initial leads from the last role kept ("" at the beginning) to the next.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
#: No two states differ by more than two inserted rows or one deleted and one inserted row in what the rest can cost.
STATE_GAP = max(2 * INSERT, DELETE + INSERT)
NEVER = 1 << 60

EDITED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string()),
                    ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
SUMMARY = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _next(state: str) -> str:
    """The role that an inserted or reroled row takes."""
    return "a" if state == "u" else "u"


def _moves(row: str, state: str) -> Iterator[tuple[str, int, str]]:
    """Edits of a row, each with its cost and the state after it."""
    yield "D", DELETE, state
    if row != "-":
        cut = TRUNCATED if row.isupper() else 0
        if row.lower() in FOLLOWS[state]:
            yield "K", cut, row.lower()
        yield "R", REROLE + cut, _next(state)


def _bounds(rows: str, ends: tuple[str, ...]) -> list[dict[str, int]]:
    """What the rows from each place on cost at least, by state."""
    bounds = [{state: 0 if state in ends else NEVER for state in FOLLOWS}]
    for row in (None, *reversed(rows)):
        if row:
            bounds.append({state: min(cost + bounds[-1][to] for _, cost, to in _moves(row, state)) for state in FOLLOWS})
        for _ in range(2):  # more than two inserted rows in one place never pay
            bounds[-1] = {state: min(cost, INSERT + bounds[-1][_next(state)]) for state, cost in bounds[-1].items()}
    return bounds[::-1]


@lru_cache(maxsize=100_000)
def cheapest_edits(rows: str, state: str = "", ends: tuple[str, ...] = ENDS) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that lead from a state through the rows to one of the ends.

    Each row is the initial of its role, "x" for any role but system, user and
    assistant, as a capital if its text is truncated, or "-" if it has to go.
    """
    bounds = _bounds(rows, ends)
    best, reached, stack = (NEVER, ""), {}, [(0, state, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        if (cost + bounds[at][state], audit) >= best or reached.get((at, state), (NEVER, "")) <= (cost, audit):
            continue
        reached[at, state] = cost, audit
        if at == len(rows) and state in ends:
            best = min(best, (cost, audit))
        moves = [("I", at, _next(state), cost + INSERT)]
        if at < len(rows):
            moves += [(edit, at + 1, to, cost + price) for edit, price, to in _moves(rows[at], state)]
        moves.sort(key=lambda m: (m[3] + bounds[m[1]][m[2]], m[0]), reverse=True)  # the most promising one is popped first
        stack += [(place, to, price, audit + edit) for edit, place, to, price in moves]
    return best


def _code(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "-"
    code = role[:1] if role[:1] in NAMES or role[:1] == "s" else "x"
    return code.upper() if fault else code


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The rows of one conversation with their edits, inserted rows among them."""
    ways, open_rows, state, last = {"": (0, "")}, deque(), "", False
    conversation = None
    while not last:
        part = list(islice(rows, WINDOW_ROWS))
        last = len(part) < WINDOW_ROWS
        open_rows.extend(part)
        conversation = part[0][0] if part else conversation
        codes, found = "".join(_code(role, fault) for _, _, role, _, fault in part), {}
        for ends in [ENDS] if last else [(end,) for end in FOLLOWS]:
            tails = {start: cheapest_edits(codes, start, ends) for start in ways}
            found[ends[0]] = min((cost + tails[start][0], audit + tails[start][1]) for start, (cost, audit) in ways.items())
        least = min(found.values())[0]
        ways = {end: way for end, way in found.items() if way[0] <= least + STATE_GAP}
        settled = commonprefix([audit for _, audit in ways.values()])
        ways = {end: (cost - least, audit[len(settled):]) for end, (cost, audit) in ways.items()}
        for edit in settled:
            if edit == "I":
                state = _next(state)
                yield conversation, None, None, None, edit, NAMES[state], ""
                continue
            _, turn, role, text, fault = open_rows.popleft()
            new = None if edit == "D" else role if edit == "K" else NAMES[_next(state)]
            state = new[0] if new else state
            yield conversation, turn, role, fault, edit, new, text if new else None


def _summary(conversation: int | None, rows: Iterator[tuple]) -> tuple:
    """Counts, cost, edits and digest of one conversation's edited rows."""
    count, cost, illegal, edits, digest = Counter(), 0, 0, [], hashlib.sha256()
    first = turn = before = None
    turns = lines = 0
    for _, at, old_role, fault, edit, role, text in rows:
        edits.append(edit)
        cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            count[fault] += 1
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if at is not None and at != turn:
                first, turn, turns = at if first is None else first, at, turns + 1
        if role is not None:
            digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
            lines += 1
    gaps = turn - first + 1 - turns if turns else 0
    return (conversation, gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, "".join(edits), digest.hexdigest())


def _by_conversation(schema: pa.Schema, make):
    """A function for mapInArrow that hands each conversation's rows to make, one conversation at a time."""

    def run(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        made = (row for conversation, own in groupby(rows, itemgetter(0)) for row in make(conversation, own))
        while part := list(islice(made, BATCH_ROWS)):
            yield arrow_rows(schema, *zip(*part))

    return run


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The rows of conversations with the cheapest edits that repair them.

    Takes conv_id, turn, role and text; other columns are left out. Returns
    conv_id, turn, old_role, fault, edit, role, text, each conversation's rows
    together and in order. fault is the first that holds: blank (no visible
    character), duplicate (role and text stood in an earlier row) or truncated
    (no closing mark at the end). edit is K(eep), R(erole), D(elete) or
    I(nsert); a deleted row has no role and text, an inserted one no turn, old
    role and fault.

    Rows without a turn come first, rows of one turn in the order of role and
    text. A null role is an unknown one and a null text a blank one; rows
    without a conv_id form a conversation. An empty table gives no rows.
    """
    texts = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    ordered = texts.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        _by_conversation(EDITED, lambda _, own: _edited(own)),
        "conv_id long, turn long, old_role string, fault string, edit string, role string, text string")


def repair_summary(edited: DataFrame) -> DataFrame:
    """One row for each conversation of repair_conversations, read in the order in which it gives them.

    Missing turns between the first and the last, faults, neighbouring roles
    that may not follow each other, cost and initials of the edits, and the
    SHA-256 of the repaired conversation as lines of role:text.
    """
    return edited.mapInArrow(
        _by_conversation(SUMMARY, lambda conversation, own: [_summary(conversation, own)]),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string")
