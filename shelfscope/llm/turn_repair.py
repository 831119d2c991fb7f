"""Conversation structure repair: faulty turns and illegal role orders, mended by the cheapest edits.

A legal conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
A Viterbi search over the states of that order reads the turns once. The ways that survive, one per state,
form a tree that keeps only branches still in use; once all survivors share an ancestor, the edits up to it
are certain and leave memory. Ways of equal cost are told apart by their whole lists of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
ENDS = ".!?"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated turn costs if it stays.
STAYS_TRUNCATED = 3
#: A way that costs this much more than another can't win any more: from every state, one turn put in and one
#: deleted, or two put in, allow all that any other state allows.
SLACK = max(COST[INSERT] + COST[DELETE], 2 * COST[INSERT])

# States: nothing yet, or the role that came last. The value tells which roles may follow.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
FOLLOWS = {NOTHING: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
COMPLETE = (NOTHING, ASSISTANT)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Inserted turns that lead from one state to another.
INSERTS = {
    (NOTHING, USER): "u", (NOTHING, ASSISTANT): "ua", (SYSTEM, USER): "u", (SYSTEM, ASSISTANT): "ua",
    (USER, ASSISTANT): "a", (ASSISTANT, USER): "u",
} | {(state, state): "" for state in FOLLOWS}


def _steps(initial: str, must_go: bool, truncated: bool) -> list[tuple[str, str, int, str, str]]:
    """Best edits of a turn by state before and after: (before, after, cost, edits, roles inserted in front)."""
    best = {}
    for (before, between), inserted in INSERTS.items():
        ways = [(between, DELETE, 0)]
        if not must_go:
            extra = STAYS_TRUNCATED if truncated else 0
            ways += [(role, REROLE, extra) for role in FOLLOWS[between] if role in ROLE]
            ways += [(initial, KEEP, extra)] if initial and initial in FOLLOWS[between] else []
        for after, edit, extra in ways:
            way = (COST[INSERT] * len(inserted) + COST[edit] + extra, INSERT * len(inserted) + edit, inserted)
            best[before, after] = min(best.get((before, after), way), way)
    return [(before, after, *way) for (before, after), way in best.items()]


STEPS = {
    (initial, fault): _steps(initial, fault in (BLANK, DUPLICATE), fault == TRUNCATED)
    for initial in ("", "s", "u", "a") for fault in (None, BLANK, DUPLICATE, TRUNCATED)
}


class Node:
    """The edits of one turn on a way that may still turn out cheapest; `children` are the ways that go on from it."""

    __slots__ = ("parent", "children", "turn", "edits", "inserted", "state")

    def __init__(self, parent, turn, edits: str, inserted: str, state: str):
        self.parent, self.turn, self.edits, self.inserted, self.state = parent, turn, edits, inserted, state
        self.children = []

    def written(self) -> Iterator[tuple[str, str, str, dict | None]]:
        """Each edit with the role and text it leaves, and the turn it is about (None for an inserted one)."""
        for role in self.inserted:
            yield INSERT, ROLE[role], "", None
        if self.turn:
            edit = self.edits[-1]
            yield edit, ROLE[self.state] if edit == REROLE else self.turn["role"], self.turn["text"], self.turn


def cheapest_edits(turns: Iterator[dict]) -> Iterator[tuple[str, str, str, dict | None]]:
    """The cheapest edits of one conversation in order; of equal ones, those whose initials come first in ASCII.

    `turns` have role, text and fault. Each surviving way holds its cost and its rank among the edit lists of
    all survivors. No list is the beginning of another, as all cover the same turns and end with the last
    one's edit. So the rank, then the new edits, order the longer lists too.
    """
    root = Node(None, None, "", "", NOTHING)
    alive = {NOTHING: (0, 0, root)}
    for turn in turns:
        initial = turn["role"][:1]
        offers = {}
        for before, after, cost, edits, inserted in STEPS[initial if initial in FOLLOWS else "", turn["fault"]]:
            if before in alive:
                so_far, rank, node = alive[before]
                offer = (so_far + cost, rank, edits, inserted, node)
                if after not in offers or offer[:3] < offers[after][:3]:
                    offers[after] = offer
        left = [node for _, _, node in alive.values()]
        most = min(offer[0] for offer in offers.values()) + SLACK
        ranked = sorted((item for item in offers.items() if item[1][0] <= most), key=lambda item: item[1][1:3])
        alive = {}
        for rank, (state, (cost, _, edits, inserted, parent)) in enumerate(ranked):
            node = Node(parent, turn, edits, inserted, state)
            parent.children.append(node)
            alive[state] = (cost, rank, node)
        for node in left:
            while not node.children and node is not root:
                node.parent.children.remove(node)
                node = node.parent
        while len(root.children) == 1:
            root = root.children[0]
            root.parent = None
            yield from root.written()
    ends = []
    for state, (cost, rank, node) in alive.items():
        inserted = "" if state in COMPLETE else INSERTS[state, ASSISTANT]
        ends.append((cost + COST[INSERT] * len(inserted), rank, inserted, node))
    _, _, inserted, node = min(ends, key=lambda end: end[:2])
    way = [Node(None, None, "", inserted, ASSISTANT)]
    while node is not root:
        way.append(node)
        node = node.parent
    for node in reversed(way):
        yield from node.written()


def _in_order(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Each conversation's turns together, in order, with their first fault."""
    rows = turns.select(
        F.col(id_column).cast("bigint").alias("conv_id"),
        F.col(turn_column).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(body == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.right(body, F.lit(1)).isin(*ENDS), TRUNCATED)
    )
    marked = rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def repaired_turns(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row per edit: conversation, `place` from 0, `edit`, the role and text it leaves, turn number and fault.

    Edits are K (kept), R (given another role), D (deleted) and I (an empty turn put in). Turns follow their
    numbers, a null first, then role and text. A blank turn, or one whose role and text came earlier in the
    conversation, is always deleted. A null role or text counts as empty; rows without a conversation id
    form one conversation. Leave out the deleted turns to get the repaired conversation.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for conv_id, rows in _conversations(batches):
            for place, (edit, role, text, turn) in enumerate(cheapest_edits(rows)):
                number, fault = (turn["turn"], turn["fault"]) if turn else (None, None)
                waiting.append((conv_id, place, edit, role, text, number, fault))
                if len(waiting) == 1000:
                    yield _batch(waiting, REPAIRED)
                    waiting = []
        yield _batch(waiting, REPAIRED)

    ordered = _in_order(turns, id_column, turn_column, role_column, text_column)
    return ordered.mapInArrow(repair, "conv_id bigint, place bigint, edit string, role string, text string, turn bigint, fault string")


def repair_report(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row per conversation: what was wrong, the edits of `repaired_turns`, their cost, and a digest of the result.

    `gaps` are missing turn numbers between the first and the last. `illegal` counts neighbouring turns whose
    roles may not follow each other. `audit` joins the edits. `repaired_sha256` is the digest of the repaired
    turns as `role:text` lines. An empty table gives no rows.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for conv_id, rows in _conversations(batches):
            seen = Tally()
            digest, audit, cost, first = hashlib.sha256(), [], 0, True
            for edit, role, text, turn in cheapest_edits(map(seen.count, rows)):
                audit.append(edit)
                cost += COST[edit]
                if edit != DELETE:
                    cost += STAYS_TRUNCATED if turn and turn["fault"] == TRUNCATED else 0
                    digest.update(f"{'' if first else '\n'}{role}:{text}".encode())
                    first = False
            faults = [seen.faults[name] for name in (BLANK, DUPLICATE, TRUNCATED)]
            waiting.append((conv_id, seen.gaps(), *faults, seen.illegal, cost, "".join(audit), digest.hexdigest()))
            if len(waiting) == 1000:
                yield _batch(waiting, REPORT)
                waiting = []
        yield _batch(waiting, REPORT)

    ordered = _in_order(turns, id_column, turn_column, role_column, text_column)
    return ordered.mapInArrow(
        report,
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint,"
        " audit string, repaired_sha256 string",
    )


class Tally:
    """Counts over the turns of a conversation as they pass by in order."""

    def __init__(self):
        self.faults = dict.fromkeys((None, BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal = self.numbers = 0
        self.first = self.last = self.role = None

    def count(self, turn: dict) -> dict:
        self.faults[turn["fault"]] += 1
        number, role = turn["turn"], turn["role"][:1]
        if number is not None and number != self.last:
            self.numbers += 1
            self.first = number if self.first is None else self.first
            self.last = number
        if self.role is not None and (self.role not in ("s", "u", "a") or role not in ("u", "a") or role not in FOLLOWS[self.role]):
            self.illegal += 1
        self.role = role
        return turn

    def gaps(self) -> int:
        return self.last - self.first + 1 - self.numbers if self.numbers else 0


REPAIRED = pa.schema(
    [
        ("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
        ("text", pa.string()), ("turn", pa.int64()), ("fault", pa.string()),
    ]
)
REPORT = pa.schema(
    [
        ("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
        ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
        ("repaired_sha256", pa.string()),
    ]
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
