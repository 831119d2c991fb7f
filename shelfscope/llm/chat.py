"""Chat formatting: repair the order of roles at the lowest cost, then render the turns.

A legal conversation may open with a system turn, then user and assistant take turns, and the assistant
has the last word. A turn can be kept, merged into the turn before it, given another role, or preceded
by an empty turn; each has a cost, and dynamic programming over the automaton's few states finds the
cheapest repair. The cost of a stretch of turns is a small matrix (state before, state after), and
matrices of neighbouring stretches combine, so one endless conversation is shared among tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.storage import shared_folder, stored

ROLES = ["start", "system", "user", "assistant"]
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: [SYSTEM, USER], SYSTEM: [USER], USER: [ASSISTANT], ASSISTANT: [USER]}
MERGE, RELABEL, INSERT = 2, 3, 5
#: Roles under other common names; any other name, or none, costs little to replace.
SAME_ROLE = {"system": SYSTEM, "developer": SYSTEM, "user": USER, "human": USER, "assistant": ASSISTANT, "gpt": ASSISTANT, "bot": ASSISTANT}
UNNAMED = 1
NEVER = 10**9


def _paths(after: int) -> dict[int, list[int]]:
    """Empty turns needed before each state, the fewest possible."""
    found, front = {t: [] for t in FOLLOWS[after]}, list(FOLLOWS[after])
    while front:
        via = front.pop(0)
        for t in FOLLOWS[via]:
            if t not in found:
                found[t] = [*found[via], via]
                front.append(t)
    return found


PATHS = {state: _paths(state) for state in range(4)}


def _step(role: int | None) -> np.ndarray:
    """Cost of a turn of this role (None: no known role) by state before and after it."""
    cost = np.full((4, 4), NEVER)
    for before in range(4):
        for after in (SYSTEM, USER, ASSISTANT):
            label = 0 if role == after else UNNAMED if role is None else RELABEL
            options = [MERGE] if before == after else []
            if after in PATHS[before]:
                options.append(INSERT * len(PATHS[before][after]))
            cost[before, after] = label + min(options, default=NEVER)
    return cost


STEPS = {role: _step(role) for role in (None, SYSTEM, USER, ASSISTANT)}
#: Cost of ending in each state: the assistant's missing answer is added as an empty turn.
ENDING = np.array([NEVER, 2 * INSERT, INSERT, 0])


def role_of(name: str | None) -> int | None:
    return SAME_ROLE.get((name or "").strip().lower())


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Cost matrix of two stretches in a row."""
    return np.minimum((first[:, :, None] + second[None]).min(axis=1), NEVER)


def cheapest_states(roles: list[int | None], before: int, last: int | None = None) -> list[int]:
    """State after each turn on the cheapest way; `last` fixes the final one. Ties go to the earlier role."""
    costs = [np.where(np.arange(4) == before, 0, NEVER)]
    for role in roles:
        costs.append((costs[-1][:, None] + STEPS[role]).min(axis=0))
    state = int((costs[-1] + ENDING).argmin()) if last is None else last
    states = []
    for i in range(len(roles), 0, -1):
        states.append(state)
        state = int((costs[i - 1] + STEPS[roles[i - 1]][:, state]).argmin())
    return states[::-1]


def render(state: int, before: int, text: str | None, final: bool) -> tuple[str, int, bool]:
    """What the turn adds to the rendered conversation, the empty turns put in, and whether it was merged."""
    missing = PATHS[before].get(state)
    merged = before == state and (missing is None or MERGE <= INSERT * len(missing))
    if merged:
        added, piece = 0, "\n" + (text or "")
    else:
        opened = "".join(f"<|{ROLES[r]}|>\n<|end|>\n" for r in missing)
        close = "" if before == START else "<|end|>\n"
        added, piece = len(missing), f"{close}{opened}<|{ROLES[state]}|>\n{text or ''}"
    if final:
        rest = [] if state == ASSISTANT else [*PATHS[state][ASSISTANT], ASSISTANT]
        piece += "<|end|>\n" + "".join(f"<|{ROLES[r]}|>\n<|end|>\n" for r in rest)
        added += len(rest)
    return piece, added, merged


def repair_conversations(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row per turn: its repaired role, the change made, and the text it adds to the conversation.

    Turns are ordered by number, then role and text; a null number comes first. The `rendered` pieces of
    a conversation, joined in `place` order, are the whole formatted conversation. Null texts count as
    empty; rows with a null conversation id form one conversation; repeated rows are merged turns.
    """
    keys = ["conv_id", "turn", "role", "text"]
    rows = turns.select(
        F.col(id_column).cast("bigint").alias("conv_id"),
        F.col(turn_column).cast("bigint").alias("turn"),
        F.col(role_column).alias("role"),
        F.col(text_column).alias("text"),
    )
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    folder = shared_folder(turns.sparkSession, "conversations")
    placed = stored(placed, folder, "turns")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cost matrix of each conversation's turns within a part."""
        current, matrix = None, None
        for batch in batches:
            done = []
            for key, run in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[:2]):
                if key != current:
                    done += [(*current, matrix.ravel().tolist())] if current else []
                    current, matrix = key, np.where(np.eye(4, dtype=bool), 0, NEVER)
                for row in run:
                    matrix = combine(matrix, STEPS[role_of(row[2])])
            yield _cost_rows(done)
        if current:
            yield _cost_rows([(*current, matrix.ravel().tolist())])

    by_part = placed.select("part", "conv_id", "role", "place").repartition("part").sortWithinPartitions("part", "place")
    costs = by_part.drop("place").mapInArrow(stretches, "part int, conv_id bigint, costs array<long>")
    # A conversation has a stretch for each part it touches, however many turns it has.
    joints = costs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "costs"))).alias("stretches"))

    @F.arrow_udf("array<struct<part:int,before:int,after:int,final:boolean>>")
    def meet(conversations: pa.Array) -> pa.Array:
        """States in which the stretches of a conversation meet on its cheapest way."""
        out = []
        for stretches in conversations.to_pylist():
            matrices = [np.array(s["costs"]).reshape(4, 4) for s in stretches]
            reached = [np.where(np.arange(4) == START, 0, NEVER)]
            for matrix in matrices:
                reached.append((reached[-1][:, None] + matrix).min(axis=0))
            after, met = int((reached[-1] + ENDING).argmin()), []
            for i in range(len(matrices) - 1, -1, -1):
                before = int((reached[i] + matrices[i][:, after]).argmin())
                met.append({"part": stretches[i]["part"], "before": before, "after": after, "final": i == len(matrices) - 1})
                after = before
            out.append(met)
        kind = pa.struct([("part", pa.int32()), ("before", pa.int32()), ("after", pa.int32()), ("final", pa.bool_())])
        return pa.array(out, pa.list_(kind))

    ends = joints.select(F.col("conv_id").alias("of"), F.inline(meet(F.col("stretches"))))
    ends = ends.withColumnRenamed("part", "of_part")
    same = placed["conv_id"].eqNullSafe(ends["of"]) & (placed["part"] == ends["of_part"])
    told = placed.join(ends, same).drop("of", "of_part").repartition("part").sortWithinPartitions("part", "place")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, run in groupby(rows, key=lambda row: (row["part"], row["conv_id"])):
            run = list(run)
            before = run[0]["before"]
            states = cheapest_states([role_of(row["role"]) for row in run], before, run[0]["after"])
            for i, (row, state) in enumerate(zip(run, states)):
                final = row["final"] and i == len(run) - 1
                row["rendered"], row["inserted"], row["merged"] = render(state, before, row["text"], final)
                row["repaired_role"], row["relabelled"] = ROLES[state], role_of(row["role"]) != state
                before = state
            yield pa.RecordBatch.from_pylist(
                [{name: row[name] for name in REPAIRED.names} for row in run], schema=REPAIRED
            )

    return told.mapInArrow(
        repair,
        "conv_id bigint, turn bigint, place long, repaired_role string, merged boolean, relabelled boolean, inserted int, rendered string",
    )


REPAIRED = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("place", pa.int64()),
        ("repaired_role", pa.string()),
        ("merged", pa.bool_()),
        ("relabelled", pa.bool_()),
        ("inserted", pa.int32()),
        ("rendered", pa.string()),
    ]
)


def _cost_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "conv_id", "costs"])
