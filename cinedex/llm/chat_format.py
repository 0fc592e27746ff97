"""Repair the order of roles in conversations and render them for training.

A legal conversation has at most one system turn, at its start, then user and assistant turns in
alternation, beginning with a user and ending with an assistant.  Each turn can be kept, merged
into the turn before it, or given another role, and empty turns can be inserted.  Dynamic
programming over the automaton of legal turns finds the cheapest repair.

A conversation may be longer than one task should hold.  Rows are therefore cut into stretches of
bounded size.  A stretch is summed up by its cheapest cost from every state to every state; those
small matrices fix the states at the cuts, and each stretch is then repaired by itself.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm.steps import stored
from cinedex.session import read_table, ship_package

ROLES = ("system", "user", "assistant")
MERGE_COST, RELABEL_COST, INSERT_COST = 1, 2, 3
#: States: nothing yet, then the role of the last turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_LEGAL = {_START: (_SYSTEM, _USER), _SYSTEM: (_USER,), _USER: (_ASSISTANT,), _ASSISTANT: (_USER,)}
_NEVER = 1 << 40


def _steps(role: int) -> list[tuple[int, int, int, tuple]]:
    """Ways to take a turn: (state before, state after, cost, (action, inserted role or 0))."""
    out = []
    for before in range(4):
        for after in (_SYSTEM, _USER, _ASSISTANT):
            changed = RELABEL_COST if after != role else 0
            word = "relabel" if changed else "keep"
            if after in _LEGAL[before]:
                out.append((before, after, changed, (word, 0)))
            elif after == before:
                out.append((before, after, changed + MERGE_COST, ("merge", 0)))
            for middle in _LEGAL[before]:
                if after in _LEGAL[middle]:
                    out.append((before, after, changed + INSERT_COST, (word, middle)))
    return out


_STEPS = {role: _steps(role) for role in range(4)}
_ENDING = {_START: 0, _SYSTEM: 2 * INSERT_COST, _USER: INSERT_COST, _ASSISTANT: 0}


def _forward(roles, costs):
    """Cheapest cost of every state after each turn, with the step that led there."""
    trail = []
    for role in roles:
        after, how = [_NEVER] * 4, [None] * 4
        for a, b, cost, action in _STEPS[role]:
            if costs[a] + cost < after[b]:
                after[b], how[b] = costs[a] + cost, (a, action)
        trail.append(how)
        costs = after
    return costs, trail


def stretch_costs(roles: list[int]) -> list[int]:
    """Cheapest cost from every state to every state over a stretch of turns, row by row."""
    return [c for s in range(4) for c in _forward(roles, [0 if s == t else _NEVER for t in range(4)])[0]]


def repair(roles: list[int], entry: int = _START, exit_state: int | None = None) -> list[tuple[int, str, int]]:
    """(role, action, inserted role or 0) of every turn on the cheapest path."""
    costs, trail = _forward(roles, [0 if s == entry else _NEVER for s in range(4)])
    state = min(range(4), key=lambda s: costs[s] + _ENDING[s]) if exit_state is None else exit_state
    out = []
    for how in reversed(trail):
        before, (action, inserted) = how[state]
        out.append((state, action, inserted))
        state = before
    return out[::-1]


def _groups(table: pa.Table):
    """Conversations of a stretch: (id, first row, last row + 1)."""
    ids = table["conv_id"].to_pylist()
    cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)] if ids else [0]
    return [(ids[a], a, b) for a, b in zip(cuts, cuts[1:])]


def _summaries(key, table):
    """Cost matrices of the conversations that may go on in a neighbouring stretch."""
    table = table.sort_by("place")
    roles, groups = table["role_no"].to_pylist(), _groups(table)
    edge = {g for g in (groups[0], groups[-1])}
    return pa.table({"conv_id": pa.array([g[0] for g in edge], pa.int64()), "part": pa.array([key[0].as_py()] * len(edge), pa.int64()),
                     "costs": pa.array([stretch_costs(roles[a:b]) for _, a, b in edge], pa.list_(pa.int64()))})


def _cut_states(key, table):
    """States of one conversation at the cuts between its stretches."""
    table = table.sort_by("part")
    best, trail = [0, _NEVER, _NEVER, _NEVER], []
    for costs in table["costs"].to_pylist():
        after = [min((best[a] + costs[4 * a + b], a) for a in range(4)) for b in range(4)]
        trail.append([a for _, a in after])
        best = [c for c, _ in after]
    state = min(range(4), key=lambda s: best[s] + _ENDING[s])
    exits, entries = [], []
    for before in reversed(trail):
        exits.append(state)
        state = before[state]
        entries.append(state)
    last = [False] * (len(trail) - 1) + [True]
    return pa.table({"part": table["part"], "conv_id": table["conv_id"], "entry": pa.array(entries[::-1], pa.int64()),
                     "exit": pa.array(exits[::-1], pa.int64()), "ends": pa.array(last)})


def _render(role: int, text: str) -> str:
    return f"<|im_start|>{ROLES[role - 1]}\n{text}"


def _repaired(key, table, states):
    table, known = table.sort_by("place"), {r["conv_id"]: r for r in states.to_pylist()}
    roles, texts = table["role_no"].to_pylist(), table["text"].to_pylist()
    out = {"role": [], "action": [], "rendered": []}
    for conv, a, b in _groups(table):
        state = known.get(conv, {"entry": _START, "exit": None, "ends": True})
        open_turn = state["entry"] != _START
        path = repair(roles[a:b], state["entry"], state["exit"])
        for i, (role, action, inserted) in enumerate(path):
            text = texts[a + i] or ""
            if action == "merge":
                piece = f"\n{text}"
            else:
                piece = ("<|im_end|>\n" if open_turn else "") + (f"{_render(inserted, '')}<|im_end|>\n" if inserted else "") + _render(role, text)
            open_turn = True
            if i == len(path) - 1 and state["ends"]:
                rest = {_SYSTEM: (_USER, _ASSISTANT), _USER: (_ASSISTANT,)}.get(role, ())
                piece += "<|im_end|>\n" + "".join(f"{_render(r, '')}<|im_end|>\n" for r in rest)
            out["role"].append(ROLES[role - 1])
            out["action"].append(f"insert {ROLES[inserted - 1]}, {action}" if inserted else action)
            out["rendered"].append(piece)
    return pa.table({"conv_id": table["conv_id"], "place": table["place"], **{k: pa.array(v, pa.string()) for k, v in out.items()}})


def format_conversations(turns: DataFrame) -> DataFrame:
    """Repair and render conversations, one row per turn.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``, ``place`` (ascending
    in the conversation), the repaired ``role``, the ``action`` (keep, merge or relabel, after an
    inserted empty turn where needed) and ``rendered``.  A conversation's ``rendered`` values, joined
    in order of ``place``, are its training text.  Merging costs 1, another role 2, an empty turn 3.

    Turns are ordered by ``turn``, nulls first, then by role and text, so ties and repeated rows are
    turns of their own in a fixed order.  Roles ignore case; an unknown or null role has to be
    replaced.  Null texts are empty.  All rows with a null ``conv_id`` are one conversation.
    """
    ship_package(turns.sparkSession)
    role = F.lower(F.trim(F.col("role").cast("string")))
    number = F.lit(0)
    for i, name in enumerate(ROLES):
        number = F.when(role == name, i + 1).otherwise(number)
    rows = (turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce(number, F.lit(0)).alias("role_no"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .withColumn("mark", F.xxhash64("text")))
    order = ("conv_id", "turn", "role_no", "mark")
    # The partition number and the row's place in it, both in the order of the whole table.
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("conv_id", "role_no", "text", F.monotonically_increasing_id().alias("place"))
                    .withColumn("part", F.shiftright("place", 33)), "turns")
    by_part = placed.groupBy("part")
    states = (placed.drop("text").groupBy("part").applyInArrow(_summaries, "conv_id bigint, part bigint, costs array<bigint>")
              .groupBy("conv_id").applyInArrow(_cut_states, "part bigint, conv_id bigint, entry bigint, exit bigint, ends boolean"))
    return by_part.cogroup(states.groupBy("part")).applyInArrow(
        _repaired, "conv_id bigint, place bigint, role string, action string, rendered string")


def format_conversations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training text of all conversations, turn by turn."""
    return format_conversations(read_table(spark, tables_dir, "conversations"))
