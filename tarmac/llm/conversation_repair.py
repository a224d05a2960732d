"""Repair the structure of conversations at least cost.

A sound conversation alternates between user and assistant, begins with the user
or with one system turn before, and ends with the assistant:

    Talk  -> (nothing) | Pairs | system Pairs
    Pairs -> user assistant | Pairs user assistant

Each turn can be kept, deleted, or given the other role, and empty turns can be
inserted.  A generalised LR parser tries all of it at once: it keeps a stack for
every way of reading, the stacks share their lower parts, and of those with equal
tops only the cheapest stays (of equal cost, the one whose list of edits comes
first), since all of them go on alike.

A conversation is parsed in stretches of bounded length, each from every top that
may lie before it.  So one with a third of all turns spreads over tasks, and only
the stretches' results, a letter for each turn, meet in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import shared_folder

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs; a truncated turn costs more unless it is deleted
KEPT, REROLED, DELETED, INSERTED = "KRDI"
TURNS = 1024  # turns in a stretch, if every number occurs once

SPACE = " \t\n\v\f\r"

# What follows each state on a symbol: s, u, a are turns, P is Pairs.
GOTO = {0: {"s": 1, "u": 2, "P": 3}, 1: {"u": 2, "P": 3}, 2: {"a": 5}, 3: {"u": 4}, 4: {"a": 6}}
REDUCE = {5: 2, 6: 3}  # states that complete Pairs, and how many symbols they replace
ENDS = (0, 3)
# A stack to begin a stretch with for each top; others with the same top go on alike.
STACKS = {0: (0, None), 1: (1, (0, None)), 2: (2, (0, None)), 3: (3, (0, None)), 4: (4, (3, (0, None)))}

Tops = dict[int, tuple[int, str, tuple]]  # by the state on top: cost, edits, stack


def _shift(stack: tuple, turn: str) -> tuple | None:
    """The stack after a turn, with all rules applied that it completes; None if the turn can't follow."""
    state = GOTO[stack[0]].get(turn)
    if state not in REDUCE:
        return state and (state, stack)
    below = (state, stack)
    for _ in range(REDUCE[state]):
        below = below[1]
    return GOTO[below[0]]["P"], below


def _offer(tops: Tops, stack: tuple | None, cost: int, edits: str) -> bool:
    """Keep the stack if it is the best with its top."""
    if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, edits)):
        return False
    tops[stack[0]] = cost, edits, stack
    return True


def _insert(tops: Tops) -> Tops:
    """Add what inserted turns lead to."""
    new = list(tops.values())
    while new:
        cost, edits, stack = new.pop()
        for turn in "ua":
            after = _shift(stack, turn)
            if _offer(tops, after, cost + INSERT, edits + INSERTED):
                new.append(tops[after[0]])
    return tops


@lru_cache(maxsize=4096)
def parse(turns: str, top: int = 0) -> dict[int, tuple[int, str]]:
    """Cost and edits of the best ways from one top over all turns, by the top they lead to.

    ``turns`` has two letters for each: its role's initial (``?``: none of s, u,
    a), then ``+`` (sound), ``t`` (truncated) or ``x`` (must go).
    """
    tops = _insert({top: (0, "", STACKS[top])})
    for role, state in zip(turns[::2], turns[1::2], strict=True):
        after: Tops = {}
        for cost, edits, stack in tops.values():
            _offer(after, stack, cost + DELETE, edits + DELETED)
            if state != "x":
                more = cost + TRUNCATED * (state == "t")
                _offer(after, _shift(stack, role), more, edits + KEPT)
                for turn in "ua":
                    _offer(after, _shift(stack, turn), more + REROLE, edits + REROLED)
        tops = _insert(after)
    return {state: best[:2] for state, best in tops.items()}


def _joined(first: dict, second: dict) -> dict:
    """Best ways over two neighbouring stretches, by the tops before and after them."""
    best: dict = {}
    for (a, b), (cost, edits) in first.items():
        for (c, d), (more, further) in second.items():
            if b == c:
                way = cost + more, edits + further
                best[a, d] = min(best.get((a, d), way), way)
    return best


def best_edits(stretches: list[dict]) -> tuple[int, str]:
    """Cost and edits of a whole conversation from the ways over its stretches, in order."""
    while len(stretches) > 1:
        stretches = [_joined(*stretches[i : i + 2]) if i + 1 < len(stretches) else stretches[i] for i in range(0, len(stretches), 2)]
    return min(stretches[0][0, end] for end in ENDS if (0, end) in stretches[0])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[list[dict]]:
    """Rows of sorted batches, one list for each group of equal keys."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and any(row[k] != held[0][k] for k in keys):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 2048, letters: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, long = [], 0
    for row in rows:
        held.append(row)
        long += sum(len(v) for v in row.values() if isinstance(v, str))
        if len(held) == size or long > letters:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, long = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _parse_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for turns in whole_groups(batches, ["id", "stretch"]):
            code, illegal, states = [], 0, []
            before = None
            for t in turns:
                first = t["first"] and (before is None or any(t[k] != before[k] for k in ("turn", "role", "digest")))
                states.append("blank" if t["blank"] else "duplicate" if not first else "truncated" if t["truncated"] else "")
                code.append((t["role"][:1] if t["role"][:1] in ("s", "u", "a") else "?") + {"": "+", "truncated": "t"}.get(states[-1], "x"))
                illegal += before is not None and code[-2][0] + code[-1][0] not in ("su", "ua", "au")
                before = t
            ways = [(a, b, *way) for a in STACKS for b, way in parse("".join(code), a).items()]
            numbers = [t["turn"] for t in turns if t["turn"] is not None]
            yield {"id": turns[0]["id"], "stretch": turns[0]["stretch"], "turns": len(turns), "first_role": code[0][0], "last_role": code[-1][0],
                   "least": min(numbers, default=None), "most": max(numbers, default=None), "numbers": len(set(numbers)), "illegal": illegal,
                   **{k: states.count(k) for k in ("blank", "duplicate", "truncated")},
                   **{k: [w[i] for w in ways] for i, k in enumerate(("before", "after", "costs", "edits"))}}

    whole, many = pa.int64(), pa.list_(pa.int64())
    yield from _batches(rows(), pa.schema(
        {"id": whole, "stretch": whole, "turns": whole, "first_role": pa.string(), "last_role": pa.string(), "least": whole, "most": whole, "numbers": whole,
         "illegal": whole, "blank": whole, "duplicate": whole, "truncated": whole, "before": many, "after": many, "costs": many, "edits": pa.list_(pa.string())}))


_STRETCH = ("id bigint, stretch bigint, turns bigint, first_role string, last_role string, least bigint, most bigint, numbers bigint, illegal bigint, "
            "blank bigint, duplicate bigint, truncated bigint, before array<bigint>, after array<bigint>, costs array<bigint>, edits array<string>")


def _join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for parts in whole_groups(batches, ["id"]):
            cost, audit = best_edits([{(a, b): (c, e) for a, b, c, e in zip(p["before"], p["after"], p["costs"], p["edits"], strict=True)} for p in parts])
            least, most = (f((p[k] for p in parts if p[k] is not None), default=None) for f, k in ((min, "least"), (max, "most")))
            borders = sum(a["last_role"] + b["first_role"] not in ("su", "ua", "au") for a, b in zip(parts, parts[1:]))
            report = {"id": parts[0]["id"], "gaps": 0 if least is None else most - least + 1 - sum(p["numbers"] for p in parts),
                      **{k: sum(p[k] for p in parts) for k in ("blank", "duplicate", "truncated")},
                      "illegal": sum(p["illegal"] for p in parts) + borders, "cost": cost}
            at = sound = 0
            system = (len(audit) - audit.count(DELETED)) % 2
            for p in parts:  # a stretch's edits: up to its last turn, and at the end all that is left
                end, left = at, p["turns"]
                while left or (p is parts[-1] and end < len(audit)):
                    left -= audit[end] != INSERTED
                    end += 1
                yield report | {"stretch": p["stretch"], "edits": audit[at:end], "position": at, "sound": sound, "system": system}
                sound += end - at - audit.count(DELETED, at, end)
                at = end

    yield from _batches(rows(), pa.schema({c: pa.string() if c == "edits" else pa.int64() for c in (
        "id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "stretch", "edits", "position", "sound", "system")}))


_PLAN = ("id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
         "stretch bigint, edits string, position bigint, sound bigint, system bigint")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for plan, *turns in whole_groups(batches, ["id", "stretch"]):
            left, sound = iter(turns), plan["sound"]
            for position, edit in enumerate(plan["edits"], plan["position"]):
                turn = {"turn": None, "role": None, "text": ""} if edit == INSERTED else next(left)
                role = turn["role"] if edit in (KEPT, DELETED) else ("user", "assistant")[(sound + plan["system"]) % 2]
                sound += edit != DELETED
                yield {"id": plan["id"], "position": position, "edit": edit, "turn": turn["turn"], "role": role, "text": turn["text"]}

    yield from _batches(rows(), pa.schema({"id": pa.int64(), "position": pa.int64(), "edit": pa.string(), "turn": pa.int64(), "role": pa.string(), "text": pa.string()}))


@dataclass
class Repaired:
    """``edits``: id, ``position``, ``edit`` (K kept, R given the other role, D deleted, I inserted), ``turn``,
    ``role`` and ``text``; a deleted turn keeps both.  ``reports``: one row per conversation."""

    edits: DataFrame
    reports: DataFrame


def repair(conversations: DataFrame, id_column: str = "conv_id") -> Repaired:
    """Repair conversations given as rows of id (a bigint), ``turn``, ``role`` and ``text``.

    Turns count in the order of their numbers, null ones first; equal numbers by
    role and text.  A blank turn (no text but white space) and one whose role and
    text occurred before in its conversation must go; one whose text does not end
    with ``.``, ``!`` or ``?`` is truncated and may stay at a cost.  Null roles and
    texts count as one space.  A role is known by its first letter.

    Reports hold ``gaps`` (numbers missing between the least and the greatest
    turn), the counts ``blank``, ``duplicate`` and ``truncated`` (each turn under
    the first that fits), ``illegal`` (neighbours whose roles may not follow each
    other), ``cost``, and ``audit``, the edits' letters in order.  A conversation
    of which nothing is left has no sound turns; an empty table stays empty.
    """
    shared_folder(conversations.sparkSession)
    order = ["turn", "role", "begins", "digest"]
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select(
        F.col(id_column).cast("bigint").alias("id"), F.floor(F.col("turn") / TURNS).cast("bigint").alias("stretch"), F.col("turn").cast("bigint").alias("turn"),
        role.alias("role"), text.alias("text"), F.left(text, F.lit(64)).alias("begins"), F.sha2(text, 256).alias("digest"))
    trimmed = F.rtrim("text", F.lit(SPACE))
    faults = rows.select("id", "stretch", *order, (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    # A text's first turn is found by aggregation, so one that fills a conversation meets in no task.
    first = faults.groupBy("id", "role", "digest").agg(F.min(F.struct("turn"))["turn"].alias("turn")).withColumn("first", F.lit(True))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("id", "role", "digest", "turn")]
    faults = faults.alias("a").join(first.alias("b"), same, "left").select("a.*", F.coalesce("first", F.lit(False)).alias("first"))

    stretches = faults.repartition("id", "stretch").sortWithinPartitions("id", "stretch", *order).mapInArrow(_parse_stretches, _STRETCH)
    plans = stretches.repartition("id").sortWithinPartitions("id", "stretch").mapInArrow(_join_stretches, _PLAN).checkpoint()
    planned = rows.unionByName(plans.select("id", "stretch", "edits", "position", "sound", "system"), allowMissingColumns=True)
    edits = (planned.repartition("id", "stretch").sortWithinPartitions("id", "stretch", F.col("edits").isNull(), *order)
             .mapInArrow(_apply, "id bigint, position bigint, edit string, turn bigint, role string, text string"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "stretch", "edits"))), lambda p: p["edits"]), "")
    reports = plans.groupBy("id", *counts).agg(audit.alias("audit"))
    return Repaired(edits.withColumnRenamed("id", id_column), reports.withColumnRenamed("id", id_column))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, None
    for batch in batches:
        ids, digests = [], []
        for name, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if digest is not None and name == last:
                digest.update(b"\n")
            else:
                if digest is not None:
                    ids.append(last)
                    digests.append(digest.hexdigest())
                last, digest = name, hashlib.sha256()
            digest.update(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["id", "repaired_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.int64()), pa.array([digest.hexdigest()])], ["id", "repaired_sha256"])


def repair_reports(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Reports of ``repair`` with ``repaired_sha256``, a digest of the sound turns as lines of ``role:text``.

    A digest needs its input in order, so a conversation's lines pass through one task, one at a time.
    """
    repaired = repair(conversations, id_column)
    lines = repaired.edits.where(F.col("edit") != DELETED).select(F.col(id_column).alias("id"), "position", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = (lines.repartition("id").sortWithinPartitions("id", "position").select("id", "line")
               .mapInArrow(_digest, "id bigint, repaired_sha256 string").withColumnRenamed("id", id_column))
    nothing = F.sha2(F.lit(""), 256)
    return repaired.reports.join(digests, id_column, "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
