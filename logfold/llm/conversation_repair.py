"""Conversation repair: the cheapest edits that give turns their proper structure.

A sound conversation is empty or has an optional system turn followed by pairs
of a user and an assistant turn, none of them blank, repeated or cut off.  The
edits of a conversation are the letters of its audit: K keeps a turn, R gives
it the other role, D deletes it and I inserts an empty one.

Dynamic programming gives each node, a place between turns together with the
kind of turn last written, the cost of the edits still to come.  The arcs that
keep to the least cost are then ranked by prefix doubling: the order of audits
of length n, looked up again at the node n edits on, gives the order of audits
of length 2n.  The doubled pointers spell out the least audit of every
conversation at once.

A conversation of any length is read as a stream.  What a task holds of it is
a few bytes for each turn; the texts pass by one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.words import slices

SPACE = " \t\n\v\f\r"
# Kinds of turns, by the first letter of their role, and their faults.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# What was written last: nothing, or a turn of one of three kinds.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_NEVER = 1 << 40
# Where a turn of a given kind leads, and where the turn that must come next does.
_KEEP = np.full((4, 4), -1)
_KEEP[SYSTEM, START] = AFTER_SYSTEM
_KEEP[USER, [START, AFTER_SYSTEM, AFTER_ASSISTANT]] = AFTER_USER
_KEEP[ASSISTANT, AFTER_USER] = AFTER_ASSISTANT
_PROPER = np.array([AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER])
# Kinds that may stand next to each other: system and user, user and assistant, assistant and user.
_FOLLOWS = np.zeros((4, 4), int)
_FOLLOWS[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = 1
_LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
# Turns of a conversation whose nodes are ranked together; longer ones are ranked part by part.
PART = 1 << 15


@dataclass(frozen=True)
class EditCosts:
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _row_costs(code: np.ndarray, after: np.ndarray, costs: EditCosts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least cost from each state before a turn if it is deleted, kept or reroled, given the costs after it."""
    extra = np.where(code >> 2 == TRUNCATED, costs.truncated, 0)[:, None]
    lost = ((code >> 2 == BLANK) | (code >> 2 == DUPLICATE))[:, None]
    to = _KEEP[code & 3]
    keep = np.where(lost | (to < 0), _NEVER, np.take_along_axis(after, np.maximum(to, 0), axis=1) + extra)
    rerole = np.where(lost, _NEVER, after[:, _PROPER] + extra + costs.rerole)
    return after + costs.delete, keep, rerole


def costs_to_go(code: np.ndarray, first: np.ndarray, costs: EditCosts) -> np.ndarray:
    """Least cost of the edits to come at each node; conversation i has its nodes from row first[i] + i on."""
    size = np.diff(first)
    out = np.empty((len(code) + len(size), 4), np.int64)
    order = np.argsort(-size, kind="stable")
    long_enough = np.searchsorted(-size[order], -np.arange(size.max(initial=0) + 1), "right")
    for done, count in enumerate(long_enough):
        here = order[:count]
        at = first[here + 1] - done
        if done:
            best = np.minimum.reduce(_row_costs(code[at], out[at + here + 1], costs))
        else:
            best = np.tile([0, _NEVER, _NEVER, 0], (count, 1))
        for _ in range(2):
            best = np.minimum(best, best[:, _PROPER] + costs.insert)
        out[at + here] = best
    return out


def _least_parts(code: np.ndarray, to_go: np.ndarray, state: np.ndarray, low: np.ndarray, high: np.ndarray,
                 node: np.ndarray, last: np.ndarray, costs: EditCosts) -> tuple[list[bytes], np.ndarray]:
    """Least audit of turns low:high of each conversation, entered in ``state``, and the state after it.

    ``node`` is the row in ``to_go`` of turn ``low``; ``last`` tells if the
    conversation ends at ``high``.
    """
    size = high - low
    begin = np.cumsum(size + 1) - size - 1
    part = np.repeat(np.arange(len(size)), size + 1)
    step = np.arange(len(part)) - begin[part]
    end = step == size[part]
    here = to_go[node[part] + step]
    # arcs in the order of their letters: stay at an end, delete, insert, keep, rerole
    arcs = np.full((5, len(part), 4), -1)
    own = np.arange(len(part))[:, None] * 4
    inside = np.flatnonzero(~end)
    turn = code[(low[part] + step)[inside]]
    after = to_go[(node[part] + step)[inside] + 1]
    delete, keep, rerole = _row_costs(turn, after, costs)
    ahead = own[inside] + 4
    arcs[1][inside] = np.where(delete == here[inside], ahead + np.arange(4), -1)
    arcs[3][inside] = np.where(keep == here[inside], ahead + _KEEP[turn & 3], -1)
    arcs[4][inside] = np.where(rerole == here[inside], ahead + _PROPER, -1)
    arcs[2] = np.where(here[:, _PROPER] + costs.insert == here, own + _PROPER, -1)
    stay = end[:, None] & (~last[part][:, None] | (here == 0))
    arcs[0] = np.where(stay, own + np.arange(4), -1)
    arcs = arcs.reshape(5, -1)
    rank = (arcs >= 0).argmax(axis=0)
    letters = _LETTERS[rank]
    pointers = [np.maximum(arcs[rank, np.arange(len(rank))], 0)]
    while True:
        jump = pointers[-1]
        rank = np.unique(rank * len(rank) + rank[jump], return_inverse=True)[1]
        if (jump[jump] == jump).all():
            break
        pointers.append(jump[jump])
    # audits of the same rank are the same and spelled out once
    entry = begin * 4 + state
    _, chosen, which = np.unique(rank[entry], return_index=True, return_inverse=True)
    path = entry[chosen][:, None]
    for jump in reversed(pointers):
        path = np.stack([path, jump[path]], axis=2).reshape(len(path), -1)
    spelled = [row.tobytes().rstrip(b"\0") for row in letters[path]]
    return [spelled[i] for i in which], pointers[-1][entry] & 3


def least_audits(code: np.ndarray, first: np.ndarray, costs: EditCosts | None = None) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of each conversation; ``code[first[i]:first[i + 1]]`` are the turns of conversation i.

    A turn's code is its kind plus four times its fault.  Of equally cheap
    audits the least in ASCII order is taken.
    """
    costs = costs or EditCosts()
    code = code.astype(np.int64)
    to_go = costs_to_go(code, first, costs)
    state, audits = np.zeros(len(first) - 1, np.int64), [b""] * (len(first) - 1)
    for low in range(0, max(int(np.diff(first).max(initial=0)), 1), PART):
        here = np.flatnonzero((first[1:] - first[:-1] > low) | (low == 0))
        if len(here):
            begin, end = first[here] + low, np.minimum(first[here] + low + PART, first[here + 1])
            found, state[here] = _least_parts(code, to_go, state[here], begin, end, begin + here, end == first[here + 1], costs)
            for i, audit in zip(here.tolist(), found, strict=True):
                audits[i] += audit
    return to_go[first[:-1] + np.arange(len(audits)), START], [audit.decode() for audit in audits]


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Sorted turns cut between conversations, with the conversations' offsets."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        known, value = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
        starts = np.flatnonzero((known[1:] != known[:-1]) | (value[1:] != value[:-1])) + 1
        if rest and rest[-1].column("conv_id")[-1].as_py() != ids[0].as_py():
            starts = np.append(0, starts)
        if len(starts):
            cut = int(starts[-1])
            whole = pa.concat_batches([*rest, batch.slice(0, cut)]) if rest else batch.slice(0, cut)
            before = whole.num_rows - cut
            yield whole, np.unique(np.concatenate([[0], starts + before]))
            rest, batch = [], batch.slice(cut)
        rest.append(batch)
    if rest:
        whole = pa.concat_batches(rest)
        yield whole, np.array([0, whole.num_rows])


def _said(turns: DataFrame) -> DataFrame:
    """Turns without nulls but in conv_id and turn, and the digest that orders those of one number."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    return rows.withColumn("digest", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))


def coded_turns(turns: DataFrame) -> DataFrame:
    """Kind and fault of each distinct turn, and its number of copies."""
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = _said(turns).groupBy("conv_id", "turn", "role", "digest").agg(
        F.count("*").alias("copies"), F.min(last).alias("last"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    again = rows.groupBy("conv_id", "digest").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    again = again.select(F.col("conv_id").alias("said_in"), F.col("digest").alias("said"), "first")
    rows = rows.join(again, F.col("conv_id").eqNullSafe(F.col("said_in")) & (F.col("digest") == F.col("said")), "left")
    kind = F.when(F.startswith("role", F.lit("s")), SYSTEM).when(F.startswith("role", F.lit("u")), USER).when(
        F.startswith("role", F.lit("a")), ASSISTANT).otherwise(OTHER)
    fault = F.when(F.col("last") == "", BLANK).when(place > F.col("first"), DUPLICATE).when(
        ~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    return rows.select("conv_id", "turn", "role", "digest", (kind + 4 * fault).alias("code"), "copies")


def plan_repairs(turns: DataFrame, costs: EditCosts | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken by number, nulls first, those of one number by role and
    then by a hash of their text.  Each turn's first fault counts: blank,
    duplicate (role and text were seen earlier) or truncated (no full stop,
    exclamation or question mark at the end).  Returns conv_id, gaps (numbers
    missing between the first and last), blank, duplicate, truncated, illegal
    (neighbours in the wrong order), cost and audit.  A null role or text is a
    space, rows without a conv_id are one conversation, and other columns are
    ignored.
    """
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in _whole_conversations(batches):
            copies, first = batch.column("copies").to_numpy(), starts[:-1]
            code = np.repeat(batch.column("code").to_numpy(), copies)
            at = np.concatenate([[0], np.cumsum(copies)])
            later = np.ones(len(code), bool)
            later[at[:-1]] = False
            code[later & (code >> 2 != BLANK)] = (code[later & (code >> 2 != BLANK)] & 3) + 4 * DUPLICATE
            cost, audits = least_audits(code, at[starts], costs)
            kind = code & 3
            wrong = np.append(_FOLLOWS[kind[:-1], kind[1:]] == 0, False)
            wrong[at[starts[1:]] - 1] = False
            turn = batch.column("turn")
            known, number = turn.is_valid().to_numpy(zero_copy_only=False), turn.fill_null(0).to_numpy()
            new = known.copy()
            new[1:] &= ~known[:-1] | (number[1:] != number[:-1])
            new[first] = known[first]
            low = number[np.minimum(first + np.add.reduceat((~known).astype(np.int64), first), starts[1:] - 1)]
            span = np.where(np.add.reduceat(known.astype(np.int64), first) > 0, number[starts[1:] - 1] - low + 1, 0)
            counts = [span - np.add.reduceat(new.astype(np.int64), first)]
            counts += [np.add.reduceat((code >> 2 == fault).astype(np.int64), at[first]) for fault in (BLANK, DUPLICATE, TRUNCATED)]
            counts += [np.add.reduceat(wrong.astype(np.int64), at[first]), cost]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(pa.array(first)), *map(pa.array, counts), pa.array(audits)],
                ["conv_id", *_COUNTS, "audit"])

    rows = coded_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    return rows.select("conv_id", "turn", F.col("code").cast("long"), "copies").mapInArrow(
        plan, f"conv_id long, {', '.join(f'{name} long' for name in _COUNTS)}, audit string")


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _replay(rows: Iterator[dict]) -> Iterator[tuple[dict | None, str, str]]:
    """Edits conversations as their turns pass by: each one's plan, then its repaired turns (role, text)."""
    edits, before = iter(""), ""

    def proper() -> str:
        return "assistant" if before == "u" else "user"

    for row in rows:
        if row["plan"] is not None:
            edits, before = iter(row["plan"]["audit"]), ""
            yield row["plan"], "", ""
        else:
            role = {"K": row["role"], "R": proper(), "D": None}[edit]
            if role is not None:
                before = role[0]
                yield None, role, row["text"]
        # insertions up to the edit of the next turn
        while (edit := next(edits, "")) == "I":
            role = proper()
            before = role[0]
            yield None, role, ""


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan followed by its turns in order."""
    plan = F.struct(*plans.columns)
    rows = _said(turns).withColumn("plan", F.lit(None).cast(plans.select(plan.alias("p")).schema["p"].dataType))
    heads = plans.select("conv_id", plan.alias("plan"))
    both = rows.unionByName(heads, allowMissingColumns=True).withColumn("later", F.col("plan").isNull())
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", "later", "turn", "role", "digest")
            .select("conv_id", "role", "text", "plan"))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of repaired conversations: conv_id, position (from 0), role and text."""
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, position, out = None, 0, []
        for plan, role, text in _replay(row for batch in slices(batches, "text") for row in batch.to_pylist()):
            if plan is not None:
                conv_id, position = plan["conv_id"], 0
            else:
                out.append({"conv_id": conv_id, "position": position, "role": role, "text": text})
                position += 1
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _with_plans(turns, plans).mapInArrow(repair, "conv_id long, position long, role string, text string")


def repair_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Plans with ``repaired_sha256``, the digest of the repaired turns as lines ``role:text``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, running = [], None
        for plan, role, text in _replay(row for batch in slices(batches, "text") for row in batch.to_pylist()):
            if plan is None:
                running.update(f"{'' if fresh else chr(10)}{role}:{text}".encode())
                fresh = False
                continue
            if running is not None:
                out[-1]["repaired_sha256"] = running.hexdigest()
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
            out.append(plan)
            running, fresh = hashlib.sha256(), True
        if running is not None:
            out[-1]["repaired_sha256"] = running.hexdigest()
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])
    return _with_plans(turns, plans).mapInArrow(digest, plans.withColumn("repaired_sha256", F.lit(None).cast("string")).schema)
