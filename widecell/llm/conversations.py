"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

A repaired conversation has an optional system turn, then user and assistant
by turns.  Every turn is kept, given another role or deleted, and empty turns
may be inserted; each edit has a cost.  The audit of a repair is its edits'
initials in order, and among the cheapest repairs the one with the least
audit is chosen.

Costs form a path problem over the turns and what was said last.  It is
solved in pieces of a bounded number of turns: for each way to enter and to leave a
piece, dynamic programming gives the lowest cost, and prefix doubling ranks
the least audits: nodes ranked by audits of one edit give ranks for two, then
four and so on, each node pointing as far ahead.  Pieces then combine by
cost and rank, so a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.llm.common import stored

#: Turns that one task solves together.
BLOCK = 4_096
#: What an edit costs, and what a truncated turn adds unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

BLANK = r"^[\x20\x09-\x0D]*$"
CUT_SHORT = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*$"

# What was said last: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: By what was said last: the role due next, and how many turns are missing at the end.
DUE, MISSING = np.array([USER, USER, ASSISTANT, USER]), np.array([0, 2, 1, 0])
#: What is said last after keeping a turn, by its role's initial and what was said before.
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Edits, numbered in the order of their initials; 0 is the end of a piece.
DELETED, INSERTED, KEEP, REROLED = range(1, 5)
_INITIALS = np.frombuffer(b"\0DIKR", np.uint8)
_NEVER = 1 << 40

#: Rows that a task passes on together.
_BATCH = 2_048
_PIECE = "conv_id long, block long, illegal long, first string, last string, costs array<long>, ranks array<long>, audits array<string>"
_WAY = "conv_id long, block long, way long, missing long, cost long, illegal long"
_TURN = "conv_id long, place long, edit string, role string, text string"
_REPORT = "conv_id long, audit string, repaired_sha256 string"


def _turn_faults(turns: DataFrame) -> DataFrame:
    """Every turn's place, role initial and first fault; texts stay behind.

    Places grow with the conversation and the turn, so each run of ``BLOCK``
    places is one block of rows in order.
    """
    narrow = turns.select(
        "conv_id", "turn", "digest", F.substring("role", 1, 1).alias("initial"),
        F.col("text").rlike(BLANK).alias("blank"), F.col("text").rlike(CUT_SHORT).alias("cut_short"),
    )
    placed = stored(
        narrow.orderBy("conv_id", F.asc_nulls_first("turn"), "digest").withColumn("place", F.monotonically_increasing_id()), "turn-places"
    )
    # A turn is a duplicate unless it is the first of its role and text; places are unique, so no join has a hot key.
    firsts = placed.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(F.col("cut_short"), "truncated")
    return placed.join(firsts, "place", "left").select(
        "conv_id", "turn", "place", F.floor(F.col("place") / BLOCK).alias("block"), "initial", fault.alias("fault")
    )


def least_audits(edit: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ranks of all nodes by the audits that start there, and pointers 1, 2, 4, ... edits ahead.

    ``edit`` is each node's next edit and ``ahead`` the node after it; an end
    has edit 0 and points to itself.
    """
    rank, pointers = edit.astype(np.int64), [ahead]
    while edit[pointers[-1]].any():
        pointer = pointers[-1]
        _, rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)
        pointers.append(pointer[pointer])
    return rank, pointers


def solve_pieces(lengths: np.ndarray, initials: np.ndarray, removed: np.ndarray, truncated: np.ndarray):
    """Lowest costs, ranks and least audits of pieces of conversations.

    ``lengths`` are the pieces' numbers of turns; the others describe the
    turns of all pieces in order.  Each result has a row for each piece and 16
    columns: one for each state before the piece and state after it.
    """
    n, ends = len(initials), np.cumsum(lengths)
    # A node for each turn, state before it and state after the piece; the last row holds the ends.
    node = np.arange((n + 1) * 16).reshape(n + 1, 4, 4)
    cost, edit, ahead = np.full(node.shape, _NEVER), np.zeros(node.shape, np.int64), node.copy()
    cost[n, STATES, STATES] = 0
    after_keeping = np.full((n, 4), -1)
    for initial, steps in KEPT.items():
        after_keeping[np.ix_(initials == initial, list(steps))] = list(steps.values())

    for step in range(int(lengths.max(initial=0))):  # from each piece's last turn back, all pieces at once
        here = (ends - 1 - step)[lengths > step]
        then = np.full(len(here), n) if step == 0 else here + 1
        may_stay, extra = ~removed[here, None, None], TRUNCATED * truncated[here, None, None]
        to = np.zeros((5, len(here), 4), np.int64)  # the state after each edit
        to[DELETED], to[INSERTED], to[KEEP], to[REROLED] = STATES, DUE, np.maximum(after_keeping[here], 0), DUE
        onward = cost[then]
        price = np.full((5, len(here), 4, 4), _NEVER)
        price[DELETED] = DELETE + onward
        price[REROLED] = np.where(may_stay, REROLE + extra + onward[:, DUE], _NEVER)
        legal = may_stay & (after_keeping[here] >= 0)[:, :, None]
        price[KEEP] = np.where(legal, extra + np.take_along_axis(onward, to[KEEP][:, :, None], axis=1), _NEVER)
        for _ in range(2):  # at most two insertions before a turn: a third would bring back an earlier state
            price[INSERTED] = INSERT + price.min(axis=0)[:, DUE]
        best = np.minimum(price.min(axis=0), _NEVER)
        # An edit and the state before it decide the state after it, so the least audit starts with the least edit.
        chosen = np.where(best < _NEVER, (price == best).argmax(axis=0), 0)
        state = to[chosen, np.arange(len(here))[:, None, None], np.arange(4)[:, None]]
        turn = np.where(chosen == INSERTED, here[:, None, None], then[:, None, None])
        cost[here], edit[here] = best, chosen
        ahead[here] = np.where(chosen > 0, node[turn, state, STATES], node[here])

    edit, ahead = edit.ravel(), ahead.ravel()
    rank, pointers = least_audits(edit, ahead)
    starts = node[ends - lengths].reshape(-1, 16)
    path = starts.reshape(-1, 1)
    for pointer in pointers:
        path = np.concatenate([path, pointer[path]], axis=1)
    letters = np.ascontiguousarray(_INITIALS[edit[path]])
    audits = letters.view(f"S{letters.shape[1]}").astype(str).reshape(starts.shape)
    return cost.ravel()[starts], rank[starts], audits


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _pieces(turns: pa.Table) -> pa.Table:
    """One row for each conversation of a block: how its turns there can be repaired."""
    turns = turns.sort_by("place")
    conv_id, block = turns["conv_id"].to_numpy(), turns["block"].to_numpy()
    initials, fault = (np.array(turns[c].to_pylist(), object) for c in ("initial", "fault"))
    starts = np.flatnonzero(np.r_[True, conv_id[1:] != conv_id[:-1]])
    lengths = np.diff(np.r_[starts, len(conv_id)])
    costs, ranks, audits = solve_pieces(lengths, initials, np.isin(fault, ["blank", "duplicate"]), fault == "truncated")
    illegal = np.array([0, *map(_illegal, initials, initials[1:])])  # between a turn and the one before it
    illegal[starts] = 0
    numbers, first, last = pa.list_(pa.int64()), initials[starts], initials[starts + lengths - 1]
    return pa.table({
        "conv_id": conv_id[starts], "block": block[starts], "illegal": np.add.reduceat(illegal, starts),
        "first": pa.array(first, pa.string()), "last": pa.array(last, pa.string()), "costs": pa.array(list(costs), numbers),
        "ranks": pa.array(list(ranks), numbers), "audits": pa.array(audits.tolist(), pa.list_(pa.string())),
    })


def _way(pieces: list[dict]) -> Iterator[tuple]:
    """The cheapest way through a conversation's pieces, by ranks where costs are equal: a row of ``_WAY`` for each."""
    onward = [INSERT * MISSING]
    for piece in reversed(pieces):
        onward.append((np.reshape(piece["costs"], (4, 4)) + onward[-1]).min(axis=1))
    state = NOTHING
    for i, piece in enumerate(pieces):
        cost, rank = (np.reshape(piece[c], (4, 4))[state] for c in ("costs", "ranks"))
        after = int(np.lexsort((rank, cost + onward[-2 - i]))[0])
        missing = int(MISSING[after]) if i == len(pieces) - 1 else 0
        illegal = piece["illegal"] + (i > 0 and _illegal(pieces[i - 1]["last"], piece["first"]))
        yield piece["conv_id"], piece["block"], 4 * state + after, missing, int(cost[after]) + INSERT * missing, int(illegal)
        state = after


def _over(batches: Iterator[pa.RecordBatch], work: Callable[[Iterator[dict]], Iterator[tuple]], schema: str) -> Iterator[pa.RecordBatch]:
    """``work`` over the rows of a task as they stream by, its own rows in batches."""
    types = {"long": pa.int64(), "string": pa.string()}
    fields = pa.schema([(name, types[kind]) for name, kind in (f.split(" ") for f in schema.split(", "))])
    out = work(row for batch in batches for row in batch.to_pylist())
    while rows := list(islice(out, _BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)


def _ways(pieces: Iterator[dict]) -> Iterator[tuple]:
    for _, own in groupby(pieces, itemgetter("conv_id")):
        yield from _way(list(own))


def _repaired(rows: Iterator[dict]) -> Iterator[tuple[int, str, Iterator[tuple[str, str, str]]]]:
    """Every conversation's id, audit and turns after repair: edit, role and text."""

    def turns(audit: str, left: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
        due = "user"
        for edit in audit:
            row = {"role": due, "text": ""} if edit == "I" else next(left)
            if edit == "D":
                continue
            role = due if edit == "R" else row["role"]
            yield edit, role, row["text"]
            due = "assistant" if role[:1] == "u" else "user"

    for conv_id, own in groupby(rows, itemgetter("conv_id")):
        audit, first = [], None
        for row in own:  # the audit comes before the turns
            if row["audit"] is None:
                first = row
                break
            audit.append(row["audit"])
        yield conv_id, "".join(audit), turns("".join(audit), chain([first], own))


def _turns(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, _, turns in _repaired(rows):
        for place, turn in enumerate(turns):
            yield conv_id, place, *turn


def _reports(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, audit, turns in _repaired(rows):
        digest = hashlib.sha256()
        for i, (_, role, text) in enumerate(turns):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield conv_id, audit, digest.hexdigest()


def _repair(turns: DataFrame, work: Callable[[Iterator[dict]], Iterator[tuple]], schema: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What ``work`` makes of the repaired conversations, with every turn's fault and the ways through all pieces."""
    turns = _prepared(turns)
    faults = stored(_turn_faults(turns), "turn-faults")
    pieces = stored(faults.groupBy("block").applyInArrow(_pieces, _PIECE), "conversation-pieces")
    in_order = pieces.drop("audits").repartition("conv_id").sortWithinPartitions("conv_id", "block")
    ways = stored(in_order.mapInArrow(lambda batches: _over(batches, _ways, _WAY), _WAY), "conversation-ways")

    audit = F.concat(F.get("audits", F.col("way").cast("int")), F.repeat(F.lit("I"), F.col("missing").cast("int")))
    audits = pieces.select("conv_id", "block", "audits").join(ways, ["conv_id", "block"]).select("conv_id", "block", audit.alias("audit"))
    # Texts move once: a conversation's turns follow its audit through one task, a few at a time.
    rows = audits.unionByName(turns, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("block"), F.asc_nulls_first("turn"), "digest"
    )
    read = rows.select("conv_id", "audit", "role", "text")
    return read.mapInArrow(lambda batches: _over(batches, work, schema), schema), faults, ways


def _prepared(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
    return rows.withColumn("digest", F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after their cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  A null role or text is one space, which makes the turn
    illegal or blank; turns without a number come first, and those of equal
    number are taken in a fixed order of their contents.  Rows without a
    ``conv_id`` belong to no conversation and are left out.

    Returns ``conv_id, place`` (from 0), ``edit`` (K kept, R given another
    role, I inserted), ``role`` and ``text``.
    """
    return _repair(turns, _turns, _TURN)[0]


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cost, audit and digest of its cheapest repair.

    Takes what :func:`repair_turns` takes.  Each turn counts under its first
    fault: ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (doesn't end a sentence).  ``gaps`` counts turn numbers that
    are missing between the lowest and the highest, ``illegal`` neighbours
    whose roles can't follow each other.  ``repaired_sha256`` is the digest of
    the repaired ``role:text`` lines; one task reads a conversation for it,
    turn by turn, since such a digest can't be put together from parts.
    """
    reports, faults, ways = _repair(turns, _reports, _REPORT)
    counted = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
    )
    costs = ways.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    return counted.join(costs, "conv_id").join(reports, "conv_id")
