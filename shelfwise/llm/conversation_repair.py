"""Audit conversations and repair them with the cheapest edits.

A repaired conversation has roles that begin with the letters (s?(ua)+)? or no turns. Each
row can be kept, be given the role that is due, or be deleted, and turns without text can be
inserted; blank rows and repetitions must go, and truncated ones cost extra if they stay.

The costs from every row on are found for all conversations at once: a row is a table of
costs from role to role, and tables of neighbouring rows are joined over spans that double.
On the cheapest ways that remain, nodes (a row and the role before it) are ranked by the
letters of their next 1, 2, 4, ... edits, each rank made of two shorter ones; the ranks pick
the first in order of letters, and pointers over doubled distances read it off.

A conversation's audit is one value and its text has one order, so a task sees it whole; it
holds a few bytes per row, works on blocks of rows, and reads texts in a stream.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.batches import whole_groups

BLANKS = " \t\n\x0b\x0c\r"
KEEP, RENAME, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Faults of a row, as `state` holds them in steps of four; below that is the role: s, u, a or another.
_BLANK, _DUPLICATE, _TRUNCATED = 1, 2, 3
#: The role so far: none, s, u, a; and the one that is due after it.
_DUE = np.array([2, 2, 3, 2])
_FAR = 1 << 28
_LETTERS = np.frombuffer(b"\0DIKR", np.uint8)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least costs from role to role over two spans."""
    return np.minimum((a[..., :, :, None] + b[..., None, :, :]).min(axis=-2), _FAR)


def _row_costs() -> np.ndarray:
    """For each state of a row: the least cost from the role before it to the role after it, insertions first."""
    inserts = np.full((4, 4), _FAR)
    inserts[np.arange(4), _DUE[_DUE]] = 2 * INSERT
    inserts[np.arange(4), _DUE] = INSERT
    inserts[np.arange(4), np.arange(4)] = 0
    rows = np.full((16, 4, 4), _FAR)
    for state in range(16):
        fault, role = divmod(state, 4)
        extra = TRUNCATED * (fault == _TRUNCATED)
        rows[state][np.arange(4), np.arange(4)] = DELETE
        if fault in (_BLANK, _DUPLICATE):
            continue
        for before in range(4):
            rows[state, before, _DUE[before]] = min(rows[state, before, _DUE[before]], RENAME + extra)
            if _may_follow(before, role):
                rows[state, before, role + 1] = min(rows[state, before, role + 1], KEEP + extra)
    return _joined(np.broadcast_to(inserts, rows.shape), rows).astype(np.int64)


def _may_follow(before, role):
    """Whether a row of role s, u or a can stay after the role `before`."""
    return ((role == 0) & (before == 0)) | ((role == 1) & (before != 2)) | ((role == 2) & (before == 2))


_ROWS = _row_costs()
_END = np.array([0, 2 * INSERT, INSERT, 0])


class _Block:
    """Consecutive rows; the last conversation may go on after them at the costs `after`."""

    def __init__(self, state: np.ndarray, conv: np.ndarray, after: np.ndarray | None):
        self.state, self.open_end = state, after is not None
        new = np.append(True, conv[1:] != conv[:-1])
        self.first = np.flatnonzero(new)
        self.conv = np.cumsum(new) - 1
        self.ends = np.append(self.first[1:], len(state))
        self.end_costs = np.tile(_END, (len(self.first), 1))
        if self.open_end:
            self.end_costs[-1] = after
        spans, left, length = _ROWS[state], self.ends[self.conv] - np.arange(len(state)), 1
        while len(at := np.flatnonzero(left > length)):
            spans[at] = _joined(spans[at], spans[at + length])
            length *= 2
        self.costs = (spans + self.end_costs[self.conv][:, None, :]).min(axis=2)

    def edits(self, role: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Conversation and letter of every edit, in order, and the role at the block's end; `role` comes before it."""
        n = len(self.state)
        place = np.arange(n) + self.conv  # each conversation has one more place, its end
        ends = self.ends + np.arange(len(self.ends))
        costs = np.empty((n + len(ends), 4), np.int64)
        costs[place], costs[ends] = self.costs, self.end_costs
        before, nodes = np.arange(4), np.arange(costs.size).reshape(-1, 4)

        fault, own = np.divmod(self.state, 4)
        extra, stays = (TRUNCATED * (fault == _TRUNCATED))[:, None], ~np.isin(fault, (_BLANK, _DUPLICATE))[:, None]
        after = costs[place + 1]
        keep = np.minimum(own + 1, 3)[:, None]
        best = np.zeros((*costs.shape, 5), bool)  # which letters are on a cheapest way: stop, D, I, K, R
        target = np.repeat(nodes[:, :, None], 5, axis=2)
        best[place, :, 1] = costs[place] == DELETE + after
        best[:, :, 2] = costs == INSERT + costs[:, _DUE]
        best[place, :, 3] = stays & _may_follow(before, own[:, None]) & (costs[place] == KEEP + extra + np.take_along_axis(after, keep, 1))
        best[place, :, 4] = stays & (costs[place] == RENAME + extra + after[:, _DUE])
        best[ends, :, 0] = costs[ends] == 0
        if self.open_end:
            best[ends[-1]] = before[:5, None] < 0
            best[ends[-1], :, 0] = True
        target[place, :, 1] = nodes[place + 1]
        target[:, :, 2] = nodes[:, _DUE]
        target[place, :, 3] = np.take_along_axis(nodes[place + 1], keep, 1)
        target[place, :, 4] = nodes[place + 1][:, _DUE]
        best, target = best.reshape(-1, 5), target.reshape(-1, 5)

        rank = best.argmax(axis=1)
        pointer = target[np.arange(len(rank)), rank]
        while rank[pointer].any():
            rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
            pointer = pointer[pointer]
        letter = np.where(best, np.arange(5) * (rank.max() + 1) + rank[target], np.iinfo(np.int64).max).argmin(axis=1)
        pointer = target[np.arange(len(letter)), letter]

        path = nodes[place[self.first], 0].copy()
        path[0] += role
        last, owner, number, length = path, np.arange(len(path)), np.zeros(len(path), np.int64), 1
        while letter[last].any():
            path, owner, number = np.append(path, pointer[path]), np.tile(owner, 2), np.append(number, number + length)
            goes_on = letter[path] > 0
            path, owner, number = path[goes_on], owner[goes_on], number[goes_on]
            last, pointer, length = pointer[last], pointer[pointer], 2 * length
        order = np.lexsort((number, owner))
        return owner[order], _LETTERS[letter[path[order]]], int(last[-1] % 4)


def cheapest_edits(state: np.ndarray, conv: np.ndarray, rows: int = 1 << 15) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of each conversation; `conv` tells the rows' conversations, which lie together."""
    starts = range(0, len(state), rows)
    after: dict[int, np.ndarray | None] = {}
    following, costs, audits = None, [], []
    for start in reversed(starts):
        end = start + rows
        after[start] = following if end < len(conv) and conv[end] == conv[end - 1] else None
        following = _Block(state[start:end], conv[start:end], after[start]).costs[0]
    role = 0
    for start in starts:
        block = _Block(state[start:start + rows], conv[start:start + rows], after[start])
        goes_on = start > 0 and conv[start] == conv[start - 1]
        owner, letters, last_role = block.edits(role if goes_on else 0)
        ends = np.cumsum(np.bincount(owner, minlength=len(block.first)))
        parts = [letters[a:b].tobytes().decode() for a, b in zip(np.append(0, ends), ends)]
        if goes_on:
            audits[-1].append(parts.pop(0))
        audits += [[part] for part in parts]
        costs.append(block.costs[block.first[1 if goes_on else 0:], 0])
        role = last_role
    return np.concatenate(costs), ["".join(parts) for parts in audits]


def _audit(batches):
    for table in whole_groups(batches, "conv_id"):
        conv, state = table["conv_id"].to_numpy(), table["state"].to_numpy().astype(np.int64)
        known = ~table["turn"].is_null().to_numpy()
        turn = table["turn"].fill_null(0).to_numpy()
        first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        same = np.append(False, conv[1:] == conv[:-1])
        total = lambda x: np.add.reduceat(x.astype(np.int64), first)
        # Turns rise and unknown ones come first, so the gaps are the steps of more than one.
        step = np.append(0, np.maximum(turn[1:] - turn[:-1] - 1, 0)) * (same & known & np.append(False, known[:-1]))
        fault, role = np.divmod(state, 4)
        pair = np.append(0, role[:-1] * 4 + role[1:])
        costs, audits = cheapest_edits(state, conv)
        yield pa.RecordBatch.from_pydict({
            "conv_id": conv[first], "gaps": total(step), "blank": total(fault == _BLANK), "duplicate": total(fault == _DUPLICATE),
            "truncated": total(fault == _TRUNCATED), "illegal": total(same & ~np.isin(pair, (1, 6, 9))), "cost": costs, "audit": pa.array(audits, pa.string())})


def _known(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The turns with their texts' digests, and the order within a conversation."""
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    turns = turns.where("conv_id is not null").select("conv_id", "turn", text("role"), text("text"))
    return turns.withColumn("digest", F.unhex(F.md5("text"))), [F.asc_nulls_first("turn"), F.col("role"), F.col("digest")]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of `turns` (conv_id, turn, role, text): its faults and its cheapest repair.

    `gaps` counts the missing numbers among its turns; `blank`, `duplicate` and `truncated`
    its rows by their first fault: no text, role and text as in an earlier row, no sentence
    mark at the end. `illegal` counts neighbours whose roles do not begin with su, ua or au.
    `audit` names the edits that cost least (`cost`) in order, K for keep, R for a new role,
    D for delete, I for insert; of equally cheap ones the first by letters. Rows go by turn,
    unknown ones first, then by role and the digest of their text. Null roles and texts are
    empty; rows with a null conv_id are left out.
    """
    turns, order = _known(turns)
    inner = F.btrim("text", F.lit(BLANKS))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("blank"), _BLANK).when(again, _DUPLICATE).when(F.col("cut"), _TRUNCATED).otherwise(0)
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    small = turns.select("conv_id", "turn", "role", "digest", (inner == "").alias("blank"), (~F.right(inner, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    states = small.withColumn("fault", fault).withColumn("state", (4 * F.col("fault") + role).cast("byte"))
    rows = states.repartition("conv_id").sortWithinPartitions("conv_id", *order, F.col("fault") == _DUPLICATE)
    return rows.select("conv_id", "turn", "state").mapInArrow(
        _audit, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _replay(batches):
    """Apply each conversation's audit, which comes before its rows."""
    due = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    conv, audit, at, last, number = None, "", 0, "", 0
    out: list[tuple] = []

    def insert():
        nonlocal at, last, number
        while audit[at:at + 1] == "I":
            out.append((conv, number, due[last], ""))
            at, last, number = at + 1, due[last][0], number + 1

    for batch in batches:
        for conv_id, given, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if given is not None:
                insert()
                conv, audit, at, last, number = conv_id, given, 0, "", 0
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit != "D":
                role = role if edit == "K" else due[last]
                out.append((conv, number, role, text))
                last, number = role[0], number + 1
        if out:
            yield _turn_rows(out)
            out.clear()
    insert()
    if out:
        yield _turn_rows(out)


def _turn_rows(rows: list[tuple]) -> pa.RecordBatch:
    conv, number, role, text = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(number, pa.int64()), pa.array(role, pa.string()), pa.array(text, pa.string())],
                                      names=["conv_id", "turn", "role", "text"])


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) after the edits in `audits`, numbered from 0.

    Each task holds whole conversations, one after the other and in order.
    """
    turns, order = _known(turns)
    both = audits.select("conv_id", "audit").unionByName(turns, allowMissingColumns=True)
    rows = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(_replay, "conv_id long, turn long, role string, text string")


def _digests(batches):
    conv, digest, done = None, None, []
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv_id != conv:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if done:
            yield _digest_rows(done)
            done.clear()
    if digest:
        yield _digest_rows([(conv, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    conv, digest = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(digest, pa.string())], names=["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each repaired conversation, its turns as lines `role:text`."""
    return repaired.mapInArrow(_digests, "conv_id long, sha256 string")
