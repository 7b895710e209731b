"""Cheapest repairs against a search over all edits. All chat turns are made up, many of them broken on purpose."""

import hashlib
import heapq
import random

import numpy as np
import pyarrow as pa

from shelfwise.llm.batches import whole_groups
from shelfwise.llm.conversation_repair import audit_conversations, cheapest_edits, conversation_digests, repair_conversations

DUE = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def best_repair(rows):
    """Cost, edits and text of the cheapest repair, of equals the one first by letters: cheapest way first."""
    seen, faults = set(), []
    for role, text in rows:
        inner = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not inner else "duplicate" if (role, text) in seen else "truncated" if inner[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return faults, cost, audit, "\n".join(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        push = lambda more, letter, step, role=None, text="": heapq.heappush(heap, (
            cost + more, audit + letter, at + step, last if role is None else role[:1], out if role is None else (*out, f"{role}:{text}")))
        push(5, "I", 0, DUE[last])
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            push(2, "D", 1)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                push(1 + extra, "R", 1, DUE[last], text)
                if last + role[:1] in (["s", "u"] if not last else ["su", "au", "ua"]) and role:
                    push(extra, "K", 1, role, text)


def made_up(rng, n):
    return [(rng.choice(["user", "assistant"] * 4 + ["system", "tool", ""]), rng.choice(["Hi.", "Yes", "", " \n", f"{rng.random()}!", f"{rng.random()}? ", "Odd one"])) for _ in range(n)]


def test_repairs_equal_a_full_search(spark):
    rng = random.Random(11)
    talks = {i: made_up(rng, rng.randrange(1, 12)) for i in range(400)} | {900: made_up(rng, 300)}
    rows = [(i, 3 * at + 1, role, text, "x") for i, talk in talks.items() for at, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "x")], "conv_id long, turn long, role string, text string, audit string").repartition(5)
    audits = audit_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair_conversations(turns, audits)).collect()}
    got = audits.collect()
    assert len(got) == len(talks)
    for r in got:
        talk = talks[r.conv_id]
        faults, cost, audit, text = best_repair(talk)
        assert (r.cost, r.audit) == (cost, audit), talk
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == 2 * (len(talk) - 1)
        assert r.illegal == sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert digests.get(r.conv_id, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_unknown_turns_and_nulls(spark):
    rows = [(1, None, None, None), (1, 5, "user", "Hello."), (1, None, "user", "First."), (1, 7, "assistant", "Bye."), (2, None, "user", None), (1, 7, "assistant", "Bye.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in audit_conversations(turns).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[2].gaps, got[2].audit) == (1, 1, 1, 0, "D")
    assert [(r.role, r.text) for r in repair_conversations(turns, audit_conversations(turns)).orderBy("turn").collect()] == [("user", "Hello."), ("assistant", "Bye.")]
    assert audit_conversations(turns.limit(0)).isEmpty()


def test_conversations_cut_into_blocks_cost_the_same():
    rng = np.random.default_rng(1)
    state, conv = rng.integers(0, 16, 3000), np.sort(rng.integers(0, 40, 3000))
    whole = cheapest_edits(state, conv)
    for rows in (1, 7, 64):
        costs, audits = cheapest_edits(state, conv, rows)
        assert (costs == whole[0]).all() and audits == whole[1]


def test_groups_stay_whole_in_batches_of_any_size():
    rng = np.random.default_rng(2)
    values = np.sort(np.append(rng.integers(0, 30, 500), np.full(400, 12)))
    for size in (1, 7, 100, 900):
        batches = [pa.RecordBatch.from_pydict({"x": values[i:i + size]}) for i in range(0, len(values), size)]
        tables = [t["x"].to_numpy() for t in whole_groups(batches, "x", most=50)]
        assert (np.concatenate(tables) == values).all() and len(tables) > 1
        assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
