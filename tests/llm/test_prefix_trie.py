"""Tries of made-up chats against a plain count over all beginnings."""

import random

import numpy as np

from shelfwise.llm.prefix_trie import node_slots, prefix_trie


def plain_trie(talks):
    members, ends = {}, {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(talk[:depth], []).append(conv)
        ends.setdefault(talk, []).append(conv)
    out = {}
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaves = sum(not any(len(m) == len(b) + 1 and m[:-1] == b for m in members) for b in below)
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(m) == len(node) + 1 for m in below), leaves,
            sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b), tuple(sorted(ends.get(node, []))))
    return out


def test_trie_equals_a_plain_count(spark):
    rng = random.Random(4)
    talks = {i: tuple((rng.choice("ua"), rng.choice(["é", "b", ""])) for _ in range(rng.randrange(6))) for i in range(120)}
    talks |= {500 + i: talks[3] + (("u", "same"),) * 30 for i in range(40)}
    rows = [(c, at, role, text or None, "n") for c, talk in talks.items() for at, (role, text) in enumerate(talk)]
    rows += [(c, None, None, None, "n") for c in talks] + [(None, 1, "u", "lost", "n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(6)
    for most in (1 << 16, 20):  # one node table a task, and many
        got = {(r.conv_id, r.depth): (*r[2:7], tuple(r.ends)) for r in prefix_trie(turns, most).collect()}
        assert got == plain_trie(talks)
    assert prefix_trie(turns.limit(0)).isEmpty()


def test_slots_are_dense_and_never_shared():
    digests = np.random.default_rng(1).integers(0, 9, (500, 2)).astype(np.uint64)
    slot, first = node_slots(digests)
    assert sorted(set(slot)) == list(range(len(np.unique(digests, axis=0)))) and (digests[first[slot]] == digests).all()
