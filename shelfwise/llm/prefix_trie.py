"""A trie of what conversations begin with, as flat node tables.

A node is a distinct sequence of first turns; its digest follows from the digest of the
sequence before it and its last turn. Each task takes whole conversations, lists the
distinct digests it meets and gives each a slot, from 0 without gaps, checked so that no two
share one. Counts go into one array per measure, and sums travel to the slots of the parents,
the deepest nodes first. Adding up equal nodes of all tasks gives the trie, so however many
conversations begin alike, a node costs one row per task.

A leaf and what a shared node saves count once in the whole trie, namely in the task that
holds the node's smallest conversation.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import whole_groups
from shelfwise.llm.word_hashes import mix
from shelfwise.session import shared_dir

_ROOT = bytes(16)
_PATHS = "conv_id long, depth long, node binary, parent binary, bytes long, ends boolean"


def _paths(batches):
    """One row per conversation and depth, from depth 0; a turn without digest adds none."""
    conv, depth, node, waiting = None, 0, _ROOT, None
    rows: list[tuple] = []
    for batch in batches:
        for conv_id, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "bytes"))):
            if conv_id != conv:
                if waiting:
                    rows.append((*waiting, True))
                conv, depth, node, waiting = conv_id, 0, _ROOT, (conv_id, 0, _ROOT, None, 0)
            if turn is not None:
                rows.append((*waiting, False))
                parent, node, depth = node, hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1
                waiting = conv_id, depth, node, parent, size
        if rows:
            yield _path_rows(rows)
            rows.clear()
    if waiting:
        yield _path_rows([(*waiting, True)])


def _path_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                      names=["conv_id", "depth", "node", "parent", "bytes", "ends"])


def node_slots(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A slot for each row of 128-bit digests, equal ones alike, and the first row of each slot.

    Slots are the ranks of 64-bit hashes. Should two digests share one, another hash is tried.
    """
    seed = np.uint64(0)
    while True:
        _, first, slot = np.unique(mix(digests[:, 0] + mix(digests[:, 1] ^ seed)), return_index=True, return_inverse=True)
        if (digests[first[slot]] == digests).all():
            return slot, first
        seed += np.uint64(1)


def _tries(batches, most: int):
    """The node table of each slice of conversations, one row per slot."""
    for table in whole_groups(batches, "conv_id", most):
        conv, depth, size, members, ended = (table[c].fill_null(0).to_numpy() for c in ("conv_id", "depth", "bytes", "n_convs", "n_ends"))
        ends, smallest = table["ends"].to_numpy(), members > 0
        digests = np.frombuffer(b"".join(table["node"].to_pylist()), np.uint64).reshape(-1, 2)
        slot, first = node_slots(digests)
        n = len(first)
        parent = slot[np.maximum(first - 1, 0)]  # the row before, but for the root
        level = depth[first]
        add = lambda at, values: np.bincount(at, values, n).astype(np.int64)
        children = add(slot[np.flatnonzero(smallest & (depth > 0)) - 1], None)
        leaves = add(slot, smallest & (members == ended))
        saved = np.zeros(n, np.int64)
        np.add.at(saved, slot, np.where(smallest, (members - 1) * size, 0))
        order = np.argsort(level, kind="stable")
        steps = np.searchsorted(level[order], np.arange(level.max() + 2))
        for deep in range(level.max(), 0, -1):
            nodes = order[steps[deep]:steps[deep + 1]]
            np.add.at(leaves, parent[nodes], leaves[nodes])
            np.add.at(saved, parent[nodes], saved[nodes])
        last = np.flatnonzero(ends)
        last = last[np.lexsort((conv[last], slot[last]))]
        at = np.append(0, np.cumsum(np.bincount(slot[last], minlength=n)))
        lowest = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(lowest, slot, conv)
        node = table["node"].take(pa.array(first))
        yield pa.RecordBatch.from_arrays(
            [node.combine_chunks(), pa.array(lowest), pa.array(level), pa.array(add(slot, None)), pa.array(children), pa.array(leaves), pa.array(saved),
             pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(conv[last]))],
            names=["node", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends"])


def prefix_trie(turns: DataFrame, table_rows: int = 1 << 16) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    `conv_id` is the smallest conversation that begins so, `depth` the number of turns, and
    `parent_conv_id` the parent's smallest conversation (null for the root, the empty
    beginning). `n_convs` counts those that begin so, `n_children` and `n_leaves` the next
    nodes and the childless ones below, or the node itself. `saved_bytes` is what storing shared
    turns once saves, here and below, in UTF-8 bytes of text. `ends` lists the conversations
    that end here, ascending.

    Turns go by `turn`, unknown ones first, then by role and the digest of their text. A row
    whose role and text are both null stands for a conversation and adds no turn; otherwise null
    is empty. Rows with a null conv_id are left out. Without conversations there is no root.
    A node table covers about `table_rows` turns.
    """
    shared_dir(turns.sparkSession)  # names the checkpoint folder
    said = F.col("role").isNotNull() | F.col("text").isNotNull()
    role, text = (F.coalesce(name, F.lit("")).cast("binary") for name in ("role", "text"))
    digest = F.when(said, F.unhex(F.md5(F.concat(F.md5(role), F.md5(text)).cast("binary"))))
    small = turns.where("conv_id is not null").select("conv_id", "turn", "role", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    ordered = small.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest")
    paths = ordered.select("conv_id", "digest", "bytes").mapInArrow(_paths, _PATHS).checkpoint()

    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                                      F.count("*").alias("n_convs"), F.sum(F.col("ends").cast("long")).alias("n_ends")).checkpoint()
    counted = paths.join(nodes.select("conv_id", "depth", "n_convs", "n_ends"), ["conv_id", "depth"], "left")
    rows = counted.repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    tries = rows.select("conv_id", "depth", "node", "bytes", "ends", "n_convs", "n_ends").mapInArrow(
        partial(_tries, most=table_rows), "node binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends array<long>")
    sums = tries.groupBy("node").agg(F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"),
                                     F.sort_array(F.flatten(F.collect_list("ends"))).alias("ends"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends")
