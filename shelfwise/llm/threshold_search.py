"""Exact top-k by integer inner product with the threshold algorithm over sorted lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from shelfwise.llm.vector_blocks import first_k, nearest


def best_by_threshold(query_ids, queries, ids, vectors, k, scale: int = 256, first_depth: int = 32):
    """The k best of a block: read each dimension's list from its best end, in step.

    Every vector met is scored in full. Reading stops when the best score that an unseen
    vector could have is below the kth found.
    """
    queries, vectors = np.floor(scale * queries), np.floor(scale * vectors)
    largest = np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1]
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64  # sums stay exact
    queries, vectors = queries.astype(kind), np.ascontiguousarray(vectors.astype(kind))
    rising = np.argsort(vectors, axis=0, kind="stable")
    found = []
    for number, (own, query) in enumerate(zip(query_ids, queries)):
        used = np.flatnonzero(query)
        falls = query[used] > 0
        seen = ids == own
        score = np.full(len(ids), np.iinfo(np.int64).min)
        read, depth = 0, first_depth
        while True:
            depth = min(depth, len(ids))
            if len(used):
                lists = np.concatenate([rising[len(ids) - depth:len(ids) - read, used[falls]].ravel(), rising[read:depth, used[~falls]].ravel()])
                fresh = np.zeros(len(ids), bool)
                fresh[lists] = True
                new = np.flatnonzero(fresh & ~seen)
            else:
                new = np.flatnonzero(~seen)
                depth = len(ids)
            seen[new] = True
            score[new] = vectors[new] @ query
            if depth == len(ids):
                break
            edge = np.where(falls, vectors[rising[len(ids) - depth, used], used], vectors[rising[depth - 1, used], used])
            if np.count_nonzero(seen) > k and float(edge @ query[used]) < np.partition(score, -k)[-k]:
                break
            read, depth = depth, depth * 4
        kept = np.flatnonzero(seen & (ids != own))
        if len(kept) > k:
            kept = kept[score[kept] >= np.partition(score[kept], -k)[-k]]
        found.append((np.full(len(kept), number), kept, score[kept]))
    q, v, score = (np.concatenate(x) for x in zip(*found))
    return first_k(q, v, score, ids, k)


def top_by_threshold(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k largest inner products of floor(256 x) components for each query; see `vector_blocks.nearest`."""
    return nearest(vectors, is_query, k, best_by_threshold, "long", keep_zero=True, query_rows=256)
