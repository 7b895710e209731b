"""Nearest vectors by inner product: int8 block products with error bounds, then exact scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from shelfwise.llm.vector_blocks import first_k, nearest


def _quantise(vectors: np.ndarray):
    """Components as whole numbers from -127 to 127, their scale, and the length of what rounding took."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    whole = np.rint(vectors / scale)
    return whole, scale[:, 0], np.linalg.norm(vectors - whole * scale, axis=1)


def best_products(query_ids, queries, ids, vectors, k):
    """Pairs that can be among the k largest inner products of a query, rescored in double precision.

    A product of rounded vectors is off by at most |q - q'| |x| + |q'| |x - x'|.
    """
    whole_q, scale_q, lost_q = _quantise(queries)
    whole_x, scale_x, lost_x = _quantise(vectors)
    exact = np.float32 if 127 * 127 * queries.shape[1] < 1 << 24 else np.float64  # sums of int8 products stay whole
    about = (whole_q.astype(exact) @ whole_x.astype(exact).T).astype(np.float64) * scale_q[:, None] * scale_x
    off = np.outer(lost_q, np.linalg.norm(vectors, axis=1)) + np.outer(np.linalg.norm(whole_q, axis=1) * scale_q, lost_x)
    off += 1e-12 * (np.abs(about) + off)
    about[query_ids[:, None] == ids] = -np.inf
    if len(ids) > k:
        least = np.partition(about - off, -k, axis=1)[:, -k]
        q, v = np.nonzero((about + off >= least[:, None]) & (about > -np.inf))
    else:
        q, v = np.nonzero(about > -np.inf)
    score = np.concatenate([np.zeros(0), *((queries[q[i:i + 65536]] * vectors[v[i:i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536))])
    return first_k(q, v, score, ids, k)


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k vectors with the largest inner product for each query; see `vector_blocks.nearest`."""
    return nearest(vectors, is_query, k, best_products, "double", keep_zero=False)
