"""Byte-level BPE ids by a local rank file, and the bytes those ids decode to."""

from __future__ import annotations

import base64
import hashlib
import re
from functools import cache, partial

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from shelfwise.llm.batches import text_slices, texts

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: No match of the split pattern reaches across a blank between two other characters.
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


@cache
def rank_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int) -> list[str]:
    """Cut a text into parts of at least `size` characters where the ids cannot change."""
    parts, start = [], 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        parts.append(text[start:cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


def encode(encoding: tiktoken.Encoding, text: str, size: int = 1 << 16) -> list[int]:
    """Ids of the whole text, without special tokens."""
    return [i for part in safe_parts(text, size) for i in encoding.encode_ordinary(part)]


def _round_trip(batches, path: str, keep: bool):
    encoding = rank_encoding(path)
    for batch in text_slices(batches):
        ids = [encode(encoding, text) for text in texts(batch)]
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(",".join(map(str, i)).encode()).hexdigest() for i in ids], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(encoding.decode_bytes(i)).hexdigest() for i in ids], pa.string()),
        }
        if keep:
            columns = {"doc_id": columns["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32())),
                       "decoded": pa.array([encoding.decode_bytes(i) for i in ids], pa.binary())}
        yield pa.RecordBatch.from_pydict(columns)


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: its ids and the bytes decoded from them. A null text is empty."""
    return docs.select("doc_id", "text").mapInArrow(partial(_round_trip, path=ranks_path, keep=True),
                                                    "doc_id long, ids array<int>, decoded binary")


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Like `encode_and_decode`, with only the number of ids and SHA-256 digests of ids and bytes."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_round_trip, path=ranks_path, keep=False),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
