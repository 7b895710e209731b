"""Token ids of a corpus in an ORC table: ascending document order, row indexes, Bloom filters on ids.

Each file holds a range of document ids and numbers its token ids from 0 (`offset`), so any
stripe can be read alone and placed in the whole token stream with one sum per file. ORC
writes the integers run-length encoded; statistics and Bloom filters on `doc_id` let a
lookup skip files, stripes and row groups.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.batches import text_slices, texts
from shelfwise.llm.piece_tokens import piece_tokenizer


def _encode(batches, path: str, end_id: int):
    tokenizer, end, offset = piece_tokenizer(path), end_id.to_bytes(4, "little"), 0
    for batch in text_slices(batches):
        ids = [tokenizer.encode(text) + end for text in texts(batch)]
        counts = np.array([len(i) // 4 for i in ids], np.int64)
        ends = np.cumsum(counts)
        values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(offset + ends - counts), pa.array(counts),
             pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), values)],
            names=["doc_id", "offset", "n_tokens", "ids"])
        offset += int(ends[-1])


def write_token_table(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode `docs` (doc_id, text; other columns are ignored) and write the ids to `path`.

    A null or empty text is the end id alone; repeated doc_ids stay separate rows.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(partial(_encode, path=tokenizer_path, end_id=end_id),
                                 "doc_id long, offset long, n_tokens long, ids array<int>")
    (encoded.select(F.spark_partition_id().alias("part"), "*").write
     .option("orc.compress", "zstd").option("orc.stripe.size", 16 << 20).option("orc.row.index.stride", 1000)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01)
     .orc(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids); `start` counts the ids of all documents before this one."""
    table = spark.read.schema("part int, doc_id long, offset long, n_tokens long, ids array<int>").orc(path)
    files = table.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one short row per file, so it can be broadcast
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", F.coalesce(earlier, F.lit(0)).alias("before"))
    return table.join(F.broadcast(files), "part").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: pa.ListArray) -> pa.Array:
    """The crc32 of each list of ids, written as little-endian 32-bit integers."""
    ends = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    raw = memoryview(ids.flatten().to_numpy().astype("<u4")).cast("B")
    return pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())


def _digest(batches):
    for batch in batches:
        ids = batch.column("ids")
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ids.offsets.to_numpy()).astype(np.int64)), ids_crc32(ids)],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(table: DataFrame) -> DataFrame:
    """Per document of a token table: where its ids start, how many they are, and their crc32."""
    return table.select("doc_id", "start", "ids").mapInArrow(
        _digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
