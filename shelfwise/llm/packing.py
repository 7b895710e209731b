"""Pack documents into as few token sequences as possible with a grouping genetic algorithm.

Pieces are dealt at random into blocks of bounded size. Several islands evolve a packing of
each block: crossover injects whole well-filled sequences of one parent into the other,
removes the sequences that would hold a piece twice, and best-fits the displaced pieces.
Between epochs the best packing of each island migrates to all islands of its block.
Pieces of sequences left badly filled are dealt and packed once more.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import text_slices, texts
from shelfwise.llm.piece_tokens import piece_tokenizer
from shelfwise.llm.token_table import ids_crc32
from shelfwise.session import shared_dir

PIECE_COLUMNS = ["doc_id", "piece", "start", "length"]


def _pieces(batches, path: str, end_id: int, capacity: int, remembered: int):
    tokenizer, end = piece_tokenizer(path, remembered), end_id.to_bytes(4, "little")
    for batch in text_slices(batches):
        encoded = [tokenizer.encode(text) + end for text in texts(batch)]
        rows = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
            total = len(ids) // 4
            cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
            rows += [(doc_id, i, a, b - a) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
        ends = np.append(0, np.cumsum(columns[3].to_numpy())).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
        yield pa.RecordBatch.from_arrays([*columns, ids], names=[*PIECE_COLUMNS, "ids"])


def document_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, remembered: int = 400_000) -> DataFrame:
    """One row per piece, with its token ids; documents over `capacity` tokens are cut into full pieces after a first, maybe shorter one.

    Each task remembers the ids of `remembered` to twice as many words: fewer save memory and cost time.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_pieces, path=tokenizer_path, end_id=end_id, capacity=capacity, remembered=remembered),
        "doc_id long, piece int, start long, length long, ids array<int>")


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, room: list[int], capacity: int) -> None:
    """Put `items`, longest first, each into the fullest bin that has room; changes `bins` and `room`."""
    having: dict[int, list[int]] = {}
    mask = 0
    for b, r in enumerate(room):
        if r:
            having.setdefault(r, []).append(b)
            mask |= 1 << r
    for item in items[np.argsort(-lengths[items], kind="stable")].tolist():
        length = int(lengths[item])
        if fits := mask >> length:
            r = length + (fits & -fits).bit_length() - 1
            b = having[r].pop()
            if not having[r]:
                mask ^= 1 << r
        else:
            b, r = len(room), capacity
            room.append(capacity)
        bins[item], room[b] = b, r - length
        if r > length:
            having.setdefault(r - length, []).append(b)
            mask |= 1 << (r - length)


def _crossover(lengths, into, donor, rng, capacity):
    """A child of two packings: `into` with well-filled bins of `donor`."""
    filled = np.bincount(donor, lengths)
    good = np.flatnonzero(filled >= np.quantile(filled, 0.5))
    injected = np.zeros(len(filled), bool)
    injected[rng.choice(good, max(1, len(good) // 2), replace=False)] = True
    moves = injected[donor]
    broken = np.zeros(into.max() + 1, bool)
    broken[into[moves]] = True
    # The least filled bins are dissolved too, as only they can become fewer.
    fill = np.bincount(into, lengths)
    broken |= fill <= np.quantile(fill, 0.05)
    displaced = np.flatnonzero(broken[into] & ~moves)
    child = np.where(moves, donor + len(broken), into)
    stay = ~broken[into] | moves
    names, dense = np.unique(child[stay], return_inverse=True)
    child = np.full(len(lengths), -1)
    child[stay] = dense
    room = (capacity - np.bincount(dense, lengths[stay], len(names)).astype(np.int64)).tolist()
    best_fit(lengths, displaced, child, room, capacity)
    return child


def _fitness(lengths, bins):
    filled = np.bincount(bins, lengths)
    return -np.count_nonzero(filled), float((filled ** 2).sum())


def evolve(lengths: np.ndarray, elites: list[np.ndarray], seed: int, capacity: int,
           population: int = 4, generations: int = 8) -> np.ndarray:
    """The best packing (bin of each piece) found from `elites` and fresh best-fit packings."""
    rng, everyone = np.random.default_rng(seed), list(elites)
    while len(everyone) < population:
        bins, room = np.full(len(lengths), -1), []
        late = rng.random(len(lengths)) < 0.1 * len(everyone) / population  # other orders give other packings
        best_fit(lengths, np.flatnonzero(~late), bins, room, capacity)
        best_fit(lengths, np.flatnonzero(late), bins, room, capacity)
        everyone.append(bins)
    least = -(-int(lengths.sum()) // capacity)
    for _ in range(generations):
        everyone.sort(key=lambda bins: _fitness(lengths, bins), reverse=True)
        if -_fitness(lengths, everyone[0])[0] == least:
            break
        a, b = rng.choice(len(everyone), 2, replace=False)
        everyone[-1] = _crossover(lengths, everyone[min(a, b)], everyone[max(a, b)], rng, capacity)
    return max(everyone, key=lambda bins: _fitness(lengths, bins))


def _epoch(key, block: pd.DataFrame, capacity: int, islands: int) -> pd.DataFrame:
    """One island's epoch: rows of its block with the elites of all islands so far in `elites`."""
    block = block.sort_values(["doc_id", "piece", "tie"], ignore_index=True)
    past = np.array(block["elites"].tolist(), np.int64).reshape(len(block), -1)
    best = evolve(block["length"].to_numpy(), list(past.T), int(key[0]) * islands + int(key[1]), capacity)
    return block.assign(bin=best)[["island", "bin", "block", *PIECE_COLUMNS, "tie"]]


def _settle(block: pd.DataFrame) -> pd.DataFrame:
    """The best island's packing of a block, with places in the sequences."""
    solutions = np.array(block["elites"].tolist(), np.int64).T
    lengths = block["length"].to_numpy()
    best = max(solutions, key=lambda bins: _fitness(lengths, bins))
    out = block[["block", *PIECE_COLUMNS, "tie"]].assign(bin=best).sort_values(["bin", "doc_id", "piece", "tie"])
    by_bin = out.groupby("bin")["length"]
    return out.assign(offset=by_bin.cumsum() - out["length"], filled=by_bin.transform("sum"))


def _pack_blocks(pieces: DataFrame, n_blocks: int, salt: int, capacity: int, islands: int, epochs: int) -> DataFrame:
    fields = "block long, doc_id long, piece int, start long, length long, tie long"
    rows = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "tie", F.lit(salt)), F.lit(n_blocks)))
    rows = rows.withColumn("elites", F.array().cast("array<long>"))
    keys = ["block", *PIECE_COLUMNS, "tie"]
    for _ in range(epochs):
        dealt = rows.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
        found = dealt.groupBy("block", "island").applyInPandas(
            partial(_epoch, capacity=capacity, islands=islands),
            "island int, bin long, " + fields)
        rows = found.groupBy(*keys).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("island", "bin"))), lambda x: x["bin"]).alias("elites"))
    return rows.groupBy("block").applyInPandas(_settle, fields + ", bin long, offset long, filled long")


def pack_pieces(pieces: DataFrame, capacity: int, block_pieces: int = 8192, islands: int = 2, epochs: int = 2,
                well_filled: float = 0.995) -> DataFrame:
    """Give every piece a `sequence_id` and its `offset` there; sequences have no gaps.

    Expects the columns of `document_pieces` and keeps them, so a sequence is the `ids` of its
    rows in the order of `offset`. Only keys and lengths take part in the search. Repeated
    rows are packed separately; an empty table gives an empty result.
    """
    shared_dir(pieces.sparkSession)  # names the checkpoint folder
    pieces = pieces.select(*PIECE_COLUMNS, "ids", F.monotonically_increasing_id().alias("tie")).checkpoint()
    full = pieces.where(F.col("length") == capacity).select(
        *PIECE_COLUMNS, "ids", (-1 - F.col("tie")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.where(F.col("length") < capacity)
    rest = short.drop("ids")
    blocks = lambda rows: max(1, -(-rows.count() // block_pieces))
    first = _pack_blocks(rest, blocks(rest), 0, capacity, islands, epochs).checkpoint()
    settled = F.col("filled") >= well_filled * capacity
    poor = first.where(~settled).select(*PIECE_COLUMNS, "tie")
    again = _pack_blocks(poor, blocks(poor), 1, capacity, islands, epochs)
    number = lambda turn: (F.col("block") * 2 + turn) * F.lit(1 << 24) + F.col("bin")
    places = (first.where(settled).select("tie", number(0).alias("sequence_id"), "offset")
              .unionByName(again.select("tie", number(1).alias("sequence_id"), "offset")))
    return full.unionByName(short.join(places, "tie").select(*PIECE_COLUMNS, "ids", "sequence_id", "offset"))


def _digest(batches):
    for batch in batches:
        columns = [ids_crc32(batch.column(name)) if name == "ids" else batch.column(name) for name in batch.schema.names]
        yield pa.RecordBatch.from_arrays(columns, names=["ids_crc32" if name == "ids" else name for name in batch.schema.names])


def packed_digests(packed: DataFrame) -> DataFrame:
    """Packed pieces with the crc32 of their ids in place of the ids."""
    return packed.mapInArrow(
        _digest, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
