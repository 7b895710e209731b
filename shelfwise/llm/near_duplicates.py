"""Near-duplicate documents: ProbMinHash signatures, banding, exact verification, components.

Exact copies are grouped first, so only distinct texts are compared. Texts that agree in a
band, or in two neighbouring bands, share a bucket. They are first compared with the first
text of each bucket, one pair per member however large it is. That joins most groups. Where
a bucket still holds texts of several groups, each of its texts then proposes the closest
text of another group by signature, and the proposals are compared, until none adds a link.
That leaves few links out. At last all pairs that share a band but no group, and are alike by
signature, are compared where they meet, so none is missed because others were closer. A task
holds about BLOCK texts on either side, and only links between groups leave it.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import text_slices, texts, whole_groups
from shelfwise.llm.prob_minhash import probability_jaccard, shingles, signatures
from shelfwise.llm.word_hashes import mix
from shelfwise.session import shared_dir

BANDS, ROWS = 25, 5
#: Texts of a bucket that one task compares with each other; larger buckets are dealt anew each round,
#: and in all combinations of blocks at last.
BLOCK = 1024


def _band_keys(values: np.ndarray) -> np.ndarray:
    """A key for each band of each signature (even), and for each band with the next one (odd)."""
    bands = values.reshape(len(values), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + bands[:, :, row])
    both = mix(keys + np.roll(keys, 1, axis=1) * np.uint64(3))
    return np.concatenate([keys & ~np.uint64(1), both | np.uint64(1)], axis=1)


def _sign(batches, k: int):
    for batch in text_slices(batches):
        values = signatures(texts(batch), k, BANDS * ROWS)
        rows = [row.tobytes() if row.any() else None for row in values]
        sketches = [row.tobytes() for row in values.astype(np.uint8)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), pa.array(rows, pa.binary()), pa.array(sketches, pa.binary())],
                                         names=["doc_id", "copy", "signature", "sketch"])


def _sketches(column: pa.Array) -> np.ndarray:
    """One byte of each register; enough to estimate similarities."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def _bands(batches):
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, BANDS * ROWS)
        keys = _band_keys(values).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("doc_id").to_numpy(), keys.shape[1])), pa.array(keys.ravel())], names=["doc_id", "bucket"])


def _likely(batches, least: float):
    for batch in batches:
        a, b = _sketches(batch.column("sketch_a")), _sketches(batch.column("sketch_b"))
        yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))


def _closest(batches, least: float, each: int):
    """For each text of a block, the closest ones by signature that belong to other groups."""
    for table in whole_groups(batches, "block", most=1 << 13):
        block, doc, group = (table[c].to_numpy() for c in ("block", "doc_id", "root"))
        sketches = _sketches(table["sketch"])
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        found = []
        for start, end in zip(starts, np.append(starts[1:], len(block))):
            docs, groups, registers = doc[start:end], group[start:end], sketches[start:end].T
            if (groups == groups[0]).all():
                continue
            for row in range(0, len(docs), 256):
                part = slice(row, row + 256)
                alike = np.zeros((len(docs[part]), len(docs)), np.uint8)
                for register in registers:
                    alike += register[part, None] == register
                alike[groups[part, None] == groups] = 0
                if len(docs) > each:
                    top = np.argpartition(alike, -each, axis=1)[:, -each:]
                else:
                    top = np.broadcast_to(np.arange(len(docs)), alike.shape)
                a, b = np.nonzero(np.take_along_axis(alike, top, 1) >= least * BANDS * ROWS)
                found.append((docs[part][a], docs[top[a, b]]))
        if found:
            pairs = np.unique(np.sort(np.concatenate([np.stack(x, axis=1) for x in found]), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def similarities(texts_a: list[str], texts_b: list[str], k: int) -> np.ndarray:
    """Probability Jaccard similarity of the weighted shingles of each pair of texts."""
    n = len(texts_a)
    owner, hashes, weights = shingles(texts_a + texts_b, k)
    order = np.lexsort((hashes, owner % n))
    owner, hashes, weights = owner[order], hashes[order], weights[order]
    pair, first = owner % n, owner < n
    new = np.append(True, (pair[1:] != pair[:-1]) | (hashes[1:] != hashes[:-1])) if len(pair) else np.zeros(0, bool)
    at = np.cumsum(new) - 1
    size = int(new.sum())
    return probability_jaccard(pair[new], np.bincount(at, weights * first, size), np.bincount(at, weights * ~first, size), n)


class _Groups(dict):
    """Which groups are linked: each leads to a smaller one, or to itself."""

    def root(self, group: int) -> int:
        while (up := self.get(group, group)) != group:
            self[group] = group = self.get(up, up)
        return group

    def join(self, a: int, b: int) -> bool:
        """Link two groups; false if they were linked already."""
        a, b = sorted((self.root(a), self.root(b)))
        self[b] = a
        return a != b


def _links_apart(batches, k: int, least: float, most: int = 1 << 16):
    """Links between the groups of each bucket: each asking text is compared with all that are asked.

    A pair that shares several buckets is compared in the one of its first band. Pairs of groups
    that earlier links of the task join are passed over.
    """
    for table in whole_groups(batches, "block", most=1 << 10):
        block, bucket, doc, group, asks, is_asked = (table[c].to_numpy() for c in ("block", "bucket", "doc_id", "root", "asks", "asked"))
        bodies, linked = table["text"].to_pylist(), _Groups()
        sizes = np.array([len(body) for body in bodies])
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, BANDS * ROWS)
        keys = _band_keys(values)[:, :BANDS].view(np.int64)
        asking, asked = np.flatnonzero(asks), np.flatnonzero(is_asked)
        first = np.searchsorted(block[asked], block[asking])
        ends = np.cumsum(np.searchsorted(block[asked], block[asking], "right") - first)
        links = []
        for start in range(0, int(ends[-1]) if len(ends) else 0, most):
            pair = np.arange(start, min(start + most, int(ends[-1])))
            row = np.searchsorted(ends, pair, "right")
            a, b = asking[row], asked[first[row] + pair - np.append(0, ends)[row]]
            once = (group[a] != group[b]) & ((doc[a] < doc[b]) | ~(asks[b] & is_asked[a]))
            a, b = a[once], b[once]
            equal = values[a] == values[b]
            near = equal.mean(axis=1) >= least - 0.1
            a, b, equal = a[near], b[near], equal[near]
            band = equal.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
            here = keys[a, band] == bucket[a]
            a, b = a[here], b[here]
            slices = np.cumsum(sizes[a] + sizes[b]) >> 20
            for at in np.split(np.arange(len(a)), np.flatnonzero(np.diff(slices)) + 1):
                at = np.array([i for i in at if linked.root(group[a[i]]) != linked.root(group[b[i]])], np.int64)
                if not len(at):
                    continue
                alike = similarities([bodies[i] for i in a[at]], [bodies[i] for i in b[at]], k) >= least
                links += [(group[a[i]], group[b[i]]) for i in at[alike] if linked.join(group[a[i]], group[b[i]])]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in links]), pa.array([x for _, x in links])], names=["a", "b"])


def _missing_links(grouped: DataFrame, texts: DataFrame, k: int, least: float) -> DataFrame:
    """Links (a, b) between groups of which similar texts share a bucket.

    Of two groups at least one is not the bucket's largest. So in a large bucket the texts outside
    the largest group ask all its texts, in blocks of both: a crowd that is one group already
    costs its size, not the square.
    """
    sizes = grouped.groupBy("bucket", "root").agg(F.sum(F.lit(1) + F.col("length") / 4096).alias("size"))
    buckets = (sizes.groupBy("bucket").agg(F.max(F.struct("size", "root")).alias("top"), F.sum("size").alias("all"), F.count("*").alias("groups"))
               .where("groups > 1").select("bucket", F.col("top.root").alias("largest"), F.ceil((F.col("all") - F.col("top.size")) / BLOCK).alias("askers"),
                                           F.ceil(F.col("all") / BLOCK).alias("others")))
    rows = grouped.select("bucket", "doc_id", "root").join(buckets, "bucket")
    part, asks = F.xxhash64("doc_id"), F.col("root") != F.col("largest")

    def sent(rows: DataFrame, asks, asked: bool, asker, other) -> DataFrame:
        return rows.select("bucket", "doc_id", "root", asks.alias("asks"), F.lit(asked).alias("asked"), F.xxhash64("bucket", asker, other).alias("block"))

    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias("each")
    small, large = rows.where("others = 1"), rows.where("others > 1")
    dealt = (sent(small, asks, True, F.lit(0), F.lit(0))
             .unionByName(sent(large.where(asks).select("*", every("others")), F.lit(True), False, F.pmod(part, "askers"), F.col("each")))
             .unionByName(sent(large.select("*", every("askers")), F.lit(False), True, F.col("each"), F.pmod(part, "others"))))
    return (dealt.join(texts, "doc_id").repartition("block").sortWithinPartitions("block")
            .mapInArrow(partial(_links_apart, k=k, least=least), "a long, b long"))


def _similar(batches, k: int, least: float):
    for batch in text_slices(text_slices(batches, "text_a"), "text_b"):
        yield batch.select(["a", "b"]).filter(pa.array(similarities(texts(batch, "text_a"), texts(batch, "text_b"), k) >= least))


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for each node of undirected links (a, b); root is the smallest node it connects to.

    Alternates large-star and small-star steps until the links are stars around the roots.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = links.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")) \
            .select("x.*").where("a > b").distinct().checkpoint()


@contextmanager
def _arrow_rows(spark: SparkSession, most: int):
    """Send at most that many rows at once to Python, for what is computed inside."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def near_duplicate_groups(docs: DataFrame, k: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, copy, group_id) per row: the group's smallest doc_id; `copy` is the text's MD5.

    Texts belong together if their weighted shingles of `k` words have a probability Jaccard
    similarity of at least `similarity`, directly or through others. Null texts are empty;
    texts without words are only ever copies of each other. Rows with a null doc_id are left
    out; different texts that share a doc_id are compared as one document.
    """
    shared_dir(docs.sparkSession)  # names the checkpoint folder
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("copy", F.md5("text"))
    signed = docs.mapInArrow(partial(_sign, k=k), "doc_id long, copy string, signature binary, sketch binary")
    distinct = signed.groupBy("copy").agg(F.min(F.struct("doc_id", "signature", "sketch")).alias("x")).select("copy", "x.*")
    distinct = distinct.checkpoint()
    worded = distinct.where("signature is not null")
    sketches = worded.select("doc_id", "sketch")

    buckets = worded.select("doc_id", "signature").mapInArrow(_bands, "doc_id long, bucket long")
    firsts = buckets.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    shared = buckets.join(firsts, "bucket").checkpoint()
    pairs = shared.where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()
    # Estimates stray from the similarity by 0.036 (one standard deviation) at 0.8.
    likely = (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
              .mapInArrow(partial(_likely, least=similarity - 0.15), "a long, b long").checkpoint())
    candidates = docs.join(shared.select("doc_id").distinct(), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")).checkpoint()

    def links(pairs: DataFrame) -> DataFrame:
        with _arrow_rows(docs.sparkSession, 500):  # each row carries two whole texts
            return (pairs.join(candidates.toDF("a", "text_a"), "a").join(candidates.toDF("b", "text_b"), "b")
                    .mapInArrow(partial(_similar, k=k, least=similarity), "a long, b long").checkpoint())

    tested, roots, turn = likely, connected(links(likely)), 0
    while True:
        turn += 1
        grouped = shared.join(roots, shared["doc_id"] == roots["node"], "left").withColumn("root", F.coalesce("root", "doc_id"))
        block = F.xxhash64("bucket", F.xxhash64("doc_id", F.lit(turn)) % F.ceil(F.col("n") / BLOCK))
        unsettled = grouped.groupBy("bucket").agg((F.min("root") < F.max("root")).alias("open")).where("open").select("bucket")
        rows = grouped.join(unsettled, "bucket").select("doc_id", "root", block.alias("block")).join(sketches, "doc_id")
        proposed = rows.repartition("block").sortWithinPartitions("block").mapInArrow(
            partial(_closest, least=similarity - 0.1, each=1), "a long, b long").distinct().join(tested, ["a", "b"], "left_anti").checkpoint()
        tested = tested.unionByName(proposed)
        new = links(proposed)
        if new.isEmpty():
            break
        roots = connected(roots.toDF("a", "b").unionByName(new))
    single = grouped.where("bucket % 2 = 0")  # texts that agree in two bands share the bucket of either
    bodies = candidates.join(worded.select("doc_id", "signature"), "doc_id")
    with _arrow_rows(docs.sparkSession, 500):
        rest = _missing_links(single.join(candidates.select("doc_id", F.length("text").alias("length")), "doc_id"), bodies, k, similarity).checkpoint()
    if not rest.isEmpty():
        roots = connected(roots.toDF("a", "b").unionByName(rest))
    groups = distinct.join(roots, distinct["doc_id"] == roots["node"], "left").select(
        "copy", F.coalesce("root", "doc_id").alias("group_id"))
    return docs.select("doc_id", "copy").join(groups, "copy")


def first_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents whose doc_id is their group's id, once each; all columns stay."""
    kept = groups.where("doc_id = group_id").select(F.col("doc_id").alias("id"), "copy").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.md5(F.coalesce("text", F.lit(""))).alias("copy"))
    return rows.join(kept, ["id", "copy"]).dropDuplicates(["id", "copy"]).select("row.*")
