"""Remove passages that a corpus repeats, found by compacting a De Bruijn graph of its words.

Runs of `window` words are the graph's edges. An edge that occurs again leads to the place
where it occurs first. Neighbouring repeated edges whose first places follow each other form
a path without branches; it is compacted into one span, which its source coordinates
describe. Edges are equal if 48 bits of their hashes are, and the 64-bit hash of a run of
words within them.

To keep the shuffle small, edges travel in groups: neighbouring windows that share their
smallest inner run of `anchor` words, at one place, form one row. Equal windows have equal
such runs, so a row whose run occurs nowhere else holds no repeated window. Of equal groups in
one slice of documents only the first travels; the others repeat it, so their spans are known.
Hence a passage that stands in a large share of the documents sends a row per slice.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.batches import text_slices, texts, whole_groups
from shelfwise.llm.word_hashes import WordRuns, mix

#: A word: no blank and none of the control characters from tab to carriage return.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPAN = "doc_id long, version int, begin int, end int, source_doc_id long, source_begin int"
_EDGES = "anchor long, doc_id long, version int, begin int, edges binary, end int, source_doc_id long, source_begin int"
_WIDTH = 6  # bytes of an edge's hash


def _edges(batches, window: int, anchor: int):
    """Groups of windows, as their hashes, or as spans where an equal group of the slice comes earlier."""
    for batch in text_slices(batches):
        bodies = texts(batch)
        words = WordRuns(bodies)
        begin, edges = words.runs(window)
        if not len(begin):
            continue
        inner = words.hashes(np.arange(words.n_words - anchor + 1), np.arange(anchor, words.n_words + 1))
        smallest, place = inner[begin], begin.copy()
        for shift in range(1, window - anchor + 1):
            lower = np.flatnonzero(inner[begin + shift] < smallest)
            place[lower] = begin[lower] + shift
            smallest[lower] = inner[place[lower]]
        at = np.append(np.flatnonzero(np.append(True, place[1:] != place[:-1])), len(begin))
        count, start = np.diff(at), begin[at[:-1]]
        text = np.searchsorted(words.first, start, "right") - 1
        doc = batch.column("doc_id").to_numpy()[text]
        version = (np.array([zlib.crc32(b.encode()) for b in bodies]) - (1 << 31))[text]
        start = start - words.first[text]

        order = mix(np.arange(len(begin)) - np.repeat(at[:-1], count))
        group = mix(np.add.reduceat(edges * (order | np.uint64(1)), at[:-1]) + count.astype(np.uint64))
        rank = np.lexsort((start, version, doc, group))
        new = np.append(True, group[rank][1:] != group[rank][:-1])
        first = np.empty(len(rank), np.int64)
        first[rank] = rank[np.maximum.accumulate(np.where(new, np.arange(len(rank)), 0))]
        known = (doc != doc[first]) | (version != version[first]) | (start != start[first])
        sent = np.repeat(~known, count)
        ends = np.cumsum(np.where(known, 0, count * _WIDTH))
        raw = edges[sent].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_WIDTH]
        offsets = pa.array(np.append(0, ends).astype(np.int32)).buffers()[1]
        spread = np.where(known, mix(doc + start), mix(smallest[at[:-1]]))  # spans may go to any task
        if_known = lambda values, kind: pa.array(values.astype(kind), mask=~known)
        yield pa.RecordBatch.from_arrays([
            pa.array(spread.view(np.int64)), pa.array(doc), pa.array(version.astype(np.int32)), pa.array(start.astype(np.int32)),
            pa.Array.from_buffers(pa.binary(), len(count), [None, offsets, pa.py_buffer(raw.tobytes())]),
            if_known(start + count - 1 + window, np.int32), if_known(doc[first], np.int64), if_known(start[first], np.int32),
        ], names=["anchor", "doc_id", "version", "begin", "edges", "end", "source_doc_id", "source_begin"])


def _paths(batches, window: int):
    """Repeated windows with their first places, neighbours joined into paths."""
    for table in whole_groups(batches, "anchor"):
        known = table["end"].is_valid()
        yield from table.filter(known).select(["doc_id", "version", "begin", "end", "source_doc_id", "source_begin"]).to_batches()
        table = table.filter(pc.invert(known))
        anchors = table["anchor"].to_numpy()
        again = np.zeros(len(anchors), bool)
        again[1:] = anchors[1:] == anchors[:-1]
        again[:-1] |= again[1:]
        table = table.filter(pa.array(again))
        if not table.num_rows:
            continue
        edges = table["edges"].to_pylist()
        raw = np.frombuffer(b"".join(edges), np.uint8).reshape(-1, _WIDTH)
        window_hash = np.zeros((len(raw), 8), np.uint8)
        window_hash[:, :_WIDTH] = raw
        window_hash = window_hash.view("<u8").ravel()
        count = np.array([len(e) // _WIDTH for e in edges])
        row = np.repeat(np.arange(len(count)), count)
        place = table["begin"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        anchor, doc, version = (table[c].to_numpy()[row] for c in ("anchor", "doc_id", "version"))
        order = np.lexsort((place, version, doc, window_hash, anchor))
        anchor, window_hash, doc, version, place = (x[order] for x in (anchor, window_hash, doc, version, place))
        new = np.ones(len(order), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (window_hash[1:] != window_hash[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        later = (doc != doc[first]) | (version != version[first]) | (place != place[first])
        doc, version, place, first_doc, first_place = doc[later], version[later], place[later], doc[first][later], place[first][later]
        order = np.lexsort((place, version, doc))
        doc, version, place, first_doc, first_place = (x[order] for x in (doc, version, place, first_doc, first_place))
        if not len(doc):
            continue
        new = np.ones(len(doc), bool)
        new[1:] = ((doc[1:] != doc[:-1]) | (version[1:] != version[:-1]) | (place[1:] != place[:-1] + 1)
                   | (first_doc[1:] != first_doc[:-1]) | (first_place[1:] != first_place[:-1] + 1))
        a = np.flatnonzero(new)
        z = np.append(a[1:], len(doc)) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (doc[a], version[a], place[a].astype(np.int32), (place[z] + window).astype(np.int32),
                                   first_doc[a], first_place[a].astype(np.int32))],
            names=["doc_id", "version", "begin", "end", "source_doc_id", "source_begin"])


def repeated_spans(docs: DataFrame, window: int = 20, anchor: int = 8) -> DataFrame:
    """Spans of words (begin to end - 1) that repeat an earlier place of the corpus, which they name.

    Earlier means a smaller doc_id, or the same document and an earlier start. A span holds at
    least `window` words. Rows that share a doc_id but not a text are told apart by `version`,
    the text's crc32 less 2^31; rows equal in both count once. Null doc_ids and texts have no spans.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    groups = docs.mapInArrow(partial(_edges, window=window, anchor=anchor), _EDGES)
    paths = groups.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(partial(_paths, window=window), SPAN)
    shift = F.col("begin") - F.col("source_begin")
    by_text = Window.partitionBy("doc_id", "version").orderBy("begin")
    last = lambda column: F.lag(column).over(by_text)
    goes_on = (last(shift) == shift) & (last("source_doc_id") == F.col("source_doc_id")) & (last("end") >= F.col("begin") + window - 1)
    numbered = paths.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("path", F.sum("new").over(by_text))
    return numbered.groupBy("doc_id", "version", "path").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("source_doc_id").alias("source_doc_id"),
        F.min("source_begin").alias("source_begin")).drop("path")


def _cut(text: str, spans: list | None) -> tuple[int, int, str, str]:
    """Words, words removed, kept words joined by one blank, and the text to go on with."""
    words = WORD.findall(text)
    if not spans:
        return len(words), 0, " ".join(words), text
    stays = np.ones(len(words), bool)
    for span in spans:
        stays[span["begin"]:span["end"]] = False
    kept = " ".join([word for word, stay in zip(words, stays.tolist()) if stay])
    return len(words), int(len(words) - stays.sum()), kept, kept


def _cut_rows(batches):
    """Slices of documents, their columns beside the results of `_cut`."""
    for batch in batches:
        row = batch.column("row")
        names = [field.name for field in row.type]
        flat = pa.RecordBatch.from_arrays([*row.flatten(), batch.column("spans")], names=[*names, "\0spans"])
        for piece in text_slices([flat]):
            cut = [_cut(text, spans) for text, spans in zip(texts(piece), piece.column(len(names)).to_pylist())]
            yield {name: piece.column(i) for i, name in enumerate(names)}, cut


def _summaries(batches):
    for columns, cut in _cut_rows(batches):
        yield pa.RecordBatch.from_arrays(
            [columns["doc_id"], pa.array([c[0] for c in cut], pa.int64()), pa.array([c[1] for c in cut], pa.int64()),
             pa.array([hashlib.sha256(c[2].encode()).hexdigest() for c in cut], pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def _rewritten(batches):
    for columns, cut in _cut_rows(batches):
        left = pa.array([not n_removed or n_removed < n_words for n_words, n_removed, _, _ in cut], pa.bool_())
        columns["text"] = pa.array([text for *_, text in cut], pa.string())
        if "n_chars" in columns and pa.types.is_integer(columns["n_chars"].type):
            columns["n_chars"] = pa.array([len(text) for *_, text in cut], columns["n_chars"].type)
        yield pa.RecordBatch.from_pydict(columns).filter(left)


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """(row, spans): the rows of `docs` as structs, so that no column names clash, and the spans in each."""
    spans = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    version = (F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")) - (1 << 31)).cast("int")
    return rows.join(spans, (F.col("row.doc_id") == F.col("doc_id")) & (version == F.col("version")), "left").select("row", "spans")


def removal_summaries(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Per row: doc_id, n_words, n_removed and kept_sha256, the digest of the kept words joined by one blank."""
    return _with_spans(docs.select("doc_id", "text"), spans).mapInArrow(
        _summaries, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeats(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """`docs` without the words in `spans`, and without documents of which nothing is left.

    Where words go, the others are joined by one blank; other texts stay as they are (null
    becomes empty). An integer column `n_chars` follows the text; all others are unchanged.
    """
    return _with_spans(docs, spans).mapInArrow(_rewritten, docs.schema)
