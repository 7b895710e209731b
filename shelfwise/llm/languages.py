"""Language identification by rank-order profiles of letter n-grams.

A profile ranks the most frequent runs of one to three letters, with blanks at word edges.
A text gets the language whose profile is nearest by out-of-place distance: the sum, over
the text's own most frequent n-grams, of how far apart the two ranks are.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.batches import text_slices, texts

UNKNOWN = "und"


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_grams(text: str) -> np.ndarray:
    """Codes of all runs of one to three letters; a run of other characters is one blank."""
    points = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le"), np.uint32).astype(np.int64)
    points[~_is_letter()[points]] = 0
    kept = points != 0
    kept[0] = True
    kept[1:] |= points[:-1] != 0
    p = points[kept]
    threes = (p[:-2] | p[1:-1] << 21 | p[2:] << 42)[p[1:-1] != 0]
    return np.concatenate([p[p != 0], p[:-1] | p[1:] << 21, threes]) if len(p) > 1 else p[:0]


def _gram_counts(batches, most: int = 1 << 21):
    """Counts of every n-gram by language, added up within the task."""
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def rows():
        for lang, (grams, counts) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                             names=["lang", "gram", "n"])
        held.clear()

    for batch in text_slices(batches):
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), texts(batch)):
            by_lang.setdefault(lang, []).append(text)
        for lang, bodies in by_lang.items():
            grams, counts = np.unique(letter_grams("\n".join(bodies)), return_counts=True)
            if lang in held:
                grams, at = np.unique(np.concatenate([held[lang][0], grams]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([held[lang][1], counts])).astype(np.int64)
            held[lang] = grams, counts
        if sum(len(grams) for grams, _ in held.values()) > most:
            yield from rows()
    yield from rows()


def fit_profiles(labelled: DataFrame, size: int = 400) -> dict[str, list[int]]:
    """The `size` most frequent n-grams of each language, from all rows with a text and a `lang`."""
    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    counts = rows.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """Ranks of all profiles' n-grams, one row per language."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.names, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p] or [-1], np.int64))
        self.ranks = np.full((len(self.names), len(self.grams)), -1)
        for i, name in enumerate(self.names):
            self.ranks[i, np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(self, text: str) -> tuple[str, float]:
        """Best language (the first by name, of equals) and its closeness, 0 to 1."""
        grams, counts = np.unique(letter_grams(text), return_counts=True)
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        if len(grams) > self.size:
            least = np.partition(counts, -self.size)[-self.size]
            often = counts >= least
            grams, counts = grams[often], counts[often]
        grams = grams[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == grams, self.ranks[:, at], -1)
        away = np.where(ranks >= 0, np.abs(ranks - np.arange(len(grams))), self.size).sum(axis=1)
        best = int(away.argmin())
        return self.names[best], 1 - float(away[best]) / (self.size * len(grams))


def _identify(batches, profiles: dict, size: int):
    known = Profiles(profiles, size)
    for batch in text_slices(batches):
        names, scores = zip(*map(known.nearest, texts(batch)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                         names=["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = 400) -> DataFrame:
    """(doc_id, lang_pred, score) per row; `und` with score 0 if the text is null or has no letter."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_identify, profiles=profiles, size=size), "doc_id long, lang_pred string, score double")


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a fixed quarter, by the crc32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _keep(batches, profiles: dict, size: int, least: float):
    known = Profiles(profiles, size)
    for batch in text_slices(batches):
        if not known.names:
            yield batch.filter(pa.array([len(letter_grams(text)) > 0 for text in texts(batch)], pa.bool_()))
            continue
        found = map(known.nearest, texts(batch))
        yield batch.filter(pa.array([name != UNKNOWN and score >= least for name, score in found], pa.bool_()))


def documents_in_known_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = 400, least: float = 0.1) -> DataFrame:
    """The rows of `docs`, all columns unchanged, whose text is at least that close to a learned language.

    If no language was learned, all texts with letters stay.
    """
    return docs.mapInArrow(partial(_keep, profiles=profiles, size=size, least=least), docs.schema)
