"""Find and remove benchmark passages in training documents, with built-in functions only.

Every run of ten words of a benchmark item is a window; an item of fewer words is one window.
A document is cut into blocks of five words. Wherever a window of ten stands in it, the
window holds one whole block among its first nine words, so it is enough to look up each
block's hash in the set of all such runs of the windows, and to compare the words around the
blocks found. A window of n words needs blocks of (n + 1) // 2 words. The set goes to all
tasks while it is small, and is joined by shuffle beyond that.

Words are runs of digits, small letters and characters beyond ASCII, after A to Z became
small. Null texts have no words. Rows equal in doc_id and text are reported once; different
texts that share a doc_id are told apart by `text_hash`. Null doc_ids and item_ids are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = "".join(chr(i) for i in range(128) if not chr(i).isalnum())
_BETWEEN_CLASS = "".join(f"\\x{ord(c):02x}" for c in _BETWEEN)
#: Rows (a hash, a window of words and its items) that may be sent to every task, some 200 MB.
MOST_BROADCAST = 1 << 20


def _words(text: Column) -> Column:
    """Words as written, capitals included; a text without words has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(_BETWEEN))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{_BETWEEN_CLASS}]+"))


def _run(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _hash(run: Column) -> Column:
    """Runs equal but for capitals hash alike."""
    return F.xxhash64(F.lower(run))


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """(window, length, items): each distinct window, its words joined by blanks, and the ids of its items."""
    text = F.translate("text", CAPITALS, SMALL)
    words = benchmark.where("item_id is not null").select("item_id", _words(text).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    runs = words.select("item_id", "words", F.explode(starts).alias("start")).select(
        F.col("item_id").cast("string").alias("item_id"), _run(F.col("words"), F.col("start"), F.lit(size)).alias("window"),
        F.least(F.size("words"), F.lit(size)).alias("length"))
    return runs.groupBy("window", "length").agg(F.collect_set("item_id").alias("items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """(doc_id, text_hash, n_words, n_hit, spans, items) per document.

    `spans` are the places of all windows as (begin, end) in words from 0, end excluded, in
    order; they may overlap. `n_hit` counts the words in them, `items` the items they are from.
    """
    block = ((F.col("length") + 1) / 2).cast("int")
    keys = benchmark_windows(benchmark, size).withColumn("skip", F.explode(F.sequence(F.lit(0), block - 1)))
    keys = keys.select(_hash(_run(F.split("window", " "), F.col("skip") + 1, block)).alias("hash"), "window", "length", "skip", "items", block.alias("block"))
    keys = keys.persist()
    blocks, n_keys = [r["block"] for r in keys.select("block").distinct().collect()], keys.count()
    keys = keys.drop("block")

    step, words = F.col("step"), F.col("words")
    texts = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), _words(F.col("text")).alias("words"),
        F.explode(F.array(*map(F.lit, blocks or [size]))).alias("step"))
    whole = F.floor(F.size(words) / step).cast("int")
    hashes = F.when(whole > 0, F.transform(F.sequence(F.lit(0), F.greatest(whole - 1, F.lit(0))), lambda i: _hash(_run(words, i * step + 1, step))))
    # One more element, the document's own hash, keeps documents without any hit.
    hashes = F.concat(F.coalesce(hashes, F.array().cast("array<long>")), F.array("text_hash"))
    looked_up = texts.select("doc_id", "text_hash", "words", "step", whole.alias("whole"), F.posexplode(hashes).alias("place", "hash"))
    first = F.greatest(F.col("place") * step - step + 1, F.lit(0))
    looked_up = looked_up.select("doc_id", "text_hash", F.size(words).alias("n_words"), (F.col("place") == F.col("whole")).alias("last"), "hash",
                                 (F.col("place") * step).alias("at"), first.alias("first"), F.slice(words, first + 1, 3 * step).alias("near"))
    begin = F.col("at") - F.col("skip")
    found = looked_up.join(F.broadcast(keys) if n_keys <= MOST_BROADCAST else keys, "hash", "left")
    same = F.translate(_run(F.col("near"), begin - F.col("first") + 1, F.col("length")), CAPITALS, SMALL) == F.col("window")
    hit = F.coalesce(F.when(~F.col("last") & (begin >= F.col("first")), same), F.lit(False))
    found = found.select("doc_id", "text_hash", "n_words", "last", "items", F.when(hit, F.struct(begin.alias("begin"), (begin + F.col("length")).alias("end"))).alias("span"))
    found = found.where("last or span is not null")
    grouped = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set(F.when(F.col("span").isNotNull(), F.col("items"))))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda sum_, span: F.struct(
        (sum_["n"] + F.greatest(span["end"] - F.greatest(span["begin"], sum_["to"]), F.lit(0))).alias("n"),
        F.greatest(span["end"], sum_["to"]).alias("to")))["n"]
    return grouped.select("doc_id", "text_hash", "n_words", covered.alias("n_hit"), "spans", "items")


def _with_spans(docs: DataFrame, hits: DataFrame) -> tuple[DataFrame, Column]:
    """`docs` as a struct beside the spans of their hits, so that no column names clash."""
    hit = hits.where("n_hit > 0").select("doc_id", "text_hash", "spans").alias("hit")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = (F.col("row.doc_id") == F.col("hit.doc_id")) & (F.xxhash64(F.coalesce("row.text", F.lit(""))) == F.col("hit.text_hash"))
    return rows.join(hit, same, "left"), F.col("hit.spans")


def without_contaminated_documents(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """The rows of `docs` in which no benchmark passage stands; columns stay as they are."""
    rows, spans = _with_spans(docs, hits)
    return rows.where(spans.isNull()).select("row.*")


def without_benchmark_passages(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """`docs` with the words in benchmark passages cut out, each with what follows it up to the next word.

    All other text stays as written. Columns other than `text` are unchanged.
    """
    rows, spans = _with_spans(docs, hits)
    text = F.col("row.text")
    pieces = F.regexp_extract_all(text, F.lit(f"[^{_BETWEEN_CLASS}]+[{_BETWEEN_CLASS}]*"), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.exists(spans, lambda s: (s["begin"] <= i) & (i < s["end"])))
    start = F.regexp_extract(text, f"^[{_BETWEEN_CLASS}]*", 0)
    cut = F.when(spans.isNull(), text).otherwise(F.concat(start, F.array_join(kept, "")))
    return rows.select(*[cut.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
