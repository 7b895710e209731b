"""Author names close to search texts that find no book.

A text is compared with every name and every word of a name in the catalog, but not by
computing all distances. Names that share three successive characters with the text come
first: the distance of the k-th best of them bounds what a better name may have, and two
strings are at least as far apart as their lengths differ. So only names of a length within
that bound are compared, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import PY_SPACE, strip_space
from shelfwise.operators.textmatch import GRAM, grams


def author_names(catalog: DataFrame) -> DataFrame:
    """Each name and each word of a name in the catalog (`suggestion`), and the books that have it."""
    names = F.transform(F.split("authors", ","), strip_space)
    words = F.split("authors", rf"(?:,|{PY_SPACE})+")
    return (catalog.select(F.explode(F.array_distinct(F.concat(names, words))).alias("suggestion"))
            .where(F.col("suggestion") != "")
            .groupBy("suggestion").agg(F.count(F.lit(1)).alias("n_books")))


def _closest(pairs: DataFrame, k: int) -> DataFrame:
    """The `k` best rows of each text; Spark drops the others before the shuffle."""
    place = F.row_number().over(Window.partitionBy("author_text").orderBy("distance", F.desc("n_books"), "suggestion"))
    return pairs.withColumn("rank", place).where(F.col("rank") <= k)


def _distance() -> Column:
    return F.levenshtein("author_text", "suggestion").alias("distance")


def author_suggestions(texts: DataFrame, names: DataFrame, k: int = 5) -> DataFrame:
    """The `k` names closest to each `author_text`, by insertions, deletions and replacements.

    `texts` holds distinct texts, `names` the result of `author_names`. Ties go to the name
    with more books, then to the smaller one. All names are returned where there are fewer.
    """
    texts = texts.select("author_text")
    text_grams = texts.select("author_text", F.explode(grams(F.col("author_text"), GRAM)).alias("_gram"))
    name_grams = names.select("suggestion", "n_books", F.explode(grams(F.col("suggestion"), GRAM)).alias("_gram"))
    alike = text_grams.join(name_grams, "_gram").select("author_text", "suggestion", "n_books").distinct()
    bounds = (_closest(alike.select("*", _distance()), k).where(F.col("rank") == k)
              .select("author_text", F.col("distance").alias("_bound")))

    # Without k such names: no name is further away than the longer of the two strings is long.
    lengths = names.select(F.length("suggestion").alias("_length")).orderBy("_length").limit(k).agg(F.max("_length")).first()[0]
    furthest = F.coalesce("_bound", F.greatest(F.length("author_text"), F.lit(lengths or 0)))
    reach = texts.join(bounds, "author_text", "left").select("author_text", furthest.alias("_bound"))
    by_length = reach.select("*", F.explode(F.sequence(
        F.greatest(F.length("author_text") - F.col("_bound"), F.lit(0)),
        F.length("author_text") + F.col("_bound"))).alias("_length"))
    near = (by_length.join(names.withColumn("_length", F.length("suggestion")), "_length")
            .select("author_text", "suggestion", "n_books", "_bound", _distance())
            .where(F.col("distance") <= F.col("_bound")))
    return _closest(near, k).select("author_text", "rank", "suggestion", "distance", "n_books")
