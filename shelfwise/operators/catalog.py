"""The book catalog: rating statistics per book joined to each book's current metadata.

Plan shape, chosen for large inputs:

* ratings are aggregated per item_id before any join (partial aggregation on the map side,
  so a bestseller holding a large share of all rows costs one partial row per task);
* the current metadata line per book is picked with max_by over line_no, also an
  aggregate with a map-side partial step, never by sorting whole groups;
* both sides of the join are then one row per item_id and already hash-partitioned on it,
  so the sort-merge join needs no further exchange; AQE turns it into a broadcast join at
  run time only when the measured metadata side is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.rounding import round2
from shelfwise.functions.text import integer_part_of_year, is_plain_decimal
from shelfwise.schemas import CATALOG_COLUMNS

META_FIELDS = ["title", "authors", "year", "lang", "description"]


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows that count towards a book's mean: every row with a non-null rating."""
    return ratings.select("item_id", "rating").where(F.col("rating").isNotNull())


def rating_totals(ratings: DataFrame) -> DataFrame:
    """Sum and number of non-null ratings per item_id, before any metadata join."""
    return (counted_ratings(ratings)
            .groupBy("item_id")
            .agg(F.sum(F.col("rating").cast("bigint")).alias("rating_sum"),
                 F.count("rating").alias("n_ratings")))


def mean_rating(rating_sum: Column, n_ratings: Column) -> Column:
    """Mean of the counted ratings, rounded to two places as the service does."""
    return round2(rating_sum.cast("double") / n_ratings.cast("double"))


def book_rating_stats(ratings: DataFrame, keep_sum: bool = False) -> DataFrame:
    """Rounded mean rating and rating count for every rated item_id."""
    totals = rating_totals(ratings)
    extra = ["rating_sum"] if keep_sum else []
    return totals.select("item_id",
                         mean_rating(F.col("rating_sum"), F.col("n_ratings")).alias("avg_rating"),
                         "n_ratings", *extra)


def latest_by(df: DataFrame, key: str, order: Column | str, fields: list[str]) -> DataFrame:
    """One row per key holding the fields of the row that is last in `order`.

    The whole record is taken from that one row: an earlier row never fills a null.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    picked = F.max_by(F.struct(*[F.col(f) for f in fields]), order_col).alias("_last")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_last.{f}").alias(f) for f in fields])


CATALOG_META_FIELDS = ["title", "authors", "year"]


def latest_meta(meta: DataFrame, order_col: str = "line_no", fields: list[str] | None = None) -> DataFrame:
    """Current metadata record per book: the line with the largest `order_col` wins.

    `fields` limits the record to the columns a job needs; the scan then reads only those
    (the record is packed into a struct, which column pruning cannot look inside).
    """
    wanted = META_FIELDS if fields is None else fields
    picked = [f for f in wanted if f in meta.columns] + [order_col]
    return latest_by(meta, "item_id", order_col, picked)


def usable_meta_condition() -> Column:
    """A current metadata line the catalog can use: authors present, year a plain decimal."""
    return F.col("authors").isNotNull() & is_plain_decimal(F.col("year"))


def shape_catalog(stats: DataFrame, current_meta: DataFrame) -> DataFrame:
    """Join per-book statistics to current metadata and give the six catalog columns."""
    usable = current_meta.where(usable_meta_condition()).select("item_id", "title", "authors", "year")
    joined = stats.join(usable, "item_id", "inner")
    extra = ["rating_sum"] if "rating_sum" in stats.columns else []
    return joined.select(
        "item_id",
        "avg_rating",
        "n_ratings",
        "title",
        F.lower("authors").alias("authors"),
        integer_part_of_year(F.col("year")).alias("year"),
        *extra,
    )


def build_catalog(ratings: DataFrame, meta: DataFrame) -> DataFrame:
    """The catalog every search reads, one row per rated book with usable metadata.

    Null ratings, rated ids without a metadata line (including quoted ids, which match no
    book) and books whose current line lacks authors or a numeric year are left out.
    """
    current = latest_meta(meta, fields=CATALOG_META_FIELDS)
    return shape_catalog(book_rating_stats(ratings), current).select(*CATALOG_COLUMNS)


def build_catalog_with_sums(ratings: DataFrame, meta: DataFrame) -> DataFrame:
    """The catalog plus each book's rating_sum, for pooled means over groups of books."""
    stats = book_rating_stats(ratings, keep_sum=True)
    current = latest_meta(meta, fields=CATALOG_META_FIELDS)
    return shape_catalog(stats, current).select(*CATALOG_COLUMNS, "rating_sum")


def catalog_from_totals(totals: DataFrame, current_meta: DataFrame) -> DataFrame:
    """Catalog from running (item_id, rating_sum, n_ratings) totals and current metadata."""
    stats = totals.select("item_id",
                          mean_rating(F.col("rating_sum"), F.col("n_ratings")).alias("avg_rating"),
                          "n_ratings")
    return shape_catalog(stats, current_meta).select(*CATALOG_COLUMNS)


def catalog_from_files(spark, ratings_path: str, metadata_path: str) -> DataFrame:
    """The catalog straight from rating and metadata JSON Lines files."""
    from shelfwise.sources.jsonlines import read_metadata, read_ratings

    ratings = read_ratings(spark, ratings_path).rows
    meta = read_metadata(spark, metadata_path).rows
    current = latest_meta(meta, order_col="position", fields=CATALOG_META_FIELDS)
    return shape_catalog(book_rating_stats(ratings), current).select(*CATALOG_COLUMNS)
