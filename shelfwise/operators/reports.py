"""Reports over the catalog and the rating history: rankings, summaries and load delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.timeparts import utc_date, utc_month
from shelfwise.operators.catalog import latest_meta, mean_rating
from shelfwise.schemas import CATALOG_COLUMNS


def top_k(catalog: DataFrame, k: int, *order) -> DataFrame:
    """The first k catalog rows in `order`, with their position as rank.

    The limit runs as a per-partition top-k followed by one merge of k rows per
    partition (TakeOrderedAndProject), so only those rows ever meet in one task.
    """
    head = catalog.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(*CATALOG_COLUMNS, F.row_number().over(w).alias("rank"))


def top_rated_books(catalog: DataFrame, k: int = 100) -> DataFrame:
    return top_k(catalog, k, F.col("avg_rating").desc(), F.col("item_id").asc())


def most_rated_books(catalog: DataFrame, k: int = 100) -> DataFrame:
    return top_k(catalog, k, F.col("n_ratings").desc(), F.col("item_id").asc())


def top_books_per_year(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated books of every year.

    `rank <= k` over row_number lets Spark insert a per-partition group limit before the
    shuffle, so even a year holding a large share of the catalog sends at most k rows
    per map task.
    """
    w = Window.partitionBy("year").orderBy(F.col("avg_rating").desc(), F.col("item_id").asc())
    ranked = catalog.select(*CATALOG_COLUMNS, F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k)


def pooled_summary(catalog_with_sums: DataFrame, key: str) -> DataFrame:
    """Books, ratings and the pooled mean (total of ratings over their number) per key."""
    agg = catalog_with_sums.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_books"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("rating_sum").alias("_sum"))
    return agg.select(key, "n_books", "n_ratings",
                      mean_rating(F.col("_sum"), F.col("n_ratings")).alias("avg_rating"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per (item_id, rating value), null ratings left out."""
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("item_id", "rating").agg(F.count(F.lit(1)).alias("n")))


def late_ratings_report(ratings: DataFrame, late_after_seconds: int = 24 * 3600) -> DataFrame:
    """Per UTC load date: rows loaded, rows over a day late, and the longest delay."""
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("rated_at")
    return (ratings.select(utc_date(F.col("loaded_at")).alias("load_date"), delay_us.alias("_d"))
            .groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("_d") > F.lit(late_after_seconds * 1_000_000), 1)).alias("n_late"),
                 F.max(F.floor(F.col("_d") / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds")))


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Per user: rating rows, distinct books rated, mean rating given, first and last rating.

    Null ratings count as rows but not in the mean. The distinct count is exact: rows are
    first reduced to (user, book) pairs, each aggregation with a map-side partial step.
    """
    rated = ratings.where(F.col("user_id").isNotNull())
    per_pair = rated.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("rating").alias("_rated"),
        F.sum(F.col("rating").cast("bigint")).alias("_sum"),
        F.min("rated_at").alias("_first"), F.max("rated_at").alias("_last"))
    agg = per_pair.groupBy("user_id").agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_books"),
        F.sum("_rated").alias("_rated"), F.sum("_sum").alias("_sum"),
        F.min("_first").alias("first_rated_at"), F.max("_last").alias("last_rated_at"))
    return agg.select("user_id", "n_rows", "n_books",
                      F.when(F.col("_rated") > 0, mean_rating(F.col("_sum"), F.col("_rated"))).alias("avg_given"),
                      "first_rated_at", "last_rated_at")


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC month of rating time: rows, rated rows, books, raters and the mean rating."""
    month = F.trunc(utc_date(F.col("rated_at")), "month").alias("month")
    agg = ratings.groupBy(month).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"),
        F.approx_count_distinct("item_id", 0.01).alias("n_books_est"),
        F.approx_count_distinct("user_id", 0.01).alias("n_raters_est"),
        F.sum(F.col("rating").cast("bigint")).alias("_sum"))
    return agg.select("month", "n_rows", "n_rated", "n_books_est", "n_raters_est",
                      mean_rating(F.col("_sum"), F.col("n_rated")).alias("avg_rating"))


def book_rating_history(ratings: DataFrame) -> DataFrame:
    """Each book's rating count and mean at the end of every month in which it gained ratings.

    Ratings are first summed per book and month, so the running totals pass over months only.
    """
    monthly = (ratings.where(F.col("rating").isNotNull())
               .groupBy("item_id", utc_month(F.col("loaded_at")).alias("month"))
               .agg(F.count("rating").alias("n_new"), F.sum(F.col("rating").cast("bigint")).alias("_sum")))
    so_far = Window.partitionBy("item_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = monthly.select("item_id", "month", "n_new", F.sum("n_new").over(so_far).alias("n_ratings"),
                            F.sum("_sum").over(so_far).alias("_sum"))
    return totals.select("item_id", "month", "n_new", "n_ratings",
                         mean_rating(F.col("_sum"), F.col("n_ratings")).alias("avg_rating"))


def current_reader_ratings(events: DataFrame) -> DataFrame:
    """The rating each reader gives each book now; a withdrawn rating leaves no row.

    One shuffle by reader and book serves both steps: dropping redelivered events and
    picking the latest one.
    """
    once = (events.where(F.col("user_id").isNotNull()).repartition("user_id", "item_id")
            .groupBy("user_id", "item_id", "event_id")
            .agg(F.max(F.struct("rated_at", "event_id", "rating")).alias("_event")))
    latest = once.groupBy("user_id", "item_id").agg(F.max("_event").alias("_last"), F.count(F.lit(1)).alias("n_events"))
    return latest.where(F.col("_last.rating").isNotNull()).select(
        "user_id", "item_id", "_last.rating", "_last.rated_at", "_last.event_id", "n_events")


def book_keywords(meta: DataFrame, k: int = 5) -> DataFrame:
    """The `k` words of each book's title and description that are frequent there and rare elsewhere.

    The score is the word's uses times the logarithm of how many books there are for each
    book that has it. Equal scores go by word.
    """
    text = F.concat_ws(" ", "title", "description")
    books = latest_meta(meta, fields=["title", "description"]).select("item_id", text.alias("text"))
    n_books = books.where(F.col("text").rlike(r"\p{L}")).count()
    found = books.select("item_id", F.explode(F.regexp_extract_all("text", F.lit(r"(\p{L}+)"))).alias("word"))
    uses = found.groupBy("item_id", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n_uses"))
    spread = uses.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    scored = uses.join(spread, "word").withColumn(
        "score", F.round(F.col("n_uses") * F.log(F.lit(float(n_books)) / F.col("n_books")), 6))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "word", "n_uses", "n_books", "score"))
