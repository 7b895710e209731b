"""Report and data-quality jobs over book_ratings and book_meta."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog as cat
from shelfwise.operators import quality, reports
from shelfwise.operators import search as srch
from shelfwise.plans.catalog_jobs import CATALOG_CTE_SQL, catalog_of, write_catalog
from shelfwise.plans import catalog_jobs
from shelfwise.schemas import CATALOG, CATALOG_COLUMNS
from shelfwise.session import fresh_dir, shared_dir
from shelfwise.sources import tables
from shelfwise.sources.sinks import write_json_lines


def _with_sums(spark, tables_dir):
    return cat.build_catalog_with_sums(tables.book_ratings(spark, tables_dir), tables.book_meta(spark, tables_dir))


def top_rated_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 best-rated catalog books, ranked."""
    return reports.top_rated_books(catalog_of(spark, tables_dir))


def most_rated_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most-rated catalog books, ranked."""
    return reports.most_rated_books(catalog_of(spark, tables_dir))


def top_books_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated catalog books of every year, ranked within the year."""
    return reports.top_books_per_year(catalog_of(spark, tables_dir))


def author_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author string: books, ratings and pooled mean rating."""
    return reports.pooled_summary(_with_sums(spark, tables_dir), "authors")


def year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication year: books, ratings and pooled mean rating."""
    return reports.pooled_summary(_with_sums(spark, tables_dir), "year")


def rating_histogram_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (book id, rating value)."""
    return reports.rating_histogram(tables.book_ratings(spark, tables_dir))


def late_ratings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC load day: rows, rows over a day late, and the longest delay."""
    return reports.late_ratings_report(tables.book_ratings(spark, tables_dir))


def duplicate_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows stored more than once, with their number of copies."""
    return quality.duplicate_rating_rows(tables.book_ratings(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated book ids without any metadata line, with their rating count."""
    return quality.orphan_ratings(tables.book_ratings(spark, tables_dir), tables.book_meta(spark, tables_dir))


def books_without_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Described books nobody rated, with their current metadata."""
    return quality.books_without_ratings(tables.book_ratings(spark, tables_dir), tables.book_meta(spark, tables_dir))


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows and rated books' metadata the catalog drops, with the reason."""
    return quality.rejected_rows(tables.book_ratings(spark, tables_dir), tables.book_meta(spark, tables_dir))


def build_catalog_strict(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Check the whole input, then write the catalog to `path`; raise InputCheckError first
    (writing nothing) when any rating or rated book's metadata is unusable."""
    ratings, meta = tables.book_ratings(spark, tables_dir), tables.book_meta(spark, tables_dir)
    quality.check_input(ratings, meta)
    return write_catalog(cat.build_catalog(ratings, meta), path)


def build_book_catalog_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the catalog from clean input only; unusable rows make the job fail with their counts."""
    return build_catalog_strict(spark, tables_dir, fresh_dir(spark, "catalog_strict"))


def export_search_results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flagship search as JSON Lines (nulls kept) and return the written rows.

    The folder is fixed below the shared folder, so a rerun replaces the earlier export.
    """
    path = f"{shared_dir(spark)}/exports/search_year_author_min"
    rows = catalog_jobs.search_year_author_min(spark, tables_dir)
    write_json_lines(rows, path)
    back = spark.read.schema(CATALOG).json(path).select(*CATALOG_COLUMNS)
    return srch.order_by_rating(back)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _ranked(order: str, k: int) -> str:
    return CATALOG_CTE_SQL + f"""
SELECT *, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank
FROM catalog ORDER BY {order} LIMIT {k}"""


TOP_RATED_BOOKS_SQL = _ranked("avg_rating DESC, item_id", 100)
MOST_RATED_BOOKS_SQL = _ranked("n_ratings DESC, item_id", 100)

TOP_BOOKS_PER_YEAR_SQL = CATALOG_CTE_SQL + """
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY avg_rating DESC, item_id) AS INTEGER) AS rank
    FROM catalog) WHERE rank <= 10"""

_SUMS_CTE = CATALOG_CTE_SQL + """, sums AS (
    SELECT c.*, s.rating_sum FROM catalog c JOIN stats s USING (item_id)
)"""


def _pooled(key: str) -> str:
    return _SUMS_CTE + f"""
SELECT {key}, count(*) AS n_books, CAST(sum(n_ratings) AS BIGINT) AS n_ratings,
       CAST(printf('%.2f', sum(rating_sum) / sum(n_ratings)) AS DOUBLE) AS avg_rating
FROM sums GROUP BY {key}"""


AUTHOR_SUMMARY_SQL = _pooled("authors")
YEAR_SUMMARY_SQL = _pooled("year")

RATING_HISTOGRAM_PER_BOOK_SQL = """
SELECT item_id, rating, count(*) AS n FROM book_ratings WHERE rating IS NOT NULL GROUP BY ALL"""

LATE_RATINGS_REPORT_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(rated_at) > 86400000000) AS n_late,
       CAST(max(floor((epoch_us(loaded_at) - epoch_us(rated_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM book_ratings GROUP BY 1"""

DUPLICATE_RATING_ROWS_SQL = """
SELECT item_id, user_id, rating, rated_at, loaded_at, count(*) AS n_copies
FROM book_ratings GROUP BY ALL HAVING count(*) > 1"""

ORPHAN_RATINGS_SQL = """
SELECT item_id, count(rating) AS n_ratings FROM book_ratings
WHERE rating IS NOT NULL AND item_id NOT IN (SELECT item_id FROM book_meta)
GROUP BY item_id"""

BOOKS_WITHOUT_RATINGS_SQL = """
SELECT item_id, title, authors, year FROM book_meta
WHERE item_id NOT IN (SELECT item_id FROM book_ratings WHERE rating IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1"""

REJECTED_ROWS_SQL = r"""
WITH rated AS (SELECT DISTINCT item_id FROM book_ratings WHERE rating IS NOT NULL),
latest AS (
    SELECT * FROM book_meta
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1
)
SELECT 'ratings' AS source, item_id, 'rating_missing' AS reason, count(*) AS n_rows
FROM book_ratings WHERE rating IS NULL GROUP BY item_id
UNION ALL
SELECT 'metadata', item_id, 'authors_missing', 1 FROM latest
WHERE authors IS NULL AND item_id IN (SELECT item_id FROM rated)
UNION ALL
SELECT 'metadata', item_id, 'year_unusable', 1 FROM latest
WHERE (year IS NULL OR NOT regexp_full_match(year, '[+-]?[0-9]+(\.[0-9]+)?'))
  AND item_id IN (SELECT item_id FROM rated)"""

EXPORT_SEARCH_RESULTS_JSON_SQL = catalog_jobs.SEARCH_YEAR_AUTHOR_MIN_SQL


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: rows, distinct books, mean rating given, first and last rating."""
    return reports.user_activity_summary(tables.book_ratings(spark, tables_dir))


def monthly_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month: rows, rated rows, estimated books and raters, mean rating."""
    return reports.monthly_rating_activity(tables.book_ratings(spark, tables_dir))


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_books,
       CASE WHEN count(rating) > 0
            THEN CAST(printf('%.2f', sum(rating) / count(rating)) AS DOUBLE) END AS avg_given,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM book_ratings WHERE user_id IS NOT NULL GROUP BY user_id"""


def book_rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every book's mean rating and count, month by month."""
    return reports.book_rating_history(tables.book_ratings(spark, tables_dir))


BOOK_RATING_HISTORY_SQL = """
SELECT item_id, month, n_new, n_ratings, CAST(printf('%.2f', total / n_ratings) AS DOUBLE) AS avg_rating
FROM (SELECT item_id, month, n_new, CAST(sum(n_new) OVER w AS BIGINT) AS n_ratings, sum(s) OVER w AS total
      FROM (SELECT item_id, CAST(date_trunc('month', loaded_at) AS DATE) AS month, count(*) AS n_new, sum(rating) AS s
            FROM book_ratings WHERE rating IS NOT NULL GROUP BY ALL)
      WINDOW w AS (PARTITION BY item_id ORDER BY month))
"""


def current_reader_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each reader of the app thinks of each book now."""
    return reports.current_reader_ratings(tables.app_ratings(spark, tables_dir))


CURRENT_READER_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at, event_id, n_events
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS n_events,
             row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, event_id DESC) AS place
      FROM (SELECT DISTINCT ON (event_id) * FROM app_ratings) WHERE user_id IS NOT NULL)
WHERE place = 1 AND rating IS NOT NULL
"""


def book_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five words per book that tell what it is about."""
    return reports.book_keywords(tables.book_meta(spark, tables_dir))


BOOK_KEYWORDS_SQL = r"""
WITH latest AS (
    SELECT * FROM book_meta QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1
), words AS (
    SELECT item_id, lower(unnest(regexp_extract_all(concat_ws(' ', title, description), '\p{L}+'))) AS word FROM latest
), uses AS (
    SELECT item_id, word, count(*) AS n_uses, count(*) OVER (PARTITION BY word) AS n_books FROM words GROUP BY item_id, word
), scored AS (
    SELECT *, round(n_uses * ln((SELECT count(DISTINCT item_id) FROM words) / n_books), 6) AS score FROM uses
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, n_uses, n_books, score
FROM scored QUALIFY rank <= 5
"""
