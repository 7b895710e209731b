"""Catalog jobs: build the catalog, its statistics, and the service's fixed searches.

The fixed searches use the service's most frequent parameters: year 2004, author text
John, bounds 3.6 and 4.3 (and 3.5 to 4.3, or 4.3 alone, for the rating lookups).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog as cat
from shelfwise.operators import search as srch
from shelfwise.schemas import CATALOG, CATALOG_COLUMNS
from shelfwise.session import fresh_dir, shared_dir
from shelfwise.sources import tables

EXAMPLE_YEAR = "2004"
EXAMPLE_AUTHOR = "John"
EXAMPLE_MIN = "3.6"
EXAMPLE_MAX = "4.3"
LOOKUP_MIN = "4.3"
LOOKUP_MAX = "4.3"
LOOKUP_RANGE = ("3.5", "4.3")

#: The requests that the service documents as examples, in its order.
EXAMPLE_REQUESTS = [
    {"rating_min": "4.3"},
    {"rating_max": "4.3"},
    {"rating_min": "3.5", "rating_max": "4.3"},
    {"author": "Jonathan Evison"},
    {"year": "2004"},
    {"year": "2004"},
    {"year": "2004", "author": "John"},
    {"year": "2004", "author": "John", "rating_min": "3.6"},
    {"year": "2004", "rating_min": "3.6"},
]


def catalog_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog over book_ratings and book_meta, as a lazy plan."""
    return cat.build_catalog(tables.book_ratings(spark, tables_dir), tables.book_meta(spark, tables_dir))


def write_catalog(catalog: DataFrame, path: str) -> DataFrame:
    """Write the catalog as a Parquet table partitioned by year and return it read back.

    Rows are rebalanced by year first, so each year folder gets few files; AQE splits a
    year holding a large share of the books over several tasks.
    """
    catalog.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)
    return saved_catalog(catalog.sparkSession, path)


def saved_catalog(spark: SparkSession, path: str) -> DataFrame:
    """A catalog that an earlier run wrote; every search of `operators.search` can read it."""
    return spark.read.schema(CATALOG).parquet(path).select(*CATALOG_COLUMNS)


def stored_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog computed once and checkpointed to the shared folder, for jobs that read
    it several times (one row per book, much smaller than the ratings behind it)."""
    shared_dir(spark)
    return catalog_of(spark, tables_dir).checkpoint(eager=True)


def build_book_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the catalog and store it as a table partitioned by year.

    Searches on a year then read only that year's folder (partition pruning).
    """
    return write_catalog(catalog_of(spark, tables_dir), fresh_dir(spark, "catalog"))


def rating_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and count of non-null ratings per book id, before any metadata join."""
    return cat.rating_totals(tables.book_ratings(spark, tables_dir))


def book_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean rating and rating count for every rated book id."""
    return cat.book_rating_stats(tables.book_ratings(spark, tables_dir))


def latest_book_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current metadata line of every book (largest line_no), unchanged."""
    return cat.latest_meta(tables.book_meta(spark, tables_dir))


def list_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored author strings of the catalog."""
    return srch.distinct_authors(catalog_of(spark, tables_dir))


def _search(spark, tables_dir, **criteria) -> DataFrame:
    return srch.search(catalog_of(spark, tables_dir), **criteria)


def books_by_rating_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog books with a rounded mean of at least 4.3, best first."""
    return srch.books_by_rating(catalog_of(spark, tables_dir), rating_min=LOOKUP_MIN)


def books_by_rating_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog books with a rounded mean of at most 4.3, best first."""
    return srch.books_by_rating(catalog_of(spark, tables_dir), rating_max=LOOKUP_MAX)


def books_by_rating_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog books with a rounded mean from 3.5 to 4.3, best first."""
    lo, hi = LOOKUP_RANGE
    return srch.books_by_rating(catalog_of(spark, tables_dir), rating_min=lo, rating_max=hi)


def books_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog books whose authors contain 'john', best first."""
    return srch.books_by_author(catalog_of(spark, tables_dir), EXAMPLE_AUTHOR)


def books_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog books published in 2004, best first."""
    return srch.books_by_year(catalog_of(spark, tables_dir), EXAMPLE_YEAR)


def search_year(spark, tables_dir):
    """Search: year 2004."""
    return _search(spark, tables_dir, year=EXAMPLE_YEAR)


def search_year_author(spark, tables_dir):
    """Search: year 2004 and author text John."""
    return _search(spark, tables_dir, year=EXAMPLE_YEAR, author=EXAMPLE_AUTHOR)


def search_year_author_min(spark, tables_dir):
    """The flagship search: year 2004, author text John, mean rating at least 3.6."""
    return _search(spark, tables_dir, year=EXAMPLE_YEAR, author=EXAMPLE_AUTHOR, rating_min=EXAMPLE_MIN)


def search_year_author_range(spark, tables_dir):
    """Search: year 2004, author text John, mean from 3.6 to 4.3."""
    return _search(spark, tables_dir, year=EXAMPLE_YEAR, author=EXAMPLE_AUTHOR,
                   rating_min=EXAMPLE_MIN, rating_max=EXAMPLE_MAX)


def search_author(spark, tables_dir):
    """Search: author text John."""
    return _search(spark, tables_dir, author=EXAMPLE_AUTHOR)


def search_author_min(spark, tables_dir):
    """Search: author text John, mean at least 3.6."""
    return _search(spark, tables_dir, author=EXAMPLE_AUTHOR, rating_min=EXAMPLE_MIN)


def search_author_range(spark, tables_dir):
    """Search: author text John, mean from 3.6 to 4.3."""
    return _search(spark, tables_dir, author=EXAMPLE_AUTHOR, rating_min=EXAMPLE_MIN, rating_max=EXAMPLE_MAX)


def search_author_max(spark, tables_dir):
    """Search: author text John, mean at most 4.3."""
    return _search(spark, tables_dir, author=EXAMPLE_AUTHOR, rating_max=EXAMPLE_MAX)


def search_max(spark, tables_dir):
    """Search: mean at most 4.3."""
    return _search(spark, tables_dir, rating_max=EXAMPLE_MAX)


def search_min(spark, tables_dir):
    """Search: mean at least 3.6."""
    return _search(spark, tables_dir, rating_min=EXAMPLE_MIN)


def search_year_min(spark, tables_dir):
    """Search: year 2004, mean at least 3.6."""
    return _search(spark, tables_dir, year=EXAMPLE_YEAR, rating_min=EXAMPLE_MIN)


def search_year_max(spark, tables_dir):
    """Search: year 2004, mean at most 4.3."""
    return _search(spark, tables_dir, year=EXAMPLE_YEAR, rating_max=EXAMPLE_MAX)


def search_range(spark, tables_dir):
    """Search: mean from 3.6 to 4.3."""
    return _search(spark, tables_dir, rating_min=EXAMPLE_MIN, rating_max=EXAMPLE_MAX)


def search_year_author_max(spark, tables_dir):
    """Search: year 2004, author text John, mean at most 4.3."""
    return _search(spark, tables_dir, year=EXAMPLE_YEAR, author=EXAMPLE_AUTHOR, rating_max=EXAMPLE_MAX)


def search_year_range(spark, tables_dir):
    """Search: year 2004, mean from 3.6 to 4.3."""
    return _search(spark, tables_dir, year=EXAMPLE_YEAR, rating_min=EXAMPLE_MIN, rating_max=EXAMPLE_MAX)


def answer_requests(catalog: DataFrame, requests: list[dict[str, str]]) -> DataFrame:
    """Results of several searches of one catalog, numbered from 1, best rated first within each."""
    answers = [srch.search(catalog, **criteria, ordered=False).select(F.lit(i).alias("request_no"), "*")
               for i, criteria in enumerate(requests, 1)]
    return reduce(DataFrame.unionByName, answers).orderBy("request_no", F.desc("avg_rating"), "item_id")


def search_saved_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the catalog once and answer the service's example requests from the saved table."""
    path = fresh_dir(spark, "catalog")
    write_catalog(catalog_of(spark, tables_dir), path)
    return answer_requests(saved_catalog(spark, path), EXAMPLE_REQUESTS)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB). printf('%.2f', x) rounds the exact binary value half to even,
# which is the catalog's rounding rule.

CATALOG_CTE_SQL = r"""
WITH stats AS (
    SELECT item_id, CAST(sum(rating) AS BIGINT) AS rating_sum, count(rating) AS n_ratings
    FROM book_ratings WHERE rating IS NOT NULL GROUP BY item_id
), latest AS (
    SELECT * FROM book_meta
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1
), catalog AS (
    SELECT s.item_id,
           CAST(printf('%.2f', s.rating_sum / s.n_ratings) AS DOUBLE) AS avg_rating,
           s.n_ratings, m.title, lower(m.authors) AS authors,
           CAST(regexp_extract(m.year, '^([+-]?[0-9]+)', 1) AS INTEGER) AS year
    FROM stats s JOIN latest m USING (item_id)
    WHERE m.authors IS NOT NULL AND regexp_full_match(m.year, '[+-]?[0-9]+(\.[0-9]+)?')
)
"""

BUILD_BOOK_CATALOG_SQL = CATALOG_CTE_SQL + "SELECT * FROM catalog"

RATING_TOTALS_SQL = """
SELECT item_id, CAST(sum(rating) AS BIGINT) AS rating_sum, count(rating) AS n_ratings
FROM book_ratings WHERE rating IS NOT NULL GROUP BY item_id
"""

BOOK_RATING_STATS_SQL = """
SELECT item_id, CAST(printf('%.2f', sum(rating) / count(rating)) AS DOUBLE) AS avg_rating,
       count(rating) AS n_ratings
FROM book_ratings WHERE rating IS NOT NULL GROUP BY item_id
"""

LATEST_BOOK_META_SQL = """
SELECT item_id, title, authors, year, lang, description, line_no FROM book_meta
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1
"""

LIST_AUTHORS_SQL = CATALOG_CTE_SQL + "SELECT DISTINCT authors FROM catalog"


def _search_sql(where: str) -> str:
    return CATALOG_CTE_SQL + f"SELECT * FROM catalog WHERE {where} ORDER BY avg_rating DESC, item_id"


_YEAR = "year = 2004"
_AUTHOR = "contains(authors, 'john')"
_MIN = "avg_rating >= 3.6"
_MAX = "avg_rating <= 4.3"

BOOKS_BY_RATING_MIN_SQL = _search_sql("avg_rating >= 4.3")
BOOKS_BY_RATING_MAX_SQL = _search_sql("avg_rating <= 4.3")
BOOKS_BY_RATING_RANGE_SQL = _search_sql("avg_rating BETWEEN 3.5 AND 4.3")
BOOKS_BY_AUTHOR_SQL = _search_sql(_AUTHOR)
BOOKS_BY_YEAR_SQL = _search_sql(_YEAR)
SEARCH_YEAR_SQL = _search_sql(_YEAR)
SEARCH_YEAR_AUTHOR_SQL = _search_sql(f"{_YEAR} AND {_AUTHOR}")
SEARCH_YEAR_AUTHOR_MIN_SQL = _search_sql(f"{_YEAR} AND {_AUTHOR} AND {_MIN}")
SEARCH_YEAR_AUTHOR_RANGE_SQL = _search_sql(f"{_YEAR} AND {_AUTHOR} AND {_MIN} AND {_MAX}")
SEARCH_AUTHOR_SQL = _search_sql(_AUTHOR)
SEARCH_AUTHOR_MIN_SQL = _search_sql(f"{_AUTHOR} AND {_MIN}")
SEARCH_AUTHOR_RANGE_SQL = _search_sql(f"{_AUTHOR} AND {_MIN} AND {_MAX}")
SEARCH_AUTHOR_MAX_SQL = _search_sql(f"{_AUTHOR} AND {_MAX}")
SEARCH_MAX_SQL = _search_sql(_MAX)
SEARCH_MIN_SQL = _search_sql(_MIN)
SEARCH_YEAR_MIN_SQL = _search_sql(f"{_YEAR} AND {_MIN}")
SEARCH_YEAR_MAX_SQL = _search_sql(f"{_YEAR} AND {_MAX}")
SEARCH_RANGE_SQL = _search_sql(f"{_MIN} AND {_MAX}")
SEARCH_YEAR_AUTHOR_MAX_SQL = _search_sql(f"{_YEAR} AND {_AUTHOR} AND {_MAX}")
SEARCH_YEAR_RANGE_SQL = _search_sql(f"{_YEAR} AND {_MIN} AND {_MAX}")

SEARCH_SAVED_CATALOG_SQL = CATALOG_CTE_SQL + """
SELECT r.request_no, c.*
FROM catalog c JOIN (VALUES (1, NULL, NULL, 4.3, NULL), (2, NULL, NULL, NULL, 4.3), (3, NULL, NULL, 3.5, 4.3),
                            (4, NULL, 'jonathan evison', NULL, NULL), (5, 2004, NULL, NULL, NULL), (6, 2004, NULL, NULL, NULL),
                            (7, 2004, 'john', NULL, NULL), (8, 2004, 'john', 3.6, NULL), (9, 2004, NULL, 3.6, NULL)
                    ) r(request_no, year, author, lo, hi)
  ON (r.year IS NULL OR c.year = r.year) AND (r.author IS NULL OR contains(c.authors, r.author))
 AND (r.lo IS NULL OR c.avg_rating >= CAST(r.lo AS DOUBLE)) AND (r.hi IS NULL OR c.avg_rating <= CAST(r.hi AS DOUBLE))
ORDER BY r.request_no, c.avg_rating DESC, c.item_id
"""
