"""Searches over the catalog: predicates, the combined search and the fixed lookups.

A search takes up to four optional criteria: a publication year, an author text, and a
lower and an upper bound on the rounded mean rating. Given criteria are ANDed; results are
ordered best-rated first with item_id breaking ties, so every run returns the same order.
Bounds compare the rounded mean (4.296 is 4.3 and passes a bound of 4.3), the author text
is lower-cased, stripped and matched as a literal substring of the stored author string,
and the year is an exact match.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class InvalidSearch(ValueError):
    """A search request the service would refuse; `status` names the failed check."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


def rating_at_least(lo: float) -> Column:
    return F.col("avg_rating") >= F.lit(float(lo))


def rating_at_most(hi: float) -> Column:
    return F.col("avg_rating") <= F.lit(float(hi))


def rating_between(lo: float, hi: float) -> Column:
    return rating_at_least(lo) & rating_at_most(hi)


def author_text(text: str) -> str:
    """Search text as the service normalises it: lower-cased, then stripped."""
    return text.lower().strip()


def author_contains(text: str) -> Column:
    """Stored (lower-cased, untrimmed) authors contain the normalised text literally."""
    return F.col("authors").contains(F.lit(author_text(text)))


def year_equals(year: int) -> Column:
    return F.col("year") == F.lit(int(year))


def all_of(*predicates: Column) -> Column | None:
    return reduce(and_, predicates) if predicates else None


def order_by_rating(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("avg_rating").desc(), F.col("item_id").asc())


def parse_year_param(value) -> int:
    """Year text as the service reads it: commas and dots deleted, then an integer."""
    if isinstance(value, int):
        return value
    cleaned = str(value).replace(",", "").replace(".", "").strip()
    body = cleaned[1:] if cleaned[:1] in "+-" else cleaned
    if not body or not body.isascii() or not body.isdigit():
        raise InvalidSearch("year_not_numeric", f"year is not numeric: {value!r}")
    return int(cleaned)


def parse_rating_param(value, which: str) -> float:
    """Rating bound as the service reads it: ',' is a decimal point."""
    if isinstance(value, (int, float)):
        return float(value)
    text = str(value).replace(",", ".")
    if "_" in text:
        raise InvalidSearch(f"{which}_not_numeric", f"{which} is not numeric: {value!r}")
    try:
        return float(text)
    except ValueError:
        raise InvalidSearch(f"{which}_not_numeric", f"{which} is not numeric: {value!r}") from None


def check_bounds(lo: float | None, hi: float | None) -> None:
    if lo is not None and hi is not None and lo > hi:
        raise InvalidSearch("rating_range_inverted", f"rating_min {lo} is above rating_max {hi}")
    for b in (lo, hi):
        if b is not None and not (0 <= b <= 5):
            raise InvalidSearch("rating_out_of_range", f"rating bound {b} is outside 0 to 5")


def search(catalog: DataFrame, year=None, author: str | None = None,
           rating_min=None, rating_max=None, ordered: bool = True) -> DataFrame:
    """Catalog rows meeting every given criterion, best rated first.

    None means "not given"; an empty author text is given and matches every row. Invalid
    criteria raise InvalidSearch before any job runs.
    """
    if year is None and author is None and rating_min is None and rating_max is None:
        raise InvalidSearch("no_criteria", "no search criteria given")
    y = parse_year_param(year) if year is not None else None
    hi = parse_rating_param(rating_max, "rating_max") if rating_max is not None else None
    lo = parse_rating_param(rating_min, "rating_min") if rating_min is not None else None
    check_bounds(lo, hi)
    predicates = []
    if y is not None:
        predicates.append(year_equals(y))
    if author is not None:
        predicates.append(author_contains(author))
    if lo is not None:
        predicates.append(rating_at_least(lo))
    if hi is not None:
        predicates.append(rating_at_most(hi))
    result = catalog.where(all_of(*predicates))
    return order_by_rating(result) if ordered else result


def books_by_rating(catalog: DataFrame, rating_min=None, rating_max=None) -> DataFrame:
    """Books whose rounded mean lies within the given bounds (either may be omitted)."""
    if rating_min is None and rating_max is None:
        raise InvalidSearch("no_criteria", "give rating_min, rating_max or both")
    return search(catalog, rating_min=rating_min, rating_max=rating_max)


def books_by_author(catalog: DataFrame, author: str) -> DataFrame:
    return search(catalog, author=author)


def books_by_year(catalog: DataFrame, year) -> DataFrame:
    return search(catalog, year=year)


def distinct_authors(catalog: DataFrame) -> DataFrame:
    """Distinct stored author strings of the catalog, unordered."""
    return catalog.select("authors").distinct()
