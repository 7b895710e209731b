"""Small hand-made books whose expected catalog, searches and statuses are worked out by hand."""

import pytest

from shelfwise.operators import catalog as cat
from shelfwise.operators import search as srch
from shelfwise.schemas import BOOK_META, BOOK_RATINGS, SEARCH_REQUESTS

# Books made up for the test. Metadata lines in file order (line_no is the position);
# book 2 is re-described later.
META = [
    ("2", "Draft", "Nobody", "1990"),
    ("1", "Salt Roads", "John Vale", "2004"),
    ("2", "Low Tide", "Ana Johnson, Li Wei", "2004"),
    ("3", "Año Cero", "MARÍA NÚÑEZ", "1999"),
    ("4", "Tin Sky: Part 2", "JOHN VALE", "2010"),
    ("5", "North Door", "Jonathan Reed", "2004"),
    ("6", None, "", "2010"),
    ("7", "Grey Hours", " Li Wei", "2004.0"),
    ("8", "Late Snow", "Li Wei", "2010"),
    ("9", "Unread", "Ghost Writer", ""),
]

# (item_id, {rating: repeats}) and the expected rounded mean.
RATINGS = {
    "1": ({5: 1, 4: 2}, 4.33),
    "2": ({5: 1, 4: 7}, 4.12),     # 33/8, an exact tie that goes to the even digit
    "3": ({3: 27, 2: 13}, 2.67),   # 107/40
    "4": ({3: 9, 2: 31}, 2.23),    # 89/40
    "5": ({5: 1}, 5.0),
    "6": ({5: 2}, 5.0),
    "7": ({5: 3, 4: 7}, 4.3),
    "8": ({5: 8, 4: 19}, 4.3),     # 4.296 rounds up onto the bound
}


@pytest.fixture(scope="module")
def golden(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    meta = spark.createDataFrame(
        [(i, title, a, y, None, None, n + 1) for n, (i, title, a, y) in enumerate(META)], BOOK_META)
    rows = []
    for item, (hist, _) in RATINGS.items():
        for value, times in hist.items():
            rows += [(item, 10 + k, value, t, t) for k in range(times)]
    ratings = spark.createDataFrame(rows, BOOK_RATINGS)
    return ratings, meta, cat.build_catalog(ratings, meta)


def test_catalog_values(golden):
    _, _, catalog = golden
    got = {r.item_id: r for r in catalog.collect()}
    assert set(got) == set(RATINGS)
    for item, (hist, mean) in RATINGS.items():
        assert got[item].avg_rating == mean
        assert got[item].n_ratings == sum(hist.values())
    assert got["2"].title == "Low Tide"            # the last line wins
    assert got["3"].authors == "maría núñez"
    assert got["7"].authors == " li wei" and got["7"].year == 2004
    assert got["6"].title is None and got["6"].authors == ""


def test_author_list(golden):
    _, _, catalog = golden
    got = sorted(r.authors for r in srch.distinct_authors(catalog).collect())
    assert got == sorted(["john vale", "ana johnson, li wei", "maría núñez", "jonathan reed",
                          "li wei", " li wei", ""])


@pytest.mark.parametrize("criteria, expected", [
    (dict(rating_min="4.3"), ["5", "6", "1", "7", "8"]),
    (dict(rating_max="4.3"), ["7", "8", "2", "3", "4"]),
    (dict(rating_min="3.5", rating_max="4.3"), ["7", "8", "2"]),
    (dict(author="Jonathan Reed"), ["5"]),
    (dict(year="2004"), ["5", "1", "7", "2"]),
    (dict(year="2004", author="John"), ["1", "2"]),
    (dict(year="2004", author="John", rating_min="3.6"), ["1", "2"]),
    (dict(year="2.004", rating_min="4,3", rating_max="4,3"), ["7"]),
    (dict(author="\t JOHN "), ["1", "2", "4"]),
    (dict(author=""), ["5", "6", "1", "7", "8", "2", "3", "4"]),
    (dict(author="maría"), ["3"]),
    (dict(author="maria"), []),
    (dict(author="%"), []),
    (dict(year="2004.0"), []),
])
def test_single_search(golden, criteria, expected):
    _, _, catalog = golden
    assert [r.item_id for r in srch.search(catalog, **criteria).collect()] == expected


@pytest.mark.parametrize("criteria, status", [
    (dict(), "no_criteria"),
    (dict(year="", rating_min="x"), "year_not_numeric"),
    (dict(rating_min="x", rating_max="y"), "rating_max_not_numeric"),
    (dict(rating_min="4d"), "rating_min_not_numeric"),
    (dict(rating_min="7", rating_max="6"), "rating_range_inverted"),
    (dict(rating_min="-1"), "rating_out_of_range"),
    (dict(rating_min="nan", rating_max="3"), "rating_out_of_range"),
])
def test_single_search_refusals(golden, criteria, status):
    _, _, catalog = golden
    with pytest.raises(srch.InvalidSearch) as err:
        srch.search(catalog, **criteria)
    assert err.value.status == status


# Requests made up for the test, mirroring the searches above; None means "not given".
REQUESTS = [
    (1, None, None, "4.3", None, "ok", ["5", "6", "1", "7", "8"]),
    (2, None, None, None, "4.3", "ok", ["7", "8", "2", "3", "4"]),
    (3, None, None, "3.5", "4.3", "ok", ["7", "8", "2"]),
    (4, None, "Jonathan Reed", None, None, "ok", ["5"]),
    (5, "2004", None, None, None, "ok", ["5", "1", "7", "2"]),
    (6, "2004", None, None, None, "ok", ["5", "1", "7", "2"]),
    (7, "2004", "John", None, None, "ok", ["1", "2"]),
    (8, "2004", "John", "3.6", None, "ok", ["1", "2"]),
    (9, "2004", None, "3.6", None, "ok", ["5", "1", "7", "2"]),
    (10, "2.004", None, "4,3", "4,3", "ok", ["7"]),
    (11, None, "\t JOHN ", None, None, "ok", ["1", "2", "4"]),
    (12, None, "", None, None, "ok", ["5", "6", "1", "7", "8", "2", "3", "4"]),
    (13, None, None, "0", "5", "ok", ["5", "6", "1", "7", "8", "2", "3", "4"]),
    (14, None, "maría", None, None, "ok", ["3"]),
    (15, None, "maria", None, None, "no_match", []),
    (16, None, "%", None, None, "no_match", []),
    (17, None, "ghost", None, None, "no_match", []),
    (18, "2004.0", None, None, None, "no_match", []),
    (19, None, None, None, "0", "no_match", []),
    (20, None, None, None, None, "no_criteria", []),
    (21, "", None, "x", None, "year_not_numeric", []),
    (22, None, None, "x", "y", "rating_max_not_numeric", []),
    (23, None, None, "4d", None, "rating_min_not_numeric", []),
    (24, None, None, "7", "6", "rating_range_inverted", []),
    (25, None, None, "-1", None, "rating_out_of_range", []),
    (26, None, None, "nan", "3", "rating_out_of_range", []),
]


@pytest.fixture(scope="module")
def request_log(spark):
    import datetime as dt
    t = dt.datetime(2024, 3, 1, 12)
    rows = [(rid, t, t, y, a, lo, hi) for rid, y, a, lo, hi, _, _ in REQUESTS]
    return spark.createDataFrame(rows, SEARCH_REQUESTS)
