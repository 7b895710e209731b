"""Properties: results do not depend on partitioning; an extra criterion never adds rows."""

import itertools

import pytest

from shelfwise.operators import catalog as cat
from shelfwise.operators import search as srch
from shelfwise.sources import tables
from tests.sqlcheck import rows_of, same_rows


@pytest.fixture(scope="module")
def catalog_rows(spark, data_root):
    d = f"{data_root}/odd"
    return cat.build_catalog(tables.book_ratings(spark, d), tables.book_meta(spark, d)).cache()


def test_catalog_does_not_depend_on_partitioning(spark, data_root, catalog_rows):
    d = f"{data_root}/odd"
    baseline = rows_of(catalog_rows)
    for n in (1, 3, 17):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            ratings = tables.book_ratings(spark, d).repartition(n)
            meta = tables.book_meta(spark, d).repartition(n)
            assert same_rows(rows_of(cat.build_catalog(ratings, meta)), baseline)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")


CRITERIA = {"year": "2004", "author": "John", "rating_min": "3.6", "rating_max": "4.3"}


def test_an_extra_criterion_never_adds_rows(catalog_rows):
    results = {}
    for size in range(1, 5):
        for keys in itertools.combinations(CRITERIA, size):
            got = {r.item_id for r in srch.search(catalog_rows, ordered=False,
                                                  **{k: CRITERIA[k] for k in keys}).collect()}
            results[frozenset(keys)] = got
    for keys, got in results.items():
        for smaller, wider in results.items():
            if smaller < keys:
                assert got <= wider
