"""The command-line runner finds every job and writes a job's result."""

import json
import os

import pytest

from shelfwise.__main__ import main


def test_catalog_from_files_then_searched(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    spark.read.parquet(f"{tables_dir}/book_ratings.parquet").select("item_id", "user_id", "rating").write.json(f"{scratch}/ratings")
    spark.read.parquet(f"{tables_dir}/book_meta.parquet").orderBy("line_no").select("item_id", "title", "authors", "year").write.json(f"{scratch}/meta")
    assert main(["catalog_from_files", f"{scratch}/ratings", f"{scratch}/meta", f"{scratch}/catalog"]) == 0
    assert main(["search_catalog", f"{scratch}/catalog", f"{scratch}/found", "--year", "2004", "--author", "JOHN", "--rating-min", "3.6"]) == 0
    assert main(["search_year_author_min", tables_dir, f"{scratch}/expected"]) == 0
    found, expected = (sorted(spark.read.parquet(f"{scratch}/{name}").collect()) for name in ("found", "expected"))
    assert found == expected != []
    with pytest.raises(SystemExit):
        main(["search_catalog", f"{scratch}/catalog", f"{scratch}/found"])
