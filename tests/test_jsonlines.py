"""JSON Lines files: reading by key, last line wins across splits, and round trips."""

import json
import os

from pyspark.sql import functions as F

from shelfwise.functions.jsonlines import meta_line, rating_line
from shelfwise.operators import catalog as cat
from shelfwise.schemas import CATALOG, CATALOG_COLUMNS
from shelfwise.sources.jsonlines import read_metadata, read_ratings
from shelfwise.sources.sinks import write_json_lines
from tests.sqlcheck import rows_of, same_rows


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_last_metadata_line_wins_across_splits(spark, scratch):
    # 300 descriptions of 30 books; the last line of each book names its final version.
    lines = [json.dumps({"item_id": n % 30, "title": f"v{n // 30}", "authors": "A", "year": 2000})
             for n in range(300)]
    write_lines(f"{scratch}/meta", "part-1.jsonl", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        meta = read_metadata(spark, f"{scratch}/meta").rows
        assert meta.rdd.getNumPartitions() > 3
        current = {r.item_id: r.title for r in cat.latest_meta(meta, order_col="position").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert current == {str(i): "v9" for i in range(30)}


def test_ratings_read_by_key_with_renamed_fields(spark, scratch):
    # Made-up lines: keys in any order, a blank line, a broken line and a fractional rating.
    write_lines(f"{scratch}/r", "a.jsonl", [
        '{"book": 1, "who": 10, "stars": 4}',
        '{"stars": 5, "book": "2", "who": 11}',
        '',
        '{"book": 3, "who": 12, "stars": 4.5}',
        '{"book": 3, "who"',
    ])
    read = read_ratings(spark, f"{scratch}/r", id_field="book", user_field="who", rating_field="stars")
    assert sorted(tuple(r) for r in read.rows.collect()) == [("1", 10, 4), ("2", 11, 5)]
    assert sorted(r.reason for r in read.rejected.collect()) == ["not_json_object", "rating_invalid"]


def test_keys_that_use_our_names_for_other_things(spark, scratch):
    # Made-up lines: the names of book and user swapped, and a file with a key of ours beside its own.
    write_lines(f"{scratch}/swapped", "a.jsonl", ['{"user_id": 7, "item_id": 10, "rating": 4}'])
    swapped = read_ratings(spark, f"{scratch}/swapped", id_field="user_id", user_field="item_id")
    assert [tuple(r) for r in swapped.rows.collect()] == [("7", 10, 4)]
    write_lines(f"{scratch}/both", "a.jsonl", ['{"item_id": 99, "book": 7, "user_id": 10, "rating": "good", "stars": 4}', '{"item_id": 99, "rating": 4}'])
    both = read_ratings(spark, f"{scratch}/both", id_field="book", rating_field="stars")
    assert [tuple(r) for r in both.rows.collect()] == [("7", 10, 4)]
    assert [r.reason for r in both.rejected.collect()] == ["item_id_invalid"]


def test_catalog_from_files_and_json_round_trip(spark, scratch, data_root):
    d = f"{data_root}/sf0.001"
    ratings = spark.read.parquet(f"{d}/book_ratings.parquet").where("rating IS NOT NULL")
    meta = spark.read.parquet(f"{d}/book_meta.parquet").orderBy("line_no")
    ratings.select("item_id", "user_id", "rating").write.json(f"{scratch}/ratings")
    meta.coalesce(1).select("item_id", "title", "authors", "year", "lang", "description") \
        .write.option("ignoreNullFields", "false").json(f"{scratch}/meta")
    from_files = cat.catalog_from_files(spark, f"{scratch}/ratings", f"{scratch}/meta")
    from_tables = cat.build_catalog(spark.read.parquet(f"{d}/book_ratings.parquet"),
                                    spark.read.parquet(f"{d}/book_meta.parquet"))
    assert same_rows(rows_of(from_files), rows_of(from_tables))
    write_json_lines(from_tables, f"{scratch}/out")
    back = spark.read.schema(CATALOG).json(f"{scratch}/out").select(*CATALOG_COLUMNS)
    assert same_rows(rows_of(back), rows_of(from_tables))
    first = open([os.path.join(f"{scratch}/out", f) for f in sorted(os.listdir(f"{scratch}/out"))
                  if f.endswith(".json")][0], encoding="utf-8").readline()
    assert set(json.loads(first)) == set(CATALOG_COLUMNS)


def test_a_line_holds_one_object(spark):
    good = '{"item_id": 1, "user_id": 2, "rating": 4}'
    inside = '{"item_id": 1, "user_id": 2, "rating": 4, "note": "}{"}'
    bad = [good + good, f"{good},{good}", good + " junk }", good + "}"]
    lines = spark.createDataFrame([(line,) for line in [good, inside, *bad]], "line string")
    got = {r.line: (r.reason, r.valid) for r in lines.select(
        "line", rating_line(F.col("line"))["reason"].alias("reason"), meta_line(F.col("line"))["valid"].alias("valid")).collect()}
    assert got == {good: (None, True), inside: (None, True)} | {line: ("not_json_object", False) for line in bad}


def test_each_line_is_parsed_once_per_schema(spark, scratch):
    from shelfwise.sources.jsonlines import read_ratings
    spark.createDataFrame([('{"item_id": 1, "user_id": 2, "rating": 3}',)], "value string").write.text(f"{scratch}/lines")
    rows = read_ratings(spark, f"{scratch}/lines").rows
    assert [tuple(r) for r in rows.collect()] == [("1", 2, 3)]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2
