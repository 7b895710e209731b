"""Reading rating and metadata JSON Lines files (one JSON object per line).

Lines are read as text and parsed by key with the same rules as landed lines (see
functions.jsonlines), so a file and a landing give the same rows; lines that do not parse
are returned separately with a reason, for the quality report.

Metadata follows last-line-wins, so each line keeps its position: the file's path, the
start of the file split it was read from, and the row's id within that split (which grows
with the line's offset inside the split). Ordering by that triple is file order, however
many splits or files the input has.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.jsonlines import meta_line, rating_line


class LinesRead(NamedTuple):
    rows: DataFrame
    rejected: DataFrame


def _parsed_lines(spark: SparkSession, path: str, parse: Callable[[Column], Column]) -> DataFrame:
    """Every line with its position and what `parse` finds in it, as `p`.

    Exploding the one result keeps Spark from parsing again for each field and filter that uses it.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("position"))
    return lines.select("line", "position", F.explode(F.array(parse(F.col("line")))).alias("p"))


def read_ratings(spark: SparkSession, path: str, id_field: str = "item_id",
                 user_field: str = "user_id", rating_field: str = "rating") -> LinesRead:
    """Ratings from JSON Lines files: item_id as text, user_id, integer rating.

    Key names can be given when a file uses other names; only those keys are read. Blank lines are skipped; other
    lines that are not valid ratings go to `rejected` with a reason.
    """
    lines = _parsed_lines(spark, path, lambda line: rating_line(line, id_field, user_field, rating_field))
    rows = lines.where(F.col("p.reason").isNull()).select(
        F.col("p.item_id").alias("item_id"), F.col("p.user_id").alias("user_id"),
        F.col("p.rating").alias("rating"))
    rejected = lines.where(F.col("p.reason").isNotNull() & (F.col("p.reason") != "empty")).select(
        F.lit("ratings").alias("source"), "line", F.col("p.reason").alias("reason"), "position")
    return LinesRead(rows, rejected)


def read_metadata(spark: SparkSession, path: str) -> LinesRead:
    """Metadata from JSON Lines files, each line with its `position` in file order.

    Use `catalog.latest_meta(rows, order_col="position")` for the current line per book.
    """
    lines = _parsed_lines(spark, path, meta_line)
    rows = lines.where("p.valid").select(
        *[F.col(f"p.{c}").alias(c) for c in ["item_id", "title", "authors", "year", "lang", "description"]],
        "position")
    rejected = lines.where(~F.col("p.valid") & ~F.col("p.blank")).select(
        F.lit("metadata").alias("source"), "line", F.lit("not_json_object_with_item_id").alias("reason"),
        "position")
    return LinesRead(rows, rejected)
