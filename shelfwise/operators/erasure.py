"""Erasing readers from every table that names them.

Tables are written anew without the readers' rows; the tables they come from stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A "user_id" key in a line of text and the id after it, bare or quoted; the line may be broken.
NAMED_USER = r'"user_id"\s*:\s*"?(-?[0-9]+)'


def row_names_reader(user_ids: list[int]) -> Column:
    """Rows whose `user_id` is one of `user_ids`."""
    return F.coalesce(F.col("user_id").isin(user_ids), F.lit(False))


def line_names_reader(user_ids: list[int]) -> Column:
    """Lines of text that give one of `user_ids` as a "user_id", whether they are valid JSON or not."""
    named = F.regexp_extract_all("line", F.lit(NAMED_USER), F.lit(1))
    wanted = F.array(*[F.lit(str(user_id)) for user_id in user_ids]).cast("array<string>")
    return F.coalesce(F.arrays_overlap(named, wanted), F.lit(False))


def write_without(table: DataFrame, names_reader: Column, path: str) -> tuple[int, int]:
    """Write the rows of `table` that name no reader to the new folder `path`.

    Returns the number of rows before and after; both come from the files' own row counts.
    """
    table.where(~names_reader).write.parquet(path)
    return table.count(), table.sparkSession.read.schema(table.schema).parquet(path).count()
