"""Writers for results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as a JSON Lines folder, one object per row with every field present.

    Null fields are written as null rather than left out, and earlier output at `path`
    is replaced.
    """
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
