"""Distributed numbering within a key equals a plain per-key sort, heavy keys included."""

from pyspark.sql import functions as F

from shelfwise.operators.ranking import rank_within_key


def test_rank_within_key_with_a_heavy_key(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        # Key "hot" holds half of all rows; others have one to five rows.
        rows = [("hot", i * 3 % 1001) for i in range(1001)]
        rows += [(f"k{j}", o) for j in range(200) for o in range(j % 5 + 1)]
        df = spark.createDataFrame(rows, "key string, o long")
        got = {(r.key, r.o): (r.rank, r.n) for r in rank_within_key(df, "key", "o", "rank", "n").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = {}
    by_key = {}
    for k, o in rows:
        by_key.setdefault(k, []).append(o)
    for k, orders in by_key.items():
        for pos, o in enumerate(sorted(orders), start=1):
            expected[(k, o)] = (pos, len(orders))
    assert got == expected


def test_heavy_key_is_spread_over_partitions(spark):
    df = spark.createDataFrame([("hot", i) for i in range(5000)], "key string, o long")
    pieces = df.repartitionByRange(8, "key", "o").select(F.spark_partition_id().alias("p")).distinct().count()
    assert pieces > 1


def test_every_row_stays_when_ranges_are_merged_at_run_time(spark, data_root):
    """Range bounds and merged partitions must not differ between numbering and sizes."""
    meta = spark.read.parquet(f"{data_root}/sf0.1/book_meta.parquet").select("item_id", "line_no")
    many = meta.crossJoin(spark.range(10)).selectExpr("item_id", "line_no * 10 + id AS line_no")
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            ranked = rank_within_key(many, "item_id", "line_no", "rank", "n").checkpoint()
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        assert ranked.count() == many.count()
        wrong = ranked.groupBy("item_id").agg(F.count("*").alias("c"), F.countDistinct("rank").alias("d"), F.max("rank").alias("m"),
                                              F.max("n").alias("n")).where("c != d OR c != m OR c != n")
        assert wrong.isEmpty()
