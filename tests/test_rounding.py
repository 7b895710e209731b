"""The catalog's rounding equals Python's round(x, 2) on every small mean."""

from pyspark.sql import functions as F

from shelfwise.functions.rounding import round2


def test_round2_matches_python_on_the_grid(spark):
    # Every (sum, count) with count 1..400 and sum 0..5*count: 401,400 means.
    grid = (spark.range(1, 401).withColumnRenamed("id", "n")
            .select("n", F.explode(F.sequence(F.lit(0), F.col("n") * 5)).alias("s")))
    out = grid.select("s", "n", round2(F.col("s") / F.col("n")).alias("r")).collect()
    assert len(out) == 401_400
    bad = [(r.s, r.n, r.r) for r in out if r.r != round(r.s / r.n, 2)]
    assert bad == []


def test_round2_known_values(spark):
    values = [33 / 8, 107 / 40, 89 / 40, 4.296, -2.675, -0.125, 0.0, 10.0, 4.005, 1e-9, -7.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in values]
    assert got[:4] == [4.12, 2.67, 2.23, 4.3]


def test_round2_keeps_null_nan_and_infinity(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got[0] is None and got[1] != got[1] and got[2] == float("inf")
