"""Rounding a double to two decimals the way Python's round(x, 2) does.

The result is the two-decimal number nearest to the exact binary value of x, with exact
halves going to the even digit: 33/8 = 4.125 gives 4.12, 107/40 is stored just below 2.675
and gives 2.67, and 89/40 is stored just above 2.225 and gives 2.23.
Spark's round and bround work on a decimal rendering of the double and disagree with that
on a few hundred means per million, so the midpoint test is done exactly in floating
point instead: x is split into a high half with 26 significant bits and a low remainder
(Dekker's splitting), so that 200 * x can be compared with the odd integer 2f + 1 without
any rounding error. Everything stays a built-in column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: multiplying by it and subtracting back keeps the top 26 bits of a double.
_SPLITTER = 134217729.0


def round2(x: Column) -> Column:
    """Round a double column to two decimals, exact halves to even, as Python's round."""
    x = x.cast("double")
    scaled = F.floor(x * F.lit(100.0)).cast("double")
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    # Sign of 200*x - (2f + 1): positive above the midpoint between f/100 and (f+1)/100.
    side = (hi * F.lit(200.0) - (F.lit(2.0) * scaled + F.lit(1.0))) + lo * F.lit(200.0)
    step = (F.when(side > 0, F.lit(1.0))
            .when(side < 0, F.lit(0.0))
            .otherwise(F.pmod(scaled, F.lit(2.0))))
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), x) \
        .otherwise((scaled + step) / F.lit(100.0))
