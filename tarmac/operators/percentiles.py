"""Exact per-group percentiles without collecting a group.

The p-th percentile of n sorted values is the value at 1-based position
ceil(p * n).  Values are first counted per (group, value), so a group holds
one row per distinct value (a delay, at one-second resolution within two
days either way, has at most about 350 thousand), and a running count over
that window finds the value whose position range covers ceil(p * n).  The
position is computed in integers from p given as a fraction, so no rounding
can move it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ceil_position(n, p: Fraction):
    """ceil(p * n) in integer arithmetic for a Column ``n``."""
    return F.call_function("div", n * p.numerator + (p.denominator - 1), F.lit(p.denominator))


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str,
                      percentiles: Mapping[str, Fraction]) -> DataFrame:
    """One row per group: n (as ``flights``), one column per named percentile, and the maximum.

    NULL values are ignored, and groups without any value are left out.  They
    are skipped inside the sums rather than filtered up front, so that an
    expensive ``value`` expression is not evaluated twice.
    """
    counted = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    counted = counted.withColumn("_c", F.when(F.col(value).isNotNull(), F.col("_c")).otherwise(F.lit(0)))
    upto = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    counted = counted.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(whole))
    picks = []
    for name, p in percentiles.items():
        target = ceil_position(F.col("_n"), Fraction(p))
        hit = (F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    out = counted.groupBy(*group).agg(F.max("_n").alias("flights"), *picks, F.max(value).alias("max_" + value))
    return out.where(F.col("flights") > 0)
