"""The closest earlier value of a key, also where one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def closest_before(rows: DataFrame, key: str, bucket: str, order: list[str], value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the last non-null ``value`` of the same ``key`` in an earlier row, else NULL.

    ``bucket`` must rise with ``order``, such as the hour of its first column.
    Only rows of one key and bucket are sorted together.  What a bucket's first
    rows need is carried over from earlier buckets, which have one row each.
    Rows with a null key or bucket are dropped.
    """
    rows = rows.withColumn(name, value)
    last = rows.groupBy(key, bucket).agg(F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(key, bucket, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    within = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(carried, [key, bucket])
            .withColumn(name, F.coalesce(F.last(name, ignorenulls=True).over(within), "_carried")).drop("_carried"))
