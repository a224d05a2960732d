"""Top-k, per-group top-n and ordered lists.

Per-group limits use ``row_number()`` over a window.  Spark plans a partial
``WindowGroupLimit`` before the shuffle, so each task forwards at most n rows
per group and a hot group cannot flood one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``; number them 1..n in ``rank_col``.

    ``order`` must be a total order within a group (end it with the group's
    remaining key columns) so that ties are broken deterministically.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def tied_top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                         rank_col: str = "rank") -> DataFrame:
    """Keep rows whose competition rank (1 + rows strictly ahead) is at most ``n``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def small_total_order(df: DataFrame, *order: str | Column) -> DataFrame:
    """Totally order a result known to be small (bounded by a dimension such as airlines).

    One sorted partition gives the order without the sampling job that a
    range-partitioned ``orderBy`` runs first.  Only finished rows move there, so
    whatever computes them stays parallel.  Use ``orderBy`` for results
    that grow with the data.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def ordered_list(rank: str | Column, value: str | Column) -> Column:
    """Aggregate expression: the values of a group as an array sorted by rank.

    ``collect_list`` alone has no defined order after a shuffle, so ranks
    travel with the values and the array is sorted afterwards.  Apply after a
    per-group limit so every list stays bounded.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    v = F.col(value) if isinstance(value, str) else value
    pairs = F.array_sort(F.collect_list(F.struct(r.alias("r"), v.alias("v"))))
    return F.transform(pairs, lambda p: p["v"])
