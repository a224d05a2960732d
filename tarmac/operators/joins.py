"""Joins against dimension tables with a checked broadcast.

A dimension side is broadcast only after a bounded count proves it holds at
most ``max_rows`` rows; ``limit(max_rows + 1)`` keeps that check cheap even
when the side turns out to be large.  Beyond the bound the join is left to
Spark (sort-merge or, with adaptive execution, a runtime broadcast or a
skew-split join), so nothing unbounded is ever shipped to every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 2 million narrow dimension rows stay well below Spark's 8 GB broadcast limit.
DIMENSION_ROW_LIMIT = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven to be at most ``max_rows``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
                   max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Join a large fact table to a dimension, broadcasting the dimension when it is small.

    Keys are compared exactly; a key listed twice in the dimension matches
    twice, so duplicates multiply fact rows just as an inner join should.
    """
    return fact.join(broadcast_if_small(dim, max_rows), on, how)
