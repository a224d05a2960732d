"""Merging the status-update feed into flights.

Updates are applied in event order: by ``updated_at``, then ``update_id``;
arrival order (``received_at``) does not matter.  For each changeable field
the newest update carrying a non-NULL value wins.  "Newest" is a maximum of
(updated_at, update_id), so the merge is associative, commutative and
idempotent: re-sent copies, late arrivals and a second application of the
same updates all give the same table.  That is what lets the batch job, the
streaming job and their restarts share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("actual_departure", "actual_arrival", "tail_number")


def _newest(value: Column) -> Column:
    """max of (updated_at, update_id, value) over rows where value is not NULL."""
    return F.max(F.when(value.isNotNull(), F.struct(F.col("updated_at").alias("t"), F.col("update_id").alias("i"),
                                                    value.alias("v"))))


def update_winners(updates: DataFrame) -> DataFrame:
    """Per flight_id: the winning (t, i, v) struct of every field and of the status.

    Columns: flight_id, w_actual_departure, w_actual_arrival, w_tail_number,
    w_status.  One partial aggregation; a flight with many updates costs one
    buffered struct per field in each task.
    """
    return updates.groupBy("flight_id").agg(
        *[_newest(F.col(c)).alias(f"w_{c}") for c in FIELDS],
        _newest(F.col("status")).alias("w_status"),
    )


def apply_winners(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Current flights with every field replaced by its winning update, plus status and last_update_id."""
    return with_winners(current.join(winners, "flight_id", "left"), current.columns)


def with_winners(joined: DataFrame, columns: list[str]) -> DataFrame:
    """As ``apply_winners``, for rows that hold a flight's ``columns`` and its winners."""
    changed = {c: F.coalesce(F.col(f"w_{c}.v"), F.col(c)).alias(c) for c in FIELDS}
    cols = [changed.get(c, F.col(c)) for c in columns]
    return joined.select(*cols, F.col("w_status.v").alias("status"), F.col("w_status.i").alias("last_update_id"))
