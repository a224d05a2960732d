"""Writers for reports and derived tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def report_lines(df: DataFrame, columns: Sequence[str]) -> Column:
    """One report line: the given columns as text, joined by a tab."""
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def write_text_report(df: DataFrame, path: str, columns: Sequence[str], order: Sequence[Column]) -> None:
    """Write ``columns`` as tab-separated lines in ``order``, replacing earlier output.

    Reports are small (a handful of rows per airline or airport), so the
    ordered lines go to one text file; the sort runs in the single writing
    task after a shuffle to one partition.  Write errors propagate.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .select(report_lines(df, columns).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as a Parquet table, replacing the previous version."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
