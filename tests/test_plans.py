"""Physical-plan shape and partitioning invariance of the reports."""

from __future__ import annotations

import pytest

from tarmac.plans import  reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark, folder):
    return {t: spark.read.parquet(f"{folder}/{t}.parquet")
            for t in ("flights", "airlines", "aircraft", "airports", "flight_updates")}


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    t = _tables(spark, f"{data_root}/sf0.01")
    plan = _plan(reports.top_airports(t["flights"], "2017"))
    assert "ReadSchema: struct<flight_date:string,origin:string,actual_departure:string>" in plan
    assert "StringStartsWith(flight_date,2017)" in plan
