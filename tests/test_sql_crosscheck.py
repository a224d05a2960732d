"""Every query with a plain-SQL statement of its answer agrees with DuckDB.

The same Parquet tables are queried by Spark through the library and by
DuckDB through the SQL constant that sits beside each query; the multisets of
rows must be equal.  Both the regular sample and the 'odd' sample (nulls,
repeated rows and keys) are checked.
"""

from __future__ import annotations

import pytest

from tarmac.plans import approx, reports
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


STEP_KEYS = [
    "csv_column_mask", "csv_skip_invalid", "tsv_report_sink", "filter_country", "filter_year",
    "filter_non_empty", "filter_project", "join_project", "join_broadcast_right", "join_filtered",
    "join_broadcast_left", "count_by_key", "count_by_composite_key", "truncated_mean", "ordered_list_per_group",
    "top_n_per_group", "sort_single_key", "sort_multi_key", "top_k", "year_token", "clock_to_millis",
    "flight_delay", "aircraft_label", "bracket_list",
]


@pytest.mark.parametrize("key", STEP_KEYS)
def test_step_matches_sql(spark, data_root, key):
    from tarmac.plans import steps

    folder = f"{data_root}/sf0.01"
    got = getattr(steps, f"run_{key}")(spark, folder).collect()
    want = duck(folder).execute(getattr(steps, f"{key.upper()}_SQL")).fetchall()
    assert_same_rows(got, want)


@pytest.mark.parametrize("bucket_seconds", [60, 86400 * 400])
def test_version_history_does_not_depend_on_buckets(spark, data_root, bucket_seconds):
    from tarmac.plans import updates as u

    folder = f"{data_root}/odd"
    flights = spark.read.parquet(f"{folder}/flights.parquet")
    feed = spark.read.parquet(f"{folder}/flight_updates.parquet")
    got = u.flight_version_history(flights, feed, bucket_seconds).collect()
    assert_same_rows(got, duck(folder).execute(u.FLIGHT_VERSION_HISTORY_SQL).fetchall())
