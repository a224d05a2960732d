"""SQL fragments (DuckDB dialect) used to compose the cross-check queries."""

from __future__ import annotations


def present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


def year_token(c: str = "flight_date") -> str:
    return f"split_part({c}, '-', 1)"


def clock(c: str) -> str:
    m = f"regexp_extract({c}, '^[0-9]+:[0-9]+:[0-9]+', 0)"
    return (
        f"((TRY_CAST(split_part({m}, ':', 1) AS BIGINT) * 3600"
        f" + TRY_CAST(split_part({m}, ':', 2) AS BIGINT) * 60"
        f" + TRY_CAST(split_part({m}, ':', 3) AS BIGINT)) * 1000)"
    )


def iso_date(c: str = "flight_date") -> str:
    return f"(coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({c} AS DATE) IS NOT NULL, false))"


def total_delay() -> str:
    return (
        f"(({clock('actual_departure')} - {clock('scheduled_departure')})"
        f" + ({clock('actual_arrival')} - {clock('scheduled_arrival')}))"
    )


def truncated_mean(total: str, count: str) -> str:
    return f"CAST(({total}) // ({count}) AS BIGINT)"


def completed() -> str:
    return f"({present('actual_departure')} AND {present('actual_arrival')})"


def latest_flights_cte() -> str:
    return """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC NULLS LAST,
      actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST, tail_number DESC NULLS LAST,
      carrier_code DESC NULLS LAST, flight_number DESC NULLS LAST, flight_date DESC NULLS LAST,
      origin DESC NULLS LAST, destination DESC NULLS LAST, scheduled_departure DESC NULLS LAST,
      scheduled_arrival DESC NULLS LAST, distance DESC NULLS LAST) AS rn
    FROM flights) WHERE rn = 1
)"""
