"""Run the three yearly reports from the command line.

    python -m tarmac --year 2017 --tables /data/ontime --output /reports/2017
    spark-submit --py-files tarmac.zip tarmac/__main__.py --year 2017 \\
        --flights-csv f.csv --airlines-csv a.csv --aircraft-csv c.csv --output /reports/2017

Year and output are required; with --tables the Parquet tables of that
folder are read, otherwise the three CSV deliveries.
"""

from __future__ import annotations

import argparse

from tarmac.plans.reports import write_year_reports, write_year_reports_from_csv
from tarmac.session import build_session
from tarmac.sources.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tarmac", description="Yearly airline on-time reports")
    parser.add_argument("--year", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--tables")
    parser.add_argument("--flights-csv")
    parser.add_argument("--airlines-csv")
    parser.add_argument("--aircraft-csv")
    args = parser.parse_args(argv)
    spark = build_session("tarmac-reports")
    if args.tables:
        written = write_year_reports(
            spark, read_table(spark, args.tables, "flights"), read_table(spark, args.tables, "airlines"),
            read_table(spark, args.tables, "aircraft"), args.year, args.output)
    else:
        if not (args.flights_csv and args.airlines_csv and args.aircraft_csv):
            parser.error("give --tables or all three CSV paths")
        written = write_year_reports_from_csv(spark, args.flights_csv, args.airlines_csv, args.aircraft_csv,
                                              args.year, args.output)
    for name, path in written.paths.items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
