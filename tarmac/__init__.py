"""Airline on-time performance analytics on Apache Spark.

The package turns raw airline on-time data (flights, airlines, airports,
aircraft, a status-update feed and raw CSV deliveries) into reports and
derived tables.  Everything is written with the DataFrame API so that Spark
plans, partitions and shuffles the work:

* ``tarmac.functions`` - column expressions (clock parsing, year tokens, ...)
* ``tarmac.sources``   - table readers, the lenient CSV line reader, sinks
* ``tarmac.operators`` - reusable DataFrame operators (ranking, dedup, joins,
  graph iterations, sampling, update merging)
* ``tarmac.plans``     - the reports and jobs themselves
* ``tarmac.streaming`` - Structured Streaming versions of the incremental jobs
"""

DEFAULT_YEAR = "2017"
DEFAULT_COUNTRY = "United States"
