"""Route-network analytics: airport importance, connected groups, reachability.

Nodes are the non-empty origin and destination codes of flights (exact
text); edges are routes aggregated from flights, so the iterative graph
jobs work on one row per route, not per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import present
from tarmac.operators.graph import connected_components, pagerank, reachable_hops
from tarmac.session import shared_folder
from tarmac.sources.tables import read_table


def count_routes(flights: DataFrame) -> DataFrame:
    """Flights rows per (origin, destination), saved so that a graph job reads the flights once."""
    shared_folder(flights.sparkSession)
    return flights.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("weight")).checkpoint()


def route_edges(routes: DataFrame) -> DataFrame:
    """Directed routes (src, dst, weight = flights rows) between non-empty codes."""
    return routes.where(present("origin") & present("destination")).select(
        F.col("origin").alias("src"), F.col("destination").alias("dst"), "weight")


def route_nodes(routes: DataFrame) -> DataFrame:
    """Every non-empty origin or destination code, once (an airport whose only flight
    has a blank other end is still a node)."""
    codes = routes.select(F.explode(F.array("origin", "destination")).alias("node"))
    return codes.where(present("node")).distinct()


def airport_pagerank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports on routes weighted by flights (self-loops ignored); ranks sum to 1."""
    routes = count_routes(flights)
    edges, nodes = route_edges(routes), route_nodes(routes)
    ranks = pagerank(nodes, edges.where(F.col("src") != F.col("dst")), damping)
    return ranks.select(F.col("node").alias("airport"), "rank")


def run_airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return airport_pagerank(read_table(spark, folder, "flights"))


def route_components(flights: DataFrame) -> DataFrame:
    """Per airport: its connected group (smallest member code) and the group's size, ignoring direction."""
    routes = count_routes(flights)
    labels = connected_components(route_nodes(routes), route_edges(routes))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("airport"), "component", "size")


def run_route_components(spark: SparkSession, folder: str) -> DataFrame:
    return route_components(read_table(spark, folder, "flights"))


def busiest_origin(routes: DataFrame) -> str | None:
    """The origin with the most flights rows (ties: smallest code), '' and NULL excluded."""
    top = (
        routes.where(present("origin"))
        .groupBy("origin")
        .agg(F.sum("weight").alias("n"))
        .orderBy(F.desc("n"), F.asc("origin"))
        .limit(1)
        .collect()
    )
    return top[0]["origin"] if top else None


def hops_from_hub(flights: DataFrame, hub: str | None = None) -> DataFrame:
    """Fewest flight legs from ``hub`` (default: the busiest origin) to every reachable airport."""
    routes = count_routes(flights)
    hub = hub if hub is not None else busiest_origin(routes)
    if hub is None:
        return flights.sparkSession.createDataFrame([], "airport string, hops int")
    return reachable_hops(route_nodes(routes), route_edges(routes), hub).select(F.col("node").alias("airport"), F.col("hops").cast("int"))


def run_hops_from_hub(spark: SparkSession, folder: str, hub: str | None = None) -> DataFrame:
    return hops_from_hub(read_table(spark, folder, "flights"), hub)


_EDGES_SQL = """SELECT DISTINCT origin AS src, destination AS dst FROM flights
  WHERE origin IS NOT NULL AND origin <> '' AND destination IS NOT NULL AND destination <> ''"""
_NODES_SQL = """SELECT DISTINCT node FROM (SELECT origin AS node FROM flights UNION ALL SELECT destination FROM flights) n
  WHERE node IS NOT NULL AND node <> ''"""

HOPS_FROM_HUB_SQL = f"""
WITH RECURSIVE hub AS (
  SELECT origin FROM flights WHERE origin IS NOT NULL AND origin <> ''
  GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), e AS ({_EDGES_SQL}),
walk(node, hops) AS (
  SELECT origin, 0 FROM hub
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.node
  WHERE w.hops < (SELECT count(*) FROM ({_NODES_SQL}) n)
)
SELECT node AS airport, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY node
"""

ROUTE_COMPONENTS_SQL = f"""
WITH RECURSIVE nodes AS ({_NODES_SQL}),
e AS (SELECT src AS a, dst AS b FROM ({_EDGES_SQL}) x UNION SELECT dst, src FROM ({_EDGES_SQL}) y),
reach(src, dst) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.src, e.b FROM reach r JOIN e ON e.a = r.dst
), comp AS (SELECT src AS airport, min(dst) AS component FROM reach GROUP BY src)
SELECT airport, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
