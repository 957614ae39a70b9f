"""Network jobs (travel parties, route ranking, reachability) and
approximate or sampled views of the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlegs.operators import graph as G
from flightlegs.operators import report as R
from flightlegs.operators import sketches as K
from flightlegs.operators.analytics import lead_days
from flightlegs.operators.bookings import classify_booking_lines
from flightlegs.operators.staging import StagedTables
from flightlegs.plans.common import airports_of, facts_of, prepare
from flightlegs.plans.reporting import DEFAULT_END, DEFAULT_START
from flightlegs.schemas import DEFAULT_RELEASE
from flightlegs.sources.tables import read_booking_lines


def travel_party_components(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers linked by shared bookings, directly or through others."""
    prepare(spark)
    accepted = (classify_booking_lines(read_booking_lines(spark, folder), keep=["line_id", "line"])
                .where(F.col("error").isNull()))
    members = StagedTables(spark, "party-members").write(
        accepted.select("line_id", F.explode("passengers.uci").alias("uci")).distinct())
    vertices = members.select(F.col("uci").alias("vertex")).distinct()
    edges = G.star_edges(members, "line_id", "uci")
    parties = G.connected_components(vertices, edges)
    sizes = parties.groupBy("component").agg(F.count(F.lit(1)).alias("party_size"))
    return parties.join(sizes, "component").select(F.col("vertex").alias("uci"),
                                                   F.col("component").alias("party"), "party_size")


def confirmed_routes(facts: DataFrame) -> DataFrame:
    return facts.where((F.col("booking_status") == "CONFIRMED") & F.col("origin_airport").isNotNull()
                       & F.col("destination_airport").isNotNull())


def route_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Damped random-walk importance of airports in the confirmed route network."""
    prepare(spark)
    rows = confirmed_routes(facts_of(spark, folder)).where(F.col("origin_airport") != F.col("destination_airport"))
    edges = rows.groupBy(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    return G.pagerank(edges).select(F.col("node").alias("airport"), "score")


def busiest_origin(facts: DataFrame) -> str:
    """The non-null origin code with the most rows (smallest code on ties)."""
    top = (facts.where(F.col("origin_airport").isNotNull()).groupBy("origin_airport").count()
           .orderBy(F.col("count").desc(), "origin_airport").first())
    return top.origin_airport


def hub_reachability(spark: SparkSession, folder: str, start: str | None = None) -> DataFrame:
    """Fewest flight legs from a hub to every airport reachable over confirmed routes."""
    prepare(spark)
    facts = facts_of(spark, folder)
    start = start or busiest_origin(facts)
    edges = confirmed_routes(facts).select(F.col("origin_airport").alias("src"),
                                           F.col("destination_airport").alias("dst")).distinct()
    return G.bfs_hops(edges, start).select(F.col("node").alias("airport"), F.col("hops").cast("int"))


def approx_distinct_passengers_per_country(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                                           end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    pairs = R.counted_pairs(facts_of(spark, folder), airports_of(spark, folder, release), start, end)
    return K.approx_distinct(pairs, ["destination_country", "season"], "uci")


def approx_lead_time_quantiles(spark: SparkSession, folder: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    leads = lead_days(facts_of(spark, folder), airports_of(spark, folder, release))
    return K.approx_quantiles(leads, ["destination_country"], "lead_days", {"p50_days": 0.5, "p90_days": 0.9})


def approx_top_destinations(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                            release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    pairs = R.counted_pairs(facts_of(spark, folder), airports_of(spark, folder, release), start, end)
    return K.heavy_hitters(pairs, "destination_country")


def stratified_leg_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each fact row kept independently with probability ``fraction``.

    The same fraction applies to every booking status, so each stratum of n
    rows yields about n x fraction rows. A hash of the row's place in its
    file decides, so the same seed and input give the same sample however the
    files are split.
    """
    prepare(spark)
    rows = facts_of(spark, folder)
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return rows.where(F.pmod(place, F.lit(1 << 32)) < int(fraction * (1 << 32))).select(*rows.columns)
