"""Bookings over time: histories, build-up before departure, double bookings,
load factors and restated reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlegs.functions.calendar import in_utc_days
from flightlegs.operators import report as R
from flightlegs.operators.bookings import classify_booking_lines, facts_from_classified
from flightlegs.operators.latest import latest_leg_status, latest_order_key
from flightlegs.operators.staging import StagedTables
from flightlegs.plans.common import airports_of, facts_of, latest_facts_of, prepare
from flightlegs.plans.reporting import DEFAULT_END, DEFAULT_START
from flightlegs.schemas import DEFAULT_RELEASE, FLIGHT_SEATS_SCHEMA, LEG_KEY
from flightlegs.session import run_folder
from flightlegs.sources.tables import read_booking_lines, table_path

FLIGHT = ["operating_airline", "origin_airport", "destination_airport", "departure_date"]
DAYS_BEFORE = [180, 90, 60, 30, 14, 7, 1, 0]


def feed_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of all booking lines, cleaned once and stored."""
    return StagedTables(spark, "feed-facts").write(
        facts_from_classified(classify_booking_lines(read_booking_lines(spark, folder), keep=["line"])))


def daily_route_load_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed passengers against seats on sale, per airline, route and departure day."""
    prepare(spark)
    known = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in FLIGHT))
    seats = (spark.read.schema(FLIGHT_SEATS_SCHEMA).parquet(table_path(folder, "flight_seats")).where(known)
             .groupBy(*FLIGHT).agg(F.max_by("seats", F.struct("announced_at", "announcement_id")).alias("seats"))
             .where("seats >= 1"))
    booked = (latest_facts_of(spark, folder).where(known & (F.col("booking_status") == "CONFIRMED"))
              .groupBy(*FLIGHT).agg(F.count(F.lit(1)).alias("passengers")))
    return (seats.join(booked, FLIGHT, "left")
            .groupBy("operating_airline", "origin_airport", "destination_airport",
                     F.to_date("departure_date").alias("flight_date"))
            .agg(F.count(F.lit(1)).alias("flights"), F.sum("seats").alias("seats"),
                 F.coalesce(F.sum("passengers"), F.lit(0)).alias("passengers"))
            .withColumn("load_factor", F.col("passengers") / F.col("seats")))


def double_booked_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of confirmed legs of one passenger that overlap in time, each once.

    The second leg departs on one of the days the first is under way, so legs
    meet by passenger and day instead of all with all.
    """
    prepare(spark)
    legs = latest_facts_of(spark, folder).where(
        "booking_status = 'CONFIRMED' AND operating_airline IS NOT NULL AND origin_airport IS NOT NULL "
        "AND destination_airport IS NOT NULL AND departure_date < arrival_date")
    names = {"airline": "operating_airline", "origin": "origin_airport", "destination": "destination_airport",
             "departure": "departure_date", "arrival": "arrival_date"}
    first = legs.select("uci", *[F.col(c).alias(f"first_{n}") for n, c in names.items()], F.explode(F.sequence(
        F.to_date("departure_date"), F.to_date("arrival_date"))).alias("_day"))
    second = legs.select("uci", *[F.col(c).alias(f"second_{n}") for n, c in names.items()],
                         F.to_date("departure_date").alias("_day"))
    order = [F.struct(*[f"{side}_{n}" for n in ("departure", "airline", "origin", "destination")])
             for side in ("first", "second")]
    return (first.join(second, ["uci", "_day"])
            .where((order[0] < order[1]) & (F.col("second_departure") < F.col("first_arrival"))).drop("_day"))


def status_periods(facts: DataFrame) -> DataFrame:
    """For each leg, the spans of time in which its status stayed the same."""
    moments = facts.groupBy(*LEG_KEY, "timestamp").agg(F.min(F.struct(latest_order_key().alias("o"), "booking_status"))
                                                        .getField("booking_status").alias("booking_status"))
    leg = Window.partitionBy(*LEG_KEY).orderBy("timestamp")
    changes = moments.withColumn("_before", F.lag("booking_status").over(leg)).where(
        ~F.col("booking_status").eqNullSafe(F.col("_before")))
    return changes.select(*LEG_KEY, "booking_status", F.col("timestamp").alias("valid_from"),
                          F.lead("timestamp").over(leg).alias("valid_to"))


def leg_status_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The status history of every leg over loaded facts and the feed, stored at ``path``.

    A period follows from the facts alone, so merging a feed again changes nothing.
    """
    prepare(spark)
    target = path or run_folder(spark, "leg-history")
    facts = facts_of(spark, folder).unionByName(feed_facts(spark, folder))
    status_periods(facts).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def booking_curve_by_country(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                             release: str = DEFAULT_RELEASE) -> DataFrame:
    """Passengers on the books at set days before departure, per destination country.

    One aggregation finds each leg's status at all of those moments.
    """
    prepare(spark)
    legs = facts_of(spark, folder).where((F.col("operating_airline") == R.HOME_AIRLINE)
                                         & in_utc_days(F.col("departure_date"), start, end))
    ahead = (F.unix_micros("departure_date") - F.unix_micros("timestamp")) / (24 * 3600 * 1_000_000)
    row = F.struct(latest_order_key().alias("o"), "booking_status")
    states = legs.groupBy(*LEG_KEY).agg(*[F.min(F.when(ahead >= days, row)).getField("booking_status").alias(f"d{days}")
                                          for days in DAYS_BEFORE])
    airports = airports_of(spark, folder, release).where(F.col("iata").isNotNull())
    home = airports.where(F.col("country") == R.HOME_COUNTRY).select(F.col("iata").alias("origin_airport"))
    away = airports.select(F.col("iata").alias("destination_airport"), F.col("country").alias("destination_country"))
    booked = F.array(*[F.struct(F.lit(days).alias("days_before"), (F.col(f"d{days}") == "CONFIRMED").alias("booked"))
                       for days in DAYS_BEFORE])
    counts = (states.join(home, "origin_airport").join(away, "destination_airport")
              .select("destination_country", F.inline(booked)).groupBy("destination_country", "days_before")
              .agg(F.count_if("booked").alias("passengers")))
    some = F.max("passengers").over(Window.partitionBy("destination_country"))
    return counts.withColumn("_some", some).where("_some > 0").drop("_some")


def restate_published_report(spark: SparkSession, folder: str, start: str = "20250501", end: str = "20251231",
                             release: str = DEFAULT_RELEASE, path: str | None = None) -> DataFrame:
    """Groups of the destination report that the feed's late and revised bookings change.

    The stored report at ``path`` is replaced with the restated one.
    """
    prepare(spark)
    airports, facts = airports_of(spark, folder, release), facts_of(spark, folder)
    target = path or run_folder(spark, "published-report")

    def report(rows: DataFrame) -> DataFrame:
        return R.destination_report(R.counted_pairs(latest_leg_status(rows), airports, start, end))

    stage, group = StagedTables(spark, "reports"), ["season", "weekday", "destination_country"]
    published = stage.write(report(facts))
    restated = stage.write(report(facts.unionByName(feed_facts(spark, folder))))
    restated.write.mode("overwrite").parquet(target)
    count = F.coalesce(F.col("passengers_per_country"), F.lit(0))
    both = published.select(*group, count.alias("published"), F.lit(0).alias("restated")).unionByName(
        restated.select(*group, F.lit(0).alias("published"), count.alias("restated")))
    return (both.groupBy(*group).agg(F.sum("published").alias("published"), F.sum("restated").alias("restated"))
            .withColumn("change", F.col("restated") - F.col("published")).where("change != 0"))
