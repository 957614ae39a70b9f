"""Analyses of the passenger-leg facts: routes, flights, statuses, trips,
connections, time anomalies, attribute conflicts and airport-code checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlegs.functions.calendar import in_utc_days, weekday_of
from flightlegs.operators.quantiles import exact_percentiles
from flightlegs.operators.report import HOME_AIRLINE, HOME_COUNTRY, pair_airports
from flightlegs.operators.scans import (
    carry_from_earlier_slices,
    join_on_slices,
    next_in_key,
    range_slices,
    slice_window,
)
from flightlegs.schemas import LEG_KEY

CONFIRMED = "CONFIRMED"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

HISTORY_CELLS = 1 << 16
LONG_HISTORY = 1_000_000


def _confirmed(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("booking_status") == F.lit(CONFIRMED))


def _micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def route_monthly_passengers(facts: DataFrame) -> DataFrame:
    rows = _confirmed(facts).where(F.col("departure_date").isNotNull())
    return (rows.groupBy("origin_airport", "destination_airport", "operating_airline",
                         F.date_format("departure_date", "yyyy-MM").alias("departure_month"))
            .agg(F.count(F.lit(1)).alias("passengers"), F.count_distinct("uci").alias("distinct_passengers")))


def flight_passenger_counts(latest: DataFrame) -> DataFrame:
    """Per flight, latest rows by status. One latest row per passenger and
    flight, so the row count is the number of distinct passengers."""
    keys = ["operating_airline", "origin_airport", "destination_airport", "departure_date"]
    rows = latest.dropna(subset=keys)
    status = F.col("booking_status")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(status == "CONFIRMED").alias("confirmed"),
        F.count_if(status == "CANCELLED").alias("cancelled"),
        F.count_if(~status.isin("CONFIRMED", "CANCELLED")).alias("other"))


def cancellation_rate_by_country(latest: DataFrame, airports: DataFrame, first_day: str, last_day: str) -> DataFrame:
    rows = latest.where((F.col("operating_airline") == HOME_AIRLINE)
                        & in_utc_days(F.col("departure_date"), first_day, last_day))
    pairs = pair_airports(rows, airports, HOME_COUNTRY)
    status = F.upper(F.col("booking_status"))
    out = pairs.groupBy("destination_country").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(status == "CANCELLED").alias("cancelled"),
        F.count_if(status == "CONFIRMED").alias("confirmed"))
    return out.withColumn("cancel_rate", (F.col("cancelled") / F.col("legs")).cast("double"))


def status_transitions(facts: DataFrame, long_history: int = LONG_HISTORY) -> DataFrame:
    """Consecutive status pairs within each leg's distinct (time, status) history.

    Rows are moved once, to the other rows of their leg. Only legs that may
    have more than ``long_history`` rows are scanned in slices
    (``flightlegs.operators.scans``), which splits one leg over many tasks but
    moves its rows several times. They are found by counts per cell, a number
    that many legs share, so that the counts stay small.
    """
    order = ["timestamp", "booking_status"]
    rows = facts.select(*LEG_KEY, *order)
    cell = F.pmod(F.xxhash64(*LEG_KEY), F.lit(HISTORY_CELLS))
    crowded = [r[0] for r in rows.groupBy(cell.alias("cell")).count().where(F.col("count") > long_history).collect()]
    by_leg = Window.partitionBy(*LEG_KEY).orderBy(*order)
    steps = rows.where(~cell.isin(crowded)).repartition(*LEG_KEY).distinct().select(
        "booking_status", *[F.lead(c).over(by_leg).alias(f"next_{c}") for c in order])
    if crowded:
        sliced = range_slices(rows.where(cell.isin(crowded)).distinct(), LEG_KEY, order, "status-history")
        steps = steps.unionByName(next_in_key(sliced, LEG_KEY, order, order).select(*steps.columns))
    return (steps.where(F.col("next_timestamp").isNotNull())
            .groupBy(F.col("booking_status").alias("from_status"), F.col("next_booking_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def lead_days(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Confirmed rows with a departure, paired with every airport of the
    destination code (any zone), with ``lead_days`` as a double."""
    rows = _confirmed(facts).where(F.col("departure_date").isNotNull() & F.col("destination_airport").isNotNull())
    dest = (airports.where(F.col("iata").isNotNull())
                             .select(F.col("iata").alias("destination_airport"),
                                     F.col("country").alias("destination_country")))
    return rows.join(dest, "destination_airport").select(
        "destination_country",
        (_micros_between(F.col("departure_date"), F.col("timestamp")) / F.lit(float(MICROS_PER_DAY)))
        .alias("lead_days"))


def booking_lead_time_quantiles(facts: DataFrame, airports: DataFrame) -> DataFrame:
    leads = lead_days(facts, airports)
    stats = leads.groupBy("destination_country").agg(F.count(F.lit(1)).alias("legs"),
                                                     F.avg("lead_days").alias("mean_days"))
    pct = exact_percentiles(leads, ["destination_country"], "lead_days", {"p50_days": 0.5, "p90_days": 0.9})
    return stats.join(pct.drop("n"), "destination_country").select(
        "destination_country", "legs", "mean_days", "p50_days", "p90_days")


def hub_connections(latest: DataFrame, airports: DataFrame) -> DataFrame:
    """Inbound legs into a Netherlands airport joined with the same
    passenger's departures from it 45 minutes to 24 hours later.

    The join key is (passenger, hub, UTC day): an inbound leg is offered on
    its arrival day and the next one, an outbound leg on its departure day,
    so only legs within about two days of each other are compared.
    """
    rows = _confirmed(latest).dropna(subset=["origin_airport", "destination_airport",
                                             "departure_date", "arrival_date"])
    hubs = (airports.where((F.col("country") == HOME_COUNTRY) & F.col("iata").isNotNull())
                             .select(F.col("iata").alias("hub")).distinct())
    inbound = (rows.join(hubs, rows.destination_airport == hubs.hub, "left_semi")
               .select("uci", F.col("origin_airport"), F.col("destination_airport").alias("via_airport"),
                       F.col("arrival_date").alias("in_arrival"),
                       F.explode(F.array(F.to_date("arrival_date"),
                                         F.date_add(F.to_date("arrival_date"), 1))).alias("day")))
    outbound = (rows.join(hubs, rows.origin_airport == hubs.hub, "left_semi")
                .select("uci", F.col("origin_airport").alias("via_airport"),
                        F.col("destination_airport"), F.col("departure_date").alias("out_departure"),
                        F.to_date("departure_date").alias("day")))
    gap = _micros_between(F.col("out_departure"), F.col("in_arrival"))
    pairs = (inbound.join(outbound, ["uci", "via_airport", "day"])
             .where(gap.between(45 * MICROS_PER_MINUTE, 24 * 60 * MICROS_PER_MINUTE)))
    return pairs.groupBy("origin_airport", "via_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("connections"), F.count_distinct("uci").alias("passengers"))


def passenger_trips(latest: DataFrame, gap_hours: int = 48) -> DataFrame:
    """Split each passenger's confirmed legs into trips.

    A leg starts a trip when it departs more than ``gap_hours`` after the
    largest arrival so far. The largest arrival over *all* earlier legs gives
    the same boundaries as over the current trip only: every earlier trip
    ended more than ``gap_hours`` before the current one began.

    The legs are scanned in slices (``flightlegs.operators.scans``): the
    running maximum of arrivals and the running count of trip starts are
    computed inside each slice and completed with the values carried from
    the passenger's earlier slices, so one passenger's legs are never
    gathered into a single task.
    """
    rows = _confirmed(latest).dropna(subset=["departure_date", "arrival_date"]).select(
        "uci", "departure_date", "arrival_date", "origin_airport", "destination_airport")
    order = ["departure_date", "arrival_date", "origin_airport", "destination_airport"]
    sliced = range_slices(rows, ["uci"], order, "trip-legs")
    w = slice_window(["uci"], order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    carried_max = carry_from_earlier_slices(sliced, ["uci"], F.col("arrival_date"), F.max)
    with_prev = (join_on_slices(sliced, carried_max, ["uci"])
                 .withColumn("_prev", F.greatest(F.max("arrival_date").over(before), F.col("_carry")))
                 .drop("_carry"))
    gap = gap_hours * 3600 * 1_000_000
    starts = with_prev.withColumn("_start", F.when(
        F.col("_prev").isNull() | (_micros_between(F.col("departure_date"), F.col("_prev")) > gap), 1).otherwise(0))
    carried_count = carry_from_earlier_slices(starts, ["uci"], F.col("_start"), F.sum)
    tagged = (join_on_slices(starts, carried_count, ["uci"])
              .withColumn("_trip", F.coalesce(F.col("_carry"), F.lit(0))
                          + F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    key = F.struct(*[F.col(c) for c in order])
    return tagged.groupBy("uci", "_trip").agg(
        F.min("departure_date").alias("trip_start"),
        F.max("arrival_date").alias("trip_end"),
        F.count(F.lit(1)).cast("int").alias("legs"),
        F.min_by("origin_airport", key).alias("first_origin"),
        F.max_by("destination_airport", key).alias("last_destination"),
    ).drop("_trip")


def new_routes_between_periods(facts: DataFrame, period_a: tuple[str, str], period_b: tuple[str, str]) -> DataFrame:
    keys = ["origin_airport", "destination_airport", "operating_airline"]
    rows = _confirmed(facts).dropna(subset=keys)
    in_a = in_utc_days(F.col("departure_date"), *period_a)
    in_b = in_utc_days(F.col("departure_date"), *period_b)
    agg = rows.where(in_a | in_b).groupBy(*keys).agg(
        F.count_if(in_a).alias("_in_a"),
        F.count_if(in_b).alias("passengers_b"),
        F.min(F.when(in_b, F.col("departure_date"))).alias("first_departure"))
    return agg.where((F.col("_in_a") == 0) & (F.col("passengers_b") > 0)).drop("_in_a")


def frequent_travelers(latest: DataFrame, year: int, threshold: int) -> DataFrame:
    lo, hi = dt.date(year, 1, 1).strftime("%Y%m%d"), dt.date(year, 12, 31).strftime("%Y%m%d")
    rows = _confirmed(latest).where(in_utc_days(F.col("departure_date"), lo, hi))
    agg = rows.groupBy("uci").agg(F.count(F.lit(1)).alias("legs"),
                                  F.count_distinct("destination_airport").alias("destinations"))
    return agg.where(F.col("legs") >= threshold)


def hub_departure_hour_profile(facts: DataFrame, airports: DataFrame, first_day: str, last_day: str) -> DataFrame:
    rows = facts.where((F.col("operating_airline") == HOME_AIRLINE) & (F.col("booking_status") == CONFIRMED)
                       & in_utc_days(F.col("departure_date"), first_day, last_day))
    hubs = (airports.where((F.col("country") == HOME_COUNTRY) & F.col("iata").isNotNull()
                                            & F.col("timezone_string").isNotNull())
                             .select(F.col("iata").alias("origin_airport"), "timezone_string"))
    local = F.from_utc_timestamp(F.col("departure_date"), F.col("timezone_string"))
    return (rows.join(hubs, "origin_airport")
            .groupBy("origin_airport", weekday_of(local).alias("weekday"),
                     F.hour(local).cast("int").alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("passengers")))


def daily_count_anomalies(daily: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Flag daily counts far from the median of the previous ``window_days``.

    Each daily count is sent forward to the ``window_days`` dates it is a
    baseline for; missing days count as zero. Every baseline holds at most
    ``window_days`` values, so collecting it is bounded.
    """
    country, day = "destination_country", "local_arrival_date"
    forward = daily.select(country, F.col("passengers").alias("c"),
                           F.explode(F.sequence(F.lit(1), F.lit(window_days))).alias("k"),
                           F.col(day).alias("_from"))
    baseline = (forward.select(country, F.date_add(F.col("_from"), F.col("k")).alias(day), "c")
                .groupBy(country, day).agg(F.collect_list("c").alias("seen")))
    first = daily.groupBy(country).agg(F.min(day).alias("_first"))
    lo_i, hi_i = window_days // 2, window_days // 2 + 1

    def median_of(arr: Column) -> Column:
        s = F.array_sort(arr)
        return (F.element_at(s, lo_i) + F.element_at(s, hi_i)) / F.lit(2.0)

    padded = F.concat(F.coalesce(F.col("seen"), F.array().cast("array<bigint>")),
                      F.array_repeat(F.lit(0).cast("bigint"),
                                     F.lit(window_days) - F.coalesce(F.size("seen"), F.lit(0))))
    tested = (daily.join(first, country)
              .where(F.col(day) >= F.date_add(F.col("_first"), window_days))
              .join(baseline, [country, day], "left")
              .withColumn("_base", padded)
              .withColumn("median", median_of(F.col("_base")))
              .withColumn("mad", median_of(F.transform("_base", lambda x: F.abs(x - F.col("median"))))))
    flagged = tested.where(F.abs(F.col("passengers") - F.col("median"))
                           > F.lit(threshold) * F.greatest(F.col("mad"), F.lit(1.0)))
    return flagged.select(country, day, "passengers", F.col("median").cast("double"),
                          F.col("mad").cast("double"))


def airline_status_mix(facts: DataFrame, latest: DataFrame) -> DataFrame:
    keys = ["operating_airline", "booking_status"]
    all_rows = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct("uci").alias("passengers"))
    latest_rows = latest.groupBy(*keys).agg(F.count(F.lit(1)).alias("latest_rows"))
    return (all_rows.join(latest_rows, keys, "left")
            .withColumn("latest_rows", F.coalesce("latest_rows", F.lit(0)).cast("bigint")))


def orphan_airport_codes(facts: DataFrame, airports: DataFrame) -> DataFrame:
    known = (airports.where(F.col("iata").isNotNull()).select(F.col("iata").alias("code"))
                              .distinct())
    roles = [("origin", "origin_airport"), ("destination", "destination_airport")]
    used = facts.select(F.explode(F.array(*[F.struct(F.col(c).alias("code"), F.lit(r).alias("role"))
                                            for r, c in roles])).alias("u")).select("u.*")
    return (used.where(F.col("code").isNotNull()).join(known, "code", "left_anti")
            .groupBy("code", "role").agg(F.count(F.lit(1)).alias("rows")))


def duplicate_iata_codes(airports: DataFrame) -> DataFrame:
    rows = airports.where(F.col("iata").isNotNull())
    agg = rows.groupBy("iata").agg(
        F.array_sort(F.collect_set("airport_id")).alias("airport_ids"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.array_sort(F.collect_set("timezone_string")).alias("zones"))
    return agg.where(F.size("airport_ids") >= 2)


def leg_time_anomalies(facts: DataFrame, long_leg_hours: int = 20) -> DataFrame:
    dep, arr, ts = F.col("departure_date"), F.col("arrival_date"), F.col("timestamp")
    duration = _micros_between(arr, dep)
    issues = F.array_compact(F.array(
        F.when(arr < dep, F.lit("arrives_before_departure")),
        F.when(duration > long_leg_hours * 3600 * 1_000_000, F.lit("over_20_hours")),
        F.when(dep < ts, F.lit("departs_before_booking")),
    ))
    return facts.select("uci", "timestamp", "departure_date", "arrival_date",
                        F.explode(issues).alias("issue"),
                        (duration.cast("decimal(20,0)") / F.lit(MICROS_PER_MINUTE)).cast("bigint")
                        .alias("duration_minutes"))


def passenger_attribute_conflicts(facts: DataFrame) -> DataFrame:
    agg = facts.groupBy("uci").agg(
        F.array_sort(F.collect_set("age")).alias("ages"),
        F.array_sort(F.collect_set(F.upper("passenger_type"))).alias("types"))
    return agg.where((F.size("ages") > 1) | (F.size("types") > 1))
