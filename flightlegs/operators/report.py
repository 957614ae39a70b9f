"""The destination report and the analyses built on its counted pairs.

A *counted pair* is a fact row with ``operating_airline`` exactly 'KL' and
``booking_status`` exactly 'CONFIRMED', whose UTC arrival date lies in the
range, paired with every airport whose IATA code equals the origin and whose
country is exactly 'Netherlands', and with every airport with a time zone
whose IATA code equals the destination. Duplicate airport codes multiply
pairs. The pair's local arrival date is the calendar date of ``arrival_date``
in the destination airport's zone; season and weekday come from that date.

Plan shape: the fact scan carries the airline, status and arrival-range
filters down to Parquet; both airport roles are small, size-checked
broadcast sides, so the facts are never shuffled for the joins. Each report
is a single aggregation (partial on the mappers, final after one shuffle of
grouped rows), followed by a sort of the few result rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlegs.functions.calendar import in_utc_days, local_date, season_of, weekday_of
from flightlegs.functions.geo import haversine_km

HOME_COUNTRY = "Netherlands"
HOME_AIRLINE = "KL"
COUNTED_STATUS = "CONFIRMED"
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
AGE_BANDS = [("0-1", 0, 1), ("2-11", 2, 11), ("12-17", 12, 17), ("18-29", 18, 29),
             ("30-44", 30, 44), ("45-64", 45, 64), ("65-150", 65, 150)]


def origin_airports(airports: DataFrame, country: str | None = HOME_COUNTRY) -> DataFrame:
    """Origin role: airports (of ``country``, or any) keyed by ``origin_airport``."""
    side = airports.where(F.col("iata").isNotNull())
    if country is not None:
        side = side.where(F.col("country") == F.lit(country))
    return side.select(
        F.col("iata").alias("origin_airport"),
        F.col("country").alias("origin_country"),
        F.col("timezone_string").alias("origin_zone"),
        F.col("latitude").alias("origin_latitude"),
        F.col("longitude").alias("origin_longitude"),
    )


def destination_airports(airports: DataFrame) -> DataFrame:
    """Destination role: airports with a zone keyed by ``destination_airport``."""
    return airports.where(F.col("iata").isNotNull() & F.col("timezone_string").isNotNull()).select(
        F.col("iata").alias("destination_airport"),
        F.col("country").alias("destination_country"),
        F.col("timezone_string"),
        F.col("latitude").alias("destination_latitude"),
        F.col("longitude").alias("destination_longitude"),
    )


def with_local_calendar(df: DataFrame, ts: str = "arrival_date", zone: str = "timezone_string",
                        prefix: str = "local_arrival") -> DataFrame:
    day = local_date(F.col(ts), F.col(zone))
    return (df.withColumn(f"{prefix}_date", day)
            .withColumn("season", season_of(F.col(f"{prefix}_date")))
            .withColumn("weekday", weekday_of(F.col(f"{prefix}_date"))))


def counted_pairs(facts: DataFrame, airports: DataFrame, start: str | None, end: str | None, *,
                  airline: str | None = HOME_AIRLINE, status: str | None = COUNTED_STATUS,
                  origin_country: str | None = HOME_COUNTRY) -> DataFrame:
    """Fact rows paired with their origin and destination airports.

    ``start``/``end`` (``yyyyMMdd``, inclusive) bound the UTC arrival date;
    pass ``None`` for both to require only a non-null arrival. Adds origin and
    destination airport attributes, ``local_arrival_date``, ``season`` and
    ``weekday``.
    """
    rows = facts
    if airline is not None:
        rows = rows.where(F.col("operating_airline") == F.lit(airline))
    if status is not None:
        rows = rows.where(F.col("booking_status") == F.lit(status))
    if start is not None:
        rows = rows.where(in_utc_days(F.col("arrival_date"), start, end))
    else:
        rows = rows.where(F.col("arrival_date").isNotNull())
    return with_local_calendar(pair_airports(rows, airports, origin_country))


def pair_airports(rows: DataFrame, airports: DataFrame, origin_country: str | None = HOME_COUNTRY) -> DataFrame:
    """Inner-join fact rows with their origin (of ``origin_country``, or any)
    and zoned destination airports; duplicate codes multiply rows."""
    rows = rows.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
    return (rows.join(origin_airports(airports, origin_country), "origin_airport")
            .join(destination_airports(airports), "destination_airport"))


def report_order(df: DataFrame, count_col: str = "passengers_per_country") -> DataFrame:
    """Season descending, weekday ascending (both alphabetical), count descending."""
    return df.orderBy(F.col("season").desc(), F.col("weekday").asc(), F.col(count_col).desc(),
                      F.col("destination_country").asc())


def destination_report(pairs: DataFrame) -> DataFrame:
    """``season, weekday, destination_country, passengers_per_country``, ordered."""
    counts = pairs.groupBy("season", "weekday", "destination_country").agg(
        F.count(F.lit(1)).alias("passengers_per_country"))
    return report_order(counts)


def daily_country_counts(pairs: DataFrame) -> DataFrame:
    """Pairs per local arrival date and country, by date then count descending."""
    return (pairs.groupBy("local_arrival_date", "destination_country")
            .agg(F.count(F.lit(1)).alias("passengers"))
            .orderBy(F.col("local_arrival_date").desc(), F.col("passengers").desc(),
                     F.col("destination_country")))


def rank_within(df: DataFrame, group: list[str], value: str) -> Column:
    """1 + the number of rows of the group with a larger ``value``."""
    return F.rank().over(Window.partitionBy(*group).orderBy(F.col(value).desc()))


def season_weekday_top_countries(report: DataFrame, top: int = 3) -> DataFrame:
    ranked = report.withColumn("rank", rank_within(report, ["season", "weekday"], "passengers_per_country"))
    return (ranked.where(F.col("rank") <= top)
            .select("season", "weekday", F.col("rank").cast("int"), "destination_country",
                    "passengers_per_country")
            .orderBy(F.col("season").desc(), "weekday", "rank", "destination_country"))


def weekday_share_within_season(report: DataFrame) -> DataFrame:
    total = F.sum("passengers_per_country").over(Window.partitionBy("season", "weekday"))
    return report.select("season", "weekday", "destination_country", "passengers_per_country",
                         (F.col("passengers_per_country") / total).cast("double").alias("share"))


def country_demographics(pairs: DataFrame) -> DataFrame:
    ptype = F.upper(F.col("passenger_type"))
    age = F.col("age")
    return pairs.groupBy("destination_country").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(ptype == "ADT").alias("adults"),
        F.count_if(ptype == "CHD").alias("children"),
        F.count_if(~ptype.isin("ADT", "CHD") | ptype.isNull()).alias("other_type"),
        F.avg(F.when(age.between(0, 150), age)).cast("double").alias("avg_age"),
    )


def top_countries(pairs: DataFrame, k: int = 10) -> DataFrame:
    totals = pairs.groupBy("destination_country").agg(F.count(F.lit(1)).alias("passengers"))
    ranked = totals.withColumn("rank", F.rank().over(Window.orderBy(F.col("passengers").desc())))
    return (ranked.where(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "destination_country", "passengers")
            .orderBy("rank", "destination_country"))


def distinct_passengers_per_country(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("destination_country", "season").agg(
        F.count(F.lit(1)).alias("passenger_legs"),
        F.count_distinct("uci").alias("passengers"))


def passenger_km_per_country(pairs: DataFrame) -> DataFrame:
    km = haversine_km(F.col("origin_latitude"), F.col("origin_longitude"),
                      F.col("destination_latitude"), F.col("destination_longitude"))
    return (pairs.groupBy("destination_country")
            .agg(F.count(F.lit(1)).alias("legs"), F.sum(km).alias("passenger_km"))
            .withColumn("avg_km", F.col("passenger_km") / F.col("legs")))


def country_month_rollup(pairs: DataFrame) -> DataFrame:
    return (pairs.withColumn("year", F.year("local_arrival_date"))
            .withColumn("month", F.month("local_arrival_date"))
            .rollup("destination_country", "year", "month")
            .agg(F.count(F.lit(1)).alias("passengers"))
            .select("destination_country", F.col("year").cast("int"), F.col("month").cast("int"),
                    "passengers"))


def country_weekday_pivot(pairs: DataFrame) -> DataFrame:
    pivot = (pairs.groupBy("destination_country").pivot("weekday", WEEKDAYS)
             .agg(F.count(F.lit(1))))
    cols = [F.coalesce(F.col(d), F.lit(0)).cast("bigint").alias(d.lower()) for d in WEEKDAYS]
    out = pivot.select("destination_country", *cols)
    return out.withColumn("total", sum((F.col(d.lower()) for d in WEEKDAYS), F.lit(0)).cast("bigint"))


def age_band(age: Column) -> Column:
    out = F.lit("unknown")
    for label, lo, hi in reversed(AGE_BANDS):
        out = F.when(age.between(lo, hi), F.lit(label)).otherwise(out)
    return out


def age_band_distribution(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy("destination_country", age_band(F.col("age")).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("passengers")))


def top_routes_per_season(pairs: DataFrame, top: int = 5) -> DataFrame:
    routes = pairs.groupBy("season", "origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("passengers"))
    ranked = routes.withColumn("rank", rank_within(routes, ["season"], "passengers"))
    return (ranked.where(F.col("rank") <= top)
            .select("season", "origin_airport", "destination_airport", F.col("rank").cast("int"),
                    "passengers"))


def destination_report_by_origin_country(pairs: DataFrame) -> DataFrame:
    counts = pairs.groupBy("origin_country", "season", "weekday", "destination_country").agg(
        F.count(F.lit(1)).alias("passengers_per_country"))
    return counts.orderBy("origin_country", F.col("season").desc(), F.col("weekday").asc(),
                          F.col("passengers_per_country").desc(), "destination_country")


def compare_periods(report_a: DataFrame, report_b: DataFrame) -> DataFrame:
    keys = ["season", "weekday", "destination_country"]
    a = report_a.select(*keys, F.col("passengers_per_country").alias("passengers_a"))
    b = report_b.select(*keys, F.col("passengers_per_country").alias("passengers_b"))
    joined = a.join(b, keys, "full_outer").select(
        *keys,
        F.coalesce("passengers_a", F.lit(0)).cast("bigint").alias("passengers_a"),
        F.coalesce("passengers_b", F.lit(0)).cast("bigint").alias("passengers_b"))
    return (joined.withColumn("change", F.col("passengers_b") - F.col("passengers_a"))
            .orderBy(F.col("change").desc(), *keys))


def monthly_reports(pairs: DataFrame) -> DataFrame:
    """The destination report per UTC arrival month (``report_month``)."""
    tagged = pairs.withColumn("report_month", F.date_format(F.col("arrival_date"), "yyyy-MM"))
    return (tagged.groupBy("report_month", "season", "weekday", "destination_country")
            .agg(F.count(F.lit(1)).alias("passengers_per_country"))
            .orderBy("report_month", F.col("season").desc(), "weekday",
                     F.col("passengers_per_country").desc(), "destination_country"))


def growth_year_over_year(pairs: DataFrame) -> DataFrame:
    yearly = (pairs.groupBy("destination_country", F.year("local_arrival_date").alias("year"))
              .agg(F.count(F.lit(1)).alias("passengers")))
    prev = yearly.select("destination_country", (F.col("year") + 1).alias("year"),
                         F.col("passengers").alias("previous"))
    out = yearly.join(prev, ["destination_country", "year"], "left").select(
        "destination_country", F.col("year").cast("int"), "passengers",
        F.coalesce("previous", F.lit(0)).cast("bigint").alias("previous"))
    return out.withColumn("growth", F.when(F.col("previous") > 0,
                                           F.col("passengers") / F.col("previous") - 1).cast("double"))


def dropout_reasons(facts: DataFrame, airports: DataFrame, start: str, end: str) -> DataFrame:
    """First reason a confirmed KL row does not reach the report, per reason."""
    rows = facts.where((F.col("operating_airline") == HOME_AIRLINE) & (F.col("booking_status") == COUNTED_STATUS))
    by_code = airports.where(F.col("iata").isNotNull()).groupBy("iata").agg(
        F.max(F.col("country") == HOME_COUNTRY).alias("any_home"),
        F.max(F.col("timezone_string").isNotNull()).alias("any_zone"))
    o = (by_code.select(F.col("iata").alias("origin_airport"),
                                         F.col("any_home").alias("o_home")))
    d = (by_code.select(F.col("iata").alias("destination_airport"),
                                         F.col("any_zone").alias("d_zone"),
                                         F.lit(True).alias("d_known")))
    tagged = rows.join(o, "origin_airport", "left").join(d, "destination_airport", "left")
    reason = (F.when(F.col("arrival_date").isNull(), "no_arrival")
              .when(~in_utc_days(F.col("arrival_date"), start, end), "out_of_range")
              .when(F.col("o_home").isNull(), "unknown_origin")
              .when(~F.col("o_home"), "origin_not_netherlands")
              .when(F.col("d_known").isNull(), "unknown_destination")
              .when(~F.col("d_zone"), "destination_without_zone")
              .otherwise("counted"))
    return tagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
