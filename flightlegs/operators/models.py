"""Models trained with Spark ML on the fact table.

* Cancellation propensity: logistic regression on a leg's earliest row: lead
  time, time of day, weekday, month, flight length, age and passenger type as
  numbers; airports, carrier and destination country as categories.
* Demand forecast: per country and weekday, the same season of earlier
  years scaled by the recent year-over-year trend.
* Traveller segments: k-means on standardised per-passenger features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlegs.operators.latest import latest_order_key
from flightlegs.operators.staging import StagedTables
from flightlegs.schemas import LEG_KEY

MICROS_PER_HOUR = 3_600_000_000


def leg_examples(facts: DataFrame) -> DataFrame:
    """Legs whose earliest row is exactly CONFIRMED, with ``first_*``
    attributes of that row, its time, and ``label`` (latest row cancelled)."""
    first = F.min(F.struct("timestamp", "booking_status", "arrival_date", "age", "passenger_type")).alias("first")
    last = F.min(F.struct(latest_order_key().alias("o"), F.col("booking_status"))).alias("last")
    legs = facts.groupBy(*LEG_KEY).agg(first, last)
    return legs.where(F.col("first.booking_status") == "CONFIRMED").select(
        *LEG_KEY,
        F.col("first.timestamp").alias("booked_at"),
        F.col("first.arrival_date").alias("arrival_date"),
        F.col("first.age").alias("age"),
        F.col("first.passenger_type").alias("passenger_type"),
        (F.upper(F.col("last.booking_status")) == "CANCELLED").cast("double").alias("label"))


def _features(legs: DataFrame) -> DataFrame:
    def hours(later: Column, earlier: Column) -> Column:
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))

    age = F.col("age")
    return legs.select(
        "*",
        F.coalesce(hours(F.col("departure_date"), F.col("booked_at")) / 24.0, F.lit(0.0)).alias("f_lead_days"),
        F.coalesce(F.hour("departure_date"), F.lit(12)).cast("double").alias("f_hour"),
        F.coalesce(F.dayofweek("departure_date"), F.lit(4)).cast("double").alias("f_weekday"),
        F.coalesce(F.month("departure_date"), F.lit(6)).cast("double").alias("f_month"),
        F.coalesce(hours(F.col("arrival_date"), F.col("departure_date")), F.lit(0.0)).alias("f_duration_h"),
        F.when(age.between(0, 150), age).otherwise(F.lit(40)).cast("double").alias("f_age"),
        F.coalesce((F.upper("passenger_type") == "CHD").cast("double"), F.lit(0.0)).alias("f_child"),
    )


NUMBERS = ["f_lead_days", "f_hour", "f_weekday", "f_month", "f_duration_h", "f_age", "f_child"]
CATEGORIES = ["destination_airport", "origin_airport", "operating_airline", "destination_country"]


def fit_cancellation_model(train: DataFrame) -> PipelineModel:
    """Logistic regression; a category not seen in training counts as a value of its own."""
    coded = [f"c_{c}" for c in CATEGORIES]
    hot = [f"h_{c}" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=[f"k_{c}" for c in CATEGORIES], outputCols=coded, handleInvalid="keep"),
        OneHotEncoder(inputCols=coded, outputCols=hot, dropLast=False),
        VectorAssembler(inputCols=[*NUMBERS, *hot], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.002)]).fit(train)


def cancellation_propensity(facts: DataFrame, airports: DataFrame, cutoff: dt.date,
                            model_path: str | None = None) -> DataFrame:
    """Score legs first booked on or after ``cutoff`` with a model trained on
    legs first booked before it. Saves the fitted pipeline to ``model_path``."""
    countries = (airports.where(F.col("iata").isNotNull()).groupBy(F.col("iata").alias("destination_airport"))
                 .agg(F.min("country").alias("destination_country")))
    legs = _features(leg_examples(facts)).join(countries, "destination_airport", "left")
    examples = StagedTables(facts.sparkSession, "leg-examples").write(
        legs.select("*", *[F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("none")).alias(f"k_{c}")
                           for c in CATEGORIES]))
    boundary = F.lit(dt.datetime(cutoff.year, cutoff.month, cutoff.day, tzinfo=dt.timezone.utc))
    model = fit_cancellation_model(examples.where(F.col("booked_at") < boundary))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(examples.where(F.col("booked_at") >= boundary))
    return scored.select(*LEG_KEY, vector_to_array("probability")[1].alias("probability"))


def season_index(day: Column) -> Column:
    """Consecutive number of the meteorological season of a date
    (December counts with the following winter)."""
    shifted = F.add_months(day, 1)
    return F.year(shifted) * 4 + F.floor((F.month(shifted) - 1) / 3)


def season_number(day: dt.date) -> int:
    """``season_index`` of one date."""
    months = day.year * 12 + day.month
    return months // 12 * 4 + months % 12 // 3


def demand_forecast(pairs: DataFrame, last_event: dt.date) -> DataFrame:
    """Forecast of counted passengers for the season after the one of
    ``last_event``, per destination country and weekday.

    Only seasons before that of the last event are complete: people still book
    for later ones. The forecast is the mean count of the same season in
    earlier years, times the growth of all passengers from the four seasons
    before the last four to those (1 without an earlier year).
    """
    current = season_number(last_event)
    counts = (pairs.withColumn("_s", season_index(F.col("local_arrival_date"))).where(F.col("_s") < current)
              .groupBy("destination_country", "weekday", "_s").agg(F.count(F.lit(1)).alias("n")))
    years = {r.ago: r.n for r in counts.groupBy(F.floor((F.lit(current - 1) - F.col("_s")) / 4).alias("ago"))
             .agg(F.sum("n").alias("n")).collect()}
    same = counts.where((F.lit(current + 1) - F.col("_s")) % 4 == 0)
    # Earlier years are brought to the level of the last one before they are averaged.
    level = F.create_map(*[F.lit(x) for ago, n in years.items() for x in (ago, years[min(years)] / n)] or [
        F.lit(0), F.lit(1.0)])
    growth = years[0] / years[1] if years.get(0) and years.get(1) else 1.0
    seasons = same.select("_s").distinct().count()
    season = ("Winter", "Spring", "Summer", "Autumn")[(current + 1) % 4]
    ago = F.floor((F.lit(current - 1) - F.col("_s")) / 4)
    return same.groupBy("destination_country", "weekday").agg(
        F.lit(season).alias("season"), F.lit((current + 1) // 4).cast("int").alias("season_year"),
        (F.sum(F.col("n") * level[ago]) / max(1, seasons) * growth).alias("forecast_passengers"),
        F.count(F.lit(1)).cast("int").alias("history_seasons"))


SEGMENT_FEATURES = ["avg_age", "party_size", "lead_days", "destinations", "legs_per_year"]


def booked_parties(facts: DataFrame) -> DataFrame:
    """``uci, party_size``: how many passengers each booking in the facts has, for each of them.

    The rows of one booking share its time and the flight.
    """
    bookings = facts.groupBy("timestamp", *[c for c in LEG_KEY if c != "uci"]).agg(F.collect_set("uci").alias("_all"))
    return bookings.select(F.explode("_all").alias("uci"), F.size("_all").alias("party_size"))


def traveller_features(facts: DataFrame, parties: DataFrame) -> DataFrame:
    """Per passenger: mean valid age, mean party size of their bookings,
    mean lead time, distinct destinations and confirmed legs per year.

    Destinations and years are collected as sets, which stay small: counting
    them as distinct values would move every row three times over.
    """
    confirmed = facts.where(F.col("booking_status") == "CONFIRMED")
    lead = (F.unix_micros("departure_date") - F.unix_micros("timestamp")) / F.lit(24.0 * MICROS_PER_HOUR)
    per = confirmed.groupBy("uci").agg(
        F.avg(F.when(F.col("age").between(0, 150), F.col("age"))).alias("avg_age"),
        F.avg(lead).alias("lead_days"),
        F.size(F.collect_set("destination_airport")).alias("destinations"),
        (F.count(F.lit(1)) / F.greatest(F.lit(1.0), F.size(F.collect_set(F.year("departure_date"))))).alias(
            "legs_per_year"))
    party = parties.groupBy("uci").agg(F.avg("party_size").alias("party_size"))
    return per.join(party, "uci", "left").select(
        "uci", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SEGMENT_FEATURES])


def segment_travellers(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """``uci, segment`` and the features, which are stored first: scaling, clustering and the result all read them."""
    features = StagedTables(features.sparkSession, "traveller-features").write(features)
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    return model.transform(features).select("uci", F.col("segment").cast("int"), *SEGMENT_FEATURES)

