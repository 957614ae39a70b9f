"""Model jobs: cancellation propensity, demand forecast, traveller segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlegs.operators import models as M
from flightlegs.operators import report as R
from flightlegs.operators.bookings import classify_booking_lines
from flightlegs.plans.common import airports_of, facts_of, prepare
from flightlegs.schemas import DEFAULT_RELEASE
from flightlegs.session import run_folder
from flightlegs.sources.tables import read_booking_lines


def cancellation_propensity_model(spark: SparkSession, folder: str, release: str = DEFAULT_RELEASE,
                                  cutoff: str = "2025-01-01", model_path: str | None = None) -> DataFrame:
    """Probability that a leg first booked as confirmed ends cancelled."""
    prepare(spark)
    path = model_path or run_folder(spark, "cancellation-model")
    return M.cancellation_propensity(facts_of(spark, folder), airports_of(spark, folder, release),
                                     dt.date.fromisoformat(cutoff), path)


def country_demand_forecast(spark: SparkSession, folder: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Next season's counted passengers per destination country and weekday."""
    prepare(spark)
    facts = facts_of(spark, folder)
    pairs = R.counted_pairs(facts, airports_of(spark, folder, release), None, None)
    last_event = facts.agg(F.max("timestamp")).first()[0]
    return M.demand_forecast(pairs, (last_event or dt.datetime.now(dt.timezone.utc)).date())


def passenger_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Traveller segments by age, party size, lead time, destinations and frequency."""
    prepare(spark)
    accepted = (classify_booking_lines(read_booking_lines(spark, folder), keep=["line"])
                .where(F.col("error").isNull()))
    parties = accepted.select(F.explode(F.array_distinct("passengers.uci")).alias("uci"),
                              F.size(F.array_distinct("passengers.uci")).alias("party_size"))
    facts = facts_of(spark, folder)
    return M.segment_travellers(M.traveller_features(facts, parties.unionByName(M.booked_parties(facts))), k)
