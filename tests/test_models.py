"""Model jobs: the propensity model beats the destination-rate baseline."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from flightlegs.operators import models as M
from flightlegs.operators import report as R
from flightlegs.plans import models
from flightlegs.plans.common import airports_of, facts_of
from flightlegs.schemas import LEG_KEY


def test_propensity_auc_not_below_baseline(spark, medium):
    scored = models.cancellation_propensity_model(spark, medium)
    facts = facts_of(spark, medium)
    examples = M.leg_examples(facts)
    cutoff = F.lit(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    train = examples.where(F.col("booked_at") < cutoff)
    test = examples.where(F.col("booked_at") >= cutoff)
    overall = train.agg(F.avg("label")).first()[0]
    rate = train.groupBy("destination_airport").agg(F.avg("label").alias("base"))
    baseline = (test.join(rate, "destination_airport", "left")
                .withColumn("base", F.coalesce("base", F.lit(overall))))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score")
    base_auc = evaluator.evaluate(baseline.withColumn("score", F.col("base")))
    keyed = test.select(*[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in LEG_KEY], "label")
    joined = scored.select(*[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in LEG_KEY],
                           "probability").join(keyed, LEG_KEY)
    model_auc = evaluator.evaluate(joined.withColumn("score", F.col("probability")))
    assert scored.count() == test.count()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert model_auc >= base_auc - 0.01, (model_auc, base_auc)
    assert airports_of(spark, medium).count() > 0


def test_forecast_beats_the_year_before_on_a_held_out_season(spark, medium):
    facts = facts_of(spark, medium)
    pairs = R.counted_pairs(facts, airports_of(spark, medium), None, None)
    made = M.demand_forecast(pairs, dt.date(2024, 1, 15))  # forecasts spring 2024
    assert made.select("season", "season_year").distinct().collect() == [("Spring", 2024)]

    def season(year):
        days = F.col("local_arrival_date").between(F.lit(dt.date(year, 3, 1)), F.lit(dt.date(year, 5, 31)))
        counts = pairs.where(days).groupBy("destination_country", "weekday").count()
        return {(r[0], r[1]): r[2] for r in counts.collect()}
    truth, before = season(2024), season(2023)
    forecast = {(r.destination_country, r.weekday): r.forecast_passengers for r in made.collect()}

    def error(guess):
        return sum((guess.get(k, 0) - truth.get(k, 0)) ** 2 for k in {*truth, *guess})
    assert error(forecast) <= error(before)


def test_segments_tell_made_up_groups_apart(spark, medium):
    segments = models.passenger_segments(spark, medium, k=4)
    assert segments.count() == segments.select("uci").distinct().count()
    assert segments.where("party_size < 1").count() == 0
    made_up = [(f"family{i}", 20.0 + i % 3, 5.0, 60.0, 1.0, 1.0) for i in range(40)] + [
        (f"commuter{i}", 45.0 + i % 3, 1.0, 5.0, 9.0, 40.0) for i in range(40)]
    frame = spark.createDataFrame(made_up, ["uci", *M.SEGMENT_FEATURES])
    found = {r.uci: r.segment for r in M.segment_travellers(frame, k=2).collect()}
    assert len({found[f"family{i}"] for i in range(40)}) == 1
    assert found["family0"] not in {found[f"commuter{i}"] for i in range(40)}
