"""How much one task has to hold."""

from __future__ import annotations

from flightlegs.operators.models import booked_parties, traveller_features
from flightlegs.plans.analysis import dedupe_exact_duplicate_legs
from flightlegs.session import SPLIT_SIZE
from flightlegs.sources.tables import read_passenger_legs, table_path


def test_a_task_reads_a_bounded_part_of_the_facts(spark, small, tmp_path):
    """Eight files, each of which counts as 4 MB at least, are read by several tasks."""
    parts = "spark.sql.files.minPartitionNum"
    facts = read_passenger_legs(spark, small).coalesce(1)
    for _ in range(8):
        facts.write.mode("append").parquet(table_path(str(tmp_path), "passenger_legs"))
    spark.conf.unset(SPLIT_SIZE[0])
    spark.conf.set(parts, "1")
    try:
        dedupe_exact_duplicate_legs(spark, str(tmp_path))
        assert read_passenger_legs(spark, str(tmp_path)).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset(parts)


def test_traveller_features_do_not_multiply_rows(spark, small):
    facts = read_passenger_legs(spark, small)
    plan = traveller_features(facts, booked_parties(facts))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
