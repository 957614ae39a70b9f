"""Writers and incremental table maintenance: round trips, reruns, restarts."""

from __future__ import annotations

import collections
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flightlegs.operators.latest import latest_leg_status
from flightlegs.operators.partitions import replace_partition
from flightlegs.plans import exports, loading, maintenance, reporting
from flightlegs.schemas import FACT_COLUMNS
from flightlegs.session import configure_session, run_folder
from flightlegs.sources.feeds import select_landing_day
from flightlegs.sources.tables import read_booking_lines, read_passenger_legs


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_export_csv_round_trip_and_order(spark, medium):
    path = run_folder(spark, "test-export")
    back = rows(exports.export_report_csv(spark, medium, path=path))
    again = rows(exports.export_report_csv(spark, medium, path=path))
    assert back == rows(reporting.destination_report(spark, medium)) == again
    files = glob.glob(f"{path.removeprefix('file:')}/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "season,weekday,destination_country,passengers_per_country"
    import csv
    parsed = list(csv.reader(lines[1:]))
    seasons = [p[0] for p in parsed]
    assert seasons == sorted(seasons, reverse=True)
    keyed = [(p[0], p[1]) for p in parsed]
    assert keyed == sorted(keyed, key=lambda k: (tuple(-ord(c) for c in k[0]), k[1]))
    for (s1, w1, _, n1), (s2, w2, _, n2) in zip(parsed, parsed[1:]):
        if (s1, w1) == (s2, w2):
            assert int(n1) >= int(n2)


def test_text_outputs_count_what_was_written(spark, medium):
    out = {(r.dataset, r.outcome): r.records for r in exports.write_text_outputs(spark, medium).collect()}
    assert out[("bookings", "clean")] == loading.load_booking_events(spark, medium).count()
    assert out[("bookings", "rejected")] == loading.reject_booking_lines(spark, medium).count()
    assert out[("airports", "clean")] == loading.load_airport_file(spark, medium).count()
    assert out[("airports", "rejected")] == loading.reject_airport_lines(spark, medium).count()


def test_clustered_write_is_sorted_and_complete(spark, medium):
    path = run_folder(spark, "test-clustered")
    back = exports.clustered_leg_write(spark, medium, path=path)
    assert rows(back) == rows(read_passenger_legs(spark, medium))
    ranges = []
    for f in sorted(glob.glob(f"{path.removeprefix('file:')}/*.parquet")):
        t = pq.read_table(f, columns=["arrival_date", "destination_airport"]).to_pylist()
        keys = [((r["arrival_date"] is not None, r["arrival_date"]),
                 (r["destination_airport"] is not None, r["destination_airport"] or "")) for r in t]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_month_folders_hold_their_months(spark, medium):
    path = run_folder(spark, "test-months")
    back = exports.write_legs_by_arrival_month(spark, medium, path=path)
    assert rows(back.select(*FACT_COLUMNS)) == rows(read_passenger_legs(spark, medium))
    one = spark.read.parquet(f"{path}/arrival_month=2024-03")
    assert one.count() == back.where(F.col("arrival_month") == "2024-03").count()
    assert one.where(F.date_format("arrival_date", "yyyy-MM") != "2024-03").count() == 0


def facts_from(lines):
    from flightlegs.operators.bookings import classify_booking_lines, facts_from_classified
    return facts_from_classified(classify_booking_lines(lines, keep=["line"]))


def test_daily_append_replaces_a_day(spark, medium):
    configure_session(spark)
    lines = read_booking_lines(spark, medium)
    tables = maintenance.PartitionedLoad(spark, loading.new_database(spark, "daily"), "load_day")
    day1, day2 = (select_landing_day(lines, day) for day in ("2025-06-01", "2025-06-02"))
    for day in ("2025-06-01", "2025-06-02", "2025-06-01"):
        maintenance.append_feed_day(lines, day, tables)
    assert rows(tables.facts().select(*FACT_COLUMNS)) == rows(facts_from(day1)) + rows(facts_from(day2))
    # The day's files now hold only a broken line (made up for the test).
    broken = day1.limit(1).withColumn("line", F.lit("{"))
    maintenance.append_feed_day(broken, "2025-06-01", tables)
    assert rows(tables.facts().select(*FACT_COLUMNS)) == rows(facts_from(day2))
    assert tables.rejects().where("load_day = '2025-06-01'").select("json").collect() == [("{",)]


def test_resumed_load_equals_one_run(spark, medium):
    configure_session(spark)
    lines = read_booking_lines(spark, medium)
    tables = maintenance.ResumableLoad(spark, loading.new_database(spark, "resumable"))
    # One file only arrives after the others of its folder are loaded.
    late = lines.agg(F.min("feed_file")).first()[0]
    on_time = lines.where(F.col("feed_file") != late)
    assert not maintenance.resumable_booking_load(on_time, tables, 900, max_chunks=1)
    # A stop in the middle of the next chunk leaves facts whose files are not recorded.
    whole = loading.load_booking_events(spark, medium)
    replace_partition(whole.limit(5).select(*FACT_COLUMNS), tables.facts_table, "chunk", "000002")
    assert maintenance.resumable_booking_load(on_time, tables, 900)
    assert maintenance.resumable_booking_load(lines, tables, 900)
    assert maintenance.resumable_booking_load(lines, tables, 900)
    assert rows(tables.facts().select(*FACT_COLUMNS)) == rows(whole)
    assert rows(tables.rejects().select("json", "error")) == rows(loading.reject_booking_lines(spark, medium))
    assert rows(spark.table(tables.files_table).select("feed_file")) == rows(lines.select("feed_file").distinct())


def test_airport_merge_is_idempotent(spark, medium):
    configure_session(spark)
    table = run_folder(spark, "test-merge")
    base = maintenance.release_rows(spark, medium, "2024-09").withColumn("release", F.lit("2024-09"))
    base.write.mode("overwrite").parquet(table)
    newer = maintenance.release_rows(spark, medium, "2025-03")
    maintenance.merge_release_into(spark, table, newer, "2025-03")
    once = rows(spark.read.parquet(table))
    maintenance.merge_release_into(spark, table, newer, "2025-03")
    assert rows(spark.read.parquet(table)) == once
    ids = [r.airport_id for r in spark.read.parquet(table).select("airport_id").collect()]
    assert len(ids) == len(set(ids))


def test_leg_state_merge_rewrites_only_months_with_changes(spark, medium):
    configure_session(spark)
    table = f"{loading.new_database(spark, 'legs')}.leg_state"
    legs, new = read_passenger_legs(spark, medium), facts_from(read_booking_lines(spark, medium))
    maintenance.create_leg_state(legs, table)

    def files():
        return {(r.departure_month, r.file) for r in spark.table(table).select(
            "departure_month", F.input_file_name().alias("file")).distinct().collect()}
    before = files()
    expected = rows(latest_leg_status(legs.unionByName(new)))
    for _ in range(2):
        maintenance.merge_into_leg_state(new, table)
        assert rows(spark.table(table).select(*FACT_COLUMNS)) == expected
    changed = {r[0] for r in new.select(F.date_format("departure_date", "yyyy-MM")).distinct().collect()}
    kept = {(month, file) for month, file in before if month not in changed and month != maintenance.NO_DEPARTURE}
    assert kept and kept <= files()


def test_latest_status_is_idempotent(spark, odd):
    configure_session(spark)
    legs = read_passenger_legs(spark, odd)
    once = latest_leg_status(legs)
    assert rows(latest_leg_status(once)) == rows(once)
    shuffled = legs.orderBy(F.rand(5))
    assert rows(latest_leg_status(shuffled)) == rows(once)


def test_monthly_backfill_rerun_replaces_month(spark, medium, tmp_path):
    configure_session(spark)
    table = f"{loading.new_database(spark, 'reports')}.monthly"
    first = rows(exports.monthly_report_backfill(spark, medium, table=table))  # collected before the rerun
    assert rows(exports.monthly_report_backfill(spark, medium, "2024-03", "2024-03", table=table)) == first
    # March loses all its facts, and with them its report.
    emptied = f"file://{tmp_path}/tables"
    read_passenger_legs(spark, medium).where("arrival_date NOT BETWEEN '2024-03-01' AND '2024-04-01'").write.parquet(
        f"{emptied}/passenger_legs.parquet")
    spark.read.parquet(f"{medium}/airport_lines.parquet").write.parquet(f"{emptied}/airport_lines.parquet")
    again = rows(exports.monthly_report_backfill(spark, emptied, "2024-03", "2024-03", table=table))
    assert again == {row: n for row, n in first.items() if row[0] != "2024-03"} != first


def test_rows_without_arrival_are_written_by_several_tasks(spark):
    from flightlegs.operators.clustering import cluster_by_arrival
    from flightlegs.schemas import FACT_SCHEMA
    made_up = [(None, f"{i:016x}", 30, "ADT", "CONFIRMED", "KL", "AAA", "BBB", None, None) for i in range(20_000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        facts = cluster_by_arrival(spark.createDataFrame(made_up, FACT_SCHEMA))
        sizes = [r["count"] for r in facts.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) >= 4 and max(sizes) < 10_000


def test_report_csv_keeps_spaces(spark):
    path = run_folder(spark, "test-csv")
    report = spark.createDataFrame([("Winter", "Monday", " Padded, \"x\" ", 1)],
                                   "season string, weekday string, destination_country string, "
                                   "passengers_per_country long")
    exports.save_report_csv(report, path)
    assert rows(exports.read_report_csv(spark, path)) == rows(report)


def test_sample_does_not_depend_on_splits(spark, medium):
    from flightlegs.plans.network import stratified_leg_sample
    found = []
    for size in ("128m", "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(rows(stratified_leg_sample(spark, medium, 0.05)))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and found[0] != rows(stratified_leg_sample(spark, medium, 0.05, seed=1))
    total = read_passenger_legs(spark, medium).count()
    assert abs(sum(found[0].values()) - 0.05 * total) < 4 * (0.05 * 0.95 * total) ** 0.5
