"""Loading raw feed text files; the events are made up for the test."""

from __future__ import annotations

import json
import os

from flightlegs.plans import loading
from flightlegs.session import configure_session, run_folder

EVENT = {"timestamp": "2025-06-01T10:00:00Z", "event": {"DataElement": {"travelrecord": {
    "passengersList": [{"uci": "AB12", "age": 30, "passengerType": "ADT"}],
    "productsList": [{"bookingStatus": "CONFIRMED", "flight": {"operatingAirline": "KL", "originAirport": "AMX",
                                                                 "destinationAirport": "BCX"}}]}}}}


def test_load_from_folder_keeps_blank_lines(spark):
    configure_session(spark)
    base = run_folder(spark, "test-raw").removeprefix("file:")
    day = os.path.join(base, "landing", "bookings", "2025", "06", "01")
    os.makedirs(day)
    with open(os.path.join(day, "a.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps(EVENT) + "\n\n" + "{not json\n" + json.dumps(EVENT) + "\n")
    with open(os.path.join(day, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("ignored\n")
    db = loading.new_database(spark, "raw")
    loading.declare_tables(spark, db)
    loading.load_booking_files(spark, os.path.join(base, "landing"), db, glob_filter="*.json")
    assert spark.table(f"{db}.bookings").count() == 2
    errors = sorted(r.error for r in spark.table(f"{db}.bookings_error").collect())
    assert errors == ["Invalid json", "Invalid json"]


def test_a_task_reads_many_small_files(spark, tmp_path, monkeypatch):
    configure_session(spark)
    for i in range(200):
        (tmp_path / f"{i}.json").write_text(json.dumps(EVENT) + "\n")
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    parts = []
    monkeypatch.setattr(loading, "load_bookings", lambda spark, lines, *_: parts.append(lines.rdd.getNumPartitions()))
    loading.load_booking_files(spark, str(tmp_path), "unused")
    assert parts[0] <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost
