"""A stream that relates a leg's events to each other: cancellations and the confirmations they undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlegs.operators.bookings import classify_booking_lines, facts_from_classified
from flightlegs.schemas import LEG_KEY
from flightlegs.streaming.feeds import run_stream, write_batch

MATCHES = ("uci string, operating_airline string, origin_airport string, destination_airport string, "
           "departure_date timestamp, cancelled_at timestamp, confirmed_at timestamp")


def cancelled_confirmations_stream(lines: DataFrame, out: str, checkpoint: str, days: int = 30, *,
                                   available_now: bool = True) -> StreamingQuery:
    """Join cancellations with earlier confirmations of the same leg, at most ``days`` older.

    Only lines that land within ``days`` of their event count. So an event
    older than the newest one by more than that can't land any more, which is
    the watermark: Spark forgets a confirmation once no cancellation in reach
    of it can land, and a cancellation once no confirmation can.
    """
    late = F.unix_micros("received_at") - F.unix_micros("event_time")
    in_time = (classify_booking_lines(lines, keep=["line", "received_at"])
               .where(late.between(0, days * 86_400_000_000)))
    facts = facts_from_classified(in_time)
    # A struct equals another one that has its nulls in the same places.
    leg = F.struct(*LEG_KEY)

    def events(status: str, name: str) -> DataFrame:
        return (facts.where(F.col("booking_status") == status)
                .select(leg.alias(f"{name}_leg"), F.col("timestamp").alias(f"{name}_at"))
                .withWatermark(f"{name}_at", f"{days} days"))

    pairs = events("CANCELLED", "cancelled").join(events("CONFIRMED", "confirmed"), F.expr(f"""
        cancelled_leg = confirmed_leg AND confirmed_at <= cancelled_at
        AND confirmed_at >= cancelled_at - INTERVAL {days * 24} HOURS"""))
    rows = pairs.select("cancelled_leg.*", "cancelled_at", "confirmed_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), out, batch_id)

    return run_stream(rows.writeStream.foreachBatch(write), checkpoint, available_now)


def read_cancelled_confirmations(spark: SparkSession, out: str) -> DataFrame:
    """Each cancellation with the latest confirmation found for it."""
    return (spark.read.schema(f"{MATCHES}, batch_id bigint").parquet(out)
            .groupBy(*LEG_KEY, "cancelled_at").agg(F.max("confirmed_at").alias("confirmed_at")))
