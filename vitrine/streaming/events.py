"""Visits and click reminders, kept up to date as events stream in.

Each micro-batch adds a small piece to a table of its own and never reads earlier ones. Readers
put the pieces together, so results depend neither on the order of arrival nor on the
batches, and late events take their place like any others. A piece is written under the
number of its batch: one repeated after a failure replaces itself. Identical events count
once across all batches; the checkpoint remembers them (use the RocksDB state store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.plans.events import unanswered_clicks, visit_pieces, visits
from vitrine.sources import schemas
from vitrine.sources.versions import read_all, write_version


def event_stream(spark: SparkSession, source: str) -> DataFrame:
    """Distinct events with user and time from the Parquet files that arrive under ``source``."""
    events = spark.readStream.schema(schemas.EVENTS).option("recursiveFileLookup", True).parquet(source)
    return events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).dropDuplicates()


def _start(events: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_visits(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add each batch's visit pieces to ``table``; :func:`read_visits` joins them."""
    return _start(event_stream(spark, source), lambda batch, number: write_version(visit_pieces(batch), table, number), checkpoint, available_now)


def read_visits(spark: SparkSession, table: str) -> DataFrame:
    """``user_id``, ``start_time``, ``end_time``, ``events`` and ``purchases`` of every visit."""
    return visits(read_all(spark, table))


def start_click_log(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add each batch's clicks and purchases to ``table``, and the latest of its other events for each user."""

    def write(batch: DataFrame, number: int) -> None:
        tells = F.col("event_type").isin("click", "purchase")
        kind, own_id = F.when(tells, F.col("event_type")).alias("event_type"), F.when(tells, F.col("event_id")).alias("event_id")
        # Clicks and purchases stay apart by all their columns; of the rest, the time is enough.
        row = F.when(tells, F.xxhash64(*batch.columns)).alias("row")
        log = batch.groupBy("user_id", kind, own_id, row, F.when(tells, F.col("ts")).alias("at")).agg(F.max("ts").alias("ts"))
        write_version(log.select("event_id", "user_id", "ts", "event_type"), table, number)

    return _start(event_stream(spark, source), write, checkpoint, available_now)


def read_click_reminders(spark: SparkSession, table: str) -> DataFrame:
    """``event_id``, ``user_id``, ``ts`` and ``deadline`` of the clicks to remind of."""
    return unanswered_clicks(read_all(spark, table))
