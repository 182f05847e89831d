"""What users do on the site: visits, and what leads to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.asof import latest_earlier
from vitrine.sources import schemas
from vitrine.sources.tables import table_path


def load_events(spark: SparkSession, base: str) -> DataFrame:
    """The events with ``ts`` as an instant. The files hold UTC clock times without a zone,
    which would otherwise be read in the session's."""
    return spark.read.schema(schemas.EVENTS).parquet(table_path(base, "events"))


def before_purchases(events: DataFrame) -> DataFrame:
    """Each purchase with the same user's latest earlier event of another type, and the seconds
    between them. Identical rows count once; events without user, time or type are never found."""
    events = events.distinct()
    other = F.when(F.col("event_type") != "purchase", F.struct("event_id", "event_type"))
    # One event stands for each user and time: the largest id and, of equal ids, the first type.
    per_time = events.where(other.isNotNull() & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    best = F.min(F.struct(-F.col("event_id"), "event_type"))["event_type"]
    per_time = per_time.groupBy("user_id", "ts").agg(best.alias("_type"))
    purchases = events.where("event_type = 'purchase'").select("event_id", "user_id", "ts", "value", F.lit(True).alias("_purchase"))
    rows = purchases.unionByName(per_time, allowMissingColumns=True)
    found = F.when(F.col("_purchase").isNull(), F.struct("_type", "ts"))
    rows = latest_earlier(rows, "user_id", F.unix_micros("ts"), found, "_last").where("_purchase")
    wait = (F.unix_micros("ts") - F.unix_micros("_last.ts")) / 1e6
    return rows.select("event_id", "user_id", "ts", "value", F.col("_last._type").alias("last_type"), F.col("_last.ts").alias("last_ts"), wait.alias("wait_seconds"))


def last_event_before_purchase(spark: SparkSession, base: str) -> DataFrame:
    return before_purchases(load_events(spark, base))


LAST_EVENT_BEFORE_PURCHASE_SQL = """
WITH e AS (SELECT DISTINCT * FROM events),
b AS (SELECT user_id, ts, event_type FROM e WHERE event_type <> 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC, event_type) = 1)
SELECT p.event_id, p.user_id, p.ts, p.value, b.event_type AS last_type, b.ts AS last_ts,
       (epoch_us(p.ts) - epoch_us(b.ts)) / 1e6 AS wait_seconds
FROM (SELECT * FROM e WHERE event_type = 'purchase') p ASOF LEFT JOIN b ON p.user_id = b.user_id AND p.ts > b.ts
"""


def visit_pieces(events: DataFrame, minutes: int = 30) -> DataFrame:
    """Distinct events summed up by user and stretches of ``minutes``.

    Events of one stretch always share a visit, so a visit never needs more than these rows,
    however busy its user was. Pieces of the same stretch may be added up later.
    """
    stretch = F.floor(F.unix_micros("ts") / F.lit(minutes * 60_000_000)).alias("stretch")
    bought = F.count_if(F.col("event_type") == "purchase").alias("purchases")
    dated = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return dated.groupBy("user_id", stretch).agg(F.min("ts").alias("start_time"), F.max("ts").alias("end_time"), F.count(F.lit(1)).alias("events"), bought)


def visits(pieces: DataFrame, minutes: int = 30) -> DataFrame:
    """Visits from their pieces: a new one begins more than ``minutes`` after the last event."""
    span = [F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")]
    sums = [F.sum(c).cast("long").alias(c) for c in ("events", "purchases")]
    pieces = pieces.groupBy("user_id", "stretch").agg(*span, *sums)
    user = Window.partitionBy("user_id").orderBy("stretch")
    pause = F.unix_micros("start_time") - F.unix_micros(F.lag("end_time").over(user))
    opens = F.when(pause <= minutes * 60_000_000, 0).otherwise(1)
    numbered = pieces.withColumn("_opens", opens).withColumn("_visit", F.sum("_opens").over(user))
    return numbered.groupBy("user_id", "_visit").agg(*span, *sums).drop("_visit")


def unanswered_clicks(log: DataFrame, minutes: int = 60) -> DataFrame:
    """Clicks without a purchase by the same user up to ``minutes`` later, if that time has
    passed by the newest ``ts`` of ``log``.

    ``log`` has event_id, user_id, ts and event_type of clicks and purchases; rows of other
    types only tell how far time has come.
    """
    limit = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    newest = log.agg(F.max("ts").alias("_newest"))  # one row
    rows = log.where(F.col("event_type").isin("click", "purchase"))
    purchase = F.when(F.col("event_type") == "purchase", F.struct("ts"))
    rows = latest_earlier(rows, "user_id", -F.unix_micros("ts"), purchase, "_next", same_time=True)
    clicks = rows.where("event_type = 'click'").withColumn("deadline", F.col("ts") + limit)
    open_clicks = clicks.where(F.col("_next").isNull() | (F.col("_next.ts") > F.col("deadline")))
    due = open_clicks.join(F.broadcast(newest), F.col("deadline") <= F.col("_newest"))
    return due.select("event_id", "user_id", "ts", "deadline")
