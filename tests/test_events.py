"""Event reports on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from vitrine.operators.asof import latest_earlier
from vitrine.plans.events import before_purchases, unanswered_clicks, visit_pieces, visits
from vitrine.sources import schemas

UTC = dt.timezone.utc
DAY = dt.datetime(2025, 3, 1, tzinfo=UTC)


def at(minutes, micros=0):
    return DAY + dt.timedelta(minutes=minutes, microseconds=micros)


def events(spark, rows):
    return spark.createDataFrame([(i, ts, user, kind, 1.0, None) for i, ts, user, kind in rows], schemas.EVENTS)


def micros(ts):
    return None if ts is None else round(ts.timestamp() * 1e6)


def test_latest_earlier_equals_plain_search(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([None, *range(0, 300, 7)]), rng.random() < 0.3) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, user int, t int, ok boolean")
    for same in (False, True):
        got = latest_earlier(df, "user", F.col("t"), F.when(F.col("ok"), F.struct("id")), "found", same, stretch=50).collect()
        assert len(got) == len(rows)
        for r in got:
            near = [(t, i) for i, u, t, ok in rows if ok and None not in (u, t, r.user, r.t) and u == r.user and (t < r.t or same and t == r.t)]
            assert (r.found.id if r.found else None) == (max(near)[1] if near else None)


def test_before_purchases_ties_and_gaps(spark):
    rows = [
        (1, at(0), 7, "view"), (2, at(5), 7, "error"), (9, at(5), 7, "click"), (9, at(5), 7, "abort"), (3, at(5), 7, "purchase"),
        (4, at(6), 7, "purchase"), (4, at(6), 7, "purchase"), (5, at(6), 8, "purchase"), (6, None, 7, "purchase"),
        (7, at(9), None, "purchase"), (8, at(2), None, "view"), (10, at(8), 7, None), (11, at(5000), 7, "purchase"),
    ]
    got = {r.event_id: (r.last_type, r.wait_seconds) for r in before_purchases(events(spark, rows)).collect()}
    late = (5000 - 5) * 60.0
    assert got == {3: ("view", 300.0), 4: ("abort", 60.0), 5: (None, None), 6: (None, None), 7: (None, None), 11: ("abort", late)}


def test_visits_split_after_thirty_minutes(spark):
    rows = [(1, at(29), 1, "view"), (2, at(59), 1, "purchase"), (3, at(89, 1), 1, "view"), (4, at(89, 1), 1, "click"), (5, at(700), 1, "view"), (6, at(0), 2, None)]
    df = events(spark, rows)
    # Pieces of the same half hour from two batches add up.
    pieces = visit_pieces(df.where("event_id % 2 = 0")).unionByName(visit_pieces(df.where("event_id % 2 = 1")))
    got = sorted((r.user_id, micros(r.start_time), micros(r.end_time), r.events, r.purchases) for r in visits(pieces).collect())
    want = [(1, at(29), at(59), 2, 1), (1, at(89, 1), at(89, 1), 2, 0), (1, at(700), at(700), 1, 0), (2, at(0), at(0), 1, 0)]
    assert got == [(u, micros(a), micros(b), n, p) for u, a, b, n, p in want]


def test_clicks_are_answered_up_to_the_deadline(spark):
    rows = [
        (1, at(0), 1, "click"), (2, at(60), 1, "purchase"), (3, at(0), 2, "click"), (4, at(60, 1), 2, "purchase"),
        (5, at(60, 1), 2, "click"), (6, at(100), 3, "click"), (7, at(101), 3, "click"), (8, at(160), 4, "view"),
    ]
    got = unanswered_clicks(events(spark, rows)).collect()
    assert sorted(r.event_id for r in got) == [3, 6]
    assert all(micros(r.deadline) - micros(r.ts) == 3_600_000_000 for r in got)
