"""Floored elapsed days and UTC calendar fields against Python's own
arithmetic on random instants (one Spark job per check)."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from riskspark.functions.columns import calendar_columns, elapsed_whole_days, utc_clock


def _instants(n: int, seed: int) -> list[datetime]:
    rng = random.Random(seed)
    start = datetime(2025, 12, 1, tzinfo=timezone.utc)
    return [start + timedelta(microseconds=rng.randrange(0, 250 * 86_400_000_000))
            for _ in range(n)]


def test_elapsed_days_floor(spark):
    a, b = _instants(400, 1), _instants(400, 2)
    df = spark.createDataFrame(list(zip(a, b)), "later timestamp, earlier timestamp")
    got = [r[0] for r in df.select(elapsed_whole_days(F.col("later"), F.col("earlier"))).collect()]
    want = [(x - y) // timedelta(days=1) for x, y in zip(a, b)]
    assert got == want


def test_calendar_fields_match_python(spark):
    ts = _instants(400, 3)
    df = spark.createDataFrame([(t,) for t in ts], "transaction_start_time timestamp")
    cols = calendar_columns(utc_clock(df, "transaction_start_time"))
    rows = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    for t, r in zip(ts, rows):
        assert (r.transaction_hour, r.transaction_day, r.transaction_month, r.transaction_year) == \
            (t.hour, t.day, t.month, t.year)
        assert r.transaction_dayofweek == t.weekday()
        assert r.transaction_weekend == int(t.weekday() >= 5)
