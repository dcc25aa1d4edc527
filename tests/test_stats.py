"""Distributed statistics against brute force, with nulls, NaN, values of every
size and sign, and heavily repeated values."""

from __future__ import annotations

import math
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.functions import stats

PROBS = [0.0, 0.1, 0.25, 0.5, 0.7, 0.75, 0.99, 1.0]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    out = [("a" if i % 2 else "b", float(rng.randint(0, 50)) if i % 3 else rng.random() * 1000)
           for i in range(5000)]
    # One value repeated by a third of the rows, and missing values.
    out += [("a", 7.0)] * 2500 + [("a", None), ("b", float("nan")), ("c", 4.0)]
    return out


def test_exact_quantiles_match_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r.g, r.p): r.quantile for r in stats.exact_quantiles(df, "x", PROBS, ["g"]).collect()}
    assert len(got) == 3 * len(PROBS)
    for grp in "abc":
        xs = np.array([x for g, x in rows if g == grp and x is not None and x == x])
        for p in PROBS:
            assert got[(grp, p)] == pytest.approx(float(np.quantile(xs, p)), rel=1e-12, abs=1e-9)


def test_quantiles_of_values_that_differ_in_their_last_bits(spark):
    # Neighbouring doubles share every range but the last, so all levels are needed.
    xs = [1.0]
    for _ in range(40):
        xs.append(math.nextafter(xs[-1], 2.0))
    xs += [-x for x in xs]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = {r.p: r.quantile for r in stats.exact_quantiles(df, "x", [0.0, 0.25, 0.9, 1.0]).collect()}
    assert got == {p: float(np.quantile(xs, p)) for p in (0.0, 0.25, 0.9, 1.0)}


def test_quantiles_without_values(spark):
    df = spark.createDataFrame([("a", None), ("b", float("nan"))], "g string, x double")
    assert stats.exact_quantiles(df, "x", [0.5], ["g"]).collect() == []
    assert stats.exact_quantiles(df.where("false"), "x", [0.5]).collect() == []


def test_sort_keys_order_every_double(spark):
    rng = random.Random(3)
    powers = [2.0 ** e for e in range(-1074, 1024)]
    xs = powers + [math.nextafter(x, 0.0) for x in powers] + [-x for x in powers]
    xs += [struct.unpack("<d", rng.randbytes(8))[0] for _ in range(3000)]
    xs = [x for x in xs if not math.isnan(x)] + [math.inf, -math.inf, 0.0]
    df = stats.with_sort_key(spark.createDataFrame([(x,) for x in xs], "x double"), "x", "k")
    got = df.collect()
    assert len(got) == len(xs)
    for row in got:
        bits = struct.unpack("<q", struct.pack("<d", abs(row.x)))[0]
        assert row.k == (-bits if row.x < 0 else bits), row.x
    odd = spark.createDataFrame([(None,), (math.nan,)], "x double")
    nothing, nan = [r.k for r in stats.with_sort_key(odd, "x", "k").collect()]
    assert nothing is None and nan > max(r.k for r in got)


def test_pairs_won_match_all_pairs(spark):
    rng = random.Random(2)
    data = [(g, rng.choice([rng.random(), round(rng.random(), 1), -rng.random() * 1e6]),
             rng.random() < 0.3) for g in ("x", "y") for _ in range(300)]
    data += [("only", 1.0, True)]
    df = spark.createDataFrame(data, "g string, s double, hit boolean")
    got = {r.g: r for r in stats.pairs_won(df, "s", F.col("hit"), ~F.col("hit"), ["g"]).collect()}
    for grp in ("x", "y", "only"):
        hits = [s for g, s, hit in data if g == grp and hit]
        others = [s for g, s, hit in data if g == grp and not hit]
        assert (got[grp].firsts, got[grp].seconds) == (len(hits), len(others))
        assert got[grp].won == sum((a > b) + 0.5 * (a == b) for a in hits for b in others)
