"""Exact percentiles against a brute-force computation, the order-preserving
bucket, and the rank bound of the mergeable sketches."""

import math
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripcube.functions.quantiles import (
    exact_percentiles,
    percentiles_in_place,
    kll_merge,
    kll_quantile,
    kll_sketch,
    order_bucket,
)


def brute(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_exact_percentiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    sizes = {"one": 1, "two": 2, None: 50, "big": 3000, "ties": 400}
    for key, n in sizes.items():
        for i in range(n):
            if key == "ties":
                v = float(i % 3)
            else:
                v = round(rng.lognormvariate(0, 2) * rng.choice([-1, 1, 1]), 4)
                if i % 17 == 0:
                    v = 0.0
            rows.append((key, v))
    rows += [("two", None), (None, None)]
    df = spark.createDataFrame(rows, "k string, v double")
    pct = exact_percentiles(df, ["k"], "v", [0.5, 0.9], ["p50", "p90"])
    out = {r.k: r for r in pct.collect()}
    assert set(out) == set(sizes)
    for key in sizes:
        values = [v for k, v in rows if k == key and v is not None]
        assert out[key].n == len(values)
        assert out[key].p50 == pytest.approx(brute(values, 0.5), rel=1e-12, abs=1e-12)
        assert out[key].p90 == pytest.approx(brute(values, 0.9), rel=1e-12, abs=1e-12)


def test_weighted_histogram_equals_raw_values(spark):
    hist = spark.createDataFrame(
        [("a", 1.0, 1), ("a", 2.0, 3), ("a", 3.0, 1), ("a", 10.0, 1), ("a", 11.0, 1),
         ("a", 12.0, 1)], "k string, v double, n long")
    r = exact_percentiles(hist, ["k"], "v", [0.5, 0.9], ["p50", "p90"], weight="n").collect()[0]
    raw = [1, 2, 2, 2, 3, 10, 11, 12]
    assert r.n == 8
    assert r.p50 == pytest.approx(brute(raw, 0.5))
    assert r.p90 == pytest.approx(brute(raw, 0.9))
    assert r.p50 == pytest.approx(2.5) and r.p90 == pytest.approx(11.3)


def test_groups_that_lie_together_are_ranked_in_place(spark):
    rng = random.Random(5)
    rows = [(key, round(rng.gauss(0, 9), 2)) for key, n in (("one", 1), ("two", 2), (None, 51), ("big", 900)) for _ in range(n)]
    df = spark.createDataFrame(rows + [("two", None), ("none", None)], "k string, v double").repartition(3, "k")
    pct = percentiles_in_place(df, ["k"], "v", [0.5, 0.9], ["p50", "p90"])
    # The only shuffle is the one that laid the groups together.
    assert pct._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    usual = exact_percentiles(df, ["k"], "v", [0.5, 0.9], ["p50", "p90"])
    assert sorted(map(str, pct.collect())) == sorted(map(str, usual.collect()))
    assert pct.count() == 4


def test_a_hot_group_is_ranked_from_one_scan(spark):
    # 200,000 values in one group, 3 in the other: v = i / 7 for i < 200,000.
    hot = spark.range(200_000).select(F.lit("hot").alias("k"), (F.col("id") / 7).alias("v"))
    cold = spark.createDataFrame([("cold", 1.0), ("cold", 2.0), ("cold", 9.0)], "k string, v double")
    pct = exact_percentiles(hot.union(cold), ["k"], "v", [0.5, 0.9], ["p50", "p90"])
    out = {r.k: r for r in pct.collect()}
    assert (out["hot"].n, out["cold"].n) == (200_000, 3)
    assert out["hot"].p50 == pytest.approx(99_999.5 / 7)
    assert out["hot"].p90 == pytest.approx(179_999.1 / 7)
    assert (out["cold"].p50, out["cold"].p90) == (2.0, pytest.approx(7.6))
    # The steps share the shuffle of (group, value) counts.
    assert "ReusedExchange" in pct._jdf.queryExecution().executedPlan().toString()


def test_order_bucket_never_inverts_order(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([
        rng.lognormal(0, 5, 3000), -rng.lognormal(0, 5, 3000), [0.0, -0.0, 1e-300, -1e-300,
                                                                 1e300, 2.0, 4.0, 8.0]])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    scales = (4, 10, 24, 42)
    cols = [order_bucket(F.col("v"), bits).alias(f"b{bits}") for bits in scales]
    rows = df.select("v", *cols).orderBy("v").collect()
    for bits in scales:
        buckets = [r[f"b{bits}"] for r in rows]
        assert buckets == sorted(buckets)
    # Finer buckets nest inside coarser ones: equal fine buckets share the coarse one.
    for coarse, fine in zip(scales, scales[1:]):
        seen = {}
        for r in rows:
            assert seen.setdefault(r[f"b{fine}"], r[f"b{coarse}"]) == r[f"b{coarse}"]


def test_kll_rank_bound_and_merge(spark):
    rng = random.Random(11)
    rows = [(part, rng.random() * 1000) for part in range(6) for _ in range(5000)]
    df = spark.createDataFrame(rows, "part int, v double")
    per_part = df.groupBy("part").agg(kll_sketch("v").alias("s"))
    merged = per_part.agg(kll_merge("s").alias("s")).select(kll_quantile("s", 0.5).alias("q"))
    q = merged.collect()[0].q
    values = sorted(v for _, v in rows)
    n = len(values)
    lo = values[max(1, math.floor(0.49 * n)) - 1]
    hi = values[min(n, math.ceil(0.51 * n)) - 1]
    assert lo <= q <= hi


VALUES = st.one_of(st.none(), st.sampled_from([0.0, -1.5, 2.25, 1e-9, 7.0]),
                   st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), VALUES), min_size=1, max_size=60))
def test_random_groups_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double")
    out = {r.k: r for r in exact_percentiles(df, ["k"], "v", [0.25, 0.5, 0.9],
                                             ["a", "b", "c"]).collect()}
    keys = {k for k, v in rows if v is not None}
    assert set(out) == keys
    for key in keys:
        values = [v for k, v in rows if k == key and v is not None]
        for q, name in ((0.25, "a"), (0.5, "b"), (0.9, "c")):
            assert out[key][name] == pytest.approx(brute(values, q), rel=1e-9, abs=1e-9)
