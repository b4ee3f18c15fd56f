"""Sums of money have the same bits in every order."""

import random

from tripcube.functions.sums import exact_sum


def test_sums_do_not_depend_on_partitions(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(-50, 400), rng.choice([2, 3, 14])) for _ in range(5000)] + [None, 1e9, -1e9]
    sums = set()
    for parts in (1, 3, 17):
        rng.shuffle(values)
        rows = spark.createDataFrame([(v,) for v in values], "v double").repartition(parts)
        sums.add(rows.agg(exact_sum("v")).first()[0])
    assert len(sums) == 1
    assert abs(sums.pop() - sum(v for v in values if v is not None)) < 1e-5
    assert spark.createDataFrame([(None,)], "v double").agg(exact_sum("v")).first()[0] is None
