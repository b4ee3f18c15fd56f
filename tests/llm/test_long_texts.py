"""Long texts full of hits take time in proportion, and ties go to smaller ids.
All texts, credentials and vectors are made up for the tests."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcube.llm import licenses, neighbours, secrets


def taken(work, *args):
    best = []
    for _ in range(3):
        started = time.perf_counter()
        work(*args)
        best.append(time.perf_counter() - started)
    return min(best)


def secretive(n, seed=1):
    rng = random.Random(seed)
    return " ".join(f"token={rng.getrandbits(60):x}z word {rng.getrandbits(140):035x}" for _ in range(n)).encode()


@pytest.fixture(scope="module")
def model():
    examples = [secrets.labelled_runs(secretive(3, seed)) for seed in range(5)]
    return secrets.fit([(np.array(r["features"]).reshape(-1, secrets.PER_TOKEN), np.array(r["tags"])) for e in examples for r in e],
                       rounds=5)


def masking(n):
    text = "é token " * n
    secrets.without(text, [("hex", at, at + 5) for at in range(2, len(text), 8)], "[secret]")


@pytest.mark.parametrize("work", ["notices", "secrets", "labels", "masks"])
def test_twice_the_hits_take_about_twice_the_time(model, work):
    run, text = {"notices": (licenses.find_notices, lambda n: b"all rights reserved, cc by. " * n * 8),
                 "secrets": (lambda t: secrets.find_secrets(t, model), secretive),
                 "labels": (secrets.labelled_runs, lambda n: secretive(n // 5)),
                 "masks": (masking, lambda n: n * 20)}[work]
    assert taken(run, text(3000)) < 3.2 * taken(run, text(1500)) + 0.05


def test_covering_spans_are_the_first_listed():
    rng = random.Random(2)
    for _ in range(50):
        spans = [(kind, a, a + rng.randint(1, 9)) for kind in ("assign", "access", "hex") for a in range(rng.randrange(9), 90, 10)]
        covering = secrets.span_finder(spans)
        assert [covering(at) for at in range(100)] == [
            next((s for s in spans if s[1] <= at < s[2]), None) for at in range(100)]


def test_equal_scores_go_to_the_smaller_id(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(0, 2, (400, 12)).astype(float)
    vectors[:, 0] = 1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(rows, F.col("vec_id") % 20 == 0, k=7, window=1.0, block_rows=50).collect()
    scores = vectors @ vectors.T
    expected = {(q, rank + 1, v) for q in range(0, 400, 20) for rank, v in enumerate(
        sorted((v for v in range(400) if v != q), key=lambda v: (-scores[q, v], v))[:7])}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == expected
