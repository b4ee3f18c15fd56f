"""Answers served from a rebuilt warehouse equal the answers computed
straight from trips, for the five questions and the clock-based ones."""

import os

import pytest

from tripcube import jobs
from .compare import same_rows
from tripcube.plans import refresh
from tripcube.plans.serving import Answers
from tripcube.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def served(spark, test_data_root, tmp_path_factory):
    data_dir = os.path.join(test_data_root, "sf0.01")
    src = jobs.Inputs(spark, data_dir)
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("served")))
    refresh.rebuild_all(wh, src.bucket_listings, src.trip_records, src.roles)
    return data_dir, Answers(wh)


@pytest.mark.parametrize("name", ["surge_hotspots", "worst_wait_zones", "shared_match_rate",
                                  "driver_pay_share", "rush_hour_shift", "wait_percentiles_grid",
                                  "shared_match_rate_as_of", "rush_hour_shift_exact"])
def test_served_equals_computed(spark, served, name):
    data_dir, answers = served
    got = [tuple(r) for r in getattr(answers, name)().collect()]
    expected = [tuple(r) for r in getattr(jobs, name)(spark, data_dir).collect()]
    ok, why = same_rows(got, expected)
    assert ok, why


def test_low_thresholds_give_rows(spark, served):
    _, answers = served
    assert answers.shared_match_rate(min_requests=5).count() > 0
    assert answers.rush_hour_shift(min_size=10).count() > 0


def test_low_thresholds_match_between_served_and_computed(spark, served):
    data_dir, answers = served
    pairs = [(answers.shared_match_rate(min_requests=5),
              jobs.shared_match_rate(spark, data_dir, min_requests=5)),
             (answers.rush_hour_shift(min_size=10), jobs.rush_hour_shift(spark, data_dir, min_size=10))]
    for got, expected in pairs:
        got_rows = [tuple(r) for r in got.collect()]
        assert got_rows
        ok, why = same_rows(got_rows, [tuple(r) for r in expected.collect()])
        assert ok, why
