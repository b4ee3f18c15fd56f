"""Sketch answers: exact groups and counts, and every approximate value lies
between the exact sorted values at ranks (q - 0.01) n and (q + 0.01) n."""

import math
import os

import pytest

from tripcube import jobs
from .compare import duckdb_rows

CURRENT = """cur AS (
  SELECT t.*, nullif(regexp_extract(t.source_file, '\\d{4}-\\d{2}'), '') AS month
  FROM trip_records t
  JOIN (SELECT source_file AS sf, max(published_at) AS mp FROM trip_records GROUP BY 1) v
    ON t.source_file = v.sf AND t.published_at = v.mp)"""

EXACT = {
    "surge_cube_sketch": (["month", "pickup_zone", "hour_of_day", "day_of_week"], [0.5],
                          ["approx_median"], "trip_count", f"""WITH {CURRENT}
      SELECT c.month, z.Zone AS pickup_zone, hour(c.pickup_datetime) AS hour_of_day,
             isodow(c.pickup_datetime) AS day_of_week,
             list_sort(list(c.base_passenger_fare / c.trip_miles)) AS vals
      FROM cur c JOIN zone_lookup z ON c.PULocationID = z.LocationID
      WHERE c.base_passenger_fare IS NOT NULL AND c.trip_miles > 0 GROUP BY ALL"""),
    "wait_percentiles_sketch": (["pickup_zone", "hour_of_day"], [0.5, 0.9],
                                ["approx_p50", "approx_p90"], "sample_size", f"""WITH {CURRENT}
      SELECT z.Zone AS pickup_zone, hour(c.pickup_datetime) AS hour_of_day,
             list_sort(list((epoch_us(c.pickup_datetime) - epoch_us(c.request_datetime)) / 1e6)) AS vals
      FROM cur c JOIN zone_lookup z ON c.PULocationID = z.LocationID
      WHERE c.request_datetime IS NOT NULL AND c.pickup_datetime >= c.request_datetime
        AND CAST(c.pickup_datetime AS DATE) >= DATE '2024-12-02'
        AND CAST(c.pickup_datetime AS DATE) < DATE '2025-01-01' GROUP BY ALL"""),
    "rush_cube_sketch": (["month", "pickup_borough", "dropoff_borough"], [0.5], ["approx_median"],
                         "sample_size", f"""WITH {CURRENT}
      SELECT c.month, pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough,
             list_sort(list(CAST(c.trip_time AS DOUBLE))) AS vals
      FROM cur c JOIN zone_lookup pz ON c.PULocationID = pz.LocationID
                 JOIN zone_lookup dz ON c.DOLocationID = dz.LocationID
      WHERE c.trip_time IS NOT NULL AND isodow(c.pickup_datetime) <= 5
        AND hour(c.pickup_datetime) IN (7, 8, 9, 16, 17, 18) GROUP BY ALL"""),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(EXACT))
def test_sketch_within_rank_bound(spark, test_data_root, folder, name):
    data_dir = os.path.join(test_data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables under TEST_DATA_DIR")
    keys, probs, cols, count_col, sql = EXACT[name]
    got = {tuple(r[k] for k in keys): r for r in getattr(jobs, name)(spark, data_dir).collect()}
    _, exact = duckdb_rows(data_dir, sql)
    assert len(got) == len(exact)
    for row in exact:
        key, vals = tuple(row[:-1]), row[-1]
        r = got[key]
        n = len(vals)
        assert r[count_col] == n
        for q, c in zip(probs, cols):
            lo = vals[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = vals[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= r[c] <= hi, (key, q, lo, r[c], hi)
