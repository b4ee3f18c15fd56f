"""tripcube: month-partitioned analytics over ride-hailing trip drops on Spark.

Trip records arrive as monthly Parquet drops that can be republished with
corrections.  tripcube keeps pre-aggregated cubes per month current as drops
arrive, answers five questions from them (fare-per-mile hotspots, wait-time
percentiles, shared-ride match rates, drivers' share of gross fares and
rush-hour duration shifts), and audits the drops and the bucket listings.

Everything is expressed with the DataFrame API so Catalyst prunes columns,
pushes filters into the Parquet scan and plans partial aggregation; exact
percentiles are computed without ever holding one whole group in one task.
"""

__all__ = ["schemas", "session", "jobs"]
