"""DuckDB SQL stating what some queries return.

Each statement lives in a ``sql/<query>.sql`` file beside the module that
implements the query and is written from the raw input tables (registered as
views named trip_records, zone_lookup, bucket_listings and file_ledger), not
from the cubes, so a cube error cannot hide behind itself.  Queries whose
output holds wall-clock times or approximate values have no statement.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    found = {}
    for path in sorted(PACKAGE.glob("*/sql/*.sql")):
        found[path.stem] = path.read_text()
    return found
