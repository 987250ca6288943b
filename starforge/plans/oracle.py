"""Reference SQL (DuckDB dialect) stating what queries return.

Each ``sql/<query>.sql`` file computes the same rows as the query of that name,
over views named after the raw tables.  Tests run both and compare; the SQL
is a second, independent statement of each result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Generated keys whose values are left open (unique, but any values): the SQL
# states every other column and comparisons drop these.
OPEN_COLUMNS = {
    "arrivals_fact": ["case_id"],
    "person_dim": ["immi_person_id"],
    "flight_dim": ["immi_flight_id"],
    "population_dim": ["demo_pop_id"],
    "race_dim": ["demo_race_id"],
    "city_stats_dim": ["demo_stats_id"],
    "songplays_staged": ["songplay_id"],
}


def oracle_queries(include_open: bool = False) -> dict[str, str]:
    """``{query: sql}``; with ``include_open`` also the queries that have open key columns."""
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if include_open or p.stem not in OPEN_COLUMNS:
            out[p.stem] = p.read_text()
    return out
