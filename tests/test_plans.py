"""Physical-plan properties every pure query must keep at any scale.

* no Python evaluation (no row or Arrow UDF) in any query;
* no cartesian product or nested-loop join;
* a single-partition exchange only where its input is bounded: the final
  merge of a global aggregate (one partial row per task) or the per-partition
  counts behind dense serial ids.
"""

import contextlib
import io
import os

import pytest

from tests.conftest import data_dir
from tests.queries import resolve

JOBS = {
    "build_arrivals_lake", "build_music_keyed", "build_music_staged", "build_music_lake",
    "refresh_music_periodic", "arrivals_quality_gate", "music_quality_gate",
}
PURE = sorted(
    {
        "arrivals_fact", "person_dim", "flight_dim", "temperature_dim", "population_dim", "race_dim",
        "city_stats_dim", "extract_code_lists", "country_codes", "port_codes", "state_codes", "mode_codes",
        "decode_arrivals", "arrivals_wide", "enrich_ports_by_place", "record_id_conflicts",
        "arrivals_code_domain_report", "arrivals_by_month_state", "stay_length_by_visa", "describe_temperatures",
        "describe_arrivals_approx", "top_ports", "top_port_trend", "top_citizenships", "arrivals_by_state_and_citizenship", "overstays_by_citizenship", "population_growth",
        "schema_conformance_report", "missing_values_report", "songs_keyed", "artists_keyed", "users_keyed",
        "time_keyed", "songplays_keyed", "song_catalog", "first_song_per_file", "stage_song_records",
        "stage_log_events", "quarantine_log_rejects", "songs_staged", "artists_staged", "users_staged",
        "time_staged", "songplays_staged", "songs_periodic", "artists_periodic", "users_periodic",
        "time_periodic", "songplays_periodic", "log_events_for_run", "duplicate_keys_report",
        "orphan_references_report", "ingest_manifest", "dedupe_log_events", "late_event_report",
        "user_level_history", "session_summary", "top_songs", "songplays_wide", "plays_by_hour_weekday",
        "plays_by_level_month", "song_match_rate", "top_artists", "daily_listeners",
        "arrivals_vs_temperature", "arrivals_per_capita",
    }
    - JOBS
)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def bounded_single_partition(lines: list[str], i: int) -> bool:
    child = lines[i + 1] if i + 1 < len(lines) else ""
    global_partial = "Aggregate(keys=[]" in child and "partial_" in child
    partition_counts = "__sf_part" in child
    return global_partial or partition_counts


@pytest.mark.parametrize("name", PURE)
def test_plan_shape(spark, name):
    df = resolve(name)(spark, os.path.join(data_dir(), "sf0.001"))
    plan = physical_plan(df)
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert bounded_single_partition(lines, i), f"{name}: unbounded single-partition exchange\n{line}\n{lines[i + 1]}"
