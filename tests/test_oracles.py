"""Each job with SQL beside it returns exactly what its DuckDB SQL returns."""

import os
from importlib import resources

import pytest

from hazardlake.plans import feeds, fires, lenient, reviews, strict
from tests.compare import assert_same_rows

JOBS = {
    "raw_topic_dump": lenient.raw_topic_dump,
    "decode_quake_messages": lenient.decode_quake_messages,
    "dedup_quake_messages": lenient.dedup_quake_messages,
    "hourly_place_stats": lenient.hourly_place_stats,
    "ingest_counts": fires.ingest_counts,
    "recent_fire_detections": fires.recent_fire_detections,
    "reverse_geocode_fires": fires.reverse_geocode_fires,
    "topic_quality_counts": strict.topic_quality_counts,
    "quake_feed_ingest": feeds.quake_feed_ingest,
    "feed_quake_catalog": feeds.feed_quake_catalog,
    "severity_counts": strict.severity_counts,
    "quake_metrics": strict.quake_metrics,
    "fire_metrics": strict.fire_metrics,
    "rejected_event_quarantine": strict.rejected_event_quarantine,
    "decode_fire_messages": strict.decode_fire_messages,
    "threshold_alerts": strict.threshold_alerts,
    "hazard_alerts": strict.hazard_alerts,
    "hazard_alerts_hourly": strict.hazard_alerts_hourly,
    "fire_csv_ingest": fires.fire_csv_ingest,
    "fire_rows_backfill": fires.fire_rows_backfill,
    "location_lookup_view": feeds.location_lookup_view,
    "placeholder_quake_coords": lenient.placeholder_quake_coords,
    "feed_topic_audit": reviews.feed_topic_audit,
}


def oracle(name: str) -> str:
    return resources.files("hazardlake.plans").joinpath("sql", f"{name}.sql").read_text()


def test_every_sql_file_has_a_job():
    names = {p.name[:-4] for p in resources.files("hazardlake.plans").joinpath("sql").iterdir()
             if p.name.endswith(".sql")}
    assert names <= set(JOBS), names - set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    try:
        sql = oracle(name)
    except FileNotFoundError:
        pytest.skip(f"no SQL for {name}")
    tables = os.path.join(data_root, folder)
    assert_same_rows(JOBS[name](spark, tables), tables, sql)
