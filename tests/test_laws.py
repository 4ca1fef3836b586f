"""Laws the jobs keep on the given tables and across micro-batches."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazardlake.plans import feeds, fires, lenient, strict
from hazardlake.session import job_dir, read_table
from hazardlake.sources import topics
from hazardlake.streaming import jobs
from tests.test_streams import rows


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_hourly_counts_sum_to_their_input(spark, tables):
    quakes = lenient.lenient_quakes(spark, tables).where(F.col("event_time").isNotNull()).count()
    assert lenient.hourly_place_stats(spark, tables).agg(F.sum("count")).first()[0] == quakes


def test_minute_counts_sum_to_their_input(spark, tables):
    events = strict.processed_events(spark, tables).where(F.col("time").isNotNull()).count()
    assert strict.hazard_metrics(spark, tables).agg(F.sum("count")).first()[0] == events


def test_severity_counts_sum_to_processed_events(spark, tables):
    assert strict.severity_counts(spark, tables).agg(F.sum("events")).first()[0] == \
        strict.processed_events(spark, tables).count()


def test_topic_quality_adds_up(spark, tables):
    for r in strict.topic_quality_counts(spark, tables).collect():
        assert r.records == r.undecodable + r.missing_id + r.distinct_ids + r.repeated


def test_dedup_id_set_and_idempotence(spark, tables):
    firsts = lenient.dedup_quake_messages(spark, tables)
    decoded = topics.decode_quakes(read_table(spark, tables, "quake_messages"))
    ids = {r.id for r in decoded.where(F.col("id").isNotNull()).select("id").distinct().collect()}
    assert {r.id for r in firsts.select("id").collect()} == ids
    assert firsts.count() == len(ids)


def test_catalog_id_set_equals_usable_features(spark, tables):
    usable = {r.id for r in feeds.quake_feed_ingest(spark, tables).select("id").distinct().collect()}
    catalog = feeds.feed_quake_catalog(spark, tables)
    assert {r.id for r in catalog.select("id").collect()} == usable and catalog.count() == len(usable)


def test_ingest_counts_keep_at_most_what_they_read(spark, tables):
    assert fires.ingest_counts(spark, tables).where("rows_kept > rows_read").count() == 0


def test_approx_distinct_within_five_percent(spark, tables):
    decoded = topics.decode_quakes(read_table(spark, tables, "quake_messages")).where(
        F.col("id").isNotNull() & F.col("event_time").isNotNull())
    exact = {r.w: r.n for r in decoded.groupBy(F.window("event_time", "1 hour").start.alias("w"))
             .agg(F.countDistinct("id").alias("n")).collect()}
    approx = {r.window_start: r.approx_distinct_ids for r in lenient.approx_hourly_distinct_quakes(spark, tables).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def _land_in_arrival_order(tables, landing, parts=4):
    """Split each topic table into files by broker time, older files first."""
    for name in ("quake_messages", "fire_messages"):
        table = pq.read_table(os.path.join(tables, f"{name}.parquet")).sort_by("timestamp")
        folder = os.path.join(landing, f"{name}.parquet")
        os.makedirs(folder)
        step = -(-table.num_rows // parts)
        start = time.time() - 100
        for i in range(parts):
            path = os.path.join(folder, f"part{i}.parquet")
            pq.write_table(table.slice(i * step, step), path)
            # the file source takes files in modification order: make it the arrival order
            os.utime(path, (start + 10 * i, start + 10 * i))


def test_streams_over_many_batches_equal_batch_jobs(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    _land_in_arrival_order(tables, landing)
    gaz = read_table(spark, tables, "gazetteer")
    rules = read_table(spark, tables, "alert_rules")
    root = job_dir(spark, "many_batches")
    layout, query = jobs.start_strict(spark, jobs.both_topics(spark, landing, max_files_per_trigger=1), gaz, root)
    assert len([p for p in query.recentProgress if p.numInputRows > 0]) >= 4
    assert rows(jobs.stored_events(spark, layout.processed)) == rows(strict.processed_events(spark, tables))
    from hazardlake.streaming import consumers
    jobs.run(consumers.alerts_writer(spark, layout, rules, f"{root}/alerts"), "alerts")
    assert rows(spark.read.parquet(f"{root}/alerts")) == rows(strict.hazard_alerts(spark, tables))
    lenient_layout = jobs.start_lenient(spark, jobs.table_stream(spark, landing, "quake_messages", 1),
                                        job_dir(spark, "many_batches_lenient"))
    assert rows(jobs.stored_events(spark, lenient_layout.processed, jobs.LENIENT_STORED)) == \
        rows(lenient.lenient_quakes(spark, tables))


def test_restart_resumes_offsets_dedup_and_alert_state(spark, data_root, scratch_dir):
    from hazardlake.streaming import consumers

    tables = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    gaz = read_table(spark, tables, "gazetteer")
    rules = read_table(spark, tables, "alert_rules")
    root = job_dir(spark, "restart_halves")
    halves = {}
    for name in ("quake_messages", "fire_messages"):
        table = pq.read_table(os.path.join(tables, f"{name}.parquet")).sort_by("timestamp")
        half = table.num_rows // 2
        halves[name] = (table.slice(0, half), table.slice(half))
        os.makedirs(os.path.join(landing, f"{name}.parquet"))
    start = time.time() - 100
    for part in (0, 1):
        for name, (first, second) in halves.items():
            path = os.path.join(landing, f"{name}.parquet", f"half{part}.parquet")
            pq.write_table((first, second)[part], path)
            os.utime(path, (start + 10 * part, start + 10 * part))
        # each start resumes from the checkpoints the previous one left
        layout, _ = jobs.start_strict(spark, jobs.both_topics(spark, landing), gaz, root)
        jobs.run(consumers.alerts_writer(spark, layout, rules, f"{root}/alerts"), "alerts")
    assert rows(jobs.stored_events(spark, layout.processed)) == rows(strict.processed_events(spark, tables))
    assert rows(spark.read.parquet(f"{root}/alerts")) == rows(strict.hazard_alerts(spark, tables))
