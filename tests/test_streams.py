"""Streaming jobs agree with their batch definitions.

Each stream reads a topic wholly in one micro-batch, so its processed
outputs must equal the batch job's rows; windowed append outputs must equal
the batch windows that the watermark has closed.
"""

import os

import pytest
from pyspark.sql import functions as F

from hazardlake import schemas
from hazardlake.plans import lenient, strict
from hazardlake.session import read_table
from hazardlake.sources import topics
from hazardlake.streaming import jobs

FOLDERS = ["sf0.001", "odd"]


def rows(df, drop=("processed_time",)):
    keep = [c for c in df.columns if c not in drop]
    out = []
    for r in df.select(*keep).collect():
        out.append(tuple("nan" if isinstance(v, float) and v != v else v for v in r))
    return sorted(out, key=repr)


@pytest.fixture(params=FOLDERS)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_lenient_stream_equals_batch(spark, tables):
    assert rows(jobs.lenient_quake_stream(spark, tables)) == rows(lenient.lenient_quakes(spark, tables))


def test_collection_round_trip_equals_batch(spark, tables):
    back = jobs.collection_round_trip(spark, tables)
    assert back.schema == schemas.LENIENT_EVENT
    assert rows(back) == rows(lenient.lenient_quakes(spark, tables))


def test_strict_stream_equals_batch(spark, tables):
    assert rows(jobs.strict_hazard_stream(spark, tables)) == rows(strict.processed_events(spark, tables))


def test_upsert_holds_each_key_once(spark, tables):
    merged = jobs.processed_events_upsert(spark, tables)
    assert merged.groupBy("type", "id").count().where("count > 1").count() == 0
    assert rows(merged) == rows(strict.processed_events(spark, tables))


def test_restart_repeats_nothing(spark, tables):
    assert rows(jobs.restart_from_checkpoint(spark, tables)) == rows(strict.processed_events(spark, tables))


def test_json_lines_round_trip(spark, tables):
    assert rows(jobs.processed_events_json(spark, tables)) == rows(strict.processed_events(spark, tables))


def test_archive_round_trip_and_pruning(spark, tables):
    archived = jobs.event_archive_by_day(spark, tables)
    expected = strict.processed_events(spark, tables).select(
        "*", F.year("time").alias("year"), F.month("time").alias("month"), F.dayofmonth("time").alias("day"))
    assert rows(archived) == rows(expected)
    plan = archived.where("year = 2024 AND month = 3 AND day = 5")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan


def test_alert_stream_equals_batch_cooldown(spark, tables):
    assert rows(jobs.hazard_alerts_stream(spark, tables)) == rows(strict.hazard_alerts(spark, tables))


def _max_time(df, col):
    return df.where(F.col("id").isNotNull()).agg(F.max(col)).first()[0]


def test_final_hour_windows_are_closed_batch_windows(spark, tables):
    decoded = topics.decode_quakes(read_table(spark, tables, "quake_messages"))
    watermark = _max_time(decoded, "event_time")
    expected = lenient.hourly_place_stats(spark, tables)
    if watermark is not None:
        expected = expected.where(F.col("window_end") <= F.lit(watermark) - F.expr("INTERVAL 2 HOURS"))
    assert rows(jobs.hourly_stats_final_stream(spark, tables)) == rows(expected)


def test_metrics_stream_waits_for_slower_topic(spark, tables):
    q = _max_time(topics.decode_quakes_strict(read_table(spark, tables, "quake_messages")), "time")
    f = _max_time(topics.decode_fires(read_table(spark, tables, "fire_messages")), "time")
    expected = strict.hazard_metrics(spark, tables)
    watermark = min(t for t in (q, f) if t is not None)
    expected = expected.where(F.col("window_end") <= F.lit(watermark) - F.expr("INTERVAL 2 HOURS"))
    assert rows(jobs.hazard_metrics_stream(spark, tables)) == rows(expected)


def test_batch_counts_add_up(spark, tables):
    counts = jobs.stream_batch_counts(spark, tables).collect()
    assert counts, "one batch with rows gives counts"
    for r in counts:
        assert r.rows_written <= r.rows_kept <= r.rows_read


def test_unbounded_dedup_keeps_each_id_once(spark, tables):
    unique = jobs.unbounded_dedup_stream(spark, tables)
    ids = lenient.dedup_quake_messages(spark, tables).select("id")
    assert unique.count() == unique.select("id").distinct().count() == ids.count()


@pytest.mark.parametrize("name,expect", [("JSON", "json"), ("parquet", "parquet"), ("nope", "console")])
def test_routed_sink(spark, data_root, name, expect):
    tables = os.path.join(data_root, "sf0.001")
    out = jobs.routed_sink_write(spark, tables, name)
    assert rows(out) == rows(strict.processed_events(spark, tables))


def test_wide_column_delivery_counts_per_batch(spark, data_root):
    from hazardlake.operators.delivery import delivery_counts
    from hazardlake.session import job_dir, read_table as read
    from hazardlake.streaming import consumers

    tables = os.path.join(data_root, "sf0.001")
    root = job_dir(spark, "delivery_test")
    layout, _ = jobs.start_strict(spark, jobs.both_topics(spark, tables), read(spark, tables, "gazetteer"), root)

    # made-up transport standing in for the store's REST endpoint: fire rows fail
    def fake_post(path, payload):
        return 201 if "_" not in path.split("/", 1)[1] else 500
    _, writer = consumers.routed_writer(spark, layout, "hbase_rest", f"{root}/deliveries", transport=fake_post)
    jobs.run(writer, "delivery")
    counts = delivery_counts(spark.read.parquet(f"{root}/deliveries"), "batch_id").collect()
    events = strict.processed_events(spark, tables)
    fires = events.where("type = 'fire'").count()
    assert sum(r.written for r in counts) == events.count() - fires
    assert sum(r.failed for r in counts) == fires


def test_sinks_restart_without_repeating(spark, data_root):
    from hazardlake.session import job_dir, read_table as read
    from hazardlake.streaming import consumers

    tables = os.path.join(data_root, "sf0.001")
    root = job_dir(spark, "restart_sinks")
    gaz = read(spark, tables, "gazetteer")
    for _ in range(2):
        layout, _ = jobs.start_strict(spark, jobs.both_topics(spark, tables), gaz, root)
        jobs.run(consumers.json_writer(spark, layout, f"{root}/json"), "json")
        jobs.run(consumers.archive_writer(spark, layout, f"{root}/archive"), "archive")
    n = strict.processed_events(spark, tables).count()
    assert spark.read.text(f"{root}/json").count() == n
    assert spark.read.parquet(f"{root}/archive").count() == n


def test_retried_micro_batch_changes_no_collection(spark, data_root):
    from hazardlake.session import job_dir, read_table as read
    from hazardlake.streaming import processing

    tables = os.path.join(data_root, "sf0.001")
    layout = processing.Layout(job_dir(spark, "retry"))
    updates = processing.lenient_updates(read(spark, tables, "quake_messages"))
    body = processing.LenientBatch(layout)
    # the same micro-batch handed over twice, as Spark does when it replays a batch
    body(updates, 0)
    counts = (spark.read.parquet(layout.processed).count(), spark.read.parquet(layout.alerts).count())
    body(updates, 0)
    assert (spark.read.parquet(layout.processed).count(), spark.read.parquet(layout.alerts).count()) == counts
    stored = jobs.stored_events(spark, layout.processed, jobs.LENIENT_STORED)
    assert rows(stored) == rows(lenient.lenient_quakes(spark, tables))


def test_update_mode_rows_match_batch_windows(spark, data_root):
    from hazardlake.session import job_dir

    tables = os.path.join(data_root, "sf0.001")
    layout = jobs.start_lenient(spark, jobs.table_stream(spark, tables, "quake_messages"), job_dir(spark, "updates"))
    updates = spark.read.parquet(f"{layout.root}/hourly_updates").drop("batch_id")
    assert rows(updates) == rows(lenient.hourly_place_stats(spark, tables))


def test_strict_stream_side_outputs(spark, data_root):
    from hazardlake.session import job_dir, read_table as read
    from hazardlake.streaming import consumers

    tables = os.path.join(data_root, "sf0.001")
    root = job_dir(spark, "side_outputs")
    layout, _ = jobs.start_strict(spark, jobs.both_topics(spark, tables), read(spark, tables, "gazetteer"), root)
    jobs.run(consumers.running_metrics_writer(spark, layout, f"{root}/running"), "running")
    running = consumers.latest_values(spark.read.parquet(f"{root}/running"),
                                      ["window_start", "window_end", "event_type", "severity"])
    assert rows(running.select(*strict.HAZARD_METRIC_COLUMNS)) == rows(strict.hazard_metrics(spark, tables))


def test_raw_collection_holds_every_decoded_record(spark, data_root):
    from hazardlake.session import job_dir

    tables = os.path.join(data_root, "odd")
    layout = jobs.start_lenient(spark, jobs.table_stream(spark, tables, "quake_messages"), job_dir(spark, "raw"))
    raw = spark.read.parquet(layout.raw)
    assert rows(raw) == rows(lenient.decode_quake_messages(spark, tables))
    alerts = spark.read.parquet(layout.alerts).drop("batch_id")
    assert rows(alerts) == rows(lenient.magnitude_alerts(spark, tables))
