"""Topics replayed in the order of arrival show watermarks, running values and restarts."""

import os
from datetime import datetime

import pytest

from tests.test_streams import rows as _rows


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_replayed_arrivals_drop_only_late_rows(spark, data_root, folder):
    from pyspark.sql import functions as F

    from hazardlake.streaming.jobs import late_event_drop
    from hazardlake.session import read_table
    from hazardlake.sources import topics
    tables = os.path.join(data_root, folder)
    kept = late_event_drop(spark, tables)
    decoded = topics.decode_quakes(read_table(spark, tables, "quake_messages")).where(F.col("id").isNotNull())
    dropped = decoded.join(kept.select("partition", "offset"), ["partition", "offset"], "left_anti")
    assert kept.count() + dropped.count() == decoded.count()
    assert dropped.count() > 0
    assert dropped.where(F.col("event_time").isNull()).count() == 0
    # every dropped row is at least two hours older than the latest event time seen before it arrived
    from pyspark.sql import Window
    earlier = Window.orderBy("kafka_timestamp", "partition", "offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = decoded.withColumn("seen_max", F.max("event_time").over(earlier))
    marked = seen.join(dropped.select("partition", "offset"), ["partition", "offset"])
    assert marked.where(F.col("event_time") > F.col("seen_max") - F.expr("INTERVAL 2 HOURS")).count() == 0


def test_replayed_unbounded_dedup_keeps_each_id_once(spark, data_root):
    from hazardlake.streaming.jobs import unbounded_dedup_stream
    from hazardlake.plans import lenient
    tables = os.path.join(data_root, "sf0.01")
    unique = unbounded_dedup_stream(spark, tables)
    ids = {r.id for r in lenient.dedup_quake_messages(spark, tables).select("id").collect()}
    assert unique.count() == len(ids) and {r.id for r in unique.select("id").collect()} == ids


def test_replayed_batch_counts_add_up(spark, data_root):
    from pyspark.sql import functions as F

    from hazardlake.streaming.jobs import stream_batch_counts
    from hazardlake.plans import strict
    from hazardlake.session import read_table
    tables = os.path.join(data_root, "sf0.01")
    counts = stream_batch_counts(spark, tables)
    assert counts.select("batch").distinct().count() > 10
    totals = counts.agg(F.sum("rows_read"), F.sum("rows_written")).first()
    records = read_table(spark, tables, "quake_messages").count() + read_table(spark, tables, "fire_messages").count()
    assert totals[0] == records
    assert totals[1] == strict.processed_events(spark, tables).count()
    assert counts.where("rows_written > rows_kept or rows_kept > rows_read").count() == 0


def test_replayed_running_hourly_updates_end_at_batch_values(spark, data_root):
    from pyspark.sql import functions as F

    from hazardlake.streaming.jobs import hourly_stats_update_stream
    from hazardlake.plans import lenient
    from hazardlake.streaming import consumers
    tables = os.path.join(data_root, "sf0.01")
    updates = hourly_stats_update_stream(spark, tables)
    assert updates.select("update_batch").distinct().count() >= 3
    keys = ["window_start", "window_end", "place"]
    latest = consumers.latest_values(updates.withColumnRenamed("update_batch", "batch_id"), keys)
    batch = lenient.hourly_place_stats(spark, tables)
    # rows that reach the topic after the watermark passed their hour are left out of
    # the running windows, so each window holds at most the batch count and no new group
    joined = latest.alias("s").join(batch.alias("b"), [F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "left")
    assert joined.where(F.col("b.count").isNull()).count() == 0
    assert joined.where(F.col("s.count") > F.col("b.count")).count() == 0
    kept = latest.agg(F.sum("count")).first()[0]
    total = batch.agg(F.sum("count")).first()[0]
    assert 0.9 * total <= kept <= total
