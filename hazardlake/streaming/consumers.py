"""Consumer queries: stream the processed collections into their outputs.

Each consumer reads the processed collection's batch folders as a file
stream (every committed batch is read once) and keeps its own checkpoint,
so it can stop and resume independently of the processing query and of
the other consumers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hazardlake.operators import alerts as alert_ops
from hazardlake.operators import delivery, events, metrics, sinks
from hazardlake.operators.delivery import Transport
from hazardlake.streaming import batches, state
from hazardlake.streaming.processing import LENIENT_STORED, MARK, PROCESSED_STORED, Layout

WATERMARK_DELAY = "2 hours"


def processed_stream(spark: SparkSession, layout: Layout, stored=PROCESSED_STORED) -> DataFrame:
    """The processed collection as a stream of events (marks left out)."""
    rows = batches.stream_batches(spark, layout.processed, stored)
    return rows.where(~F.col(MARK)).drop(MARK)


def hourly_windows(spark: SparkSession, layout: Layout, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming hourly statistics per place over the processed collection,
    watermarked on event time by every quake record the job saw (the marks
    stored with each batch)."""
    rows = (batches.stream_batches(spark, layout.processed, LENIENT_STORED)
                   .select("event_time", "place", "magnitude", MARK)
                   .withWatermark("event_time", delay))
    agg = (rows.groupBy(F.window("event_time", "1 hour").alias("w"), "place", MARK)
               .agg(F.avg("magnitude").alias("avg_magnitude"), F.count(F.lit(1)).alias("count")))
    return (agg.where(~F.col(MARK))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "place", "avg_magnitude", "count"))


def final_windows_writer(spark: SparkSession, layout: Layout, path: str) -> DataStreamWriter:
    """Each hour window once, with final values, when the watermark closes it."""
    return (hourly_windows(spark, layout).writeStream.outputMode("append").format("parquet")
            .option("path", path).option("checkpointLocation", layout.checkpoint("hourly_final")))


def update_windows_writer(spark: SparkSession, layout: Layout, path: str) -> DataStreamWriter:
    """Running values of every window touched by a micro-batch (update mode),
    each batch's updates stored once under its batch folder."""
    def write(updates: DataFrame, batch_id: int) -> None:
        batches.write_once(updates.sparkSession, updates, path, batch_id)
    return (hourly_windows(spark, layout).writeStream.outputMode("update")
            .foreachBatch(write).option("checkpointLocation", layout.checkpoint("hourly_update")))


def hazard_minute_metrics(spark: SparkSession, layout: Layout,
                          delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per-minute metrics of both hazards; each hazard has its own watermark
    (from its rows and marks) and the slower one holds back the shared one
    (the minimum)."""
    streams = []
    for hazard in (events.EARTHQUAKE, events.FIRE):
        rows = (batches.stream_batches(spark, layout.processed, PROCESSED_STORED)
                .where(F.col("type") == hazard)
                .select("time", "type", "severity", "magnitude", "frp", MARK))
        streams.append(rows.withWatermark("time", delay))
    rows = streams[0].unionByName(streams[1])
    agg = (rows.groupBy(F.window("time", "1 minute").alias("w"), "type", "severity", MARK)
               .agg(F.count(F.lit(1)).alias("count"),
                    F.avg("magnitude").alias("avg_magnitude"), F.max("magnitude").alias("max_magnitude"),
                    F.avg("frp").alias("avg_frp"), F.max("frp").alias("max_frp")))
    return (agg.where(~F.col(MARK))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       F.col("type").alias("event_type"), "severity", "count", "avg_magnitude",
                       "max_magnitude", "avg_frp", "max_frp")
               .select(*metrics.METRIC_COLUMNS))


def metrics_writer(spark: SparkSession, layout: Layout, path: str) -> DataStreamWriter:
    """Final per-minute metrics, each window once when the watermark closes it."""
    return (hazard_minute_metrics(spark, layout).writeStream.outputMode("append").format("parquet")
            .option("path", path).option("checkpointLocation", layout.checkpoint("metrics")))


def running_metrics_writer(spark: SparkSession, layout: Layout, path: str) -> DataStreamWriter:
    """Running per-minute metrics (update mode): every window touched by a
    micro-batch, with its values so far, stored once per batch; the latest
    row of each window holds its current values, closed or not."""
    def write(updates: DataFrame, batch_id: int) -> None:
        batches.write_once(updates.sparkSession, updates, path, batch_id)
    return (hazard_minute_metrics(spark, layout).writeStream.outputMode("update")
            .foreachBatch(write).option("checkpointLocation", layout.checkpoint("metrics_running")))


def latest_values(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The latest update of every window key from a batch-folder update log."""
    rest = [c for c in updates.columns if c not in keys + [batches.BATCH_COLUMN]]
    return (updates.groupBy(*keys)
                   .agg(F.max_by(F.struct(*rest), F.col(batches.BATCH_COLUMN)).alias("_v"))
                   .select(*keys, "_v.*"))


def alerts_writer(spark: SparkSession, layout: Layout, rules: DataFrame, path: str,
                  cooldown_seconds: float = 60.0) -> DataStreamWriter:
    """Threshold alerts of the processed events, rate limited with
    checkpointed per-key state."""
    processed = processed_stream(spark, layout)
    candidates = alert_ops.threshold_alerts(processed, rules)
    limited = state.cooldown_stream(candidates, cooldown_seconds)
    return (limited.writeStream.outputMode("append").format("parquet")
            .option("path", path).option("checkpointLocation", layout.checkpoint("alerts")))


def json_writer(spark: SparkSession, layout: Layout, path: str) -> DataStreamWriter:
    processed = processed_stream(spark, layout)
    return sinks.json_lines_writer(processed, path, layout.checkpoint("json"))


def archive_writer(spark: SparkSession, layout: Layout, path: str) -> DataStreamWriter:
    processed = processed_stream(spark, layout)
    return sinks.archive_writer(processed, path, layout.checkpoint("archive"))


def routed_writer(spark: SparkSession, layout: Layout, sink_name: str, target: str,
                  table: str = "hazard_events", transport: Transport | None = None) -> tuple[str, DataStreamWriter]:
    """The writer of the sink named in configuration (case ignored; unknown
    names fall back to the console). The wide-column kind delivers through
    ``transport`` and keeps the record of its deliveries under ``target``."""
    kind = sinks.sink_kind(sink_name)
    processed = processed_stream(spark, layout)
    checkpoint = layout.checkpoint(f"route_{kind}")
    if kind == "json":
        return kind, sinks.json_lines_writer(processed, target, checkpoint)
    if kind == "parquet":
        return kind, sinks.archive_writer(processed, target, checkpoint)
    if kind == "hbase_rest":
        if transport is None:
            raise ValueError("the wide-column sink needs a transport, such as http_post_transport(url)")
        return kind, delivery_writer(processed, transport, target, checkpoint, table)
    return kind, (processed.writeStream.format("console").option("truncate", "false")
                  .option("numRows", "20").option("checkpointLocation", checkpoint))


def delivery_writer(events: DataFrame, transport: Transport, path: str, checkpoint: str,
                    table: str = "hazard_events") -> DataStreamWriter:
    """Write a stream of processed events to a wide-column store through
    ``transport``; ``path`` gets the record of each micro-batch."""
    return (delivery.wide_column_requests(events, table).writeStream
            .foreachBatch(lambda batch, batch_id: recorded(batch, transport, path, batch_id))
            .option("checkpointLocation", checkpoint))


def recorded(requests: DataFrame, transport: Transport, path: str, batch_id: int) -> None:
    """Deliver one micro-batch, unless ``path`` holds its record already.

    The record is published once, after the last reply. A restart finds it
    and posts nothing of that batch again; only a batch cut short before its
    record is posted anew, and it counts once.
    """
    if not batches.is_written(requests.sparkSession, path, batch_id):
        batches.write_once(requests.sparkSession, delivery.deliver(requests, transport), path, batch_id)
