"""The streaming jobs, each runnable end to end as ``(spark, tables_dir)``.

The topics are read as streams of stored records (the Kafka source layout
in Parquet); with a broker, :func:`hazardlake.sources.topics.read_kafka`
supplies the same columns. Every run works under a fresh folder below the
cluster's ``spark.checkpoint.dir``: collections, consumer outputs and one
checkpoint per query. The ``availableNow`` trigger drains what is there and
stops, which is how a scheduled run (or a test) uses these jobs; a
long-running deployment starts the same writers with a processing-time
trigger instead (``once=False``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazardlake import schemas
from hazardlake.operators import sinks
from hazardlake.operators.delivery import Transport
from hazardlake.session import job_dir, read_table, use_utc
from hazardlake.sources import collections, topics
from hazardlake.streaming import batches, consumers
from hazardlake.streaming.keyed_table import KeyedTable
from hazardlake.streaming.processing import (LENIENT_STORED, MARK, PROCESSED_STORED, STRICT_KEYS, Layout, LenientBatch,
                                             StrictBatch, Topics, UpsertBatch, batch_counts, lenient_updates,
                                             strict_candidates, strict_updates)
from hazardlake.streaming.progress import ProgressLog
from hazardlake.streaming.replay import Replay

# The raw collection: every decoded record, broken ones included.
RAW_COLUMNS = ["partition", "offset", "id", "time", "magnitude", "place", "url", "type", "status",
               "magType", "event_time"]
EVENT_TRIGGER = "5 seconds"
METRICS_TRIGGER = "60 seconds"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored topic records ``<tables_dir>/<name>.parquet`` as a file stream.

    The bracket glob matches the table whether it is one file or a folder.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run(writer: DataStreamWriter, name: str, once: bool = True,
        trigger: str = EVENT_TRIGGER) -> StreamingQuery:
    """Start a named query: a drain run (``availableNow``, waited for) or a
    long-running one on a processing-time trigger. A session runs one query of
    a name at a time."""
    w = writer.queryName(name)
    q = (w.trigger(availableNow=True) if once else w.trigger(processingTime=trigger)).start()
    if once:
        q.awaitTermination()
    return q


def stored_events(spark: SparkSession, root: str, stored: T.StructType = PROCESSED_STORED) -> DataFrame:
    """A processed collection's events (marks left out)."""
    return batches.read_batches(spark, root, stored).where(~F.col(MARK)).drop(MARK)


# --- lenient quake job -----------------------------------------------------

def start_lenient(spark: SparkSession, records: DataFrame, root: str, once: bool = True) -> Layout:
    """The lenient job: the raw collection (every record, before any filter),
    the processed and alert collections, then hourly statistics as running
    updates and as final windows. Each query has its own checkpoint."""
    use_utc(spark)
    layout = Layout(root)
    batches.create_root(spark, layout.processed)
    raw = (topics.decode_quakes(records).select(*RAW_COLUMNS).writeStream.format("parquet")
           .option("path", layout.raw).option("checkpointLocation", layout.checkpoint("raw")))
    first = (lenient_updates(records).writeStream.outputMode("update")
             .foreachBatch(LenientBatch(layout))
             .option("checkpointLocation", layout.checkpoint("processing")))
    run(raw, "lenient_raw", once)
    run(first, "lenient_processing", once)
    run(consumers.update_windows_writer(spark, layout, f"{root}/hourly_updates"), "hourly_updates", once)
    run(consumers.final_windows_writer(spark, layout, f"{root}/hourly_final"), "hourly_final", once,
        METRICS_TRIGGER)
    return layout


def _lenient_run(spark: SparkSession, tables_dir: str, job: str) -> Layout:
    use_utc(spark)
    return start_lenient(spark, table_stream(spark, tables_dir, "quake_messages"), job_dir(spark, job))


def lenient_quake_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming quake job; returns its processed collection."""
    layout = _lenient_run(spark, tables_dir, "lenient_quake_stream")
    return stored_events(spark, layout.processed, LENIENT_STORED)


def collection_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read back, with a declared schema, the processed collection that the
    streaming quake job appended."""
    layout = _lenient_run(spark, tables_dir, "collection_round_trip")
    docs = collections.read_collection(spark, layout.processed, LENIENT_STORED)
    return docs.where(~F.col(MARK)).select(*schemas.LENIENT_COLUMNS)


def hourly_stats_final_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour windows emitted once, when the two-hour watermark closes them."""
    layout = _lenient_run(spark, tables_dir, "hourly_stats_final_stream")
    return spark.read.parquet(f"{layout.root}/hourly_final")


def topic_replay(spark: SparkSession, tables_dir: str, root: str, hours: int, *names: str) -> Replay:
    return Replay(spark, {name: read_table(spark, tables_dir, name) for name in names}, f"{root}/replay", hours)


def hourly_stats_update_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running hourly statistics: a week of the quake topic arrives at a time,
    the job resumes after each, and every window that new rows reach is
    emitted again with its values so far."""
    use_utc(spark)
    root = job_dir(spark, "hourly_stats_update_stream")
    replay = topic_replay(spark, tables_dir, root, 168, "quake_messages")
    for _ in replay.release():
        start_lenient(spark, replay.stream("quake_messages"), f"{root}/job")
    return spark.read.parquet(f"{root}/job/hourly_updates").withColumnRenamed("batch_id", "update_batch")


def timely(records: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Quake records that a stateful operator keeps under a watermark: each
    record is its own key, so only rows whose event time is at or behind the
    watermark are dropped; rows without an event time pass."""
    return (topics.decode_quakes(records).where(F.col("id").isNotNull())
            .withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["partition", "offset"]))


def first_of_each_id(records: DataFrame) -> DataFrame:
    """Quake dedup on id alone, remembering every id ever seen (no watermark,
    so a returning id is dropped however late it comes)."""
    return topics.decode_quakes(records).where(F.col("id").isNotNull()).dropDuplicates(["id"])


def replayed(spark: SparkSession, replay: Replay, rows: DataFrame, root: str, name: str) -> DataFrame:
    """What the stream ``rows`` puts out while ``replay`` releases its records span by span.

    Every micro-batch opens and commits each partition of the state, so the
    state has no more partitions than the cluster has cores.
    """
    writer = (rows.writeStream.format("parquet").option("path", f"{root}/rows")
              .option("checkpointLocation", f"{root}/_checkpoints/rows"))
    partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(partitions), spark.sparkContext.defaultParallelism)))
    try:  # a query keeps the settings that it was started with
        query = run(writer, name, once=False, trigger="0 seconds")
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)
    try:
        for _ in replay.release():
            query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.parquet(f"{root}/rows")


def late_event_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quake records arriving twelve hours at a time, without those that come
    after the two-hour watermark has passed their event time."""
    use_utc(spark)
    root = job_dir(spark, "late_event_drop")
    replay = topic_replay(spark, tables_dir, root, 12, "quake_messages")
    return replayed(spark, replay, timely(replay.stream("quake_messages")), root, "late_event_drop")


def unbounded_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quake records arriving a day at a time, each id once, however late it
    returns."""
    use_utc(spark)
    root = job_dir(spark, "unbounded_dedup_stream")
    replay = topic_replay(spark, tables_dir, root, 24, "quake_messages")
    return replayed(spark, replay, first_of_each_id(replay.stream("quake_messages")), root, "unbounded_dedup")


# --- strict hazard job -------------------------------------------------------

def both_topics(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> Topics:
    return (table_stream(spark, tables_dir, "quake_messages", max_files_per_trigger),
            table_stream(spark, tables_dir, "fire_messages", max_files_per_trigger))


def start_strict(spark: SparkSession, records: Topics, gazetteer: DataFrame, root: str,
                 once: bool = True, trigger: str = EVENT_TRIGGER) -> tuple[Layout, StreamingQuery]:
    """The strict processing query: both topics into the keyed processed
    collection (first valid arrival per hazard and id), with marks; each
    micro-batch's rows read and kept are observed metrics of the query."""
    use_utc(spark)
    layout = Layout(root)
    batches.create_root(spark, layout.processed)
    writer = (strict_updates(records).writeStream.outputMode("update")
              .foreachBatch(StrictBatch(layout, gazetteer))
              .option("checkpointLocation", layout.checkpoint("processing")))
    return layout, run(writer, "strict_processing", once, trigger)


def counted_strict_run(spark: SparkSession, records: Topics, gazetteer: DataFrame, root: str,
                       replay: Replay | None = None) -> DataFrame:
    """Drain ``records`` through the strict job, span by span if they come from
    a ``replay``; rows read, kept and written of every micro-batch, however
    many there are."""
    log = ProgressLog()
    spark.streams.addListener(log)
    try:
        layout, query = start_strict(spark, records, gazetteer, root, once=replay is None, trigger="0 seconds")
        try:
            for _ in replay.release() if replay else ():
                query.processAllAvailable()
        finally:
            query.stop()
        progress = log.finished(query)
    finally:
        spark.streams.removeListener(log)
    stored = T.StructType(PROCESSED_STORED.fields + [T.StructField(batches.BATCH_COLUMN, T.LongType())])
    return batch_counts(progress, spark.read.schema(stored).parquet(layout.processed).where(~F.col(MARK)))


def _strict_run(spark: SparkSession, tables_dir: str, job: str,
                max_files_per_trigger: int | None = None) -> tuple[Layout, StreamingQuery]:
    use_utc(spark)
    gaz = read_table(spark, tables_dir, "gazetteer")
    return start_strict(spark, both_topics(spark, tables_dir, max_files_per_trigger), gaz, job_dir(spark, job))


def strict_hazard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict job with its side outputs (per-minute metrics, final and
    running, and rate-limited alerts); returns the processed events of both
    hazards. The side outputs are under the run's folder: ``metrics``,
    ``metrics_running`` and ``alerts``."""
    layout, _ = _strict_run(spark, tables_dir, "strict_hazard_stream")
    rules = read_table(spark, tables_dir, "alert_rules")
    run(consumers.metrics_writer(spark, layout, f"{layout.root}/metrics"), "hazard_metrics",
        trigger=METRICS_TRIGGER)
    run(consumers.running_metrics_writer(spark, layout, f"{layout.root}/metrics_running"), "running_metrics",
        trigger=METRICS_TRIGGER)
    run(consumers.alerts_writer(spark, layout, rules, f"{layout.root}/alerts"), "hazard_alerts")
    return stored_events(spark, layout.processed)


def upsert_writer(spark: SparkSession, records: Topics, gazetteer: DataFrame, root: str) -> tuple[KeyedTable, DataStreamWriter]:
    """Both topics merged, micro-batch by micro-batch, into a table keyed by
    hazard and id. The table itself remembers what came first, so the query
    holds no state and its batches may overlap or arrive in any order."""
    table = KeyedTable(spark, f"{root}/events", schemas.PROCESSED_EVENT, STRICT_KEYS)
    writer = (strict_candidates(records).writeStream.foreachBatch(UpsertBatch(table, gazetteer))
              .option("checkpointLocation", f"{root}/_checkpoints/upsert"))
    return table, writer


def processed_events_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed processed table after merging every micro-batch."""
    use_utc(spark)
    gaz = read_table(spark, tables_dir, "gazetteer")
    table, writer = upsert_writer(spark, both_topics(spark, tables_dir), gaz, job_dir(spark, "processed_events_upsert"))
    run(writer, "events_upsert")
    return table.read()


def hazard_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute metrics in append mode; windows close under the slower
    topic's watermark."""
    layout, _ = _strict_run(spark, tables_dir, "hazard_metrics_stream")
    run(consumers.metrics_writer(spark, layout, f"{layout.root}/metrics"), "hazard_metrics",
        trigger=METRICS_TRIGGER)
    return spark.read.parquet(f"{layout.root}/metrics")


def hazard_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate-limited alerts with the last alert time per key held in state."""
    layout, _ = _strict_run(spark, tables_dir, "hazard_alerts_stream")
    rules = read_table(spark, tables_dir, "alert_rules")
    run(consumers.alerts_writer(spark, layout, rules, f"{layout.root}/alerts"), "hazard_alerts")
    return spark.read.parquet(f"{layout.root}/alerts")


def processed_events_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed events appended as JSON lines, read back with the schema."""
    layout, _ = _strict_run(spark, tables_dir, "processed_events_json")
    run(consumers.json_writer(spark, layout, f"{layout.root}/json"), "events_json")
    return sinks.read_json_lines(spark, f"{layout.root}/json")


def event_archive_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed events archived by year, month, day and type, read back."""
    layout, _ = _strict_run(spark, tables_dir, "event_archive_by_day")
    run(consumers.archive_writer(spark, layout, f"{layout.root}/archive"), "events_archive")
    archived = sinks.read_archive(spark, f"{layout.root}/archive")
    return archived.select(*schemas.PROCESSED_COLUMNS, F.col("year").cast("int"),
                           F.col("month").cast("int"), F.col("day").cast("int"))


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, kept after validation and written per micro-batch and topic,
    while both topics arrive two days at a time."""
    use_utc(spark)
    root = job_dir(spark, "stream_batch_counts")
    replay = topic_replay(spark, tables_dir, root, 48, "quake_messages", "fire_messages")
    records = replay.stream("quake_messages"), replay.stream("fire_messages")
    return counted_strict_run(spark, records, read_table(spark, tables_dir, "gazetteer"), f"{root}/job", replay)


def restart_from_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict job, stopped and started again from its checkpoints after
    every two weeks of arrivals; the processed events and alerts are those of
    one uninterrupted run."""
    use_utc(spark)
    gaz = read_table(spark, tables_dir, "gazetteer")
    rules = read_table(spark, tables_dir, "alert_rules")
    root = job_dir(spark, "restart_from_checkpoint")
    replay = topic_replay(spark, tables_dir, root, 336, "quake_messages", "fire_messages")
    layout = Layout(f"{root}/job")
    for _ in replay.release():
        records = replay.stream("quake_messages"), replay.stream("fire_messages")
        start_strict(spark, records, gaz, layout.root)
        run(consumers.alerts_writer(spark, layout, rules, layout.alerts), "hazard_alerts")
    return stored_events(spark, layout.processed)


def routed_sink_write(spark: SparkSession, tables_dir: str, sink_name: str = "Parquet",
                      transport: Transport | None = None) -> DataFrame:
    """Processed events written to the configured sink; returns what the
    sink holds (for the console, the events themselves; for the wide-column
    store, the record of its deliveries)."""
    layout, _ = _strict_run(spark, tables_dir, "routed_sink_write")
    target = f"{layout.root}/routed"
    kind, writer = consumers.routed_writer(spark, layout, sink_name, target, transport=transport)
    run(writer, f"routed_{kind}")
    if kind == "json":
        return sinks.read_json_lines(spark, target)
    if kind == "parquet":
        return sinks.read_archive(spark, target).select(*schemas.PROCESSED_COLUMNS)
    if kind == "hbase_rest":
        return spark.read.parquet(target)
    return stored_events(spark, layout.processed)


# Jobs of this module that take (spark, tables_dir), for the command line.
JOBS = (
    "lenient_quake_stream",
    "collection_round_trip",
    "hourly_stats_final_stream",
    "hourly_stats_update_stream",
    "late_event_drop",
    "unbounded_dedup_stream",
    "strict_hazard_stream",
    "processed_events_upsert",
    "hazard_metrics_stream",
    "hazard_alerts_stream",
    "processed_events_json",
    "event_archive_by_day",
    "stream_batch_counts",
    "restart_from_checkpoint",
    "routed_sink_write",
)
