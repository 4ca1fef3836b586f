"""Feed ingest streams: landed feed files to messages on a topic.

The feed producers poll external services and land what they fetch as
files; these streams pick the files up (each file once, also across
restarts, through the file source's checkpointed log), turn them into hazard
messages and publish the messages as keyless JSON records.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hazardlake import schemas
from hazardlake.operators import fire_rows, geocode
from hazardlake.sources import feeds


def message_records(messages: DataFrame, topic: str, columns: list[str] | None = None) -> DataFrame:
    """Messages as topic records: ``value`` is the row as a JSON object with
    null fields written as null, ``key`` is absent (null)."""
    cols = columns or messages.columns
    value = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return messages.select(F.lit(None).cast("binary").alias("key"),
                           F.encode(value, "UTF-8").alias("value"),
                           F.lit(topic).alias("topic"))


def kafka_writer(records: DataFrame, bootstrap_servers: str, checkpoint: str) -> DataStreamWriter:
    """Publish topic records to a broker (needs the Kafka connector)."""
    return (records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint))


def topic_folder_writer(records: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Publish topic records to a folder of Parquet files (a stand-in topic
    with the record layout and a publish time), exactly once."""
    stamped = records.withColumn("timestamp", F.current_timestamp())
    return (stamped.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint))


def quake_feed_messages(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of quake messages, one per usable feature of each landed poll
    (overlapping polls repeat quakes on purpose; dedup downstream absorbs
    them)."""
    polls = feeds.read_quake_polls(spark, landing, stream=True, max_files_per_trigger=max_files_per_trigger)
    return feeds.feature_rows(polls).select(*schemas.QUAKE_FEED_MESSAGE_COLUMNS)


def fire_feed_messages(spark: SparkSession, landing: str, gazetteer: DataFrame,
                       as_of: datetime | None = None, minutes: int = 1,
                       max_km: float = geocode.DEFAULT_MAX_KM,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of located fire messages from landed CSV snapshots.

    Lines whose acquisition time and frp parse, acquired at or after
    ``as_of - 3 h - minutes``; ``as_of`` is the micro-batch's time unless a
    fixed one is given (to replay stored snapshots).
    """
    lines = fire_rows.with_acquisition(
        feeds.read_fire_csv(spark, landing, stream=True, max_files_per_trigger=max_files_per_trigger))
    at: Column = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    recent = fire_rows.recent(lines, at, minutes)
    return fire_rows.to_messages(recent.where(fire_rows.passes_line_rules(recent)), gazetteer, max_km)
