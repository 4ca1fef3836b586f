"""Topic records: reading envelopes and decoding their JSON payloads.

A topic record has the Kafka source layout (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``). The same
decoders serve a batch read of stored records, a Kafka stream and a file
stream of landed records, because they only use the envelope columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlake import schemas
from hazardlake.functions.times import parse_event_time

QUAKE_TOPIC = "earthquake-events"
FIRE_TOPIC = "fire-events"
CORRUPT = "_corrupt_record"


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic`` as a stream (needs the Kafka connector).

    ``max_offsets_per_trigger`` caps each micro-batch; ``failOnDataLoss`` is
    off so that expired offsets do not stop a long-running job.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_envelope_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream stored topic records (Parquet files in the Kafka layout)."""
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def payload_text(value: Column) -> Column:
    """Record bytes as UTF-8 text, unchanged."""
    return value.cast("string")


def raw_messages(records: DataFrame) -> DataFrame:
    """Every record as plain text, without any schema."""
    return records.select("partition", "offset", payload_text(F.col("value")).alias("message"))


def _decoded(records: DataFrame, schema: T.StructType, carry: Sequence[str] = ()) -> DataFrame:
    """Payload fields next to the envelope's lineage columns.

    Unknown fields are ignored; a field of the wrong JSON kind is null while
    its siblings survive; a payload that is not a JSON object gives nulls.
    ``carry`` names envelope columns to keep.

    The parse sits inside a one-element ``explode``: predicates on decoded
    fields cannot be pushed below a generator, so each payload is parsed
    exactly once however many fields later filters use (pushed below a plain
    projection, every referenced field would re-parse the text).
    """
    parsed = F.from_json(payload_text(F.col("value")), schema)
    return records.select(
        *carry,
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        payload_text(F.col("value")).alias("_text"),
        F.explode(F.array(parsed)).alias("m"))


def _number(name: str) -> Column:
    """A numeric payload field; only a JSON number counts.

    The parser reads quoted ``"NaN"`` or ``"Infinity"`` as numbers; a value
    that is not finite is therefore kept only when the field is not quoted
    in the payload (bare ``NaN`` tokens stay NaN). Finite quoted numbers are
    already null.
    """
    v = F.col(f"m.{name}")
    quoted = F.col("_text").rlike(f'"{name}"\\s*:\\s*"')
    non_finite = F.isnan(v) | (F.abs(v) == float("inf"))
    return F.when(non_finite & quoted, F.lit(None).cast("double")).otherwise(v).alias(name)


def decode_quakes(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Quake records with text fields, numeric magnitude and position, and a
    parsed ``event_time``; broken payloads are kept as all-null rows."""
    d = _decoded(records, schemas.QUAKE_MESSAGE, keep)
    return d.select(
        "partition", "offset",
        *[_number(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f"m.{f.name}").alias(f.name)
          for f in schemas.QUAKE_MESSAGE.fields],
        parse_event_time(F.col("m.time")).alias("event_time"),
        "kafka_timestamp", *keep)


def decode_quakes_strict(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Quake records against the strict schema: ``time`` is a timestamp."""
    d = _decoded(records, schemas.QUAKE_STRICT, keep)
    rest = [f.name for f in schemas.QUAKE_STRICT.fields if f.name not in ("id", "time")]
    return d.select(
        F.col("m.id").alias("id"),
        parse_event_time(F.col("m.time")).alias("time"),
        *[_number(c) if c in ("magnitude", "latitude", "longitude") else F.col(f"m.{c}").alias(c) for c in rest],
        "kafka_timestamp", "partition", "offset", *keep)


def decode_fires(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fire records against the strict fire schema; ``time`` is a timestamp.

    The producer sends coordinates as quoted text, which the numeric schema
    reads as null.
    """
    d = _decoded(records, schemas.FIRE_STRICT, keep)
    return d.select(
        F.col("m.id").alias("id"),
        parse_event_time(F.col("m.time")).alias("time"),
        _number("frp"), F.col("m.city").alias("city"), F.col("m.country").alias("country"),
        _number("latitude"), _number("longitude"),
        "kafka_timestamp", "partition", "offset", *keep)


def decode_ids(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``topic``, the envelope columns ``keep``, ``id`` and ``payload_ok`` (the payload is a JSON object,
    NaN tokens allowed) of every record, from one parse. Any JSON value fits
    a text field, so the parser flags a record only when it is not an
    object."""
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(payload_text(F.col("value")), schema, {"columnNameOfCorruptRecord": CORRUPT})
    d = records.select("topic", *keep, F.explode(F.array(parsed)).alias("m"))
    return d.select("topic", *keep, F.col("m.id").alias("id"),
                    (F.col("m").isNotNull() & F.col(f"m.{CORRUPT}").isNull()).alias("payload_ok"))
