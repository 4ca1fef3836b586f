"""Strict hazard jobs over both topics.

Strict processing validates before it deduplicates, so a valid revision may
follow an invalid original. Position comes from the id's first two tokens
when both parse (fire ids carry them), else from the payload. Missing or
``Unknown`` place names are filled from the gazetteer. Downstream jobs
(severity counts, per-minute metrics, threshold and rate-limited alerts,
the quarantine of rejected records, topic quality counts) build on the same
operators.

Every job takes ``(spark, tables_dir)`` and reads the tables it names from
that folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions import grading
from hazardlake.functions.places import place_city, place_country
from hazardlake.operators import alerts, dedup, events, geocode, metrics
from hazardlake.session import read_table, use_utc
from hazardlake.sources import topics

HAZARD_METRIC_COLUMNS = metrics.METRIC_COLUMNS


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def valid_quakes(records: DataFrame) -> DataFrame:
    """Decoded quake records with an id, resolved position, passing the rules."""
    decoded = events.resolve_position(events.require_id(topics.decode_quakes_strict(records)))
    return decoded.where(events.quake_is_valid(decoded))


def valid_fires(records: DataFrame) -> DataFrame:
    """Decoded fire records with an id, resolved position, passing the rules."""
    decoded = events.resolve_position(events.require_id(topics.decode_fires(records)))
    return decoded.where(events.fire_is_valid(decoded))


def process_quakes(records: DataFrame, gazetteer: DataFrame,
                   processed_time: Column | None = None,
                   max_km: float = geocode.DEFAULT_MAX_KM,
                   locator: geocode.Locator | None = None) -> DataFrame:
    """Quake records -> validated, first valid arrival, graded, located."""
    return grade_quakes(dedup.first_arrival(valid_quakes(records)), locator or geocode.Locator(gazetteer, max_km), processed_time)


def grade_quakes(firsts: DataFrame, locator: geocode.Locator, processed_time: Column | None = None) -> DataFrame:
    """Valid quakes, one per id, as processed events."""
    graded = firsts.withColumns({
        "type": F.lit(events.EARTHQUAKE),
        "processed_time": processed_time if processed_time is not None else F.current_timestamp(),
        "city": place_city(F.col("place")),
        "country": place_country(F.col("place")),
        "severity": grading.severity(F.col("magnitude"), grading.QUAKE_BANDS),
    })
    located = events.fill_location(locator.locate(graded))
    return events.align_processed(located)


def process_fires(records: DataFrame, gazetteer: DataFrame,
                  processed_time: Column | None = None,
                  max_km: float = geocode.DEFAULT_MAX_KM,
                  locator: geocode.Locator | None = None) -> DataFrame:
    """Fire records -> validated, first valid arrival, graded, located."""
    return grade_fires(dedup.first_arrival(valid_fires(records)), locator or geocode.Locator(gazetteer, max_km), processed_time)


def grade_fires(firsts: DataFrame, locator: geocode.Locator, processed_time: Column | None = None) -> DataFrame:
    """Valid fires, one per id, as processed events."""
    graded = firsts.withColumns({
        "type": F.lit(events.FIRE),
        "processed_time": processed_time if processed_time is not None else F.current_timestamp(),
        "severity": grading.severity(F.col("frp"), grading.FIRE_BANDS),
    })
    located = events.fill_location(locator.locate(graded))
    return events.align_processed(located)


def decode_fire_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fire record with an id, decoded against the strict fire schema,
    with broker time, partition and offset; repeated messages stay."""
    (records,) = _tables(spark, tables_dir, "fire_messages")
    return events.require_id(topics.decode_fires(records))


def strict_quakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, located, graded quakes; first valid arrival per id."""
    records, gaz = _tables(spark, tables_dir, "quake_messages", "gazetteer")
    return process_quakes(records, gaz)


def strict_fires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, located, graded fires; first valid arrival per id."""
    records, gaz = _tables(spark, tables_dir, "fire_messages", "gazetteer")
    return process_fires(records, gaz)


def processed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed events of both hazards in one schema, keyed by (type, id)."""
    quakes, fires, gaz = _tables(spark, tables_dir, "quake_messages", "fire_messages", "gazetteer")
    locator = geocode.Locator(gaz)
    return (process_quakes(quakes, gaz, locator=locator)
            .unionByName(process_fires(fires, gaz, locator=locator)))


def severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of processed events per hazard and severity."""
    return (processed_events(spark, tables_dir)
            .groupBy(F.col("type").alias("event_type"), "severity")
            .agg(F.count(F.lit(1)).alias("events")))


def quake_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute count, mean and max magnitude of processed quakes by severity."""
    return metrics.severity_metrics(strict_quakes(spark, tables_dir), events.EARTHQUAKE).drop(
        "avg_frp", "max_frp")


def fire_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute count, mean and max frp of processed fires by severity."""
    return metrics.severity_metrics(strict_fires(spark, tables_dir), events.FIRE)


def hazard_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute metrics of both hazards, matched by column name."""
    quakes, fires, gaz = _tables(spark, tables_dir, "quake_messages", "fire_messages", "gazetteer")
    locator = geocode.Locator(gaz)
    q = metrics.severity_metrics(process_quakes(quakes, gaz, locator=locator), events.EARTHQUAKE)
    f = metrics.severity_metrics(process_fires(fires, gaz, locator=locator), events.FIRE)
    return q.unionByName(f).select(*HAZARD_METRIC_COLUMNS)


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed events that reach their hazard and severity threshold."""
    (rules,) = _tables(spark, tables_dir, "alert_rules")
    return alerts.threshold_alerts(processed_events(spark, tables_dir), rules)


def hazard_alerts(spark: SparkSession, tables_dir: str, cooldown_seconds: float = 60.0) -> DataFrame:
    """Threshold alerts thinned to one per hazard and severity per cooldown."""
    return alerts.cooldown(threshold_alerts(spark, tables_dir), cooldown_seconds)


def hazard_alerts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate-limited hazard alerts with a one-hour cooldown."""
    return hazard_alerts(spark, tables_dir, 3600.0)


def rejected_records(records: DataFrame, event_type: str) -> DataFrame:
    """Records that strict processing rejects, with the first rule they fail:
    ``no_id``, ``bad_coordinates``, then ``bad_magnitude`` or ``bad_frp``."""
    decode = topics.decode_quakes_strict if event_type == events.EARTHQUAKE else topics.decode_fires
    decoded = decode(records, keep=("topic",))
    resolved = events.resolve_position(decoded)
    return (resolved.withColumn("reason", events.rejection_reason(event_type))
                    .where(F.col("reason").isNotNull())
                    .select("topic", "partition", "offset",
                            F.when(F.col("reason") != "no_id", F.col("id")).alias("id"), "reason"))


def rejected_event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record strict processing rejects, with its first failing rule."""
    quakes, fires = _tables(spark, tables_dir, "quake_messages", "fire_messages")
    return rejected_records(quakes, events.EARTHQUAKE).unionByName(rejected_records(fires, events.FIRE))


def topic_quality(records: DataFrame) -> DataFrame:
    """Per topic: records, undecodable payloads, missing ids, distinct ids and
    repeated sends (records with an id that are not its first arrival).

    ``records = undecodable + missing_id + distinct_ids + repeated``. Two
    aggregations: per (topic, id) first, which collapses repeats map-side,
    then per topic.
    """
    flagged = topics.decode_ids(records)
    per_id = (flagged.groupBy("topic", "payload_ok", "id")
                     .agg(F.count(F.lit(1)).alias("n")))
    ok = F.col("payload_ok")
    return (per_id.groupBy("topic").agg(
                F.sum("n").alias("records"),
                F.sum(F.when(~ok, F.col("n")).otherwise(0)).alias("undecodable"),
                F.sum(F.when(ok & F.col("id").isNull(), F.col("n")).otherwise(0)).alias("missing_id"),
                F.count(F.when(ok & F.col("id").isNotNull(), F.lit(1))).alias("distinct_ids"),
                F.sum(F.when(ok & F.col("id").isNotNull(), F.col("n") - 1).otherwise(0)).alias("repeated"))
            .select("topic", *[F.col(c).cast("long").alias(c) for c in
                               ["records", "undecodable", "missing_id", "distinct_ids", "repeated"]]))


def topic_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message quality summary of both hazard topics."""
    quakes, fires = _tables(spark, tables_dir, "quake_messages", "fire_messages")
    return topic_quality(quakes.unionByName(fires))


# Jobs of this module that take (spark, tables_dir), for the command line.
JOBS = (
    "decode_fire_messages",
    "strict_quakes",
    "strict_fires",
    "processed_events",
    "severity_counts",
    "quake_metrics",
    "fire_metrics",
    "hazard_metrics",
    "threshold_alerts",
    "hazard_alerts",
    "hazard_alerts_hourly",
    "rejected_event_quarantine",
    "topic_quality_counts",
)
