"""Jobs that compare what was landed, sent and alerted.

They answer what operators of the feeds ask afterwards: which events never
reached a topic, what the processed table would hold if it were built from the
landed files, and which alerts later reports took back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions import grading
from hazardlake.functions.times import parse_event_time
from hazardlake.operators import alerts, dedup, events, fire_rows, geocode
from hazardlake.plans import strict
from hazardlake.session import cut_lineage, job_dir, read_table, use_utc
from hazardlake.sources import feeds, topics

BROADCAST_IDS = 1_000_000


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def landed_fires(lines: DataFrame) -> DataFrame:
    """``id``, ``time``, ``frp``, ``snapshot``, ``line_no`` of every landed line that becomes a fire message."""
    timed = fire_rows.with_acquisition(lines)
    return timed.where(fire_rows.passes_line_rules(timed)).select(
        fire_rows.detection_id(*[F.col(c) for c in ("latitude", "longitude", "acq_date", "acq_time")]).alias("id"),
        F.col("acq_ts").alias("time"), fire_rows.frp_value(F.col("frp")).alias("frp"), "snapshot", "line_no")


def sent_and_landed(landed: dict[str, DataFrame], sent: dict[str, DataFrame]) -> DataFrame:
    """Per hazard and id how often it was landed and sent, and when first.

    Both sides are counted in one aggregation, without a join; an id that
    repeats is reduced to one row per task before the shuffle.
    """
    sides = [ids.select(F.lit(hazard).alias("type"), "id", F.lit(1).alias("landed"), F.lit(0).alias("sent"), F.lit(None).cast("timestamp").alias("at"))
             for hazard, ids in landed.items()]
    sides += [records.select(F.lit(hazard).alias("type"), "id", F.lit(0).alias("landed"), F.lit(1).alias("sent"), F.col("timestamp").alias("at"))
              for hazard, records in sent.items()]
    both = sides[0]
    for side in sides[1:]:
        both = both.unionByName(side)
    status = F.when(F.col("sent") == 0, "not_sent").when(F.col("landed") == 0, "not_landed").otherwise("delivered")
    return (both.where(F.col("id").isNotNull()).groupBy("type", "id")
            .agg(F.sum("landed").alias("landed"), F.sum("sent").alias("sent"), F.min("at").alias("first_sent"))
            .withColumn("status", status))


def feed_topic_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landed events reached their topic; the producer does not wait for delivery, so some never did."""
    polls, lines, quakes, fires = _tables(spark, tables_dir, "quake_snapshots", "fire_rows", "quake_messages", "fire_messages")
    once = landed_fires(lines).dropDuplicates(["snapshot", "line_no"])
    return sent_and_landed({events.EARTHQUAKE: feeds.feature_rows(polls), events.FIRE: once},
                           {events.EARTHQUAKE: topics.decode_ids(quakes, keep=("timestamp",)),
                            events.FIRE: topics.decode_ids(fires, keep=("timestamp",))})


def events_from_feeds(polls: DataFrame, lines: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Processed events of both hazards from landed feed files, by the rules of the topics' strict job.

    The order of landing takes the place of the order of arrival: the poll's
    time, file and position for quakes, snapshot and line for fires.
    """
    locator = geocode.Locator(gazetteer)
    quakes = events.resolve_position(feeds.feature_rows(polls).withColumn("time", parse_event_time(F.col("time"))))
    quakes = dedup.first_arrival(quakes.where(events.quake_is_valid(quakes)), order=["fetched_at", "file_name", "pos"])
    nothing = {c: F.lit(None).cast(kind) for c, kind in (("latitude", "double"), ("longitude", "double"), ("city", "string"), ("country", "string"))}
    # Inside a one-element explode a position is parsed once, however many rules use it.
    placed = events.resolve_position(landed_fires(lines).withColumns(nothing))
    fires = placed.withColumn("at", F.explode(F.array(F.struct("latitude", "longitude")))).withColumns(
        {"latitude": F.col("at.latitude"), "longitude": F.col("at.longitude")}).drop("at")
    fires = dedup.first_arrival(fires.where(events.fire_is_valid(fires)), order=["snapshot", "line_no"])
    found = strict.grade_quakes(quakes, locator).unionByName(strict.grade_fires(fires, locator))
    return found.drop("kafka_timestamp", "partition", "offset", "processed_time")


def feed_history_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of processed events, rebuilt from all landed feed files and written anew."""
    polls, lines, gazetteer = _tables(spark, tables_dir, "quake_snapshots", "fire_rows", "gazetteer")
    path = f"{job_dir(spark, 'feed_history_rebuild')}/events"
    rebuilt = events_from_feeds(polls, lines, gazetteer)
    rebuilt.write.parquet(path)
    return spark.read.schema(rebuilt.schema).parquet(path)


def later_reports(alerted: DataFrame, records: DataFrame, broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """For each alerted quake the number of its reports, and the latest status and valid magnitude.

    Only reports of alerted quakes are shuffled. Up to ``broadcast_ids`` ids
    are sent to the tasks that read the topic; beyond, a join finds them.
    """
    ids = alerted.select("id")
    wanted = F.broadcast(ids) if ids.count() <= broadcast_ids else ids
    reports = topics.decode_quakes_strict(records).join(wanted, "id", "left_semi")
    order, magnitude = F.struct(*dedup.ARRIVAL_ORDER), F.col("magnitude")
    valid = magnitude.between(0.0, 10.0) & ~F.isnan(magnitude)
    return reports.groupBy("id").agg(F.count(F.lit(1)).alias("reports"), F.max_by("status", order).alias("latest_status"),
                                     F.max_by("magnitude", F.when(valid, order)).alias("latest_magnitude"))


def revised_alert_review(spark: SparkSession, tables_dir: str, cooldown_seconds: float = 60.0) -> DataFrame:
    """Earthquake alerts against the quakes' later reports: withdrawn, confirmed or lowered."""
    records, gazetteer, rules = _tables(spark, tables_dir, "quake_messages", "gazetteer", "alert_rules")
    alerted = alerts.threshold_alerts(strict.process_quakes(records, gazetteer), rules)
    alerted = cut_lineage(alerts.cooldown(alerted, cooldown_seconds).select("id", "time", "severity", F.col("value").alias("alerted_magnitude")))
    latest = later_reports(alerted, records).withColumn("latest_severity", grading.severity(F.col("latest_magnitude"), grading.QUAKE_BANDS))
    limits = (rules.where((F.col("event_type") == events.EARTHQUAKE) & (F.col("threshold") > 0)).dropDuplicates(["severity"])
              .select(F.col("severity").alias("latest_severity"), "threshold"))
    outcome = (F.when(F.col("latest_status") == "deleted", "withdrawn")
                .when(F.col("latest_magnitude") >= F.col("threshold"), "confirmed").otherwise("lowered"))
    return (alerted.join(latest, "id").join(limits, "latest_severity", "left")
            .select("id", "time", "severity", "alerted_magnitude", "reports", "latest_status", "latest_magnitude", "latest_severity",
                    outcome.alias("outcome")))


# Jobs of this module that take (spark, tables_dir), for the command line.
JOBS = (
    "feed_topic_audit",
    "feed_history_rebuild",
    "revised_alert_review",
)
