"""Jobs that look back: the rebuilt event table and the review of alerts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hazardlake.operators import fire_rows
from hazardlake.plans import reviews, strict
from hazardlake.session import read_table
from hazardlake.sources import feeds, topics
from tests.test_streams import rows


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def sent_in_order(messages, columns, order, topic):
    """Topic records of ``messages``, whose broker times follow ``order``."""
    body = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary").alias("value")
    at = F.row_number().over(Window.orderBy(*order)).cast("long")
    return messages.select(F.lit(None).cast("binary").alias("key"), body, F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                           at.alias("offset"), F.timestamp_seconds(at).alias("timestamp"))


def test_rebuilt_events_equal_sending_every_landed_message(spark, tables):
    gazetteer = read_table(spark, tables, "gazetteer")
    features = feeds.feature_rows(read_table(spark, tables, "quake_snapshots"))
    fields = ["id", "time", "magnitude", "place", "url", "type", "status", "magType", "latitude", "longitude"]
    quakes = strict.process_quakes(sent_in_order(features, fields, ["fetched_at", "file_name", "pos"], topics.QUAKE_TOPIC), gazetteer)
    lines = fire_rows.with_acquisition(read_table(spark, tables, "fire_rows"))
    lines = lines.where(fire_rows.passes_line_rules(lines))
    sent = lines.select("snapshot", "line_no", "latitude", "longitude", fire_rows.frp_value(F.col("frp")).alias("frp"),
                        F.date_format("acq_ts", "yyyy-MM-dd HH:mm:ss").alias("time"),
                        fire_rows.detection_id(*[F.col(c) for c in ("latitude", "longitude", "acq_date", "acq_time")]).alias("id"))
    fires = strict.process_fires(sent_in_order(sent, ["id", "time", "latitude", "longitude", "frp"], ["snapshot", "line_no"], topics.FIRE_TOPIC), gazetteer)
    found = reviews.feed_history_rebuild(spark, tables)
    assert found.columns == ["id", "time", "magnitude", "place", "url", "status", "magType", "latitude", "longitude", "type", "city", "country", "severity", "frp"]
    assert rows(found) == rows(quakes.unionByName(fires).select(*found.columns))


def test_alerts_are_reviewed_by_all_reports(spark, tables):
    reports = {}
    for r in topics.decode_quakes_strict(read_table(spark, tables, "quake_messages")).collect():
        reports.setdefault(r.id, []).append(((r.kafka_timestamp, r.partition, r.offset), r.status, r.magnitude))
    limits = {r.severity: r.threshold for r in read_table(spark, tables, "alert_rules").collect() if r.event_type == "earthquake"}
    wanted = []
    for a in strict.hazard_alerts(spark, tables).where("event_type = 'earthquake'").collect():
        found = sorted(reports[a.id])
        magnitude = [m for _, _, m in found if m is not None and 0 <= m <= 10][-1]
        severity = "Low" if magnitude < 4 else "Moderate" if magnitude < 6 else "High" if magnitude < 7 else "Extreme"
        outcome = "withdrawn" if found[-1][1] == "deleted" else "confirmed" if magnitude >= limits.get(severity, 99) else "lowered"
        wanted.append((a.id, a.time, a.severity, a.value, len(found), found[-1][1], magnitude, severity, outcome))
    assert sorted(map(tuple, reviews.revised_alert_review(spark, tables).collect()), key=repr) == sorted(wanted, key=repr)


def test_only_reports_of_alerted_quakes_are_shuffled(spark, tables):
    alerted = spark.createDataFrame([("x",)], "id string")
    records = read_table(spark, tables, "quake_messages")
    few = reviews.later_reports(alerted, records)._jdf.queryExecution().executedPlan().toString()
    many = reviews.later_reports(alerted, records, broadcast_ids=0)
    assert "BroadcastHashJoin" in few and many.count() == 0


def test_fire_positions_are_parsed_once_whatever_rules_use_them(spark, tables):
    tabs = [read_table(spark, tables, n) for n in ("quake_snapshots", "fire_rows", "gazetteer")]
    plan = reviews.events_from_feeds(*tabs)._jdf.queryExecution().optimizedPlan().toString()
    rules = [line for line in plan.splitlines() if "Filter" in line and "frp" in line]
    assert rules and not any("split(" in line for line in rules)
