"""Processing queries: topic records to processed collections.

Cross-batch dedup is a streaming aggregation keyed on the event key:
``min_by(row, arrival order)`` holds the first arrival of every key in the
state store, with a partial aggregation before the shuffle (a hot key costs
one partial row per task) and state lookups proportional to the micro-batch,
not to the history. Each record is stamped with its micro-batch's time
before the aggregation, so the update-mode output tells which keys this
batch saw first: their first and last stamps are equal. Only those are
enriched (with the same operators as the batch jobs, so a stream gives
exactly what the batch job gives) and written.

Every batch's output goes to its own folder, once (see :mod:`batches`), so a
replayed micro-batch changes nothing. The folder also holds one *mark* row
per hazard: the latest event time of every decoded record with an id,
before validation. Consumers that window the processed events read rows and
marks from that one folder, so their watermark follows everything the topic
delivered and can never run ahead of rows still to be read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlake import schemas
from hazardlake.functions import grading
from hazardlake.functions.places import place_city, place_country
from hazardlake.operators import events, geocode
from hazardlake.operators.dedup import ARRIVAL_ORDER, first_arrival
from hazardlake.sources import topics
from hazardlake.streaming import batches
from hazardlake.streaming.keyed_table import KeyedTable

MARK = "_mark"
SEEN = "_seen"
VALID = "_valid"

LENIENT_STORED = T.StructType(schemas.LENIENT_EVENT.fields + [T.StructField(MARK, T.BooleanType())])
PROCESSED_STORED = T.StructType(schemas.PROCESSED_EVENT.fields + [T.StructField(MARK, T.BooleanType())])


@dataclass(frozen=True)
class Layout:
    """Folders of one job's outputs under ``root``."""
    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def first_arrivals(decoded: DataFrame, keys: Sequence[str], time_col: str,
                   valid_col: str | None = None) -> DataFrame:
    """Per key: ``first`` (the first arrival as a struct; with ``valid_col``
    the first arrival whose flag is true), ``first_seen`` / ``last_seen``
    batch stamps (first_seen counts valid rows only) and ``latest_time``, the
    latest event time of any record of the key."""
    keys = list(keys)
    rest = [c for c in decoded.columns if c not in keys and c != valid_col]
    order = F.struct(*ARRIVAL_ORDER)
    seen = F.col(SEEN)
    if valid_col is not None:
        order = F.when(F.col(valid_col), order)
        seen_valid = F.when(F.col(valid_col), seen)
    else:
        seen_valid = seen
    stamped = decoded.withColumn(SEEN, F.current_timestamp())
    return stamped.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), order).alias("first"),
        F.min(seen_valid).alias("first_seen"),
        F.max(seen).alias("last_seen"),
        F.max(time_col).alias("latest_time"))


def newly_seen(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys this micro-batch saw first (first and last stamps equal)."""
    return updates.where(F.col("first_seen") == F.col("last_seen")).select(*keys, "first.*")


def mark_rows(updates: DataFrame, stored: T.StructType, time_col: str,
              type_of: Column | None = None) -> DataFrame:
    """One mark per hazard: the latest event time among this batch's keys."""
    grouped = updates.groupBy(type_of.alias("type")) if type_of is not None else updates.groupBy()
    latest = grouped.agg(F.max("latest_time").alias(time_col))
    cols = []
    for f in stored.fields:
        if f.name == time_col:
            cols.append(F.col(time_col).cast(f.dataType).alias(f.name))
        elif f.name == "type" and type_of is not None:
            cols.append(F.col("type"))
        elif f.name == MARK:
            cols.append(F.lit(True).alias(MARK))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return latest.select(*cols)


# --- lenient quake job -----------------------------------------------------

def lenient_updates(records: DataFrame) -> DataFrame:
    """Stream of per-id first arrivals of the quake topic (update mode)."""
    decoded = events.require_id(topics.decode_quakes(records))
    return first_arrivals(decoded, ["id"], "event_time")


class LenientBatch:
    """``foreachBatch`` body: enrich the ids first seen in this batch and
    write them with the batch's mark; alert on magnitude above 5."""

    def __init__(self, layout: Layout, alert_above: float = 5.0):
        self.layout = layout
        self.alert_above = alert_above

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        new = events.lenient_enrich(newly_seen(updates, ["id"])).withColumn(MARK, F.lit(False))
        marks = mark_rows(updates, LENIENT_STORED, "event_time")
        batches.write_once(spark, new.unionByName(marks), self.layout.processed, batch_id)
        stored = spark.read.schema(LENIENT_STORED).parquet(batches.batch_path(self.layout.processed, batch_id))
        alerts = stored.where(~F.col(MARK) & (F.col("magnitude") > self.alert_above)).drop(MARK)
        batches.write_once(spark, alerts, self.layout.alerts, batch_id)


# --- strict hazard job -------------------------------------------------------

STRICT_KEYS = ["type", "id"]


# Both topics as streams of their own, quakes and fires, so that each record is read once.
Topics = tuple[DataFrame, DataFrame]


def strict_candidates(records: Topics) -> DataFrame:
    """Both topics decoded into one schema with a ``_valid`` rule flag and
    the resolved position; rows without an id are dropped."""
    quakes = events.resolve_position(events.require_id(topics.decode_quakes_strict(records[0])))
    fires = events.resolve_position(events.require_id(topics.decode_fires(records[1])))
    q = quakes.select(F.lit(events.EARTHQUAKE).alias("type"), "*",
                      events.quake_is_valid(quakes).alias(VALID))
    f = fires.select(F.lit(events.FIRE).alias("type"), "*", events.fire_is_valid(fires).alias(VALID))
    return q.unionByName(f, allowMissingColumns=True)


def strict_updates(records: Topics) -> DataFrame:
    """Stream of per-(type, id) first valid arrivals (update mode), observed
    so that each micro-batch reports rows read and kept per topic."""
    quakes, fires = (stream.observe(f"{name}_read", F.count(F.lit(1)).alias("rows"))
                     for name, stream in zip(("quake", "fire"), records))
    cands = strict_candidates((quakes, fires)).observe(
        "kept",
        F.count_if(F.col(VALID) & (F.col("type") == events.EARTHQUAKE)).alias("quake"),
        F.count_if(F.col(VALID) & (F.col("type") == events.FIRE)).alias("fire"))
    return first_arrivals(cands, STRICT_KEYS, "time", valid_col=VALID)


def grade_and_locate(firsts: DataFrame, locator: geocode.Locator) -> DataFrame:
    """First valid arrivals of both hazards -> processed events: severity by
    hazard, city and country (quakes from the place text), missing or
    ``Unknown`` names filled from the gazetteer."""
    is_quake = F.col("type") == events.EARTHQUAKE
    graded = firsts.withColumns({
        "processed_time": F.current_timestamp(),
        "city": F.when(is_quake, place_city(F.col("place"))).otherwise(F.col("city")),
        "country": F.when(is_quake, place_country(F.col("place"))).otherwise(F.col("country")),
        "severity": F.when(is_quake, grading.severity(F.col("magnitude"), grading.QUAKE_BANDS))
                     .otherwise(grading.severity(F.col("frp"), grading.FIRE_BANDS)),
    })
    located = events.fill_location(locator.locate(graded))
    return events.align_processed(located)


class StrictBatch:
    """``foreachBatch`` body: grade and locate the (type, id) keys first
    validly seen in this batch and write them with the batch's marks."""

    def __init__(self, layout: Layout, gazetteer: DataFrame, max_km: float = geocode.DEFAULT_MAX_KM):
        self.layout = layout
        self.locator = geocode.Locator(gazetteer, max_km, keep=True)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        new = grade_and_locate(newly_seen(updates, STRICT_KEYS), self.locator).withColumn(MARK, F.lit(False))
        marks = mark_rows(updates, PROCESSED_STORED, "time", F.col("type"))
        batches.write_once(spark, new.unionByName(marks), self.layout.processed, batch_id)


class UpsertBatch:
    """``foreachBatch`` body: the first valid arrivals among this batch's
    candidates, graded and located, merged into the keyed table."""

    def __init__(self, table: KeyedTable, gazetteer: DataFrame, max_km: float = geocode.DEFAULT_MAX_KM):
        self.table = table
        self.locator = geocode.Locator(gazetteer, max_km, keep=True)

    def __call__(self, candidates: DataFrame, batch_id: int) -> None:
        firsts = first_arrival(candidates.where(F.col(VALID)).drop(VALID), STRICT_KEYS)
        self.table.merge(grade_and_locate(firsts, self.locator), batch_id)


def batch_counts(progress: Sequence, written: DataFrame, quake_topic: str = topics.QUAKE_TOPIC,
                 fire_topic: str = topics.FIRE_TOPIC) -> DataFrame:
    """Rows read, kept after validation and written per micro-batch and
    topic, from the query's observed metrics and the rows it stored;
    batches that read nothing are skipped."""
    rows = []
    for p in progress:
        if p.numInputRows == 0:
            continue
        # A topic without new records in a batch reports nothing.
        metrics = p.observedMetrics
        kept = metrics.get("kept")
        for topic, name in ((quake_topic, "quake"), (fire_topic, "fire")):
            read = metrics.get(f"{name}_read")
            rows.append((p.batchId, topic, read["rows"] if read else 0, kept[name] if kept else 0))
    spark = written.sparkSession
    counts = spark.createDataFrame(rows, "batch long, topic string, rows_read long, rows_kept long")
    topic_of = F.when(F.col("type") == events.EARTHQUAKE, F.lit(quake_topic)).otherwise(F.lit(fire_topic))
    per_batch = (written.groupBy(F.col(batches.BATCH_COLUMN).alias("batch"), topic_of.alias("topic"))
                        .agg(F.count(F.lit(1)).alias("rows_written")))
    return (counts.join(per_batch, ["batch", "topic"], "left")
                  .select("batch", "topic", "rows_read", "rows_kept",
                          F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written")))
