"""The quake job's four collections in a document store.

The store is a Spark format with its options, so the same job writes to a
document database whose connector is on the classpath (``mongodb``, with its
connection options) or to the shared-folder store of
:mod:`hazardlake.sources.documents`. Each collection is written by its own
query with its own checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hazardlake.plans.lenient import MAGNITUDE_ALERT_ABOVE
from hazardlake.session import job_dir, use_utc
from hazardlake.sources import documents, topics
from hazardlake.streaming import batches, consumers
from hazardlake.streaming.jobs import METRICS_TRIGGER, RAW_COLUMNS, run, table_stream
from hazardlake.streaming.processing import LENIENT_STORED, Layout, LenientBatch, lenient_updates

RAW, PROCESSED, ALERTS, AGGREGATES = "earthquake-fire-raw", "earthquake-processed", "earthquake-alerts", "earthquake-rolling-aggregates"


@dataclass(frozen=True)
class Store:
    """A document store: a Spark format and its options."""
    format: str
    options: dict[str, str] = field(default_factory=dict)

    def writer(self, rows: DataFrame, collection: str, checkpoint: str) -> DataStreamWriter:
        """Append a stream to a collection, micro-batch by micro-batch."""
        return (rows.writeStream.format(self.format).options(**self.options).option("collection", collection)
                .option("checkpointLocation", checkpoint))

    def read(self, spark: SparkSession, collection: str, schema) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).option("collection", collection).schema(schema).load()


def collections(spark: SparkSession, records: DataFrame, layout: Layout) -> dict[str, DataFrame]:
    """The streams of the four collections, by name."""
    processed = consumers.processed_stream(spark, layout, LENIENT_STORED)
    return {RAW: topics.decode_quakes(records).select(*RAW_COLUMNS),
            PROCESSED: processed,
            ALERTS: processed.where(F.col("magnitude") > MAGNITUDE_ALERT_ABOVE),
            AGGREGATES: consumers.hourly_windows(spark, layout)}


def start_collections(spark: SparkSession, records: DataFrame, root: str, store: Store, once: bool = True) -> dict[str, DataFrame]:
    """Process quake records and keep all four collections in ``store``; returns their streams, whose schemas they have."""
    use_utc(spark)
    layout = Layout(root)
    batches.create_root(spark, layout.processed)
    first = lenient_updates(records).writeStream.outputMode("update").foreachBatch(LenientBatch(layout))
    run(first.option("checkpointLocation", layout.checkpoint("processing")), "lenient_processing", once)
    streams = collections(spark, records, layout)
    for name, rows in streams.items():
        run(store.writer(rows, name, layout.checkpoint(name)), name, once, METRICS_TRIGGER)
    return streams


def quake_document_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the quake topic into the store's collections and read all documents back."""
    documents.register(spark)
    root = job_dir(spark, "quake_document_store")
    store = Store("documents", {"path": f"{root}/store"})
    streams = start_collections(spark, table_stream(spark, tables_dir, "quake_messages"), f"{root}/job", store)
    found = None
    for name, rows in streams.items():
        stored = store.read(spark, name, rows.schema).withColumn("collection", F.lit(name))
        found = stored if found is None else found.unionByName(stored, allowMissingColumns=True)
    return found.select("collection", "id", "event_time", "place", "magnitude", "severity", "window_start", "avg_magnitude", "count")


# Jobs of this module that take (spark, tables_dir), for the command line.
JOBS = ("quake_document_store",)
