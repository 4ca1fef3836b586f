"""Delivery of alerts and wide-column requests day by day, counted per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hazardlake.operators import alerts as alert_ops
from hazardlake.operators import delivery
from hazardlake.plans import strict
from hazardlake.plans.storage import DEFAULT_TABLE
from hazardlake.session import cut_lineage, job_dir, read_table
from hazardlake.streaming.consumers import recorded
from hazardlake.streaming.jobs import run

REQUEST = "target string, row_key string, path string, payload string, day date"


def release_days(requests: DataFrame, root: str) -> None:
    """Store ``requests`` by ``day``, with one small file per day whose arrival releases it."""
    spark = requests.sparkSession
    requests.write.partitionBy("day").parquet(f"{root}/requests")
    days = spark.read.schema(REQUEST).parquet(f"{root}/requests").groupBy("day").agg(F.count(F.lit(1)).alias("requests"))
    days.coalesce(1).write.partitionBy("day").parquet(f"{root}/days")  # one row per day


def daily_writer(spark: SparkSession, root: str, transport: delivery.Transport) -> DataStreamWriter:
    """Deliver the released days one by one, each day's requests in parallel."""
    days = spark.readStream.schema("requests long, day date").option("maxFilesPerTrigger", "1").parquet(f"{root}/days")

    def deliver_day(released: DataFrame, batch_id: int) -> None:
        chosen = F.lit(False)
        for row in released.select("day").collect():  # a file holds one day
            chosen = chosen | F.col("day").eqNullSafe(F.lit(row.day).cast("date"))
        recorded(spark.read.schema(REQUEST).parquet(f"{root}/requests").where(chosen), transport, f"{root}/delivered", batch_id)

    return days.writeStream.foreachBatch(deliver_day).option("checkpointLocation", f"{root}/_checkpoints/delivered")


def alert_delivery_counts(spark: SparkSession, tables_dir: str, transport: delivery.Transport,
                          cooldown_seconds: float = 60.0) -> DataFrame:
    """Post the hazard alerts and every processed event's wide-column request, one micro-batch per
    UTC day of the event's time; requests, written and failed deliveries per day and target."""
    events = cut_lineage(strict.processed_events(spark, tables_dir))
    limited = alert_ops.cooldown(alert_ops.threshold_alerts(events, read_table(spark, tables_dir, "alert_rules")), cooldown_seconds)
    day = F.to_date("time").alias("day")
    requests = delivery.alert_requests(limited, day).unionByName(delivery.wide_column_requests(events, DEFAULT_TABLE, day))
    root = job_dir(spark, "alert_delivery_counts")
    release_days(requests, root)
    run(daily_writer(spark, root, transport), "daily_deliveries")
    return delivery.delivery_counts(spark.read.parquet(f"{root}/delivered"), "day")
