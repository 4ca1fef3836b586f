"""Stored tables, kept intermediates and bounded samples for the text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.session import job_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` as it is."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and go on from the stored copy.

    Cuts the lineage, so the loss of an executor costs no recomputation, and
    gives later joins plain scans whose hot keys adaptive execution can split.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def outside_fold(doc_id: Column, folds: int, held_out: int) -> Column:
    """True for rows that may be learned from: crc32 of the id's decimal text
    modulo ``folds`` differs from ``held_out`` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds != held_out


def bounded_sample(rows: DataFrame, by: str, text: str, per_group: int) -> DataFrame:
    """Distinct texts of each value of ``by``: all of them up to ``per_group``
    rows, else at most ``per_group``, spread by text hash.

    Each (group, slot) keeps the row with the smallest hash. Only the hashes
    are aggregated (with a partial step before the shuffle), never the texts.
    """
    sizes = rows.groupBy(F.col(by).alias("_group")).agg((F.count("*") > per_group).alias("_large"))
    slot = F.when(F.col("_large"), F.pmod(F.xxhash64(F.lit(7), text), F.lit(per_group))).otherwise(F.xxhash64(text))
    # One row per group: few, as is each group's number of slots.
    hashed = (rows.join(F.broadcast(sizes), F.col(by) == F.col("_group"))
              .select(F.col(by), F.col(text), F.xxhash64(text).alias("_hash"), slot.alias("_slot")))
    chosen = hashed.groupBy(F.col(by).alias("_by"), F.col("_slot").alias("_s")).agg(F.min("_hash").alias("_h"))
    hit = (F.col(by) == F.col("_by")) & (F.col("_slot") == F.col("_s")) & (F.col("_hash") == F.col("_h"))
    return hashed.join(F.broadcast(chosen), hit).groupBy("_by", "_s").agg(F.first(text).alias(text)).select(F.col("_by").alias(by), text)
