"""Micro-batch folders: each batch is published whole and once.

A ``foreachBatch`` writer puts each micro-batch's rows in its own folder
``<root>/batch_id=<n>``. The rows are written next to it, out of readers'
sight, and one rename publishes them. A batch that Spark replays after a
failure finds its folder either absent (it is written now) or complete (it
is left alone), so file-stream consumers of ``<root>`` never see part of a
batch, nor one twice. The store below has to rename folders in one step, as
HDFS and local file systems do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def create_root(spark: SparkSession, root: str) -> None:
    """Make sure that ``root`` exists, so consumers may start before its first batch."""
    fs, path = file_system(spark, root)
    fs.mkdirs(path)


def is_written(spark: SparkSession, root: str, batch_id: int) -> bool:
    """True when an earlier attempt published the batch."""
    fs, path = file_system(spark, f"{batch_path(root, batch_id)}/_SUCCESS")
    return fs.exists(path)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Move ``staged`` to ``target``, which must not exist, in one step."""
    fs, source = file_system(spark, staged)
    _, path = file_system(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(source, path):
        raise FileExistsError(f"{target} was published by another writer")


def write_once(spark: SparkSession, rows: DataFrame, root: str, batch_id: int,
               fmt: str = "parquet", options: dict[str, str] | None = None) -> bool:
    """Write ``rows`` as batch ``batch_id`` of ``root`` unless already there.

    Returns True when this call published the folder.
    """
    if is_written(spark, root, batch_id):
        return False
    staged = f"{root.rstrip('/')}/_staged/{uuid.uuid4().hex}"
    rows.write.format(fmt).options(**(options or {})).save(staged)
    publish(spark, staged, batch_path(root, batch_id))
    return True


def _with_batch(schema: T.StructType) -> T.StructType:
    if BATCH_COLUMN in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every stored batch of ``root`` (without the batch column)."""
    return spark.read.schema(_with_batch(schema)).parquet(root).select(*schema.fieldNames())


def stream_batches(spark: SparkSession, root: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """``root`` as a file stream: each committed batch folder is read once."""
    reader = spark.readStream.schema(_with_batch(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(root).select(*schema.fieldNames())
