"""Document collections: appending batches and reading them back.

Offline a collection is a folder of Parquet batch folders; with a document
store connector on the classpath the same calls take a ``format`` (for
example ``mongodb``) and its connection options from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def append_collection(batch: DataFrame, path: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> None:
    """Append one batch of documents to a collection."""
    writer = batch.write.mode("append").format(fmt).options(**(options or {}))
    if fmt in ("parquet", "json", "orc"):
        writer.save(path)
    else:
        writer.save()


def read_collection(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Read a collection with a declared schema (no inference); for the
    batch-folder layout the folder column is dropped."""
    reader = spark.read.schema(schema).format(fmt).options(**(options or {}))
    df = reader.load(path) if fmt in ("parquet", "json", "orc") else reader.load()
    return df.select(*schema.fieldNames())
