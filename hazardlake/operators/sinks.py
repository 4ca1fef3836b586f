"""Sinks for processed events: files, keyed tables, documents, wide columns.

Every writer takes the destination paths from its caller. Stream writers
always take a checkpoint folder, so a restarted query resumes where it
stopped and its file sink never repeats a micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from hazardlake import schemas
from hazardlake.functions.formatting import ISO_UTC_MICROS, base64_text, value_text

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"}
ARCHIVE_PARTITIONS = ["year", "month", "day", "type"]
DOCUMENT_SKIP = ("id", "processed_time")


# --- JSON lines -----------------------------------------------------------

def json_lines_writer(events: DataFrame, path: str, checkpoint: str,
                      query_name: str | None = None) -> DataStreamWriter:
    """Streaming JSON-lines sink: one object per event, null fields left out,
    timestamps to the microsecond; exactly once through the checkpoint."""
    w = (events.writeStream.format("json").outputMode("append")
               .option("path", path).option("checkpointLocation", checkpoint))
    for k, v in JSON_OPTIONS.items():
        w = w.option(k, v)
    return w.queryName(query_name) if query_name else w


def write_json_lines(events: DataFrame, path: str) -> None:
    """Batch JSON-lines append with the same rendering as the stream sink."""
    events.write.mode("append").options(**JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str,
                    schema: T.StructType = schemas.PROCESSED_EVENT) -> DataFrame:
    """Read JSON-lines events back with a declared schema (missing keys are null)."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


# --- Parquet archive --------------------------------------------------------

def with_calendar_parts(events: DataFrame, time_col: str = "time") -> DataFrame:
    """Add UTC ``year``, ``month``, ``day`` integers (null for a null time)."""
    t = F.col(time_col)
    return events.withColumns({"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t)})


def write_archive(events: DataFrame, path: str) -> None:
    """Batch append to Parquet folders ``year=/month=/day=/type=``."""
    with_calendar_parts(events).write.mode("append").partitionBy(*ARCHIVE_PARTITIONS).parquet(path)


def archive_writer(events: DataFrame, path: str, checkpoint: str,
                   query_name: str | None = None) -> DataStreamWriter:
    """Streaming Parquet archive by day and hazard; exactly once."""
    w = (with_calendar_parts(events).writeStream.format("parquet").outputMode("append")
         .partitionBy(*ARCHIVE_PARTITIONS)
         .option("path", path).option("checkpointLocation", checkpoint))
    return w.queryName(query_name) if query_name else w


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive back; filters on year, month, day or type prune folders."""
    return spark.read.option("basePath", path).parquet(path)


# --- documents ----------------------------------------------------------------

def _non_finite_fields(events: DataFrame, names: Sequence[str]) -> Column:
    """``"name":NaN`` / ``Infinity`` / ``-Infinity`` entries for non-finite doubles."""
    parts = []
    for n in names:
        c = F.col(n)
        token = (F.when(F.isnan(c), F.lit("NaN"))
                  .when(c == float("inf"), F.lit("Infinity"))
                  .when(c == float("-inf"), F.lit("-Infinity")))
        parts.append(F.when(token.isNotNull(), F.concat(F.lit(f'"{n}":'), token)))
    return F.concat_ws(",", *parts) if parts else F.lit("")


def sparse_documents(events: DataFrame, skip: Sequence[str] = DOCUMENT_SKIP) -> DataFrame:
    """``row_key`` (the id), ``type`` and a JSON document of every other
    non-null column except those in ``skip``.

    Timestamps are ISO 8601 UTC text; numbers are JSON numbers and NaN or
    infinities are written as the bare tokens ``NaN``/``Infinity``; a null
    field is absent, never written as null.
    """
    fields = [f for f in events.schema.fields if f.name not in skip]
    doubles = [f.name for f in fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    finite = {n: F.when(~F.isnan(n) & (F.abs(n) != float("inf")), F.col(n)) for n in doubles}
    body = F.struct(*[finite.get(f.name, F.col(f.name)).alias(f.name) for f in fields])
    base = F.to_json(body, {"timestampFormat": ISO_UTC_MICROS, "ignoreNullFields": "true"})
    extra = _non_finite_fields(events, doubles)
    inner = F.expr("substring(_base, 2, length(_base) - 2)")
    document = F.when(F.col("_extra") == "", F.col("_base")).otherwise(
        F.concat(F.lit("{"), F.concat_ws(",", F.nullif(inner, F.lit("")), F.col("_extra")), F.lit("}")))
    return (events.select(F.col("id").alias("row_key"), F.col("type"),
                          base.alias("_base"), extra.alias("_extra"))
                  .select("row_key", "type", document.alias("document")))


# --- wide-column cells and REST payloads ------------------------------------

def _cell_array(events: DataFrame, family: str, skip: Sequence[str]) -> Column:
    """Array of ``(column, value)`` structs, one per non-null field, in the
    event's column order."""
    cells = [F.struct(F.lit(f"{family}:{f.name}").alias("column"),
                      value_text(F.col(f.name), f.dataType).alias("value"))
             for f in events.schema.fields if f.name not in skip]
    if not cells:
        return F.array().cast("array<struct<column:string,value:string>>")
    return F.filter(F.array(*cells), lambda c: c["value"].isNotNull())


def wide_column_cells(events: DataFrame, family: str = "info", skip: Sequence[str] = DOCUMENT_SKIP,
                      cell_ts: Column | None = None) -> DataFrame:
    """One ``(row_key, column, value, cell_ts)`` row per non-null field."""
    ts = cell_ts if cell_ts is not None else F.unix_millis(F.current_timestamp())
    return (events.select(F.col("id").alias("row_key"),
                          F.explode(_cell_array(events, family, skip)).alias("c"))
                  .select("row_key", F.col("c.column").alias("column"), F.col("c.value").alias("value"),
                          ts.alias("cell_ts")))


def wide_column_payloads(events: DataFrame, table: str, family: str = "info",
                         skip: Sequence[str] = DOCUMENT_SKIP, cell_ts: Column | None = None,
                         more: Sequence[Column] = ()) -> DataFrame:
    """``row_key``, ``path`` (``table/row_key``), the REST ``payload`` and ``more``:
    ``{"Row": [{"key": b64(id), "Cell": [{"column", "timestamp", "$"}...]}]}``
    with every text base64 encoded."""
    ts = cell_ts if cell_ts is not None else F.unix_millis(F.current_timestamp())
    cells = F.transform(_cell_array(events, family, skip),
                        lambda c: F.struct(base64_text(c["column"]).alias("column"),
                                           ts.alias("timestamp"),
                                           base64_text(c["value"]).alias("$")))
    row = F.struct(base64_text(F.col("id")).alias("key"), cells.alias("Cell"))
    payload = F.to_json(F.struct(F.array(row).alias("Row")))
    return events.select(F.col("id").alias("row_key"),
                         F.concat(F.lit(f"{table}/"), F.col("id")).alias("path"),
                         payload.alias("payload"), *more)


# --- routing ------------------------------------------------------------------

SINK_KINDS = ("console", "json", "parquet", "hbase_rest")


def sink_kind(name: str | None) -> str:
    """Configured sink name to a known kind, case ignored; unknown is console."""
    kind = (name or "").strip().lower()
    return kind if kind in SINK_KINDS else "console"
