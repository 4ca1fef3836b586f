"""Processed events rendered for document and wide-column stores.

These jobs take the processed events of both hazards (the strict profile)
and shape them for a store: sparse JSON documents keyed by id, one
``info:<field>`` cell per non-null field, and the REST request bodies of a
wide-column store, base64 encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.operators import sinks
from hazardlake.plans.strict import processed_events

DEFAULT_TABLE = "hazard_events"


def sparse_event_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row key plus a JSON document of every other non-null field."""
    return sinks.sparse_documents(processed_events(spark, tables_dir))


def wide_column_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``info:<field>`` cell per non-null field of every event, as text."""
    return sinks.wide_column_cells(processed_events(spark, tables_dir))


def wide_column_payloads(spark: SparkSession, tables_dir: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """The REST request (path and base64 JSON body) of every event."""
    return sinks.wide_column_payloads(processed_events(spark, tables_dir), table)


# Jobs of this module that take (spark, tables_dir), for the command line.
JOBS = (
    "sparse_event_documents",
    "wide_column_cells",
    "wide_column_payloads",
)
