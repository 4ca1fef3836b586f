"""Delivery of requests to services outside, with a record of every reply.

A *transport* is what the caller supplies to post one request: a function of
(path, payload) that returns the reply's status. Each request is posted once
from the executors; whatever comes back, an error included, goes into the
record, so nothing that fails stops the rest or gets lost.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from hazardlake.operators import sinks

Transport = Callable[[str, str], int]

ALERTS, WIDE_COLUMN = "alerts", "wide_column"
DELIVERED = (200, 201)


def http_post_transport(base_url: str, timeout: float = 10.0) -> Transport:
    """POST ``payload`` to ``<base_url>/<table>/<key>`` and return the status code; the key may hold any character."""
    def post(path: str, payload: str) -> int:
        table, _, key = path.partition("/")
        target = f"{urllib.parse.quote(table)}/{urllib.parse.quote(key, safe='')}"
        req = urllib.request.Request(f"{base_url.rstrip('/')}/{target}", data=payload.encode("utf-8"),
                                     method="POST", headers={"Content-Type": "application/json",
                                                             "Accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status
        except urllib.error.HTTPError as err:
            return err.code
        except OSError:
            return 0
    return post


def wide_column_requests(events: DataFrame, table: str, *more: Column) -> DataFrame:
    """``target``, ``row_key``, ``path``, ``payload`` and ``more``: the store's request for each processed event."""
    return sinks.wide_column_payloads(events, table, more=more).select(F.lit(WIDE_COLUMN).alias("target"), "*")


def alert_requests(alerts: DataFrame, *more: Column) -> DataFrame:
    """The same columns for alerts, each posted as a JSON object."""
    body = F.to_json(F.struct(*alerts.columns), sinks.JSON_OPTIONS)
    return alerts.select(F.lit(ALERTS).alias("target"), F.col("id").alias("row_key"),
                         F.concat(F.lit(f"{ALERTS}/"), F.coalesce("id", F.lit(""))).alias("path"), body.alias("payload"), *more)


def deliver(requests: DataFrame, transport: Transport) -> DataFrame:
    """Post each request; its other columns, ``status`` (null for an error) and ``written`` (replied 200 or 201)."""
    kept = [f for f in requests.schema.fields if f.name not in ("path", "payload")]
    schema = StructType([*kept, StructField("status", LongType()), StructField("written", BooleanType())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies = []
            for path, payload in zip(batch.column("path").to_pylist(), batch.column("payload").to_pylist()):
                try:
                    replies.append(transport(path, payload))
                except Exception:  # whatever a caller's transport raises is a failed delivery
                    replies.append(None)
            columns = [*(batch.column(f.name) for f in kept), pa.array(replies, pa.int64()), pa.array([r in DELIVERED for r in replies], pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())
    return requests.mapInArrow(send, schema)


def delivery_counts(delivered: DataFrame, *by: str) -> DataFrame:
    """Requests, written and failed ones per value of ``by`` and target."""
    written = F.count_if("written")
    return delivered.groupBy(*by, "target").agg(F.count(F.lit(1)).alias("requests"), written.alias("written"),
                                                (F.count(F.lit(1)) - written).alias("failed"))
