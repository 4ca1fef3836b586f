"""A table with one row per key that micro-batches merge into.

Of all rows ever merged for a key, the table holds the first in the order of
``order``. That does not depend on the order of the merges, and merging a row
again changes nothing, so batches may arrive out of order, overlap or be
replayed.

Each merge adds a part, a folder with one row per key of the batch. Parts of
similar size are folded into one, so a table of n batches has about log n
parts and each row is rewritten about as often; what a merge costs follows the
batch, not the table. A version record names the parts, and renaming it into
place is the commit: readers see the table before or after a merge, never in
between. Superseded parts stay for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hazardlake.operators.dedup import ARRIVAL_ORDER, first_arrival
from hazardlake.streaming.batches import file_system, publish


class KeyedTable:
    """The table in folder ``root``; one writer at a time, any number of readers."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
                 order: Sequence[str] = ARRIVAL_ORDER):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.order = list(keys), list(order)

    def version(self) -> dict:
        """The latest record: its number, the last batch merged by each writer, and the parts with their row counts."""
        fs, folder = file_system(self.spark, f"{self.root}/versions")
        numbers = [int(f.getPath().getName()) for f in fs.listStatus(folder)] if fs.exists(folder) else []
        if not numbers:
            return {"number": 0, "merged": {}, "parts": []}
        return json.loads(self.spark.read.text(f"{self.root}/versions/{max(numbers)}").first()[0])

    def _commit(self, record: dict) -> None:
        staged = f"{self.root}/staged/{uuid.uuid4().hex}"
        self.spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.text(staged)
        publish(self.spark, staged, f"{self.root}/versions/{record['number']}")

    def _write(self, rows: DataFrame) -> dict:
        """A new part with one row per key; unseen until a record names it."""
        path = f"parts/{uuid.uuid4().hex}"
        first_arrival(rows.select(*self.schema.fieldNames()), self.keys, self.order).write.parquet(f"{self.root}/{path}")
        return {"path": path, "rows": self._read([path]).count()}

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{p}" for p in paths])

    def merge(self, rows: DataFrame, batch_id: int, writer: str = "stream") -> bool:
        """Merge one micro-batch; False if ``writer`` merged it before."""
        now = self.version()
        if batch_id <= now["merged"].get(writer, -1):
            return False
        parts = [*now["parts"], self._write(rows)]
        folded = parts.pop()
        together = [folded["path"]]
        size = folded["rows"]
        while parts and parts[-1]["rows"] <= 2 * size:
            size += parts[-1]["rows"]
            together.append(parts.pop()["path"])
        if len(together) > 1:
            folded = self._write(self._read(together))
        self._commit({"number": now["number"] + 1, "merged": {**now["merged"], writer: batch_id}, "parts": [*parts, folded]})
        return True

    def read(self) -> DataFrame:
        """The table as of the latest version."""
        parts = [p["path"] for p in self.version()["parts"]]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = self._read(parts)
        return rows if len(parts) == 1 else first_arrival(rows, self.keys, self.order)
