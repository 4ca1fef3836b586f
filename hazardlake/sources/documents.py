"""A document store in a shared folder, as a Spark data source named ``documents``.

It takes the place of a document database where none is at hand: streams
append to a collection with ``writeStream.format("documents")`` and reports
read it back with ``read.format("documents")``, both with the options ``path``
(the store) and ``collection``. A collection consists of the files that its
commit records name. Each micro-batch has one record, written after all its
tasks have finished, so a retried task or a replayed batch adds no document.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamArrowWriter, InputPartition, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def opened(options: dict) -> tuple[fs.FileSystem, str]:
    """The file system and folder of the collection that ``options`` name."""
    store, folder = fs.FileSystem.from_uri(re.sub("^file:/+", "/", options["path"]))
    return store, f"{folder.rstrip('/')}/{options['collection']}"


@dataclass
class Written(WriterCommitMessage):
    """One task's file; none if it had no documents."""
    file: str | None


class CollectionWriter(DataSourceStreamArrowWriter):
    """Appends the micro-batches of one stream; ``writer`` tells several streams of a collection apart."""

    def __init__(self, options: dict):
        self.options, self.writer = options, options.get("writer", "stream")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = opened(self.options)
        file, out = f"files/{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if out is None:
                store.create_dir(f"{folder}/files", recursive=True)
                out = pq.ParquetWriter(f"{folder}/{file}", batch.schema, filesystem=store)
            out.write_batch(batch)
        if out is None:
            return Written(None)
        out.close()
        return Written(file)

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        store, folder = opened(self.options)
        record = f"{folder}/commits/{self.writer}/{batchId}.json"
        if store.get_file_info(record).type != fs.FileType.NotFound:  # a replay: the first attempt counts
            self.abort(messages, batchId)
            return
        store.create_dir(f"{folder}/commits/{self.writer}", recursive=True)
        staged = f"{folder}/commits/{self.writer}/.{uuid.uuid4().hex}"
        with store.open_output_stream(staged) as out:
            out.write(json.dumps([m.file for m in messages if m and m.file]).encode())
        store.move(staged, record)

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        store, folder = opened(self.options)
        for message in messages:
            if message and message.file:  # written by this attempt and named by no record
                store.delete_file(f"{folder}/{message.file}")


class CollectionReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options, self.schema = options, schema

    def partitions(self) -> list[InputPartition]:
        store, folder = opened(self.options)
        found = store.get_file_info(fs.FileSelector(f"{folder}/commits", allow_not_found=True, recursive=True))
        files = []
        for record in found:
            if record.path.endswith(".json"):
                with store.open_input_stream(record.path) as text:
                    files += json.loads(text.read())
        return [InputPartition(f) for f in sorted(files)] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        store, folder = opened(self.options)
        wanted = to_arrow_schema(self.schema)
        with store.open_input_file(f"{folder}/{partition.value}") as file:
            for batch in pq.ParquetFile(file).iter_batches(columns=wanted.names):
                columns = [batch.column(f.name).cast(f.type) if f.name in batch.schema.names else pa.nulls(len(batch), f.type) for f in wanted]
                yield pa.RecordBatch.from_arrays(columns, schema=wanted)


class Documents(DataSource):
    @classmethod
    def name(cls) -> str:
        return "documents"

    def reader(self, schema: StructType) -> CollectionReader:
        return CollectionReader(dict(self.options), schema)

    def streamWriter(self, schema: StructType, overwrite: bool) -> CollectionWriter:
        return CollectionWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the format known to the session."""
    spark.dataSource.register(Documents)
