"""The document store: all four collections, and replays that add nothing."""

import os

from pyspark.sql import functions as F

from hazardlake.plans import lenient
from hazardlake.session import read_table
from hazardlake.sources import documents
from hazardlake.streaming import document_store as job
from hazardlake.streaming import jobs
from tests.test_streams import rows


def test_collections_equal_the_batch_jobs(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    found = job.quake_document_store(spark, tables)
    wanted = {job.RAW: lenient.decode_quake_messages(spark, tables), job.PROCESSED: lenient.lenient_quakes(spark, tables),
              job.ALERTS: lenient.magnitude_alerts(spark, tables), job.AGGREGATES: jobs.hourly_stats_final_stream(spark, tables)}
    for name, batch in wanted.items():
        stored = found.where(F.col("collection") == name)
        columns = [c for c in stored.columns if c in batch.columns]
        assert rows(stored.select(*columns)) == rows(batch.select(*columns))


def test_restarts_and_new_records_repeat_no_document(spark, data_root, scratch_dir):
    documents.register(spark)
    topic = read_table(spark, os.path.join(data_root, "odd"), "quake_messages")
    store = job.Store("documents", {"path": f"{scratch_dir}/store"})
    for part in (0, None, 1):  # the second run finds nothing new
        if part is not None:
            topic.where(f"offset % 2 = {part}").write.mode("append").parquet(f"{scratch_dir}/in/quake_messages.parquet")
        streams = job.start_collections(spark, jobs.table_stream(spark, f"{scratch_dir}/in", "quake_messages"), f"{scratch_dir}/job", store)
    raw = store.read(spark, job.RAW, streams[job.RAW].schema)
    assert rows(raw) == rows(lenient.decode_quake_messages(spark, os.path.join(data_root, "odd")).select(*raw.columns))
    ids = store.read(spark, job.PROCESSED, streams[job.PROCESSED].schema).select("id")
    assert ids.count() == ids.distinct().count() == lenient.lenient_quakes(spark, os.path.join(data_root, "odd")).count()


def test_a_batch_committed_twice_counts_once(spark, scratch_dir):
    import pyarrow as pa
    options = {"path": scratch_dir, "collection": "c"}
    writer = documents.CollectionWriter(options)
    batch = pa.RecordBatch.from_pydict({"id": ["a", None], "value": [float("nan"), 1.5]})
    for _ in range(2):
        writer.commit([writer.write(iter([batch])), writer.write(iter([]))], 0)
    writer.abort([writer.write(iter([batch]))], 1)
    documents.register(spark)
    read = job.Store("documents", {"path": scratch_dir})
    assert rows(read.read(spark, "c", "id string, value double, more long")) == [("a", "nan", None), (None, 1.5, None)]
    assert len(os.listdir(f"{scratch_dir}/c/files")) == 1
    assert read.read(spark, "unknown", "id string").count() == 0
