"""Long-running streams, complete batch counts, and fire files with other headers."""

import os

from hazardlake.operators import fire_rows
from hazardlake.operators.delivery import http_post_transport
from hazardlake.plans import lenient
from hazardlake.session import read_table
from hazardlake.sources import feeds
from hazardlake.streaming import jobs


def test_live_job_starts_on_an_empty_folder_and_equals_the_batch_job(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    topic = read_table(spark, tables, "quake_messages")
    landing = f"{scratch_dir}/in"
    topic.where("offset % 2 = 0").write.parquet(f"{landing}/quake_messages.parquet")
    records = jobs.table_stream(spark, landing, "quake_messages")
    for start in range(2):  # the second start goes on from the checkpoints
        layout = jobs.start_lenient(spark, records, f"{scratch_dir}/job", once=False)
        running = spark.streams.active
        assert {q.name for q in running} >= {"lenient_raw", "lenient_processing", "hourly_updates", "hourly_final"}
        if start:
            topic.where("offset % 2 = 1").write.mode("append").parquet(f"{landing}/quake_messages.parquet")
        for query in running:
            if query.name.startswith("lenient"):
                query.processAllAvailable()
            query.stop()
    stored = jobs.stored_events(spark, layout.processed, jobs.LENIENT_STORED)
    want = lenient.lenient_quakes(spark, tables)
    assert sorted(r.id for r in stored.select("id").collect()) == sorted(r.id for r in want.select("id").collect())


def test_batch_counts_cover_more_batches_than_a_query_remembers(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    total = 0
    for name in ("quake_messages", "fire_messages"):
        topic = read_table(spark, tables, name)
        total += topic.count()
        topic.repartition(8).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    try:
        counts = jobs.counted_strict_run(spark, jobs.both_topics(spark, f"{scratch_dir}/in", 1), read_table(spark, tables, "gazetteer"), f"{scratch_dir}/job").collect()
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert sum(r.rows_read for r in counts) == total and len({r.batch for r in counts}) > 3


def test_fire_fields_are_found_by_name(spark, scratch_dir):
    files = {"a.csv": "longitude,latitude,frp,extra\n1.5,2.5,7,x\n\n3,,\n", "b.csv": "latitude,longitude\r\n8,9\r\n"}
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as file:
            file.write(text)
    rows = feeds.read_fire_csv(spark, scratch_dir).select("snapshot", "line_no", "latitude", "longitude", "frp", "acq_date").collect()
    assert sorted(map(tuple, rows), key=str) == [("a.csv", 2, "2.5", "1.5", "7", None), ("a.csv", 4, None, "3", None, None), ("b.csv", 2, "8", "9", "0", None)]


def test_fire_lines_are_split_once_whatever_is_filtered(spark, scratch_dir):
    with open(f"{scratch_dir}/a.csv", "w") as f:
        f.write("latitude,longitude,acq_date,acq_time,frp\n1.5,2.5,2024-03-04,930,7\n1.5,2.5,2024-03-04,,7\n")
    lines = fire_rows.with_acquisition(feeds.read_fire_csv(spark, scratch_dir))
    kept = lines.where(fire_rows.passes_line_rules(lines))
    assert [r.line_no for r in kept.collect()] == [2]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("split(line") == 1


def test_unreachable_address_with_odd_id_counts_as_failure():
    assert http_post_transport("http://127.0.0.1:9")("events/é 1", "{}") == 0
