"""The keyed table: any order of merges, replays and a crash during a merge."""

import os
import random

import pytest

from hazardlake import schemas
from hazardlake.plans import strict
from hazardlake.session import read_table
from hazardlake.streaming import jobs, keyed_table
from hazardlake.streaming.keyed_table import KeyedTable
from tests.test_streams import rows

SCHEMA = "key string, value long, at long"


def table(spark, root):
    return KeyedTable(spark, root, spark.createDataFrame([], SCHEMA).schema, ["key"], ["at"])


def test_merges_in_any_order_keep_the_first_row_of_each_key(spark, scratch_dir):
    draw = random.Random(2)
    arrivals = [(f"k{draw.randint(0, 60)}", at * 10, at) for at in range(400)]
    first = {}
    for row in arrivals:
        first.setdefault(row[0], row)
    draw.shuffle(arrivals)
    events = table(spark, f"{scratch_dir}/events")
    assert events.read().count() == 0
    for batch in range(10):
        part = spark.createDataFrame(arrivals[batch * 40:(batch + 1) * 40], SCHEMA)
        assert events.merge(part, batch)
        assert not events.merge(part, batch)  # a replayed batch
    events.merge(spark.createDataFrame(arrivals[:100], SCHEMA), 0, writer="backfill")  # an overlapping one
    assert sorted(map(tuple, events.read().collect())) == sorted(first.values())
    assert len(events.version()["parts"]) < 5


def test_a_crash_before_the_commit_leaves_the_table_as_it_was(spark, scratch_dir, monkeypatch):
    events = table(spark, f"{scratch_dir}/events")
    events.merge(spark.createDataFrame([("a", 1, 5)], SCHEMA), 0)

    def crash(*_):
        raise OSError("made up for the test")
    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "publish", crash)
        with pytest.raises(OSError):
            events.merge(spark.createDataFrame([("a", 2, 3), ("b", 3, 3)], SCHEMA), 1)
    assert [tuple(r) for r in events.read().collect()] == [("a", 1, 5)]
    assert events.merge(spark.createDataFrame([("a", 2, 3), ("b", 3, 3)], SCHEMA), 1)
    assert sorted(map(tuple, events.read().collect())) == [("a", 2, 3), ("b", 3, 3)]


def test_topics_read_out_of_order_give_the_batch_jobs_rows(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("quake_messages", "fire_messages"):
        # The latest broker times land first, so earlier arrivals keep replacing stored rows.
        topic = read_table(spark, tables, name)
        for k in (3, 1, 2, 0):
            topic.where(f"(partition + 2 * (offset div 50)) % 4 = {k}").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/{name}.parquet")
    gaz = read_table(spark, tables, "gazetteer")
    events, writer = jobs.upsert_writer(spark, jobs.both_topics(spark, f"{scratch_dir}/in", 1), gaz, f"{scratch_dir}/job")
    jobs.run(writer, "events_upsert")
    assert events.version()["merged"]["stream"] >= 3
    assert events.read().schema == schemas.PROCESSED_EVENT
    assert rows(events.read()) == rows(strict.processed_events(spark, tables))
