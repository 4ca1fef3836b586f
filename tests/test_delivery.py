"""Deliveries: replies of all kinds, odd ids, days as micro-batches, restarts."""

import datetime as dt
import os
from collections import Counter

from hazardlake.operators import delivery
from hazardlake.plans import strict
from hazardlake.streaming import delivery as daily
from hazardlake.streaming.jobs import run


def reply(path, payload):
    """A made-up service: it fails, refuses or accepts by the id's last character."""
    last = path.partition("/")[2][-1:]
    if last == "9":
        raise ValueError("made up for the test")
    return {"0": 200, "7": 503, "8": 204}.get(last, 201)


def written(row_id):
    return row_id[-1:] not in ("7", "8", "9")


def test_every_request_is_counted_per_day_and_target(spark, data_root):
    tables = os.path.join(data_root, "odd")
    wanted = Counter()
    for target, rows in (("alerts", strict.hazard_alerts(spark, tables)), ("wide_column", strict.processed_events(spark, tables))):
        for r in rows.select("id", "time").collect():
            wanted[r.time and r.time.date(), target, written(r.id)] += 1
    found = daily.alert_delivery_counts(spark, tables, reply)
    assert found.columns == ["day", "target", "requests", "written", "failed"]
    rows = found.collect()
    assert len(rows) == len({k[:2] for k in wanted})
    for r in rows:
        assert (r.written, r.failed) == (wanted[r.day, r.target, True], wanted[r.day, r.target, False])
        assert r.requests == r.written + r.failed


def test_a_restart_posts_and_counts_nothing_again(spark, scratch_dir):
    day = dt.date(2024, 3, 5)
    rows = [("alerts", k, f"alerts/{k}", "{}", d) for k, d in (("a 1", day), ("é/2", day), ("9", day), ("", None))]
    daily.release_days(spark.createDataFrame(rows, daily.REQUEST), scratch_dir)
    log = f"{scratch_dir}/posted"

    def logged(path, payload):
        with open(log, "a") as file:
            file.write(f"{path}\n")
        return reply(path, payload)
    for _ in range(2):
        run(daily.daily_writer(spark, scratch_dir, logged), "daily_deliveries")
    run(daily.daily_writer(spark, scratch_dir, logged).option("checkpointLocation", f"{scratch_dir}/lost"), "daily_deliveries")
    delivered = spark.read.parquet(f"{scratch_dir}/delivered")
    assert sorted(open(log).read().splitlines()) == sorted(r[2] for r in rows)
    assert {(r.row_key, r.status, r.written) for r in delivered.collect()} == {("a 1", 201, True), ("é/2", 201, True), ("9", None, False), ("", 201, True)}
    assert {tuple(r) for r in delivery.delivery_counts(delivered, "day").collect()} == {(day, "alerts", 3, 2, 1), (None, "alerts", 1, 1, 0)}
