"""The live service: one command, empty folders, data landing while it runs, stops and restarts."""

import os
import threading

import pytest
from pyspark.sql import functions as F

from hazardlake.cli import main
from hazardlake.plans import strict
from hazardlake.session import read_table
from hazardlake.sources import topics
from hazardlake.streaming import jobs
from tests.test_streams import rows

NAMES = {"quake_messages": topics.QUAKE_TOPIC, "fire_messages": topics.FIRE_TOPIC}


def land(spark, tables, folder, part):
    for name, topic in NAMES.items():
        read_table(spark, tables, name).where(f"offset % 2 = {part}").write.mode("append").parquet(f"{folder}/{topic}")


def counted(df, time="time"):
    kind = "type" if "type" in df.columns else "event_type"
    return {tuple(r) for r in df.groupBy(F.col(kind), "severity").agg(F.count("*"), F.min(time), F.max(time)).collect()}


def test_command_starts_empty_takes_up_new_records_and_resumes(spark, data_root, scratch_dir, capfd):
    tables = os.path.join(data_root, "sf0.001")
    options = ["live", "--records", f"{scratch_dir}/in", "--output", f"{scratch_dir}/out", "--gazetteer", f"{tables}/gazetteer.parquet",
               "--rules", f"{tables}/alert_rules.parquet", "--quarantine", "--trigger", "0 seconds", "--metrics-trigger", "0 seconds"]
    assert main([*options, "--run-for", "3"]) == 0  # nothing there yet
    for part in (0, 1):
        land(spark, tables, f"{scratch_dir}/in", part)
        assert main([*options, "--once"]) == 0
    assert main([*options, "--once"]) == 0  # no new records: no new rows
    assert "processed" in capfd.readouterr().out
    stored = jobs.stored_events(spark, f"{scratch_dir}/out/processed")
    wanted = strict.processed_events(spark, tables)
    assert stored.count() == wanted.count()
    assert {(r.type, r.id) for r in stored.select("type", "id").collect()} == {(r.type, r.id) for r in wanted.select("type", "id").collect()}
    assert rows(spark.read.parquet(f"{scratch_dir}/out/rejected")) == rows(strict.rejected_event_quarantine(spark, tables))
    assert not spark.streams.active
