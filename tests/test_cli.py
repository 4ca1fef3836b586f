"""The command-line runner lists and runs jobs."""

import os

from hazardlake import cli


def test_every_job_listed_is_callable():
    table = cli.jobs()
    assert {"hourly_place_stats", "strict_hazard_stream", "fire_csv_ingest", "wide_column_payloads"} <= set(table)
    assert all(callable(f) for f in table.values())


def test_runs_a_job_into_parquet(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    assert cli.main(["severity_counts", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
