"""Physical plans: no cartesian products, no Python in stateless jobs,
pruned scans, hot keys reduced before the shuffle."""

import os

import pytest

from hazardlake.operators import geocode
from hazardlake.plans import fires, lenient, strict
from hazardlake.session import read_table

NO_PYTHON = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]
NO_PAIRS = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [lenient.lenient_quakes, lenient.hourly_place_stats, strict.strict_quakes,
                                 strict.strict_fires, strict.hazard_metrics, strict.threshold_alerts,
                                 fires.reverse_geocode_fires, fires.fire_rows_backfill, fires.ingest_counts])
def test_stateless_jobs_stay_in_the_jvm_without_pair_joins(spark, tables, job):
    plan = plan_of(job(spark, tables))
    for node in NO_PYTHON + NO_PAIRS:
        assert node not in plan, node


def test_raw_dump_reads_only_needed_columns(spark, tables):
    plan = plan_of(lenient.raw_topic_dump(spark, tables))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan


def test_dedup_reduces_before_the_shuffle(spark, tables):
    plan = plan_of(lenient.dedup_quake_messages(spark, tables))
    assert "partial_min_by" in plan


def test_geocoder_broadcast_is_size_checked(spark, tables):
    from pyspark.sql import functions as F
    gaz = read_table(spark, tables, "gazetteer")
    grid = geocode.Grid(50.0)
    copies = geocode.cell_copies(gaz, grid)
    held = geocode.place_cells(gaz, grid).agg(F.sum(F.size("candidates"))).first()[0]
    assert copies == held
    pts = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    assert "BroadcastHashJoin" in plan_of(geocode.nearest_place(pts, gaz, broadcast_limit=copies))


def test_polar_places_are_copied_to_every_longitude(spark):
    from hazardlake import schemas
    gaz = spark.createDataFrame([(1, 89.9, 10.0, "P", None, None, "K")], schemas.GAZETTEER)
    grid = geocode.Grid(50.0)
    assert geocode.cell_copies(gaz, grid) >= grid.cols
