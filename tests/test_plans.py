"""Plan shape: native expressions only and no cartesian products in the main jobs."""

import pytest

from tidewater import catalog

JOBS = [
    catalog.play_history,
    catalog.artist_genre_history,
    catalog.game_history,
    catalog.code_activity,
    catalog.repository_stats,
    catalog.health_metrics,
    catalog.location_history,
    catalog.proximity_lookup,
    catalog.phone_screen_time,
    catalog.desktop_screen_time,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_udf_or_cartesian_product(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark, data_dir):
    plan = catalog.phone_screen_time(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<report_id:bigint,received_at:timestamp,body:string>" in plan


@pytest.mark.parametrize(
    "job", [catalog.phone_screen_time, catalog.desktop_screen_time, catalog.location_history], ids=lambda j: j.__name__
)
def test_each_body_is_parsed_once(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_each_export_is_split_into_lines_once(spark, data_dir):
    plan = catalog.health_metrics(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") <= 3


@pytest.mark.parametrize(
    "job,unused",
    [
        (catalog.artists_to_refresh, "available_markets"),
        (catalog.geohash_cells, "battery_level"),
        (catalog.geocache_stats, "battery_level"),
        (catalog.code_activity, "first(files"),
        (catalog.play_history, "available_markets, available_markets#"),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_rows_are_narrow_before_one_is_picked_per_key(spark, data_dir, job, unused):
    assert unused not in job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
