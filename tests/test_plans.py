"""Plan shapes: filters reach the scans, no Python evaluation in the relational jobs,
per-group limits before shuffles."""

import pytest

from courtside.plans import clickstream, comments, preferences
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    clickstream.daily_pv_uv, clickstream.session_durations, clickstream.campaign_visitor_journeys,
    clickstream.visitor_return_rate, preferences.settings_share, preferences.team_preference_matrix,
     comments.segment_comments,
    comments.comment_tf_idf,
])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(clickstream.daily_pv_uv(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(url)]" in plan
    assert "ReadSchema: struct<url:string,guid:string,track_time:string>" in plan


def test_top_n_limits_before_the_shuffle(spark):
    plan = _plan(preferences.top_teams_per_league(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_scale_settings(spark):
    from courtside.session import configure_for_scale

    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    try:
        conf = configure_for_scale(spark, 100 << 40)
        assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
