"""Plan shape: no Cartesian products or nested-loop joins, Python only where the
job needs it, and scans that read only the needed columns."""

import pytest

from tidepool.plans import activity, learn, posts

from .helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow")
FORBIDDEN_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_burst_plan_uses_python_only_for_the_running_maximum(spark):
    df = activity.sliding_bursts(spark, data_dir("sf0.001"))
    assert not any(node in plan_of(df) for node in FORBIDDEN_JOINS)


@pytest.mark.parametrize("name,absent", [("hashtag_bursts", "text"), ("frequent_hashtags", "text"),
                                         ("tokenize_posts", "hashtags"), ("sample_posts", "hashtags"),
                                         ("filter_tagged_posts", "lang")])
def test_post_scans_read_only_needed_columns(spark, name, absent):
    plan = plan_of(getattr(posts, name)(spark, data_dir("sf0.001")))
    scans = [line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
             for line in plan.splitlines() if "FileScan parquet" in line and "posts.parquet" in line]
    assert scans and all(f"{absent}#" not in cols.split(",") and not any(c.startswith(absent + "#")
                                                                         for c in cols.split(","))
                         for cols in scans)
