"""Physical plan checks: work stays in the JVM, filters reach the scan, top-k avoids a full sort."""

import pytest

from marginalia.plans import bibliography, cells, logs, lookups


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_authors_pushes_filters_and_takes_top_k(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = physical(bibliography.top_authors(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(year,2000)" in plan and "StringContains(url,db/conf/sigmod)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "title" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("build", [
    lambda s, d: bibliography.top_keywords(s, d),
    lambda s, d: bibliography.keyword_year_counts(s, d),
    lambda s, d: lookups.coauthored_paper_count(s, d),
    lambda s, d: logs.log_stats_report(s, d),
    lambda s, d: logs.sample_gaps(s, d),
    lambda s, d: cells.family_summary(s, d),
])
def test_no_python_evaluation(spark, sf01, build):
    plan = physical(build(spark, sf01))
    assert "Python" not in plan


def test_per_group_top_k_limits_before_shuffle(spark, sf01):
    plan = physical(bibliography.top_authors_by_venue_year(spark, sf01))
    assert "WindowGroupLimit" in plan


def test_log_stats_is_one_aggregation(spark, sf01):
    plan = physical(logs.logs.log_stats(logs._lines(spark, sf01)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_stop_words_join_is_broadcast_anti_join(spark, sf01):
    plan = physical(bibliography.keyword_counts(spark, sf01))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_log_lag_uses_a_scalar_subquery_not_a_product(spark, sf01):
    plan = physical(logs.log_lag(spark, sf01))
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_gap_windows_are_blocked_not_per_log(spark, sf01):
    df = logs.sample_gaps(spark, sf01)
    df.collect()
    plan = physical(df)
    row_windows = [line for line in plan.splitlines() if "Window [lag(" in line and "line_no" in line]
    assert row_windows and all("_blk" in line for line in row_windows)
