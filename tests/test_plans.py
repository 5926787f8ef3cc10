"""Physical-plan properties that keep the reports scalable."""

import os

import pytest

from tidewater.plans import crime, forest, hr, org, rooms


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_departments_aggregate_before_the_join(spark, sf001):
    plan = _plan(hr.run_salary_by_dept(spark, sf001))
    join_at = plan.index("Join")
    assert "partial_sum" in plan[join_at:], plan


def test_crime_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(crime.run_top_types_per_year(spark, sf001))
    assert "ReadSchema: struct<primary_type:string,yr:string>" in plan


def test_rank_filters_run_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(crime.run_top_types_per_year(spark, sf001))


def test_per_department_top_earners_limit_before_the_shuffle(spark, sf001):
    plan = _plan(hr.run_top_paid_per_dept(spark, sf001))
    first_exchange = plan.index("Exchange")
    assert "WindowGroupLimit" in plan[first_exchange:], plan


def test_a_round_of_reachability_moves_only_what_it_finds(spark):
    """Edges and reached nodes are read in their buckets; the one shuffle deals out the nodes found."""
    from tidewater.operators import graph
    from tidewater.session import work_database
    db = work_database(spark, "graph_plan")
    spark.range(100).selectExpr("id AS src", "id + 1 AS dst").write.bucketBy(8, "src").saveAsTable(f"{db}.edges")
    spark.range(3).selectExpr("id", "0 AS round").write.partitionBy("round").bucketBy(8, "id").saveAsTable(f"{db}.reached")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = graph.newly_reached(spark.table(f"{db}.edges"), spark.table(f"{db}.reached"), 0)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == plan.count("Exchange") == 1
        assert [r.id for r in found.collect()] == [3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_common_ancestors_are_found_without_broadcasts(spark):
    tree = spark.createDataFrame([(1, None, None), (2, 1, 0), (3, 1, 1), (4, 2, 0)], "node_id bigint, parent_id bigint, slot int")
    found = forest.common_ancestor(tree, spark.createDataFrame([(4, 3), (4, 2)], "a bigint, b bigint"))
    assert "Broadcast" not in _plan(found)
    assert sorted(map(tuple, found.collect())) == [(4, 2, 2), (4, 3, 1)]
