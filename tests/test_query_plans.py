"""Regression tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from clickyield.plans import hypotheses, quality, reports, visits
from tests.support import get_physical_plan

READ_ONLY_MODULES = (
    "quality",
    "visits",
    "reports",
    "hypotheses",
    "evaluation",
    "features",
)
READ_ONLY_MODULES += ("estimates", "scans", "requests")


@pytest.fixture
def data_dir(data_root, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    return f"{data_root}/sf0.001"


@pytest.fixture
def all_plans(spark, data_dir, written):
    """Return a function that collects the physical plans of a query and its intermediate writes."""
    return lambda query: "\n".join(
        [get_physical_plan(query(spark, data_dir)), *written.values()]
    )


def find_file_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan.*/{table}\.parquet.*", plan)


def test_report_prunes_columns_and_pushes_down_target_filter(all_plans):
    plan = all_plans(reports.top_sources_conversion)
    [sessions_scan], [hits_scan] = find_file_scans(
        plan, "web_sessions"
    ), find_file_scans(plan, "web_hits")
    assert "struct<line_no:bigint,session_id:string,utm_source:string>" in sessions_scan
    assert "struct<session_id:string,event_action:string>" in hits_scan
    assert "In(event_action" in hits_scan.partition("PushedFilters")[2]
    assert "TakeOrderedAndProject(limit=10" in plan


def test_unused_metric_columns_are_pruned(all_plans):
    [hits_scan] = find_file_scans(all_plans(visits.visit_hit_counts), "web_hits")
    assert "struct<session_id:string,event_action:string>" in hits_scan


@pytest.mark.parametrize("query", [visits.label_visits, visits.product_viewers])
def test_each_table_is_reduced_map_side_and_shuffled_once(
    all_plans, as_on_a_cluster, query
):
    lines = all_plans(query).splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "Exchange" in line
    ]
    assert len(shuffle_inputs) == 2
    assert re.search("WindowGroupLimit.*Partial", shuffle_inputs[0])
    assert "HashAggregate" in shuffle_inputs[1]


def test_orphan_hits_does_not_shuffle_wide_rows(spark, data_dir):
    assert "hashpartitioning" not in get_physical_plan(
        quality.orphan_hits(spark, data_dir)
    )


def test_correlation_matrix_does_not_explode_rows_before_aggregation(all_plans):
    assert (
        "Generate"
        not in all_plans(hypotheses.correlation_matrix).partition("Aggregate")[2]
    )
