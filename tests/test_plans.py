"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import cells as C, lines as L, ranking, scores, weblog
from quarry.session import read_table
from tests.conftest import plan_text


def _plan(df) -> str:
    return plan_text(df)


def test_top_n_is_limited_per_task_before_the_shuffle(spark):
    rows = [(f"k{i % 3} {i}",) for i in range(300)]
    pairs = L.parse_pairs(spark.createDataFrame(rows, "line STRING"))
    plan = _plan(scores.top_scores_per_key(pairs, 3))
    assert "WindowGroupLimit" in plan


def test_row_key_filters_reach_the_scan(spark, sf001):
    current = C.current_cells(read_table(spark, sf001, "wide_cells"))
    df = C.range_scan(current, "0000000100", "0000001000")
    physical = plan_text(df)
    assert "PushedFilters: [IsNotNull(row_key), GreaterThanOrEqual(row_key,0000000100)" in physical


def test_report_scans_the_log_once(spark, sf001):
    report = weblog.access_log_report(read_table(spark, sf001, "access_log"))
    plan = plan_text(report)
    assert "access_log" not in plan
    assert report.count() >= 2


def test_global_rank_never_uses_a_single_partition_window(spark):
    df = spark.range(0, 1000, numPartitions=4).select((F.col("id") % 97).alias("n"), "id")
    plan = plan_text(ranking.global_rank(df, [F.desc("n"), F.asc("id")]), "simple")
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_part" in w for w in windows if "row_number" in w)


def test_values_by_key_shuffles_counted_pairs(spark):
    df = spark.createDataFrame([("a", 1)] * 50 + [("a", 2)] * 50, "key STRING, score INT")
    out = scores.values_by_key(df)
    plan = _plan(out)
    assert "partial_count" in plan
    assert out.first().scores == [1] * 50 + [2] * 50


def test_log_time_keys_are_converted_after_the_aggregate(spark, sf001):
    lines = read_table(spark, sf001, "access_log")
    for df in (weblog.hourly_page_views(lines), weblog.daily_unique_visitors_estimate(lines)):
        plan = plan_text(df, "simple").splitlines()
        key_filter = next(i for i, line in enumerate(plan) if "Filter" in line and "try_cast" in line)
        shuffle = next(i for i, line in enumerate(plan) if "Exchange" in line)
        assert key_filter < shuffle
