"""Physical plans: built-in expressions only, pushed filters, broadcast lookups."""

import os

from transitlake.plans import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_report_plans(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for job in (reports.enrich_trips, reports.route_analysis, reports.feed_quality_report, reports.od_travel_time_profile):
        plan = _plan(job(spark, base))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_delivery_lookups_are_broadcast(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    plan = _plan(reports.enrich_trips(spark, base))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    plan = _plan(reports.route_analysis(spark, base))
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    plan = _plan(reports.delay_category_counts(spark, base))
    assert "ReadSchema: struct<delivery_id:bigint,Delay:int>" in plan


def test_day_filter_reaches_the_processed_scan(spark, data_dir, scratch):
    from transitlake.operators import reports as ops
    from transitlake.sources.files import read_enriched
    from transitlake.sources.sinks import write_enriched

    base = os.path.join(data_dir, "sf0.001")
    write_enriched(reports.enrich_trips(spark, base), f"{scratch}/processed", fmt="parquet")
    day = ops.trips_on(read_enriched(spark, f"{scratch}/processed", fmt="parquet"), "2023-01-01")
    plan = _plan(day)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(Date)" in pushed and "EqualTo(Date,2023-01-01)" in pushed
    assert day.count() == day.where("Date = DATE'2023-01-01'").count() > 0


def test_one_day_of_raw_lines_is_found_in_the_scan(spark, data_dir):
    plan = _plan(reports.trips_on_date(spark, os.path.join(data_dir, "sf0.001")))
    assert "EqualTo(Date,2023-01-01)" in plan
