"""Physical plan properties that matter at scale."""

import datetime as dt
from cabflow.plans import star_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_has_no_python_and_a_partial_top1(spark, sf001):
    plan = plan_text(star_jobs.staged_trips(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WindowGroupLimit" in plan


def test_calendar_join_is_broadcast_after_daily_aggregation(spark, sf001, workdir):
    from cabflow.operators import reports, star
    from cabflow.sources.tables import write_table

    trips = star_jobs.staged_trips(spark, sf001)
    fact = write_table(star.fact_trips(trips), f"{workdir}/fact")
    dim_date = write_table(star.dim_date(trips), f"{workdir}/dim_date")
    report = reports.trip_volume_growth(fact, dim_date)
    report.collect()
    plan = plan_text(report)
    assert "BroadcastHashJoin" in plan
    assert plan.index("BroadcastHashJoin") < plan.rindex("HashAggregate")


def test_report_from_trips_shuffles_trips_once(spark, sf001):
    plan = star_jobs.trip_volume_growth(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_report_and_check_plans_stay_in_the_jvm(spark, sf001):
    from cabflow.plans import quality_jobs, trip_reports

    for df in (
        star_jobs.trip_volume_growth(spark, sf001),
        quality_jobs.quality_test_suite(spark, sf001),
        trip_reports.top_routes(spark, sf001),
        trip_reports.trip_version_history(spark, sf001),
    ):
        plan = plan_text(df)
        assert "Python" not in plan and "ArrowEval" not in plan
