"""The declared check suite and the single checks."""

import datetime as dt

from cabflow import schemas as S
from cabflow.operators import cleaning, quality
from cabflow.plans.quality_jobs import star_tables
from tests.rows import raw_df, row


def test_suite_has_87_checks_and_finds_planted_faults(spark):
    raw = raw_df(
        spark,
        row(),
        row(vendorid="3", tpep_pickup_datetime=dt.datetime(2016, 1, 4, 12), tpep_dropoff_datetime=dt.datetime(2016, 1, 4, 12, 5)),
        row(passenger_count="12", tpep_pickup_datetime=dt.datetime(2016, 1, 4, 13), tpep_dropoff_datetime=dt.datetime(2016, 1, 4, 13, 5)),
        row(pickup_longitude="0", tpep_pickup_datetime=dt.datetime(2016, 1, 4, 14), tpep_dropoff_datetime=dt.datetime(2016, 1, 4, 14, 5)),
        row(tpep_pickup_datetime=dt.datetime(2016, 1, 4, 15, 30), tpep_dropoff_datetime=dt.datetime(2016, 1, 4, 15), trip_distance=None),
    )
    report = {(r.table_name, r.check_name, r.column_name): r for r in quality.quality_report(star_tables(cleaning.build_staging(raw))).collect()}
    assert len(report) == 87
    stg = S.STAGING_TABLE
    assert report[(stg, "accepted_values", "vendor_id")].failures == 1
    assert report[(stg, "between", "passenger_count")].failures == 1
    assert report[(stg, "non_zero", "pickup_longitude")].failures == 1
    assert report[(stg, "expression", "tpep_dropoff_datetime,tpep_pickup_datetime")].failures == 1
    assert report[(stg, "unique_combination", ",".join(S.NATURAL_KEY))].passed
    assert report[(S.FACT_TRIPS, "relationships", "location_id")].passed
    assert sum(1 for r in report.values() if r.table_name == S.CORE_TABLE) == 27


def test_single_checks(spark):
    df = spark.createDataFrame([(1, 0.0), (1, None), (2, 3.0), (None, 5.0)], "k int, v double")
    assert quality.check_unique(df, "k").count() == 1
    assert quality.check_unique_combination(df, ["k"]).count() == 1
    assert quality.check_non_zero(df, "v").count() == 1
    assert quality.check_between(df, "v", 0, 4).count() == 1
    assert quality.check_accepted_values(df, "k", [1]).count() == 1
    assert quality.check_not_null(df, "v").count() == 1
    parent = spark.createDataFrame([(1,)], "k int")
    assert quality.check_relationship(df, "k", parent, "k").count() == 1


def test_strict_pickup_check_also_fails_equal_times(spark):
    t = dt.datetime(2016, 1, 1, 10)
    df = spark.createDataFrame([(t, t), (t, t + dt.timedelta(minutes=1))], "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    assert quality.check_pickup_before_dropoff(df).count() == 1
    assert quality.check_expression(df, "tpep_dropoff_datetime >= tpep_pickup_datetime").count() == 0


def test_checks_over_written_tables(spark, workdir):
    from cabflow.plans.quality_jobs import check_written_tables
    from cabflow.sources.tables import write_table

    tables = star_tables(cleaning.build_staging(raw_df(spark, row(), row(vendorid="3", tpep_pickup_datetime=dt.datetime(2016, 1, 4, 12), tpep_dropoff_datetime=dt.datetime(2016, 1, 4, 12, 5)))))
    paths = {}
    for name, df in tables.items():
        if name == S.CORE_TABLE:
            continue
        paths[name] = f"{workdir}/{name}"
        write_table(df, paths[name])
    paths[S.CORE_TABLE] = paths[S.STAGING_TABLE]
    report = {(r.table_name, r.check_name, r.column_name): r.failures for r in check_written_tables(spark, paths).collect()}
    assert len(report) == 87
    assert report[(S.CORE_TABLE, "accepted_values", "vendor_id")] == 1
