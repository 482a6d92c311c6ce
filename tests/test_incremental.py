"""Incremental staging, core and star updates on made-up loads."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabflow import schemas as S
from cabflow.operators import cleaning, star
from cabflow.plans import pipeline
from cabflow.sources.tables import write_table
from tests.rows import LOAD_1, raw_df, row

LOAD_2 = LOAD_1 + dt.timedelta(days=3)


def test_absent_target_loads_everything(spark, workdir):
    raw = raw_df(spark, row())
    out = pipeline.update_staging(spark, raw, os.path.join(workdir, "none"), os.path.join(workdir, "s1"))
    assert out.count() == 1


def test_later_version_replaces_and_keeps_trip_id(spark, workdir):
    s1 = os.path.join(workdir, "s1")
    pipeline.update_staging(spark, raw_df(spark, row()), None, s1)
    raw = raw_df(spark, row(), row(tip_amount="3.00", total_amount="16.30", created_timestamp=LOAD_2))
    out = pipeline.update_staging(spark, raw, s1, os.path.join(workdir, "s2")).collect()
    assert len(out) == 1 and out[0].total_amount == Decimal("16.30")
    before = star.fact_trips(spark.read.parquet(s1)).first().trip_id
    after = star.fact_trips(spark.read.parquet(os.path.join(workdir, "s2"))).first().trip_id
    assert before == after


def test_rows_at_the_mark_are_skipped_and_old_pickups_inserted(spark, workdir):
    s1 = os.path.join(workdir, "s1")
    pipeline.update_staging(spark, raw_df(spark, row()), None, s1)
    new_key_at_mark = row(vendorid="2")
    old_pickup_later = row(vendorid="2", tpep_pickup_datetime=dt.datetime(2015, 6, 1, 9), tpep_dropoff_datetime=dt.datetime(2015, 6, 1, 9, 20), created_timestamp=LOAD_2)
    out = pipeline.update_staging(spark, raw_df(spark, row(), new_key_at_mark, old_pickup_later), s1, os.path.join(workdir, "s2"))
    keys = sorted((r.vendor_id, r.tpep_pickup_datetime) for r in out.collect())
    assert keys == [(1, dt.datetime(2016, 1, 4, 10)), (2, dt.datetime(2015, 6, 1, 9))]


def test_dimensions_read_together_have_one_row_per_key(spark):
    trips = cleaning.build_staging(raw_df(spark, row(), row(tpep_pickup_datetime=dt.datetime(2016, 1, 4, 11), tpep_dropoff_datetime=dt.datetime(2016, 1, 4, 11, 10), created_timestamp=LOAD_2)))
    dates = star.dim_date(trips).collect()
    vendors = star.dim_vendor(trips).collect()
    assert len(dates) == 1 and dates[0].updated_ts == LOAD_2
    assert len(vendors) == 1 and vendors[0].updated_ts == LOAD_2


def test_refresh_star_equals_rebuild_and_runs_idempotently(spark, workdir):
    early = [row(), row(vendorid="2", payment_type="2")]
    late = [row(vendorid="2", tpep_pickup_datetime=dt.datetime(2016, 1, 20, 8), tpep_dropoff_datetime=dt.datetime(2016, 1, 20, 8, 30), created_timestamp=LOAD_2)]
    core = write_table(cleaning.build_staging(raw_df(spark, *early, *late)), os.path.join(workdir, "core"))
    previous = {}
    for name, builder in pipeline.STAR_BUILDERS.items():
        previous[name] = os.path.join(workdir, f"{name}_0")
        write_table(builder(core.filter(F.col(S.LOAD_STAMP) < LOAD_2)), previous[name])
    out = {name: os.path.join(workdir, f"{name}_1") for name in pipeline.STAR_BUILDERS}
    result = pipeline.refresh_star(spark, core, previous, out, os.path.join(workdir, "inc"))
    for name, builder in pipeline.STAR_BUILDERS.items():
        assert sorted(map(tuple, result[name].collect())) == sorted(map(tuple, builder(core).collect())), name
    again = {name: os.path.join(workdir, f"{name}_2") for name in pipeline.STAR_BUILDERS}
    result2 = pipeline.refresh_star(spark, core, out, again, os.path.join(workdir, "inc2"))
    assert result2[S.FACT_TRIPS].count() == result[S.FACT_TRIPS].count()


def test_month_partitioned_upsert_leaves_other_months(spark, workdir):
    table = os.path.join(workdir, "by_month")
    dec = row(tpep_pickup_datetime=dt.datetime(2015, 12, 10, 8), tpep_dropoff_datetime=dt.datetime(2015, 12, 10, 8, 30))
    pipeline.write_by_month(cleaning.build_staging(raw_df(spark, row(), dec)), table)
    dec_folder = os.path.join(table, "pickup_month=2015-12-01")
    before = {f: os.path.getmtime(os.path.join(dec_folder, f)) for f in os.listdir(dec_folder)}
    correction = cleaning.build_staging(raw_df(spark, row(tip_amount="5.00", total_amount="18.30", created_timestamp=LOAD_2)))
    out = pipeline.upsert_touched_months(spark, table, correction, os.path.join(workdir, "tmp"))
    assert out.count() == 2
    assert {f: os.path.getmtime(os.path.join(dec_folder, f)) for f in os.listdir(dec_folder)} == before
    jan = out.filter(F.col("pickup_month") == dt.date(2016, 1, 1)).first()
    assert jan.total_amount == Decimal("18.30")


def test_a_stopped_month_swap_is_finished_by_the_next_run(spark, workdir, monkeypatch):
    table = os.path.join(workdir, "by_month")
    dec = dict(tpep_pickup_datetime=dt.datetime(2015, 12, 10, 8), tpep_dropoff_datetime=dt.datetime(2015, 12, 10, 8, 30))
    load1 = [row(), row(**dec)]
    load2 = [row(vendorid="2", created_timestamp=LOAD_2), row(vendorid="2", created_timestamp=LOAD_2, **dec)]
    pipeline.update_staging_by_month(spark, raw_df(spark, *load1), table)
    swap = pipeline.swap_months

    def stops_after_january(spark, table_path, rebuilt):
        january = spark.read.parquet(rebuilt).filter("pickup_month = '2016-01-01'")
        january.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pickup_month").parquet(table_path)
        raise RuntimeError("stopped between two months")

    monkeypatch.setattr(pipeline, "swap_months", stops_after_january)
    with pytest.raises(RuntimeError, match="between two months"):
        pipeline.update_staging_by_month(spark, raw_df(spark, *load1, *load2), table)
    assert spark.read.parquet(table).count() == 3
    monkeypatch.setattr(pipeline, "swap_months", swap)
    out = pipeline.update_staging_by_month(spark, raw_df(spark, *load1, *load2), table)
    assert sorted(map(tuple, out.select(*S.TRIP_COLUMNS).collect())) == sorted(map(tuple, cleaning.build_staging(raw_df(spark, *load1, *load2)).collect()))


def test_a_correction_after_a_stopped_month_swap_stays(spark, workdir):
    table = os.path.join(workdir, "by_month")
    staged = lambda **changes: cleaning.build_staging(raw_df(spark, row(**changes)))
    pipeline.write_by_month(staged(), table)
    # The rebuilt month of a run that stopped before its swap.
    rebuilt = os.path.join(workdir, "rebuilt")
    pipeline.write_by_month(staged(tip_amount="11.00", created_timestamp=LOAD_2), rebuilt)
    pipeline.note_swap(spark, table, rebuilt, False)
    newer = staged(tip_amount="22.00", created_timestamp=LOAD_2 + dt.timedelta(days=1))
    pipeline.upsert_touched_months(spark, table, newer, os.path.join(workdir, "tmp"))
    pipeline.finish_swap(spark, table)
    assert [r.tip_amount for r in spark.read.parquet(table).collect()] == [Decimal("22.00")]


def test_replay_equals_full_build_apart_from_imputation(spark, workdir):
    raw = raw_df(
        spark,
        row(),
        row(vendorid="2", passenger_count="0"),
        row(tip_amount="3.00", total_amount="16.30", created_timestamp=LOAD_2),
    )
    replayed, log = pipeline.replay_loads(spark, raw, workdir)
    full = cleaning.build_staging(raw)
    cols = [c for c in S.TRIP_COLUMNS if c != "passenger_count"]
    assert sorted(map(tuple, replayed.select(*cols).collect())) == sorted(map(tuple, full.select(*cols).collect()))
    assert [entry[0] for entry in log] == [LOAD_1, LOAD_2]


def test_month_layout_equals_copy_on_write(spark, workdir):
    dec = row(tpep_pickup_datetime=dt.datetime(2015, 12, 10, 8), tpep_dropoff_datetime=dt.datetime(2015, 12, 10, 8, 30))
    load1 = raw_df(spark, row(), dec, row(vendorid="2", passenger_count="0"))
    load2 = raw_df(
        spark,
        row(), dec, row(vendorid="2", passenger_count="0"),
        row(tip_amount="5.00", total_amount="18.30", created_timestamp=LOAD_2),
        row(vendorid="2", tpep_pickup_datetime=dt.datetime(2016, 2, 2, 9), tpep_dropoff_datetime=dt.datetime(2016, 2, 2, 9, 9), passenger_count="0", created_timestamp=LOAD_2),
    )
    by_month = os.path.join(workdir, "stg_months")
    pipeline.update_staging_by_month(spark, load1, by_month)
    months = pipeline.update_staging_by_month(spark, load2, by_month)
    s1 = pipeline.update_staging(spark, load1, None, os.path.join(workdir, "s1"))
    s2 = pipeline.update_staging(spark, load2, os.path.join(workdir, "s1"), os.path.join(workdir, "s2"))
    assert sorted(map(tuple, months.select(*S.TRIP_COLUMNS).collect())) == sorted(map(tuple, s2.collect()))
    assert s1.count() == 3
