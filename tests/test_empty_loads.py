"""Jobs that go load by load, over a raw table without any load."""

import pytest

from cabflow import schemas as S
from cabflow.plans import incremental_jobs
from tests.rows import raw_df, row


@pytest.mark.parametrize("job", [incremental_jobs.weekly_revenue_by_load, incremental_jobs.quality_suite_by_load])
def test_no_load_gives_no_rows_but_all_columns(spark, sf001, workdir, job):
    raw_df(spark, row(created_timestamp=None)).write.parquet(f"{workdir}/{S.RAW_TABLE}.parquet")
    none = job(spark, workdir)
    assert none.count() == 0 and none.dtypes == job(spark, sf001).dtypes
