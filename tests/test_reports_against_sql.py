"""Raw, landing, report and check jobs compared with their DuckDB statements
(sf0.01 and the odd tables)."""

import os

import pytest

from cabflow.plans import (
    landing_jobs,
    landing_sql,
    quality_jobs,
    raw_jobs,
    raw_sql,
    trip_reports,
    trip_reports_sql,
)
from tests.duck import same_rows


def data_dir(folder: str) -> str:
    """sf0.01, or the small copy holding NULLs, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def cases():
    out = []
    for jobs, sql in ((raw_jobs, raw_sql), (landing_jobs, landing_sql), (trip_reports, trip_reports_sql), (quality_jobs, trip_reports_sql)):
        for name in sorted(dir(sql)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(jobs, job):
                    out.append((job, getattr(jobs, job), getattr(sql, name)))
    return out


CASES = cases()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, folder, name, job, sql):
    ok, detail = same_rows(job(spark, data_dir(folder)), data_dir(folder), sql, ordered=(name == "top_routes"))
    assert ok, detail
