"""Run one job over a folder of tables and print (or write) its result.

    python -m cabflow trip_volume_growth /data/tables
    python -m cabflow quality_test_suite /data/tables --out /data/reports/quality

Or run a step of the pipeline over logged tables, which keep their state between runs:

    python -m cabflow load /landing /warehouse      new landing files into raw, staging and core
    python -m cabflow report /warehouse             star and weekly growth report from core
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from cabflow.plans import incremental_jobs, landing_jobs, publish_jobs, quality_jobs, raw_jobs, star_jobs, trip_reports, warehouse
from cabflow.session import build_session
from cabflow.sources.versions import TableLog

MODULES = (star_jobs, quality_jobs, raw_jobs, landing_jobs, trip_reports, incremental_jobs, publish_jobs)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not callable(fn) or name.startswith("_") or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def run_step(step: str, arguments: list[str]) -> None:
    """One step of the pipeline; a failure ends the program with an error."""
    parser = argparse.ArgumentParser(prog=f"cabflow {step}")
    if step == "load":
        parser.add_argument("landing_dir", help="folder that the CSV exports land in")
    parser.add_argument("tables", help="folder of the logged tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(arguments)
    spark = build_session(f"cabflow-{step}", args.master)
    if step == "load":
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        load = warehouse.refresh_core(spark, args.tables, args.landing_dir, now)
        print(f"{len(load.files)} files read; {TableLog(spark, args.tables).notes.get('raw_rows', 0)} raw rows")
    else:
        warehouse.refresh_star_by_month(spark, args.tables)
        warehouse.report(TableLog(spark, args.tables)).show(1000, truncate=False)


def main() -> None:
    if sys.argv[1:2] in (["load"], ["report"]):
        return run_step(sys.argv[1], sys.argv[2:])
    available = jobs()
    parser = argparse.ArgumentParser(prog="cabflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding taxi_trips_raw.parquet and the landing tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args()
    spark = build_session("cabflow-" + args.job, args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
