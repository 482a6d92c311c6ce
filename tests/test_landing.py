"""CSV landing files: header binding, null tokens, rejects and load-once.

Every file and value here is made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cabflow import schemas as S
from cabflow.sources import landing as L
from cabflow.sources.ingest import ingest_landing_files
from tests.rows import LOAD_1, raw_df, row

HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,pickup_latitude,RatecodeID,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount"
LINE = "1,2016-01-04 10:00:00,2016-01-04 10:15:00,2,3.00,-73.99,40.75,1,N,-73.98,40.76,1,12.00,0.50,0.50,2.00,0.00,0.30,15.30"
NOW = dt.datetime(2016, 3, 6)


def reorder(line: str, names: list[str], order: list[str]) -> str:
    values = dict(zip(names, line.split(",")))
    return ",".join(values[n] for n in order)


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def landing_folder(root):
    names = HEADER.split(",")
    reversed_names = list(reversed(names))
    write(root, "in/a.csv", HEADER + "\n" + LINE + "\n")
    write(root, "in/b.csv", ",".join(n.upper() for n in reversed_names) + "\r\n" + reorder(LINE, names, reversed_names) + "\r\n")
    missing = [n for n in names if n != "improvement_surcharge"] + ["congestion_fee"]
    values = dict(zip(names, LINE.split(",")))
    write(root, "in/c.csv", ",".join(missing) + "\n" + ",".join(values.get(n, "9.99") for n in missing))
    tokens = LINE.replace(",2,3.00,", ",\\N, NULL ,").replace(",N,", ",null,").replace(",0.30,", ",,")
    write(root, "in/d.csv", HEADER + "\n" + tokens + "\n" + LINE.replace("2016-01-04 10:00:00", "2016-02-30 10:00:00") + "\n" + LINE + ",extra\n" + " 2 ," + LINE[2:])
    write(root, "in/TRIPS.CSV", HEADER + "\n" + LINE)
    write(root, "in/notes.txt", "notes")


def test_listing_and_binding(spark, workdir):
    landing_folder(workdir)
    listing = L.list_landing_files(spark, workdir)
    assert sorted(r.file_path for r in L.csv_listing(listing).collect()) == ["in/TRIPS.CSV", "in/a.csv", "in/b.csv", "in/c.csv", "in/d.csv"]
    assert sorted(r.file_path for r in L.loadable_files(listing).collect()) == ["in/a.csv", "in/b.csv", "in/c.csv", "in/d.csv"]
    lines = L.read_landing_lines(spark, workdir, ["in/a.csv", "in/b.csv", "in/c.csv", "in/d.csv"])
    assert lines.filter(F.col("file_path") == "in/a.csv").count() == 2
    parsed = {(r.file_path, r.line_number): r for r in L.parse_by_header(lines).collect()}
    a, b, c = parsed[("in/a.csv", 2)], parsed[("in/b.csv", 2)], parsed[("in/c.csv", 2)]
    for col in S.RAW_CSV_COLUMNS:
        assert a[col] == b[col], col
    assert c.improvement_surcharge is None and c.total_amount == "15.30"
    rejected = {(r.file_path, r.line_number): r.reason for r in L.quarantine_lines(L.bind_lines(lines)).collect()}
    assert rejected == {("in/d.csv", 3): "bad_timestamp", ("in/d.csv", 4): "field_count"}


def test_ingest_once(spark, workdir):
    landing = os.path.join(workdir, "landing")
    landing_folder(landing)
    raw_path = os.path.join(workdir, "raw")
    first = ingest_landing_files(spark, landing, raw_path, NOW, quarantine_path=os.path.join(workdir, "q"))
    rows = first.appended.collect()
    assert sorted(first.loaded_files) == ["in/a.csv", "in/b.csv", "in/c.csv", "in/d.csv"]
    assert len(rows) == 5
    assert first.raw_row_count == 5
    assert all(r.created_timestamp == NOW for r in rows)
    d_rows = [r for r in rows if r.source_file == "in/d.csv"]
    tokens = [r for r in d_rows if r.passenger_count is None]
    assert len(tokens) == 1
    t = tokens[0]
    assert t.trip_distance is None and t.store_and_fwd_flag is None and t.improvement_surcharge is None
    assert any(r.vendorid == "2" for r in d_rows)
    second = ingest_landing_files(spark, landing, raw_path, NOW)
    assert second.loaded_files == [] and second.raw_row_count == 5
    assert os.path.exists(os.path.join(landing, "in/a.csv"))


def test_header_validation(spark, workdir):
    landing_folder(workdir)
    lines = L.read_landing_lines(spark, workdir, ["in/a.csv", "in/b.csv", "in/c.csv"])
    v = {r.file_path: r for r in L.validate_headers(lines).collect()}
    assert v["in/a.csv"].missing == [] and not v["in/a.csv"].reordered
    assert v["in/b.csv"].reordered
    assert v["in/c.csv"].missing == ["improvement_surcharge"] and v["in/c.csv"].unknown == ["congestion_fee"]
    assert all(r.loadable for r in v.values())


def test_null_tokens(spark):
    df = spark.createDataFrame([(" NULL ",), ("\\N",), ("null",), ("Null",), ("",), ("x",)], "v string")
    out = [r.v for r in L.normalize_null_tokens(df).collect()]
    assert out == [None, None, None, "Null", None, "x"]


def test_supplied_load_stamps_are_kept(spark, workdir):
    landing = os.path.join(workdir, "landing")
    supplied = dt.datetime(2016, 3, 1, 12, 0, 0)
    write(landing, "in/s.csv", HEADER + ",created_timestamp\n" + LINE + ",2016-03-01 12:00:00\n" + LINE.replace("10:00:00", "11:00:00") + ",\n")
    out = ingest_landing_files(spark, landing, os.path.join(workdir, "raw"), NOW).appended.collect()
    assert sorted(r.created_timestamp for r in out) == [supplied, NOW]


def test_line_numbers_are_exact_across_splits(spark, workdir):
    # A made-up file large enough to be read as several splits.
    write(workdir, "x/big.csv", "\n".join(f"{i},{'a' * 60}" for i in range(1, 60001)) + "\n")
    write(workdir, "x/small.csv", "h1,h2\r\n1,2\r\n\r\n3,4")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(512 * 1024))
    try:
        lines = L.read_landing_lines(spark, workdir, ["x/big.csv", "x/small.csv"])
        assert spark.read.text(os.path.join(workdir, "x/big.csv")).rdd.getNumPartitions() > 3
        big = lines.filter(F.col("file_path") == "x/big.csv")
        assert big.count() == 60000
        assert big.filter(F.split("line", ",")[0].cast("int") != F.col("line_number")).count() == 0
        small = [tuple(r) for r in lines.filter(F.col("file_path") == "x/small.csv").orderBy("line_number").collect()]
        assert small == [("x/small.csv", 1, "h1,h2\r"), ("x/small.csv", 2, "1,2\r"), ("x/small.csv", 3, "\r"), ("x/small.csv", 4, "3,4")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_files_with_unusual_names_load_once(spark, workdir, scheme):
    landing = os.path.join(workdir, "it's here")
    landing_folder(landing)
    names = ["a b.csv", "a%20c.csv", "d+e.csv", "f'g.csv"]
    source = next(os.path.join(d, f) for d, _, fs in os.walk(landing) for f in fs if f.endswith(".csv"))
    text = open(source).read()
    for name in names:
        write(landing, name, text)
    raw = os.path.join(workdir, "raw")
    run = ingest_landing_files(spark, scheme + landing, raw, NOW)
    per_file = {r["source_file"]: r["count"] for r in run.appended.groupBy("source_file").count().collect()}
    assert {per_file[name] for name in names} == {per_file[os.path.relpath(source, landing)]}
    assert ingest_landing_files(spark, scheme + landing, raw, NOW).loaded_files == []


def test_incomplete_raw_table_is_an_error(spark, workdir):
    from pyspark.errors import AnalysisException

    from cabflow.sources.ingest import read_raw_if_exists

    spark.range(1).write.parquet(os.path.join(workdir, "raw"))
    assert read_raw_if_exists(spark, os.path.join(workdir, "none")) is None
    with pytest.raises(AnalysisException):
        read_raw_if_exists(spark, os.path.join(workdir, "raw"))


def test_freshness_counts_each_file_once_per_load(spark):
    newer = dict(source_file="landing/test/new.csv", source_file_modified=LOAD_1 + dt.timedelta(minutes=30))
    raw = raw_df(spark, row(), row(vendorid="2"), row(**newer), row(created_timestamp=None), row(created_timestamp=LOAD_1 + dt.timedelta(hours=1)))
    found = sorted(map(tuple, L.freshness_lag(raw).collect()))
    assert found == [(LOAD_1, 2, -0.5, 11.75, 24.0), (LOAD_1 + dt.timedelta(hours=1), 1, 25.0, 25.0, 25.0)]
