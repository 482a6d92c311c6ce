"""Rows repeated in every column, on made-up rows."""

from cabflow.plans.raw_jobs import repeated_rows


def test_only_rows_with_a_repeated_hash_are_grouped_whole(spark):
    values = [("a", None), ("a", None), (None, "a"), ("b", "c"), ("b", "c"), ("b", "c"), ("b", "C"), (None, None), (None, None)]
    found = repeated_rows(spark.createDataFrame(values, "x string, y string"))
    assert {tuple(r) for r in found.collect()} == {("a", None, 2), ("b", "c", 3), (None, None, 2)}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
