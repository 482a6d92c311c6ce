"""Distances on points worked out by hand, with and without missing coordinates."""

import pytest

from cabflow.functions.repairs import haversine

POINT = (40.0, -73.0, 41.0, -73.0)


def distance(spark, *point):
    df = spark.createDataFrame([point], "a double, b double, c double, d double")
    return df.select(haversine("a", "b", "c", "d")).first()[0]


def test_one_degree_of_latitude(spark):
    assert distance(spark, *POINT) == pytest.approx(12742 * 3.141592653589793 / 360)


def test_same_point_and_opposite_points(spark):
    assert distance(spark, 40.7, -73.9, 40.7, -73.9) == 0
    assert distance(spark, 0.0, 0.0, 0.0, 180.0) == pytest.approx(12742 * 3.141592653589793 / 2)


@pytest.mark.parametrize("missing", range(4))
def test_missing_coordinate_gives_no_distance(spark, missing):
    assert distance(spark, *(None if i == missing else x for i, x in enumerate(POINT))) is None
