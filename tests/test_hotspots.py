"""How pickup points are spread over tasks, on made-up points."""

from cabflow.operators.learning import spread_points


def test_no_task_gets_more_points_than_it_should(spark):
    points = spark.range(1000).selectExpr("-74 + id / 1000 AS lon", "40 + id / 1000 AS lat").coalesce(1)
    sizes = spread_points(points, most=100).rdd.glom().map(len).collect()
    assert sum(sizes) == 1000
    assert max(sizes) <= 110
    assert spread_points(points, most=1000).rdd.getNumPartitions() == 1
