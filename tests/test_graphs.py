"""Connected components."""

from bahikhata.operators import graphs


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in graphs.components(spark, edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
