"""Row numbering through buckets equals one window over the whole group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bahikhata.operators.ranking import leading, number_rows
from bahikhata.sources.tables import Tables


@pytest.mark.parametrize("characters", [1, 3, 50])
@pytest.mark.parametrize("descending", [False, True])
def test_numbering_equals_window(spark, odd_dir, characters, descending):
    p = Tables(spark, odd_dir).products.select("tenant_id", "id", "name", "is_active").distinct()
    name = F.col("name").desc() if descending else F.col("name").asc()
    order = [name, F.col("id").asc(), F.col("is_active").asc()]
    numbered = number_rows(p, ["tenant_id"], leading("name", characters), order, descending=descending)
    w = Window.partitionBy("tenant_id").orderBy(*order)
    assert sorted(numbered.collect(), key=str) == sorted(
        p.withColumn("position", F.row_number().over(w)).collect(), key=str)


def test_numbering_of_one_large_group_with_null_keys(spark):
    """Made-up rows: one group holds nearly all rows, some without a key."""
    rows = [("hot", None if i % 7 == 0 else f"k{i % 7}", i) for i in range(300)] + [("cold", "x", i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, k string, id int")
    got = number_rows(df, ["g"], F.col("k"), [F.col("k").asc(), F.col("id").asc()])
    pos = {(r.g, r.id): r.position for r in got.collect()}
    want = sorted((k or "", i) for g, k, i in rows if g == "hot")
    assert [pos[("hot", i)] for _, i in want] == list(range(1, 301))
    assert [pos[("cold", i)] for i in range(3)] == [1, 2, 3]
