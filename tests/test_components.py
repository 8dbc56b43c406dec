from pyspark.sql import functions as F

from boxoffice.operators.components import connected_components


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 300)}


def test_components_of_names(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("y", "x"), ("z", "z")], "a string, b string")
    assert {tuple(r) for r in connected_components(links).collect()} == {("b", "a"), ("c", "a"), ("y", "x")}
