import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starload.operators.ordering import dense_number, rank_by, running_max, running_sum


def frame(spark, n=3000, files=5):
    random.seed(7)
    rows = [(f"f{random.randrange(files)}", random.randrange(1, 10**6), random.randrange(5)) for _ in range(n)]
    rows = list({(a, b): (a, b, c) for a, b, c in rows}.values())
    return spark.createDataFrame(rows, "f string, p bigint, v int").repartition(6)


def test_dense_number_matches_row_number(spark):
    df = frame(spark)
    got = dense_number(df, ["f"], "p", "n", width=1000)
    want = df.withColumn("n", F.row_number().over(Window.orderBy("f", "p")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_dense_number_per_segment(spark):
    df = frame(spark)
    got = dense_number(df, ["f"], "p", "n", segment=["f"], width=5000)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("f").orderBy("p")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_running_sum_and_max(spark):
    df = frame(spark)
    w = Window.partitionBy("f").orderBy("p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    got = running_sum(df, ["f"], "p", "v", "s", inclusive=False, width=777)
    want = df.withColumn("s", F.sum("v").over(w) - F.col("v"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    got = running_max(df, ["f"], "p", F.when(F.col("v") > 2, F.col("p")), "m", width=777)
    want = df.withColumn("m", F.max(F.when(F.col("v") > 2, F.col("p"))).over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rank_by_matches_window_rank(spark):
    df = frame(spark)
    got = rank_by(df, [F.col("v").desc()], "r", "rank", num_partitions=3)
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc())))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    got = rank_by(df, [F.col("v")], "r", "dense_rank", num_partitions=3)
    want = df.withColumn("r", F.dense_rank().over(Window.orderBy("v")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
