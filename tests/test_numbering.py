import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cabflow.operators.numbering import exclusive_prefix_sum


def test_prefix_sum_equals_a_window(spark):
    rnd = random.Random(5)
    rows = [(m, f"d{rnd.randrange(300):04d}", f"v{i:05d}", rnd.randrange(1, 9)) for m in (1, 2, 3) for i in range(700)]
    df = spark.createDataFrame(rows, "m int, d string, v string, n long")
    got = exclusive_prefix_sum(df, ["m"], ["d", "v"], "n", "off", ranges=7)
    w = Window.partitionBy("m").orderBy("d", "v").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("off", F.coalesce(F.sum("n").over(w), F.lit(0)))
    assert sorted(map(tuple, got.select("m", "d", "v", "n", "off").collect())) == \
        sorted(map(tuple, want.select("m", "d", "v", "n", "off").collect()))


def test_prefix_sum_with_one_group_larger_than_a_range(spark):
    rows = [(1, f"k{i:05d}", 1) for i in range(5000)] + [(2, "k00000", 4)]
    df = spark.createDataFrame(rows, "m int, k string, n long")
    got = {(r.m, r.k): r.off for r in exclusive_prefix_sum(df, ["m"], ["k"], "n", "off", ranges=16).collect()}
    assert got[(1, "k00000")] == 0 and got[(1, "k04999")] == 4999 and got[(2, "k00000")] == 0


def test_small_and_ranged_paths_agree(spark):
    rows = [(m, f"k{i:04d}", i % 5) for m in (1, 2) for i in range(400)]
    df = spark.createDataFrame(rows, "m int, k string, n long")
    small = sorted(map(tuple, exclusive_prefix_sum(df, ["m"], ["k"], "n", "off").collect()))
    ranged = sorted(map(tuple, exclusive_prefix_sum(df, ["m"], ["k"], "n", "off", single_task_rows=10).collect()))
    assert small == ranged
