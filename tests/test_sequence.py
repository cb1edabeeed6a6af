"""Bucketed sequence helpers against plain per-key windows, on made-up skewed rows."""

import random

from pyspark.sql import Window, functions as F

from poststream.operators.sequence import with_running_max_before, with_sequence
from poststream.operators.topk import top_k_per_group


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None, "d"])
        rows.append((key, rnd.randrange(0, 50), i, rnd.randrange(0, 5) if rnd.random() > 0.1 else None))
    return rows


def test_sequence_matches_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, id int, v int")
    bucket = F.floor(F.col("t") / 7)
    got = with_sequence(df, ["k"], ["t", "id"], bucket, prev=("p", F.col("v")), next=("nx", F.col("id")),
                        position="pos", total="tot")
    got = with_running_max_before(got, ["k"], ["t", "id"], bucket, F.col("v"), "mx")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("k", "t", "id", "v",
                     F.lag("v").over(w).alias("p"), F.lead("id").over(w).alias("nx"),
                     (F.row_number().over(w) - 1).alias("pos"), F.count("*").over(Window.partitionBy("k")).alias("tot"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"))
    cols = ["k", "t", "id", "v", "p", "nx", "pos", "tot", "mx"]
    assert sorted(got.select(*cols).collect(), key=repr) == sorted(want.select(*cols).collect(), key=repr)


def test_salted_top_k_matches_plain_ranking(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, id int, v int")
    order = [F.col("t").desc(), F.col("id")]
    got = top_k_per_group(df, ["k"], order, 10, F.col("id"), salts=16).select("k", "rank", "id")
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 10").select("k", "rank", "id")
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
