"""Positions of a global order, and draws by position."""

import random

from pyspark.sql import functions as F

from poststream.operators import sampling
from poststream.operators.sequence import bucket_starts


def test_buckets_start_where_a_single_numbering_puts_them(spark):
    rng = random.Random(3)
    rows = sorted({(rng.randrange(3), rng.randrange(500)) for _ in range(400)})
    df = spark.createDataFrame(rows, "part int, place long")
    got = {(r["_b0"], r["_b1"]): (r["start"], r["n"]) for r in bucket_starts(df, [F.col("part"), F.floor(F.col("place") / 10)], group=4).collect()}
    buckets = [(part, place // 10) for part, place in rows]
    assert got == {b: (buckets.index(b), buckets.count(b)) for b in buckets}


def test_draws_take_the_row_at_their_position(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_STRETCH", 7)
    df = spark.range(0, 300, 3).withColumnRenamed("id", "place")
    draws = spark.createDataFrame([(i, (i * 37) % 100) for i in range(120)], "draw long, pos long")
    drawn = sampling.rows_at_positions(df, draws, ["place"], [F.floor(F.col("place") / 25)])
    assert {r["draw"]: r["place"] for r in drawn.collect()} == {i: (i * 37) % 100 * 3 for i in range(120)}
    assert "NestedLoop" not in drawn._jdf.queryExecution().executedPlan().toString()
    assert sampling.sample_with_replacement(spark, df.limit(0), ["place"], [F.floor(F.col("place") / 25)], 5).count() == 0
