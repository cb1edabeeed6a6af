"""Top-k per group that stays balanced when one group holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    salt_of: Column, salts: int = 64, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be a total order), ranked from 1.

    Rows are first cut to the top ``k`` within (group, salt), where ``salt`` is a
    hash of a row identity, so a huge group is split over ``salts`` tasks; the
    final ranking sees at most ``salts * k`` rows per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salts)))
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return local.withColumn(rank_name, F.row_number().over(w2).cast("int")).where(F.col(rank_name) <= k)
