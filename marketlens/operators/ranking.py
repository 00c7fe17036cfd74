"""Leaderboard cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_dense_rank(df: DataFrame, measure: str, key: str, k: int, out: str) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` and their dense rank on it.

    The cut runs first as a distributed top-k (each task keeps its best ``k``),
    and the rank is then taken over those ``k`` rows only.  That is exact: every
    value larger than a kept value is itself kept, and a dense rank depends only
    on the distinct larger values.  Ties at the cut are broken by ``key``, which
    makes the kept rows repeatable.  NULL measures rank last.
    """
    if k <= 0:
        raise ValueError(f"k must be positive, got {k}")
    top = df.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(key)).limit(k)
    order = Window.orderBy(F.desc_nulls_last(measure))
    return top.withColumn(out, F.dense_rank().over(order).cast("long"))
