"""The distributed running total and dense rank equal the plain windows."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.prefix import cumulative_total, dense_rank_desc, value_bucket


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    pool = [Decimal(rnd.choice([-5, 0, 1, 3, 10, 99, 1000, 123456])) / 100 * rnd.choice([1, 1, 7])
            for _ in range(12)]
    rows = []
    for i in range(n):
        value = None if rnd.random() < 0.05 else rnd.choice(pool + [Decimal(rnd.randint(-10**6, 10**9)) / 100])
        group = None if rnd.random() < 0.05 else rnd.choice(["g1", "g2", "g3"])
        rows.append((f"k{i}", group, value))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("grouped", [False, True])
@pytest.mark.parametrize("per_decade", [1, 64])
def test_prefix_equals_plain_windows(spark, seed, grouped, per_decade):
    df = spark.createDataFrame(_rows(seed, 400), "key string, grp string, v decimal(20,2)")
    groups = ["grp"] if grouped else []
    plain = Window.partitionBy(*groups).orderBy(F.desc_nulls_last("v"))
    expected = df.select(
        "key",
        F.sum("v").over(plain.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("v").over(Window.partitionBy(*groups)).alias("tot"),
        F.dense_rank().over(plain).alias("rank"),
    )
    got = cumulative_total(df, "v", groups, out="cum", total="tot", buckets_per_decade=per_decade)
    got = dense_rank_desc(got, "v", groups, out="rank", buckets_per_decade=per_decade)
    got_rows = sorted(got.select("key", "cum", "tot", "rank").collect())
    exp_rows = sorted(expected.collect())
    assert got_rows == exp_rows


def test_bucket_is_monotone(spark):
    values = [None, -1e12, -3.5, -0.001, 0.0, 1e-9, 0.004, 0.01, 0.011, 1.0, 9.99, 10.0, 1e15]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    buckets = [r["b"] for r in df.select(value_bucket(F.col("v")).alias("b")).collect()]
    assert buckets[0] < min(buckets[1:])
    assert buckets[1:] == sorted(buckets[1:])


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_rows(9, 300), "key string, grp string, v decimal(20,2)")
    one = cumulative_total(df.coalesce(1), "v", out="cum").select("key", "cum").collect()
    many = cumulative_total(df.repartition(13), "v", out="cum").select("key", "cum").collect()
    assert sorted(one) == sorted(many)


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("k", [1, 7, 500])
def test_top_k_rank_equals_plain_rank_cut(spark, seed, k):
    from marketlens.operators.ranking import top_k_dense_rank

    df = spark.createDataFrame(_rows(seed, 300), "key string, grp string, v decimal(20,2)")
    plain = Window.orderBy(F.desc_nulls_last("v"))
    expected = (
        df.withColumn("rank", F.dense_rank().over(plain))
        .orderBy(F.desc_nulls_last("v"), F.asc_nulls_last("key"))
        .limit(k)
        .select("key", "v", "rank")
        .collect()
    )
    got = top_k_dense_rank(df, "v", "key", k, "rank").select("key", "v", "rank").collect()
    assert sorted(got) == sorted(expected)
