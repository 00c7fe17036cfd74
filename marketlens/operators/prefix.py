"""Running totals and dense ranks over a descending order, without one global task.

``SUM(x) OVER (ORDER BY x DESC)`` and ``DENSE_RANK() OVER (ORDER BY x DESC)``
have no partition, so Spark evaluates them in a single task over every row.
Here the same numbers come from three cheap steps:

1. Collapse rows to their distinct measure values (per group).  A value shared by
   millions of rows becomes one row, so a hot value cannot skew a task.
2. Put each value in a *bucket*: a non-decreasing function of the value on a log
   scale (``buckets_per_decade`` buckets per power of ten, sign aware, NULL
   lowest).  The bucket count is bounded by the numeric range, not by the data
   (a few thousand at most), so the per-bucket totals are a table of proven
   small size.  A running total over those few rows gives each bucket the
   weight of all higher buckets.
3. A window partitioned by (group, bucket) finishes the running total inside
   each bucket, and the result is joined back to the rows by value.

Ties share one value row, so they share one running total: the ``RANGE`` frame
the SQL default gives.  NULL sorts after every value and so receives the total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import null_safe_join
from marketlens.session import reliable_checkpoint

DEFAULT_BUCKETS_PER_DECADE = 64
# Values below 10**-_MIN_DECADE in magnitude share the bucket next to zero.
_MIN_DECADE = 4
_NULL_BUCKET = -(1 << 30)


def value_bucket(measure: Column, buckets_per_decade: int = DEFAULT_BUCKETS_PER_DECADE) -> Column:
    """A non-decreasing integer function of ``measure``; NULL maps lowest.

    Equal values always share a bucket, and a larger value never gets a smaller
    bucket, so buckets can be ordered instead of values.
    """
    m = measure.cast("double")
    magnitude = F.greatest(
        F.floor(F.log10(F.abs(m)) * buckets_per_decade) + _MIN_DECADE * buckets_per_decade,
        F.lit(0),
    )
    return (
        F.when(m.isNull(), F.lit(_NULL_BUCKET))
        .when(m > 0, magnitude + 1)
        .when(m < 0, -magnitude - 1)
        .otherwise(F.lit(0))
        .cast("int")
    )


def descending_prefix(values: DataFrame, measure: str, weight: str,
                      partition_by: Sequence[str] = (), out: str = "_prefix",
                      total: str = "_total",
                      buckets_per_decade: int = DEFAULT_BUCKETS_PER_DECADE) -> DataFrame:
    """For rows that are distinct in (``partition_by``, ``measure``), add

    - ``out``: the sum of ``weight`` over the rows of the same partition whose
      measure is at least this row's (NULL measures last, so they get the total);
    - ``total``: the sum of ``weight`` over the partition.

    NULL weights count as nothing; a partition of NULL weights has a NULL total.
    """
    keys = list(partition_by)
    with_bucket = values.withColumn("_bucket", value_bucket(F.col(measure), buckets_per_decade))

    per_bucket = with_bucket.groupBy(*keys, "_bucket").agg(F.sum(weight).alias("_bucket_weight"))
    higher = Window.partitionBy(*keys).orderBy(F.desc("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_bucket_weight").over(higher), F.lit(0)).alias("_offset"),
        F.sum("_bucket_weight").over(Window.partitionBy(*keys)).alias(total),
    )
    if keys:
        # Groups times buckets: small, but not bounded by construction, so the
        # join strategy is left to adaptive execution, which measures it.
        with_offset = null_safe_join(with_bucket, offsets, [*keys, "_bucket"])
    else:
        # At most a few thousand buckets: safe to broadcast at any data size.
        with_offset = with_bucket.join(F.broadcast(offsets), on="_bucket")

    within = Window.partitionBy(*keys, "_bucket").orderBy(F.desc_nulls_last(measure)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return with_offset.withColumn(
        out, F.col("_offset") + F.coalesce(F.sum(weight).over(within), F.lit(0))
    ).drop("_offset", "_bucket")


def cumulative_total(df: DataFrame, measure: str, partition_by: Sequence[str] = (),
                     out: str = "cumulative", total: str = "grand_total",
                     buckets_per_decade: int = DEFAULT_BUCKETS_PER_DECADE,
                     materialize: bool = False) -> DataFrame:
    """Add ``SUM(measure) OVER (PARTITION BY partition_by ORDER BY measure DESC)``.

    ``out`` is the running total with ties sharing it (RANGE frame) and NULL
    measures last; ``total`` is the partition's sum of ``measure``.  The rows
    are read twice (for the value totals and for the join back), so
    ``materialize`` checkpoints them first when they come from costly joins.
    """
    keys = list(partition_by)
    if materialize:
        df = reliable_checkpoint(df)
    values = df.groupBy(*keys, measure).agg(F.sum(measure).alias("_peer_weight"))
    prefixed = descending_prefix(
        values, measure, "_peer_weight", keys, out, total, buckets_per_decade
    ).drop("_peer_weight")
    return null_safe_join(df, prefixed, [*keys, measure])


def dense_rank_desc(df: DataFrame, measure: str, partition_by: Sequence[str] = (),
                    out: str = "rank",
                    buckets_per_decade: int = DEFAULT_BUCKETS_PER_DECADE,
                    materialize: bool = False) -> DataFrame:
    """Add ``DENSE_RANK() OVER (PARTITION BY partition_by ORDER BY measure DESC)``.

    Equal values share a rank and ranks have no gaps; NULL ranks last.
    ``materialize`` checkpoints the rows first, as for ``cumulative_total``.
    """
    keys = list(partition_by)
    if materialize:
        df = reliable_checkpoint(df)
    values = df.select(*keys, measure).distinct().withColumn("_one", F.lit(1).cast("long"))
    ranked = descending_prefix(
        values, measure, "_one", keys, out, "_distinct_values", buckets_per_decade
    ).select(*keys, measure, F.col(out).cast("long").alias(out))
    return null_safe_join(df, ranked, [*keys, measure])
