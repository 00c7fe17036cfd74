"""Connected components and lookups of rows by id, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import reliable_checkpoint

MARKS = 1 << 20
MAPPED_MARKS = 1 << 26  # bits of a map of hash values, 8 MB


def _near_and_far(rows: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose id may be among ``ids``, and rows whose id is not.

    The ids' hash values, at most ``MARKS`` different ones, are broadcast, so wide rows that
    need no join are told apart where they are read.
    """
    mark = F.pmod(F.xxhash64(id_col), F.lit(MARKS))
    marks = F.broadcast(ids.select(mark.alias("_mark")).distinct())
    return tuple(rows.join(marks, mark == marks["_mark"], how) for how in ("left_semi", "left_anti"))


def rows_with_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows whose ``id_col`` occurs in ``ids``, with the columns of ``ids``."""
    return _near_and_far(rows, ids, id_col)[0].join(ids, id_col)


def all_rows_with_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """All rows, with the columns of ``ids`` where ``id_col`` occurs there and NULL elsewhere."""
    near, far = _near_and_far(rows, ids, id_col)
    return near.join(ids, id_col, "left").unionByName(far, allowMissingColumns=True)


def rows_without_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows whose ``id_col`` does not occur in ``ids``."""
    near, far = _near_and_far(rows, ids, id_col)
    return near.join(ids, id_col, "left_anti").unionByName(far)


def flag_rows_with_ids(rows: DataFrame, ids: DataFrame, id_col: str, flag: str) -> DataFrame:
    """All rows, with a column ``flag``: whether ``id_col`` occurs in ``ids``, which has each id once.

    Wide rows mostly stay where they are read.  First the ids are joined by themselves.  Two maps
    of their hash values, broadcast and of one size for any number of rows, then tell which
    values stand for ids that occur, and which for others.  Only rows whose value stands for
    both are shuffled: 1 in 100 among a million ids, 1 in 10 among 15 million.
    """
    held = ids.select(id_col, F.lit(True).alias(flag)).hint("merge")
    mark = F.shiftrightunsigned(F.xxhash64(id_col), 65 - MAPPED_MARKS.bit_length())
    part, place = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    known = rows.select(id_col).distinct().join(held, id_col, "left")
    maps = (
        known.select(part.alias("_part"), place.alias("_place"), flag)
        .repartition("_part")  # before they are built, as a map of few ids is as large as one of many
        .groupBy("_part").agg(
            F.bitmap_construct_agg(F.when(F.col(flag), F.col("_place"))).alias("_inside"),
            F.bitmap_construct_agg(F.when(F.col(flag).isNull(), F.col("_place"))).alias("_outside"),
        )
    )

    def is_in(bits: str) -> Column:
        byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
        return F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1

    placed = rows.join(F.broadcast(maps), part == maps["_part"]).select(
        *rows.columns, is_in("_inside").alias(flag), (is_in("_inside") & is_in("_outside")).alias("_unclear"))
    joined = placed.where("_unclear").select(rows.columns).join(held, id_col, "left")
    return placed.where("not _unclear").drop("_unclear").unionByName(
        joined.withColumn(flag, F.col(flag).isNotNull()))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (a, b); a component is its least node.

    Each pass hangs every node's greater neighbours, then its smaller ones, below the least
    node it knows, until the links are stars (large-star and small-star of Kiveris et al.).
    A node with very many links costs no more than its rows: minima are combined before the
    shuffle, and the joins are plain ones, whose large partitions Spark splits.
    """
    links = reliable_checkpoint(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m")
        )
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = reliable_checkpoint(large.where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = reliable_checkpoint(small.where("a != b").union(least).distinct())
