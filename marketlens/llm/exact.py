"""Exact duplicates by progressive refinement, in DataFrame expressions only.

The first pass takes each text's length and a hash of its beginning.  Only texts that share
both with another are read in full and hashed in the second pass.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import reliable_checkpoint

PREFIX = 256
MARKS = 1 << 20


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` does just that where every character is one byte."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: dict[str, Column] | None = None) -> DataFrame:
    """``keep_id``, ``group_size`` and ``kept`` for every row, with the ``carry`` columns.

    Texts are equal when they differ in the case of A-Z at most; NULL equals the empty text.
    The greatest id of a group stays.  Rows repeated under one id each count in
    ``group_size`` and share its verdict; a NULL id stays only in a group without ids.

    ``carry`` expressions are computed from the input in the second pass.  The groups that
    survive the first pass are told to the second by hash value, at most ``MARKS``
    different ones; more groups than that only mean that more texts are read in full.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    beginning = F.xxhash64(F.octet_length(text), ascii_lower(F.left(text, F.lit(PREFIX))))
    marks = (
        docs.groupBy(beginning.alias("beginning")).count().where("count > 1")
        .select(F.pmod("beginning", F.lit(MARKS)).alias("mark")).distinct()
        .withColumn("shared", F.lit(True))
    )
    rows = (
        docs.select(F.col(id_col).alias("id"), *[c.alias(n) for n, c in (carry or {}).items()],
                    text.alias("_text"), F.pmod(beginning, F.lit(MARKS)).alias("mark"))
        .join(F.broadcast(marks), "mark", "left")
        .select("id", *(carry or {}), F.when(F.col("shared"), F.unhex(F.sha2(ascii_lower(F.col("_text")), 256))).alias("digest"))
    )
    rows = reliable_checkpoint(rows)
    groups = reliable_checkpoint(
        rows.where("digest is not null").groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    )
    grouped = rows.where("digest is not null").join(groups, "digest", "left").drop("digest")
    alone = rows.where("digest is null").drop("digest").select(
        "*", F.lit(None).cast(rows.schema["id"].dataType).alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    size = F.coalesce("group_size", F.lit(1)).cast("long")
    keep = F.when(size > 1, F.col("keep_id")).otherwise(F.col("id"))
    return grouped.union(alone).select(
        F.col("id").alias(id_col), keep.alias("keep_id"), size.alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), *(carry or {}),
    )
