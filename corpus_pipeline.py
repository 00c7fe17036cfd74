"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

Each stage takes the documents that the one before it kept and returns documents again, but
for the last, which returns token ids.  ``run`` writes every stage's result to the shared
folder and reads it back, so a lost executor or a failed stage repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, exact, mixing, quality, similar
from marketlens.llm.components import rows_with_ids, rows_without_ids
from marketlens.llm.queries import MOST_REPEATS, tokenizer_file, words_in
from marketlens.session import new_work_dir, reliable_checkpoint


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents long and varied enough that also read like trusted ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_quality(docs, quality.fit_trusted_text_model(docs, labels))


def with_own_keys(docs: DataFrame) -> DataFrame:
    """Documents with a ``_key`` that no two share: ``doc_id``, or one made from the text.

    The latter is for rows whose ``doc_id`` is NULL or occurs again.  Of those with equal texts
    one is left, as nothing tells them apart.
    """
    counted = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    unclear = reliable_checkpoint(counted.select("doc_id"))
    if unclear.isEmpty():
        return docs.withColumn("_key", F.col("doc_id").cast("long"))
    clear = rows_without_ids(docs, unclear, "doc_id").where("doc_id IS NOT NULL")
    others = rows_with_ids(docs, unclear, "doc_id").select(docs.columns).union(docs.where("doc_id IS NULL"))
    digest = F.sha2(exact.ascii_lower(F.coalesce("text", F.lit(""))), 256)
    others = others.groupBy(digest.alias("digest")).agg(F.max(F.struct(*docs.columns)).alias("row"))
    key = F.shiftrightunsigned(F.xxhash64("digest"), 2).bitwiseOR(F.lit(1 << 62))  # above all usual ids
    return clear.withColumn("_key", F.col("doc_id").cast("long")).union(others.select("row.*", key.alias("_key")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    keyed = with_own_keys(docs)
    dropped = exact.exact_duplicates(keyed, "_key").where("not kept").select("_key")
    return rows_without_ids(keyed, reliable_checkpoint(dropped), "_key").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    keyed = with_own_keys(docs)
    dropped = similar.near_duplicates(keyed, "_key").where("class_id != _key").select("_key")
    return rows_without_ids(keyed, reliable_checkpoint(dropped), "_key").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, small sources up to twice, in reading order."""
    sized = docs.select("doc_id", "source", words_in("text").alias("words"), F.struct("*").alias("document"))
    mixed = mixing.mix_sources(sized, "words", repeats=MOST_REPEATS)
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in the place of texts."""
    return bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near-duplicate join", drop_near_duplicates),
    ("source mixing", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
