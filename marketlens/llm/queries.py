"""The operators bound to the tables of a dataset folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    bpe,
    exact,
    infill,
    merkle,
    mixing,
    passages,
    quality,
    secrets,
    similar,
    toxicity,
    urls,
    wavelet,
    windows,
)
from marketlens.session import new_work_dir, reliable_checkpoint

MOST_REPEATS = 2.0


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def words_in(text: str) -> Column:
    """Number of words: the size of a text where sources are weighed against each other."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as wavelet-matrix shards; return what reading them back gives."""
    path = new_work_dir(spark, "token-shards")
    wavelet.write_token_shards(_documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"))
    return wavelet.read_documents(spark.read.parquet(path), measures={
        "n_tokens": len, "ids_crc32": lambda ids: zlib.crc32(ids.astype("<u4").tobytes()),
    })


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: all spans, and counts and a digest of those without a maker's mark."""
    found = secrets.find_secrets(_documents(spark, folder))
    general = [rule.kind for rule in secrets.GENERAL_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(general))
    return found.select("doc_id", *map(count, general), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = _documents(spark, folder)
    return quality.judge_quality(docs, quality.fit_trusted_text_model(docs, _labels(spark, folder)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without a third of the labels, which can test it."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit_toxicity(docs, _labels(spark, folder).where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group and verdict of every document among texts equal but for the case of A-Z."""
    text = exact.ascii_lower(F.coalesce("text", F.lit("")))
    return exact.exact_duplicates(_documents(spark, folder), carry={"text_sha256": F.sha2(text, 256)})


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The reading order of a corpus in which small sources pass up to twice."""
    sized = _documents(spark, folder).select("doc_id", "source", words_in("text").alias("n_words"))
    return mixing.mix_sources(reliable_checkpoint(sized), "n_words", repeats=MOST_REPEATS)


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = bpe.encode_texts(_documents(spark, folder).select("doc_id", "text"), ranks)
    return bpe.decode_ids(ids, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_text(html: str) -> Column:
    """The text of a page without tags, comments, scripts and styles."""
    hidden = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(hidden, r"<[^>]*>", " ")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL.

    Where no rule fits, the URL's template decides.  It learns from the pages' own texts, good if
    they read like trusted documents, and from hosts named like spam.  A text of fewer than 20 words
    says nothing.
    """
    model = quality.fit_trusted_text_model(_documents(spark, folder), _labels(spark, folder))
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    pages = pages.select(F.struct("page_id", "url").alias("page"), page_text("html").alias("text"))
    low = F.when(F.col("n_words") >= 20, ~F.col("kept"))
    labelled = reliable_checkpoint(quality.judge_quality(pages, model, "page").select("page.*", low.alias("low")))
    # Nearly every page has a label, so even a host's only page is judged by its own, hardly by the common share.
    return urls.judge_urls(labelled, bad=F.coalesce(urls.spam_host("url"), "low"), weight=0.1)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, and its number of links."""
    return similar.near_duplicates(_documents(spark, folder))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier document has."""
    return passages.remove_repeated_passages(_documents(spark, folder), measures={
        "kept_sha256": lambda kept: hashlib.sha256(kept).hexdigest(),
    })


def repeated_windows_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 35-word windows that occur more than once."""
    return windows.remove_repeated_windows(_documents(spark, folder), measures={
        "kept_sha256": lambda kept: hashlib.sha256(kept).hexdigest(),
    })


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every document for fill-in-middle training, rebuild it, and return digests of both texts."""
    cut = infill.fill_in_middle(_documents(spark, folder))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.original_text(), 256).alias("restored_sha256"),
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the dataset's root, a fifth of them after a change of case.

    ``folded_root`` is the root that a document's present text leads to; where the change made a
    difference, ``verified`` is false.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(changed, merkle.lower_ascii(F.col("text"))).otherwise(F.col("text"))
    present = merkle.row_digest([*(F.col(c) for c in columns[:-1]), text])
    proven = merkle.manifest(_documents(spark, folder), columns, carry={"present": present})
    others = F.array_join(F.transform("proof", lambda level: level["others"]), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(others, 256).alias("proof_sha256"),
        merkle.root_from(F.col("present")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
