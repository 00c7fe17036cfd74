"""Quality rules: surface measures, and how much a text reads like trusted ones.

The second part compares two multinomials over hashed words and word pairs: one counted on
trusted documents, one on the whole corpus.  A document's score is the mean, over its
n-grams, of log(trusted share / corpus share).  Documents that score below what trusted
documents score are rejected.  Every document counts; none is drawn by lot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import flag_rows_with_ids
from marketlens.llm.words import Texts, texts

BUCKETS = 1 << 14
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8
PRIOR = 1_000  # n-grams of corpus text mixed into the trusted counts

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _buckets(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash bucket of every word and word pair."""
    at, pairs = block.windows(2)
    grams = np.concatenate([block.words, pairs]) >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return np.concatenate([block.word_text, block.word_text[at]]), grams.astype(np.int64)


def _repeated_lines(block: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, per text."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.union1d(block.offsets[:-1], breaks + 1)
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))[: len(starts)]
    ends = ends - ((ends > starts) & (block.data[ends - 1] == 0x0A))
    filled = np.concatenate([[0], np.cumsum(block.in_word)])
    keep = filled[ends] > filled[starts]
    starts, ends = starts[keep], ends[keep]
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    order = np.lexsort((block.hashes(starts, ends), text))
    text, line = text[order], block.hashes(starts, ends)[order]
    again = (text[1:] == text[:-1]) & (line[1:] == line[:-1])
    return np.bincount(text[1:][again], minlength=len(block))


def _repeated_words(block: Texts) -> np.ndarray:
    """Words that lie in a window occurring twice or more in their text, per text."""
    at, window = block.windows(WINDOW)
    # The text's number goes into the key, so equal windows of two texts stay apart.
    key = window + block.word_text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = at[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]] if len(at) else at
    steps = np.bincount(twice, minlength=len(block.words) + 1) - np.bincount(
        twice + WINDOW, minlength=len(block.words) + 1
    )[: len(block.words) + 1]
    covered = np.cumsum(steps)[:-1] > 0
    return np.bincount(block.word_text[covered], minlength=len(block))


def _measure(block: Texts) -> list[np.ndarray]:
    points = block.in_word & ((block.data & 0xC0) != 0x80)
    return [
        np.diff(block.word_offsets),
        block.total(points),
        block.total(SYMBOLS[block.data]),
        _repeated_lines(block),
        _repeated_words(block),
    ]


@dataclass(frozen=True)
class TrustedTextModel:
    """Log ratio per hash bucket, and the least score that is kept."""

    log_ratio: np.ndarray
    threshold: float = -np.inf

    def score(self, block: Texts) -> np.ndarray:
        """Mean log ratio of each text's n-grams; 0 for a text without words."""
        text, bucket = _buckets(block)
        total = np.bincount(text, self.log_ratio[bucket], len(block))
        return total / np.maximum(np.bincount(text, minlength=len(block)), 1)


def _half(id_: Column) -> Column:
    return F.pmod(F.xxhash64(id_), F.lit(2)).cast("int")


def trusted_halves(labels: DataFrame, id_col: str = "doc_id", trusted: str = "quality = 1") -> DataFrame:
    """``id_col, half`` of every trusted document; the id's hash decides between half 0 and 1."""
    ids = labels.where(trusted).where(F.col(id_col).isNotNull()).select(id_col).distinct()
    return ids.withColumn("half", _half(F.col(id_col)))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per bucket: of trusted documents in half 0 and 1, and of others."""
    counts = np.zeros((3, BUCKETS), np.int64)
    for batch in batches:
        half = batch.column("half").to_numpy()
        for block in texts(batch.column("text")):
            text, bucket = _buckets(block)
            place = half[block.first : block.first + len(block)][text] * BUCKETS + bucket
            counts += np.bincount(place, minlength=3 * BUCKETS).reshape(3, BUCKETS)
    some = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([pa.array(some), *map(pa.array, counts[:, some])], names=["bucket", "half_0", "half_1", "others"])


def _scores_by_half(docs: DataFrame, models: list[TrustedTextModel], id_col: str, text_col: str) -> DataFrame:
    """``id_col, n_words, score_0, score_1``: every document under both models."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts(batch.column(1)):
                columns = [np.diff(block.word_offsets), *(model.score(block) for model in models)]
                ids = batch.column(0).slice(block.first, len(block))
                yield pa.record_batch([ids, *map(pa.array, columns)], names=names)

    names = [id_col, "n_words", "score_0", "score_1"]
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, n_words long, score_0 double, score_1 double")


def fit_trusted_text_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text", trusted: str = "quality = 1",
                           reject_share: float = 0.001, margin: float = 0.05) -> TrustedTextModel:
    """Count both multinomials and set the threshold.

    One side counts every document, the other every trusted one.  The threshold lies ``margin``
    below the score that ``reject_share`` of all trusted documents stay under.  There, a
    document is scored by a model that counts only the half of the trusted ones it is not in, as
    its own words would speak for it.  Without trusted documents the model keeps everything.
    """
    halves = trusted_halves(labels, id_col, trusted)
    # Most documents may be labelled, so their ids are no table to broadcast.
    marked = flag_rows_with_ids(docs.select(id_col, F.col(text_col).alias("text")), halves, id_col, "trusted")
    half = _half(F.col(id_col).cast(labels.schema[id_col].dataType))  # as the label's id has it
    rows = (
        marked.select("text", F.when(F.col("trusted"), half).otherwise(2).alias("half"))
        .mapInArrow(_counts, "bucket long, half_0 long, half_1 long, others long")
        .groupBy("bucket").agg(F.sum("half_0"), F.sum("half_1"), F.sum("others")).collect()
    )
    counts = np.zeros((3, BUCKETS))
    for bucket, *found in rows:
        counts[:, bucket] = found
    if not counts[:2].any():
        return TrustedTextModel(np.zeros(BUCKETS))
    # Each share is smoothed with the corpus share, so a rare bucket says little either way.
    corpus = (counts.sum(axis=0) + 1) / (counts.sum() + BUCKETS)

    def model(chosen: np.ndarray) -> TrustedTextModel:
        return TrustedTextModel(np.log((chosen + PRIOR * corpus) / (chosen.sum() + PRIOR) / corpus))

    fitted = model(counts[0] + counts[1])
    if not counts[:2].any(axis=1).all():  # nothing to score the only half by
        return fitted
    scores = _scores_by_half(docs, [model(counts[0]), model(counts[1])], id_col, text_col).where("n_words >= 20")
    other = F.when(F.col("half") == 0, F.col("score_1")).otherwise(F.col("score_0"))
    # Rounded down, so that any number of scores is a bounded number of rows.
    steps = scores.join(halves, id_col).groupBy(F.floor(other * 10_000).alias("step")).count()
    low = steps.agg(F.percentile("step", F.lit(reject_share), F.col("count"))).first()[0]
    return TrustedTextModel(fitted.log_ratio, -np.inf if low is None else low / 10_000 - margin)


def measure_quality(docs: DataFrame, model: TrustedTextModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Surface measures and the model's score, one row for each input row.

    Words are separated by ASCII white space.  A text without words has zero in every
    measure and scores 0.  Repeated rows each get their row; a NULL id stays NULL.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[*_measure(block), model.score(block)] for block in texts(batch.column(1))]
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]
                yield pa.record_batch([batch.column(0), *columns], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, {MEASURES}, score double"
    names = [id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
    return docs.select(id_col, text_col).mapInArrow(measure, schema)


def _base_failed(n_words, n_repeat_words):
    """Too short, or more than 30 in 100 words repeated; for columns and arrays alike."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def judge_quality(docs: DataFrame, model: TrustedTextModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Measures, ``base_failed`` (too short or too repetitive) and the verdict ``kept``."""
    failed = _base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return (
        measure_quality(docs, model, id_col, text_col)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("score") >= model.threshold))
    )


def keep_quality(docs: DataFrame, model: TrustedTextModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, unchanged and where they are."""
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts(batch.column(place)):
                failed = _base_failed(np.diff(block.word_offsets), _repeated_words(block))
                kept = ~failed & (model.score(block) >= model.threshold)
                yield batch.slice(block.first, len(block)).filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)
