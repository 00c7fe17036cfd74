"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic text and one on ordinary text.  A window
that the toxic dictionary shortens more than the ordinary one speaks for toxicity.  A
document's windows are counted by how far they lean, and a logistic curve fitted on other
labelled documents turns the counts into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


GRAM = 6
LEVEL = 9
DICTIONARY_BYTES = 16_384
LEANS = 12  # bytes of difference that are told apart
CACHED = 300_000
LEAST_TEXTS = 20  # of each class, to learn from
LEAST_MARKED = 200  # words with a telling run of bytes, to train the toxic dictionary on them alone
# zstd looks for no match in the last bytes of its input, and stores what it can't shorten.
# A fixed end that both dictionaries hold lets the window before it show its own length.
FRAME = bytes(range(1, 25))


def windows(text: str | None) -> list[str]:
    """The words of a text in lower case; each is compressed with a space on both sides."""
    return (text or "").lower().split()


def _grams(text: str) -> np.ndarray:
    """Distinct runs of ``GRAM`` bytes, packed into integers."""
    data = np.frombuffer(f" {' '.join(windows(text))} ".encode(), np.uint8).astype(np.uint64)
    n = max(len(data) - GRAM + 1, 0)
    packed = np.zeros(n, np.uint64)
    for i in range(GRAM):
        packed = packed << np.uint64(8) | data[i : i + n]
    return np.unique(packed)


def _telling(toxic: list[str], ordinary: list[str]) -> np.ndarray:
    """Runs of bytes that occur in clearly more toxic texts than ordinary ones."""
    runs, times = np.unique(np.concatenate([_grams(t) for t in toxic]), return_counts=True)
    runs, times = runs[times >= 5], times[times >= 5]
    against = np.zeros(len(runs))
    for text in ordinary:
        against += np.isin(runs, _grams(text), assume_unique=True)
    share, other = times / len(toxic), against / len(ordinary)
    pooled = (times + against + 1) / (len(toxic) + len(ordinary))
    z = (share - other) / np.sqrt(pooled * (1 / len(toxic) + 1 / len(ordinary)))
    return runs[(z > 4.5) & (share > 5 * other)]


def _dictionary(samples: list[bytes], group: int, segment: int) -> bytes:
    joined = [b"".join(samples[i : i + group]) for i in range(0, len(samples), group)]
    trained = zstandard.train_dictionary(DICTIONARY_BYTES, joined, k=segment, d=6).as_bytes()
    return trained[-(DICTIONARY_BYTES - 512) :] + FRAME  # the content, without zstd's tables


@dataclass
class ToxicityModel:
    """The content of both dictionaries and the weights of the logistic curve."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray | None = None

    def __post_init__(self) -> None:
        self._leans: dict[str, int] = {}

    def __reduce__(self):
        return ToxicityModel, (self.ordinary, self.toxic, self.weights)

    def _compressors(self):
        if not hasattr(self, "_pair"):
            self._pair = [
                zstandard.ZstdCompressor(
                    level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False,
                    dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                ).compress
                for d in (self.ordinary, self.toxic)
            ]
        return self._pair

    def lean(self, window: str) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one, 0 at least."""
        lean = self._leans.get(window)
        if lean is None:
            if len(self._leans) >= CACHED:
                self._leans.clear()
            ordinary, toxic = self._compressors()
            data = f" {window} ".encode() + FRAME
            lean = self._leans[window] = min(max(len(ordinary(data)) - len(toxic(data)), 0), LEANS - 1)
        return lean

    def features(self, text: str | None) -> np.ndarray:
        """For each lean, how many windows have at least that much, on a log scale."""
        leans = np.frombuffer(bytes(map(self.lean, windows(text))), np.uint8)
        counts = np.bincount(leans, minlength=LEANS)[::-1].cumsum()[::-1]
        return np.concatenate([[1.0], np.log1p(counts), counts[1:] / max(counts[0], 1)])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * w
        bend = (x.T * (weight * p * (1 - p))) @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w += step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_class: int = 4000) -> ToxicityModel:
    """Learn from the whole texts of at most ``per_class`` labelled documents of either class.

    They are the ones whose ids hash lowest; equal texts count once.  Three quarters
    of them train the dictionaries and one the curve, weighted to the classes' true shares.
    With fewer than ``LEAST_TEXTS`` different texts of a class there is nothing to learn from, and
    every document scores the labels' mean.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    shares = {row[0]: row[1] for row in usable.groupBy(label_col).count().collect()}
    order = [F.xxhash64(id_col), F.col(id_col)]
    sample = [usable.where(F.col(label_col) == c).orderBy(*order).limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(sample[0].union(sample[1]).select(id_col, label_col))
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(chosen, id_col)
    rows = sorted((r for r in rows.select(id_col, "text", label_col).collect() if r.text), key=lambda r: r[0])
    texts = {c: list(dict.fromkeys(r.text for r in rows if r[2] == c)) for c in (0, 1)}
    if min(map(len, texts.values())) < LEAST_TEXTS:
        mean = shares.get(1, 0) / max(sum(shares.values()), 1)
        odds = np.log(max(mean, 1e-6) / max(1 - mean, 1e-6))
        return ToxicityModel(FRAME, FRAME, np.array([odds, *[0.0] * (2 * LEANS - 1)]))

    ordinary, toxic = ([t for i, t in enumerate(texts[c]) if i % 4] for c in (0, 1))
    telling = _telling(toxic, ordinary)
    common = [f" {w} ".encode() for t in ordinary for w in windows(t)]
    marked: dict[str, bool] = {}
    for word in (w for t in toxic for w in windows(t)):
        if word not in marked:
            marked[word] = bool(np.isin(_grams(word), telling).any())
    marked_windows = [f" {w} ".encode() for t in toxic for w in windows(t) if marked[w]]
    if len(marked_windows) < LEAST_MARKED:  # nothing tells them apart: train on all toxic text
        marked_windows = [f" {w} ".encode() for t in toxic for w in windows(t)]
    model = ToxicityModel(_dictionary(common, 20, 50), _dictionary(marked_windows, 4, 16))

    held = [(t, c) for c in (0, 1) for t in texts[c][::4]]
    y = np.array([c for _, c in held], float)
    weight = np.where(y == 1, shares[1] / y.sum(), shares[0] / (1 - y).sum()) * len(y) / sum(shares.values())
    model.weights = _logistic(np.array([model.features(t) for t, _ in held]), y, weight)
    return ToxicityModel(model.ordinary, model.toxic, model.weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``score`` in [0, 1] for every row, from its whole text and nothing else.

    A NULL or empty text scores what a text without any leaning window scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double")
