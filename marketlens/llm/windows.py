"""Remove word windows that occur more than once, found through a count-min sketch.

A window is ``WINDOW`` words in a row.  Each window is represented by the least hash among the
``GRAM``-word sequences in it, which neighbouring windows mostly share, so the sketch counts one
occurrence for about a dozen windows.  Equal windows at different places have different
occurrences of an equal sequence: the estimate is never below a window's true count.

First every task sketches its texts and the sketches are added up.  Then only windows whose
estimate is two or more are dealt out and grouped by 128-bit fingerprints of their words, which
settles exactly which of them repeat.  A sketch that is too small for its corpus lets more
windows through to that step; it never loses one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import all_rows_with_ids
from marketlens.llm.words import Texts, mix, texts
from marketlens.session import reliable_checkpoint

WINDOW = 35
GRAM = 12
SALTS = 0x51ED270B7F4A7C15, 0x2545F4914F6CDD1D  # one for each row of the sketch
CHUNKS = 1024  # parts of the sketch that are added up by themselves
LEAST_CELLS, MOST_CELLS = 1 << 14, 1 << 29  # in a row; the most take 128 MB for both rows
COMMON = 20_000  # occurrences from which a sequence's windows are dealt one by one
SHARD_BYTES = 5_000_000  # of text for each shard
HELD = 1_500_000  # windows or sequences that a task holds before it passes them on


def _slide(least: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``least`` (or greatest) of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = least(values[:-step], values[step:])
        done += step
    return values


def _least_sequences(block: Texts, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """First word and least sequence of every window, and each occurrence of a least sequence."""
    grams = np.maximum(block.sequences(gram), np.uint64(1))
    width = window - gram + 1
    if len(grams) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    least = _slide(np.minimum, grams, width)
    inside = block.word_text[: len(least)] == block.word_text[window - 1 :]
    edge = np.zeros(width - 1, np.uint64)
    greatest = _slide(np.maximum, np.concatenate([edge, np.where(inside, least, np.uint64(0)), edge]), width)
    at = np.flatnonzero(inside)
    return at, least[at], grams[greatest == grams]


def _cells(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each value in each row; the rows lie one after the other."""
    return [
        (mix(values ^ np.uint64(salt)) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits)
        for row, salt in enumerate(SALTS)
    ]


@dataclass(frozen=True)
class WindowSketch:
    """Which cells count two or more, as bits, and which count ``COMMON`` or more, as a sorted list."""

    bits: int
    repeated: np.ndarray
    common: np.ndarray

    def seen_twice(self, values: np.ndarray) -> np.ndarray:
        """False only for values that certainly occur once."""
        flags = [self.repeated[c >> 3] >> (7 - (c & 7)).astype(np.uint8) & 1 for c in _cells(values, self.bits)]
        return np.minimum(*flags).astype(bool)

    def seen_often(self, values: np.ndarray) -> np.ndarray:
        return np.logical_and(*(np.isin(c, self.common) for c in _cells(values, self.bits)))


def sketch_windows(rows: DataFrame, text_bytes: int, window: int = WINDOW, gram: int = GRAM,
                   common: int = COMMON) -> WindowSketch:
    """The sum of the sketches of all tasks over the column ``text``.

    A row has a cell for about 32 bytes of text, which keeps most single windows out up to
    some 20 GB of text; from there on the sketch stays at its greatest size.
    """
    bits = (min(max(text_bytes // 32, LEAST_CELLS), MOST_CELLS) - 1).bit_length()
    part = (len(SALTS) << bits) // CHUNKS

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        cells, times = np.unique(np.concatenate(_cells(np.concatenate(held), bits)), return_counts=True)
        bounds = np.searchsorted(cells, np.arange(CHUNKS + 1) * part)
        some = np.flatnonzero(np.diff(bounds))
        compress = zstandard.ZstdCompressor(level=1).compress
        found, steps = times.astype("<u4"), np.diff(cells, prepend=0).astype("<u4")
        steps[bounds[some]] = cells[bounds[some]] - some * part
        pack = [[compress(x[bounds[k] : bounds[k + 1]].tobytes()) for k in some] for x in (steps, found)]
        return pa.record_batch([pa.array(some, pa.int32()), *(pa.array(p, pa.binary()) for p in pack)],
                               names=["chunk", "cells", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in texts(batch.column(0)):
                held.append(_least_sequences(block, window, gram)[2])
                size += len(held[-1])
                if size >= HELD:
                    yield counted(held)
                    held, size = [], 0
        if size:
            yield counted(held)

    def add(chunk: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        total = np.zeros(part, np.int64)
        for cells, times in zip(chunk.column(1), chunk.column(2), strict=True):
            at = np.cumsum(np.frombuffer(expand(cells.as_py()), "<u4"), dtype=np.int64)
            total[at] += np.frombuffer(expand(times.as_py()), "<u4")
        often = np.flatnonzero(total >= common).astype("<u4")
        return pa.table([chunk.column(0)[:1], [np.packbits(total >= 2).tobytes()], [often.tobytes()]],
                        names=["chunk", "repeated", "common"])

    sketches = rows.select("text").mapInArrow(count, "chunk int, cells binary, times binary")
    added = sketches.groupBy("chunk").applyInArrow(add, "chunk int, repeated binary, common binary").collect()
    repeated, often = np.zeros((CHUNKS, part // 8), np.uint8), [np.empty(0, np.int64)]
    for row in added:
        repeated[row.chunk] = np.frombuffer(row.repeated, np.uint8)
        often.append(np.frombuffer(row.common, "<u4").astype(np.int64) + row.chunk * part)
    return WindowSketch(bits, repeated.ravel(), np.sort(np.concatenate(often)))


def _same_as_neighbour(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For fingerprints (two columns): which occur again, and which are the first of their kind."""
    order = np.lexsort((prints[:, 1], prints[:, 0]))
    same = (prints[order][1:] == prints[order][:-1]).all(axis=1)
    again, first = np.empty(len(prints), bool), np.empty(len(prints), bool)
    again[order] = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    first[order] = np.concatenate([[True], ~same])[: len(order)]
    return again, first


def _stretches(row: np.ndarray, start: np.ndarray, shard: np.ndarray | None = None) -> np.ndarray:
    """Where windows that follow each other in one text (and shard) begin a new stretch."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    if shard is not None:
        new[1:] |= shard[1:] != shard[:-1]
    return np.flatnonzero(new)


DEALT = pa.schema([("shard", pa.int32()), ("key", pa.binary()), ("start", pa.int32()), ("n", pa.int32()),
                   ("prints", pa.binary())])


def _deal(sketch: WindowSketch, shards: int, window: int, gram: int):
    """Stretches of windows that may repeat, with the fingerprint of each window.

    Windows that a task itself finds twice are settled: they go on without fingerprints, and one
    of each kind is dealt for the others, so copies do not pile up in a shard.  Windows
    under a very common sequence are dealt by their own fingerprints.
    """

    def rows(keys: list, held: list) -> Iterator[pa.RecordBatch]:
        row, start, least, prints = map(np.concatenate, zip(*held, strict=True))
        keys = pa.array(keys, pa.binary())
        again, first = _same_as_neighbour(prints)

        def batch(row, start, begin, shard, prints) -> pa.RecordBatch:
            n = np.diff(np.append(begin, len(row)))
            ends = 16 * np.append(begin, len(row)) if len(prints) else np.zeros(len(begin) + 1)
            data = pa.Array.from_buffers(pa.binary(), len(begin), [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(prints))])
            columns = [shard, keys.take(pa.array(row[begin])), start[begin].astype(np.int32), n.astype(np.int32), data]
            return pa.record_batch([pa.array(c) for c in columns], schema=DEALT)

        if again.any():
            begin = _stretches(row[again], start[again])
            own = np.full(len(begin), -1 - TaskContext.get().partitionId(), np.int32)
            yield batch(row[again], start[again], begin, own, prints[:0])
        row, start, least, prints = row[first], start[first], least[first], prints[first]
        by = np.where(sketch.seen_often(least), prints[:, 0], least) if len(sketch.common) else least
        shard = (mix(by) % np.uint64(shards)).astype(np.int32)
        begin = _stretches(row, start, shard)
        yield batch(row, start, begin, shard[begin], prints)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held, size = [], [], 0
        for batch in batches:
            for block in texts(batch.column(1)):
                at, least, _ = _least_sequences(block, window, gram)
                some = sketch.seen_twice(least)
                at, least = at[some], least[some]
                if len(at):
                    text = block.word_text[at]
                    prints = np.stack([block.sequences(window, salt)[at] for salt in (0, SALTS[0])], axis=1)
                    held.append((len(keys) + text, at - block.word_offsets[text], least, prints))
                    keys += batch.column(0).slice(block.first, len(block)).to_pylist()
                    size += len(at)
                if size >= HELD:
                    yield from rows(keys, held)
                    keys, held, size = [], [], 0
        if size:
            yield from rows(keys, held)

    return deal


def _repeated(window: int):
    """``key, start, end`` of the stretches of one shard that lie in repeated windows, in words."""

    def find(shard: pa.Table) -> pa.Table:
        key, start, n = shard.column("key"), *(shard.column(c).to_numpy().astype(np.int64) for c in ("start", "n"))
        if shard.column("shard")[0].as_py() < 0:
            return pa.table([key, start, start + n + window - 1], names=["key", "start", "end"])
        prints = np.frombuffer(b"".join(shard.column("prints").to_pylist()), np.uint64).reshape(-1, 2)
        row = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + start[row]
        again = _same_as_neighbour(prints)[0]
        row, at = row[again], at[again]
        begin = _stretches(row, at)
        last = np.append(begin[1:], len(row))[: len(begin)] - 1
        return pa.table([key.take(pa.array(row[begin])), at[begin], at[last] + window], names=["key", "start", "end"])

    return find


def repeated_windows(rows: DataFrame, window: int = WINDOW, gram: int = GRAM, common: int = COMMON) -> DataFrame:
    """``key, start, end``: stretches of words covered by windows that also start elsewhere.

    ``rows`` has a binary ``key`` for each text.  Stretches of a text may touch or overlap.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sketch = sketch_windows(rows, size, window, gram, common)
    dealt = rows.select("key", "text").mapInArrow(
        _deal(sketch, size // SHARD_BYTES + 1, window, gram),
        "shard int, key binary, start int, n int, prints binary")
    return dealt.groupBy("shard").applyInArrow(_repeated(window), "key binary, start long, end long")


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                            measures: dict[str, Callable[[bytes], str]] | None = None) -> DataFrame:
    """``n_words, n_removed`` and ``kept``, the words left of every row, joined by one space.

    Words are separated by ASCII white space.  A word goes if a window that covers it also
    starts at another place, in the same text or another, so no copy of a repeated passage stays.
    With ``measures``, each a function of the kept UTF-8 bytes, their values (string) stand in
    the place of ``kept``.  A NULL or empty text has no words; texts shorter than a window
    stay whole.  Rows may share an id or have none: a repeated row repeats all its windows.
    A text is held whole by one task.
    """
    name = F.concat_ws(":", F.coalesce(F.col(id_col).cast("string"), F.lit("-")), text_col)
    rows = docs.select(F.unhex(F.md5(name)).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = repeated_windows(rows, window).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    results = measures or {"kept": bytes.decode}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                kept, end = [], 0
                for start, stop in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    kept += words[end:start]
                    end = max(end, stop)
                kept += words[end:]
                left = b" ".join(kept)
                found.append([len(words), len(words) - len(kept), *(f(left) for f in results.values())])
            if found:
                columns = [pa.array(c) for c in zip(*found, strict=True)]
                yield pa.record_batch([batch.column(0), *columns], names=[id_col, "n_words", "n_removed", *results])

    joined = all_rows_with_ids(rows, reliable_checkpoint(spans), "key").select("id", "text", "spans")
    schema = ", ".join([f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}", "n_words long, n_removed long",
                        *(f"`{n}` string" for n in results)])
    return joined.mapInArrow(cut, schema)
