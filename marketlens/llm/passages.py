"""Remove passages that repeat across documents, byte by byte.

A byte goes if it lies in a run of ``LENGTH`` bytes that an earlier document also has.  All
runs of that length are sorted, in shards: equal runs share the least hash of the short
strings in them, and that hash names their shard.  Neighbouring runs mostly agree on it, so
they travel as one piece of text.

A passage in very many documents gives as many pieces that differ only where they reach into
its neighbours.  Where a hash would bring together more pieces than make a shard, the runs are
parted again by longer strings, and at last by all their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import all_rows_with_ids
from marketlens.llm.words import BLOCK_BYTES, Texts, mix, texts
from marketlens.session import reliable_checkpoint

LENGTH = 50
SHORT = 10, 30, LENGTH  # the strings whose least hash names a shard, longer where it is common
SHARD_BYTES = 2_000_000
PARTS = 4  # shards that travel together, as small rows would take more room than their text
COMMON = SHARD_BYTES // LENGTH  # pieces under one hash
SEEN = 500  # of them in the sample that finds such hashes
HELD_BYTES = 24_000_000
CHECKED = 1 << 16
LEVEL = 6  # of compression: what is dealt is several times the text
KINDS = np.int64, np.int32, np.int32, np.uint8  # of ids, starts, runs and text bytes


def _indices(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i] .. starts[i] + counts[i] - 1`` for every i, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def _pieces(block: Texts, short: int) -> tuple[np.ndarray, ...]:
    """Text, start, number of runs and least hash of each piece of the block's texts."""
    n = len(block.data) - LENGTH + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    at = np.arange(len(block.data) - short + 1)
    least = block.hashes(at, at + short)
    width, wanted = 1, LENGTH - short + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))[:n]
    inside = np.arange(n) + LENGTH <= block.offsets[text + 1]
    new = np.ones(n, dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    runs = np.diff(np.append(first, n))
    first, runs = first[inside[first]], runs[inside[first]]
    return text[first], first, runs, least[first]


def _has_earlier(ids: np.ndarray, runs: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Which of some pieces have the same bytes as a piece of a document with a smaller id."""
    ends, text, names = np.cumsum(runs + LENGTH - 1).tolist(), data.tobytes(), ids.tolist()
    pieces = [text[a:b] for a, b in zip([0, *ends], ends)]
    least: dict[bytes, int] = {}
    for piece, name in zip(pieces, names, strict=True):
        if least.setdefault(piece, name) > name:
            least[piece] = name
    return np.fromiter((least[piece] < name for piece, name in zip(pieces, names, strict=True)), bool, len(ids))


def _blocks(runs: np.ndarray, data: np.ndarray) -> Iterator[tuple[slice, Texts]]:
    """Pieces as texts, in blocks: hashing needs several times the memory of its text."""
    places = np.concatenate([[0], np.cumsum(runs + LENGTH - 1)])
    cuts = [0, *np.flatnonzero(np.diff(places[:-1] // BLOCK_BYTES)) + 1, len(runs)]
    for a, b in zip(cuts, cuts[1:]):
        yield slice(a, b), Texts(0, places[a : b + 1] - places[a], data[places[a] : places[b]])


def _common_hashes(rows: DataFrame, common: int) -> np.ndarray:
    """Hashes that about ``common`` pieces or more have, as a sample of the rows ``(id, text)`` tells.

    They only decide which shard compares a run, never whether it is compared.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts(batch.column(0)):
                for short in SHORT[:-1]:
                    hashes, times = np.unique(_pieces(block, short)[3], return_counts=True)
                    yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(times)], names=["hash", "n"])

    share = min(1.0, SEEN / common)
    seen = rows.select("text").sample(share, seed=1).mapInArrow(count, "hash long, n long")
    found = seen.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= share * common).select("hash")
    return np.sort(np.array([r[0] for r in found.collect()], np.int64).view(np.uint64))


DEALT = "bundle int, parts binary, ids binary, starts binary, runs binary, data binary"


def _deal(bundles: int, common: np.ndarray):
    """Rows of one bundle's pieces each: their documents, places, numbers of runs, and bytes.

    A bundle is ``PARTS`` shards; ``parts`` says how many of its pieces belong to each.

    Whole pieces that a task finds in an earlier document are not dealt, however many
    documents share them: they are settled, and go without bytes to a shard of the task's own.
    What is left under the ``common`` hashes is parted by longer strings before it is dealt.
    """

    shards = bundles * PARTS

    def hold(held: list[list], columns: tuple[np.ndarray, ...], block: Texts, first: np.ndarray,
             least: np.ndarray, level: int) -> int:
        """Put pieces with their shards, or behind these with the pieces to part at the next level."""
        shard = (mix(least) % np.uint64(shards)).astype(np.int64)
        if len(common) and level < len(SHORT) - 1:
            shard[np.isin(least, common)] = shards + level
        order = np.argsort(shard, kind="stable")
        first, shard, columns = first[order], shard[order], [c[order] for c in columns]
        data = block.data[_indices(first, columns[2] + LENGTH - 1)]
        bounds = np.searchsorted(shard, np.arange(len(held) + 1))
        places = np.concatenate([[0], np.cumsum(columns[2] + LENGTH - 1)])
        for k in np.flatnonzero(np.diff(bounds)):
            a, b = bounds[k], bounds[k + 1]
            held[k].append([*(c[a:b].copy() for c in columns), data[places[a] : places[b]].copy()])
        return len(data)

    def unsettled(parts: list, settled: list) -> list[np.ndarray]:
        *columns, data = map(np.concatenate, zip(*parts, strict=True))
        known = _has_earlier(columns[0], columns[2], data)
        settled.append([c[known] for c in columns])
        return [*(c[~known] for c in columns), data[np.repeat(~known, columns[2] + LENGTH - 1)]]

    def rows(held: list[list]) -> pa.RecordBatch:
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        dealt, settled = {}, []
        for level in range(1, len(SHORT)):
            parts, held[shards + level - 1] = held[shards + level - 1], []
            if parts:
                ids, starts, runs, data = unsettled(parts, settled)
                for part, block in _blocks(runs, data):
                    text, first, n, least = _pieces(block, SHORT[level])
                    columns = ids[part][text], starts[part][text] + first - block.offsets[text], n
                    hold(held, columns, block, first, least, level)
        for k in range(bundles):
            shard = [unsettled(parts, settled) if parts else None for parts in held[k * PARTS : (k + 1) * PARTS]]
            if any(shard):
                sizes = np.array([len(part[0]) if part else 0 for part in shard], np.int32)
                dealt[k] = [*map(np.concatenate, zip(*filter(None, shard), strict=True)), sizes]
        own = -1 - TaskContext.get().partitionId()
        dealt[own] = [*map(np.concatenate, zip(*settled, strict=True)), np.empty(0, np.uint8), np.empty(0, np.int32)]
        columns = [pa.array(dealt, pa.int32()), pa.array([d[-1].tobytes() for d in dealt.values()], pa.binary())]
        for i, kind in enumerate(KINDS):
            values = (d[i] for d in dealt.values())
            if i < 2:  # ids and starts mostly grow in small steps
                values = (np.diff(v, prepend=v.dtype.type(0)) for v in values)
            columns.append(pa.array([compress(v.astype(kind).tobytes()) for v in values], pa.binary()))
        return pa.record_batch(columns, names=["bundle", "parts", "ids", "starts", "runs", "data"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [[] for _ in range(shards + len(SHORT) - 1)], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in texts(batch.column(1)):
                text, first, runs, least = _pieces(block, SHORT[0])
                columns = ids[block.first + text], first - block.offsets[text], runs.astype(np.int64)
                size += hold(held, columns, block, first, least, 0)
                if size >= HELD_BYTES:
                    yield rows(held)
                    held, size = [[] for _ in held], 0
        if size:
            yield rows(held)

    return deal


def _joined(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Settled stretches, with those that overlap made one."""
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > ends[:-1])
    first = np.flatnonzero(new)
    ends = np.maximum.reduceat(ends, first) if len(first) else ends
    return pa.table({"id": ids[first], "start": starts[first], "end": ends})


def _repeats(bundle: pa.Table) -> pa.Table:
    """Stretches of documents in one bundle that an earlier document also has, shard by shard."""
    expand = zstandard.ZstdDecompressor().decompress
    rows = []
    for row in zip(*bundle.columns[1:], strict=True):
        ids, starts, runs, data = (np.frombuffer(expand(c.as_py()), kind) for c, kind in zip(row[1:], KINDS, strict=True))
        ids, starts = np.cumsum(ids, dtype=np.int64), np.cumsum(starts, dtype=np.int64)
        rows.append((np.frombuffer(row[0].as_py(), np.int32), ids, starts, runs.astype(np.int64), data))
    if bundle.column(0)[0].as_py() < 0:
        ids, starts, runs = (np.concatenate([r[i] for r in rows]) for i in (1, 2, 3))
        return _joined(ids, starts, starts + runs + LENGTH - 1)
    shards = [[] for _ in range(PARTS)]
    for sizes, *columns, data in rows:
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        places = np.concatenate([[0], np.cumsum(columns[2] + LENGTH - 1)])[cuts]
        for k in np.flatnonzero(sizes):
            pieces = slice(cuts[k], cuts[k + 1])
            shards[k].append([*(c[pieces] for c in columns), data[places[k] : places[k + 1]]])
    found = [_repeats_in(*map(np.concatenate, zip(*parts, strict=True))) for parts in shards if parts]
    return pa.concat_tables(found)


def _repeats_in(ids: np.ndarray, starts: np.ndarray, runs: np.ndarray, data: np.ndarray) -> pa.Table:
    """The same for the pieces of one shard."""
    places = np.cumsum(runs + LENGTH - 1) - (runs + LENGTH - 1)
    at = _indices(places, runs)
    owner = np.repeat(np.arange(len(ids), dtype=np.int32), runs)
    keys = np.empty(len(at), np.uint64)
    windows = np.append(0, np.cumsum(runs))
    for part, block in _blocks(runs, data):
        w = slice(windows[part.start], windows[part.stop])
        start = at[w] - places[part.start]
        keys[w] = block.hashes(start, start + LENGTH)
    order = np.argsort(keys)
    keys, documents = keys[order], ids[owner[order]]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    later = np.flatnonzero(documents > np.minimum.reduceat(documents, first)[group])
    again, model = order[later], order[first[group[later]]]
    span = np.arange(LENGTH)
    same = [
        (data[at[again[part]][:, None] + span] == data[at[model[part]][:, None] + span]).all(axis=1)
        for part in np.array_split(np.arange(len(again)), len(again) // CHECKED + 1)
    ]
    again = np.sort(again[np.concatenate(same)])
    piece = owner[again]
    place = starts[piece] + at[again] - places[piece]
    joined = np.ones(len(again), dtype=bool)
    joined[1:] = (piece[1:] != piece[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(joined)
    last = np.append(first[1:], len(again))[: len(first)] - 1
    return pa.table({"id": ids[piece[first]], "start": place[first], "end": place[last] + LENGTH})


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      common: int = COMMON) -> DataFrame:
    """``id, start, end``: stretches of UTF-8 bytes that a document with a smaller id also has.

    Stretches of a document may touch or overlap.  Ids are whole numbers; rows without one,
    and repeats within one document or under one id, are not compared.  About ``common``
    pieces of text at most meet because they share a short string.
    """
    rows = docs.where(F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bundles = int(size // (SHARD_BYTES * PARTS)) + 1
    dealt = rows.mapInArrow(_deal(bundles, _common_hashes(rows, common)), DEALT)
    return dealt.groupBy("bundle").applyInArrow(_repeats, "id long, start long, end long")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             measures: dict[str, Callable[[bytes], str]] | None = None) -> DataFrame:
    """``n_bytes, n_removed, n_spans`` and the ``kept`` bytes (binary) of every row.

    ``n_spans`` counts the stretches removed, after touching ones are joined.  What is left
    may end inside a character, so it is bytes.  With ``measures``, each a function of the
    kept bytes, their values (string) stand in the place of the bytes.  A NULL text has none.
    """
    spans = reliable_checkpoint(
        repeated_passages(docs, id_col, text_col).groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    results = measures or {"kept": bytes}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data, kept, end, n_spans = (text.as_py() or "").encode(), [], 0, 0
                for span in found.as_py() or ():
                    if span["start"] > end or not n_spans:
                        kept.append(data[end : span["start"]])
                        n_spans += 1
                    end = max(end, span["end"])
                left = b"".join([*kept, data[end:]])
                rows.append([len(data), len(data) - len(left), n_spans, *(f(left) for f in results.values())])
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            if rows:
                yield pa.record_batch([batch.column(0), *columns], names=names)

    names = [id_col, "n_bytes", "n_removed", "n_spans", *results]
    kind = "string" if measures else "binary"
    schema = ", ".join([f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}",
                        *(f"{n} long" for n in names[1:4]), *(f"`{n}` {kind}" for n in results)])
    joined = all_rows_with_ids(docs.select(id_col, text_col), spans.withColumnRenamed("id", id_col), id_col)
    return joined.select(id_col, text_col, "spans").mapInArrow(cut, schema)
