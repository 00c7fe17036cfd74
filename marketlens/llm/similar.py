"""Near duplicates: documents whose sets of five-word shingles have a high Jaccard similarity.

Bands of MinHash values find the candidates: documents meet where all values of a band are
equal.  A band is as long as it can be while two documents at the wanted similarity still meet
in one of them with the wanted probability.  Documents that meet, directly or through others,
form a cell, and inside a cell every pair is compared exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, rows_with_ids
from marketlens.llm.words import Texts, mix, texts
from marketlens.session import reliable_checkpoint

SHINGLE = 5
TREES = 20
DEPTH = 10
BLOCK = 256
COLUMNS = 4096
_SEEDS = np.random.default_rng(20240603).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """Longest prefix under which a pair at ``similarity`` meets with probability ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingles(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each text's distinct shingles, sorted by both.

    A text of one to four words has one shingle, all its words.
    """
    at, hashes = block.windows(SHINGLE)
    text = [block.word_text[at]]
    hashes = [hashes]
    count = np.diff(block.word_offsets)
    for n in range(1, SHINGLE):
        at, short = block.windows(n)
        whole = count[block.word_text[at]] == n
        text.append(block.word_text[at][whole])
        hashes.append(short[whole])
    text, hashes = np.concatenate(text), np.concatenate(hashes)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _signatures(length: int):
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts(batch.column(1)):
                text, hashes = shingles(block)
                filled, first = np.unique(text, return_index=True)
                if not len(filled):
                    continue
                nodes = np.zeros((TREES, len(filled)), np.uint64)
                for tree in range(TREES):
                    for seed in _SEEDS[tree * DEPTH : tree * DEPTH + length]:
                        nodes[tree] = mix(nodes[tree] * seed + np.minimum.reduceat(hashes * seed, first))
                same = [np.add.reduceat(mix(hashes ^ s), first).view(np.int64) for s in _SEEDS[:2]]
                ids = batch.column(0).take(pa.array(filled + block.first))
                values = pa.array(nodes.T.reshape(-1).view(np.int64))
                nodes = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(filled) + 1, dtype=np.int32) * TREES), values
                )
                yield pa.record_batch([ids, *map(pa.array, same), nodes], names=["id", "s1", "s2", "nodes"])

    return signatures


def _compare(similarity: float):
    """Links inside one cell: per text their number, and the least text it hangs together with."""

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.take(pc.sort_indices(cell, [("id", "ascending"), ("part", "ascending")]))
        ids = cell.column("id").combine_chunks()
        n = len(ids)
        size, text, hashes = np.zeros(n), [], []
        for block in texts(cell.column("text").combine_chunks(), 1 << 62):
            text, hashes = shingles(block)
            size = np.bincount(text, minlength=n).astype(np.float64)
        order = np.argsort(hashes, kind="stable")
        value, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = order[times[column[order]] > 1]  # a shingle of one text meets nothing
        text, column = text[shared], np.unique(column[shared], return_inverse=True)[1]
        common = np.zeros((n, n), np.float32)
        for low in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
            a, b = np.searchsorted(column, [low, low + COLUMNS])
            part = np.zeros((n, COLUMNS), np.float32)
            part[text[a:b], column[a:b] - low] = 1
            common += part @ part.T
        linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-6
        part = cell.column("part").to_numpy()
        if part.min() != part.max():  # two blocks: pairs within one are counted elsewhere
            linked &= part[:, None] != part[None, :]
        np.fill_diagonal(linked, False)
        links = linked @ cell.column("copies").to_numpy()
        least = np.arange(n)
        while True:
            lower = np.minimum(least, np.where(linked, least[None, :], n).min(axis=1))
            lower = lower[lower]
            if (lower == least).all():
                break
            least = lower
        return pa.table({"id": ids, "links": pa.array(links.astype(np.int64)), "least": ids.take(pa.array(least))})

    return compare


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """One row per document: ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents at ``similarity`` or more, copies included.
    Documents linked directly or through others share a class, named by its least id.
    A text without words, and a row without id, is linked to nothing.  Ids should be
    unique; a repeated row counts as one more copy of its text.

    Texts with equal shingle sets are compared once.  A cell of more than ``BLOCK``
    different texts is cut into blocks, each pair of blocks a task's group of its own, so no
    task holds more than two blocks and no pairs are written out.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = reliable_checkpoint(
        rows.where("id is not null").mapInArrow(
            _signatures(prefix_length(similarity, recall)),
            f"id {kind}, s1 long, s2 long, nodes array<long>",
        )
    )
    distinct = reliable_checkpoint(
        signed.groupBy("s1", "s2").agg(
            F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("nodes").alias("nodes")
        )
    )
    below = distinct.select("rep", F.posexplode("nodes").alias("tree", "node"))
    heads = reliable_checkpoint(
        below.groupBy("tree", "node").agg(F.min("rep").alias("head"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    met = below.join(heads, ["tree", "node"]).select(F.col("rep").alias("a"), F.col("head").alias("b"))
    cells = connected_components(met)
    sizes = reliable_checkpoint(cells.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts")))
    placed = (
        cells.join(sizes, "component")
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .join(distinct.select(F.col("rep").alias("node"), "copies"), "node")
        .withColumnRenamed("node", "id")
    )
    other = F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int")))
    compared = reliable_checkpoint(
        rows_with_ids(rows, reliable_checkpoint(placed), "id")
        .withColumn("other", other)
        .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
        .groupBy("component", "low", "high")
        .applyInArrow(_compare(similarity), f"id {kind}, links long, least {kind}")
    )
    classes = connected_components(compared.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    per_text = reliable_checkpoint(
        distinct.drop("nodes").join(links, distinct.rep == links.id, "left").drop("id")
        .join(classes, F.col("rep") == F.col("node"), "left")
        .select("s1", "s2", F.coalesce("component", "rep").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    linked = signed.select("id", "s1", "s2").join(per_text, ["s1", "s2"]).select("id", "class_id", "n_links")
    wordless = rows.where(F.col("id").isNull() | ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return linked.union(wordless.select("id", "id", F.lit(0).cast("long"))).withColumnRenamed("id", id_col)
