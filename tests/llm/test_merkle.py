"""The Merkle manifest against a tree built in one piece."""

from __future__ import annotations

import zlib
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from marketlens.llm.merkle import manifest, root_from
from marketlens.llm.queries import dataset_manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def fold(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root over ``nodes``, and for each of them its place and siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            begin = i - i % 16
            path.append((i - begin, nodes[begin:i] + nodes[i + 1 : begin + 16]))
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def lower(text: str | None) -> str | None:
    return text and "".join(c.lower() if c.isascii() else c for c in text)


def expected(rows: list[tuple]) -> dict[int, tuple]:
    """Rows are (doc_id, source, lang, n_chars, text)."""
    ordered = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    groups = [list(g) for _, g in groupby(ordered, key=lambda r: r[1])]
    folded = [fold([row_digest(*r) for r in g]) for g in groups]
    root, tops = fold([f[0] for f in folded])
    found = {}
    for group, (subroot, paths), top in zip(groups, folded, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            leaf = row_digest(*row)
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0
            up = row_digest(*row[:4], lower(row[4])) if changed else leaf
            for place, others in path + top:
                up = digest(*others[:place], up, *others[place:])
            proof = digest(*(o for _, others in path + top for o in others))
            found[row[0]] = (leaf, subroot, root, proof, up, up == root)
    return found


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_one_tree(spark, folder, monkeypatch, levels):
    monkeypatch.setattr("marketlens.llm.merkle.manifest.__defaults__", (*manifest.__defaults__[:-1], levels))
    sizes = {None: 3, "": 1, "big": 1100, "é": 273, "Z": 16, "z": 17, "lone": 1, **{f"s{i}": i % 5 + 1 for i in range(30)}}
    rows = [(s, n) for s, size in sizes.items() for n in range(size)]
    rows = [(i * 7919 % 10_007, None if i % 50 == 3 else f"Text {i} É" * (i % 4), s) for i, (s, _) in enumerate(rows)]
    path = folder(rows)
    stored = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select(
        "doc_id", "source", "lang", "n_chars", "text").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in dataset_manifest(spark, path).collect()}
    assert got == expected(stored)
    assert {v[-1] for v in got.values()} == {True, False}


def test_rows_without_ids_and_repeated_rows_have_valid_proofs(docs):
    table = docs((None, "a"), (None, "a"), (1, "b"), (1, "b"), (1, "c"), (2, None)).withColumn("part", F.lit(1))
    got = manifest(table, ["doc_id", "text"]).withColumn("up", root_from(F.col("leaf"))).collect()
    assert len(got) == 6 and len({r.root for r in got}) == 1 and all(r.up == r.root for r in got)


def test_a_single_row_is_its_own_root_and_no_rows_have_none(docs):
    row = manifest(docs((5, "x")), ["text"]).first()
    assert row.leaf == row.subroot == row.root == row_digest("x") and row.proof == []
    assert manifest(docs((5, "x")).where("false"), ["text"]).count() == 0
