"""Exact duplicates, near duplicates and repeated passages against brute force."""

from __future__ import annotations

import random

import zstandard

from corpus_pipeline import drop_exact_duplicates, drop_near_duplicates, mix
from marketlens.llm.exact import exact_duplicates
from marketlens.llm.passages import DEALT, _common_hashes, _deal, remove_repeated_passages, repeated_passages
from marketlens.llm.similar import BLOCK, near_duplicates, prefix_length

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=5)) for _ in range(3000)]


def prose(n: int) -> list[str]:
    return RANDOM.choices(WORDS, k=n)


def test_exact_duplicates_ignore_the_case_of_ascii_letters_only(docs):
    table = docs((1, "Same text É"), (2, "same TEXT É"), (3, "same text é"), (4, None), (5, ""), (6, "x" * 300_000),
                 (7, "x" * 299_999 + "y"), (None, "alone"))
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(table).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True),
                   6: (6, 1, True), 7: (7, 1, True), None: (None, 1, True)}


def test_near_duplicates_match_all_pairs(docs):
    base = prose(100)
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(0, 100, 9)]
    texts += [" ".join(base), " ".join(base), *(" ".join(prose(60)) for _ in range(20)), "", None, "one two", "one two"]
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    links = [
        sum(1 for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b))
        for i, a in enumerate(sets)
    ]
    got = {r.doc_id: r for r in near_duplicates(docs(*texts)).collect()}
    assert [got[i].n_links for i in range(len(texts))] == links
    assert {got[i].class_id for i in range(14)} == {0} and got[len(texts) - 1].class_id == len(texts) - 2


def test_a_class_larger_than_a_block(docs):
    base = prose(400)
    n = BLOCK + 40
    texts = [" ".join([*base[:i], f"n{i}", *base[i + 1 :]]) for i in range(n)]
    got = near_duplicates(docs(*texts)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, n - 1)}


def test_prefixes_shorten_until_the_recall_is_reached():
    length = prefix_length(0.8, 0.99)
    recall = [1 - (1 - 0.8**k) ** 20 for k in (length, length + 1)]
    assert recall[0] >= 0.99 > recall[1]


def test_repeated_passages_go_from_later_documents(docs):
    shared, long = " ".join(prose(30)), "é" * 40_000
    texts = [f"first {shared} end", f"{shared} {shared}", None, "", shared[:49], "a" * 500, "a" * 60 + "b", long, "x" + long,
             *[f"{shared} {i}" for i in range(20)], *[shared] * 20]
    seen: set[bytes] = set()
    for i, row in enumerate(sorted(remove_repeated_passages(docs(*texts)).collect(), key=lambda r: r.doc_id)):
        data = (texts[i] or "").encode()
        windows = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = bytearray(len(data))
        for p, window in enumerate(windows):
            if window in seen:
                gone[p : p + 50] = b"\1" * 50
        seen.update(windows)
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), spans)


def test_dropping_duplicates_under_repeated_and_missing_ids(spark, docs):
    a, b, c, d, e = (" ".join(prose(60)) for _ in range(5))
    table = docs((1, a), (1, a), (2, a.upper()), (None, b), (None, b), (3, c), (3, b), (None, d), (4, d), (5, e))
    left = drop_exact_duplicates(spark, table, "").collect()
    assert sorted(r.text.lower() for r in left) == sorted([a, b, c, d, e])
    table = docs((1, a), (2, a + " x"), (2, b), (None, c), (None, c + " x"), (None, d), (3, e), (3, e))
    left = drop_near_duplicates(spark, table, "").collect()
    assert sorted(r.text.removesuffix(" x") for r in left) == sorted([a, b, c, d, e])


def test_no_shard_grows_with_the_copies_of_a_passage(docs):
    shared = " ".join(prose(20))
    table = docs(*[" ".join([*prose(10), shared, *prose(10)]) for _ in range(800)])
    rows = table.selectExpr("doc_id AS id", "text")
    common = _common_hashes(rows, 100)
    size: dict[int, int] = {}
    for row in rows.mapInArrow(_deal(50, common), DEALT).collect():
        if row.bundle >= 0:
            size[row.bundle] = size.get(row.bundle, 0) + len(zstandard.ZstdDecompressor().decompress(row.data))
    assert len(size) == 50 and max(size.values()) < 2 * sum(size.values()) / 50

    def gone(common: int) -> set[tuple[int, int]]:
        return {(r.id, at) for r in repeated_passages(table, common=common).collect() for at in range(r.start, r.end)}

    assert gone(100) == gone(1_000_000) and len(gone(100)) >= 799 * len(shared)


def test_empty_tables(docs, spark):
    empty = docs((1, "x")).where("false")
    for operator in (exact_duplicates, near_duplicates, remove_repeated_passages):
        assert operator(empty).count() == 0


def test_columns_named_like_those_of_the_operators(spark, docs):
    """Documents may have any further columns; the stages return them as they came."""
    a, b = " ".join(prose(60)), " ".join(prose(60))
    table = docs((1, a), (2, a), (3, b))
    for name in ("_mark", "mark", "shared", "digest", "size", "tokens", "start", "epoch", "position", "words", "document", "kept"):
        table = table.selectExpr("*", f"'{name}' AS {name}")
    for stage, ids in ((drop_exact_duplicates, [2, 3]), (drop_near_duplicates, [1, 3]), (mix, [1, 2, 3])):
        left = stage(spark, table, "")
        assert left.columns == table.columns
        rows = sorted(left.collect(), key=lambda r: r.doc_id)
        assert [r.doc_id for r in rows] == ids and all(r[name] == name for r in rows for name in table.columns[4:])
