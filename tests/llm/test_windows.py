"""Removal of repeated word windows against brute force, and what its sketch promises."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa

from marketlens.llm.queries import repeated_windows_removed
from marketlens.llm.windows import _least_sequences, repeated_windows, remove_repeated_windows, sketch_windows
from marketlens.llm.words import texts

RANDOM = random.Random(11)
WORDS = [f"w{i}" for i in range(500)]
SPACES = [" ", "\n", "\t", "  ", "\r\n", "\x0b", "\x0c"]


def prose(n: int) -> list[str]:
    return RANDOM.choices(WORDS, k=n)


def spaced(words: list[str]) -> str:
    return "".join(w + RANDOM.choice(SPACES) for w in words)


def cases() -> list[str | None]:
    shared, long = prose(60), prose(30_000)
    return [
        None, "", " \n", "one", " ".join(shared[:34]), spaced(shared[:35]), spaced(prose(20) + shared + prose(9)),
        spaced(shared + prose(50) + shared), "a b " * 18, "a b " * 17, "x " * 36, "no break space " * 40,
        spaced(long), spaced([*prose(5), *long[7_000:7_100]]), *[spaced(prose(10) + shared[5:50] + prose(10)) for _ in range(30)],
        *["same text " + " ".join(shared[::-1])] * 4,
    ]


def expected(rows: list[str | None], window: int) -> list[tuple[int, int, str]]:
    split = [(text or "").encode().split() for text in rows]
    times = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    found = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if times[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        found.append((len(words), len(gone), sha256(kept).hexdigest()))
    return found


def test_every_copy_of_a_repeated_window_goes(spark, folder):
    rows = cases()
    got = repeated_windows_removed(spark, folder([(i, t, "s") for i, t in enumerate(rows)])).collect()
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: r.doc_id)] == expected(rows, 35)


def test_rows_that_share_an_id_or_have_none(docs):
    shared = " ".join(prose(40))
    table = docs((1, shared + " end"), (1, "start " + shared), (None, shared), (None, " ".join(prose(40))), (2, "z " * 40),
                 (3, " ".join(WORDS[:50])), (3, " ".join(WORDS[:50])))
    got = sorted((r.doc_id or 0, r.n_removed, r.kept) for r in remove_repeated_windows(table).collect())
    assert [g[:2] for g in got] == [(0, 0), (0, 40), (1, 40), (1, 40), (2, 40), (3, 50), (3, 50)]
    assert got[2][2] == "end" and got[3][2] == "start"


def test_common_sequences_are_dealt_by_window_with_the_same_result(docs):
    shared = prose(50)
    rows = docs(*[" ".join([*prose(40), f"a{i}", *shared, f"z{i}", *prose(40)]) for i in range(60)]).selectExpr("unhex(md5(text)) AS key", "text")

    def gone(common: int) -> set:
        return {(bytes(r.key), at) for r in repeated_windows(rows, common=common).collect() for at in range(r.start, r.end)}

    assert gone(5) == gone(1_000_000) and len(gone(5)) == 60 * 50


def test_the_sketch_never_counts_below_the_truth(docs):
    rows = [t for t in cases() if t]
    sketch = sketch_windows(docs(*rows), 0)
    column = pa.array(rows)
    seen: dict[int, list] = {}
    for block in texts(column):
        at, least, _ = _least_sequences(block, 35, 12)
        for print_, value in zip(block.sequences(35)[at].tolist(), least.tolist(), strict=True):
            seen.setdefault(print_, []).append(value)
    repeated = [v for v in seen.values() if len(v) > 1]
    assert len(repeated) > 50
    assert sketch.seen_twice(np.array([v[0] for v in repeated], np.uint64)).all()
    single = np.array([v[0] for v in seen.values() if len(v) == 1], np.uint64)
    assert sketch.seen_twice(single).mean() < 0.5


def test_an_empty_table(docs):
    assert remove_repeated_windows(docs((1, "x")).where("false")).count() == 0
