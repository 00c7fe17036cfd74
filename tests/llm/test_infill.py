"""Fill-in-middle against a plain version, and the border set against sorted positions."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from marketlens.llm.infill import (
    ArrayContainer,
    BitmapContainer,
    BorderSet,
    RunContainer,
    fill_in_middle,
    original_text,
)
from marketlens.llm.queries import fill_in_middle_texts

RANDOM = random.Random(3)


def test_the_set_selects_from_every_kind_of_container():
    values = np.concatenate([
        np.arange(0, 60_000, 700),  # few: an array
        65_536 + np.flatnonzero(np.random.default_rng(1).random(65_536) < 0.4),  # many: a bitmap
        200_000 + np.arange(30_000),  # in a row: runs, in the container after an empty one
    ])
    borders = BorderSet(values)
    assert {type(c) for c in borders.containers} == {ArrayContainer, BitmapContainer, RunContainer}
    ranks = np.random.default_rng(2).permutation(len(values))
    assert (borders.select(ranks) == values[ranks]).all()


def plain_version(doc_id: int, text: str):
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, whether, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((one % (len(tokens) + 1), two % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or whether % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if order % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_alike_and_can_be_rebuilt(spark, folder):
    signs = ["word", "Two", " ", "\n", "é", "語", "😀", "<", "P", ">", "S>", "<M", "7", "\r"]
    rows = [None, "", "a", "é", "<P>", "a <S> b", "x <M>", "abc" * 100_000, "😀" * 70_000, "a1" * 80_000,
            *["".join(RANDOM.choices(signs, k=RANDOM.randrange(60))) for _ in range(400)]]
    got = fill_in_middle_texts(spark, folder([(i, t, "s") for i, t in enumerate(rows)])).collect()
    forms = set()
    for row in got:
        text = rows[row.doc_id] or ""
        *measures, output = plain_version(row.doc_id, text)
        forms.add(row.form)
        assert list(row)[1:5] == measures
        assert row.output_sha256 == sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == sha256(text.encode()).hexdigest()
    assert len(got) == len(rows) and forms == {"plain", "psm", "spm"}


def test_rates_seeds_and_rows_without_an_id(docs):
    table = docs((None, "some words here"), *[(i, "some words here") for i in range(300)], (7, "some words here"))

    def cut(**options) -> list:
        found = fill_in_middle(table, **options).withColumn("text", original_text())
        return sorted(found.collect(), key=lambda r: (-1 if r.doc_id is None else r.doc_id))

    always = cut(percent=100, suffix_first_percent=100)
    assert always[0].form == "plain" and {r.form for r in always[1:]} == {"spm"}
    assert {r.text for r in always} == {"some words here"}
    assert {r.form for r in cut(percent=0)} == {"plain"}
    again = cut(percent=100, suffix_first_percent=100, seed=2)
    assert [r.output for r in again] != [r.output for r in always]
    assert always[8] == always[9]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_tables_and_texts(docs, rows):
    table = docs(*rows) if rows else docs((1, "x")).where("false")
    assert [(r.n, r.form, r.output) for r in fill_in_middle(table).collect()] == [(0, "plain", "")] * len(rows)
