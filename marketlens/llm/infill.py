"""Fill-in-middle: move the middle of a text to its end, so a model learns to fill gaps.

Texts are cut between tokens: runs of the letters A-Z and a-z, and single other characters.  The
borders of a block of texts are one compressed set, in containers of 65,536 positions that are
arrays, bitmaps or runs, whichever is smallest.  The k-th border is found by a search
among the containers' cumulative sizes and a selection within one container.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import Texts, texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SPAN = 1 << 16  # positions of a container
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


class ArrayContainer:
    """A sorted array of 16-bit positions, for few values."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    @staticmethod
    def size(values: np.ndarray) -> int:
        return 2 * len(values)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.values[ranks].astype(np.int64)


class RunContainer:
    """First values of runs, and how many values come before each run."""

    def __init__(self, values: np.ndarray):
        new = np.flatnonzero(np.diff(values, prepend=-2) != 1)
        self.first, self.before = values[new].astype(np.uint16), new.astype(np.uint16)

    @staticmethod
    def size(values: np.ndarray) -> int:
        return 4 * int(np.count_nonzero(np.diff(values, prepend=-2) != 1))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, side="right") - 1
        return self.first[run].astype(np.int64) + ranks - self.before[run]


class BitmapContainer:
    """One bit for each position, and how many are set before each 64 of them."""

    def __init__(self, values: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[values] = True
        self.bytes = np.packbits(bits).reshape(-1, 8)
        self.before = np.cumsum(np.bitwise_count(self.bytes).sum(axis=1)) - np.bitwise_count(self.bytes).sum(axis=1)

    @staticmethod
    def size(values: np.ndarray) -> int:
        return SPAN // 8

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, ranks, side="right") - 1
        seen = np.cumsum(np.unpackbits(self.bytes[word], axis=1), axis=1, dtype=np.int64)
        return 64 * word + (seen > (ranks - self.before[word])[:, None]).argmax(axis=1)


class BorderSet:
    """A set of positions that finds its k-th member without being unpacked."""

    def __init__(self, positions: np.ndarray):
        cuts = np.searchsorted(positions, np.arange(0, (positions[-1] if len(positions) else 0) + SPAN + 1, SPAN))
        self.containers = []
        self.before = cuts[:-1]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            values = positions[a:b] - k * SPAN
            kind = min(ArrayContainer, RunContainer, BitmapContainer, key=lambda c: c.size(values))
            self.containers.append(kind(values))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The positions with ``ranks`` smaller positions before them."""
        found = np.empty(len(ranks), np.int64)
        inside = np.searchsorted(self.before, ranks, side="right") - 1
        for k in np.unique(inside):
            mine = inside == k
            found[mine] = self.containers[k].select(ranks[mine] - self.before[k]) + k * SPAN
        return found


def token_borders(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where tokens start, and the block's end; number of tokens of each text."""
    letter = LETTER[block.data]
    starts = (block.data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    filled = block.offsets[:-1][np.diff(block.offsets) > 0]
    starts[filled] = True
    borders = np.append(np.flatnonzero(starts), len(block.data))
    return borders, np.diff(np.searchsorted(borders, block.offsets))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``n, form, prefix_chars, middle_chars, output`` for every row, ``n`` being its tokens.

    Form ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm`` has the suffix with its
    mark first.  The draws are taken from a hash of ``seed`` and the id, so a rerun cuts alike and
    another seed anew: two cuts, each after any number of tokens; ``percent`` in 100
    texts are cut, ``suffix_first_percent`` of these have the suffix first.  Texts that
    are empty or hold a mark stay ``plain``, as do rows without an id.  A NULL text counts as
    empty.  Repeated rows are cut alike.  A text is held whole by one task.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        for batch in batches:
            drawn = np.stack([c.fill_null(0).to_numpy() for c in batch.columns[2:]])
            known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            for block in texts(batch.column(1)):
                rows = slice(block.first, block.first + len(block))
                one, two, whether, order = drawn[:, rows]
                borders, n = token_borders(block)
                first = np.searchsorted(borders, block.offsets[:-1])
                lower, upper = (f(one % (n + 1), two % (n + 1)) for f in (np.minimum, np.maximum))
                border_set = BorderSet(borders)
                a, b = border_set.select(first + lower), border_set.select(first + upper)
                points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                chars = points[a] - points[block.offsets[:-1]], points[b] - points[a]
                data, output, forms = block.data.tobytes(), [], []
                plain = ~known[rows] | (n == 0) | (whether % 100 >= percent)
                for i, (start, x, y, end) in enumerate(zip(block.offsets.tolist(), a.tolist(), b.tolist(),
                                                           block.offsets[1:].tolist())):
                    text = data[start:end]
                    if plain[i] or any(m in text for m in marks):
                        forms.append(PLAIN)
                        output.append(text)
                        continue
                    parts = [marks[0], data[start:x], marks[1], data[y:end]]
                    suffix_first = order[i] % 100 < suffix_first_percent
                    forms.append(SUFFIX_FIRST if suffix_first else PREFIX_FIRST)
                    parts = parts[2:] + parts[:2] if suffix_first else parts
                    output.append(b"".join([*parts, marks[2], data[x:y]]))
                stayed = np.array(forms) == PLAIN
                yield pa.record_batch([
                    batch.column(0).slice(block.first, len(block)), pa.array(n), pa.array(forms),
                    *(pa.array(c, mask=stayed) for c in chars), pa.array(output, pa.binary()).cast(pa.string()),
                ], names=[id_col, "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, *draws).mapInArrow(
        cut, f"`{id_col}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""

    def between(mark: str, end: str | None) -> Column:
        after = F.substr(F.col(output), F.locate(mark, F.col(output)) + len(mark))
        return after if end is None else F.substring_index(after, end, 1)

    prefix_first = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    suffix_first = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return F.when(F.col(form) == PLAIN, F.col(output)).when(F.col(form) == PREFIX_FIRST, prefix_first).otherwise(suffix_first)
