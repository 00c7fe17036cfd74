"""Byte-level BPE by dynamic programming over prefixes.

The encoding of a byte string ends in one certain token, and what stands before that token
is the encoding of a prefix.  So the last token of every prefix describes all encodings:
the next byte's last token is the one candidate that may follow the token before it.  A
longer text needs only the new bytes, and an edit only the bytes near it.
"""

from __future__ import annotations

import base64
import re
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

# Words, numbers and other runs, each with a space before it; contractions; white space.
SPLIT = regex.compile(
    r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
PLANE = "".join(map(chr, range(1 << 16)))  # the characters that UTF-16 writes as one unit
LOOKAHEAD = 2  # characters after a piece that its end may depend on
CACHED = 150_000
CACHED_PAIRS = 100_000
GROUP = 1 << 20  # characters of texts that are encoded together
SHORT_PIECE = 64
LIST_TOKENS = 1 << 20


@lru_cache(maxsize=1)
def _split_plane() -> re.Pattern:
    """``SPLIT`` for texts of ``PLANE`` characters, in the faster library."""

    def ranges(kind: str) -> str:
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(rf"{kind}+", PLANE))

    letter, number, space = ranges(r"\p{L}"), ranges(r"\p{N}"), ranges(r"\p{White_Space}")
    return re.compile(
        f" ?[{letter}]+| ?[{number}]+|'(?:[stmd]|re|ve|ll)| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def split(text: str) -> list[str]:
    """The pieces of a text that are encoded each by itself."""
    plane = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
    return (_split_plane() if plane else SPLIT).findall(text)


class PieceIds(dict):
    """Ids by piece of text, as int32 bytes; ``encode`` gets all new pieces of some texts at once.

    Beyond ``most`` pieces, those not seen since the last change of generation go.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most: int = CACHED):
        super().__init__()
        self.encode, self.most = encode, most
        self._before: dict[str, bytes] = {}

    def of(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text; a NULL text has none."""
        group, size = [], 0
        for text in texts:
            group.append(split(text or ""))
            size += len(text or "")
            if size >= GROUP:
                yield from self._joined(group)
                group, size = [], 0
        yield from self._joined(group)

    def forget(self) -> None:
        """Free the ids; a process that is done encoding may go on to other work."""
        self.clear()
        self._before = {}

    def _joined(self, group: list[list[str]]) -> Iterator[bytes]:
        if len(self) >= self.most:
            self._before = dict(self)
            self.clear()
        new = set().union(*group).difference(self)
        self.update((piece, self._before[piece]) for piece in new.intersection(self._before))
        new = list(new.difference(self._before))
        self.update(zip(new, self.encode(new), strict=True))
        for pieces in group:
            yield b"".join(map(self.__getitem__, pieces))


class PieceTables:
    """The same search as ``Vocabulary.last_tokens``, for one more byte of many pieces at a time.

    An automaton over the tokens' prefixes names the longest token that a prefix ends in, and
    each token names the next shorter one.  Two tokens may stand next to each other unless
    parts on both sides of their border merge first: the later merge is undone again and again,
    and the parts then next to each other are looked up among all merges.
    """

    def __init__(self, vocabulary: Vocabulary):
        size = max(vocabulary.bytes_of) + 1
        self.length = np.zeros(size, np.int32)
        self.left, self.right = np.arange(size), np.arange(size)  # a single byte has no parts
        self.sound = np.zeros(size, bool)
        nodes: dict[bytes, int] = {b"": 0}
        for token, data in vocabulary.bytes_of.items():
            self.length[token] = len(data)
            pair = vocabulary.merge(token)
            self.sound[token] = pair != (-1, -1)
            if pair and self.sound[token]:
                self.left[token], self.right[token] = pair
            for end in range(1, len(data) + 1):
                nodes.setdefault(data[:end], len(nodes))
        merged = np.flatnonzero(self.left != np.arange(size))
        pairs = self.left[merged] << 32 | self.right[merged]
        order = np.argsort(pairs)
        self.pairs, self.merged = np.append(pairs[order], 1 << 62), np.append(merged[order], 1 << 40)

        self.longest = np.full(len(nodes), -1, np.int32)
        self.shorter = np.full(size, -1, np.int32)
        self.suffix = np.zeros(len(nodes), np.int32)  # the node of the longest proper ending that has one
        edges = np.array([(len(data), nodes[data[:-1]], data[-1], node, vocabulary.ranks.get(data, -1))
                          for data, node in nodes.items() if data])
        place = edges[:, 1] << 8 | edges[:, 2]
        order = np.argsort(place)
        self.edges, self.ends = np.append(place[order], 1 << 62), np.append(edges[order, 3], 0).astype(np.int32)
        edges = edges[np.argsort(edges[:, 0], kind="stable")]  # by length: endings come before what they end
        for level in np.split(edges, np.flatnonzero(np.diff(edges[:, 0])) + 1):
            _, parent, byte, node, token = level.T
            back = np.where(parent > 0, self.step(self.suffix[parent], byte), 0)
            self.suffix[node] = back
            self.longest[node] = np.where(token >= 0, token, self.longest[back])
            self.shorter[token[token >= 0]] = self.longest[back[token >= 0]]

    def step(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The node of the longest ending of each state's bytes and one more byte."""
        found = np.zeros(len(state), np.int32)
        at, state, byte = np.arange(len(state)), state.astype(np.int64), byte.astype(np.int64)
        while len(at):
            edge = state << 8 | byte
            place = np.searchsorted(self.edges, edge)
            there = self.edges[place] == edge
            found[at[there]] = self.ends[place[there]]
            on = ~there & (state > 0)
            at, state, byte = at[on], self.suffix[state[on]].astype(np.int64), byte[on]
        return found

    def follow(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each token may stand after the one before it."""
        fits = self.sound[token]
        at = np.flatnonzero(fits)
        a, b, limit = before[at].astype(np.int64), token[at].astype(np.int64), np.full(len(at), 1 << 40)
        while len(at):
            pair = a << 32 | b
            found = np.searchsorted(self.pairs, pair)
            merges = (self.pairs[found] == pair) & (self.merged[found] < limit)
            fits[at[merges]] = False
            whole_a, whole_b = self.left[a] == a, self.left[b] == b
            undo_a = ~whole_a & (whole_b | (a > b))
            # Of equal merges the left one comes first, so the right one is undone first.
            limit = np.where(undo_a, a, b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            on = ~merges & ~(whole_a & whole_b)
            at, a, b, limit = at[on], a[on], b[on], limit[on]
        return fits

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as int32 bytes."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(pieces), np.uint8)
        first, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        last = np.empty(len(data), np.int32)
        state = np.zeros(len(pieces), np.int32)
        for place in range(sizes[0] if len(sizes) else 0):
            open_ = np.searchsorted(-sizes, -place)  # pieces with a byte here
            here = first[:open_] + place
            state = self.step(state[:open_], data[here])
            token, start = self.longest[state], first[:open_]
            while len(here):
                before = here - self.length[token]
                fits = np.where(before < start, self.sound[token], False)
                inner = np.flatnonzero(before >= start)
                fits[inner] = self.follow(last[before[inner]], token[inner])
                last[here[fits]] = token[fits]
                here, start, token = here[~fits], start[~fits], self.shorter[token[~fits]]
        ids, at, left = np.empty(len(data), np.int32), first + sizes, np.arange(len(pieces))
        begin = at.copy()  # ids fill each piece's room from its end
        while len(left):
            token = last[at[left] - 1]
            begin[left] -= 1
            ids[begin[left]] = token
            at[left] -= self.length[token]
            left = left[at[left] > first[left]]
        buffer, found = ids.tobytes(), [b""] * len(pieces)
        for i, a, b in zip(order.tolist(), (4 * begin).tolist(), (4 * (first + sizes)).tolist(), strict=True):
            found[i] = buffer[a:b]
        return found


class Vocabulary:
    """Tokens and their ranks, and which tokens may stand next to each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = PieceIds(self.encode_pieces)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self._edges: dict[int, tuple | None] = {}
        self._known: dict[int, bool] = {}  # by the first token plus one, and the second

    @cached_property
    def _endings(self) -> dict[bytes, int]:
        """The rank of each token, and -1 for what tokens only end in."""
        return {token[i:]: -1 for token in self.ranks for i in range(1, len(token))} | self.ranks

    @cached_property
    def arrow_tokens(self) -> pa.Array:
        """The bytes of each id."""
        return pa.array(map(self.bytes_of.get, range(max(self.bytes_of) + 1)), pa.binary())

    @cached_property
    def _tables(self) -> PieceTables:
        return PieceTables(self)

    def encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids of each piece, as int32 bytes: short pieces together, long ones one by one."""
        encoded = [piece.encode() for piece in pieces]
        short = iter(self._tables.encode([data for data in encoded if len(data) <= SHORT_PIECE]))
        for data in encoded:
            yield next(short) if len(data) <= SHORT_PIECE else array("i", self.encode_piece(data)).tobytes()

    def encode_piece(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        return [whole] if whole is not None else tokens_of(self, data, self.last_tokens(data))

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """Last token of every prefix; ``known`` has those of the first prefixes."""
        last = known or []
        endings, pairs = self._endings, self._known
        for end in range(len(last) + 1, len(data) + 1):
            found, start = [], end - 1
            token = endings[data[start:end]]
            while token is not None:
                if token >= 0:
                    found.append((last[start - 1] + 1 if start else 0) << 32 | token)
                if not start:
                    break
                start -= 1
                token = endings.get(data[start:end])
            while found:
                pair = found.pop()
                token = pair & 0xFFFFFFFF
                if pair not in pairs:
                    if len(pairs) >= CACHED_PAIRS:
                        pairs.clear()
                    pairs[pair] = self._follows((pair >> 32) - 1 if pair >> 32 else None, token)
                if pairs[pair]:
                    last.append(token)
                    break
        return last

    def merge(self, token: int) -> tuple[int, int] | None:
        """The last two tokens that merge into ``token``; None for a single byte."""
        parts = [bytes([b]) for b in self.bytes_of[token]]
        pair = None
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                return (-1, -1)
            pair = (self.ranks[parts[i]], self.ranks[parts[i + 1]])
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return pair

    def edges(self, token: int) -> tuple[list, list] | None:
        """What stood at a token's left and right edge while it was merged.

        Each entry has a part's bytes, when it came to be and when it was merged on, as
        ranks.  None for a token that its own bytes do not merge into.
        """
        if token not in self._edges:
            pair = self.merge(token)
            if pair == (-1, -1):
                self._edges[token] = None
            else:
                sides = []
                for side in (0, 1):
                    below = [] if pair is None else [
                        (part, born, min(gone, token)) for part, born, gone in self.edges(pair[side])[side]
                    ]
                    born = -1 if pair is None else token
                    sides.append([(self.bytes_of[token], born, 1 << 40), *below])
                self._edges[token] = tuple(sides)
        return self._edges[token]

    def _follows(self, before: int | None, token: int) -> bool:
        """Whether two neighbouring tokens stay apart when their bytes are merged together."""
        if self.edges(token) is None:
            return False
        if before is None:
            return True
        for a, a_born, a_gone in self.edges(before)[1]:
            for b, b_born, b_gone in self.edges(token)[0]:
                if a_born < b_gone and b_born < a_gone:
                    rank = self.ranks.get(a + b)
                    # Of equal merges the left one comes first.
                    if rank is not None and rank < a_gone and rank <= b_gone:
                        return False
        return True


def tokens_of(vocabulary: Vocabulary, data: bytes, last: list[int]) -> list[int]:
    """Walk back from the last token of the whole piece."""
    ids, end = [], len(data)
    while end:
        ids.append(last[end - 1])
        end -= len(vocabulary.bytes_of[last[end - 1]])
    return ids[::-1]


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class EncodedText:
    """A text that keeps its encoding while it is appended to and edited."""

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary = vocabulary
        self.text = ""
        self._ends: list[int] = []
        self._pieces: list[tuple[bytes, list[int]]] = []
        self.append(text)

    @property
    def ids(self) -> list[int]:
        return [t for data, last in self._pieces for t in tokens_of(self.vocabulary, data, last)]

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of ``text[start:end]``.

        Pieces well before the edit stay; from there on the text is split again until a
        piece ends where one did before.  A piece that begins as before keeps its prefixes.
        """
        stay = bisect_right(self._ends, start - LOOKAHEAD)
        old_ends, old_pieces = self._ends, self._pieces
        self.text = self.text[:start] + new + self.text[end:]
        moved = len(new) - (end - start)
        rest = {e + moved: i for i, e in enumerate(old_ends) if e >= end}
        begin = old_ends[stay - 1] if stay else 0
        before = {old_ends[i - 1] if i else 0: old_pieces[i] for i in range(stay, len(old_ends))
                  if (old_ends[i - 1] if i else 0) <= start}
        ends, pieces, tail = old_ends[:stay], old_pieces[:stay], len(old_ends)
        for match in SPLIT.finditer(self.text, begin):
            data = match[0].encode()
            old, last = before.get(match.start(), (b"", []))
            same = next((i for i, (a, b) in enumerate(zip(data, old)) if a != b), min(len(data), len(old)))
            pieces.append((data, self.vocabulary.last_tokens(data, last[:same])))
            ends.append(match.end())
            if match.end() >= start + len(new) and match.end() in rest:
                tail = rest[match.end()] + 1
                break
        self._ends = ends + [e + moved for e in old_ends[tail:]]
        self._pieces = pieces + old_pieces[tail:]


def id_lists(ids: list[bytes]) -> pa.ListArray:
    """int32 buffers as one Arrow list column."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Every row of ``docs`` with ``ids`` (array<int>) in the place of its text.

    A NULL or empty text has no ids.  Long texts are encoded whole, and batches are cut so
    that memory follows the longest text, not the number of rows.
    """
    others = [c for c in docs.columns if c not in (text_col, ids_col)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_vocabulary(rank_file).pieces
        for batch in batches:
            first, held, ids = 0, 0, []
            for row, found in enumerate(pieces.of(text.as_py() for text in batch.column(0))):
                ids.append(found)
                held += len(ids[-1]) // 4
                if held >= LIST_TOKENS or row == batch.num_rows - 1:
                    rest = batch.slice(first, len(ids)).columns[1:]
                    yield pa.record_batch([*rest, id_lists(ids)], names=[*others, ids_col])
                    first, held, ids = row + 1, 0, []
        pieces.forget()

    schema = docs.select(*others).schema.add(ids_col, ArrayType(IntegerType()))
    return docs.select(text_col, *others).mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, rank_file: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes (binary) that each list of ids stands for; NULL for NULL."""
    others = [c for c in docs.columns if c != bytes_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_vocabulary(rank_file).arrow_tokens
        for batch in batches:
            decoded = []
            for ids in batch.column(others.index(ids_col)):
                found = pa.ListArray.from_arrays([0, len(ids)], tokens.take(ids.values)) if ids.is_valid else None
                decoded.append(found and pc.binary_join(found, b"")[0].as_py())
            yield pa.record_batch([*batch.columns, pa.array(decoded, pa.binary())], names=[*others, bytes_col])

    schema = docs.select(*others).schema.add(bytes_col, BinaryType())
    return docs.select(*others).mapInArrow(decode, schema)
