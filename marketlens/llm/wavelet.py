"""Token ids in wavelet matrices: a compressed corpus that answers questions in place.

A shard holds the ids of consecutive documents as one bit-plane per bit of an id, highest
bit first.  Each plane lists its bits in an order in which the ids are sorted, stably, by
the bits above.  With a running count of ones, a plane can tell how many ones precede a
position (rank) and where the k-th one stands (select).  From these follow the token at a
position, how often a token occurs before it, and where its k-th occurrence is.

Shards are rows of zstd-compressed Parquet files, so any store that Spark reaches can hold
them, and a reader fetches the shards and columns that it needs.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.llm.bpe import split

SHARD_TOKENS = 1 << 20
CACHED = 900_000  # pieces; encoding one anew costs far more than a lookup
STEP = 512  # bits between two entries of the running count

FORMAT = (
    "part int, start_in_part long, n_tokens long, doc_ids array<{id}>, doc_ends array<long>,"
    " zeros array<long>, planes array<binary>, ones array<binary>"
)


@dataclass
class WaveletMatrix:
    """``n`` values; per plane the number of zeros, the packed bits and the count of ones."""

    n: int
    zeros: list[int]
    planes: list[bytes]
    ones: list[bytes]

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        if len(values) and int(values.max()) >> bits:
            raise ValueError(f"id {values.max()} does not fit into {bits} bits")
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes, ones = [], [], []
        for level in range(bits - 1, -1, -1):
            bit = (values & values.dtype.type(1 << level)) != 0
            plane = np.packbits(bit, bitorder="little")
            planes.append(plane.tobytes())
            steps = np.pad(plane, (0, -len(plane) % (STEP // 8))).view(np.uint64).reshape(-1, STEP // 64)
            counts = np.cumsum(np.bitwise_count(steps).sum(axis=1, dtype=np.uint32), dtype=np.uint32)
            ones.append(np.concatenate([np.zeros(1, np.uint32), counts]).astype("<u4").tobytes())
            low = np.compress(~bit, values)
            values = np.concatenate([low, np.compress(bit, values)])
            zeros.append(len(low))
        return cls(len(values), zeros, planes, ones)

    def values(self) -> np.ndarray:
        """All values in order, from the lowest plane up."""
        values = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level, (zeros, plane) in enumerate(zip(self.zeros[::-1], self.planes[::-1], strict=True)):
            bit = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.n, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~bit)] = values[:zeros]
            above[np.flatnonzero(bit)] = values[zeros:] | values.dtype.type(1 << level)
            values = above
        return values

    def _bit(self, plane: int, at: int) -> int:
        return self.planes[plane][at >> 3] >> (at & 7) & 1

    def _rank(self, plane: int, at: int) -> int:
        """Ones before position ``at``."""
        step = at // STEP
        count = int.from_bytes(self.ones[plane][4 * step : 4 * step + 4], "little")
        rest = int.from_bytes(self.planes[plane][step * STEP // 8 : (at + 7) // 8], "little")
        return count + (rest & ((1 << at - step * STEP) - 1)).bit_count()

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) such bit."""
        low, high = 0, self.n
        while high - low > 1:
            middle = (low + high) // 2
            ones = self._rank(plane, middle)
            low, high = (low, middle) if (ones if bit else middle - ones) > k else (middle, high)
        return low

    def token(self, at: int) -> int:
        """The value at a position."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            bit, ones = self._bit(plane, at), self._rank(plane, at)
            value = value << 1 | bit
            at = zeros + ones if bit else at - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where occurrences of ``value`` before ``end`` stand below the lowest plane."""
        start = 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._rank(plane, start), self._rank(plane, end)
            bit = value >> len(self.zeros) - 1 - plane & 1
            start, end = (zeros + a, zeros + b) if bit else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before position ``end``."""
        start, end = self._range(value, self.n if end is None else end)
        return end - start

    def find(self, value: int, k: int) -> int:
        """Position of the k-th (from 0) occurrence of ``value``; -1 without one."""
        start, end = self._range(value, self.n)
        if not 0 <= k < end - start:
            return -1
        at = start + k
        for plane in range(len(self.zeros) - 1, -1, -1):
            bit = value >> len(self.zeros) - 1 - plane & 1
            at = self._select(plane, bit, at - self.zeros[plane] if bit else at)
        return at


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> Callable[[str | None], bytes]:
    """A function that gives the ids of a whole text, as int32 bytes; a NULL text has none."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenize = Tokenizer.from_file(tokenizer_file).model.tokenize
    # The model reads bytes as letters: printable ones as in Latin-1, the others as those after it, in order.
    letters = sorted(ByteLevel.alphabet())
    after = (letter for letter in letters if ord(letter) > 255)
    letter_of = [chr(byte) if chr(byte) in letters else next(after) for byte in range(256)]

    @lru_cache(CACHED)
    def ids_of(piece: str) -> bytes:
        spelled = piece.encode().decode("latin-1").translate(letter_of)
        return array("i", [token.id for token in tokenize(spelled)]).tobytes()

    return lambda text: b"".join(map(ids_of, split(text or "")))


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                       text_col: str = "text", end_id: int = 0, bits: int = 16,
                       shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text with a byte-level tokenizer and write the ids, in order of id.

    ``end_id`` follows each document; a NULL or empty text is that id alone.  A NULL id comes
    first, and rows with one id follow each other.  A shard closes at the first document end
    past ``shard_tokens``, so a task holds one shard and the longest text.

    The tokenizer splits texts like ``bpe.SPLIT``, without normalizing them, and encodes each
    piece by itself, so a task's process encodes a piece once and then looks it up.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = text_encoder(tokenizer_file), np.int32(end_id).tobytes()
        part, start = TaskContext.get().partitionId(), 0
        ids, ends, buffer = [], [], bytearray()

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(buffer, np.int32), bits)
            columns = [[part], [start], [matrix.n], [ids], [ends], [matrix.zeros], [matrix.planes], [matrix.ones]]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
            )

        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                buffer += ids_of(text.as_py())
                buffer += end
                ids.append(name.as_py())
                ends.append(len(buffer) // 4)
                if ends[-1] >= shard_tokens:
                    yield shard()
                    start += ends[-1]
                    ids, ends, buffer = [], [], bytearray()
        if ids:
            yield shard()

    kind = docs.schema[id_col].dataType
    schema = FORMAT.format(id=kind.simpleString())
    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)
    rows = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    rows.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)


def shard_starts(shards: DataFrame) -> dict[int, int]:
    """Tokens before each part: one number for each task that wrote."""
    sizes = shards.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()
    starts, total = {}, 0
    for part, size in sizes:
        starts[part] = total
        total += size
    return starts


def read_matrix(row) -> WaveletMatrix:
    """The wavelet matrix of one shard row."""
    return WaveletMatrix(row["n_tokens"], list(row["zeros"]), [bytes(p) for p in row["planes"]],
                         [bytes(o) for o in row["ones"]])


def read_documents(shards: DataFrame, id_col: str = "doc_id",
                   measures: dict[str, Callable[[np.ndarray], int]] | None = None) -> DataFrame:
    """``start`` among all ids of the corpus and the ``ids`` of every document written.

    With ``measures``, each a function of a document's ids, their values (long) stand in the
    place of the ids, which then never leave the task that decodes them.
    """
    starts = shard_starts(shards.select("part", "n_tokens"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                values = WaveletMatrix(shard["n_tokens"], shard["zeros"], shard["planes"], []).values()
                values = values.astype(np.int32)
                ends = np.array([0, *shard["doc_ends"]])
                start = ends[:-1] + shard["start_in_part"] + starts[shard["part"]]
                names = pa.array(shard["doc_ids"], batch.schema.field("doc_ids").type.value_type)
                if measures is None:
                    results = {"ids": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))}
                else:
                    lists = [values[a:b] for a, b in zip(ends, ends[1:])]
                    results = {name: pa.array(map(f, lists), pa.int64()) for name, f in measures.items()}
                yield pa.record_batch([names, pa.array(start), *results.values()],
                                      names=[id_col, "start", *results])

    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    results = "ids array<int>" if measures is None else ", ".join(f"`{name}` long" for name in measures)
    return shards.drop("ones").mapInArrow(decode, f"`{id_col}` {kind}, start long, {results}")
