"""Vectorised text handling inside Spark tasks.

Spark hands a task its rows as Arrow batches. The helpers here cut a batch into
chunks of a few megabytes, find every word of a chunk with byte masks and hash
words, word n-grams and passages with prefix sums, so that no Python code runs
per word. Work arrays are bounded by the chunk, not by the batch.

Hashes are 64-bit polynomials over a fixed random byte table. They depend on the
content only, never on the position, process or machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C1B  # odd and 3 modulo 8: powers keep their high bits apart
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.RandomState(20240229).randint(1, 1 << 62, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def byte_table(members: bytes) -> np.ndarray:
    """A lookup table of 256 booleans that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


BLANK = byte_table(b" \t\n\x0b\x0c\r")

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            grown = []
            for factor in (_BASE, _INVERSE):
                powers = np.full(size, factor, np.uint64)
                powers[0] = 1
                grown.append(np.multiply.accumulate(powers))
            self.up, self.down = grown
        return self.up, self.down


_powers = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all output bits depend on all input bits."""
    out = values ^ (values >> np.uint64(33))
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


class SpanHash:
    """Hashes of any number of spans of one sequence, from one prefix sum."""

    def __init__(self, values: np.ndarray) -> None:
        """`values`: the sequence as unsigned 64-bit numbers."""
        up, self._down = _powers.get(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def byte_hash(data: np.ndarray) -> SpanHash:
    """Span hashes over text bytes."""
    return SpanHash(_BYTE_VALUES[data])


def hash_of(text: bytes) -> int:
    """The hash that `byte_hash` gives a span holding exactly these bytes."""
    data = np.frombuffer(text, np.uint8)
    return int(byte_hash(data)(np.array([0]), np.array([len(data)]))[0])


@dataclass
class Words:
    """The words of a chunk: byte spans, and where each text's words begin.

    Words of text i are numbers first[i] up to first[i + 1].
    """

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


@dataclass
class Chunk:
    """Some rows of a batch with the UTF-8 bytes of their texts end to end.

    Text i is data[offsets[i]:offsets[i + 1]]; a null text is empty.
    """

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def words(self, separator: np.ndarray = BLANK, data: np.ndarray | None = None) -> Words:
        """Maximal runs of bytes that `separator` (a byte table) doesn't hold."""
        inside = ~separator[self.data if data is None else data]
        new_text = np.zeros(len(inside) + 1, bool)
        new_text[self.offsets] = True
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | new_text[1:-1]
        stops[:-1] &= ~inside[1:] | new_text[1:-1]
        starts = np.flatnonzero(begins)
        return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, self.offsets))

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut batches into chunks of at most `limit` text bytes, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        if texts.null_count:
            texts = texts.fill_null("")
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer else np.empty(0, np.uint8)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            end = min(end, len(texts))
            yield Chunk(batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            at = end


def sum_by(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups; group i is values[first[i]:first[i + 1]], maybe empty."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def ngram_starts(words: Words, n: int) -> np.ndarray:
    """Numbers of the words at which n consecutive words of one text begin."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.starts))
    return np.flatnonzero(left >= n)


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the signed numbers that Spark holds."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
