"""Find benchmark passages in a corpus with an FM-index over each shard of documents.

Every window of `WINDOW` words of a benchmark item is a phrase; a shorter item is one
phrase. A shard's words are numbered by the phrases' vocabulary, any other word ends a
segment, and segments too short for a phrase are left out, which loses no match. The
index holds the Burrows-Wheeler transform of the segments in a wavelet matrix. All
phrases are searched backwards at once, occurrences are located through sampled suffix
positions and merged into spans of words.

Phrases travel to the tasks in blocks of bounded size, so a benchmark of any size can be
searched. A null text or one without words has no hits and, as an item, no phrase.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.text import LOWER, Chunk, Words, byte_hash, chunks

WINDOW = 10
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20
SAMPLING = 8

#: Words are runs of digits, letters and anything outside ASCII.
SEPARATOR = np.ones(256, bool)
SEPARATOR[48:58] = SEPARATOR[97:123] = SEPARATOR[128:] = False

HIT_SCHEMA = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, spans array<struct<start:int,end:int>>"


class WaveletMatrix:
    """A sequence of small numbers with access, and counts of a number before a place."""

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self.bits = bits
        self.ones: list[np.ndarray] = []  # set bits before each place, by level
        self.zeros: list[int] = []
        for level in reversed(range(bits)):
            bit = (values >> level & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]).astype(np.int32))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate([values[~bit], values[bit]])

    def rank(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each value occurs before its place."""
        start, end = np.zeros(len(values), np.int64), places.astype(np.int64)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            one = (values >> level & 1).astype(bool)
            a, b = ones[start], ones[end]
            start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
        return end - start

    def access(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value at each place, and how often it occurs before."""
        start, end, value = np.zeros(len(places), np.int64), places.astype(np.int64), np.zeros(len(places), np.int64)
        for ones, zeros in zip(self.ones, self.zeros):
            one = ones[end + 1] > ones[end]
            a, b = ones[start], ones[end]
            value = value * 2 + one
            start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
        return value, end - start


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the sorted suffixes, by doubling the length they are ranked by."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length, size = 1, len(text)
    while True:
        following = np.zeros(size, np.int64)
        following[: max(0, size - length)] = rank[length:] + 1
        key = rank * (size + 1) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        length *= 2
        if rank[order[-1]] == size - 1 or length >= 2 * size:
            return order


class FMIndex:
    """Counts and locates phrases in a sequence of numbers; 0 separates segments.

    Inside, all numbers are one higher, so that the end of the sequence is the only 0.
    """

    def __init__(self, text: np.ndarray, symbols: int, sampling: int = SAMPLING) -> None:
        text = np.append(text + 1, 0)
        order = suffix_order(text)
        self.matrix = WaveletMatrix(text[order - 1], int(symbols + 1).bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 2))])
        self.sampled = order % sampling == 0
        self.place = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        self.size = len(text)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; rows of `phrases` are padded at the end."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for step in range(1, phrases.shape[1] + 1 if len(phrases) else 1):
            live = np.flatnonzero((high > low) & (lengths >= step))
            if not len(live):
                break
            symbol = phrases[live, lengths[live] - step] + 1
            low[live] = self.before[symbol] + self.matrix.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.matrix.rank(symbol, high[live])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: steps back to a sampled one."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        open_ = np.flatnonzero(~self.sampled[at])
        while len(open_):
            value, rank = self.matrix.access(at[open_])
            at[open_] = self.before[value] + rank
            steps[open_] += 1
            open_ = open_[~self.sampled[at[open_]]]
        return self.samples[self.place[at]] + steps


@dataclass
class Phrases:
    """Distinct phrases of a block of items, as numbers of a vocabulary of word hashes."""

    vocabulary: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray  # item ids phrase by phrase
    first: np.ndarray  # where each phrase's items begin

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.vocabulary >> np.uint64(44)] = True

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers from 1; 0 for a word outside the vocabulary."""
        out = np.zeros(len(hashes), np.int64)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        hit = self.vocabulary[place] == hashes[at]
        out[at[hit]] = place[hit] + 1
        return out


def word_hashes(chunk: Chunk) -> tuple[Words, np.ndarray]:
    """Words of lower-cased texts, and their hashes."""
    lowered = LOWER[chunk.data]
    words = chunk.words(SEPARATOR, lowered)
    return words, byte_hash(lowered)(words.starts, words.ends)


def phrases_of(items: pa.RecordBatch, window: int) -> Phrases | None:
    """Phrases of a batch of (item_id, text); None if no item has a word."""
    hashes, starts, lengths, ids = [], [], [], []
    total = 0
    for chunk in chunks(iter([items])):
        words, hashed = word_hashes(chunk)
        for i, item in enumerate(chunk.rows.column(0).to_pylist()):
            first, n = int(words.first[i]), int(words.counts[i])
            if n and item is not None:
                at = np.arange(first, first + max(1, n - window + 1))
                starts.append(at + total)
                lengths.append(np.full(len(at), min(n, window)))
                ids.append(np.full(len(at), item))
        hashes.append(hashed)
        total += len(hashed)
    if not starts:
        return None
    vocabulary, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
    start, length, item = map(np.concatenate, (starts, lengths, ids))
    cells = start[:, None] + np.arange(window)
    rows = np.where(np.arange(window) < length[:, None], numbers[np.minimum(cells, len(numbers) - 1)] + 1, 0)
    rows, which = np.unique(rows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), item]), axis=1)
    return Phrases(vocabulary, rows, (rows > 0).sum(1), pairs[1], np.searchsorted(pairs[0], np.arange(len(rows) + 1)))


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... for counts[i] numbers, for all i in a row."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + counts, counts)


def occurrences(words: Words, hashed: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a phrase begins: word numbers of the shard, and phrase numbers."""
    numbers = phrases.number(hashed)
    known = np.zeros(len(numbers) + 2, bool)
    known[1:-1] = numbers > 0
    border = np.zeros(len(numbers) + 1, bool)
    border[words.first] = True
    begins = np.flatnonzero(known[1:-1] & (~known[:-2] | border[:-1]))
    stops = np.flatnonzero(known[1:-1] & (~known[2:] | border[1:])) + 1
    long = stops - begins >= phrases.lengths.min()
    begins, sizes = begins[long], (stops - begins)[long]
    if not len(begins):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    origin = spread(begins, sizes + 1)  # a segment and one place for its separator
    text = numbers[np.minimum(origin, len(numbers) - 1)]
    text[np.cumsum(sizes + 1) - 1] = 0
    index = FMIndex(text, len(phrases.vocabulary))
    low, high = index.search(phrases.rows, phrases.lengths)
    found = high - low
    return origin[index.locate(spread(low, found))], np.repeat(np.arange(len(found)), found)


def _hits(chunk: Chunk, blocks: list[Broadcast]) -> tuple[np.ndarray, Words, np.ndarray, np.ndarray]:
    """Which words are hit, the words, and distinct (text, item) pairs."""
    words, hashed = word_hashes(chunk)
    change = np.zeros(len(hashed) + 1, np.int64)
    texts, items = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for block in blocks:
        phrases = block.value
        start, phrase = occurrences(words, hashed, phrases)
        np.add.at(change, start, 1)
        np.add.at(change, start + phrases.lengths[phrase], -1)
        text = np.searchsorted(words.first, start, "right") - 1
        pairs = np.unique(np.stack([text, phrase]), axis=1)
        counts = np.diff(phrases.first)[pairs[1]]
        texts.append(np.repeat(pairs[0], counts))
        items.append(phrases.items[spread(phrases.first[pairs[1]], counts)])
    pairs = np.unique(np.stack([np.concatenate(texts), np.concatenate(items)]), axis=1)
    return np.cumsum(change)[:-1] > 0, words, pairs[0], pairs[1]


def _runs(hit: np.ndarray, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values in hit[first:end], counted from `first`."""
    edges = np.diff(np.concatenate([[0], hit[first:end].astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def phrase_blocks(benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> list[Broadcast]:
    """The benchmark's phrases as broadcast blocks, each of at most `block_bytes` of text or one item."""
    context = benchmark.sparkSession.sparkContext
    blocks, ids, texts, size = [], [], [], 0

    def close() -> None:
        batch = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.large_string())], names=["item_id", "text"])
        if phrases := phrases_of(batch, window):
            blocks.append(context.broadcast(phrases))

    for row in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if size and size + len(row.text) > block_bytes:
            close()
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
    close()
    return blocks


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document row: hit words, the items found in it and the merged word spans."""
    blocks = phrase_blocks(benchmark, window)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, limit=SHARD_BYTES):
            hit, words, texts, items = _hits(chunk, blocks)
            n = chunk.rows.num_rows
            bounds = np.searchsorted(texts, np.arange(n + 1))
            sums = np.concatenate([[0], np.cumsum(hit)])
            n_hit = np.diff(sums[words.first])
            digests, spans = [], []
            for i in range(n):
                names = sorted(map(str, items[bounds[i] : bounds[i + 1]].tolist()))
                digests.append(hashlib.sha256(",".join(names).encode()).hexdigest())
                runs = _runs(hit, words.first[i], words.first[i + 1]) if n_hit[i] else ((), ())
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(*runs)])
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column(0), pa.array(words.counts, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(np.diff(bounds), pa.int64()), pa.array(digests), pa.array(n_hit > 0), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, HIT_SCHEMA)


def cut_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with every benchmark passage cut from the text; other rows and columns as they are.

    A cut runs from the first to the last byte of a hit span and leaves one line break.
    """
    blocks = phrase_blocks(benchmark, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, limit=SHARD_BYTES):
            hit, words, _, _ = _hits(chunk, blocks)
            rows, at = chunk.rows, chunk.rows.schema.get_field_index("text")
            dirty = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit)])[words.first]))
            if len(dirty):
                texts = rows.column(at).to_pylist()
                for i in dirty:
                    text, parts, last = chunk.text(i), [], 0
                    for a, b in zip(*_runs(hit, words.first[i], words.first[i + 1])):
                        parts.append(text[last : words.starts[words.first[i] + a] - chunk.offsets[i]])
                        last = words.ends[words.first[i] + b - 1] - chunk.offsets[i]
                    texts[i] = b"\n".join([*parts, text[last:]]).decode()
                rows = rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))
            yield rows

    return documents.mapInArrow(cut, documents.schema)
