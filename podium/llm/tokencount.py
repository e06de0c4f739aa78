"""Token counts under a unigram model, with the work shared between words by a trie.

A word's tokens are its most probable cut into pieces. The best score of a word's
beginning doesn't depend on what follows, so the distinct words of a chunk are put in a
trie (as sorted words with the length each shares with the one before it) and every
beginning is scored once, a level at a time. The end of a word holds its count.

Pieces come from a public vocabulary file, which doesn't say how probable they are. That is
learned from the corpus by expectation-maximisation: cut all distinct words by the present
probabilities, take each piece's share of the cuts as its new probability, and repeat. The
first probabilities follow the order of the file (Zipf's law). Single bytes serve where no
piece fits. Equal scores go to fewer tokens. A null or empty text has no tokens.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.text import SpanHash, byte_hash, chunks

CHUNK = 8 << 20
CACHED_WORDS = 500_000
#: Longer words are scored one by one: they share no beginnings and would add a level per byte.
LONGEST_SHARED = 64
ROUNDS = 3
#: Uses of a piece that no cut uses: it stays possible.
UNUSED = 0.1
#: The key of a single byte among the costs of pieces.
BYTE = b""
#: A cost keeps the number of tokens in its low bits, so the smallest cost has the fewest.
_COUNT_BITS = 20
_COUNT = (1 << _COUNT_BITS) - 1

COUNT_SCHEMA = "doc_id long, n_words long, n_tokens long"

_counters: dict[int, TokenCounter] = {}


def pieces_of(path: str) -> list[bytes]:
    """Pieces of a SentencePiece file in its order; a leading blank marks a word's start."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=path)
    pieces = [vocabulary.id_to_piece(i) for i in range(len(vocabulary)) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    return [p.replace("▁", " ").encode() for p in pieces]


def usage_costs(pieces: list[bytes], uses: Mapping[bytes, float]) -> dict[bytes, int]:
    """Costs (negative log probabilities, scaled) of pieces by how often each is used.

    The uses of `BYTE` are shared by 256 bytes.
    """
    uses = {p: uses.get(p, 0) or UNUSED for p in [*pieces, BYTE]}
    total = sum(uses.values())
    return {p: (round(1000 * math.log((256 if p == BYTE else 1) * total / n)) << _COUNT_BITS) + 1 for p, n in uses.items()}


def rank_costs(pieces: list[bytes]) -> dict[bytes, int]:
    """Costs of pieces given by falling frequency; a byte's chance is a twentieth of the last piece's."""
    uses = {p: 1 / (rank + 2) for rank, p in reversed(list(enumerate(pieces)))}
    return usage_costs(pieces, uses | {BYTE: 256 / 20 / (len(pieces) + 1)})


@dataclass
class Cuts:
    """Adds up the pieces of the best cuts; word i occurs times[i] times."""

    times: np.ndarray
    uses: np.ndarray

    def add(self, counter: TokenCounter, spans: SpanHash, start: np.ndarray, length: np.ndarray, sizes: np.ndarray) -> None:
        """Follow all words from their ends; sizes[n, i] is that of the last piece in the first n bytes of word i."""
        left, words = length.copy(), np.arange(len(length))
        while len(words):
            size = sizes[left[words], words].astype(np.int64)
            end = start[words] + left[words]
            place = np.where(size > 0, np.searchsorted(counter.hashes, spans(end - size, end)), len(self.uses) - 1)
            self.uses += np.bincount(place, self.times[words], len(self.uses))
            left[words] -= np.maximum(size, 1)
            words = words[left[words] > 0]


class TokenCounter:
    """Counts tokens of words; `costs` are those of `rank_costs` or `usage_costs`."""

    def __init__(self, costs: Mapping[bytes, int]) -> None:
        self.byte_cost = costs[BYTE]
        self.costs = costs = {p: c for p, c in costs.items() if p != BYTE}
        self.longest = max(map(len, costs), default=1)
        ends = np.cumsum([0, *map(len, costs)])
        hashes = byte_hash(np.frombuffer(b"".join(costs), np.uint8))(ends[:-1], ends[1:])
        order = np.argsort(hashes)
        self.pieces = [*map(list(costs).__getitem__, order.tolist()), BYTE]
        self.hashes, self.values = hashes[order], np.fromiter(costs.values(), np.int64, len(costs))[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True
        self.known: dict[bytes, int] = {}

    def _found(self, hashes: np.ndarray) -> np.ndarray:
        """Costs of the pieces with these hashes; a huge number where there is none."""
        out = np.full(len(hashes), 1 << 60, np.int64)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        hit = self.hashes[place] == hashes[at]
        out[at[hit]] = self.values[place[hit]]
        return out

    def cut_long(self, word: bytes) -> tuple[int, list[bytes]]:
        """The cost and the pieces, last one first, of one word, scored beginning by beginning."""
        text, costs, counts, sizes = b" " + word, [0], [0], [0]  # a long word's count could outgrow the low bits of a cost
        for end in range(1, len(text) + 1):
            cost, count, size = costs[-1] + (self.byte_cost >> _COUNT_BITS), counts[-1] + 1, 0
            for start in range(max(0, end - self.longest), end):
                if (piece := self.costs.get(text[start:end])) is not None:
                    cost, count, size = min((cost, count, size), (costs[start] + (piece >> _COUNT_BITS), counts[start] + 1, end - start))
            costs.append(cost)
            counts.append(count)
            sizes.append(size)
        pieces, end = [], len(text)
        while end:
            pieces.append(text[end - sizes[end] : end])
            end -= sizes[end] or 1
        return costs[-1], pieces

    def _score(self, words: list[bytes], cuts: Cuts | None = None) -> np.ndarray:
        """Costs of distinct words given in byte order, at most `LONGEST_SHARED` bytes each."""
        marked = b" " + b" ".join(words)
        data = np.frombuffer(marked, np.uint8)
        length = np.fromiter(map(len, words), np.int64, len(words)) + 1
        start = np.concatenate([[0], np.cumsum(length)[:-1]])
        spans: SpanHash = byte_hash(data)
        shared = np.zeros(len(words), np.int64)  # length of the beginning shared with the word before
        alike = np.arange(1, len(words))
        for depth in range(int(length.max())):
            alike = alike[(length[alike] > depth) & (length[alike - 1] > depth)]
            alike = alike[data[start[alike] + depth] == data[start[alike - 1] + depth]]
            shared[alike] += 1
        best = np.zeros((self.longest + 1, len(words)), np.int64)  # the last levels, by word
        costs = np.zeros(len(words), np.int64)
        sizes = np.zeros((int(length.max()) + 1, len(words)), np.uint16) if cuts else None
        active = np.arange(len(words))
        for depth in range(1, int(length.max()) + 1):
            active = active[length[active] >= depth]
            new = active[(shared[active] < depth)]  # the first word with this beginning stands for all
            place = np.searchsorted(new, active, "right") - 1
            cost, end, last = best[(depth - 1) % len(best), new] + self.byte_cost, start[new] + depth, np.zeros(len(new), np.uint16)
            for size in range(1, min(depth, self.longest) + 1):
                other = best[(depth - size) % len(best), new] + self._found(spans(end - size, end))
                if cuts:
                    last[other < cost] = size
                cost = np.minimum(cost, other)
            best[depth % len(best), active] = cost[place]
            if cuts:
                sizes[depth, active] = last[place]
            ended = active[length[active] == depth]
            costs[ended] = best[depth % len(best), ended]
        if cuts:
            cuts.add(self, spans, start, length, sizes)
        return costs

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of distinct words given in byte order, at most `LONGEST_SHARED` bytes each."""
        return self._score(words) & _COUNT if words else np.empty(0, np.int64)

    def uses(self, words: Mapping[bytes, int]) -> tuple[np.ndarray, float]:
        """How often each of `pieces` is used in the best cuts of words that occur so many times, and the cost of all."""
        short = sorted(w for w in words if len(w) < LONGEST_SHARED)
        cuts = Cuts(np.array([words[w] for w in short], np.float64), np.zeros(len(self.pieces)))
        cost = float(((self._score(short, cuts) >> _COUNT_BITS) * cuts.times).sum()) if short else 0.0
        long = Counter()
        for word in words.keys() - set(short):
            word_cost, pieces = self.cut_long(word)
            cost += word_cost * words[word]
            for piece, n in Counter(pieces).items():
                long[piece] += n * words[word]
        return cuts.uses + [long[p] for p in self.pieces] if long else cuts.uses, cost

    def totals(self, texts: list[bytes]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        split = [text.split() for text in texts]
        known = self.known
        new = sorted(set().union(*split).difference(known))
        short = [w for w in new if len(w) < LONGEST_SHARED]
        fresh = dict(zip(short, self.count(short).tolist()))
        fresh.update((w, len(self.cut_long(w)[1])) for w in new if len(w) >= LONGEST_SHARED)
        if len(known) + len(fresh) <= CACHED_WORDS:
            known.update(fresh)
            return [(len(words), sum([known[w] for w in words])) for words in split]
        return [(len(words), sum([known.get(w) or fresh[w] for w in words])) for words in split]


def distinct_words(documents: DataFrame) -> DataFrame:
    """(word, n) over all texts, summed per task before they shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], names=["word", "n"])

        for chunk in chunks(batches):
            for i in range(chunk.rows.num_rows):
                held.update(chunk.text(i).split())
            if len(held) > CACHED_WORDS:
                yield rows()
                held.clear()
        yield rows()

    return documents.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_uses(words: DataFrame, costs: Mapping[bytes, int]) -> tuple[dict[bytes, float], float]:
    """How often the best cuts of all words use each piece, and the words' log-likelihood."""
    packed = dict(costs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(packed)
        uses, cost = np.zeros(len(counter.pieces)), 0.0
        for batch in batches:
            if batch.num_rows:
                own, own_cost = counter.uses(dict(zip(*(column.to_pylist() for column in batch.columns))))
                uses, cost = uses + own, cost + own_cost
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *(counter.pieces[i] for i in used)], pa.binary()), pa.array([cost, *uses[used]], pa.float64())], names=["piece", "n"]
        )

    rows = words.select("word", "n").mapInArrow(run, "piece binary, n double").groupBy("piece").agg(F.sum("n")).collect()
    found = {None if piece is None else bytes(piece): n for piece, n in rows}
    return found, -found.pop(None, 0.0) / 1000


def learn_costs(documents: DataFrame, pieces: list[bytes], rounds: int = ROUNDS) -> dict[bytes, int]:
    """Costs of the pieces from all words of the documents; only sums by piece reach the driver."""
    words = distinct_words(documents).checkpoint()
    costs = rank_costs(pieces)
    for _ in range(rounds):
        costs = usage_costs(pieces, piece_uses(words, costs)[0])
    return costs


def count_tokens(documents: DataFrame, costs: Mapping[bytes, int]) -> DataFrame:
    """Words and tokens of every text, one row per input row, without a shuffle."""
    packed = dict(costs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(repr(packed).encode())
        if key not in _counters:
            _counters.clear()
            _counters[key] = TokenCounter(packed)
        counter = _counters[key]
        for chunk in chunks(batches, limit=CHUNK):
            totals = counter.totals([chunk.text(i) for i in range(chunk.rows.num_rows)])
            words, tokens = zip(*totals)
            yield pa.RecordBatch.from_arrays([chunk.rows.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], names=["doc_id", "n_words", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNT_SCHEMA)
