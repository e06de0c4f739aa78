"""Phrase collocations from a weighted de Bruijn graph of word n-grams.

Texts are cut into pieces at punctuation and line ends. Every position of a piece starts
at most one edge of the graph: the longest phrase from there, of up to `LONGEST` words, that
occurs often enough. It joins the node of its first words to that of its last ones. Only the
edges are counted: a shorter phrase occurs as often as the edges that begin with it carry.

Which phrases occur often enough is counted first, the short ones before the longer ones that
hold them, and kept as a bitmap of fixed size; a false hit in it only costs an edge that the
final counts drop. So an edge is a phrase of the result's size, never one of the many rare ones.
A phrase that one longer candidate contains at every occurrence is inside an unbranched path
of the graph, which the longest phrases stand for, and is left out.

A null text is empty and a null language is `UNKNOWN`. Rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.text import LOWER, as_long, byte_hash, byte_table, chunks, hash_of, mix

LONGEST = 5
MIN_COUNT = 100
TOP = 2_000
UNKNOWN = "und"

#: Bits of the map of frequent phrases and their words: 16 MB, whatever the size of the corpus.
MAP_BITS = 1 << 27
_BITS_OF_ROW = 1 << 15
#: Counts a task gathers before it passes them on.
GATHERED = 1 << 22

PIECE_END = byte_table(b".,;:!?\n\x0b\x0c\r")
SEPARATOR = PIECE_END | byte_table(b" \t")


class _Read:
    """Words of a chunk as hashes that differ by language, and which words follow each other in a piece."""

    def __init__(self, chunk) -> None:
        self.data = LOWER[chunk.data]
        self.words = chunk.words(SEPARATOR, self.data)
        langs = chunk.rows.column(0).dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        seeds = np.array([hash_of(lang.encode()) for lang in self.langs], np.uint64)
        self.lang = langs.indices.to_numpy()[self.words.owner()]
        self.hashed = mix(byte_hash(self.data)(self.words.starts, self.words.ends) + seeds[self.lang])
        ends_before = np.append(0, np.cumsum(PIECE_END[self.data]))
        piece = ends_before[self.words.starts]
        inner = np.ones(max(0, len(piece) - 1), bool)
        inner[np.setdiff1d(self.words.first, [0, len(piece)]) - 1] = False
        self.follows = inner & (piece[1:] == piece[:-1])

    def phrases(self, frequent: np.ndarray, counted: int, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """First words and keys of the phrases of 2, 3 and up to `longest` words.

        The bitmap knows phrases of up to `counted` words. Those are given if they are frequent,
        longer ones if all their parts of `counted` words are.
        """
        out = []
        at = np.flatnonzero(self.follows)
        key = mix(self.hashed[at] * np.uint64(3) + self.hashed[at + 1])
        for length in range(2, longest + 1):
            if length <= counted:
                known = _known(frequent, key)
                at, key = at[known], key[known]
            out.append((at, key))
            begins = np.zeros(len(self.hashed) + 1, bool)
            begins[at] = True
            longer = begins[at + 1]
            at = at[longer]
            key = mix(key[longer] * np.uint64(3) + self.hashed[at + length])
        return out


def _known(frequent: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bitmap has the keys."""
    place = (keys & np.uint64(MAP_BITS - 1)).astype(np.int64)
    return (frequent[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def _count(batches: Iterator[pa.RecordBatch], keys_of: Callable[[_Read], list[np.ndarray]], limit: int) -> Iterator[pa.RecordBatch]:
    """(key, n) of some word sequences, added up over as many texts as memory allows."""
    gathered: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate([*gathered, np.empty(0, np.uint64)]), return_counts=True)
        gathered.clear()
        return pa.RecordBatch.from_arrays([as_long(keys), pa.array(n)], names=["key", "n"])

    for chunk in chunks(batches):
        gathered += keys_of(_Read(chunk))
        if sum(map(len, gathered)) >= limit:
            yield flush()
    yield flush()


def _bitmap(texts: DataFrame, keys_of: Callable[[_Read], list[np.ndarray]], min_count: int, limit: int) -> np.ndarray:
    """A bitmap of the word sequences that occur `min_count` times or more."""
    counts = texts.mapInArrow(lambda batches: _count(batches, keys_of, limit), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    place = F.col("key").bitwiseAND(MAP_BITS - 1)
    row, bit = F.floor(place / _BITS_OF_ROW).cast("int"), place % _BITS_OF_ROW
    found = counts.where(F.col("n") >= min_count).select(row.alias("row"), bit.alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for row, bits in zip(found["row"].to_pylist(), found["bits"]):
        part = np.frombuffer(bits.as_buffer(), np.uint8)
        out[row * _BITS_OF_ROW // 8 :][: len(part)] = part
    return out


def frequent_map(texts: DataFrame, min_count: int, limit: int = GATHERED) -> np.ndarray:
    """A bitmap of the phrases that occur `min_count` times or more, and of the single words in them."""

    def pairs(read: _Read) -> list[np.ndarray]:
        return [read.phrases(shared.value, 1, 2)[0][1]]

    def words_and_triples(read: _Read) -> list[np.ndarray]:
        (at, _), (_, triples) = read.phrases(shared.value, 2, 3)
        return [read.hashed[np.union1d(at, at + 1)], triples]

    def longer(read: _Read) -> list[np.ndarray]:
        return [key for _, key in read.phrases(shared.value, 3, LONGEST)[2:]]

    frequent = np.zeros(MAP_BITS // 8, np.uint8)
    for keys_of in (pairs, words_and_triples, longer):
        shared = texts.sparkSession.sparkContext.broadcast(frequent)
        frequent = frequent | _bitmap(texts, keys_of, min_count, limit)
    return frequent


def spans_as_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte spans as an array of strings."""
    offsets = np.append(0, np.cumsum(ends - starts))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])).cast(pa.string())


def _edges_of(read: _Read, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, number of words, key) of every edge, and of every word of a frequent phrase on its own."""
    length, key = np.ones(len(read.hashed), np.int64), read.hashed.copy()
    for words, (at, keys) in enumerate(read.phrases(frequent, LONGEST, LONGEST), 2):
        length[at], key[at] = words, keys
    edges, words = np.flatnonzero(length > 1), np.flatnonzero(_known(frequent, read.hashed))
    return np.append(edges, words), np.append(length[edges], np.ones(len(words), np.int64)), np.append(key[edges], read.hashed[words])


def counted_edges(texts: DataFrame, frequent: np.ndarray, limit: int = GATHERED) -> DataFrame:
    """(lang, phrase, words, n): edges, single frequent words, and all of a language's words as no phrase."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    names = ["lang", "phrase", "words", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, pa.Table]] = []

        def add_up() -> pa.Table:
            keys = np.concatenate([k for k, _ in gathered])
            rows = pa.concat_tables([r for _, r in gathered])
            order = np.argsort(keys, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
            rows = rows.take(order[first]).set_column(3, "n", pa.array(np.add.reduceat(rows["n"].to_numpy()[order], first)))
            gathered[:] = [(keys[order[first]], rows)]
            return rows

        for chunk in chunks(batches):
            read = _Read(chunk)
            totals = np.bincount(read.lang, minlength=len(read.langs))
            yield pa.RecordBatch.from_arrays([pa.array(read.langs, pa.string()), pa.array([""] * len(totals)), pa.array([0] * len(totals), pa.int32()), pa.array(totals, pa.int64())], names=names)
            at, length, key = _edges_of(read, shared.value)
            if not len(at):
                continue
            key, chosen, n = np.unique(key, return_index=True, return_counts=True)
            at, length = at[chosen], length[chosen]
            size = read.words.ends - read.words.starts
            new_starts = np.append(0, np.cumsum(size + 1)[:-1])
            spaced = np.full(size.sum() + len(size), 32, np.uint8)
            inside = np.flatnonzero(~SEPARATOR[read.data])
            spaced[np.arange(len(inside)) + np.repeat(np.arange(len(size)), size)] = read.data[inside]
            last = at + length - 1
            phrases = spans_as_text(spaced, new_starts[at], new_starts[last] + size[last])
            lang = pa.DictionaryArray.from_arrays(pa.array(read.lang[at], pa.int32()), pa.array(read.langs, pa.string())).cast(pa.string())
            gathered.append((key, pa.Table.from_arrays([lang, phrases, pa.array(length, pa.int32()), pa.array(n, pa.int64())], names=names)))
            # Phrases recur, so most of what is gathered adds up to few rows, and the task goes on with those.
            if sum(len(k) for k, _ in gathered) >= limit // 8 and len(rows := add_up()) >= limit // 16:
                yield from rows.to_batches()
                gathered.clear()
        if gathered:
            yield from add_up().to_batches()

    return texts.mapInArrow(run, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))



def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, gathered: int = GATHERED) -> DataFrame:
    """The `top` phrases of each language by how much more often their parts meet than by chance.

    `documents` has `lang` and `text`. A phrase of 2 to `LONGEST` words with a occurrences
    (at least `min_count`) is cut into a first part of l and a rest of r occurrences; with n
    words in the language its score is 1000 * a * n / (l * r), rounded down, at the cut that
    gives the least. Phrases that a longer candidate always contains are left out.
    `gathered` is how many counts a task holds before it passes them on.
    Returns lang, rank, phrase, a, l, r, n, score.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    edges = counted_edges(texts, frequent_map(texts, min_count, gathered), gathered).checkpoint()
    totals = edges.where("words = 0").select("lang", F.col("n").alias("total"))
    flows = edges.where("words > 1").select("lang", "phrase", "n", F.explode(F.sequence(F.lit(2), "words")).alias("words"))
    flows = flows.groupBy("lang", F.expr("substring_index(phrase, ' ', words)").alias("phrase"), "words").agg(F.sum("n").alias("n"))
    found = flows.union(edges.where("words = 1").select("lang", "phrase", "words", "n")).where(F.col("n") >= min_count).checkpoint()

    candidates = found.where("words > 1")
    parts = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    contained = found.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "n").distinct()
    longest = candidates.join(contained, ["lang", "phrase", "n"], "left_anti")

    cuts = longest.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumns({"head": F.expr("substring_index(phrase, ' ', k)"), "tail": F.expr("substring_index(phrase, ' ', k - words)")})
    cuts = cuts.join(found.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(found.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]).join(totals, "lang")
    score = F.expr("(CAST(1000 AS DECIMAL(4, 0)) * CAST(a AS DECIMAL(16, 0)) * CAST(total AS DECIMAL(16, 0))) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    rank = F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)")
    return scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
