"""Alignment of two tokenizers' tokens over the same texts, by merge path.

Both tokenizers cut a text's bytes into tokens, so their token ends are two sorted lists.
Merging them gives the stretches between neighbouring ends, and each stretch is one link:
the token of either side that covers it. The merge path is cut at equal distances; a binary
search along each cut's diagonal finds where both lists stand there, so the pieces take
equal work and are merged apart from each other. An end that both sides share can lie on a
cut; the pieces are stitched there. Ends of both sides close a group of tokens.

How often an id pair is linked counts over the whole corpus. Tasks gather the links of a
block of texts and count each pair once a block, so that neither common pairs nor long
texts weigh on the shuffle; the totals return to the block in one row.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.text import byte_hash, byte_table, chunks
from podium.llm.wordids import WordIds
from podium.sources.tables import scratch_path

#: Token ends of a piece of the merge path.
PIECE = 1 << 16
#: Text bytes of a block.
BLOCK_BYTES = 1 << 23

#: A space begins a word of its own only before none of these: white space and first bytes of white space.
_BLANK_AHEAD = byte_table(b" \t\n\x0b\x0c\r\xc2\xe1\xe2\xe3")
_SPACE = 32

RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two ascending lists of token ends with the same last end.

    Returns every end once, and the tokens of both sides that cover the bytes before it.
    """
    cuts = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, cuts - len(b)), np.minimum(cuts, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        more = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(cuts - middle - 1, 0)])
        low, high = np.where(more, middle + 1, low), np.where((low < high) & ~more, middle, high)
    pieces = []
    for i, j, next_i, next_j in zip(low, cuts - low, low[1:], (cuts - low)[1:]):
        of_a, of_b = a[i:next_i], b[j:next_j]
        ends = np.union1d(of_a, of_b)
        if pieces and len(ends) and ends[0] == pieces[-1][0][-1]:
            ends = ends[1:]  # the piece before has linked the tokens that end here
        if len(ends):
            pieces.append((ends, i + np.searchsorted(of_a, ends), j + np.searchsorted(of_b, ends)))
    if not pieces:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(part) for part in zip(*pieces))


class TokenPair:
    """Both tokenizers, with the byte length of each id and the ids of known words."""

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        first, second = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=piece_model)
        first.encode_special_tokens = True
        # Token strings write a byte as its Latin-1 letter; those without a visible one follow from U+0100 on.
        letters = sorted(ByteLevel.alphabet())
        visible = [ord(c) for c in letters if ord(c) < 256]
        byte_of = dict(zip(letters, visible + sorted(set(range(256)) - set(visible))))
        self.bytes_a = [bytes(byte_of.get(c, 0) for c in first.id_to_token(i)) for i in range(first.get_vocab_size())]
        pieces = [second.id_to_piece(i) for i in range(len(second))]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.length_a, self.length_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))

        def of_a(words: list[bytes]) -> list[list[int]]:
            coded = first.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
            return [e.ids if b"".join([self.bytes_a[i] for i in e.ids]) == w else [] for w, e in zip(words, coded)]

        def of_b(words: list[bytes]) -> list[list[int]]:
            coded = second.encode([w[1:].decode() for w in words], num_threads=1)
            return [ids if b"".join([self.bytes_b[i] for i in ids]) == w else [] for w, ids in zip(words, coded)]

        self.a, self.b = WordIds(of_a), WordIds(of_b)

_pairs: dict[int, TokenPair] = {}


def _token_pair(tokenizer_json: str, piece_model: bytes) -> TokenPair:
    key = zlib.crc32(piece_model, zlib.crc32(tokenizer_json.encode()))
    if key not in _pairs:
        _pairs[key] = TokenPair(tokenizer_json, piece_model)
    return _pairs[key]


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text with a space before it, cut where neither tokenizer joins or looks across.

    Returns the bytes, the start of every word and the number of each text's first word.
    Words begin at a single space before a visible character and hold any other white space.
    """
    texts = len(offsets) - 1
    data = np.insert(data, offsets[:-1], _SPACE)
    first = offsets + np.arange(texts + 1)
    starts = np.zeros(len(data) + 1, bool)
    inner = (data[1:-1] == _SPACE) & (data[:-2] != _SPACE) & ~_BLANK_AHEAD[data[2:]]
    starts[1 : len(inner) + 1] = inner
    starts[first[1:] - 1] = False  # a space that ends a text
    starts[first[:-1]] = True
    starts = np.flatnonzero(starts[:-1])
    return data, starts, np.searchsorted(starts, first)


def _decimal(largest: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of the numbers below `largest` and room for a separator, and how many digits each has."""
    texts = [str(i).encode() for i in range(largest)]
    width = len(texts[-1]) + 1
    return np.frombuffer(b"".join(t.ljust(width) for t in texts), np.uint8).reshape(largest, width), np.array([len(t) for t in texts])


class Aligned:
    """The aligned tokens of some texts: counts and a digest of each, and the pair of every link."""

    def __init__(self, tokens: TokenPair, digits: tuple[np.ndarray, np.ndarray], data: np.ndarray, offsets: np.ndarray) -> None:
        data, starts, first = spaced_words(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys = byte_hash(data)(starts, ends)

        def word(i: int) -> bytes:
            return data[starts[i] : ends[i]].tobytes()

        sides, texts = [], len(offsets) - 1
        owner = np.repeat(np.arange(texts), np.diff(first))
        good = offsets[1:] > offsets[:-1]
        for table, length in ((tokens.a, tokens.length_a), (tokens.b, tokens.length_b)):
            entries = table.entries(keys, word)
            counts = table.counts(entries)
            good[owner[counts == 0]] = False
            sides.append((table, entries, counts, length))
        kept = good[owner]
        ids, stops, self.counts = [], [], []
        for table, entries, counts, length in sides:
            ids.append(table.ids(entries[kept]).astype(np.int64))
            stops.append(np.cumsum(length[ids[-1]]))
            self.counts.append(np.bincount(owner[kept], counts[kept], texts).astype(np.int64))
        (ids_a, ids_b), (ends_a, ends_b) = ids, stops
        text_ends = np.cumsum(np.where(good, np.diff(offsets) + 1, 0))
        stretch, at_a, at_b = merge_path(ends_a, ends_b)
        self.pairs = ids_a[at_a] * len(tokens.length_b) + ids_b[at_b]
        self.links = np.diff(np.searchsorted(stretch, text_ends, "right"), prepend=0)
        shared = stretch[(ends_a[at_a] == stretch) & (ends_b[at_b] == stretch)]
        self.groups = np.diff(np.searchsorted(shared, text_ends, "right"), prepend=0)
        self.digests = self._digests(digits, ids_a, ids_b, np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b))

    def _digests(self, digits, ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups: ids of one side, then of the other."""
        groups = int(group_a[-1]) + 1 if len(group_a) else 0
        first_a, first_b = (np.searchsorted(g, np.arange(groups + 1)) for g in (group_a, group_b))
        ids, marks = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
        ids[np.arange(len(ids_a)) + first_b[group_a]] = ids_a
        ids[np.arange(len(ids_b)) + first_a[group_b + 1]] = ids_b
        marks[first_a[1:] + first_b[:-1] - 1] = ord("|")
        marks[first_a[1:] + first_b[1:] - 1] = ord(";")
        table, length = digits
        letters, size = table[ids], length[ids]
        letters[np.arange(len(ids)), size] = marks
        written = letters[np.arange(letters.shape[1]) <= size[:, None]]
        ends = np.append(0, np.cumsum(size + 1))[np.append(0, np.cumsum(self.counts[0] + self.counts[1]))]
        return [hashlib.sha256(written[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends.tolist(), ends[1:].tolist())]


_BLOCK_SCHEMA = "block long, doc_ids array<long>, counts binary, digests array<string>, links binary, pairs array<long>, seen array<long>"


def aligned_blocks(documents: DataFrame, tokenizer_json: str, piece_model: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """A row per block of texts: each text's counts and digest, its links, and the block's id pairs.

    A link is the place of its pair in the block's ascending list of pairs; `seen` says how
    often the block has each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_pair(tokenizer_json, piece_model)
        digits = _decimal(max(len(tokens.length_a), len(tokens.length_b)))
        number, size, held = TaskContext.get().partitionId() << 33, 0, []

        def block() -> pa.RecordBatch:
            pairs, links, seen = np.unique(np.concatenate([h.pairs for _, h in held]), return_inverse=True, return_counts=True)
            counts = np.concatenate([np.stack([*h.counts, h.groups, h.links]) for _, h in held], axis=1)
            links = links.astype(np.uint16 if len(pairs) <= 1 << 16 else np.uint32)
            doc_ids = [i for ids, _ in held for i in ids]
            columns = [number], [doc_ids], [counts.tobytes()], [[d for _, h in held for d in h.digests]], [links.tobytes()], [pairs], [seen]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _block_fields)], schema=pa.schema(_block_fields))

        for chunk in chunks(batches):
            held.append((chunk.rows.column(0).to_pylist(), Aligned(tokens, digits, chunk.data, chunk.offsets)))
            size += len(chunk.data)
            if size >= block_bytes:
                yield block()
                number, size = number + 1, 0
                held.clear()
        if held:
            yield block()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _BLOCK_SCHEMA)


_longs = pa.list_(pa.int64())
_block_fields = [
    pa.field(name, kind)
    for name, kind in zip(
        [part.split()[0] for part in _BLOCK_SCHEMA.split(", ")],
        [pa.int64(), _longs, pa.binary(), pa.list_(pa.string()), pa.binary(), _longs, _longs],
    )
]


def _rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text from blocks whose pairs have their totals; a negative total is its second id's highest."""
    names = [part.split()[0] for part in RESULT_SCHEMA.split(", ")]
    for batch in batches:
        for row in range(batch.num_rows):
            doc_ids, digests, totals = (batch.column(name)[row].values for name in ("doc_ids", "digests", "totals"))
            counts = np.frombuffer(batch.column("counts")[row].as_buffer(), np.int64).reshape(4, -1)
            links = batch.column("links")[row].as_buffer()
            n = int(counts[3].sum())
            links = np.frombuffer(links, np.uint16 if links.size == 2 * n else np.uint32)
            rating = totals.to_numpy(zero_copy_only=False).astype(np.int64)[links] if n else np.empty(0, np.int64)
            ends = np.append(0, np.cumsum(counts[3]))
            best, total = (np.diff(np.append(0, np.cumsum(v))[ends]) for v in (rating < 0, np.abs(rating)))
            yield pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, counts), pa.array(best), pa.array(total), digests], names=names)


def align_tokens(documents: DataFrame, tokenizer_json: str, piece_model: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row (`RESULT_SCHEMA`): its tokens of both sides, their links and groups.

    `tokenizer_json` is a byte-level tokenizer's file, `piece_model` a piece model's, which
    puts a space before a text; the other side gets the text with one. `n_best` counts the links
    whose id pair is the commonest of its second id, `count_sum` adds up how common they are.
    A text without tokens, or one that a tokenizer doesn't give back byte by byte, has
    zeros and an empty digest, as have null texts.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "aligned")
    aligned_blocks(documents, tokenizer_json, piece_model, block_bytes).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    second_ids = len(_token_pair(tokenizer_json, piece_model).length_b)
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "seen")).alias("place", "pair")).select("block", "place", "pair.*").withColumnRenamed("pairs", "pair")
    totals = pairs.groupBy("pair").agg(F.sum("seen").alias("total")).checkpoint()
    highest = totals.groupBy((F.col("pair") % second_ids).alias("second")).agg(F.max("total").alias("highest"))
    signed = F.when(F.col("total") == F.col("highest"), -F.col("total")).otherwise(F.col("total"))
    rated = totals.join(highest, F.col("pair") % second_ids == F.col("second")).select("pair", signed.alias("total"))
    ratings = pairs.join(rated, "pair").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "total"))).alias("rated"))
    ratings = ratings.select("block", F.col("rated.total").alias("totals"))
    joined = blocks.select("block", "doc_ids", "counts", "digests", "links").join(ratings, "block", "left")
    return joined.select("doc_ids", "counts", "digests", "links", F.coalesce("totals", F.expr("CAST(array() AS array<long>)")).alias("totals")).mapInArrow(_rated, RESULT_SCHEMA)
