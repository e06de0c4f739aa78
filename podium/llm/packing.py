"""Pack documents into training sequences of several context sizes.

Every document becomes token ids plus an end id. Full pieces of the longest context
are sequences of their own. What is left of a document is routed to the smallest
context size that holds it, each size is packed from the longest down, and the gap in
a sequence is filled from shorter pieces: the largest that fits, and at last a part of
one, so sequences are full. Sequences are then dealt to step groups of about equal
token counts with a similar mix of context sizes.

Packing works inside each partition of the input on a bounded pool of documents, so no
document crosses the network. Only the last few tokens of a partition can be short of
the smallest context size; they form one sequence that a trainer pads.

A null or empty text is one end id. Repeated rows are packed once each.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.text import LOWER, Chunk, byte_hash, byte_table, chunks
from podium.llm.wordids import WordIds

CONTEXTS = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 17
END_ID = 1
POOL_TOKENS = 1 << 21

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context long, step_group long"
)

_ID_BYTES = 4
_PUNCTUATION = byte_table(string.punctuation.encode())
_LETTER = byte_table(string.ascii_letters.encode())
_encoders: dict[int, TextEncoder] = {}


class TextEncoder:
    """Token ids of whole texts, as little-endian 32-bit numbers, from those of known words.

    The tokenizer must drop white space and never join words across it, nor a letter with
    the punctuation after it. A text's ids are then those of its words in a row, with the
    punctuation at a word's end as a word of its own.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._lowers = '"Lowercase"' in tokenizer_json

        def encode(words: list[bytes]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]

        self._table = WordIds(encode)

    def encode(self, chunk: Chunk, end_id: int) -> list[bytes]:
        """The ids of every text, then `end_id`."""
        texts = chunk.rows.num_rows
        special = np.zeros(texts, bool)
        at = np.flatnonzero((chunk.data[:-1] == ord("<")) & (chunk.data[1:] == ord("|")))
        special[np.searchsorted(chunk.offsets, at, "right") - 1] = True
        data = chunk.data
        if self._lowers:  # the names of special tokens keep their case
            data = np.where(np.repeat(special, np.diff(chunk.offsets)), data, LOWER[data])
        words = chunk.words(data=data)
        last = np.maximum.accumulate(np.where(_PUNCTUATION[data], -1, np.arange(len(data))))[words.ends - 1] if len(words.ends) else words.ends
        cut = (last >= words.starts) & (last < words.ends - 1) & ~special[words.owner()]
        cut[cut] = _LETTER[data[last[cut]]]
        starts, ends = (np.sort(np.append(side, last[cut] + 1)) for side in (words.starts, words.ends))
        entries = self._table.entries(byte_hash(data)(starts, ends), lambda i: data[starts[i] : ends[i]].tobytes())
        stops = np.append(0, np.cumsum(self._table.counts(entries)))[np.searchsorted(starts, chunk.offsets[1:])]
        ids = np.insert(self._table.ids(entries).astype("<u4"), stops, end_id).tobytes()
        stops = (_ID_BYTES * (stops + np.arange(1, texts + 1))).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]


def _encoder(tokenizer_json: str) -> TextEncoder:
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


class Packer:
    """Packs pieces (document number, first token, length) into full sequences."""

    def __init__(self, contexts: tuple[int, ...] = CONTEXTS) -> None:
        self.contexts = sorted(contexts)
        self.waiting: list[tuple[int, int, int]] = []  # (length, document, start), shortest first

    def add(self, document: int, tokens: int) -> Iterator[list[tuple[int, int, int]]]:
        """Full sequences of a document; the rest waits."""
        longest, start = self.contexts[-1], 0
        while tokens - start >= longest:
            yield [(document, start, longest)]
            start += longest
        if tokens > start:
            insort(self.waiting, (tokens - start, document, start))

    def pack(self) -> Iterator[list[tuple[int, int, int]]]:
        """Sequences from the waiting pieces, longest first; fewer tokens than the smallest context stay."""
        left = sum(p[0] for p in self.waiting)
        while left >= self.contexts[0]:
            length = self.waiting[-1][0]
            size = next(c for c in self.contexts if c >= length)
            size = max(c for c in self.contexts if c <= min(size, left))
            sequence, gap = [], size
            while gap:
                at = max(0, bisect_right(self.waiting, gap, key=lambda p: p[0]) - 1)
                length, document, start = self.waiting.pop(at)
                used = min(length, gap)
                sequence.append((document, start, used))
                if used < length:
                    insort(self.waiting, (length - used, document, start + used))
                gap -= used
            left -= size
            yield sequence

    def rest(self) -> list[tuple[int, int, int]]:
        """The pieces that still wait, as one short sequence."""
        out = [(document, start, length) for length, document, start in self.waiting]
        self.waiting = []
        return out


def step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """A group for each sequence: longest first, dealt forth and back over the groups."""
    count = max(1, round(sum(sizes) / step_tokens))
    groups = [0] * len(sizes)
    for place, i in enumerate(sorted(range(len(sizes)), key=lambda i: -sizes[i])):
        turn, at = divmod(place, count)
        groups[i] = at if turn % 2 == 0 else count - 1 - at
    return groups


def pack_documents(documents: DataFrame, tokenizer_json: str, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence (`PIECE_SCHEMA`).

    `tokenizer_json`: the tokenizer file's content (see `TextEncoder`). `start` and
    `length` place the piece in its document's ids, `offset` in its sequence. Group and
    sequence numbers are unique over all partitions.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(tokenizer_json), Packer(contexts)
        base = TaskContext.get().partitionId() << 36
        held: dict[int, tuple[int | None, bytes]] = {}
        done: list[list[tuple[int, int, int]]] = []
        numbers = {"document": 0, "sequence": base, "group": base}

        def flush() -> pa.RecordBatch:
            sizes = [sum(p[2] for p in s) for s in done]
            groups = step_groups(sizes, step_tokens)
            rows = []
            for sequence, size, group in zip(done, sizes, groups):
                offset = 0
                for document, start, length in sequence:
                    doc_id, ids = held[document]
                    crc = zlib.crc32(ids[start * _ID_BYTES : (start + length) * _ID_BYTES])
                    rows.append((doc_id, start, length, crc, len(ids) // _ID_BYTES, numbers["sequence"], offset, size, numbers["group"] + group))
                    offset += length
                numbers["sequence"] += 1
            numbers["group"] += max(groups, default=-1) + 1
            done.clear()
            waiting = {document for _, document, _ in packer.waiting}
            for document in [d for d in held if d not in waiting]:
                del held[document]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 9, names=names)

        names = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
        pooled = 0
        for chunk in chunks(batches):
            for doc_id, ids in zip(chunk.rows.column(0).to_pylist(), encoder.encode(chunk, END_ID)):
                number = numbers["document"] = numbers["document"] + 1
                held[number] = (doc_id, ids)
                tokens = len(ids) // _ID_BYTES
                done.extend(packer.add(number, tokens))
                pooled += tokens
            if pooled >= pool_tokens:
                done.extend(packer.pack())
                yield flush()
                pooled = 0
        done.extend(packer.pack())
        if last := packer.rest():
            done.append(last)
        if done:
            yield flush()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_SCHEMA)
