"""Remove passages that an earlier document already holds, with prefix-partitioned suffix trees.

A passage is a window of `WINDOW` words. Only some suffixes of each text enter a tree: in
every window the one whose first `PREFIX` words have the smallest hash. Equal windows
choose the same suffix, so all of them meet under one prefix, and a prefix found in one
place only is dropped before any text moves. Suffixes with equal surroundings are one leaf
that stands for its smallest document.

Prefixes split the suffixes into groups that fit in memory. A task sorts the suffixes of
some groups, which is their suffix tree in array form, and likewise what stands before
them. A window that reaches `left` words before its suffix is repeated where a node at
depth `WINDOW - left` and a node of the text before at depth `left` share leaves. Under a
prefix with too many leaves for one task, prefixes are lengthened to the whole window and
grouped by Spark.

Windows are judged on the input, not on what is left of it. A null text has no words. A
doc_id stands for one text: its repeated rows are no repeats of each other. Rows without
a doc_id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.text import SpanHash, as_long, byte_hash, chunks, mix, ngram_starts

WINDOW = 50
PREFIX = 20
#: Leaves of one prefix that a task takes at most, and from which it closes a forest.
MAX_LEAVES = 20_000

_PLACE_BITS = np.uint64(26)
_PLACE = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)

LEAF = "prefix long, context long, doc_id long, start int, lead int, span int"
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` neighbours."""
    size = 1
    while 2 * size <= width:
        keys = np.minimum(keys[: len(keys) - size], keys[size:])
        size *= 2
    return np.minimum(keys[: len(keys) - (width - size)], keys[width - size :])


def chosen_suffixes(documents: DataFrame, window: int, prefix: int) -> DataFrame:
    """The suffixes that windows choose (`LEAF`).

    `span` windows in a row, the first at word `start`, chose the suffix `lead` words after
    `start`; `context` is a hash of all words they cover.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = chunk.words()
            begins = ngram_starts(words, window)
            if not len(begins):
                continue
            hashed = byte_hash(chunk.data)(words.starts, words.ends)
            spans = SpanHash(hashed)
            at = np.arange(len(hashed) - prefix + 1)
            heads = spans(at, at + prefix)
            keys = (heads & ~_PLACE) | (at.astype(np.uint64) & _PLACE)
            suffix = (_smallest(keys, window - prefix + 1)[begins] & _PLACE).astype(np.int64)
            new = np.flatnonzero(np.concatenate([[True], (np.diff(suffix) != 0) | (np.diff(begins) != 1)]))
            start, suffix = begins[new], suffix[new]
            span = np.diff(np.append(new, len(begins)))
            context = mix(spans(start, start + span + window - 1) + (suffix - start).astype(np.uint64))
            owner = np.searchsorted(words.first, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    as_long(heads[suffix]),
                    as_long(context),
                    chunk.rows.column(0).take(pa.array(owner)),
                    *(pa.array(c, pa.int32()) for c in (start - words.first[owner], suffix - start, span)),
                ],
                names=["prefix", "context", "doc_id", "start", "lead", "span"],
            )

    return documents.mapInArrow(run, LEAF)


def _with_words(leaves: DataFrame, documents: DataFrame, window: int) -> DataFrame:
    """The leaves with the words that their windows cover, as `text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = chunk.words()
            lists = chunk.rows.column(2)
            found = lists.flatten()
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            start = words.first[owner] + found.field("start").to_numpy()
            end = start + found.field("span").to_numpy() + window - 1
            texts = [chunk.data[a:b].tobytes() for a, b in zip(words.starts[start].tolist(), words.ends[end - 1].tolist())]
            yield pa.RecordBatch.from_arrays(
                [found.field("prefix"), found.field("context"), chunk.rows.column(0).take(pa.array(owner)), found.field("lead"), found.field("span"), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["prefix", "context", "doc_id", "lead", "span", "text"],
            )

    by_document = leaves.groupBy("doc_id").agg(F.collect_list(F.struct("prefix", "context", "start", "lead", "span")).alias("leaves"))
    joined = documents.join(by_document, "doc_id").select("doc_id", "text", "leaves")
    return joined.mapInArrow(run, "prefix long, context long, doc_id long, lead int, span int, text string")


def _nodes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of sequences, and the length each shares with the one before it."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1] * 8}").ravel())
    differs = rows[order[1:]] != rows[order[:-1]]
    shared = np.where(differs.any(1), differs.argmax(1), rows.shape[1])
    return order, np.concatenate([[0], shared])


def _node_at(order: np.ndarray, shared: np.ndarray, depth: int) -> np.ndarray:
    """For each leaf, the number of the tree node above it at this depth."""
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(shared < depth)
    return out


def repeated_windows(leaves: pa.Table, window: int, prefix: int) -> np.ndarray:
    """For each leaf, the windows (as bits) that a leaf of a smaller document holds too."""
    masks = []
    leaves = leaves.combine_chunks()
    hashed, first, done = [], [0], 0
    for chunk in chunks(leaves.to_batches()):
        words = chunk.words()
        hashed.append(byte_hash(chunk.data)(words.starts, words.ends))
        first.extend((words.first[1:] + done).tolist())
        done += len(hashed[-1])
    hashed, first = np.append(np.concatenate(hashed), np.uint64(0)), np.array(first)
    document, lead, span = (leaves[c].to_numpy().astype(np.int64) for c in ("doc_id", "lead", "span"))
    suffix = first[:-1] + lead
    after = suffix[:, None] + np.arange(window)
    after = hashed[np.where(after < first[1:, None], after, -1)]
    before = suffix[:, None] - 1 - np.arange(max(1, window - prefix))
    before = hashed[np.where(before >= first[:-1, None], before, -1)]
    right, left = _nodes(after), _nodes(before)
    by_document = np.argsort(document, kind="stable")
    masks = np.zeros(len(document), np.int64)
    for reach in range(window - prefix + 1):
        held = by_document[((reach <= lead) & (reach > lead - span))[by_document]]
        node = _node_at(*right, window - reach)[held] * (len(document) + 1) + _node_at(*left, reach)[held]
        order = np.argsort(node, kind="stable")
        held, node = held[order], node[order]
        begins = np.concatenate([[True], node[1:] != node[:-1]]) if len(node) else np.empty(0, bool)
        smallest = document[held[np.flatnonzero(begins)]][np.cumsum(begins) - 1] if len(node) else document[:0]
        hit = held[smallest < document[held]]
        masks[hit] |= np.int64(1) << (lead[hit] - reach)
    return masks


def _in_trees(leaves: DataFrame, window: int, prefix: int) -> DataFrame:
    """(prefix, context, repeated) from suffix trees over groups of prefixes."""

    def solve(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        found = pa.array(repeated_windows(table, window, prefix))
        return pa.Table.from_arrays([table["prefix"], table["context"], found], names=["prefix", "context", "repeated"]).combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            at = 0
            if sum(b.num_rows for b in held) + batch.num_rows >= MAX_LEAVES:
                prefixes = batch.column(0).to_numpy()
                ends = np.flatnonzero(np.diff(prefixes)) + 1
                if held and held[-1].column(0)[-1].as_py() != prefixes[0]:
                    ends = np.append(0, ends)
                if len(ends):
                    at = int(ends[-1])
                    if parts := [b for b in [*held, batch.slice(0, at)] if b.num_rows]:
                        yield solve(parts)
                    held = []
            held.append(batch.slice(at))
        if held := [b for b in held if b.num_rows]:
            yield solve(held)

    grouped = leaves.repartition("prefix").sortWithinPartitions("prefix")
    return grouped.mapInArrow(run, "prefix long, context long, repeated long")


def _by_whole_window(leaves: DataFrame, window: int) -> DataFrame:
    """(prefix, context, repeated) with whole windows as keys, for prefixes with very many leaves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = chunk.words()
            hashed = byte_hash(chunk.data)(words.starts, words.ends)
            span = chunk.rows.column(4).to_numpy()
            owner = np.repeat(np.arange(len(span)), span)
            bit = np.arange(len(owner)) - np.repeat(np.cumsum(span) - span, span)
            start = words.first[owner] + bit
            keys = [as_long(SpanHash(h)(start, start + window)) for h in (hashed, mix(hashed))]
            rows = chunk.rows.select([0, 1, 2]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(bit, pa.int32()), *keys], names=["prefix", "context", "doc_id", "bit", "a", "b"])

    windows = leaves.mapInArrow(run, "prefix long, context long, doc_id long, bit int, a long, b long")
    first = windows.groupBy("a", "b").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    again = windows.join(first, ["a", "b"]).where("first_doc < doc_id")
    return again.groupBy("prefix", "context").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("repeated"))


def repeated_spans(documents: DataFrame, window: int = WINDOW, prefix: int = PREFIX, max_leaves: int = MAX_LEAVES) -> DataFrame:
    """(doc_id, marks): runs of windows (word `start`, bits `repeated`) that a smaller document holds too."""
    suffixes = chosen_suffixes(documents, window, prefix)
    shared = suffixes.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("prefix")
    # Stored first, so that Spark can split a prefix with very many suffixes in the join.
    shared = shared.checkpoint()
    suffixes = suffixes.join(shared, "prefix").checkpoint()
    leaves = suffixes.groupBy("prefix", "context").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last_doc"), F.first("lead").alias("lead"), F.first("span").alias("span")
    )
    leaves = leaves.select("prefix", "context", "first.doc_id", "first.start", "last_doc", "lead", "span")
    crowds = leaves.groupBy("prefix").agg(F.count("*").alias("n_leaves"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    open_leaves = leaves.join(crowds.where("n_leaves > 1 AND low < high").select("prefix", "n_leaves"), "prefix")
    crowded = open_leaves.where(F.col("n_leaves") > max_leaves)
    found = _in_trees(_with_words(open_leaves.where(F.col("n_leaves") <= max_leaves), documents, window), window, prefix)
    found = found.union(_by_whole_window(_with_words(crowded, documents, window), window)).where("repeated <> 0")
    verdicts = (
        leaves.join(found, ["prefix", "context"], "left")
        .where("repeated IS NOT NULL OR doc_id < last_doc")
        .select("prefix", "context", F.col("doc_id").alias("first_doc"), F.coalesce("repeated", F.lit(0)).alias("repeated"))
        .checkpoint()
    )
    marks = suffixes.join(verdicts, ["prefix", "context"]).select(
        "doc_id", "start", F.expr("CASE WHEN doc_id > first_doc THEN shiftleft(1L, span) - 1 ELSE repeated END").alias("repeated")
    )
    return marks.where("repeated <> 0").groupBy("doc_id").agg(F.collect_list(F.struct("start", "repeated")).alias("marks"))


def remove_repeats(documents: DataFrame, window: int = WINDOW, prefix: int = PREFIX, max_leaves: int = MAX_LEAVES, with_text: bool = True) -> DataFrame:
    """One row per document (`RESULT`): words, removed words, and the kept words joined by a blank."""
    if not 0 < prefix <= window or window - prefix > 60:
        raise ValueError("prefix must be at most window, and at most 60 words shorter")
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = []
            for i, marks in enumerate(chunk.rows.column(2)):
                words = chunk.text(i).split()
                total = len(words)
                if marks.is_valid:
                    start, bits = (marks.values.field(c).to_numpy() for c in ("start", "repeated"))
                    run_at, bit = np.nonzero(bits[:, None] >> np.arange(window - prefix + 1) & 1)
                    begins = start[run_at] + bit
                    change = np.bincount(begins, minlength=total + 1) - np.bincount(begins + window, minlength=total + 1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change)[:total] == 0)]
                kept = b" ".join(words)
                rows.append((total, total - len(words), hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            words, removed, digests, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column(0), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests), pc.cast(pa.array(kept, pa.binary()), pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    joined = texts.join(repeated_spans(texts, window, prefix, max_leaves), "doc_id", "left")
    return joined.select("doc_id", "text", "marks").mapInArrow(run, RESULT)
