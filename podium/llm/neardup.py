"""Groups of near-identical documents by SuperMinHash signatures.

A document is its set of distinct word shingles. SuperMinHash ranks the signature's
slots by one permutation per shingle: at rank j a shingle offers j plus a random fraction
to a slot of its own. Ranks are visited in order and end once every slot holds less than
the next rank can offer, which for a long text is after the first. The ranks of one
shingle exclude each other, so signatures vary less than with independent hashes.

Signatures are cut into bands. Documents that share a band are candidates, and every link
is confirmed on the full sets. Documents with equal sets are one node. A bucket compares
its members with one of them, the pivot: the member that shares the most bands with
others, which in a group of edited copies is close to the original. Only members that
don't link with the pivot need more. They are held against the bucket's other members in
blocks of bounded size, by what each has more or less than the pivot, which is little and
gives the exact overlap. Just one link to each group leaves a block, so a large group of
copies costs about one row per member, and no candidate is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.components import connected_components
from podium.llm.text import LOWER, Chunk, as_long, byte_hash, chunks, mix, ngram_starts

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS = 24
BAND_SLOTS = 4
#: Prime, so that (multiplier * rank + shift) visits every slot once.
SLOTS = 97

#: Members on either side of a block.
BLOCK = 2_000
_COLUMNS = 2_048

_RANK = np.uint64(32)


def shingle_sets(chunk: Chunk, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each lower-cased text.

    A text of fewer than `size` words is one shingle; without words the set is empty.
    """
    data = LOWER[chunk.data]
    words = chunk.words(data=data)
    hashed = byte_hash(data)(words.starts, words.ends)
    at = ngram_starts(words, size)
    shingles = np.zeros(len(at), np.uint64)
    for k in range(size):
        shingles = mix(shingles * np.uint64(3) + hashed[at + k] + np.uint64(1))
    first = np.searchsorted(at, words.first)
    sets = []
    for i, n in enumerate(words.counts):
        if 0 < n < size:
            whole = np.full(1, n, np.uint64)
            for value in hashed[words.first[i] : words.first[i + 1]]:
                whole = mix(whole * np.uint64(5) + value)
            sets.append(whole)
        else:
            sets.append(np.unique(shingles[first[i] : first[i + 1]]))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, a row per set; an empty set has the highest values."""
    out = np.full(len(sets) * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    shingles = np.concatenate([*sets, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    seeds = mix(shingles + np.uint64(0x51ED270B))
    step = 1 + (seeds % np.uint64(SLOTS - 1)).astype(np.int64)
    slot = ((seeds >> _RANK) % np.uint64(SLOTS)).astype(np.int64)
    for rank in range(SLOTS):
        offered = (mix(shingles + np.uint64(0x9E3779B97F4A7C15 * (rank + 1) % 2**64)) >> _RANK) | (np.uint64(rank) << _RANK)
        np.minimum.at(out, owner * SLOTS + slot, offered)
        open_ = out.reshape(-1, SLOTS).max(1, initial=0) >= np.uint64(rank + 1) << _RANK
        stay = open_[owner]
        if not stay.any():
            break
        shingles, owner, step, slot = shingles[stay], owner[stay], step[stay], slot[stay]
        slot = (slot + step) % SLOTS
    return out.reshape(-1, SLOTS)


def sketch(documents: DataFrame, size: int) -> DataFrame:
    """Set size, two hashes of the whole set and the band keys of every row with a doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = shingle_sets(chunk, size)
            slots = signatures(sets)[:, : BANDS * BAND_SLOTS].reshape(len(sets), BANDS, BAND_SLOTS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), slots.shape[:2])
            for k in range(BAND_SLOTS):
                keys = mix(keys * np.uint64(3) + slots[:, :, k])
            whole = [np.array([s.sum(dtype=np.uint64) for s in each], np.uint64) for each in (sets, [mix(s) for s in sets])]
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.rows.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *map(as_long, whole),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, as_long(keys.ravel())),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    return texts.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _full_sets(documents: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of the given documents, the sorted hashes as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(chunk, size)], pa.binary())
            yield pa.RecordBatch.from_arrays([chunk.rows.column(0), sets], names=["node", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(nodes, F.col("doc_id") == F.col("node"), "left_semi")
    return texts.mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True)) if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) else 0
                alike.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    of_a, of_b = sets.toDF("a", "set_of_a"), sets.toDF("b", "set_of_b")
    return pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "set_of_a", "set_of_b").mapInArrow(run, "a long, b long")


def _against_pivots(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For each (pivot, node): whether they link, the node's set size and how the sets differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x, y, crowd in zip(batch.column(2), batch.column(3), batch.column(4).to_pylist()):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                differs = np.setxor1d(x, y, assume_unique=True)
                linked = 100 * (len(x) + len(y) - len(differs)) >= percent * (len(x) + len(y) + len(differs))
                rows.append((linked, len(y), (differs >> _RANK).astype(np.uint32).tobytes() if crowd else b""))
            linked, sizes, differs = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], batch.column(4), pa.array(linked, pa.bool_()), pa.array(sizes, pa.int32()), pa.array(differs, pa.binary())],
                names=["pivot", "node", "crowd", "linked", "size", "differs"],
            )

    of_pivot, of_node = sets.toDF("pivot", "set_of_pivot"), sets.toDF("node", "set_of_node")
    joined = pairs.join(of_pivot, "pivot").join(of_node, "node").select("pivot", "node", "set_of_pivot", "set_of_node", "crowd")
    return joined.mapInArrow(run, "pivot long, node long, crowd boolean, linked boolean, size int, differs binary")


def links_in_block(block: pa.Table, percent: int) -> pa.Table:
    """Likely links (a, b) of the asking rows to the others: the closest member of each group.

    Both sides hold their differences to one pivot. With d and e for those of two sets,
    the sets differ in |d| + |e| - 2 |d and e| elements.
    """
    asks = block["asks"].to_numpy()
    node, component, size = (block[c].to_numpy().astype(np.int64) for c in ("node", "component", "size"))
    differs = [np.frombuffer(v.as_buffer(), np.uint32) for v in block["differs"]]
    length = np.array([len(d) for d in differs])
    one, other = np.flatnonzero(asks), np.flatnonzero(~asks)
    owner = np.repeat(np.arange(len(differs)), length)
    elements, column = np.unique(np.concatenate(differs), return_inverse=True)
    on_both = np.intersect1d(column[asks[owner]], column[~asks[owner]])
    place = np.full(len(elements), -1)
    place[on_both] = np.arange(len(on_both))
    column = place[column]
    row = np.zeros(len(differs), np.int64)
    row[one], row[other] = np.arange(len(one)), np.arange(len(other))
    shared = np.zeros((len(one), len(other)), np.float32)
    for at in range(0, len(on_both), _COLUMNS):
        part = (column >= at) & (column < at + _COLUMNS)
        sides = []
        for side, members in ((True, one), (False, other)):
            cells = part & (asks[owner] == side)
            held = np.zeros((len(members), _COLUMNS), np.float32)
            held[row[owner[cells]], column[cells] - at] = 1
            sides.append(held)
        shared += sides[0] @ sides[1].T
    slack = length - size * (100 - percent) / (100 + percent)
    spare = 2 * shared - slack[one][:, None] - slack[other]
    a, b = np.nonzero((spare >= -1e-3) & (component[one][:, None] != component[other]))
    order = np.lexsort((-spare[a, b], component[other[b]], a))
    a, b = a[order], b[order]
    group = component[other[b]]
    first = np.append(True, (np.diff(a) != 0) | (np.diff(group) != 0))[: len(a)]
    return pa.table({"a": node[one[a[first]]], "b": node[other[b[first]]]})


def _links_beside_pivots(compared: DataFrame, groups: DataFrame, percent: int, block: int) -> DataFrame:
    """Likely links between members of a bucket of which one at least doesn't link with the pivot."""
    placed = compared.where("crowd").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("pivot").agg(F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("asking")).where("asking > 0 AND members > 1")
    sizes = sizes.select("pivot", F.ceil(F.col("members") / block).cast("int").alias("sides"), F.ceil(F.col("asking") / block).cast("int").alias("rounds"))
    placed = placed.join(sizes, "pivot")
    columns = ["pivot", "node", "component", "size", "differs"]

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    asking = placed.where("NOT linked").select(*columns, F.lit(True).alias("asks"), own("rounds").alias("i"), every("sides").alias("j"))
    others = placed.select(*columns, F.lit(False).alias("asks"), own("sides").alias("j"), every("rounds").alias("i"))
    blocks = asking.unionByName(others).groupBy("pivot", "i", "j")
    return blocks.applyInArrow(lambda rows: links_in_block(rows, percent), "a long, b long").distinct()


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, block: int = BLOCK) -> DataFrame:
    """One row per document: set size, smallest document of its group, and whether it is that one.

    Two documents are linked if 100 * shared shingles >= `percent` * shingles of either; a
    group is all that links reach. Texts without words link with nothing. Rows without a
    doc_id are left out; a repeated doc_id keeps a row each. A pair at the least
    similarity of 0.8 shares no band with a probability of 3 in a million.
    """
    sketched = sketch(documents, size).checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    nodes = sketched.where("n_shingles > 0").groupBy(*same).agg(F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("first"))
    nodes = nodes.select(*same, F.col("first.doc_id").alias("node"), F.col("first.bands").alias("bands")).checkpoint()
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(shared, "band").checkpoint()
    sets = _full_sets(documents, members.select("node").distinct(), size).checkpoint()

    ranks = members.groupBy("node").agg(F.sum("n").alias("neighbours"))
    pivots = members.join(ranks, "node").groupBy("band").agg(F.max(F.struct("neighbours", (-F.col("node")).alias("order"))).alias("top"))
    pivots = pivots.select("band", (-F.col("top.order")).alias("pivot"))
    pairs = members.join(pivots, "band").where("node <> pivot").groupBy("pivot", "node").agg((F.max("n") > 2).alias("crowd"))
    compared = _against_pivots(pairs, sets, percent).checkpoint()
    links = compared.where("linked").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    beside = _links_beside_pivots(compared, connected_components(links), percent, block)
    groups = connected_components(links.union(_confirmed(beside, sets, percent)))

    placed = nodes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return sketched.join(placed, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), (F.col("doc_id") == F.coalesce("component_id", "doc_id")).alias("kept")
    )


def keep_first_of_group(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents without later members of a group; columns unchanged.

    Rows without a doc_id can't be grouped and stay.
    """
    dropped = near_duplicates(documents, size, percent).where("NOT kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return documents.join(dropped, documents["doc_id"] == dropped["dropped_id"], "left_anti")
