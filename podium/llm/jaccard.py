"""Exact Jaccard similarity join of word n-gram sets with a token-group matrix.

A document is its set of distinct word shingles. Similar sets are brought together by an
exact rule: two sets that link differ in few shingles, so when shingles are dealt to more
parts than that by their hash, at least one part is equal in both. Sets that share a part
form groups around a leader, the member with the most company.

Inside a group the members are cut into small bundles, and the matrix holds the union of
shingles of each bundle. How many shingles of a query set a union holds bounds its
similarity with every member, so only bundles that reach the bound are opened and their
members compared. A group of many copies is cut into blocks of bounded size. Nearly all
members link with the leader, which is in every block; those that don't visit the other
blocks too. As only links between separate components matter, a group costs about one row a
member and no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.neardup import shingle_sets
from podium.llm.text import as_long, chunks, mix
from podium.operators.components import connected_components
from podium.operators.transform import checked_broadcast

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 90

#: Shingles of a block, so that it takes some tens of megabytes.
BLOCK_SHINGLES = 1 << 20
#: Members whose union is one column of the matrix.
BUNDLE = 32
#: Parts that are equal in both sets beyond the one that is needed. Sets with at most as many
#: empty parts leave them out, as those would bring together all short sets.
SPARE = 3
#: Numbers of documents that go to every task, at eight bytes each; more are joined by a shuffle.
BROADCAST_NODES = 4_000_000


def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper set sizes of the classes, and the number of parts of each.

    Sizes of sets that link are in the same or in neighbouring classes.
    """
    uppers = [1]
    while uppers[-1] < largest:
        uppers.append(max(uppers[-1] + 1, uppers[-1] * 5 // 4))
    uppers.append(max(uppers[-1] + 1, uppers[-1] * 5 // 4))
    uppers = np.array(uppers)
    return uppers, 2 * uppers * (100 - percent) // (100 + percent) + 1 + SPARE


def part_keys(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Keys of the parts of each set, so that different sets which link share one at least.

    A set deals its shingles to the parts of its own size class and, if a larger set could
    link with it, to those of the next. Sets too small to link with a different one have none.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    uppers, parts = size_classes(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(uppers, sizes)
    links = (sizes > 0) & (100 * sizes >= percent * (sizes + 1))
    up = links & (100 * sizes >= percent * (uppers[own] + 1))
    owner = np.concatenate([np.flatnonzero(links), np.flatnonzero(up)])
    level = np.concatenate([own[links], own[up] + 1])
    count = parts[level]
    first = np.append(0, np.cumsum(count))
    shingles = np.concatenate([*(sets[i] for i in owner), np.empty(0, np.uint64)])
    row = np.repeat(np.arange(len(owner)), sizes[owner])
    place = first[row] + (mix(shingles ^ np.uint64(0x2545F4914F6CDD1D)) % count[row].astype(np.uint64)).astype(np.int64)
    sums, filled = np.zeros(first[-1], np.uint64), np.zeros(first[-1], bool)
    np.add.at(sums, place, mix(shingles + np.uint64(0x632BE59BD9B4E019)))
    filled[place] = True
    row = np.repeat(np.arange(len(owner)), count)
    number = (np.arange(first[-1]) - first[row]).astype(np.uint64)
    keys = mix(sums + mix(number * np.uint64(65_537) + level[row].astype(np.uint64) + np.uint64(1)))
    empty = np.bincount(row[~filled], minlength=len(owner))
    use = filled | (empty > SPARE)[row]
    keys, row = keys[use], row[use]
    order = np.argsort(owner[row], kind="stable")
    return np.split(keys[order], np.searchsorted(owner[row][order], np.arange(1, len(sets)))) if sets else []


def keyed_sets(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Set size, two hashes of the whole set and its part keys for every row with a doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = shingle_sets(chunk, size)
            keys = part_keys(sets, percent)
            offsets = np.append(0, np.cumsum([len(k) for k in keys])).astype(np.int32)
            whole = [np.array([s.sum(dtype=np.uint64) for s in each], np.uint64) for each in (sets, [mix(s) for s in sets])]
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column(0), pa.array([len(s) for s in sets], pa.int64()), *map(as_long, whole), pa.ListArray.from_arrays(offsets, as_long(np.concatenate(keys)))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    return texts.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>")


def _sets_of(documents: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of the given documents, the sorted hashes as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.RecordBatch.from_arrays([chunk.rows.column(0), pa.array([s.tobytes() for s in shingle_sets(chunk, size)], pa.binary())], names=["node", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(checked_broadcast(nodes, BROADCAST_NODES), F.col("doc_id") == F.col("node"), "left_semi")
    return texts.mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"])


class TokenGroupMatrix:
    """Sets in bundles of similar ones, with each bundle's union of shingles."""

    def __init__(self, sets: list[np.ndarray], percent: int, bundle: int = BUNDLE) -> None:
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self._kinds, shingles = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = np.append(0, np.cumsum(self.sizes))
        self.sets = [shingles[a:b] for a, b in zip(bounds, bounds[1:])]
        # Sets with the same lowest shingles are mostly alike.
        self.members = np.array_split(np.lexsort((self.sizes, [s[0] for s in self.sets])), -(-len(sets) // bundle))
        self.unions = [np.unique(np.concatenate([self.sets[i] for i in part])) for part in self.members]
        self._union_flat, self._union_first = self._flat(self.unions)
        self._member_flat = [self._flat([self.sets[i] for i in part]) for part in self.members]
        self._held = np.zeros(len(self._kinds), bool)

    @staticmethod
    def _flat(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts])[:-1])

    def similar(self, query: int) -> np.ndarray:
        """Numbers of the sets that link with set `query`, itself included."""
        own, size = self.sets[query], self.sizes[query]
        self._held[own] = True
        bound = np.add.reduceat(self._held[self._union_flat], self._union_first, dtype=np.int64)
        found = []
        for k in np.flatnonzero(100 * bound >= self.percent * size):
            flat, first = self._member_flat[k]
            shared = np.add.reduceat(self._held[flat], first, dtype=np.int64)
            part = self.members[k]
            found.append(part[100 * shared >= self.percent * (size + self.sizes[part] - shared)])
        self._held[own] = False
        return np.concatenate(found)


def join_block(block: pa.Table, percent: int) -> pa.Table:
    """(node, root) for the members of a block: root is one member of the node's component.

    The leader asks first, then every member that is still apart from it, unless the block
    has askers from other blocks (`asks`): then these ask alone.
    """
    nodes, asks = block["node"].to_numpy(), np.flatnonzero(block["asks"].to_numpy())
    matrix = TokenGroupMatrix([np.frombuffer(s.as_buffer(), np.uint64) for s in block["shingles"]], percent)
    _, root = np.unique(block["component"].to_numpy(), return_inverse=True)
    leader = None if len(asks) else int(np.flatnonzero(nodes == block["leader"][0].as_py())[0])
    for query in asks if leader is None else [leader, *range(len(nodes))]:
        if query == leader or leader is None or root[query] != root[leader]:
            met = np.unique(root[matrix.similar(query)])
            if len(met) > 1:
                root[np.isin(root, met)] = met[0]
    _, at, inverse = np.unique(root, return_index=True, return_inverse=True)
    return pa.table({"node": nodes, "root": nodes[at][inverse]})


def linked_components(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: set size and the smallest document that its links reach.

    Two documents link if 100 * shared shingles >= `percent` * shingles of either, with
    `percent` at least 80. A text of fewer than `size` words is one shingle; null texts and
    those without words link with nothing. Rows without a doc_id are left out; a repeated
    doc_id keeps a row each.
    """
    keyed = keyed_sets(documents, size, percent).checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    nodes = keyed.where("n_shingles > 0").groupBy(*same).agg(F.min_by(F.struct("doc_id", "keys"), "doc_id").alias("first"))
    nodes = nodes.select(*same, F.col("first.doc_id").alias("node"), F.col("first.keys").alias("keys"))
    members = nodes.select("node", F.explode("keys").alias("key"))
    members = members.join(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key").checkpoint()

    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    leaders = members.join(company, "node").groupBy("key").agg(F.max(F.struct("company", (-F.col("node")).alias("order"))).alias("top"))
    crowds = members.join(leaders.select("key", (-F.col("top.order")).alias("leader")), "key").select("leader", "node").distinct()
    crowds = crowds.join(keyed.select(F.col("doc_id").alias("node"), "n_shingles").distinct(), "node").checkpoint()
    sizes = crowds.groupBy("leader").agg(F.sum("n_shingles").alias("shingles"), F.count("*").alias("n")).where("n > 1")
    blocks = sizes.select("leader", F.ceil(F.col("shingles") / block_shingles).cast("int").alias("blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    crowds = crowds.join(blocks, "leader")
    placed = crowds.where("node <> leader").select("leader", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), "node", "n_shingles", "blocks")
    placed = placed.union(crowds.where("node = leader").select("leader", every.alias("block"), "node", "n_shingles", "blocks"))
    sets = _sets_of(documents, crowds.select("node").distinct(), size).checkpoint()

    def joined(rows: DataFrame, *by: str) -> DataFrame:
        return rows.join(sets, "node").groupBy("leader", "block", *by).applyInArrow(lambda block: join_block(block, percent), "node long, root long")

    links = joined(placed.select("leader", "block", "node", F.col("node").alias("component"), F.lit(False).alias("asks"))).checkpoint()
    groups = connected_components(links.toDF("a", "b"))

    large = placed.where("blocks > 1").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    centres = large.where("node = leader").select("leader", F.col("component").alias("centre")).distinct()
    apart = large.join(centres, "leader").where("node <> leader AND component <> centre")
    turns = apart.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("turns"))
    turn = F.pmod(F.xxhash64("node", F.lit("turn")), "turns").cast("int").alias("turn")
    asking = apart.join(turns, "leader").select("leader", every.alias("block"), turn, "node", "component", F.lit(True).alias("asks"))
    asked = large.where("node <> leader").join(turns, "leader").select("leader", "block", F.explode(F.expr("sequence(0, turns - 1)")).alias("turn"), "node", "component", F.lit(False).alias("asks"))
    across = joined(asking.union(asked), "turn")
    groups = connected_components(links.union(across).toDF("a", "b"))

    nodes = keyed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    found = nodes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return keyed.drop("keys").join(found, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
