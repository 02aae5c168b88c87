"""The prefix trie of a table of conversations.

Conversations that begin with the same turns share a path from the root, so a model that keeps
what it computed for a prefix can skip the shared turns. The trie tells for every distinct
prefix how many conversations have it and what sharing saves in the subtree below.

Conversations become paths of turn digests. Distinct paths are cut into ranges, and one task
builds the trie of one range (a shard) as balanced parentheses: an opening one where a node
begins, a closing one behind its last descendant. Nodes along the edge of a range also occur in
its neighbours. Shards count so that the sums over all of them are right for these nodes too.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256
from itertools import groupby, takewhile
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.llm.scratch import settle

#: Characters of a turn's digest in a path.
STEP = 32
#: Turns of distinct paths that one task holds.
SHARD_TURNS = 1_000_000
_SHARD_NODES = ("key string, parent_key string, depth long, conv_id long, n_convs long, n_children long, "
                "n_leaves long, saved_tokens long, ends_sha256 string")


class Parentheses:
    """Balanced parentheses with the lowest excess of every block, and of pairs of blocks upwards."""

    BLOCK = 64

    def __init__(self, is_open: np.ndarray):
        self.excess = np.cumsum(np.where(is_open, 1, -1))
        n_blocks = 1 << max(0, int(np.ceil(np.log2(max(1, len(is_open) / self.BLOCK)))))
        self.padded = np.full(n_blocks * self.BLOCK, np.iinfo(np.int64).max)
        self.padded[:len(is_open)] = self.excess
        self.low = np.full(2 * n_blocks, np.iinfo(np.int64).max)  # a heap: the children of i are 2i and 2i + 1
        self.low[n_blocks:] = self.padded.reshape(n_blocks, -1).min(1)
        for first in (1 << k for k in reversed(range(n_blocks.bit_length() - 1))):
            self.low[first:2 * first] = self.low[2 * first:4 * first].reshape(-1, 2).min(1)
        self.n_blocks = n_blocks

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: the next place with a lower excess."""
        level, at = self.excess[opens], opens + 1
        at, found = self._scan(at, level)
        rest = np.flatnonzero(~found)
        node, goal = self.n_blocks + (at[rest] - 1) // self.BLOCK, level[rest]
        climbing = np.arange(len(rest))
        while len(climbing):  # up to the first right-hand neighbour that goes low enough
            here = node[climbing]
            right = (here % 2 == 0) & (self.low[here + 1 - here % 2] < goal[climbing])
            node[climbing] = np.where(right, here + 1, here // 2)
            climbing = climbing[~right]
        while (node < self.n_blocks).any():  # and down to its first such block
            inner = node < self.n_blocks
            left = 2 * node[inner]
            node[inner] = np.where(self.low[left] < goal[inner], left, left + 1)
        at[rest] = self._scan((node - self.n_blocks) * self.BLOCK, goal)[0]
        return at

    def _scan(self, at: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Go on to the next lower excess or to the end of the block, and tell which it was."""
        at, found = at.copy(), np.zeros(len(at), bool)
        active = np.arange(len(at))
        ends = (at // self.BLOCK + 1) * self.BLOCK
        while len(active):
            hit = self.padded[at[active]] < level[active]
            found[active[hit]] = True
            active = active[~hit]
            at[active] += 1
            active = active[at[active] < ends[active]]
        return at, found


def _conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per ``conv_id`` its ``path`` of turn digests and the ``sizes`` of the texts in bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    steps = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("step"))
    nothing = conversations.select("conv_id", F.lit(None).cast(steps.schema["step"].dataType).alias("step"))
    return (steps.unionByName(nothing).where("conv_id IS NOT NULL")
            .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list("step")).alias("steps"))
            .select("conv_id", F.array_join("steps.digest", "").alias("path"), F.col("steps.size").alias("sizes")))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each path; rows come in order and are never held together."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for path_key, group in groupby(rows, lambda row: row[0]):
        digest = sha256(str(next(group)[1]).encode())
        for _, conv_id in group:
            digest.update(b",%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array([path_key]), pa.array([digest.hexdigest()])], ["path_key", "ends_sha256"])


def shard_trie(rows: pa.Table) -> pa.Table:
    """Nodes of one range of distinct paths.

    A row without ``n`` holds the first path of the next range. Nodes that it goes on with are left
    to a later shard where only one may count them: as a child, as a leaf, and as the one copy
    that has to be kept.
    """
    rows = rows.sort_by("path").select(["path", "sizes", "n", "conv_id", "ends_sha256"]).to_pydict()
    key, parent, depth, size, is_open = [""], [-1], [0], [0], [True]
    n, conv_id, ends = [0], [np.iinfo(np.int64).max], [None]
    spine, steps, n_open_later = [0], [], 0
    for path, sizes, count, first_id, digest in zip(*rows.values()):
        new = [path[i:i + STEP] for i in range(0, len(path), STEP)]
        shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(steps, new)))
        if count is None:
            n_open_later = shared + 1
            break
        is_open += [False] * (len(spine) - shared - 1)
        del spine[shared + 1:]
        for i in range(shared, len(new)):
            key.append(md5((key[spine[-1]] + new[i]).encode()).hexdigest())
            parent.append(spine[-1])
            depth.append(i + 1)
            size.append(sizes[i])
            n.append(0)
            conv_id.append(np.iinfo(np.int64).max)
            ends.append(None)
            is_open.append(True)
            spine.append(len(key) - 1)
        n[spine[-1]], conv_id[spine[-1]], ends[spine[-1]], steps = count, first_id, digest, new
    is_open = np.array(is_open + [False] * len(spine))
    for node in range(len(key) - 1, 0, -1):
        conv_id[parent[node]] = min(conv_id[parent[node]], conv_id[node])

    opens = np.flatnonzero(is_open)
    closes = Parentheses(is_open).find_close(opens)
    first = np.arange(len(opens))
    last = first + (closes - opens + 1) // 2
    below = lambda values: (total := np.concatenate([[0], np.cumsum(values)]))[last] - total[first]
    counted = np.ones(len(opens), np.int64)
    counted[spine[:n_open_later]] = 0
    pairs = ~is_open[opens + 1] * counted
    n_convs, size = below(np.array(n)), np.array(size)
    n_children = np.bincount(np.array(parent[1:], np.int64), counted[1:], len(opens)).astype(np.int64)
    return pa.table({
        "key": key, "parent_key": pa.array([None, *(key[i] for i in parent[1:])], pa.string()), "depth": depth, "conv_id": conv_id,
        "n_convs": n_convs, "n_children": n_children, "n_leaves": below(pairs),
        "saved_tokens": below((n_convs - counted) * size), "ends_sha256": pa.array(ends, pa.string())})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct prefix of the conversations as a node, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``, null first; equal
    ones have a fixed order that depends on role and text. Null role and text are empty.
    ``conversations`` may name further ids, of conversations without turns. Rows without ``conv_id``
    are left out, further columns ignored; without conversations there are no nodes.

    A node is named by the smallest ``conv_id`` that begins with it and its ``depth`` in turns.
    ``saved_tokens`` counts a byte of text as a token. Texts never leave the scan's stage; one
    conversation's digests and one shard of ``shard_turns`` turns must fit into memory.
    """
    if conversations is None:
        conversations = turns.limit(0)
    paths = settle(_conversation_paths(turns, conversations).withColumn("path_key", F.md5("path")))
    ends = (paths.select("path_key", "conv_id").repartition("path_key").sortWithinPartitions("path_key", "conv_id")
            .mapInArrow(_digest_ends, "path_key string, ends_sha256 string"))
    distinct = settle(paths.groupBy("path_key", "path", "sizes").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
                      .join(ends, "path_key").drop("path_key"))
    n_shards = ceil((distinct.agg(F.sum(F.size("sizes") + 1)).first()[0] or 1) / shard_turns)
    shards = settle(distinct.repartitionByRange(n_shards, "path").withColumn("shard", F.spark_partition_id()))

    firsts = shards.groupBy("shard").agg(F.min("path").alias("path"))  # one row per shard, so one task can line them up
    nexts = firsts.select("shard", F.lead("path").over(Window.orderBy("shard")).alias("path")).where("path IS NOT NULL")
    parts = (shards.unionByName(nexts, allowMissingColumns=True)
             .groupBy("shard").applyInArrow(shard_trie, _SHARD_NODES))
    nodes = settle(parts.groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256")))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def prefix_trie_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared beginnings of all conversations, and what caching them would save."""
    return prefix_trie(spark.read.parquet(f"{source_dir}/conversations.parquet"))
