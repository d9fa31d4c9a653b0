"""How conversations branch: a node for every distinct beginning, with what its subtree holds.

1. Turns become 64-bit codes of role and text.  Equal conversations are taken together first.
2. The distinct conversations are sorted by their codes and cut into shards of bounded size.  In a shard
   turns get dense ids, and a double-array trie is packed: the child of node s by turn c is slot
   BASE[s] + c, if CHECK of that slot names s.  Following every conversation through it finds its nodes,
   and counts are summed up the tree.
3. Neighbouring shards share only the nodes on the path where one ends and the next starts.  These few are
   merged by path, whatever share of the conversations begins alike; all other nodes are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casepanel.llm.text_arrays import mix
from casepanel.session import work_dir

#: Turns in one double-array trie, roughly.
SHARD_TURNS = 500_000
#: Ids of equal conversations that are joined at a time are from a range of so many (as a power of two).
ID_BITS = 12

_DISTINCT = "codes array<long>, sizes array<long>, n long, conv_id long, ends_sha256 string"
_NODES = ("shard long, path long, parent long, starts boolean, ends boolean, below_edge boolean, depth long, size long, "
          "conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends_sha256 string")
_NO_ENDS = hashlib.sha256(b"").hexdigest()


class DoubleArrayTrie:
    """Sequences of ids from 0, packed into the arrays ``base`` and ``check``; the root is slot 0."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray):
        self.width = int(ids.max(initial=0)) + 1
        self.base = np.zeros(2 * (len(ids) + self.width) + 1, np.int64)
        self.check = np.full(len(self.base), -1, np.int64)
        self.check[0], self.low = 0, 1  # no slot below low is free
        length = np.diff(starts)
        at = np.zeros(len(length), np.int64)
        for depth in range(int(length.max(initial=0))):
            rows = np.flatnonzero(length > depth)
            steps, step = np.unique(at[rows] * self.width + ids[starts[rows] + depth], return_inverse=True)
            at[rows] = self._insert(steps // self.width, steps % self.width)[step]

    def _free(self, first: int, count: int) -> np.ndarray:
        found = np.flatnonzero(self.check[first:first + 4 * count + 64] < 0)
        return found[:count] + first

    def _grow(self, size: int) -> None:
        more = max(size - len(self.check), len(self.check) // 2)
        self.base = np.append(self.base, np.zeros(more, np.int64))
        self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _insert(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Slots for the children of ``parents`` (sorted) by ``ids``."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        count = np.diff(np.append(first, len(parents)))
        slots = np.empty(len(parents), np.int64)
        for group in sorted(np.flatnonzero(count > 1).tolist(), key=lambda g: -count[g]):
            own = slice(first[group], first[group] + count[group])
            slots[own] = self._fit(ids[own])
            self.check[slots[own]] = parents[own]
        alone, taken = first[count == 1], 0
        while taken < len(alone):  # an only child goes anywhere
            free = self._free(self.low, len(alone) - taken)
            if len(free):
                some = alone[taken:taken + len(free)]
                slots[some], taken = free, taken + len(free)
                self.check[free] = parents[some]
                self.low = int(free[-1]) + 1
            else:
                self.low += 64
            if self.low + 64 >= len(self.check):
                self._grow(0)
        self.base[parents] = slots - ids
        return slots

    def _fit(self, ids: np.ndarray) -> np.ndarray:
        """The first free slots that lie as far apart as ``ids``."""
        ids, at = ids - ids[0], self.low
        many = max(1, 4096 // len(ids))
        while True:
            if at + 4 * many + 64 + ids[-1] >= len(self.check):
                self._grow(int(at + 4 * many + 65 + ids[-1]))
            free = self._free(at, many)
            fits = np.flatnonzero((self.check[free[:, None] + ids] < 0).all(axis=1)) if len(free) else free
            if len(fits):
                return free[fits[0]] + ids
            at = int(free[-1]) + 1 if len(free) == many else at + 4 * many + 64

    def walk(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The slot that each id of the sequences leads to."""
        length = np.diff(starts)
        at, out = np.zeros(len(length), np.int64), np.empty(len(ids), np.int64)
        for depth in range(int(length.max(initial=0))):
            rows = np.flatnonzero(length > depth)
            place = starts[rows] + depth
            slot = self.base[at[rows]] + ids[place]
            if (self.check[slot] != at[rows]).any():
                raise KeyError("a sequence that is not in the trie")
            out[place] = at[rows] = slot
        return out


def _nodes(batch: pa.RecordBatch, shard: int) -> pa.RecordBatch:
    """The nodes of one shard; ``batch`` holds its distinct conversations in order."""
    lists = batch.column("codes")
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    codes = lists.flatten().to_numpy().view(np.uint64)
    size = batch.column("sizes").flatten().to_numpy()
    n, conv = batch.column("n").to_numpy(), batch.column("conv_id").to_numpy()
    length = np.diff(starts)

    known, turn, uses = np.unique(codes, return_inverse=True, return_counts=True)
    rank = np.empty(len(known), np.int64)
    rank[np.argsort(-uses, kind="stable")] = np.arange(len(known))  # frequent turns lie close together
    turn = rank[turn]
    slots = DoubleArrayTrie(turn, starts).walk(turn, starts)
    _, place, node = np.unique(slots, return_index=True, return_inverse=True)
    node, total = node + 1, len(place) + 1  # node 0 is the root

    seq = np.repeat(np.arange(len(length)), length)
    depth, parent, bytes_ = np.zeros(total, np.int64), np.zeros(total, np.int64), np.zeros(total, np.int64)
    depth[1:] = place - starts[seq[place]] + 1
    parent[1:] = np.where(depth[1:] > 1, node[np.maximum(place - 1, 0)], 0)
    bytes_[1:] = size[place]
    convs = np.bincount(node, n[seq], minlength=total).astype(np.int64)
    convs[0] = n.sum()
    smallest = np.full(total, np.iinfo(np.int64).max)
    np.minimum.at(smallest, node, conv[seq])
    smallest[0] = conv.min()

    children = np.bincount(parent[1:], minlength=total)
    leaves, saved = (children == 0).astype(np.int64), (convs - 1) * bytes_
    path = np.full(total, 1, np.uint64)
    by_depth = np.argsort(depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)
    for level in levels[1:]:
        path[level] = mix(path[parent[level]] * np.uint64(0x9E3779B97F4A7C15) + codes[place[level - 1]])
    for level in levels[:0:-1]:
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])

    first, last = np.zeros(total, bool), np.zeros(total, bool)
    first[0] = last[0] = True
    first[node[:starts[1]]] = last[node[starts[-2]:]] = True
    ends = np.full(total, None, object)
    ends[np.where(length > 0, node[np.maximum(starts[1:] - 1, 0)] if len(node) else 0, 0)] = \
        batch.column("ends_sha256").to_numpy(zero_copy_only=False)
    top = np.arange(total) == 0
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(total, shard)), pa.array(path.view(np.int64)), pa.array(path[parent].view(np.int64), mask=top),
         pa.array(first), pa.array(last), pa.array((first | last)[parent]), pa.array(depth), pa.array(bytes_),
         pa.array(smallest), pa.array(smallest[parent], mask=top), pa.array(convs), pa.array(children.astype(np.int64)),
         pa.array(leaves), pa.array(saved), pa.array(ends, pa.string())],
        names=[x.split()[0] for x in _NODES.split(", ")])


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns, shard = [], 0, TaskContext.get().partitionId() << 32

    def built():
        return _nodes(pa.Table.from_batches(held).combine_chunks().to_batches()[0], shard)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += len(batch.column("codes").flatten())
        if turns >= SHARD_TURNS:
            yield built()
            held, turns, shard = [], 0, shard + 1
    if held:
        yield built()


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation from rows sorted by it, each with the ids of some of its copies."""
    now = None
    for batch in batches:
        out = []
        for codes, sizes, n, conv_id, ids in zip(*(batch.column(c).to_pylist() for c in
                                                   ("codes", "sizes", "n", "conv_id", "ids")), strict=True):
            if now and now[0] == codes and now[1] == sizes:
                now[2] += n
                now[4].update(b"," + ids.encode())
            else:
                if now:
                    out.append((*now[:4], now[4].hexdigest()))
                now = [codes, sizes, n, conv_id, hashlib.sha256(ids.encode())]
        yield _distinct(out)
    if now:
        yield _distinct([(*now[:4], now[4].hexdigest())])


def _distinct(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string())
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["codes", "sizes", "n", "conv_id", "ends_sha256"])


def distinct_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each distinct conversation as codes and text sizes of its turns, with its number of copies, the
    smallest ``conv_id``, and a digest of all their ids in ascending order.

    The ids of copies are put together range by range, so no task holds all ids of a large group.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", F.xxhash64(role, text).alias("code"),
                                            F.octet_length(text).cast("long").alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    whole = (rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list("said")).alias("said"))
             .select("conv_id", F.col("said.code").alias("codes"), F.col("said.size").alias("sizes")))
    copies = (whole.groupBy("codes", "sizes", F.shiftright("conv_id", ID_BITS).alias("id_range"))
              .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
              .select("codes", "sizes", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("conv_id"),
                      F.array_join("ids", ",").alias("ids")))
    return (copies.repartition("codes", "sizes").sortWithinPartitions("codes", "sizes", "conv_id")
            .mapInArrow(_join_ids, _DISTINCT))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``, its turns;
    ``parent_conv_id``, that of the beginning one turn shorter; ``n_convs``, the conversations that begin
    so; ``n_children``, how many ways they go on; ``n_leaves``, beginnings in the subtree that nothing
    follows; ``saved_tokens``, text bytes that need not be repeated when each beginning in the subtree is
    stored once; and ``ends_sha256``, a digest of the ids, comma-joined, of conversations that end here.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are ordered by
    ``turn``, NULL first, and turns with a common number by a hash.  A NULL role or text is empty, and rows
    without a ``conv_id`` are left out.  ``conversations`` may list ids that have no turns.  Without any
    conversation there are no rows.  One conversation's turns, at 24 bytes each, must fit into a task.
    """
    work_dir(turns.sparkSession)
    nodes = (distinct_conversations(turns, conversations)
             .repartitionByRange("codes", "sizes").sortWithinPartitions("codes", "sizes")
             .mapInArrow(_build_shards, _NODES).checkpoint(eager=True))
    edge = nodes.where("starts OR ends")
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]

    # a row per shard, so one task can number them
    order = nodes.where("depth = 0").select("shard", F.row_number().over(Window.orderBy("shard")).alias("place"))
    numbered = edge.join(order, "shard")
    again = numbered.where("starts").select((F.col("place") - 1).alias("place"), "path")
    shared = numbered.where("ends").join(again, ["place", "path"])
    below = Window.partitionBy("place").orderBy(F.col("depth").desc())
    childless = F.when(F.col("n_children") == 0, 1).otherwise(0)
    twice = shared.select(  # what two shards have both counted
        "path", "parent", "depth", F.lit(None).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("n_convs"),
        F.when(F.row_number().over(below) > 1, -1).otherwise(0).cast("long").alias("n_children"),
        (-F.sum(childless).over(below)).alias("n_leaves"), F.sum("size").over(below).alias("saved_tokens"),
        F.lit(None).cast("string").alias("ends_sha256"))
    merged = (edge.select(twice.columns).unionByName(twice).groupBy("path")
              .agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                   *[F.sum(c).alias(c) for c in counts], F.max("ends_sha256").alias("ends_sha256")))

    inner = nodes.where("NOT (starts OR ends)")
    parents = merged.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    beside = inner.where("below_edge").select(merged.columns).unionByName(merged).join(parents, "parent", "left")
    columns = ["conv_id", "depth", "parent_conv_id", *counts, "ends_sha256"]
    return (inner.where("NOT below_edge").select(columns).unionByName(beside.select(columns))
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))))
