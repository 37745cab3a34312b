"""The trie of conversations: which beginnings they share, and what sharing saves.

Conversations are sorted by their turns and dealt to shards by range, so those
that begin alike lie side by side.  A shard holds them as matrices of turn ids,
some columns at a time, padded where a conversation has ended.  Rows are sorted
column by column; where a row differs from the one above in this column or an
earlier one, a node of the trie begins.  So each depth is a list of row ranges, and
counts and sums are taken range by range, from the deepest nodes up.

Nodes with the first or last row of a shard may go on in the next one.  These few
come together in one task, in the order of the trie, where their parts are added up.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import stored

#: Turns that a shard holds on average, and columns of its matrices.
SHARD_TURNS = 300_000
BAND = 16
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
#: A node of one shard.  Shared ones have a number, in the order of the trie, and no
#: parent_conv_id; their sums leave out other shared nodes.  Nodes below a shared one name it in ``above``.
SHARD_NODE = f"{NODE}, ends string, shard int, number bigint, above bigint, turn_id string, chars bigint"
#: A shared node with all its parts, each given by shard and number.
JOINED_NODE = f"{NODE}, ends_sha256 string, above struct<shard:int,number:bigint>, parts array<struct<shard:int,number:bigint>>"


def turn_lists(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id and its ``turns`` in order, each with a digest and its length.

    A conversation's digests, some 50 bytes a turn, have to fit in a task.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.md5(F.coalesce("role", F.lit(""))), text))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("id"), F.length(text).alias("chars")).alias("_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id").distinct(), allowMissingColumns=True)
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("turns"))


class Depth:
    """The nodes of one depth in a shard, by the range of rows that each covers."""

    def __init__(self, begin: np.ndarray, size: np.ndarray, ended: np.ndarray, conv: np.ndarray):
        self.begin, self.size, self.ended, self.conv = begin, size, ended, conv
        self.children, self.leaves, self.saved = (np.zeros(len(begin), np.int64) for _ in range(3))

    def parents(self, above: "Depth") -> np.ndarray:
        return np.searchsorted(above.begin, self.begin, side="right") - 1


def sort_into_depths(conv: np.ndarray, length: np.ndarray, first: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, list[Depth]]:
    """The rows in the order of the trie, and the nodes of each depth.

    Row r has the turn ids ids[first[r]:first[r] + length[r]], all above 0.
    """
    rows = np.lexsort((conv, length > 0))
    depths = [Depth(np.zeros(1, np.int64), np.array([len(conv)]), np.array([np.count_nonzero(length == 0)]), np.array([conv.min()]))]
    place = np.flatnonzero(length[rows] > 0)
    group, start = np.zeros(len(place), np.int64), 0
    while len(place):
        here = rows[place]
        width = min(BAND, int(length[here].max()) - start)
        columns = np.arange(start, start + width)
        inside = length[here][:, None] > columns
        matrix = np.zeros(inside.shape, np.int64)
        matrix[inside] = ids[(first[here][:, None] + columns)[inside]]
        # Rows that end with this band come before those that go on.
        order = np.lexsort((conv[here], length[here] > start + width, *matrix.T[::-1], group))
        here, matrix = here[order], matrix[order]
        rows[place] = here
        changed = np.ones(matrix.shape, bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        changed[1:, 0] |= group[1:] != group[:-1]
        np.logical_or.accumulate(changed, axis=1, out=changed)
        for column in range(width):
            starts = np.flatnonzero(changed[:, column])
            real = matrix[starts, column] > 0
            depths.append(Depth(
                place[starts][real], np.diff(np.append(starts, len(here)))[real],
                np.add.reduceat(length[here] == start + column + 1, starts, dtype=np.int64)[real],
                np.minimum.reduceat(conv[here], starts)[real]))
        start += width
        on = length[here] > start
        group, place = np.cumsum(changed[:, -1])[on], place[on]
    return rows, depths


def joined_ids(conv: np.ndarray, begin: np.ndarray, count: np.ndarray) -> pa.Array:
    """For each range of rows its ids in decimal, joined by commas."""
    stop = np.cumsum(count)
    row = np.repeat(begin - stop + count, count) + np.arange(int(count.sum()))
    return pc.binary_join(pa.ListArray.from_arrays(np.append(0, stop).astype(np.int32), pa.array(conv[row]).cast(pa.string())), ",")


def shard_nodes(shard: int, conv: np.ndarray, length: np.ndarray, digests: pa.Array, chars: np.ndarray):
    """All nodes of one shard, as batches of SHARD_NODE."""
    coded = digests.dictionary_encode()
    rank = np.empty(len(coded.dictionary), np.int64)
    rank[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(1, len(rank) + 1)
    first = np.cumsum(length) - length
    rows, depths = sort_into_depths(conv, length, first, rank[coded.indices.to_numpy()])

    shared, numbers = [], []
    for depth, d in enumerate(depths):
        at_start, at_end = d.begin == 0, d.begin + d.size == len(conv)
        shared.append(at_start | at_end)
        number = np.full(len(d.begin), -1)
        number[at_start] = depth
        number[at_end & ~at_start] = len(depths) + depth
        numbers.append(number)
    for depth in range(len(depths) - 1, 0, -1):
        d, above = depths[depth], depths[depth - 1]
        last = chars[first[rows[d.begin]] + depth - 1]
        own = ~shared[depth]
        d.leaves[own & (d.children == 0)] = 1
        d.saved[own] += ((d.size - 1) * last)[own]
        parent = d.parents(above)[own]
        if len(parent):
            starts = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
            above.children[parent[starts]] += np.diff(np.append(starts, len(parent)))
            above.leaves[parent[starts]] += np.add.reduceat(d.leaves[own], starts)
            above.saved[parent[starts]] += np.add.reduceat(d.saved[own], starts)
    for depth, d in enumerate(depths):
        where = first[rows[d.begin]] + depth - 1 if depth else None
        parent = d.parents(depths[depth - 1]) if depth else np.zeros(1, np.int64)
        above = numbers[depth - 1][parent] if depth else np.full(1, -1)
        parent_conv = depths[depth - 1].conv[parent] if depth else np.zeros(1, np.int64)
        is_shared = shared[depth]
        yield pa.RecordBatch.from_pydict({
            "conv_id": d.conv, "depth": np.full(len(d.begin), depth), "parent_conv_id": pa.array(parent_conv, mask=above >= 0 if depth else is_shared),
            "n_convs": d.size, "n_children": d.children, "n_leaves": d.leaves, "saved_tokens": d.saved,
            "ends": joined_ids(conv[rows], d.begin, d.ended), "shard": pa.array(np.full(len(d.begin), shard), pa.int32()),
            "number": pa.array(numbers[depth], mask=~is_shared), "above": pa.array(above, mask=above < 0),
            "turn_id": digests.take(pa.array(where, mask=~is_shared)) if depth else pa.nulls(1, pa.string()),
            "chars": chars[where] if depth else np.zeros(1, np.int64)})


def _shards(batches):
    """The conversations of one partition as a shard; (conv_id, ids, chars) with lists of equal length."""
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    held = pa.Table.from_batches(batches).combine_chunks()
    ids = held.column("ids").combine_chunks()
    yield from shard_nodes(
        TaskContext.get().partitionId(), held.column("conv_id").to_numpy(), pc.list_value_length(ids).to_numpy().astype(np.int64),
        ids.flatten().cast(pa.string()), held.column("chars").combine_chunks().flatten().to_numpy().astype(np.int64))


class Shared:
    """A shared node while its parts come in."""

    def __init__(self, part: dict):
        self.depth, self.turn_id, self.chars, self.conv = part["depth"], part["turn_id"], part["chars"], part["conv_id"]
        self.convs = self.children = self.leaves = self.saved = 0
        self.parts, self.ends, self.any_end = [], hashlib.sha256(), False

    def add(self, part: dict) -> None:
        self.conv = min(self.conv, part["conv_id"])
        self.convs += part["n_convs"]
        self.children += part["n_children"]
        self.leaves += part["n_leaves"]
        self.saved += part["saved_tokens"]
        self.parts.append({"shard": part["shard"], "number": part["number"]})
        if part["ends"]:
            self.ends.update((b"," if self.any_end else b"") + part["ends"].encode())
            self.any_end = True

    def close(self, parent: "Shared | None") -> dict:
        """The finished node; its sums go to its parent."""
        self.leaves = self.leaves if self.children else 1
        self.saved += (self.convs - 1) * self.chars
        if parent:
            parent.children += 1
            parent.leaves += self.leaves
            parent.saved += self.saved
        return {"conv_id": self.conv, "depth": self.depth, "parent_conv_id": None, "n_convs": self.convs, "n_children": self.children,
                "n_leaves": self.leaves, "saved_tokens": self.saved, "ends_sha256": self.ends.hexdigest(),
                "above": parent.parts[0] if parent else None, "parts": self.parts}


def _join_shared(batches):
    """Add up the parts of shared nodes, which come in the order of the trie; open nodes form a path."""
    part = pa.struct([("shard", pa.int32()), ("number", pa.int64())])
    schema = pa.schema([*((n.split()[0], pa.int64()) for n in NODE.split(", ")), ("ends_sha256", pa.string()), ("above", part), ("parts", pa.list_(part))])
    path: list[Shared] = []

    def close_down_to(depth: int) -> list[dict]:
        closed = []
        while len(path) > depth:
            node = path.pop()
            closed.append(node.close(path[-1] if path else None))
        return closed

    for batch in batches:
        closed = []
        for row in batch.to_pylist():
            depth = row["depth"]
            if len(path) > depth and path[depth].turn_id != row["turn_id"]:
                closed += close_down_to(depth)
            if len(path) == depth:
                path.append(Shared(row))
            path[depth].add(row)
        if closed:
            yield pa.RecordBatch.from_pylist(closed, schema)
    if path:
        yield pa.RecordBatch.from_pylist(close_down_to(0), schema)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d is a distinct sequence of d first turns; the root has none.
    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id`` that of
    the node above (null for the root), ``n_convs`` counts conversations, ``n_children``
    and ``n_leaves`` nodes right below and childless ones from here down, and
    ``saved_tokens`` the code points that need not be read again when each node from
    here down is read once.  ``ends_sha256`` is the checksum of the ids, joined by
    commas, of the conversations that end here.

    A null turn number comes first; turns with one number are in a fixed order.  Null
    roles and texts count as empty, repeated rows as repeated turns, and rows without a
    conv_id are no conversation.  ``conversations`` (conv_id) may name more of them,
    without turns.  No conversation gives no node.
    """
    lists = stored(turn_lists(turns, conversations))
    total = lists.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    by_range = (lists.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.chars").alias("chars"))
                .repartitionByRange(1 + total // shard_turns, F.array_join("ids", ""), "conv_id"))
    nodes = stored(by_range.mapInArrow(_shards, SHARD_NODE))
    in_order = nodes.where("number is not null").repartition(1).sortWithinPartitions("shard", "number")
    shared = stored(in_order.mapInArrow(_join_shared, JOINED_NODE))
    own = [c.split()[0] for c in NODE.split(", ")] + ["ends_sha256"]
    single = nodes.where("number is null").withColumn("ends_sha256", F.sha2("ends", 256))
    names = shared.select(F.explode("parts").alias("_part"), F.col("conv_id").alias("_name"))
    below = single.where("above is not null").select(*own, F.struct("shard", F.col("above").alias("number")).alias("above"))
    named = (below.unionByName(shared.where("above is not null").select(*own, "above"))
             .join(names, F.col("above") == F.col("_part")).withColumn("parent_conv_id", F.col("_name")))
    return (single.where("above is null").select(*own).unionByName(named.select(*own))
            .unionByName(shared.where("above is null").select(*own)))
