"""The trie of conversations: which ones begin alike, and what sharing them would save.

Totals of subtrees are passed up by time-forward processing. Nodes are sorted by falling
depth; each sends its totals to its parent through a priority queue in the order in which
nodes come, so every node finds the totals of all its children waiting. Nodes are dealt
to shards; what is meant for a parent in another shard is summed and taken there in the
next pass, until all totals have reached the root.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from hashlib import sha256
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .skew import fixed, join_by_run
from .text import text_of
from .workers import share_package

# Turn numbers and conversation numbers that are handled together.
SLICE, SHARD = 1024, 512
# Messages that a queue keeps in memory.
QUEUED = 200_000
# Tasks that share the children of one node.
SPREAD = 64

NODE = ["depth", "a", "b"]
PARENT = ["above", "up_a", "up_b"]


def _read_back(messages: list[tuple]) -> Iterator[tuple]:
    """Write messages to a file of this task, in order, and read them again in blocks."""
    file = TemporaryFile()
    messages = sorted(messages)
    blocks = range(0, len(messages), 1000)
    for start in blocks:
        pickle.dump(messages[start : start + 1000], file)
    file.seek(0)
    return (message for _ in blocks for message in pickle.load(file))


class MessageQueue:
    """A priority queue of tuples that moves its messages to disk when it is full."""

    def __init__(self, limit: int = QUEUED):
        self.limit, self.held, self.runs, self.spilled = limit, [], [], 0

    def push(self, message: tuple) -> None:
        heapq.heappush(self.held, message)
        if len(self.held) > self.limit:
            run = _read_back(self.held)
            self.held = []
            self.spilled += 1
            heapq.heappush(self.runs, (next(run), self.spilled, run))

    def pop(self, key: tuple) -> Iterator[tuple]:
        """Take out the messages that begin with ``key``, the smallest ones held."""
        while self.held and self.held[0][: len(key)] == key:
            yield heapq.heappop(self.held)
        while self.runs and self.runs[0][0][: len(key)] == key:
            message, number, run = heapq.heappop(self.runs)
            yield message
            if (following := next(run, None)) is not None:
                heapq.heappush(self.runs, (following, number, run))


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up totals in each shard, whose nodes come by falling depth. Gives what each node
    gains, and ``outside`` what parents in other shards are to gain."""
    queue = MessageQueue()
    for batch in batches:
        out = []
        for depth, a, b, up_a, up_b, leaves, saved, stays in zip(*(c.to_pylist() for c in batch.columns)):
            for message in queue.pop((-depth, a, b)):
                leaves, saved = leaves + message[3], saved + message[4]
            if leaves or saved:
                out.append((depth, a, b, leaves, saved, False))
                if stays:
                    queue.push((1 - depth, up_a, up_b, leaves, saved))
                elif depth:
                    out.append((depth - 1, up_a, up_b, leaves, saved, True))
        names = [*NODE, "leaves", "saved", "outside"]
        types = [pa.int64()] * 5 + [pa.bool_()]
        columns = zip(*out) if out else [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts joined by commas; they come in order, one after another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if key == node:
                digest.update(b"," + ids.encode())
            else:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = key, sha256(ids.encode())
        yield _digest_rows(done)
    yield _digest_rows([(*node, digest.hexdigest())] if node else [])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)], names=[*NODE, "ends_sha256"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn the node that it leads to: ``conv_id, depth, a, b``, the node above
    it, and the turn's ``size`` in bytes.

    A node is named by 128 bits made from all turns up to it and their places. Long
    conversations are put in order slice by slice, so none has to fit in one task.
    """
    role, text = text_of("role"), text_of("text")
    hashes = [F.xxhash64(role, text).alias("h"), F.xxhash64(F.lit(1), text, role).alias("g")]
    rows = turns.select("conv_id", "turn", F.floor(F.col("turn") / SLICE).alias("slice"), *hashes, F.octet_length(text).cast("long").alias("size"))
    in_slice = Window.partitionBy("conv_id", "slice").orderBy("turn", "h", "g")
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)

    def carried(table: DataFrame, *columns) -> DataFrame:
        """``table`` with sums over the conversation's slices before; null in its first."""
        sums = table.groupBy("conv_id", "slice").agg(*[c for c, _ in columns])
        sums = sums.select("conv_id", F.col("slice").alias("later"), *[c.over(before).alias(name) for _, (c, name) in columns])
        sums = sums.where(F.col(columns[0][1][1]).isNotNull()).withColumnRenamed("conv_id", "conv")
        same = (F.col("conv_id") == F.col("conv")) & F.col("slice").eqNullSafe(F.col("later"))
        return table.join(sums, same, "left").drop("conv", "later")

    rows = fixed(rows.withColumn("place", F.row_number().over(in_slice).cast("long")))
    rows = carried(rows, (F.count("*").alias("n"), (F.sum("n"), "first")))
    place = F.col("place") + F.coalesce("first", F.lit(0))
    rows = rows.select("conv_id", "slice", "size", place.alias("depth"), F.xxhash64(place, "h", "g").alias("x"), F.xxhash64("g", place, "h").alias("y"))
    running = Window.partitionBy("conv_id", "slice").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = fixed(rows.select("*", F.bit_xor("x").over(running).alias("a"), F.bit_xor("y").over(running).alias("b")))
    rows = carried(rows, (F.bit_xor("x").alias("xs"), (F.bit_xor("xs"), "p")), (F.bit_xor("y").alias("ys"), (F.bit_xor("ys"), "q")))
    a, b = (F.col(c).bitwiseXOR(F.coalesce(carry, F.lit(0))) for c, carry in (("a", "p"), ("b", "q")))
    # Taking the turn itself out again gives the node above; the root is 0, 0.
    return rows.select("conv_id", "depth", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("x")).alias("up_a"), b.bitwiseXOR(F.col("y")).alias("up_b"), "size")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; turns follow each other by ``turn``, null
    first, and equal numbers in an order that depends on the turns alone. ``conversations``
    lists all ``conv_id`` if some have no turns. Null roles and texts are empty. Repeated
    rows are repeated turns. Extra columns are ignored; without conversations there is no
    row, not even for the root.

    Returns ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, null for the
    root; ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes below or at the
    node; ``saved_tokens``, for all of these nodes the bytes of their last turn that all
    members but one could share; and ``ends_sha256``, a digest of the members that end here.
    """
    share_package(turns.sparkSession)
    zero = F.lit(0).cast("long")
    known = (turns if conversations is None else conversations).select("conv_id").distinct()
    tops = known.select("conv_id", *[zero.alias(c) for c in ("depth", "a", "b", "up_a", "up_b", "size")])
    rows = fixed(_prefixes(turns).unionByName(tops))
    nodes = rows.groupBy(*NODE, "up_a", "up_b", "size").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = fixed(nodes.select("*", (F.col("depth") - 1).alias("above"), F.pmod(F.xxhash64("a"), F.lit(SPREAD)).alias("run")))

    children = nodes.groupBy(*PARENT).agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    parents = nodes.select(*[F.col(c).alias(p) for c, p in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    below = join_by_run(nodes.where("depth > 0"), parents, PARENT)
    nodes = below.unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero))
    shard = F.floor(F.col("conv_id") / SHARD)
    stays = F.coalesce(shard == F.floor(F.col("parent_conv_id") / SHARD), F.lit(False))
    nodes = fixed(nodes.drop("run", "above").withColumns({"shard": shard, "stays": stays}))

    own = [(F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved")]
    waiting, gains = nodes.select("*", *own), []
    while True:
        ordered = waiting.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "a", "b")
        passed = fixed(ordered.select(*NODE, "up_a", "up_b", "leaves", "saved", "stays").mapInArrow(_pass_up, "depth long, a long, b long, leaves long, saved long, outside boolean"))
        gains.append(passed.where("not outside").drop("outside"))
        sent = passed.where("outside")
        if sent.isEmpty():
            break
        sent = sent.groupBy(*NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        met = nodes.join(sent, NODE, "left")
        busy = met.where("leaves is not null").select("shard").distinct()
        waiting = met.join(busy, "shard").withColumns({c: F.coalesce(c, zero) for c in ("leaves", "saved")})
    total = gains[0]
    for gain in gains[1:]:
        total = total.unionByName(gain)
    total = total.groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    last = rows.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last")).select("conv_id", "last.*")
    # Members are joined in blocks first, so a node where many end is no long list.
    blocks = last.groupBy(*NODE, F.floor(F.col("conv_id") / SHARD).alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    ends = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids").mapInArrow(_digests, "depth long, a long, b long, ends_sha256 string")
    found = nodes.join(total, NODE).join(ends, NODE, "left")
    digest = F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest)
