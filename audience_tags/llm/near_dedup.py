"""Near-duplicate detection with bottom-k sketches from one hash function.

A document is the set of its hashed five-word shingles, and its sketch is the
``SKETCH`` smallest of them. Inverted lists of retained values bring together
documents that may be similar; sketches of unions filter them; full sets
confirm each link. Documents with equal sets are one class throughout, and only
links that join classes leave a comparison, so large groups stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import hashing
from .skew import components, fixed, join_by_run
from .text import text_of
from .workers import share_package

SHINGLE = 5
SIMILAR_PERCENT = 75
SKETCH = 32
# Two similar documents share fewer retained values than this with a chance of
# about one in a million, at the threshold itself; further above it, far less.
SHARED = 12
# Retained values by which pairs are told apart before their texts are sent.
MEASURE = 256
# Standard deviations that an estimated similarity may lie below the threshold.
DEVIATIONS = 5
# Documents of a list compared at once, their shingles at most (one document can have
# more), and columns of a comparison's matrix.
BLOCK = 128
BLOCK_SHINGLES = 1 << 21
COLUMNS = 1 << 14


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text with fewer words
    than a shingle has one, its whole sequence; one without words has none."""
    for _, data, begins in hashing.chunks(texts):
        starts, _, words = hashing.words(data, lower=True)
        first = np.searchsorted(starts, begins)
        for a, b in zip(first[:-1], first[1:]):
            width = min(SHINGLE, b - a)
            at = np.arange(b - a - width + 1 if width else 0)
            yield np.unique(hashing.runs(words[a:b], at, at + width))


def _lists(sets: list[np.ndarray]) -> pa.Array:
    sizes = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    values = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(sizes), pa.array(values))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by the class of its shingle set, the set's size and its sketch."""
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        keys = pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary())
        columns = [batch.column("id"), batch.column("text_key"), batch.column("run"), keys]
        columns += [pa.array([len(s) for s in sets], pa.int64()), _lists([s[:SKETCH] for s in sets])]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "text_key", "run", "set_key", "n_shingles", "sketch"])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each text the upper halves of its smallest ``MEASURE`` shingle hashes."""
    for batch in batches:
        halves = [(s[:MEASURE] >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in shingle_sets(batch.column("text"))]
        ends = pa.array(np.cumsum([0, *map(len, halves)], dtype=np.int32))
        values = pa.array(np.concatenate(halves) if halves else np.empty(0, np.int32))
        columns = [*batch.columns, pa.ListArray.from_arrays(ends, values)]
        yield pa.RecordBatch.from_arrays(columns, names=["class", "text", "measure"])


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each left set shares with each right one."""
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    values, column, count = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    useful = count[column] > 1
    owner, column = owner[useful], (np.cumsum(count > 1) - 1)[column[useful]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int((count > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(left) + len(right), COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        total += has[: len(left)] @ has[len(left) :].T
    return total


def _may_be_similar(left: list[np.ndarray], right: list[np.ndarray], size: int) -> np.ndarray:
    """Which left sets may be similar to which right ones, given the ``size`` smallest
    values of each set.

    Up to the smaller of their last values, two sketches hold everything of both sets:
    the sketch of the union. The share of common values in it estimates the similarity.
    Two complete sets need no estimate, only room for two hashes that collide.
    """
    shared = _shared(left, right)
    whole = np.iinfo(left[0].dtype).max
    last = [np.array([s[-1] if len(s) == size else whole for s in side]) for side in (left, right)]
    upto = np.minimum.outer(*last)
    in_left = np.stack([np.searchsorted(s, row, "right") for s, row in zip(left, upto)])
    in_right = np.stack([np.searchsorted(s, row, "right") for s, row in zip(right, upto.T)], axis=1)
    union = in_left + in_right - shared
    least = SIMILAR_PERCENT / 100
    slack = np.where(upto == whole, 2, DEVIATIONS * np.sqrt(least * (1 - least) * union))
    return shared >= least * union - slack


def similar(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Which left sets are similar to which right ones. The sketches, the first
    values of each set, rule out most pairs; full sets decide the others."""
    found = np.zeros((len(left), len(right)), bool)
    may = _may_be_similar([s[:SKETCH] for s in left], [s[:SKETCH] for s in right], SKETCH)
    rows, cols = np.flatnonzero(may.any(1)), np.flatnonzero(may.any(0))
    if len(rows):
        both = _shared([left[i] for i in rows], [right[i] for i in cols])
        union = np.add.outer([len(left[i]) for i in rows], [len(right[i]) for i in cols]) - both
        found[np.ix_(rows, cols)] = 100 * both >= SIMILAR_PERCENT * union
    return found


def _joined(links: np.ndarray) -> np.ndarray:
    """For each node of a symmetric matrix of links, the smallest it is joined to."""
    label = np.arange(len(links))
    while True:
        best = np.minimum(label, np.where(links, label, len(links)).min(1, initial=len(links)))
        best = best[best]
        if (best == label).all():
            return label
        label = best


def _values(members: pa.StructArray, name: str) -> list[np.ndarray]:
    lists = members.field(name)
    ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    return [flat[i:j] for i, j in zip(ends[:-1], ends[1:])]


def _still_to_compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of two blocks of a list that the list has to compare: ``value, class``,
    and whether the class is on the ``left``.

    A pair is compared if it isn't joined yet, if its sketches let it be similar, and in
    the first of all lists that hold both.
    """
    for batch in batches:
        found = []
        for value, *sides in zip(batch.column("value").to_pylist(), batch.column("left"), batch.column("right")):
            left, right = (side.values for side in sides)
            may = _may_be_similar(*([v.view(np.uint32) for v in _values(side, "measure")] for side in (left, right)), MEASURE)
            may &= _shared(*([v[v < value] for v in _values(side, "lists")] for side in (left, right))) == 0
            may &= np.not_equal.outer(left.field("root").to_numpy(), right.field("root").to_numpy())
            found += [(value, c, True) for c in left.field("class").to_numpy()[may.any(1)]]
            found += [(value, c, False) for c in right.field("class").to_numpy()[may.any(0)]]
        columns = zip(*found) if found else [()] * 3
        types = (pa.int64(), pa.int64(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["value", "class", "left"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` that join the similar members of two blocks."""
    for batch in batches:
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for left, right in zip(batch.column("left"), batch.column("right")):
            sides = [side.values for side in (left, right)]
            keys, node = np.unique(np.concatenate([side.field("class").to_numpy() for side in sides]), return_inverse=True)
            sets = [list(shingle_sets(side.field("text"))) for side in sides]
            links = np.zeros((len(keys), len(keys)), bool)
            rows, columns = np.nonzero(similar(*sets))
            links[node[rows], node[len(sets[0]) + columns]] = True
            to = keys[_joined(links | links.T)]
            a.append(keys[to != keys])
            b.append(to[to != keys])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _candidate_lists(classes: DataFrame) -> DataFrame:
    """``value, class, n_shingles``: lists of classes that may hold similar ones.

    Similar sketches share at least ``SHARED`` of ``SKETCH`` values. So a class
    can leave out the most frequent values, one fewer than it must share, and
    still meet each similar class in a list.
    """
    least = F.ceil(F.size("sketch") * SHARED / SKETCH).cast("int").alias("least")
    held = classes.select("class", "n_shingles", least, F.explode("sketch").alias("value"))
    shared = held.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    own = Window.partitionBy("class")
    ranked = held.join(shared, "value").select(
        "*", F.row_number().over(own.orderBy("length", "value")).alias("rank"), F.count("*").over(own).alias("hits")
    )
    return ranked.where("rank <= hits - least + 1").select("value", "class", "n_shingles")


def _once(lists: DataFrame) -> DataFrame:
    """``lists`` without those that have the same members as another, or only one, and with
    their ``length``."""
    members = lists.groupBy("value").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("class")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "class")).alias("y")
    )
    return lists.join(members.where("n > 1").groupBy(F.col("n").alias("length"), "x", "y").agg(F.min("value").alias("value")).select("value", "length"), "value")


def _blocks(lists: DataFrame, members: DataFrame, *columns: str) -> DataFrame:
    """Each list cut into blocks ``value, block, members`` of bounded size, with the
    classes' ``columns`` of ``members``."""
    order = Window.partitionBy("value").orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    share = F.greatest(F.lit(1 / BLOCK), F.col("n_shingles") / BLOCK_SHINGLES)
    placed = lists.select("value", "class", F.floor(F.coalesce(F.sum(share).over(order), F.lit(0.0))).alias("block"))
    member = F.struct("class", *columns)
    return placed.join(members.select("class", *columns), "class").groupBy("value", "block").agg(F.collect_list(member).alias("members"))


def _block_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.select("value", F.col("members").alias("left")).join(right.select("value", F.col("members").alias("right")), "value")


def _links(left: DataFrame, right: DataFrame) -> DataFrame:
    return _block_pairs(left, right).select("left", "right").mapInArrow(_compare, "a long, b long")


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near copies of each document: ``id, n_shingles, component_id,
    kept, text_key``, the last being a hash that tells texts with one identifier apart.

    One row per input row. Words are runs without ASCII white space, A to Z read
    as a to z. Documents are linked if their shingle sets have a Jaccard
    similarity of at least 0.75; ``component_id`` is the smallest identifier that
    links reach, and ``kept`` marks the rows that have it. A null text or one
    without words has no shingles and no links: it is its own component. Rows
    without an identifier take part, but never name a component unless it has no
    other rows. Repeated rows get equal results; an empty table gives an empty one.

    Each class first travels to its longest list only, whose first block is compared with
    all its blocks; that joins most of a large group. Then lists whose members are all
    joined are done. In the others longer sketches tell which members of different groups may be
    similar, and each such pair meets in one list, so a text travels a few times at most.
    """
    share_package(docs.sparkSession)
    text = text_of(text_col)
    named = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), F.spark_partition_id().alias("run"), text.alias("text"))
    id_type = named.schema["id"].dataType.simpleString()
    marks = fixed(
        named.mapInArrow(_sketch, f"id {id_type}, text_key long, run int, set_key binary, n_shingles long, sketch array<long>")
    )
    one = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key", "sketch", "n_shingles")).alias("one")
    classes = marks.where("set_key is not null").groupBy("set_key").agg(one)
    classes = fixed(classes.select(F.monotonically_increasing_id().alias("class"), "set_key", "one.*"))

    lists = fixed(_once(_candidate_lists(classes)))
    wanted = lists.select("class").distinct().join(classes, "class").select("class", "id", "text_key")
    same = named["id"].eqNullSafe(wanted["id"]) & (named["text_key"] == wanted["text_key"])
    # Texts are smaller than their shingle sets, so texts travel to the comparisons.
    texts = named.join(wanted, same).select("class", named["text"]).dropDuplicates(["class"])
    texts = fixed(texts.mapInArrow(_measure, "class long, text string, measure array<int>"))

    longest = lists.groupBy("class").agg(F.max(F.struct("length", "value", "n_shingles")).alias("of")).select("class", "of.value", "of.n_shingles")
    blocks = fixed(_blocks(longest, texts, "text"))
    links = fixed(_links(blocks.where("block = 0"), blocks))
    roots = components(links)

    rooted = F.coalesce("root", "class").alias("root")
    grouped = lists.join(roots, F.col("class") == F.col("node"), "left").select("value", "class", "n_shingles", rooted)
    sizes = grouped.groupBy("value", "root").agg(F.count("*").alias("n")).groupBy("value").agg(F.max_by("root", "n").alias("largest"), F.count("*").alias("groups"))
    open_lists = fixed(grouped.join(sizes.where("groups > 1"), "value"))
    held = open_lists.groupBy("class", "root").agg(F.collect_list("value").alias("lists"))
    sketches = fixed(held.join(texts.select("class", "measure"), "class"))
    columns = ["root", "measure", "lists"]
    small = open_lists.withColumn("n_shingles", F.lit(0))
    pairs = _block_pairs(_blocks(small.where("root <> largest"), sketches, *columns), _blocks(small, sketches, *columns))
    left_over = pairs.mapInArrow(_still_to_compare, "value long, class long, left boolean").distinct()
    left_over = fixed(left_over.join(classes.select("class", "n_shingles"), "class"))
    sides = [_blocks(left_over.where(side), texts, "text") for side in ("left", "not left")]
    roots = components(links.union(_links(*sides)))

    found = classes.join(roots, F.col("class") == F.col("node"), "left").select("set_key", "id", rooted)
    smallest = found.groupBy("root").agg(F.min("id").alias("component_id"))
    found = join_by_run(marks.where("set_key is not null").drop("sketch"), found.join(smallest, "root").select("set_key", "component_id"), ["set_key"])
    alone = marks.where("set_key is null").select("id", "n_shingles", F.col("id").alias("component_id"), "text_key")
    rows = found.select("id", "n_shingles", "component_id", "text_key").union(alone)
    kept = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return rows.select("id", "n_shingles", "component_id", kept, "text_key")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of :func:`group_near_copies`, with all its columns:
    the one with the smallest identifier. Documents without shingles all stay.
    Repeated rows stay or go together, so drop exact copies first."""
    copies = group_near_copies(docs, id_col, text_col).where("not kept").select("id", "text_key").distinct()
    rest = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text_of(text_col)).alias("text_key"))
    same = rest["id"].eqNullSafe(copies["id"]) & (rest["text_key"] == copies["text_key"])
    return rest.join(copies, same, "left_anti").select("doc.*")
