"""Dropping of lines that repeat across documents, by log templates.

Lines are parsed down a tree of fixed depth: first by their number of words,
then by their leading words, words with digits counting as variable. In a leaf,
common lines become templates. Lines that agree with one in most of the other
places are its instances, and the places where they differ are variable fields.
Lines that fit no template are compared among themselves until no group is left.
Templates that recur across documents are boilerplate, whatever their fields hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.files import scratch_root
from . import hashing
from .text import let, text_of
from .workers import share_package

DEPTH = 3
ALIKE_PERCENT = 60
KEY = ["k1", "k2"]
VARIABLE = np.uint64(1)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with a word: its number in the text, its leaf, a hash of its words,
    two bytes for each word after the leading ones, and 1 unless the text has an
    earlier equal line."""
    for batch in batches:
        for first_row, data, begins in hashing.chunks(batch.column("text")):
            starts, ends, words = hashing.words(data)
            digits = np.concatenate(([0], np.cumsum((data >= 48) & (data <= 57))))
            words = np.where(digits[ends] > digits[starts], VARIABLE, words)
            breaks = np.concatenate(([0], np.cumsum(data == 10)))
            line_of = breaks[starts]
            first = np.flatnonzero(np.diff(line_of, prepend=-1))
            last = np.append(first[1:], len(words))[: len(first)]
            size, head = last - first, np.minimum(first + DEPTH, last)
            row = np.searchsorted(begins, starts[first], "right") - 1
            leaf = hashing.mix(hashing.runs(words, first, head) + size.astype(np.uint64))
            line = hashing.runs(words, first, last)
            again = np.ones(len(first), np.int64)
            again[np.unique(np.stack([row.astype(np.uint64), line]), axis=1, return_index=True)[1]] = 0
            rest = last - head
            inside = np.repeat(head - np.cumsum(rest) + rest, rest) + np.arange(rest.sum())
            places = pa.py_buffer((words[inside] >> np.uint64(48)).astype(np.uint16))
            offsets = pa.py_buffer(np.concatenate(([0], 2 * np.cumsum(rest))).astype(np.int32))
            columns = [pa.array(batch.column(k).to_numpy()[first_row + row]) for k in [*KEY, "place"]]
            columns += [pa.array((line_of[first] - breaks[begins[row]]).astype(np.int32)), pa.array(leaf.view(np.int64))]
            columns += [pa.array(line.view(np.int64)), pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, places]), pa.array(1 - again)]
            yield pa.RecordBatch.from_arrays(columns, names=[*KEY, "place", "number", "leaf", "line", "places", "docs"])


def choose_templates(places: np.ndarray, docs: np.ndarray, min_docs: int) -> np.ndarray:
    """For each line of a leaf, the number of the line that is its template, or -1.

    ``places`` has a row for each line. The most common lines come first; each takes
    the free lines that fit it if they could reach ``min_docs`` documents. At the end
    no free line has enough free lines that fit.

    Of one block of places more than may differ, two alike lines share at least one
    block, so a line is only compared with those that share a block with it.
    """
    n, size = places.shape
    template = np.full(n, -1)
    edges = np.linspace(0, size, size * (100 - ALIKE_PERCENT) // 100 + 2).astype(int)
    blocks, most = [], np.zeros(n)
    for start, end in zip(edges, edges[1:]):
        key = np.unique(hashing.runs(places.ravel().astype(np.uint64), np.arange(n) * size + start, np.arange(n) * size + end), return_inverse=True)[1]
        blocks.append((key, np.argsort(key, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(key))))))
        most += np.bincount(key, docs)[key]
    for k in np.argsort(-docs, kind="stable"):
        if template[k] >= 0 or most[k] < min_docs:
            continue
        near = np.unique(np.concatenate([order[begins[key[k]] : begins[key[k] + 1]] for key, order, begins in blocks]))
        near = near[template[near] < 0]
        near = near[100 * (places[near] == places[k]).sum(axis=1) >= ALIKE_PERCENT * size]
        if docs[near].sum() >= min_docs:
            template[near] = k
    return template


def _group(min_docs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The lines of each leaf that have a template, with the template's hash."""

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, found = batch.column("lines"), [np.zeros((2, 0), np.int64)]
            bounds, rows = leaves.offsets.to_numpy() - leaves.offsets[0].as_py(), leaves.flatten()
            line, docs = (rows.field(c).to_numpy() for c in ("line", "docs"))
            places = rows.field("places").to_pylist()
            for start, end in zip(bounds, bounds[1:]):
                own = np.frombuffer(b"".join(places[start:end]), np.uint16).reshape(end - start, len(places[start]) // 2)
                template = choose_templates(own, docs[start:end], min_docs)
                has = template >= 0
                found.append(np.stack([line[start:end][has], line[start:end][template[has]]]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], names=["line", "template"])

    return group


def _without(text: Column, dropped: Column) -> Column:
    """The text's lines but for those with the given numbers, which are sorted."""

    def kept(lines: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
        return let(ends, lambda e: F.flatten(F.transform(F.sequence(F.lit(0), F.size(e) - 2), lambda k: F.slice(lines, e[k] + 2, e[k + 1] - e[k] - 1))))

    return F.when(F.size(dropped) == 0, text).otherwise(F.array_join(let(F.split(text, "\n"), kept), "\n"))


def find_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10) -> DataFrame:
    """What :func:`remove_recurring_lines` returns, without the texts."""
    return remove_recurring_lines(docs, id_col, text_col, min_docs).drop("kept_text")


def remove_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10) -> DataFrame:
    """Each document without its recurring lines: ``id, n_lines, dropped, kept_text``.
    ``dropped`` has the numbers of the lines, from 0, whose template occurs in at
    least ``min_docs`` documents.

    One row per input row. Lines end at line breaks; those without a word stay.
    A document counts once for a template, however many of its lines fit. A null
    or empty text has one empty line. Repeated rows count as documents of their own and lose the same lines. An
    empty table gives an empty one; other columns are ignored. Lines that may recur
    are kept by ``checkpoint`` in the session's checkpoint folder.
    """
    share_package(docs.sparkSession)
    scratch_root(docs.sparkSession)
    text = text_of(text_col)
    keys = [F.xxhash64(id_col, text).alias("k1"), F.xxhash64(F.lit(1), id_col, text).alias("k2")]
    schema = "k1 long, k2 long, place long, number int, leaf long, line long, places binary, docs long"
    lines = docs.select(*keys, F.monotonically_increasing_id().alias("place"), text.alias("text")).mapInArrow(_parse, schema)
    seen = lines.groupBy("leaf", "line").agg(F.sum("docs").alias("docs"), F.first("places").alias("places"))
    full = seen.groupBy("leaf").agg(F.sum("docs").alias("all")).where(F.col("all") >= min_docs)
    leaves = seen.join(full, "leaf").groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("line", "docs", "places"))).alias("lines"))
    groups = leaves.select("lines").mapInArrow(_group(min_docs), "line long, template long")
    hits = lines.join(groups, "line").select(*KEY, "place", "number", "template").checkpoint()
    recurring = hits.groupBy("template").agg(F.count_distinct("place").alias("docs")).where(F.col("docs") >= min_docs)
    dropped = hits.join(recurring, "template", "left_semi").groupBy(*KEY).agg(F.sort_array(F.collect_set("number")).alias("dropped"))
    n_lines = (F.regexp_count(text, F.lit("\n")) + 1).cast("long").alias("n_lines")
    rows = docs.select(F.col(id_col).alias("id"), *keys, n_lines, text.alias("text"))
    none = F.array().cast("array<int>")
    found = rows.join(dropped, KEY, "left").withColumn("dropped", F.coalesce("dropped", none))
    return found.select("id", "n_lines", "dropped", _without(F.col("text"), F.col("dropped")).alias("kept_text"))
