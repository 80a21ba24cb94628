"""Removal of word sequences that occur more than once in a corpus.

A count-min sketch comes first. A window of words is counted under its anchor,
the smallest hash of a few words inside it, so neighbouring windows share one
count and equal windows always share theirs: counts may be too high, never too
low. Partitions count their own cells and merging adds them up; the sketch is a
table of the cells in use, so its size follows the corpus and no task holds it
whole. Only windows whose cell was counted twice are then grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import hashing
from .text import text_of
from .workers import share_package

WINDOW = 35
ANCHOR = 6
# Cells of the sketch: 2**CELL_BITS.
CELL_BITS = 44
KEY = ["k1", "k2"]
BATCH = 256


def _word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, begins in hashing.chunks(texts):
        starts, _, words = hashing.words(data)
        first = np.searchsorted(starts, begins)
        yield from (words[a:b] for a, b in zip(first[:-1], first[1:]))


def _anchored_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: the sketch cell, and the
    numbers of the first and the last window."""
    windows = len(words) - WINDOW + 1
    if windows < 1:
        none = np.empty(0, np.int64)
        return none, none, none
    at = np.arange(len(words) - ANCHOR + 1)
    grams = hashing.runs(words, at, at + ANCHOR)
    span = WINDOW - ANCHOR + 1
    anchor = np.arange(windows) + np.lib.stride_tricks.sliding_window_view(grams, span).argmin(1)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    cell = (grams[anchor[first]] >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    return cell, first, np.append(first[1:], windows) - 1


def _to_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text: ``k1, k2, cell, run``, a run as ``first << 8 | more windows``."""
    for whole in batches:
        for start in range(0, whole.num_rows, BATCH):
            batch = whole.slice(start, BATCH)
            runs = [_anchored_runs(words) for words in _word_hashes(batch.column("text"))]
            row = np.repeat(np.arange(len(runs)), [len(r[0]) for r in runs])
            cell, first, last = (np.concatenate([r[k] for r in runs]) for k in range(3))
            keys = [batch.column(k).to_numpy()[row] for k in KEY]
            columns = [*keys, cell, first << 8 | last - first]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*KEY, "cell", "run"])


def _to_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the runs given for each text: a hash of all their words, and each window's."""
    for whole in batches:
        for start in range(0, whole.num_rows, BATCH):
            batch = whole.slice(start, BATCH)
            out: list[list[np.ndarray]] = [[], [], [], []]
            for row, words in enumerate(_word_hashes(batch.column("text"))):
                runs = np.unique(batch.column("runs")[row].values.to_numpy())
                first, more = runs >> 8, runs & 255
                at = np.arange(len(words) - WINDOW + 1)
                windows = hashing.runs(words, at, at + WINDOW)
                sizes = more + 1
                inside = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                found = (np.full(len(runs), row), runs, hashing.runs(words, first, first + more + WINDOW), windows[inside])
                for column, values in zip(out, found):
                    column.append(values)
            row, runs, span, windows = (np.concatenate(c) if c else np.empty(0, np.int64) for c in out)
            ends = np.concatenate(([0], np.cumsum((runs & 255) + 1))).astype(np.int32)
            columns = [batch.column("id").take(pa.array(row)), *(pa.array(batch.column(k).to_numpy()[row]) for k in KEY)]
            columns += [pa.array(runs), pa.array(span.view(np.int64))]
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(windows.view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, names=["id", *KEY, "run", "span", "windows"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the words' number, the number removed and the text that is left. A run's
    repeated windows are the bits set in ``repeats``."""
    for whole in batches:
        for start in range(0, whole.num_rows, BATCH):
            batch = whole.slice(start, BATCH)
            counts, removed, kept = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found")):
                words = text.encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                if found.is_valid:
                    runs, repeats = (found.values.field(k).to_numpy() for k in ("run", "repeats"))
                    run, place = np.nonzero(repeats[:, None] >> np.arange(WINDOW) & 1)
                    window = (runs[run] >> 8) + place
                    np.add.at(gone, window, 1)
                    np.subtract.at(gone, window + WINDOW, 1)
                stays = np.cumsum(gone[:-1]) == 0
                counts.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays)]).decode())
            new = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *new], names=["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the passages that occur elsewhere: ``id, n_words,
    n_removed, kept_text``, the kept words joined by spaces.

    A word goes if any 35 consecutive words around it also start at another place,
    in the same document or another. Windows are judged on the input, so every
    copy of a passage goes. Texts are compared by 64-bit hashes of words without
    ASCII white space, letter case counting.

    One row per input row. A null text has no words, and a text of fewer words
    than a window loses none. Repeated rows repeat their windows, so they lose
    all words that a window covers. Identifiers may be null or repeated. An empty
    table gives an empty one; other columns are ignored.
    """
    share_package(docs.sparkSession)
    text = text_of(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("k1"), F.hash(id_col, text).alias("k2"), text.alias("text")
    )
    runs = rows.select(*KEY, "text").mapInArrow(_to_sketch, "k1 long, k2 int, cell long, run long")
    cells = runs.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    maybe = runs.join(cells, "cell").groupBy(*KEY).agg(F.collect_list("run").alias("runs"))
    # Both joins below deal out the same columns of ``rows`` by the same keys, so
    # Spark shuffles the texts once and uses them twice.
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, k1 long, k2 int, run long, span long, windows array<long>"
    # Joins on ``span`` would put the null check on some branches only; with it on
    # all of them, they share one shuffle of the windows.
    exact = rows.join(maybe, KEY).select("id", *KEY, "text", "runs").mapInArrow(_to_windows, schema).where("span IS NOT NULL")

    # Runs with equal words are counted once, with their number, before windows are.
    # All windows of a run that occurs twice are repeated; others are looked up.
    spans = exact.groupBy("span").agg(F.count("*").alias("n"), F.first("windows").alias("windows"))
    windows = spans.select("span", "n", F.posexplode("windows").alias("place", "window"))
    repeated = windows.groupBy("window").agg(F.sum("n").alias("times")).where("times > 1").select("window")
    single = windows.where("n = 1").join(repeated, "window").groupBy("span").agg(F.sum(F.expr("shiftleft(1L, place)")).alias("repeats"))
    repeats = single.union(spans.where("n > 1").select("span", F.expr("shiftleft(1L, size(windows)) - 1")))
    found = exact.select(*KEY, "run", "span").join(repeats, "span").groupBy(*KEY).agg(F.collect_list(F.struct("run", "repeats")).alias("found"))
    return (
        rows.join(found, KEY, "left")
        .select("id", "text", "found")
        .mapInArrow(_remove, f"id {id_type}, n_words long, n_removed long, kept_text string")
    )
