"""Spelling variants: words one letter apart, and the common form of each.

A word and a near one share its front half or its back half, so each word is searched
for twice in an FM-index: one half exactly, then on across the other half with one
error. The index holds the vocabulary backwards for the front halves and forwards for
the back halves, which makes it bidirectional: words are read from either end. A search
is an interval of suffix ranks and never looks at pairs of words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import fixed
from .text import ascii_lower, text_of
from .workers import share_package

LETTERS = r"[A-Za-z\x{C0}-\x{FF}]+"
# Shortest word and least number of occurrences that make a word part of the vocabulary.
LEAST_LENGTH, LEAST_COUNT = 5, 3
# A near word is a word's form if it occurs so many times as often.
MORE_COMMON = 2
# Words that one index holds, about.
SHARD = 50_000
# Words searched for at once.
BLOCK = 5_000


class WordIndex:
    """An FM-index over distinct delimited words, searched from their first letter on.

    ``words`` are in the order of their reversed letters, which is the order of their
    delimiters in the index, so a finished search gives a word's number.
    """

    def __init__(self, words: list[str]):
        self.words = sorted(set(words), key=lambda w: w[::-1])
        codes = np.frombuffer("".join(w[::-1] + "\0" for w in self.words).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.flatnonzero(codes == 0)
        left = np.repeat(ends, np.diff(np.append(-1, ends))) - np.arange(len(codes))
        # Suffixes are ranked by 1, 2, 4, ... letters, each time by the ranks of their halves.
        rank, known = codes, 1
        while known <= left.max(initial=0):
            beyond = np.where(left >= known, np.roll(rank, -known) + 1, 0)
            rank = np.unique(rank * (beyond.max() + 1) + beyond, return_inverse=True)[1].astype(np.int64)
            known *= 2
        order = np.argsort(rank, kind="stable")
        # The text ends with a delimiter, so the first letter has one before it, too.
        self.before = codes[order - 1]
        self.width = len(codes) + 1
        self.places = np.sort(self.before * self.width + np.arange(len(codes)))
        self.alphabet = np.unique(codes)[1:]

    def step(self, at: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Ends of intervals moved on by a letter: how many suffixes start with a smaller
        letter, or with this one and rank before ``at``."""
        return np.searchsorted(self.places, letter * self.width + at)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval (by number), the letters that can follow, at least those."""
        wide = high - low > len(self.alphabet)
        some, all_ = np.flatnonzero(~wide), np.flatnonzero(wide)
        sizes = (high - low)[some]
        owner = np.repeat(some, sizes)
        rows = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]
        top = int(self.alphabet.max(initial=0)) + 1
        found = np.unique(owner * top + self.before[rows])
        found = found[found % top > 0]
        return np.append(found // top, np.repeat(all_, len(self.alphabet))), np.append(found % top, np.tile(self.alphabet, len(all_)))

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word searched for and an indexed word that differ by one letter
        inserted, deleted or replaced after the first ``exact`` letters."""
        codes = np.frombuffer(("".join(words) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes) - sizes
        query, low, high = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), len(self.words))
        tried = []
        for read in range(int(sizes.max(initial=-1)) + 1):
            late = np.flatnonzero(read >= exact[query])
            q, lo, hi = query[late], low[late], high[late]
            own = codes[starts[q] + read]
            inside = read < sizes[q]
            tried.append((q[inside], np.full(inside.sum(), read + 1), lo[inside], hi[inside]))
            state, letter = self.next_letters(lo, hi)
            after = self.step(lo[state], letter), self.step(hi[state], letter)
            tried.append((q[state], np.full(len(state), read), *after))
            other = inside[state] & (letter != own[state])
            tried.append((q[state][other], np.full(other.sum(), read + 1), after[0][other], after[1][other]))
            more = read < sizes[query]
            query, letter = query[more], codes[starts[query[more]] + read]
            low, high = self.step(low[more], letter), self.step(high[more], letter)
            held = low < high
            query, low, high = query[held], low[held], high[held]
        query, read, low, high = (np.concatenate(part) for part in zip(*tried)) if tried else [np.empty(0, np.int64)] * 4
        found = []
        while len(query):
            done = read == sizes[query]
            letter = np.where(done, 0, codes[starts[query] + np.minimum(read, sizes[query] - 1)])
            low, high = self.step(low, letter), self.step(high, letter)
            held = low < high
            found.append((query[done & held], low[done & held]))
            going = held & ~done
            query, read, low, high = query[going], read[going] + 1, low[going], high[going]
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (query, low)


def _search(shard: pa.Table) -> pa.Table:
    """Near words ``word, near, near_n`` of the words that a shard looks for."""
    text = shard.filter(pc.invert(shard["wanted"]))
    count = dict(zip(text["word"].to_pylist(), text["n"].to_pylist()))
    index = WordIndex(list(count))
    asked = shard.filter(shard["wanted"])
    words, exact = asked["word"].to_pylist(), asked["exact"].to_numpy()
    found = []
    for start in range(0, len(words), BLOCK):
        query, near = index.near(words[start : start + BLOCK], exact[start : start + BLOCK])
        found += sorted({(words[start + q], index.words[w]) for q, w in zip(query.tolist(), near.tolist())})
    names = ["word", "near", "near_n"]
    columns = [[w for w, _ in found], [x for _, x in found], [count[x] for _, x in found]]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=names)


def letter_runs(docs: DataFrame, text_col: str = "text", *keep: str) -> DataFrame:
    """``keep…, word``: each run of letters of whole texts, A to Z read as a to z."""
    return docs.select(*keep, F.explode(F.regexp_extract_all(ascii_lower(text_of(text_col)), F.lit(LETTERS), 0)).alias("word"))


def vocabulary(runs: DataFrame) -> DataFrame:
    """``word, n``: the words that are long and frequent enough, with how often they occur."""
    return runs.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def near_words(words: DataFrame, shard: int = SHARD) -> DataFrame:
    """``word, near, near_n`` for each two words of a vocabulary ``word, n`` that differ by
    one inserted, deleted or replaced letter; each pair both ways, once.

    A word is filed under each half that a near word can share with it, and looked up
    under its own two halves. Halves are dealt out to indexes of about ``shard`` words; a
    half that more words have gets several indexes, and is looked up in all of them.
    """
    share_package(words.sparkSession)
    size = F.length("word")
    ends = words.select("n", F.explode(F.array(F.struct(F.lit(False).alias("back"), "word"), F.struct(F.lit(True).alias("back"), F.reverse("word").alias("word")))).alias("end"), size.alias("size"))
    ends = ends.select("n", "size", "end.*")

    def half(length) -> tuple:
        exact = F.floor((length + F.col("back").cast("int")) / 2).cast("int")
        return length.alias("length"), exact.alias("exact"), F.substring("word", 1, exact).alias("half")

    lengths = ends.select("*", F.explode(F.array(F.col("size") - 1, F.col("size"), F.col("size") + 1)).alias("other"))
    filed = lengths.select("back", "word", "n", *half(F.col("other")))
    wanted = ends.select("back", "word", "n", *half(F.col("size")))
    key = ["back", "length", "half"]
    counts = fixed(filed.groupBy(*key).agg(F.count("*").alias("words")))
    shards = math.ceil((counts.agg(F.sum("words")).first()[0] or 0) / shard) + 1
    parts = counts.where(F.col("words") > shard).select(*key, F.ceil(F.col("words") / shard).alias("parts"))
    one = F.coalesce("parts", F.lit(1))
    filed = filed.join(parts, key, "left").withColumn("part", F.pmod(F.xxhash64("word"), one)).withColumn("wanted", F.lit(False))
    wanted = wanted.join(parts, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), one - 1))).withColumn("wanted", F.lit(True))
    placed = filed.unionByName(wanted).withColumn("shard", F.pmod(F.xxhash64("length", "half", "part"), F.lit(shards)))
    found = placed.select("back", "shard", "word", "n", "exact", "wanted").groupBy("back", "shard")

    def search(keys: tuple, rows: pa.Table) -> pa.Table:
        near = _search(rows)
        return near.append_column("back", pa.array([keys[0].as_py()] * near.num_rows, pa.bool_()))

    pairs = found.applyInArrow(search, "word string, near string, near_n long, back boolean")
    forward = [F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    return pairs.select(*forward, "near_n").distinct()


def group_spellings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """:func:`group_words` of all letter runs of whole texts. Null texts have none."""
    return group_words(letter_runs(docs, text_col))


def group_words(runs: DataFrame) -> DataFrame:
    """The vocabulary of word occurrences, one in each row's ``word``, with the common
    spelling of each word: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent near word (of equals the first in code-point order) if
    it occurs at least twice as often, else null. ``root`` follows the forms to the last
    one. Repeated rows count each time, nulls don't; an empty table has no vocabulary.
    """
    words = fixed(vocabulary(runs))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best = near.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))
    common = F.col("near_n") >= MORE_COMMON * F.col("n")
    found = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("near")).alias("form"),
        F.when(common, F.col("near_n")).alias("form_n"),
    )
    found = fixed(found)
    # A form is at least twice as frequent, so a chain of forms is short. Each round
    # doubles how far a word looks along it.
    roots, changed = found.where("form is not null").select("word", F.col("form").alias("root")), True
    while changed:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = fixed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        changed = not moved.where("moved").isEmpty()
        roots = moved.select("word", "root")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
