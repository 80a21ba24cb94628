"""Toxicity scores by weak supervision.

Words that labelled texts mark as toxic are dealt to many lexicons. Each lexicon, and
each pattern of writing, is a voter that may be wrong. A generative model finds out
from their agreement alone how reliable each voter is and which ones only repeat each
other, and gives each text the chance that it is toxic. A linear classifier learns from
these chances, and then scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import hashing
from .skew import fixed
from .text import text_of
from .workers import share_package

# A term is the beginning of a word, of so many bytes, occurring at least so many times.
BEGINNINGS = (4, 5, 6, 8)
TIMES = (1, 3)
# About this many labelled texts at most are read for the lexicons and the classifier.
SAMPLE = 16_000
# Terms of all lexicons together, and the number of lexicons.
TERMS = 1_000
LEXICONS = 20
# A term must be so many times likelier in toxic texts, and occur in so many of them.
LIFT, SUPPORT = 8.0, 4
# Shares of a text's bytes above which its capitals, or its marks, count as a vote.
CAPITALS, MARKS = 0.3, 0.02
# Voters whose votes correlate by more than this within a class share their weight.
CORRELATED = 0.5
# Strength of the classifier's pull towards small weights.
RIDGE = 1e-4

_capital = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_mark = np.isin(np.arange(256), list(b"!#$%&*"))


class Scorer(NamedTuple):
    """A linear classifier: sorted ``terms``, a weight for each and for the two patterns
    of writing, and the log-odds of a text that has none of them."""

    terms: np.ndarray
    weights: np.ndarray
    patterns: np.ndarray
    base: float


def text_terms(texts: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each group of texts: the number of the first, which of its texts holds which
    term (two arrays, each pair once), and the two patterns of writing of each text.
    With ``known``, sorted terms, others are left out.

    The last bit of a term says how often it must occur.
    """
    last = np.uint64(1)
    words = None if known is None else np.unique(known & ~last)
    for first, data, begins in hashing.chunks(texts):
        starts, ends, _ = hashing.words(data)
        codes, owner, found = hashing.byte_codes(data, lower=True), [], []
        for n in BEGINNINGS:
            long = starts[ends - starts >= n]
            hashes = hashing.runs(codes, long, long + n) & ~last
            held = slice(None) if words is None else np.isin(hashes, words)
            owner.append(np.searchsorted(begins, long[held], "right") - 1)
            found.append(hashes[held])
        text, term = np.concatenate(owner), np.concatenate(found)
        order = np.lexsort((term, text))
        text, term = text[order], term[order]
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (term[1:] != term[:-1]))[: len(text)])
        often = new[np.diff(np.append(new, len(text))) >= TIMES[1]]
        text, term = np.concatenate([text[new], text[often]]), np.concatenate([term[new], term[often] | last])
        if known is not None:
            held = np.isin(term, known)
            text, term = text[held], term[held]
        share = [np.add.reduceat(kind[data], begins[:-1]) / np.diff(begins) for kind in (_capital, _mark)]
        yield first, text, term, np.stack([share[0] > CAPITALS, share[1] > MARKS], 1)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other texts hold each term, batch by batch."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for first, text, term, _ in text_terms(batch.column("text")):
            terms, place = np.unique(term, return_inverse=True)
            bad = np.bincount(place, toxic[first + text], len(terms)).astype(np.int64)
            columns = [terms.view(np.int64), bad, np.bincount(place, minlength=len(terms)) - bad]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["term", "toxic", "other"])


def label_model(votes: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chance that each item is positive, from voters that nobody has graded.

    ``votes`` has a row for each item and a column for each voter. Expectation
    maximisation finds how often each voter says yes to positive and to other items.
    Voters that agree beyond what the class explains are correlated, and such a group
    counts about as much as one voter. Also returns the two rates of each voter as
    columns, and how much each one counts.
    """
    votes = votes.astype(np.float64)
    chance = np.where(votes.sum(1) >= 2, 0.9, 0.05)
    for _ in range(rounds):
        yes = (chance @ votes + 0.5) / (chance.sum() + 1)
        no = ((1 - chance) @ votes + 0.5) / ((1 - chance).sum() + 1)
        rest = votes - np.outer(chance, yes) - np.outer(1 - chance, no)
        rest /= np.maximum(rest.std(0), 1e-9)
        agree = np.abs(rest.T @ rest / len(rest))
        counts = 1 / np.maximum(np.where(agree > CORRELATED, agree, 0).sum(1), 1)
        evidence = votes * np.log(yes / no) + (1 - votes) * np.log((1 - yes) / (1 - no))
        prior = np.clip(chance.mean(), 1e-6, 1 - 1e-6)
        chance = _chance(np.log(prior / (1 - prior)) + evidence @ counts)
    return chance, np.stack([yes, no], 1), counts


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def linear_classifier(inputs: np.ndarray, chance: np.ndarray, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression on the chances of a label model, the last being
    the constant, by Newton's method."""
    x = np.concatenate([inputs, np.ones((len(inputs), 1))], 1, dtype=np.float32)
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], RIDGE * len(x))
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = _chance(x @ weights)
        slope = x.T @ (p - chance) + ridge * weights
        curve = (x * (p * (1 - p))[:, None].astype(np.float32)).T @ x
        weights -= np.linalg.solve(curve + np.diag(ridge + 1e-3), slope)
    return weights


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id", sample: int = SAMPLE) -> Scorer:
    """Learn to score texts from rows with a label of 0 or 1; others are ignored.

    A fixed share of the rows, by a hash of their identifier, is used, about ``sample``
    of them at most; of equal texts only one counts. Only the terms of this sample come
    to the driver. Without a toxic text all texts score 0.
    """
    share_package(labelled.sparkSession)
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), text_of(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    sizes = rows.groupBy("toxic").count().collect()
    share = sample / max(1, sample, sum(r["count"] for r in sizes))
    rows = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = fixed(rows.select("text", "toxic", F.xxhash64("text").alias("key")).dropDuplicates(["key"]))
    size = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not size.get(1):
        return Scorer(np.empty(0, np.uint64), np.empty(0), np.zeros(2), -30.0)

    counts = rows.mapInArrow(_count_terms, "term long, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    lift = F.col("toxic") / size[1] / ((F.col("other") + 1) / max(1, size.get(0, 0)))
    good = counts.withColumn("lift", lift).where((F.col("toxic") >= SUPPORT) & (F.col("lift") >= LIFT))
    best = good.orderBy((F.col("toxic") * F.log("lift")).desc(), "term").limit(TERMS).select("term").collect()
    terms = np.sort(np.array([r.term for r in best], np.int64).view(np.uint64))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text, term, patterns in text_terms(batch.column("text"), terms):
                lists = [np.searchsorted(terms, term[text == i]) for i in range(len(patterns))]
                yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int32())), pa.array(list(patterns), pa.list_(pa.bool_()))], names=["terms", "patterns"])

    found = rows.mapInArrow(held, "terms array<int>, patterns array<boolean>").collect()
    inputs = np.zeros((len(found), len(terms) + 2), np.float32)
    for row, r in zip(inputs, found):
        row[r.terms] = 1
        row[len(terms) :] = r.patterns
    lexicon = (terms >> np.uint64(1)) % np.uint64(LEXICONS)
    votes = [inputs[:, np.flatnonzero(lexicon == k)].max(1, initial=0) for k in range(LEXICONS)]
    chance, _, _ = label_model(np.stack([*votes, *inputs.T[-2:]], 1))
    weights = linear_classifier(inputs, chance)
    return Scorer(terms, weights[:-3], weights[-3:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score``: the chance from 0 to 1 that each whole text is toxic.

    One row per input row. A null text is empty and scores like any text without terms.
    Equal texts score alike, whatever their other columns; an empty table gives an empty
    one.
    """
    share_package(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.full(batch.num_rows, scorer.base)
            for first, text, term, patterns in text_terms(batch.column("text"), scorer.terms):
                sums = np.bincount(text, scorer.weights[np.searchsorted(scorer.terms, term)], len(patterns))
                odds[first : first + len(patterns)] += sums + patterns @ scorer.patterns
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_chance(odds))], names=["id", "score"])

    return named.mapInArrow(scores, f"id {named.schema['id'].dataType.simpleString()}, score double")
