"""Deduplication of texts, near copies, passages and lines. All texts are made up."""

import random
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parent))

import plain

from audience_tags.llm.exact_dedup import drop_copies, group_copies
from audience_tags.llm.line_dedup import find_recurring_lines, remove_recurring_lines
from audience_tags.llm import near_dedup
from audience_tags.llm.near_dedup import BLOCK, drop_near_copies, group_near_copies
from audience_tags.llm.passage_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, id string, text_key string, run string"


def table(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA).repartition(3)


def varied(seed, n):
    """Texts of three families with edits, so that some pairs lie near the threshold."""
    r = random.Random(seed)
    base = [[f"{chr(97 + f)}{r.randrange(900)}" for _ in range(90)] for f in range(3)]
    rows = []
    for i in range(n):
        w = list(r.choice(base))
        for _ in range(r.randrange(6)):
            w[r.randrange(len(w))] = f"edit{r.randrange(10**6)}"
        rows.append((i, " ".join(w[: r.choice([90, 90, 80, 60, 4])])))
    return rows


ODD = [(None, "same text"), (7, "same text"), (3, "same text"), (5, None), (6, ""), (8, "a b"), (9, " \n"), (9, " \n")]


@pytest.mark.parametrize("keep, kept", [("smallest", 3), ("largest", 7)])
def test_exact_copies(spark, keep, kept):
    rows = group_copies(table(spark, ODD), keep=keep).collect()
    assert len(rows) == len(ODD)
    assert sorted((r.keep_id, r.group_size) for r in rows if r.kept) == sorted([(kept, 3), (6 if keep == "largest" else 5, 2), (8, 1), (9, 2)])
    assert {r.keep_id for r in rows if r.id is None} == {kept}
    stays = drop_copies(table(spark, ODD), keep=keep)
    assert stays.columns == ["doc_id", "text", "id", "text_key", "run"]
    assert sorted(r.doc_id for r in stays.collect()) == sorted([kept, 6 if keep == "largest" else 5, 8, 9])


def test_exact_copies_in_the_first_and_last_of_many_partitions(spark):
    text = F.when(F.col("id") % 1024 == 0, "same text").otherwise(F.col("id").cast("string")).alias("text")
    docs = spark.range(0, 1025, 1, 1025).select(F.col("id").alias("doc_id"), text)
    pair = group_copies(docs).where("id % 1024 = 0").collect()
    assert sorted((r.id, r.keep_id, r.group_size, r.kept) for r in pair) == [(0, 0, 2, True), (1024, 0, 2, False)]


def test_near_copies_match_all_pairs(spark):
    rows = [*varied(1, 400), (1000, None), (1001, ""), (1002, "One two"), (1003, "one TWO"), (1004, "one É"), (1005, "one é")]
    assert len(rows) > 2 * BLOCK
    found = {r.id: (r.n_shingles, r.component_id) for r in group_near_copies(table(spark, rows)).collect()}
    assert found == plain.near_components(rows)
    stays = {r.doc_id for r in drop_near_copies(table(spark, rows)).collect()}
    assert stays == {i for i, (_, root) in found.items() if i == root}


def test_passages_match_all_windows(spark):
    r = random.Random(2)
    shared = [f"s{k}" for k in range(50)]
    rows = [(i, " ".join([f"u{i}-{k}" for k in range(r.randrange(40))] + shared[r.randrange(20) :])) for i in range(40)]
    rows += [(None, "a " * 60), (1, "b " * 35), (1, "c\t" * 36), (None, None), (2, ""), (3, "long " + " ".join(map(str, range(30000))))]
    found = remove_repeated_passages(table(spark, rows)).collect()
    assert Counter(map(tuple, found)) == Counter(plain.without_passages(rows))


def test_recurring_lines(spark):
    names = "Ann Bob Cy Di Ed Flo Gus Hal Ida Jo".split()
    rows = [(i, f"only {i} says {n} this {i * i}x\nOrder number {i * 7} was shipped to {n} today") for i, n in enumerate(names)]
    rows += [(50, None), (51, "Order number one was late\nok"), (None, "\n\n")]
    found = {r.id: (r.n_lines, r.dropped) for r in find_recurring_lines(table(spark, rows), min_docs=10).collect()}
    assert all(1 in found[i][1] for i in range(10))
    assert (found[50], found[51], found[None]) == ((1, []), (2, []), (3, []))
    few = find_recurring_lines(table(spark, rows), min_docs=12).collect()
    assert all(r.dropped == [] for r in few)


def test_short_lines_recur(spark):
    rows = [(i, f"All rights reserved.\n\nword{'abcdefghij'[i]}\nTop") for i in range(10)]
    assert [r.dropped for r in find_recurring_lines(table(spark, rows)).collect()] == [[0, 3]] * 10


def test_a_common_opening_is_no_template(spark):
    rows = [(i, f"How to bake {a} {b}") for i, (a, b) in enumerate(zip("abcdefghij", "klmnopqrst"))]
    assert all(r.dropped == [] for r in find_recurring_lines(table(spark, rows)).collect())


def test_a_list_in_one_document_is_no_boilerplate(spark):
    rows = [(1, "\n".join(f"The list has {c} as item" for c in "abcdefghijkl")), (2, "The list has z as item")]
    assert all(r.dropped == [] for r in find_recurring_lines(table(spark, rows)).collect())
    assert all(r.dropped == [0] for r in find_recurring_lines(table(spark, [(1, "equal row")] * 10)).collect())


def test_a_leaf_holds_several_templates(spark):
    second = [(i, f"Posted in the {c} forum by readers") for i, c in enumerate("abcdefghij")]
    rows = second + [(20 + i, "Posted in the news archive of today") for i in range(12)] + [(40, "Posted in the end with no reply")]
    assert {r.id: r.dropped for r in find_recurring_lines(table(spark, rows)).collect()} == {i: [0] * (i < 40) for i, _ in rows}


def test_texts_without_recurring_lines(spark):
    rows = [(i, f"Top\n\nown{c}\nMenu\nMenu\nlast{c}\n") for i, c in enumerate("abcdefghij")] + [(10, "Top\nMenu"), (11, "a\n\n"), (12, None)]
    found = {r.id: r.kept_text for r in remove_recurring_lines(table(spark, rows)).collect()}
    assert found == {i: f"\nown{c}\nlast{c}\n" for i, c in enumerate("abcdefghij")} | {10: "", 11: "a\n\n", 12: ""}


@pytest.mark.parametrize("operator", [group_copies, drop_copies, group_near_copies, drop_near_copies, remove_repeated_passages, find_recurring_lines])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_of_a_large_group_travel_a_few_times(spark, monkeypatch):
    r = random.Random(7)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(700):
        w = list(base)
        for _ in range(r.randrange(1, 3)):
            w[r.randrange(len(w))] = f"edit{i}"
        rows.append((i, " ".join(w)))
    sent, blocks = [], near_dedup._blocks

    def counted(lists, members, *columns):
        if columns == ("text",):
            sent.append(lists.count())
        return blocks(lists, members, *columns)

    monkeypatch.setattr(near_dedup, "_blocks", counted)
    found = {r.id: (r.n_shingles, r.component_id) for r in group_near_copies(table(spark, rows)).collect()}
    assert found == plain.near_components(rows)
    assert sum(sent) <= 3 * len(rows)


def test_sketches_of_unions_tell_half_alike_from_similar():
    r = np.random.default_rng(4)
    common, apart = r.integers(0, 2**32, 3000, np.uint32), r.integers(0, 2**32, (40, 900), np.uint32)
    near = [np.unique(np.concatenate([common, own[:450]]))[: near_dedup.MEASURE] for own in apart]
    half = [np.unique(np.concatenate([common[:1200], own]))[: near_dedup.MEASURE] for own in apart]
    unlike = ~np.eye(40, dtype=bool)
    assert near_dedup._may_be_similar(near, near, near_dedup.MEASURE).all()
    assert near_dedup._may_be_similar(half, half, near_dedup.MEASURE)[unlike].mean() < 0.01
