"""Spelling variants, compared with all pairs of words. All words are made up."""

import random

import numpy as np
import pytest

from audience_tags.llm.spelling import WordIndex, group_spellings, near_words


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (out | {a + c + b[1:] for a, b in cuts for c in letters if b}) - {word}


def made_words(seed, n, letters="abé"):
    r = random.Random(seed)
    return sorted({"".join(r.choice(letters) for _ in range(r.randrange(5, 9))) for _ in range(n)})


def test_index_finds_all_errors_after_the_exact_half():
    words = made_words(1, 400)
    exact = np.array([len(w) // 2 for w in words])
    query, found = (index := WordIndex(words)).near(words, exact)
    want = {(w, x) for w in words for x in edits(w, "abé") if x in index.words and x[: len(w) // 2] == w[: len(w) // 2]}
    assert {(words[q], index.words[f]) for q, f in zip(query, found)} == want
    assert [len(x) for x in WordIndex([]).near(words[:3], exact[:3])] == [0, 0]


@pytest.mark.parametrize("shard", [50_000, 40])
def test_near_words_are_all_pairs(spark, shard):
    words = [*made_words(2, 500), "x" * 3000, "x" * 3001]
    found = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long"), shard).collect()
    held = {w: i for i, w in enumerate(words)}
    want = [(w, x, held[x]) for w in words[:-2] for x in edits(w, "abé") if x in held]
    assert sorted(map(tuple, found)) == sorted([*want, (words[-1], words[-2], len(words) - 2), (words[-2], words[-1], len(words) - 1)])


def test_forms_and_roots(spark):
    n = {"colour": 40, "color": 20, "colors": 6, "colours": 10, "ccolors": 3, "maple": 6, "mapel": 3, "staple": 5, "naple": 6, "apple": 12, "short": 2, "four": 9}
    text = [" ".join([w.upper() if i % 2 else w] * k) for i, (w, k) in enumerate(n.items())]
    rows = [(1, t, "x", "y") for t in [*text, None, "", "-- 12 ½"]]
    got = {r.word: r for r in group_spellings(spark.createDataFrame(rows, "doc_id long, text string, n string, root string")).collect()}
    held = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    assert {w: r.n for w, r in got.items()} == held
    letters = sorted(set("".join(n)))
    for w, r in got.items():
        near = sorted((-held[x], x) for x in edits(w, letters) if x in held)
        form = near[0][1] if near and -near[0][0] >= 2 * held[w] else None
        assert (r.n_near, r.form, r.form_n) == (len(near), form, form and held[form])
        while form:
            root, form = form, got[form].form
            assert form or r.root == root
    assert got["ccolors"].root == "colour" and got["apple"].root == "apple"
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0
